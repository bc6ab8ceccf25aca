"""Column expressions for text parsing, exact monetary arithmetic, dates, CSV fields and documents."""
