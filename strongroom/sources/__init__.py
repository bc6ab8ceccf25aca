"""Data sources and storage: tables, document folders, CSV deliveries and snapshots."""
