"""Models trained on archive data: document classification, demand, anomaly detection and quality rules."""
