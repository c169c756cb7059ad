"""Column expressions: exchange time, calendar features and per-minute measures."""
