"""Column expressions for event time, raw text fields and bitmap positions."""
