"""Event sources: archived tables, line-based transports and feed record formats."""
