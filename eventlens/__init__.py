"""Event-time analytics for e-commerce logs, on Spark tables and streams."""

__version__ = "0.1.0"
