"""Models trained on the shop's event data."""
