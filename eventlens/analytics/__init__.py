"""E-commerce analytics, implemented as transformations of event DataFrames."""
