"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def known(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true")
