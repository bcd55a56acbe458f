"""User behavior codes and filters. Code comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from eventlens.functions.nulls import known

# Behavior codes: page view, add to cart, mark as favourite, purchase.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"
ALL_BEHAVIORS = (VIEW, CART, FAVOURITE, BUY)


def is_behavior(*codes: str) -> Column:
    """Check whether an event's behavior is one of ``codes``."""
    return col("behavior").isin(*codes)


def views(behaviors: DataFrame, *required_cols: str) -> DataFrame:
    """Return the page views with no nulls in ``required_cols``."""
    return behaviors.filter(is_behavior(VIEW) & known(*required_cols))
