"""Match a stream against a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, isnotnull, lit, pmod, sequence

# At a few numeric ids per row, this is tens of megabytes per executor.
MAX_BROADCAST_ROWS = 1_000_000


def flag_matching_keys(
    events: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    flag_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    num_salts: int = 64,
) -> DataFrame:
    """Add a boolean column indicating whether an event's join keys are in ``lookup``, a table of distinct keys.

    The lookup table is counted first. A small table is broadcast. A larger one uses a salted join, because the
    events tend to be skewed towards the lookup keys.
    """
    flagged_lookup = lookup.select(*join_keys, lit(True).alias(flag_col))
    if lookup.count() <= max_broadcast_rows:
        joined = events.join(broadcast(flagged_lookup), list(join_keys), "left")
    else:
        salted_events = events.withColumn("_salt", pmod(F.hash("seq"), num_salts))
        salted_lookup = flagged_lookup.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        joined = salted_events.join(
            salted_lookup.hint("merge"), [*join_keys, "_salt"], "left"
        ).drop("_salt")
    return joined.withColumn(flag_col, isnotnull(flag_col))
