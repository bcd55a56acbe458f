"""Data skew handling: detect hot keys that are too large for one task and split their rows.

A crawler, a click bot or a health check can account for a large share of a log. Aggregations handle this
with partial aggregation before the shuffle; window functions and joins do not. For those, one narrow pass
samples the rows, and each hot key is range-partitioned into splits at sampled rows. The sample only
affects partitioning: every row is processed, and results do not depend on the split points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SPLIT_ID = "_piece"

# Session config: one in this many rows is sampled, so splits hold at least a few times this many rows.
SAMPLE_EVERY = "spark.eventlens.skew.sampleEvery"

_DEFAULT_SAMPLE_EVERY = 10_000
_SAMPLES_PER_SPLIT = 4
_SPLITS_PER_PARTITION = 4
_MAX_SPLIT_POINTS = 1 << 16


@dataclass(frozen=True)
class HotKeys:
    """Split points for hot keys, stored in ``cuts`` as a sorted array of ``(key hash, *sort columns)``."""

    key_hash: Column
    position: Column
    is_hot: Column
    cuts: Column
    cut_count: int

    def piece(self) -> Column:
        """Return a row's split ID, which increases with the sort order within a key and is null for non-hot keys."""
        # Wrapping the position in an array evaluates it once, rather than at every step of the binary search.
        split_ids = transform(
            array(self.position),
            lambda pos: self._count_cuts(lambda point: point <= pos),
        )
        return when(self.is_hot, array_max(split_ids))

    def salt(self, df: DataFrame) -> DataFrame:
        """Add each row's split ID as a salt for the join key."""
        return df.withColumn(SPLIT_ID, coalesce(self.piece(), lit(0)))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the lookup side of a salted join once per split of its key."""
        first = self._count_cuts(lambda point: point["_key_hash"] < self.key_hash)
        last = self._count_cuts(lambda point: point["_key_hash"] <= self.key_hash)
        return df.withColumn(
            SPLIT_ID,
            explode(when(self.is_hot, sequence(first, last)).otherwise(lit([0]))),
        )

    def _count_cuts(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading split points that satisfy ``predicate``, using binary search."""
        strides = lit(
            [1 << power for power in reversed(range(self.cut_count.bit_length()))]
        )

        def search_step(count: Column, stride: Column) -> Column:
            return when(
                predicate(get(self.cuts, count + stride - 1)), count + stride
            ).otherwise(count)

        return aggregate(strides, lit(0), search_step)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> HotKeys | None:
    """Return split points for the hot keys in ``df``, or ``None`` if there are no hot keys.

    ``order_by`` should be unique within a key. A key is hot once it has half as many rows as an average shuffle
    partition, and each split holds about a quarter of a partition. With no ``keys``, all rows are treated as
    one key. Only the split points are collected to the driver, at most 65,536.
    """
    conf = df.sparkSession.conf
    sample_every = int(conf.get(SAMPLE_EVERY, str(_DEFAULT_SAMPLE_EVERY)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_split_points = min(num_partitions * _SPLITS_PER_PARTITION, _MAX_SPLIT_POINTS)

    # Cast the keys so they hash the same in a table that stores them as a different integer type.
    typed_keys = [
        f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    ]
    key_hash = f"xxhash64({', '.join(typed_keys) or 0})"
    position = struct(expr(f"{key_hash} AS _key_hash"), *order_by)
    sample = (
        df.select(xxhash64(*keys, *order_by).alias("lot"), position.alias("position"))
        .filter(f"lot % {sample_every} = 0")
        .repartition(isqrt(num_partitions), "lot")
        .orderBy("lot")
        .limit(max_split_points * _SAMPLES_PER_SPLIT)
    )
    split_points = (
        sample.selectExpr(
            "position",
            "row_number() OVER (PARTITION BY position._key_hash ORDER BY position) AS nth",
            "count(*) OVER (PARTITION BY position._key_hash) AS samples",
        )
        .filter(
            f"samples >= {2 * _SAMPLES_PER_SPLIT} AND nth % {_SAMPLES_PER_SPLIT} = 0"
        )
        .selectExpr("position._key_hash", "to_json(position)")
        .collect()
    )
    if not split_points:
        return None
    hot_hashes = ", ".join(sorted({f"{hash_value}L" for hash_value, _ in split_points}))
    positions_json = lit(f"[{','.join(point_json for _, point_json in split_points)}]")
    return HotKeys(
        key_hash=expr(key_hash),
        position=position,
        is_hot=expr(f"{key_hash} IN ({hot_hashes})"),
        cuts=sort_array(
            from_json(positions_json, ArrayType(sample.schema["position"].dataType))
        ),
        cut_count=len(split_points),
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per key, salting hot keys to spread them across tasks.

    ``row_id`` names a column that varies among the rows of a key. Lookup rows for a hot key are
    replicated once per split, so neither side has to be small. ``how`` is ``left`` or ``inner``.
    """
    return salted_join(df, lookup, keys, find_hot_keys(df, keys, [row_id]), how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str,
) -> DataFrame:
    """Join as in ``skew_aware_join``, using precomputed hot keys."""
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    return (
        hot_keys.salt(df)
        .join(hot_keys.repeat(lookup), [*keys, SPLIT_ID], how)
        .drop(SPLIT_ID)
    )
