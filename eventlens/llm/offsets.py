"""Per-group prefix sums in pseudorandom order, computed without moving a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def shuffled_offsets(
    df: DataFrame,
    keys: Sequence[str],
    sort_hash: Column,
    tie_break: str,
    amount: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group of ``keys``.

    Rows are ordered by the 64-bit ``sort_hash`` and then by the ``tie_break`` column. The hash's leading bits
    split each group into more buckets than there are shuffle partitions. Only the bucket totals go through a
    single task, and the result does not depend on the bucketing. ``df`` is read twice, and keys must not be null.
    """
    bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    df = df.withColumns({"_lot": sort_hash, "_amount": amount}).withColumn(
        "_stretch", shiftright("_lot", 64 - bits)
    )
    bucket_keys = [*keys, "_stretch"]

    def sum_preceding(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - col("_amount")

    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum("_amount").alias("_amount"))
    return (
        df.join(
            bucket_totals.select(
                *bucket_keys, sum_preceding(keys, "_stretch").alias("before")
            ),
            bucket_keys,
        )
        .withColumn(
            "before", col("before") + sum_preceding(bucket_keys, "_lot", tie_break)
        )
        .drop("_lot", "_amount", "_stretch")
    )
