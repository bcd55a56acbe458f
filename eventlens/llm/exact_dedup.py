"""Exact deduplication using only built-in Spark functions.

Rows are grouped by both a 128-bit content hash and the content itself, so hash collisions never merge
different texts. Partial aggregation combines duplicates before the shuffle: even a text with a billion
duplicates reaches the final aggregation only once per task.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    translate,
    xxhash64,
)

from eventlens.llm.documents import digest, metadata_tie_breaker, text_or_empty
from eventlens.operators.skew import skew_aware_join
from eventlens.session import ScratchTables

Keep = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame, *, keep: Keep = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs``.

    In each group of identical texts, the row with the smallest or largest id is flagged as ``kept``. With
    ``fold_case``, ASCII letters (A-Z only) are lowercased before comparing texts and computing ``text_sha256``.

    Null text is treated as empty, and long texts are compared in full. Non-null ids are preferred over null
    ids. Fully identical rows each count towards ``group_size``, and exactly one row per group is kept. Empty
    input produces empty output.
    """
    hashed_docs = _with_content_hash(docs, keep, fold_case)
    join_keys = ["hash", "text_sha256"]
    checksum = sha2("content", 256).alias("text_sha256")
    with ScratchTables() as scratch:
        indexed_rows = scratch.keep(
            hashed_docs.select(
                "doc_id",
                "merit",
                "hash",
                checksum,
                monotonically_increasing_id().alias("nth"),
            )
        )
        groups = _aggregate_by_content(
            hashed_docs,
            max_by("doc_id", "merit").alias("keep_id"),
            count("*").alias("group_size"),
        )
        canonical_rows = indexed_rows.groupBy(*join_keys).agg(
            max_by("nth", "merit").alias("winner")
        )
        group_summary = scratch.keep(
            groups.select("hash", checksum, "keep_id", "group_size").join(
                canonical_rows, join_keys
            )
        )
    return skew_aware_join(
        indexed_rows, group_summary, join_keys, row_id="nth", how="inner"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("nth") == col("winner")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, keep: Keep = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged, in a single shuffle.

    Ties on text and id are broken by the remaining columns, so the result is deterministic.
    """
    sort_key = struct("merit", "others", xxhash64("row.text"))
    return _aggregate_by_content(
        _with_content_hash(docs, keep, fold_case), max_by("row", sort_key).alias("row")
    ).select("row.*")


def _with_content_hash(docs: DataFrame, keep: Keep, fold_case: bool) -> DataFrame:
    """Return each row with its normalised content, content hash and priority (``merit``, highest for the id to keep)."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = (
        translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
        if fold_case
        else text_or_empty()
    )
    # Wrap the id in a struct so that max_by ranks a null id lowest instead of skipping it.
    priority = struct(
        (col("doc_id") if keep == "largest" else bitwise_not("doc_id")).alias("id")
    )
    return docs.select(
        "doc_id",
        content.alias("content"),
        priority.alias("merit"),
        struct("*").alias("row"),
        metadata_tie_breaker().alias("others"),
    ).withColumn("hash", digest("content"))


def _aggregate_by_content(hashed_docs: DataFrame, *aggregates: Column) -> DataFrame:
    """Group rows by hash and exact content, then apply ``aggregates``."""
    return hashed_docs.groupBy("hash", "content").agg(*aggregates)
