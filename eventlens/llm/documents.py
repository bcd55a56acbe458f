"""Reader for the documents table and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    md5,
    min_by,
    sequence,
    struct,
    to_json,
    unhex,
)

from eventlens.sources.tables import table_path

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``: ``(doc_id, text, lang, source, n_chars)``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def digest(value: Column | str) -> Column:
    """Return the 128-bit MD5 digest of a string or binary column."""
    return unhex(md5(value))


def row_key(*extra_cols: str) -> Column:
    """Build a hash key that identifies a row even when ids are null or duplicated.

    Rows with the same ``doc_id``, text and ``extra_cols`` values get the same key.
    """
    return digest(concat(to_json(struct("doc_id", *extra_cols)), text_or_empty()))


def doc_id_sort_key(tie_breaker_col: str) -> Column:
    """Build a struct that sorts by ``doc_id`` (nulls last), then by ``tie_breaker_col``."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", tie_breaker_col)


def metadata_tie_breaker() -> Column:
    """Serialise all columns except ``text`` to JSON, to break ties between rows with the same id and text."""
    return to_json(struct("*").dropFields("text"))


def take_rows(docs: DataFrame, key: Column, key_counts: DataFrame) -> DataFrame:
    """For each ``(row_key, repeats)`` in ``key_counts``, return the ``docs`` row with that ``key``, ``repeats`` times.

    Rows that share a key are deduplicated first, keeping the one whose metadata sorts first.
    """
    return (
        docs.select(
            key.alias("row_key"),
            struct("*").alias("row"),
            metadata_tie_breaker().alias("others"),
        )
        .groupBy("row_key")
        .agg(min_by("row", "others").alias("row"))
        .join(key_counts.filter("repeats > 0"), "row_key")
        .select("row", explode(sequence(lit(1), "repeats")))
        .select("row.*")
    )
