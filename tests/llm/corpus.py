"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CLASHING_NAMES = (
    *(
        "kept",
        "keep_id",
        "hash",
        "content",
        "row",
        "row_key",
        "others",
        "nth",
        "node",
        "n_shingles",
        "component_id",
    ),
    *(
        "n_words",
        "verdict",
        "score",
        "owner",
        "key",
        "start",
        "length",
        "ids",
        "piece",
        "offset",
        "sequence_id",
    ),
    *(
        "lines",
        "size",
        "target",
        "taken",
        "weight",
        "repeats",
        "license",
        "notices",
        "col",
    ),
    *("_piece", "a.b", "odd `name"),
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, letters: str = string.ascii_lowercase, line_words: int = 12
) -> str:
    """Generate ``n_words`` random words, ``line_words`` per line."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows with nulls, empty and very long texts, ties and duplicates."""
    shared_text = generate_text(1, 80)
    return [
        (1, shared_text, "en", "web"),
        (1, shared_text, "en", "web"),
        (2, shared_text.upper(), None, None),
        (None, shared_text, "en", "web"),
        (None, generate_text(2, 60), None, "books"),
        (None, None, None, None),
        (3, None, "en", "web"),
        (4, "", "en", ""),
        (5, " \t\r\n\x0b\x0c", "de", "web"),
        (6, generate_text(3, 70), "de", "books"),
        (6, generate_text(4, 70), "en", "web"),
        (7, generate_text(5, 120_000), "en", "books"),
        (8, "a" * 300_000, "en", "web"),
        (9, "same line\n" * 20_000, "en", "web"),
        (-(2**63), "ÄÖ äö İ \x00 \x1c 😀 <|endoftext|> é ́x ΟΔΟΣ it's", "de", "😀"),
        (2**63 - 1, "word", "en", "￿"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus ``CLASHING_NAMES`` columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), len(row[1]) if row[1] else None)
        for row in rows
    ]
    extra_columns = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return (
        create_df(spark, padded_rows, DOCUMENT_SCHEMA)
        .select("*", *extra_columns)
        .coalesce(n_partitions)
    )


def read_document_rows(data_dir: Path) -> list[tuple]:
    """Read ``(doc_id, text, lang, source)`` rows from the documents table in ``data_dir``."""
    table = pq.read_table(
        data_dir / "documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
