"""Predefined queries that apply each corpus operator to the documents in a data directory.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is a simple DuckDB reference
implementation that the tests compare it against.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from eventlens.llm import measures
from eventlens.llm.documents import read_documents
from eventlens.llm.exact_dedup import find_exact_duplicates
from eventlens.llm.jaccard import jaccard_join
from eventlens.llm.language import identify_languages, train_language_model
from eventlens.llm.licenses import scan_licenses
from eventlens.llm.line_dedup import remove_repeated_lines
from eventlens.llm.mixing import cycling_weights, mix_sources
from eventlens.llm.packing import tokenize_into_pieces, pack_pieces
from eventlens.llm.quality import REPETITIVE, TOO_SHORT, quality_report
from eventlens.llm.substring_dedup import remove_repeated_substrings
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.tokens import Vocabulary
from eventlens.session import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def word_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id,
        by_word=True,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring ASCII case, and mark the largest id per group as kept."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), keep="largest", fold_case=True
    )


_FOLDED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_FOLDED_TEXT} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir), words=5, min_percent=80)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails the base rules, and whether it passes all rules."""
    base_measures = [
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    ]
    base_failed = TOO_SHORT.rejects(col("n_words")) | REPETITIVE.rejects(
        col("n_repeat_words"), col("n_words")
    )
    report = quality_report(read_documents(spark, data_dir), measures=base_measures)
    return report.select(
        "doc_id",
        *(measure.__name__ for measure in base_measures),
        base_failed.alias("base_failed"),
        "kept",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and its share. Null ids and 20% of ids are held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    languages = array_join("languages.lang", ",")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        languages.alias("languages"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's removal counts and remaining-text checksum."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def token_file_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the shared scratch directory, read them back, and checksum each document's token ids."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), output_dir, word_vocabulary(end_id=2)
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of at most 4,096 tokens."""
    return packing_layout(read_documents(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(docs, word_vocabulary(end_id=1), capacity=4096)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=4096
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "text",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix of at most three epochs."""
    docs = read_documents(spark, data_dir)
    return mix_sources(
        docs, cycling_weights(*SOURCE_WEIGHTS), share=1.0, max_epochs=3
    ).usage()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and all licenses detected in its notices."""
    licenses = array_join(array_sort(array_distinct("notices.license")), ",")
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumns(
        {"n_notices": size("notices").cast("long"), "licenses": licenses}
    ).drop("notices")
