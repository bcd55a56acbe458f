"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return rows of ``docs`` with their columns unchanged, including extra columns. Null and empty texts
fail the quality rules. Later stages handle such texts, null ids and duplicate rows as documented by their
operators, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.documents import read_documents
from eventlens.llm.exact_dedup import drop_exact_duplicates
from eventlens.llm.jaccard import drop_near_duplicates
from eventlens.llm.mixing import cycling_weights, mix_sources
from eventlens.llm.quality import drop_low_quality
from eventlens.llm.queries import SOURCE_WEIGHTS, packing_layout
from eventlens.session import Checkpoints


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of the n-gram Jaccard join."""
    return drop_near_duplicates(docs, words=5, min_percent=80)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times."""
    return mix_sources(
        docs, cycling_weights(*SOURCE_WEIGHTS), share=1.0, max_epochs=3
    ).documents()


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of at most 4,096 tokens. Returns one row per chunk."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, checkpointing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    checkpoints = Checkpoints()
    for _, stage in STAGES:
        docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs
