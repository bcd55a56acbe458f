"""Bin packing of documents into training sequences, splitting only documents that exceed the capacity.

Spark computes a histogram of piece lengths. It has at most ``capacity`` rows regardless of corpus size, and
is used to plan the packing globally. Spark then ranks the pieces of each length and joins them to the
plan's slots.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlens.llm.batches import expand_sizes, slice_batches
from eventlens.llm.bins import PackingPattern, plan_packing
from eventlens.llm.documents import text_or_empty
from eventlens.llm.offsets import shuffled_offsets
from eventlens.llm.tokens import ENCODED_BYTES, Vocabulary, id_bytes
from eventlens.session import checkpoint

CAPACITY = 4096

# Pieces of a given length with a rank in ``[first, end)`` are assigned to consecutive sequences, ``each`` per sequence.
_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first", "end", "each", "first_sequence", "first_offset"], pa.int64()
    )
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text into ``(doc_id, piece, start, length, ids)`` rows, including EOS. Requires no shuffle.

    Only documents longer than ``capacity`` are split, into full pieces and a final one that may be shorter.
    ``start`` is the piece's token offset in the document. A null or empty text yields only the EOS token. Null
    document ids are passed through, duplicate rows each yield their own pieces, and empty input yields no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = vocabulary.ship(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODED_BYTES):
            ids, doc_offsets = get_encoder().encode(batch["text"])
            row, piece = expand_sizes(-(-np.diff(doc_offsets) // capacity))
            bounds = np.append(doc_offsets[row] + piece * capacity, len(ids))
            columns = [
                batch["doc_id"].take(row),
                piece.astype(np.int32),
                piece * capacity,
                np.diff(bounds),
                id_bytes(ids, bounds),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, *, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, and each is filled contiguously from offset 0. Bins that provably belong to
    an optimal packing are fixed first, and the rest are filled by best fit. Pieces of equal length are assigned
    to slots in a pseudorandom order set by ``seed``. Other columns are passed through, so drop ``ids`` first if
    only the layout is needed. Every row is placed exactly once, including duplicates and rows with null ids.
    """
    indexed_pieces = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            "length",
            monotonically_increasing_id().alias("nth"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(indexed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = indexed_pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, capacity))
    )
    sort_hash = xxhash64("row.doc_id", "row.piece", lit(seed))
    return (
        shuffled_offsets(
            indexed_pieces, ["length"], sort_hash, tie_break="nth", amount=lit(1)
        )
        .join(broadcast(slots), "length")
        .filter("before >= first AND before < end")
        .selectExpr(
            "row",
            "first_sequence + (before - first) div each AS sequence_id",
            "first_offset + (before - first) % each * length AS offset",
        )
        .select("row.*", "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, *, seed: int = 0
) -> DataFrame:
    """Tokenize and pack documents, returning ``(sequence_id, n_tokens, ids, doc_ids, offsets)`` per sequence.

    ``doc_ids`` and ``offsets`` mark the start of each piece, as needed to build an attention mask.
    Edge cases are handled as in ``tokenize_into_pieces``.
    """
    packed_pieces = pack_pieces(
        tokenize_into_pieces(docs, vocabulary, capacity), capacity, seed=seed
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build the slot lookup table, with one row per piece length in each pattern.

    The row count is bounded by the capacity: each length adds at most a few patterns, and a pattern holds
    fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    rows, assigned, sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.contents:
            first, assigned[length] = (
                assigned[length],
                assigned[length] + count * pattern.bins,
            )
            rows.append(
                dict(
                    zip(
                        _SLOTS_SCHEMA.names,
                        (length, first, assigned[length], count, sequence, offset),
                        strict=True,
                    )
                )
            )
            offset += count * length
        sequence += pattern.bins
    return pa.Table.from_pylist(rows, _SLOTS_SCHEMA)
