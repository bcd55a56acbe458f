"""Exact deduplication of long substrings using sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, but only suffixes that start with the same byte window
need to be co-located. Texts are therefore split into segments with content-defined keys, and then:

1. Keys are counted without shuffling text. Segments with a unique key have no duplicates and are skipped.
2. Identical segments are deduplicated into one row with a copy count.
3. Segments are sharded by key. Each shard's suffixes are sorted in two stages. A window is a duplicate if its
   suffix shares a window-length prefix with an adjacent suffix, or if its segment has multiple copies.
4. Skewed keys with too many distinct segments for one shard, such as at the boundary of a very common passage,
   are re-segmented with more selective keys and return to step 2.

Hashes only determine where bytes are compared, so there are no false negatives.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, length, struct

from eventlens.llm.batches import (
    TextBatch,
    sizes_to_offsets,
    expand_sizes,
    list_array,
    split_by_size,
    slice_batches,
    rebatch_by_key,
)
from eventlens.llm.documents import digest, text_or_empty
from eventlens.llm.segments import Segmenter
from eventlens.llm.suffixes import adjacent_lcp_lengths, sort_suffixes
from eventlens.operators.skew import skew_aware_join
from eventlens.session import ScratchTables

SHARD_BYTES = 2 << 20

# A segment at offset ``start`` in its ``owner``: a distinct text or parent segment that occurs ``copies`` times.
_OCCURRENCE_SCHEMA = (
    "owner BINARY, start BIGINT, copies BIGINT, key BIGINT, text BINARY"
)
_OCCURRENCES_PER_BATCH = 10_000


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings, returning ``(doc_id, n_bytes, spans, remaining)`` for each row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also occurs elsewhere
    in any text, including its own. All occurrences are removed, even the first. ``spans`` lists the maximal
    removed ``(start, end)`` ranges and ``remaining`` holds the other bytes. A span boundary may split a
    multi-byte character, so ``remaining`` is binary.

    Null text is treated as empty, and long texts are not truncated. Ids do not affect matching, so they may be
    null, and duplicate rows match each other like any two copies. Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    texts = docs.select(
        "doc_id",
        digest(text_or_empty()).alias("owner"),
        text_or_empty().cast("binary").alias("text"),
    )
    with ScratchTables() as scratch:
        occurrences = _find_repeated_segments(texts, Segmenter(min_bytes), scratch)
        duplicate_ranges = _find_duplicate_ranges(
            occurrences, Segmenter(min_bytes), shard_bytes, scratch
        )
        ranges = scratch.keep(
            duplicate_ranges.groupBy("owner").agg(
                collect_list(struct("start", "end")).alias("ranges")
            )
        )
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes BIGINT"
    schema += ", spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, remaining BINARY"
    texts_with_ranges = skew_aware_join(
        texts, ranges, ["owner"], row_id="doc_id"
    ).select("doc_id", "text", "ranges")
    return texts_with_ranges.mapInArrow(
        lambda batches: map(_remove_ranges, slice_batches(batches)), schema
    )


def _find_repeated_segments(
    texts: DataFrame, segmenter: Segmenter, scratch: ScratchTables
) -> DataFrame:
    """Return the occurrences, within distinct texts, of segments whose key appears more than once."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = segmenter.cut(batch["text"])._asdict()
            rows = columns.pop("text")
            yield pa.record_batch(
                {
                    "lot": batch["lot"].take(rows),
                    "owner": batch["owner"].take(rows),
                    **columns,
                }
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, _ = expand_sizes(batch["segments"].value_lengths().to_numpy())
            yield from _extract_occurrences(
                batch,
                rows,
                *(field.to_numpy() for field in batch["segments"].flatten().flatten()),
            )

    locations = scratch.save(
        texts.select(F.hash("doc_id").alias("lot"), "owner", "text").mapInArrow(
            locate_segments,
            "lot INT, owner BINARY, start BIGINT, length BIGINT, key BIGINT, anchors BIGINT",
        )
    )
    duplicate_keys = (
        locations.groupBy("key")
        .agg(F.sum("anchors").alias("total"))
        .filter("total > 1")
        .select("key")
    )
    candidates = (
        skew_aware_join(locations, duplicate_keys, ["key"], row_id="lot", how="inner")
        .groupBy("owner")
        .agg(collect_set(struct("start", "length", "key")).alias("segments"))
    )
    distinct_texts = texts.groupBy("owner").agg(
        F.first("text").alias("text"), count("*").alias("copies")
    )
    return distinct_texts.join(candidates, "owner").mapInArrow(
        extract_segments, _OCCURRENCE_SCHEMA
    )


def _find_duplicate_ranges(
    occurrences: DataFrame,
    segmenter: Segmenter,
    shard_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``(owner, start, end)`` for the byte ranges covered by duplicate windows. Ranges may overlap."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, segmenter.window)
            for shard in rebatch_by_key(slice_batches(batches), "key")
        )

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            splits = segmenter.finer().cut(batch["text"])
            yield from _extract_occurrences(
                batch, splits.text, splits.start, splits.length, splits.key
            )

    def partition_and_search(segments: DataFrame) -> DataFrame:
        sorted_segments = segments.repartition("key").sortWithinPartitions("key")
        return sorted_segments.mapInArrow(
            search_partition, "segment BINARY, first BIGINT, end BIGINT"
        )

    occurrences = scratch.save(occurrences.withColumn("segment", digest("text")))
    segments = scratch.save(
        occurrences.groupBy("key", "segment", "text").agg(
            F.sum("copies").alias("copies")
        )
    )
    bytes_per_key = segments.groupBy("key").agg(F.sum(length("text")).alias("load"))
    skewed_keys = scratch.save(bytes_per_key.filter(col("load") > shard_bytes))
    if segmenter.stride == 1 or skewed_keys.isEmpty():
        segment_ranges = partition_and_search(segments)
    else:
        flagged = skew_aware_join(segments, skewed_keys, ["key"], row_id="segment")
        subsegments = (
            flagged.filter("load IS NOT NULL")
            .withColumnRenamed("segment", "owner")
            .mapInArrow(split_segments, _OCCURRENCE_SCHEMA)
        )
        segment_ranges = partition_and_search(flagged.filter("load IS NULL")).union(
            _find_duplicate_ranges(subsegments, segmenter.finer(), shard_bytes, scratch)
        )
    occurrence_ranges = skew_aware_join(
        occurrences,
        scratch.save(segment_ranges),
        ["segment"],
        row_id="owner",
        how="inner",
    )
    return occurrence_ranges.selectExpr(
        "owner", "start + first AS start", "start + end AS end"
    )


def _extract_occurrences(
    owners: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Copy the given segments out of their owners' texts."""
    texts = owners["text"].to_pylist()
    for chunk in split_by_size(np.ones(len(rows), np.int64), _OCCURRENCES_PER_BATCH):
        locations = np.column_stack(
            [rows[chunk], starts[chunk], starts[chunk] + lengths[chunk]]
        ).tolist()
        yield pa.record_batch(
            {
                "owner": owners["owner"].take(rows[chunk]),
                "start": starts[chunk],
                "copies": owners["copies"].take(rows[chunk]),
                "key": keys[chunk],
                "text": pa.array(
                    [texts[row][start:end] for row, start, end in locations],
                    pa.binary(),
                ),
            }
        )


def _search_shard(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return ``(segment, first, end)`` for each run of duplicate windows in a shard's segments."""
    shard = TextBatch(segments["text"])
    segment_indices, offsets = expand_sizes(np.diff(shard.edges) - window_size)
    starts = shard.edges[segment_indices] + offsets
    is_window_start = np.zeros(len(shard.data), bool)
    is_window_start[starts] = True

    suffix_array = sort_suffixes(shard.data, is_window_start, window_size)
    match_indices = np.flatnonzero(
        adjacent_lcp_lengths(shard.data, suffix_array, window_size) == window_size
    )
    is_duplicate = np.zeros(len(shard.data), bool)
    is_duplicate[starts] = segments["copies"].to_numpy()[segment_indices] > 1
    is_duplicate[suffix_array[match_indices]] = is_duplicate[
        suffix_array[match_indices + 1]
    ] = True

    run_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    rows = np.searchsorted(shard.edges, run_bounds[::2], "right") - 1
    first = run_bounds[::2] - shard.edges[rows]
    last = run_bounds[1::2] - 1 - shard.edges[rows]
    return pa.record_batch(
        {
            "segment": segments["segment"].take(rows),
            "first": first,
            "end": last + window_size,
        }
    )


def _remove_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's ranges into maximal spans and remove those spans from the text."""
    texts = TextBatch(batch["text"])
    rows, _ = expand_sizes(batch["ranges"].value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        np.sort(field.to_numpy() + texts.edges[rows])
        for field in batch["ranges"].flatten().flatten()
    )
    has_gap = starts[1:] > ends[:-1]
    starts, ends = np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [ends[:-1][has_gap], ends[-1:]]
    )

    span_offsets = np.searchsorted(starts, texts.edges)
    text_starts = np.repeat(texts.edges[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    remaining = b"".join(
        texts.data[start:end]
        for start, end in zip([0, *ends], [*starts, None], strict=True)
    )
    remaining_offsets = (
        texts.edges - sizes_to_offsets(ends - starts)[span_offsets]
    ).tolist()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(texts.edges) - 1,
            "spans": list_array(span_offsets, spans),
            "remaining": pa.array(
                [
                    remaining[start : end - 1]
                    for start, end in pairwise(remaining_offsets)
                ],
                pa.binary(),
            ),
        }
    )
