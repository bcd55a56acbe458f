"""Convert texts to shingle sets (hashed word n-grams)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventlens.llm.batches import (
    TextBatch,
    sizes_to_offsets,
    list_array,
    slice_batches,
    window_hashes,
)

_SHINGLE_SET_SCHEMA = "set_key BINARY, n_shingles BIGINT, shingles ARRAY<BIGINT>"


def shingle_sets(
    texts: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace the ``text`` column with ``set_key``, ``n_shingles`` and ``shingles``.

    A shingle is the 64-bit hash of ``shingle_size`` consecutive words after ASCII lowercasing. A shorter text
    yields one shingle, and a text without words yields none. Equal sets have the same 128-bit ``set_key``.
    ``shingles`` holds only the lowest ``sample_fraction`` of the hash range, using the same cutoff for every text.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_SHINGLE_SET_SCHEMA)]
    )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hash_sets = list(
                _iter_sorted_shingle_sets(
                    TextBatch(pc.ascii_lower(batch["text"])), shingle_size
                )
            )
            samples = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in hash_sets
            ]
            shingle_columns = [
                pa.array(
                    [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
                    pa.binary(),
                ),
                pa.array([len(hashes) for hashes in hash_sets], pa.int64()),
                list_array(
                    sizes_to_offsets([len(sample) for sample in samples]),
                    np.concatenate(samples).view(np.int64),
                ),
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *shingle_columns],
                names=schema.names,
            )

    return texts.mapInArrow(compute_shingles, schema)


def _iter_sorted_shingle_sets(
    batch: TextBatch, shingle_size: int
) -> Iterator[np.ndarray]:
    shingle_hashes = window_hashes(batch.word_hashes, shingle_size)
    for start, end in pairwise(batch.word_edges.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield window_hashes(batch.word_hashes[start:end], max(end - start, 1))
