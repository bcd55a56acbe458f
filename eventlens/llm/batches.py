"""Vectorized NumPy helpers for processing a task's Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices that each total at most ``target_size`` plus the size of their last element."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), target_bytes
            )
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no key spans two batches. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def per_text(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Wrap a function that maps an array of texts to an array of results in an Arrow UDF.

    ``compute`` receives about a megabyte at a time, with invalid UTF-8 converted to replacement characters.
    """

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in split_by_size(sizes, SLICE_BYTES)]
        )

    udf = arrow_udf(compute_in_slices, result_type)
    return lambda text: udf(make_valid_utf8(text))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TextBatch:
    """A batch of newline-terminated texts in a single buffer, with lazily computed views."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        self.edges = sizes_to_offsets([len(text) + 1 for text in encoded])

    @cached_property
    def in_word(self) -> np.ndarray:
        """Boolean mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end byte offsets of each word."""
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        return boundaries[::2], boundaries[1::2]

    @cached_property
    def word_edges(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.word_bounds[0], self.edges)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        starts, ends = self.word_bounds
        n_lanes = (ends - starts + 7) // 8
        word_ids, lane_ids = expand_sizes(n_lanes)
        lane_offsets = starts[word_ids] + 8 * lane_ids
        remaining_bytes = (ends[word_ids] - lane_offsets).astype(np.uint64)
        lanes = uint64_windows(self.data)[lane_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(lanes + remaining_bytes * GOLDEN_GAMMA),
            sizes_to_offsets(n_lanes)[:-1],
        )

    @cached_property
    def starts_character(self) -> np.ndarray:
        """Boolean mask of the bytes that start a UTF-8 code point."""
        return (self.data & 0xC0) != 0x80

    @cached_property
    def characters(self) -> np.ndarray:
        """The buffer's code points."""
        return np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")

    @cached_property
    def character_edges(self) -> np.ndarray:
        """The code point offset of each text, followed by the total code point count."""
        return sizes_to_offsets(pc.utf8_length(self.texts).to_numpy() + 1)

    def map_characters(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``function`` over all code points using a lookup table, calling it once per distinct code point."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            function(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table.take(self.characters)

    @cached_property
    def _alphabet(self) -> list[int]:
        return [
            *range(128),
            *np.flatnonzero(
                np.bincount(self.characters[self.characters >= 128])
            ).tolist(),
        ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return combined
