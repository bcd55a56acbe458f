"""Two-stage suffix sorting for one shard of text.

Only S-type suffixes (those smaller than their successors) are sorted by comparison. The order of the L-type
suffixes is induced from them in one scan over the first-byte buckets (Itoh and Tanaka, "An Efficient Method
for in Memory Construction of Suffix Arrays", 1999; Ko and Aluru, 2003).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventlens.llm.batches import sizes_to_offsets

_COMPARISONS_PER_CHUNK = 1 << 13


def sort_suffixes(data: np.ndarray, is_selected: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions flagged in ``is_selected``, sorted by the first ``depth`` bytes of their suffixes.

    Suffixes that share those bytes are adjacent, in unspecified order.
    """
    is_s_type = _s_type_mask(data)
    positions = np.flatnonzero(_with_inducers(is_selected, is_s_type))
    needs_direct_sort = is_s_type[positions]
    s_positions = positions[needs_direct_sort]
    is_induced = np.zeros(len(data) + 1, bool)
    is_induced[positions[~needs_direct_sort]] = True

    # Within each bucket, the induced L-type suffixes sort before the S-type suffixes.
    bucket_offsets = sizes_to_offsets(np.bincount(data[positions], minlength=256))
    s_offsets = sizes_to_offsets(np.bincount(data[s_positions], minlength=256))
    s_positions = s_positions[np.argsort(data[s_positions], kind="stable")]
    prefixes = _prefixes(data, depth)
    suffix_array = np.empty(len(positions), np.int64)
    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        """Append the L-type predecessors of these sorted suffixes to their buckets."""
        predecessors = successors[is_induced[successors - 1]] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        suffix_array[
            (bucket_heads - sizes_to_offsets(counts)[:-1])[data[predecessors]]
            + np.arange(len(predecessors))
        ] = predecessors
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        s_bucket = s_positions[s_offsets[byte] : s_offsets[byte + 1]]
        s_bucket = s_bucket[
            np.argsort(prefixes[s_bucket].view(f"V{depth}").ravel(), kind="stable")
        ]
        suffix_array[cursor : bucket_offsets[byte + 1]] = s_bucket
        induce(s_bucket)
    return suffix_array[is_selected[suffix_array]]


def adjacent_lcp_lengths(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair of suffixes, capped at ``depth``.

    Every suffix in ``suffix_array`` must be at least ``depth`` bytes long.
    """
    prefixes = _prefixes(data, depth)
    lengths = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for start in range(0, len(lengths), _COMPARISONS_PER_CHUNK):
        rows = prefixes[suffix_array[start : start + _COMPARISONS_PER_CHUNK + 1]]
        is_mismatch = np.ones((len(rows) - 1, depth + 1), bool)
        np.not_equal(rows[:-1], rows[1:], out=is_mismatch[:, :depth])
        lengths[start : start + _COMPARISONS_PER_CHUNK] = is_mismatch.argmax(axis=1)
    return lengths


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. A run of equal bytes is S-type if the next byte is larger; the last run is L-type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _with_inducers(is_selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask from each selected position through the first S-type position at or after it."""
    positions = np.arange(len(is_selected), dtype=np.int32)
    last_selected = np.maximum.accumulate(np.where(is_selected, positions, -1))
    last_s_type = np.maximum.accumulate(np.where(is_s_type, positions, -1))
    return last_selected > np.concatenate([[-1], last_s_type])[:-1]
