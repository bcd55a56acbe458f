"""Content-defined segmentation that places identical byte windows in segments with the same key.

A window's anchor is its minimizer: the n-gram with the smallest hash, which depends only on the window's content.
Adjacent windows usually share an anchor, and a segment is a run of such windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from eventlens.llm.batches import GOLDEN_GAMMA, TextBatch, uint64_windows, mix64

_WINDOWS_PER_CHUNK = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_PARTS_PER_SPLIT = 6


class Segments(NamedTuple):
    """Segment metadata as parallel arrays. ``anchors`` exceeds 1 where periodic text repeats a key consecutively."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into keyed segments using a sliding window of ``window`` bytes.

    Without a ``stride``, the key is the anchor's hash. With one, each segment has at most ``stride`` windows,
    and the key is the hash of all bytes common to such windows, which makes it more selective.
    With a stride of 1, the whole window is hashed.
    """

    window: int
    stride: int | None = None

    @property
    def gram(self) -> int:
        return 32 if self.window >= 64 else 8

    @property
    def grams_per_window(self) -> int:
        return self.window - self.gram + 1

    def finer(self) -> Self:
        return replace(
            self, stride=-(-(self.stride or self.grams_per_window) // _PARTS_PER_SPLIT)
        )

    def cut(self, texts: pa.Array) -> Segments:
        """Split ``texts`` into segments so that every window belongs to exactly one segment."""
        return Segments(
            *np.concatenate(
                [np.empty((len(Segments._fields), 0), np.int64), *self._blocks(texts)],
                axis=1,
            )
        )

    def _blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        batch = TextBatch(texts)
        window_ends = batch.edges[1:] - self.window
        text_bounds = np.concatenate([batch.edges, window_ends])
        for base in range(0, len(batch.data) - self.window, _WINDOWS_PER_CHUNK):
            data = batch.data[base : base + _WINDOWS_PER_CHUNK + self.window - 1]
            hashes, anchors = self._anchors(data)
            is_boundary = np.diff(anchors, prepend=-1) != 0
            if self.stride:
                is_boundary |= (
                    anchors - np.arange(len(anchors)) + 1
                ) % self.stride == 0
            is_boundary[
                text_bounds[(text_bounds >= base) & (text_bounds < base + len(anchors))]
                - base
            ] = True

            starts = np.flatnonzero(is_boundary)
            counts = np.diff(starts, append=len(anchors))
            text_indices = np.searchsorted(batch.edges, base + starts, "right") - 1
            in_bounds = base + starts < window_ends[text_indices]
            if in_bounds.any():
                starts = starts[in_bounds]
                counts = counts[in_bounds]
                text_indices = text_indices[in_bounds]
                keys = (
                    self._core_hashes(data, starts, anchors[starts])
                    if self.stride
                    else hashes[anchors[starts]]
                )
                yield self._merge_periods(
                    text_indices,
                    base + starts - batch.edges[text_indices],
                    counts,
                    keys.view(np.int64),
                )

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's hash and each window's anchor position, breaking ties by leftmost position."""
        hashes = mix64(uint64_windows(data)[:-7].copy())
        width = 8
        while width < self.gram:
            hashes = (
                hashes[:-width] * (GOLDEN_GAMMA + np.uint64(width)) + hashes[width:]
            )
            width *= 2
        rolling_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < self.grams_per_window:
            step = min(width, self.grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        return hashes, (rolling_min & _LOW_32_BITS_MASK).view(np.int64)

    def _core_hashes(
        self, data: np.ndarray, starts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Hash the bytes shared by all windows whose distance to their anchor falls in the same stride bucket."""
        min_distance = (anchors - starts) // self.stride * self.stride
        max_distance = np.minimum(min_distance + self.stride, self.grams_per_window) - 1
        core_ranges = np.column_stack(
            [anchors - min_distance, anchors - max_distance + self.window, min_distance]
        ).tolist()
        return np.array(
            [
                xxhash.xxh3_64_intdigest(data[start:end], seed)
                for start, end, seed in core_ranges
            ],
            np.uint64,
        )

    def _merge_periods(
        self,
        text_indices: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Merge adjacent same-key segments, up to a length limit, so that ``aaa...`` is not split at every byte."""
        group_keys = np.stack([text_indices, keys, starts // self.grams_per_window])
        run_starts = np.flatnonzero(
            np.concatenate(
                [[True], (group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0)]
            )
        )
        lengths = np.add.reduceat(counts, run_starts) + self.window - 1
        return np.stack(
            [
                text_indices[run_starts],
                starts[run_starts],
                lengths,
                keys[run_starts],
                np.diff(run_starts, append=len(keys)),
            ]
        )
