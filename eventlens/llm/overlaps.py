"""Pairwise shingle overlaps for one tile of ``A @ A.T``, where ``A`` is the document-by-shingle incidence matrix."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from eventlens.llm.batches import sizes_to_offsets, expand_sizes, split_by_size

# Dense multiplication is cheaper for a column that contributes to at least 1 / _DENSE_THRESHOLD of the tile's cells.
_DENSE_THRESHOLD = 256
_DENSE_COLUMNS_PER_CHUNK = 1024
_CELLS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Block:
    """A row block of the incidence matrix. ``sizes`` includes the shingles omitted for being unique to one row."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    entry_rows: np.ndarray
    entry_shingles: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        shingles = batch["shingles"]
        return cls(
            *(batch[name].to_numpy() for name in ("node", "n_shingles", "copies")),
            entry_rows=np.repeat(
                np.arange(len(batch)), shingles.value_lengths().to_numpy()
            ),
            entry_shingles=shingles.flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.nodes)


def overlap_counts(left: Block, right: Block) -> np.ndarray:
    """Count the shingles that each row of ``left`` shares with each row of ``right``."""
    shingles, columns = np.unique(
        np.concatenate([left.entry_shingles, right.entry_shingles]), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left.entry_rows)])
    right_doc_freqs = np.bincount(right_columns, minlength=len(shingles))
    pair_counts = np.bincount(left_columns, minlength=len(shingles)) * right_doc_freqs
    is_dense = pair_counts * _DENSE_THRESHOLD >= len(left) * len(right)
    counts = np.zeros((len(left), len(right)), np.int32)

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    for start in range(0, n_dense, _DENSE_COLUMNS_PER_CHUNK):
        width = min(_DENSE_COLUMNS_PER_CHUNK, n_dense - start)
        left_matrix = _build_incidence_matrix(
            left, dense_indices[left_columns] - start, width
        )
        right_matrix = _build_incidence_matrix(
            right, dense_indices[right_columns] - start, width
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int32)

    sparse_entries = np.flatnonzero(((pair_counts > 0) & ~is_dense)[left_columns])
    if len(sparse_entries):
        right_rows = right.entry_rows[np.argsort(right_columns)]
        column_starts = sizes_to_offsets(right_doc_freqs)
        for chunk in split_by_size(
            right_doc_freqs[left_columns[sparse_entries]], _CELLS_PER_CHUNK
        ):
            rows = left.entry_rows[sparse_entries[chunk]]
            columns = left_columns[sparse_entries[chunk]]
            entry_indices, offsets = expand_sizes(right_doc_freqs[columns])
            matching_rows = right_rows[column_starts[columns][entry_indices] + offsets]
            np.add.at(
                counts.reshape(-1),
                rows[entry_indices] * len(right) + matching_rows,
                np.int32(1),
            )
    return counts


def tile_links(left: Block, right: Block, min_percent: int) -> np.ndarray:
    """Summarise the tile's similarity edges as ``(node, root, n_links)`` for each row with at least one edge.

    Rows in the same connected component of the tile share a root. An edge counts once per copy of the neighbour.
    For a diagonal tile, ``left`` and ``right`` must be the same object.
    """
    # Jaccard similarity meets the threshold if and only if the scaled overlap reaches this bound.
    bound = min_percent * (left.sizes[:, None] + right.sizes)
    adjacency = overlap_counts(left, right) * np.int64(100 + min_percent) >= bound
    if left is right:
        np.fill_diagonal(adjacency, True)
    left_roots, right_roots = _find_component_roots(adjacency, left.nodes)
    if left is right:
        node_stats = np.column_stack(
            [left.nodes, left_roots, adjacency @ left.copies - left.copies]
        )
    else:
        sides = (left.nodes, left_roots, adjacency @ right.copies), (
            right.nodes,
            right_roots,
            adjacency.T @ left.copies,
        )
        node_stats = np.concatenate([np.column_stack(side) for side in sides])
    return node_stats[node_stats[:, 2] > 0]


def _build_incidence_matrix(
    block: Block, columns: np.ndarray, width: int
) -> np.ndarray:
    """Convert the block to a dense matrix, keeping only the entries whose column is in ``range(width)``."""
    in_range = (columns >= 0) & (columns < width)
    matrix = np.zeros((len(block), width), np.float32)
    matrix[block.entry_rows[in_range], columns[in_range]] = 1
    return matrix


def _find_component_roots(
    adjacency: np.ndarray, left_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label rows and columns with one left node per connected component using BFS, or with -1 if isolated."""
    left_roots = np.full(adjacency.shape[0], -1)
    right_roots = np.full(adjacency.shape[1], -1)
    for start_row in np.flatnonzero(adjacency.any(axis=1)):
        rows = [start_row] if left_roots[start_row] < 0 else []
        while len(rows):
            left_roots[rows] = left_nodes[start_row]
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (right_roots < 0))
            right_roots[columns] = left_nodes[start_row]
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (left_roots < 0))
    return left_roots, right_roots
