import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from eventlens.llm import queries
from eventlens.llm.bins import (
    PackingPattern,
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from eventlens.llm.packing import tokenize_into_pieces, pack_documents, pack_pieces
from tests.helpers import assert_rows, create_df, in_order
from tests.llm.corpus import documents, edge_case_rows, read_document_rows
from tests.llm.test_tokens import as_bytes, reference_token_ids


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    encoded = reference_token_ids([row[1] for row in rows], queries.word_vocabulary(1))
    return [
        (
            row[0],
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            as_bytes(ids[start : start + capacity]),
        )
        for row, ids in zip(rows, encoded, strict=True)
        for start in range(0, len(ids), capacity)
    ]


def count_gapless_sequences(packed_df, capacity: int) -> int:
    lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return len(lengths)


def expand_bin_patterns(patterns: list[PackingPattern]) -> list[list[int]]:
    return [
        [size for size, count in pattern.contents for _ in range(count)]
        for pattern in patterns
        for _ in range(pattern.bins)
    ]


def min_bin_count(items: list[int], capacity: int) -> int:
    @cache
    def search(remaining: tuple, loads: tuple) -> int:
        if not remaining:
            return len(loads)
        choices = {
            (*loads[:i], *loads[i + 1 :], load + remaining[0])
            for i, load in enumerate((*loads, 0))
        }
        return min(
            search(remaining[1:], tuple(sorted(choice)))
            for choice in choices
            if choice[-1] <= capacity
        )

    return search(tuple(sorted(items, reverse=True)), ())


@pytest.mark.background
def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark, data_root):
    data_dir = data_root / "sf0.01"
    packed_df = queries.best_fit_packing(spark, str(data_dir))
    pieces = reference_chunks(read_document_rows(data_dir), 4096)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= 1.01 * sum(piece[3] for piece in pieces) / 4096
    )


@pytest.mark.background
def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [*edge_case_rows(), (20, "a " * 255), (21, "a " * 256)]
    docs = documents(spark, rows)
    vocabulary = queries.word_vocabulary(1)
    expected = reference_chunks(rows, 256)
    assert [piece[:4] for piece in expected[-3:]] == [
        (20, 0, 0, 256),
        (21, 0, 0, 256),
        (21, 1, 256, 1),
    ]
    assert_rows(tokenize_into_pieces(docs, vocabulary, 256), expected)
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in pack_documents(docs, vocabulary, 256).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens], strict=True
        )
    ]
    assert in_order(actual) == in_order((piece[0], piece[4]) for piece in expected)


@pytest.mark.background
def test_skewed_lengths_empty_input_and_oversized_pieces(spark):
    schema = "doc_id BIGINT, piece INT, length BIGINT, offset STRING, before STRING"
    pieces = create_df(
        spark,
        [(7, 0, 3, "x", "y")] * 900 + [(n, 0, 1, "x", "y") for n in range(300)],
        schema,
    )
    assert count_gapless_sequences(pack_pieces(pieces, 10), 10) == 300
    assert pack_documents(documents(spark, []), queries.word_vocabulary(1)).isEmpty()
    with pytest.raises(ValueError, match="900 pieces"):
        pack_pieces(pieces, 2)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_item_counts = random.Random(0), set()
    for _ in range(1500):
        capacity = rng.randint(8, 40)
        items = [
            rng.randint(rng.choice([1, capacity // 4]), capacity * 2 // 3)
            for _ in range(rng.randint(1, 9))
        ]
        fixed, remaining = reduce_by_dominance(Counter(items), capacity)
        assert len(expand_bin_patterns(fixed)) + min_bin_count(
            list(remaining.elements()), capacity
        ) == min_bin_count(items, capacity)
        packed = expand_bin_patterns(plan_packing(Counter(items), capacity))
        assert sorted(item for bin_items in packed for item in bin_items) == sorted(
            items
        )
        assert max(map(sum, packed)) <= capacity
        fixed_item_counts |= set(map(len, expand_bin_patterns(fixed)))
    assert fixed_item_counts == {1, 2, 3}


def test_dominance_reduction_can_use_fewer_bins_than_best_fit_alone():
    histogram = Counter([45, 44, 30, 28, 27, 25])
    assert (
        len(expand_bin_patterns(plan_packing(histogram, 100))),
        len(expand_bin_patterns(best_fit_decreasing(histogram, 100))),
    ) == (2, 3)


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        items, loads = rng.choices(rng.sample(range(1, 31), 6), k=60), []
        for item in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + item <= 30), default=0)
            loads = [
                *(Counter(loads) - Counter([best_load])).elements(),
                best_load + item,
            ]
        assert sorted(
            map(sum, expand_bin_patterns(best_fit_decreasing(Counter(items), 30)))
        ) == sorted(loads)


def test_plan_size_is_bounded_for_large_piece_counts():
    patterns = plan_packing(
        {length: 10**12 // length for length in range(1, 4097)}, 4096
    )
    assert sum(len(pattern.contents) for pattern in patterns) < 50_000
