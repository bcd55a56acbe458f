import random

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import queries
from eventlens.llm.jaccard import drop_near_duplicates, jaccard_join
from eventlens.llm.overlaps import Block, overlap_counts
from eventlens.operators.skew import SAMPLE_EVERY
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lowercase_ascii,
    edge_case_rows,
    generate_text,
    read_document_rows,
    split_words,
)


def brute_force(
    rows: list[tuple], shingle_size: int = 5, min_percent: int = 80
) -> list[tuple]:
    tokenized_texts = [split_words(lowercase_ascii(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= min_percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for i, row in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in neighbors[node]} - visited:
            visited |= frontier
        doc_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result.append(
            (
                row[0],
                len(shingle_sets[i]),
                min(doc_ids, default=None),
                len(neighbors[i]),
            )
        )
    return result


def near_duplicate_rows() -> list[tuple]:
    """Generate a large near-duplicate cluster, a transitive chain, nested prefixes and a widely shared passage."""
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    words = split_words(generate_text(3, 400))
    texts = [replace_random_words(original, seed, seed % 5) for seed in range(70)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(split_words(passage)[:n_words]) for n_words in range(1, 60, 3)]
    texts += [f"{passage} {generate_text(seed, seed % 30)}" for seed in range(100, 160)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.background
def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_rows(
        queries.ngram_jaccard_join(spark, str(data_dir)),
        brute_force(read_document_rows(data_dir)),
    )


@pytest.mark.background
def test_finds_all_pairs_in_clusters_spanning_many_blocks(spark):
    spark.conf.set(SAMPLE_EVERY, "1")
    assert_rows(
        jaccard_join(documents(spark, near_duplicate_rows()), block_rows=8),
        brute_force(near_duplicate_rows()),
    )


@pytest.mark.background
def test_skipping_tiles_within_component_keeps_same_documents(spark):
    representatives = [
        (doc_id,)
        for doc_id, _, component_id, _ in brute_force(near_duplicate_rows())
        if doc_id == component_id
    ]
    assert_rows(
        drop_near_duplicates(
            documents(spark, near_duplicate_rows()), block_rows=6
        ).select("doc_id"),
        representatives,
    )


@pytest.mark.background
def test_custom_shingle_size_and_threshold_on_random_sets(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=rng.randint(0, 14))))
        for doc_id in range(250)
    ]
    assert_rows(
        jaccard_join(documents(spark, rows), words=2, min_percent=45, block_rows=16),
        brute_force(rows, 2, 45),
    )


@pytest.mark.background
def test_edge_cases_and_similarity_exactly_at_threshold(spark):
    rows = [
        *edge_case_rows(),
        (20, "a b c d e f g h i"),
        (21, "A b c d e f g h"),
        (22, "k l m n o p q r"),
        (23, "k l m n o p q"),
    ]
    expected = brute_force(rows)
    assert expected[-4:] == [
        (20, 5, 20, 1),
        (21, 4, 20, 1),
        (22, 4, 22, 0),
        (23, 3, 23, 0),
    ]
    assert_rows(jaccard_join(documents(spark, rows)), expected)


@pytest.mark.background
def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_overlap_counts_sums_dense_and_sparse_columns():
    rng = random.Random(2)
    shingle_sets = [
        {*rng.sample(range(1500), 400), *rng.sample(range(2000, 9000), 60)}
        for _ in range(150)
    ]

    def make_block(sets: list[set]) -> Block:
        numeric_columns = dict.fromkeys(
            ["node", "n_shingles", "copies"], np.arange(len(sets))
        )
        return Block.of(
            pa.record_batch(numeric_columns | {"shingles": pa.array(map(list, sets))})
        )

    expected = [
        [len(left & right) for right in shingle_sets[70:]] for left in shingle_sets[:70]
    ]
    assert (
        overlap_counts(
            make_block(shingle_sets[:70]), make_block(shingle_sets[70:])
        ).tolist()
        == expected
    )
