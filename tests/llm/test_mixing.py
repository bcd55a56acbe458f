from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from eventlens.llm import queries
from eventlens.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    schedule_blocks,
)
from eventlens.operators.skew import SAMPLE_EVERY
from tests.helpers import assert_rows, create_df, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_document_rows,
    split_words,
)

pytestmark = pytest.mark.background


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(usage, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source], source)
        for doc_id, text, _, source in rows
    ]
    assert_rows(usage.drop("taken"), expected)
    for row in usage.collect():
        epochs = row.target / max(row.source_size, 1)
        assert row.size * int(epochs) <= row.taken <= row.size * min(int(epochs) + 1, 3)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_query_meets_target_for_every_source(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_meets_targets(
        queries.source_mixing(spark, str(data_dir)), read_document_rows(data_dir)
    )


def test_edge_cases_with_capped_sources(spark):
    spark.conf.set(SAMPLE_EVERY, "1")
    assert_meets_targets(
        mix_sources(
            documents(spark, edge_case_rows()), cycling_weights(5, 2, 1)
        ).usage(),
        edge_case_rows(),
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 10), None, "a"),
            (2, generate_text(2, 100), None, "b"),
            (3, generate_text(3, 890), None, "c"),
        ],
    )
    mix = mix_sources(docs, cycling_weights(5, 2, 1), block_words=16)
    assert_rows(
        mix.usage().select("doc_id", "target", "taken"),
        [(1, 30.0, 30), (2, 300.0, 300), (3, 670.0, 670)],
    )
    assert mix.documents().columns == docs.columns
    assert_rows(mix.documents().groupBy("doc_id").count(), [(1, 3), (2, 3), (3, 1)])


def test_stream_has_full_blocks_and_is_deterministic_per_seed(spark):
    rows = [
        (i, generate_text(i, 5 + i % 50), None, ["web", "web", None, "spam"][i % 4])
        for i in range(200)
    ]

    def collect_stream(n_partitions: int, seed: int) -> list[tuple]:
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
        docs = documents(spark, rows[:: (-1) ** n_partitions], n_partitions)
        return rows_of(
            mix_sources(
                docs, named_weights({"web": 1, None: 1}), block_words=32, seed=seed
            ).stream()
        )

    spans = collect_stream(3, seed=1)
    words_per_slot = defaultdict(int)
    for slot, offset, source, doc_id, _, first_word, n_words in spans:
        assert (
            offset == words_per_slot[slot]
            and source != "spam"
            and first_word + n_words <= 5 + doc_id % 50
        )
        words_per_slot[slot] += n_words
    assert (
        list(words_per_slot) == list(range(len(words_per_slot)))
        and sum(count != 32 for count in words_per_slot.values()) <= 2
    )
    assert spans == collect_stream(2, seed=1) != collect_stream(3, seed=2)


def test_schedule_assigns_consecutive_slots_and_keeps_every_prefix_proportional(spark):
    block_counts = [5000, 0, 1, 2700, 1300]
    sources = create_df(
        spark,
        zip(range(5), accumulate(block_counts, initial=0), block_counts),
        "source_rank INT, first_point BIGINT, n_blocks BIGINT",
    )
    scheduled_counts = [0] * 5
    for expected_slot, (slot, source, block) in enumerate(
        rows_of(schedule_blocks(sources))
    ):
        assert (slot, block) == (expected_slot, scheduled_counts[source])
        scheduled_counts[source] += 1
        assert all(
            abs(count - (slot + 1) * total / sum(block_counts)) < 5
            for count, total in zip(scheduled_counts, block_counts, strict=True)
        )
    assert scheduled_counts == block_counts


def test_empty_input_or_blank_text_produces_empty_mix(spark):
    assert mix_sources(documents(spark, []), cycling_weights(1)).usage().isEmpty()
    assert_rows(
        mix_sources(documents(spark, [(1, " ")]), cycling_weights(1)).usage(),
        [(1, 0, 0, 0.0, 0, None)],
    )
