from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from eventlens.llm.batches import rebatch_by_key
from eventlens.llm.documents import read_documents
from eventlens.session import checkpoint
from tests.helpers import assert_rows, rows_of
from tests.llm import test_exact_dedup, test_jaccard
from tests.llm.corpus import documents, edge_case_rows, split_words
from tests.llm.test_packing import count_gapless_sequences, reference_chunks

STAGES = dict(corpus_pipeline.STAGES)

# Document IDs that each filter retains when run on the full set of edge-case rows.
EDGE_CASE_RETAINED_IDS = {
    "quality_rules": [None, None, 1, 1, 6, 6, 7],
    "exact_dedup": [None, 2, 4, 5, 6, 6, 7, 8, 9, -(2**63), 2**63 - 1],
    "near_dedup": [None, None, 1, 3, 4, 5, 6, 6, 7, 8, 9, -(2**63), 2**63 - 1],
}


@pytest.mark.background
def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_documents(spark, data_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = checkpoint(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes and set(rows_of(result)) < set(
            rows_of(docs)
        )
        docs = result
        stage_outputs.append(rows_of(result))
    filtered, exact_deduped, near_deduped, mixed = stage_outputs

    assert [row[0] for row in exact_deduped] == [
        row[0] for row in test_exact_dedup.brute_force(filtered, max) if row[3]
    ]
    assert {row[0] for row in near_deduped} == {
        row[2] for row in test_jaccard.brute_force(exact_deduped)
    }
    assert max(Counter(mixed).values()) == 3
    word_counts = [
        sum(len(split_words(row[1])) for row in rows) for rows in (mixed, near_deduped)
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.1)

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length"),
        [piece[:4] for piece in reference_chunks(mixed, 4096)],
    )
    assert count_gapless_sequences(packed_df, 4096)


@pytest.mark.background
@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    docs = documents(spark, edge_case_rows())
    result = checkpoint(STAGES[name](spark, docs, str(tmp_path)))
    if name == "best_fit_packing":
        assert result.filter("piece = 0").count() == len(edge_case_rows())
    else:
        assert result.dtypes == docs.dtypes and set() < set(rows_of(result)) <= set(
            rows_of(docs)
        )
    if name in EDGE_CASE_RETAINED_IDS:
        assert_rows(
            result.select("doc_id"),
            [(doc_id,) for doc_id in EDGE_CASE_RETAINED_IDS[name]],
        )


@pytest.mark.background
def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_rebatch_splits_only_at_key_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [1, 2], [3], [3, 4, 4], [5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1] * 4,
        [2],
        [3, 3],
        [4, 4],
        [5],
    ]
