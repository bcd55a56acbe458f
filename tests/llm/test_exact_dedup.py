import hashlib

import duckdb
import pyarrow as pa
import pytest

from eventlens.llm import queries
from eventlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows, assert_same_table, physical_plan
from tests.llm.corpus import documents, lowercase_ascii, edge_case_rows

pytestmark = pytest.mark.background


def brute_force(rows: list[tuple], select_keep_id) -> list[tuple]:
    result, kept_texts = [], set()
    for doc_id, text, *_ in rows:
        group_ids = [
            other_id
            for other_id, other_text, *_ in rows
            if lowercase_ascii(other_text) == lowercase_ascii(text)
        ]
        keep_id = select_keep_id(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        is_kept = doc_id == keep_id and lowercase_ascii(text) not in kept_texts
        kept_texts |= {lowercase_ascii(text)} if is_kept else set()
        result.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                is_kept,
                hashlib.sha256(lowercase_ascii(text).encode()).hexdigest(),
            )
        )
    return result


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
        expected = pa.table(conn.sql(queries.EXACT_DEDUP_SQL))
    assert_same_table(queries.exact_dedup(spark, str(data_dir)).toArrow(), expected)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_keeps_exactly_one_row_per_group_on_edge_cases(spark, keep, choose):
    docs = documents(spark, edge_case_rows())
    expected = brute_force(edge_case_rows(), choose)
    assert_rows(find_exact_duplicates(docs, keep=keep, fold_case=True), expected)
    deduplicated = drop_exact_duplicates(docs, keep=keep, fold_case=True)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), [row[:1] for row in expected if row[3]])
    assert deduplicated.exceptAll(docs).isEmpty()


def test_case_folding_is_ascii_only_and_opt_in(spark):
    docs = documents(spark, [(1, "Äb"), (2, "ÄB"), (3, "äb")])
    assert_rows(
        find_exact_duplicates(docs, fold_case=True).select("doc_id", "keep_id"),
        [(1, 1), (2, 1), (3, 3)],
    )
    assert drop_exact_duplicates(docs).count() == 3


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # A published MD5 collision: the two strings differ in one letter.
    first = "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    second = first.replace("4hAc", "4hEc")
    assert hashlib.md5(first.encode()).digest() == hashlib.md5(second.encode()).digest()
    docs = documents(spark, [(1, first), (2, second), (3, second)])
    assert_rows(
        find_exact_duplicates(docs).select("doc_id", "keep_id", "group_size"),
        [(1, 1, 1), (2, 2, 2), (3, 2, 2)],
    )
    assert_rows(drop_exact_duplicates(docs).select("doc_id"), [(1,), (2,)])


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_drop_duplicates_uses_partial_aggregation_and_one_shuffle(spark):
    plan = physical_plan(drop_exact_duplicates(documents(spark, edge_case_rows())))
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan
