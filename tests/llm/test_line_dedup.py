import random

import pytest

from eventlens.llm import queries
from eventlens.llm.line_dedup import remove_repeated_lines
from eventlens.operators.skew import SAMPLE_EVERY
from tests.helpers import assert_rows
from tests.llm.corpus import documents, edge_case_rows, read_document_rows


def brute_force(rows: list[tuple], window_size: int = 3) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        dict.fromkeys(row[:2] for row in rows),
        key=lambda row: (row[0] is None, row[0] or 0),
    ):
        lines = [] if text is None else text.split("\n")
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        removed = set()
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(
                *non_blank_lines[start : start + window_size], strict=True
            )
            removed.update(range(indices[0], indices[-1] + 1) if window in seen else ())
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            sorted(removed),
            None if text is None else deduplicated_text,
        )
    return [results[row[:2]] for row in rows]


def brute_force_of_any_length(rows: list[tuple]) -> list[tuple]:
    """Union the removals for windows of one, two and three lines, which also cover every longer duplicate span."""
    results = []
    for (doc_id, text, *_), *results_by_size in zip(
        rows, *(brute_force(rows, size) for size in (1, 2, 3)), strict=True
    ):
        lines = [] if text is None else text.split("\n")
        removed = {i for _, _, indices, _ in results_by_size for i in indices}
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append(
            (
                doc_id,
                len(lines),
                sorted(removed),
                None if text is None else deduplicated_text,
            )
        )
    return results


pytestmark = pytest.mark.background


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = [
        (doc_id, n_lines, len(removed), text)
        for doc_id, n_lines, removed, text in brute_force_of_any_length(
            read_document_rows(data_dir)
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.line_dedup(spark, str(data_dir)), expected)


def test_detects_duplicate_span_whose_lines_first_occur_separately(spark):
    rows = [
        (1, "a\nx\nb\ny\nc"),
        (2, "top\na\nb\nc\nend"),
        (3, "new\n a\r\n\nb\nc\n\nlast"),
        (4, "a\nb\nother"),
    ]
    expected = [(1, rows[0][1]), (2, rows[1][1]), (3, "new\n\nlast"), (4, rows[3][1])]
    assert_rows(
        remove_repeated_lines(documents(spark, rows), min_lines=3).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_removes_one_and_two_line_duplicates_from_short_documents(spark):
    rows = [
        (1, "a\nb"),
        (2, "a"),
        (3, "top\n\n a\r\n\nb\n\nend"),
        (4, "c\nd\nc"),
        (5, "x\nb\n\na\ny"),
    ]
    expected = [
        (1, [], "a\nb"),
        (2, [0], ""),
        (3, [2, 3, 4], "top\n\n\nend"),
        (4, [2], "c\nd"),
        (5, [1, 3], "x\n\ny"),
    ]
    assert_rows(remove_repeated_lines(documents(spark, rows)).drop("n_lines"), expected)


def test_removes_duplicates_of_any_length_with_hot_key_splitting(spark):
    spark.conf.set(SAMPLE_EVERY, "1")
    rng = random.Random(0)
    lines = ["", "a"] * 20 + [f"line {i}" for i in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 20))))
        for doc_id in range(60)
    ]
    assert_rows(
        remove_repeated_lines(documents(spark, rows)), brute_force_of_any_length(rows)
    )


@pytest.mark.parametrize("width", [1, 2, 3, 5])
def test_low_cardinality_lines_with_hot_key_splitting(spark, width):
    spark.conf.set(SAMPLE_EVERY, "1")
    rng = random.Random(width)
    rows = [
        (doc_id, "\n".join(rng.choices(["", *"aaabcde"], k=rng.randint(0, 20))))
        for doc_id in range(60)
    ]
    assert_rows(
        remove_repeated_lines(documents(spark, rows), min_lines=width),
        brute_force(rows, width),
    )


def test_edge_cases_match_brute_force(spark):
    assert_rows(
        remove_repeated_lines(documents(spark, edge_case_rows()), min_lines=3),
        brute_force(edge_case_rows()),
    )
    assert_rows(
        remove_repeated_lines(documents(spark, edge_case_rows())),
        brute_force_of_any_length(edge_case_rows()),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
