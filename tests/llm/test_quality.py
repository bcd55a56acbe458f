from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from eventlens.llm import measures, queries
from eventlens.llm.quality import (
    PROSE_RULES,
    Rule,
    RuleProfile,
    drop_low_quality,
    order_rules,
    profile_rules,
    quality_report,
    run_cascade,
)
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_document_rows,
    split_words,
)

BASIC_METRICS = [
    measures.n_words,
    measures.word_chars,
    measures.n_symbols,
    measures.n_dup_lines,
    measures.n_repeat_words,
]


def basic_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.mark.background
def test_query_matches_brute_force_counts_and_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = queries.quality_rules(spark, str(data_dir))
    expected_counts = [
        (doc_id, *basic_counts(text))
        for doc_id, text, *_ in read_document_rows(data_dir)
    ]
    assert_rows(
        result.drop("kept"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_counts],
    )
    labelled = result.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    ).collect()
    assert not any(row.kept and row.base_failed for row in labelled)
    assert (
        np.mean([row.kept == row.quality for row in labelled if not row.base_failed])
        > 0.99
    )


@pytest.mark.background
def test_report_and_filter_handle_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    report = quality_report(docs, measures=BASIC_METRICS)
    expected = [
        (
            doc_id,
            *basic_counts(text),
            len(set(split_words(text))) >= 50 and text.islower(),
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows(report.drop("rejected_by"), expected)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and "Exchange" not in physical_plan(
        filtered_df
    )
    assert_rows(filtered_df.select("doc_id"), [row[:1] for row in expected if row[-1]])


@pytest.mark.background
def test_empty_input_empty_rules_and_invalid_utf8(spark):
    assert quality_report(documents(spark, [])).isEmpty()
    assert drop_low_quality(documents(spark, [(1, "x")]), []).count() == 1
    invalid_df = documents(spark, [(1, "x")]).withColumn(
        "text", unhex(lit("61FF2062")).cast("string")
    )
    assert_rows(
        quality_report(invalid_df, measures=[measures.n_letters]).select(
            "n_letters", "kept"
        ),
        [(2, False)],
    )


@pytest.mark.background
def test_rules_are_profiled_on_a_bounded_sample(spark):
    docs = documents(
        spark, [(n, generate_text(n, 10 if n % 2 else 60)) for n in range(400)]
    )
    profiles = {
        profile.rule.name: profile
        for profile in profile_rules(docs, PROSE_RULES, sample_rows=100)
    }
    assert (
        25 < len(profiles["too_short"].rejected) < 75
        and not profiles["symbols"].rejected
    )
    assert order_rules(list(profiles.values()))[0].name == "too_short"


# Synthetic low-quality texts, keyed by the rule that each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{generate_text(1, 26, line_words=7)} {generate_text(2, 48)} {generate_text(1, 26)}",
    "odd_word_length": generate_text(1, 600, line_words=6).replace(" ", ""),
    "symbols": generate_text(1, 100).replace(" ", " | "),
    "few_letters": generate_text(1, 100, letters="0123456789"),
    "shouting": generate_text(1, 100).upper(),
    "repeated_lines": "\n".join(
        [generate_text(1, 100, line_words=100), *["menu", "home"] * 5]
    ),
    "bullet_list": "- " + generate_text(1, 100).replace("\n", "\n• "),
    "teasers": generate_text(1, 100).replace("\n", "...\n"),
}


@pytest.mark.parametrize("rules", [PROSE_RULES, PROSE_RULES[::-1]])
def test_each_rule_rejects_its_low_quality_text_regardless_of_order(rules):
    boundary_texts = [
        generate_text(1, 50),
        f"{generate_text(1, 25, line_words=7)} {generate_text(2, 50)} {generate_text(1, 25)}",
        generate_text(1, 90, "абвгдеж"),
    ]
    results = run_cascade(
        pa.array([*LOW_QUALITY_TEXTS.values(), *boundary_texts]), rules
    )
    assert results.field("rejected_by").to_pylist() == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        None,
    ]


def test_later_rules_skip_rejected_texts():
    evaluated_texts = []

    def spy(batch):
        evaluated_texts.extend(batch.texts.to_pylist())
        return measures.n_words(batch)

    rules = [
        Rule("one_word", [measures.n_words], lambda n_words: n_words < 2),
        Rule("never", [spy], lambda n_words: n_words < 0),
    ]
    run_cascade(pa.array(["a", "b c", "d"]), rules)
    assert evaluated_texts == ["b c"]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    stats = {
        "dear": (10, range(50)),
        "cheap": (1, range(20)),
        "redundant": (1, range(19)),
        "idle": (0.1, ()),
    }
    profiles = [
        RuleProfile(Rule(name, [], bool), seconds, frozenset(rows))
        for name, (seconds, rows) in stats.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "cheap",
        "dear",
        "idle",
        "redundant",
    ]
