"""Quality filtering with a short-circuiting cascade of rules.

A text is dropped by the first rule that rejects it, and later rules are skipped. The rules are first profiled
on a sample and ordered by rejections per unit of cost. The order only affects performance, not which
texts are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from eventlens.llm import measures as m
from eventlens.llm.batches import TextBatch, per_text, slice_batches
from eventlens.llm.documents import text_or_empty

SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` takes one array per entry in ``measures`` and returns a mask of texts to drop."""

    name: str
    measures: Sequence[m.Measure]
    rejects: Callable[..., np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's CPU time on the sample and the indices of the sampled texts it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


TOO_SHORT = Rule("too_short", [m.n_words], lambda words: words < 50)
REPETITIVE = Rule(
    "repetitive",
    [m.n_repeat_words, m.n_words],
    lambda repeated, words: 100 * repeated > 50 * words,
)

# Heuristics for lists, menus, tables and spam, based on Rae et al., "Scaling Language Models" (2021), appendix A.
# Thresholds are looser than the paper's and no word lists are used, so prose in any space-delimited script passes.
PROSE_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        [m.word_chars, m.n_words],
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "symbols",
        [m.n_symbols, m.n_words],
        lambda symbols, words: 100 * symbols > 20 * words,
    ),
    Rule(
        "few_letters",
        [m.n_letters, m.word_chars],
        lambda letters, chars: 100 * letters < 40 * chars,
    ),
    Rule(
        "shouting",
        [m.n_capitals, m.n_letters],
        lambda capitals, letters: 100 * capitals > 50 * letters,
    ),
    Rule(
        "repeated_lines",
        [m.n_dup_lines, m.n_lines],
        lambda repeated, lines: 100 * repeated > 60 * lines,
    ),
    Rule(
        "bullet_list",
        [m.n_bullet_lines, m.n_lines],
        lambda bullets, lines: (lines > 4) & (100 * bullets > 90 * lines),
    ),
    Rule(
        "teasers",
        [m.n_ellipsis_lines, m.n_lines],
        lambda ellipses, lines: (lines > 4) & (100 * ellipses > 50 * lines),
    ),
)


def quality_report(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    measures: Sequence[m.Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``(doc_id, *measures, rejected_by, kept)`` for each row of ``docs``, without shuffling the corpus.

    ``measures`` are reported for every text, in columns named after their functions. ``rejected_by`` names the
    first rule that rejected the text, which may vary between runs if the text fails several rules.

    Null texts are treated as empty, and long texts are not truncated. The verdict depends only on the text, so
    null ids and duplicate rows need no special handling. Empty input produces empty output.
    """
    verdicts = docs.select(
        "doc_id",
        _build_verdict_column(docs, rules, measures, sample_rows).alias("verdict"),
    )
    return verdicts.select("doc_id", "verdict.*").withColumn(
        "kept", col("rejected_by").isNull()
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that ``quality_report`` marks as kept, with all their columns."""
    return docs.filter(
        _build_verdict_column(docs, rules, (), sample_rows)["rejected_by"].isNull()
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleProfile]:
    """Profile each rule in isolation on an executor, using up to ``sample_rows`` texts sampled across the table."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_stats = [{"seconds": 0.0, "rejected": []} for _ in rules]
        for batch in slice_batches(batches):
            for rule, stats in zip(rules, rule_stats, strict=True):
                start_time = time.process_time()
                texts = TextBatch(batch["text"])
                stats["rejected"] += rule.rejects(
                    *(measure(texts) for measure in rule.measures)
                ).tolist()
                stats["seconds"] += time.process_time() - start_time
        if rule_stats:
            yield pa.RecordBatch.from_pylist(
                rule_stats,
                pa.schema({"seconds": pa.float64(), "rejected": pa.list_(pa.bool_())}),
            )

    sample = (
        docs.select("text")
        .sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
        .limit(sample_rows)
    )
    sample = sample.select(make_valid_utf8(text_or_empty()).alias("text")).repartition(
        1
    )
    rule_stats = sample.mapInArrow(
        profile_batches, "seconds DOUBLE, rejected ARRAY<BOOLEAN>"
    ).collect()
    return [
        RuleProfile(rule, seconds, frozenset(np.flatnonzero(rejected).tolist()))
        for rule, (seconds, rejected) in zip(
            rules, rule_stats or [(0.0, [])] * len(rules), strict=True
        )
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by how many of the remaining sampled texts they reject per CPU second.

    A rule that is redundant with earlier ones therefore runs later. Ties go to the cheaper rule.
    """
    remaining, rejected, ordered = list(profiles), set(), []
    while remaining:
        best = max(
            remaining,
            key=lambda p: (
                len(p.rejected - rejected) / max(p.seconds, 1e-9),
                -p.seconds,
            ),
        )
        remaining.remove(best)
        rejected |= best.rejected
        ordered.append(best.rule)
    return ordered


def run_cascade(
    texts: pa.Array, rules: Sequence[Rule], reported_measures: Sequence[m.Measure] = ()
) -> pa.StructArray:
    """Apply the rules in order, computing each measure once and only for texts that are not yet rejected."""
    batch = TextBatch(texts)
    measure_cache = {measure: measure(batch) for measure in reported_measures}
    columns = {measure.__name__: values for measure, values in measure_cache.items()}
    active = np.arange(len(texts))
    rejected_by = np.full(len(texts), None)
    for rule in rules:
        measure_cache |= {
            measure: measure(batch)
            for measure in rule.measures
            if measure not in measure_cache
        }
        rejected = rule.rejects(*(measure_cache[measure] for measure in rule.measures))
        rejected_by[active[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            active, batch = active[~rejected], TextBatch(batch.texts.filter(~rejected))
            measure_cache = {
                measure: values[~rejected] for measure, values in measure_cache.items()
            }
    return pa.record_batch(
        columns | {"rejected_by": pa.array(rejected_by, pa.string())}
    ).to_struct_array()


def _build_verdict_column(
    docs: DataFrame,
    rules: Sequence[Rule],
    measures: Sequence[m.Measure],
    sample_rows: int,
) -> Column:
    cascade = order_rules(profile_rules(docs, rules, sample_rows))
    fields = [
        *(f"{measure.__name__}: BIGINT" for measure in measures),
        "rejected_by: STRING",
    ]
    return per_text(
        lambda texts: run_cascade(texts, cascade, measures),
        f"STRUCT<{', '.join(fields)}>",
    )(text_or_empty())
