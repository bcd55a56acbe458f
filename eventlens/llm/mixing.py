"""Weighted source mixing with a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled, concatenated, reshuffled for additional epochs as needed, and split into
blocks with a fixed word count. The schedule assigns a source to each slot of the training stream: van der
Corput points are mapped through the sources' cumulative weights, so that the target proportions hold for every
contiguous range of the stream as well as overall. A slot's rank within its source is the index of the
block assigned to it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    when,
    xxhash64,
    zeroifnull,
)

from eventlens.llm.documents import WORD_PATTERN, row_key, take_rows, text_or_empty
from eventlens.llm.offsets import shuffled_offsets
from eventlens.operators.skew import skew_aware_join
from eventlens.operators.timeline import Timeline
from eventlens.session import ScratchTables

# Bucket size, in points, used to turn the range join between points and sources into an equi-join.
_CELL_POINTS = 4096


def cycling_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources in code-point order, with the null source last."""
    return array(*map(lit, weights))[(col("source_rank") % len(weights)).cast("int")]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name, where ``None`` matches the null source."""
    return coalesce(
        *[
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ],
        lit(default),
    )


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. ``rows`` has one row per input row; ``nth`` is its row id and join key to ``spans``."""

    docs: DataFrame
    rows: DataFrame
    sources: DataFrame
    spans: DataFrame

    def stream(self) -> DataFrame:
        """Return the training stream as ``(slot, offset, source, doc_id, epoch, first_word, n_words)``.

        Each row places ``n_words`` words of a document, starting at ``first_word``, at word ``offset`` of the
        block in ``slot``. Slots are numbered consecutively from 0. Only a source's last block may be partial.
        """
        return self.spans.select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per input row, with all counts in words."""
        sampled_words = self.spans.groupBy("nth").agg(F.sum("n_words").alias("taken"))
        return self.rows.join(sampled_words, "nth", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows with all their columns, once per occurrence in the stream.

        A document truncated by the end of its source's last block is included if at least half of it is used.
        """
        epoch_usage = self.spans.groupBy("row_key", "nth", "epoch", "size").agg(
            F.sum("n_words").alias("taken")
        )
        repeats = epoch_usage.groupBy("row_key").agg(
            count_if(2 * col("taken") >= col("size")).alias("repeats")
        )
        return take_rows(self.docs, row_key("source"), repeats)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to the sources by ``weight``.

    ``weight`` is an expression over ``source``, ``source_rank`` and ``source_size``, such as ``named_weights``
    or ``F.pow("source_size", 0.5)``; null and negative weights count as 0. Targets are capped at ``max_epochs``
    times the source size, and the excess is redistributed by weight. Each source contributes exactly its target,
    rounded to the nearest word. The mix is deterministic for a given ``seed``, regardless of input partitioning.

    A null source is treated as a separate source. A null or blank text has size 0 and is never sampled; a long
    text spans several blocks. Rows with null ids and duplicate rows each count. Empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be positive"
        )
    source = col("source").cast("string")
    doc_sizes = docs.select(
        "doc_id",
        source.alias("source"),
        coalesce(concat(lit("0"), source), lit("1")).alias("source_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        row_key("source").alias("row_key"),
        monotonically_increasing_id().alias("nth"),
    )
    with ScratchTables() as scratch:
        doc_sizes = scratch.save(doc_sizes)
        source_sizes = scratch.save(
            doc_sizes.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        ranked = _with_prefix_sum(source_sizes, "source_rank", lit(1))
        weighted = scratch.save(
            ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        )
        targets = (
            weighted.withColumn(
                "target", _target_word_count(weighted, share, max_epochs)
            )
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn(
                "n_blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
            )
        )
        sources = scratch.keep(
            _with_prefix_sum(targets, "first_point", col("n_blocks"))
        )
        rows = scratch.keep(
            skew_aware_join(
                doc_sizes,
                sources.drop("source"),
                ["source_key"],
                row_id="nth",
                how="inner",
            )
        )
    spans = _blocks(rows, block_words, seed).join(
        schedule_blocks(sources), ["source_rank", "block"]
    )
    return MixPlan(
        docs, rows, sources.select("source", "source_size", "weight", "target"), spans
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return ``(slot, source_rank, block)`` for sources that each cover ``n_blocks`` points from ``first_point``.

    Scaled to a power of two, the van der Corput sequence visits every integer point once, so each source gets
    exactly ``n_blocks`` slots. Points beyond the last source are skipped. Ranks are computed in closed form,
    so a source's slots are never sorted or shuffled into a single partition.
    """
    n_slots = sources.agg(zeroifnull(F.sum("n_blocks"))).first()[0]
    bits = max(n_slots - 1, 1).bit_length()

    def count_preceding_below(bound: str) -> str:
        """Build a SQL expression that counts the points before index ``id`` that are less than ``bound``.

        For each set bit of ``id``, the smaller ids that first differ at that bit map to evenly spaced points.
        """
        spacings = [(bit, 1 << (bits - bit)) for bit in range(bits)]
        counts = (
            f"getbit(id, {bit}) * (({bound} - point % {gap // 2} + {gap - 1}) div {gap})"
            for bit, gap in spacings
        )
        return f"({' + '.join(counts)})"

    bit_reversed_id = " + ".join(
        f"shiftleft(bigint(getbit(id, {bit})), {bits - 1 - bit})" for bit in range(bits)
    )
    points = sources.sparkSession.range(1 << bits).selectExpr(
        "id", f"{bit_reversed_id} AS point"
    )
    source_buckets = sources.filter("n_blocks > 0").selectExpr(
        "source_rank",
        "first_point",
        "first_point + n_blocks AS end_point",
        f"explode(sequence(first_point div {_CELL_POINTS}, (first_point + n_blocks - 1) div {_CELL_POINTS})) AS cell",
    )
    return (
        points.withColumn("cell", expr(f"point div {_CELL_POINTS}"))
        .join(source_buckets, "cell")
        .filter("point >= first_point AND point < end_point")
        .selectExpr(
            f"{count_preceding_below(str(n_slots))} AS slot",
            "source_rank",
            f"{count_preceding_below('end_point')} - {count_preceding_below('first_point')} AS block",
        )
    )


def _with_prefix_sum(sources: DataFrame, output_col: str, amount: Column) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` over the sources, computed in chunks if there are many."""
    totals = Timeline.of(sources, [], ["source_key"]).running(
        inclusive=False, **{output_col: (F.sum, amount)}
    )
    return totals.rows.withColumn(output_col, zeroifnull(output_col))


def _target_word_count(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * max_epochs
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * level >= cap
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            return least(cap.cast("double"), col("weight") * level)
        level = max(
            level, (share * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source into blocks up to its quota, returning one row per document span in a block."""
    doc_epochs = docs.filter("size > 0 AND quota > 0").selectExpr(
        *(
            "nth",
            "row_key",
            "doc_id",
            "size",
            "source",
            "source_rank",
            "source_size",
            "quota",
        ),
        "explode(sequence(0L, (quota - 1) div source_size)) AS epoch",
    )
    sort_hash = xxhash64("row_key", "epoch", lit(seed))
    return (
        shuffled_offsets(
            doc_epochs,
            ["source_rank", "epoch"],
            sort_hash,
            tie_break="nth",
            amount=col("size"),
        )
        .withColumn("start", expr("epoch * source_size + before"))
        .filter("start < quota")
        .withColumn("end", expr("least(start + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("cut", expr(f"greatest(start, block * {block_words})"))
        .withColumns(
            {
                "offset": col("cut") % block_words,
                "first_word": col("cut") - col("start"),
                "n_words": expr(f"least(end, (block + 1) * {block_words}) - cut"),
            }
        )
    )
