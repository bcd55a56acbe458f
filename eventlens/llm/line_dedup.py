"""Corpus-wide deduplication of lines and runs of lines, using only built-in Spark functions.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003): the minimum of every window of ``width`` line hashes is
   selected as a fingerprint. Two texts that share a run of that length also share a fingerprint in it.
2. Positions are joined on fingerprint. A full self-join would be quadratic for a frequent line, so each
   position is only joined to the first occurrence that was selected by an identical window.
3. Each match is extended from the fingerprint in both directions while the lines are equal.
4. The later occurrence in every match of at least ``width`` lines is removed. A position has ``width - 1`` lines
   of context on each side; longer runs are the union of their fingerprints' matches, so the cost stays linear.
5. An isolated duplicate line does not fill a window, so lines are also deduplicated by hash, keeping only
   the first occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    forall,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from eventlens.llm.documents import doc_id_sort_key, row_key, text_or_empty
from eventlens.operators.skew import skew_aware_join
from eventlens.session import ScratchTables

_WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, *, min_lines: int | None = None
) -> DataFrame:
    """Remove duplicate lines, returning ``(doc_id, n_lines, removed_lines, text)`` for each row of ``docs``.

    A line is removed if it is part of a run of one or more lines that also starts earlier: in a document with a
    smaller id, or earlier in the same document. Lines are split on ``\\n`` and trimmed before comparison. Blank
    lines are ignored when matching, but are removed if they fall inside a duplicate run. ``removed_lines`` lists
    the zero-based numbers of the removed lines, and ``text`` is the remaining text. If ``min_lines`` is set, the
    run must have at least that many lines, which preserves short repeats such as closing braces in source code.

    A null text stays null and has no lines; an empty text stays empty. Long texts are not truncated. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and get the same result. Empty input produces empty output.
    """
    if min_lines is not None and min_lines < 1:
        raise ValueError("min_lines must be positive")
    texts = docs.select(
        "doc_id", col("text").cast("string"), row_key().alias("row_key")
    )
    width = min_lines or 2
    with ScratchTables() as scratch:
        hashed_docs = scratch.save(_hash_lines(texts))
        fingerprints = scratch.save(_select_fingerprints(hashed_docs, width))
        repeated_fingerprints = scratch.save(
            _find_repeated_fingerprints(fingerprints, width)
        )
        duplicates = _find_duplicate_runs(
            _match_to_first_occurrence(repeated_fingerprints), width
        )
        if min_lines is None:
            duplicates = duplicates.unionByName(_find_duplicate_lines(hashed_docs))
        line_numbers = sort_array(collect_set("line"))
        deletions = scratch.keep(
            duplicates.groupBy("row_key").agg(line_numbers.alias("removed_lines"))
        )

    lines = col("lines")
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    # Force a sort-merge join: the deletions grow with the corpus and must not be broadcast.
    return (
        skew_aware_join(texts, deletions.hint("merge"), ["row_key"], row_id="doc_id")
        .withColumns(
            {
                "lines": split("text", "\n"),
                "removed_lines": coalesce("removed_lines", array()),
            }
        )
        .select(
            "doc_id",
            zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
            "removed_lines",
            when(
                lines.isNotNull(),
                array_join(transform(remaining_indices, lambda i: lines[i]), "\n"),
            ).alias("text"),
        )
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each text's sort key as ``document`` and the ``(hash, line)`` of its non-blank lines as ``lines``."""
    trimmed_lines = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    hashed_lines = transform(
        trimmed_lines,
        lambda line, i: when(
            line != "", struct(xxhash64(line).alias("hash"), i.alias("line"))
        ),
    )
    return texts.select(
        doc_id_sort_key("row_key").alias("document"),
        array_compact(hashed_lines).alias("lines"),
    )


def _select_fingerprints(hashed_docs: DataFrame, width: int) -> DataFrame:
    """Select each text's fingerprint lines by winnowing.

    ``context`` holds ``(hash, line)`` for the fingerprint and ``width - 1`` lines on each side, null-padded at
    the text boundaries. ``windows`` lists the start offsets, within the context, of the windows that selected it.
    """
    lines = col("lines")
    contexts = transform(
        lines,
        lambda _, i: array(*[get(lines, i + step) for step in range(1 - width, width)]),
    )

    # Lines compare by hash and then by line number, so a window breaks ties in favour of the first line.
    context = col("context")
    centre = context[width - 1]
    window_starts = [
        when(
            forall(F.slice(context, start + 1, width), lambda line: line >= centre),
            start,
        )
        for start in range(width)
    ]
    return (
        hashed_docs.select("document", explode(contexts).alias("context"))
        .withColumns(
            {
                "fingerprint": centre["hash"],
                "windows": array_compact(array(*window_starts)),
            }
        )
        .filter(size("windows") > 0)
        .withColumn("position", struct("document", centre["line"].alias("line")))
        .withColumn("lot", xxhash64("position"))
        .drop("document")
    )


def _find_repeated_fingerprints(fingerprints: DataFrame, width: int) -> DataFrame:
    """Return the positions of fingerprints that occur more than once, with one row per selecting window."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return (
        skew_aware_join(
            fingerprints, duplicate_keys, ["fingerprint"], row_id="lot", how="inner"
        )
        .withColumn("start", explode("windows"))
        .withColumn(
            "window", xxhash64(F.slice("context.hash", col("start") + 1, width))
        )
        .select("fingerprint", "window", "position", "context", "lot")
    )


def _match_to_first_occurrence(repeated_fingerprints: DataFrame) -> DataFrame:
    """Join each later occurrence to the first, adding the first occurrence's context hashes as ``original``."""
    join_keys = ["fingerprint", "window"]
    first_occurrences = (
        repeated_fingerprints.groupBy(*join_keys)
        .agg(
            F.min(struct("position", "context")).alias("earliest"),
            count("*").alias("positions"),
        )
        .filter("positions > 1")
    )
    return (
        skew_aware_join(
            repeated_fingerprints,
            first_occurrences,
            join_keys,
            row_id="lot",
            how="inner",
        )
        .filter("position > earliest.position")
        .select(
            "position.document.row_key",
            "context",
            col("earliest.context.hash").alias("original"),
        )
    )


def _find_duplicate_runs(matches: DataFrame, width: int) -> DataFrame:
    """Extend the matches and return ``(row_key, line)`` for each line in a run of at least ``width`` lines."""
    context, centre = col("context"), width - 1

    def extend_match(direction: int) -> Column:
        """Return the context index at which the match ends, scanning from the fingerprint in ``direction``."""
        boundary = lit(centre + direction * centre)
        for i in reversed(
            range(centre + direction, centre + direction * width, direction)
        ):
            boundary = when(
                context[i]["hash"] == col("original")[i], boundary
            ).otherwise(i - direction)
        return boundary

    return (
        matches.withColumns({"first": extend_match(-1), "last": extend_match(1)})
        .filter(col("last") - col("first") + 1 >= width)
        .selectExpr(
            "row_key",
            "explode(sequence(context[first].line, context[last].line)) AS line",
        )
    )


def _find_duplicate_lines(hashed_docs: DataFrame) -> DataFrame:
    """Return ``(row_key, line)`` for every occurrence of a non-blank line except the first."""
    position = struct("document", "line")
    lines = hashed_docs.select("document", inline("lines")).select(
        "hash", position.alias("position"), xxhash64(position).alias("lot")
    )
    first_occurrences = (
        lines.groupBy("hash")
        .agg(F.min("position").alias("earliest"), count("*").alias("positions"))
        .filter("positions > 1")
    )
    # Force a sort-merge join: the duplicate lines grow with the corpus and must not be broadcast.
    return (
        skew_aware_join(
            lines, first_occurrences.hint("merge"), ["hash"], row_id="lot", how="inner"
        )
        .filter("position > earliest")
        .select("position.document.row_key", "position.line")
    )
