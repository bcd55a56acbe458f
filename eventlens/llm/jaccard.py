"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Let A be the incidence matrix with one row per distinct shingle set and one column per shingle. Pairwise
overlaps are the entries of A times its transpose. A row with n shingles can only match a row that shares
at least ``ceil(threshold * n)`` of them, and this bound prunes the product at every step:

1. Pre-filtering: shingles in a fixed fraction of the hash range are counted first, and rows with too many
   shingles unique to them are dropped. This eliminates most of a corpus while shuffling only that fraction.
2. Prefix filtering: unique shingles are removed from the remaining rows, and the rest are sorted by
   ascending frequency. Two rows can then only match if their prefixes (first few shingles) overlap.
3. Blocking: rows are grouped into families by their most frequent prefix shingle, and large families are
   split into several blocks. Each row is replicated to the blocks that contain a row with an overlapping
   prefix and a compatible size.
4. Verification: each pair of blocks is one tile of the product. A tile accumulates overlap counts, drops
   pairs below the bound, and returns one row per document rather than one per pair.

There are no false negatives, and no task compares more than two blocks at a time.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from eventlens.llm.batches import rebatch_by_key
from eventlens.llm.documents import doc_id_sort_key, row_key, take_rows, text_or_empty
from eventlens.llm.overlaps import Block, tile_links
from eventlens.llm.shingles import shingle_sets
from eventlens.operators.graphs import connected_components
from eventlens.operators.skew import skew_aware_join
from eventlens.session import ScratchTables

BLOCK_ROWS = 2048
_ENTRIES_PER_BLOCK_ROW = 512

# The pre-filter's fraction of the hash range, as a multiple of the fraction of unique shingles a matching row may have.
_PREFIX_FACTOR = 1.5


def jaccard_join(
    docs: DataFrame,
    *,
    words: int = 5,
    min_percent: int = 80,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row of ``docs``.

    Two rows are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is
    the number of other rows linked to it directly. Counting links requires every tile of a family;
    ``drop_near_duplicates`` needs far fewer.

    Text that is null or has no words has no shingles or links. Text shorter than ``words`` words forms a single
    shingle, and long texts are not truncated. Duplicate rows are linked to each other. Rows with a null id are
    linked as usual, and ``component_id`` is null only if every id in the component is null. Empty input
    produces empty output.
    """
    labelled_docs = _SimilarityJoin(words, min_percent, block_rows).classes(
        docs, count_links=True
    )
    return labelled_docs.select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    min_percent: int = 80,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Tiles whose rows are already connected are skipped, so the cost of a large near-duplicate cluster is linear
    in its size. Texts with no words are all kept, but rows with the same id and text are still deduplicated.
    """
    labelled_docs = _SimilarityJoin(words, min_percent, block_rows).classes(
        docs, count_links=False
    )
    return take_rows(
        docs,
        row_key(),
        labelled_docs.select("leader.row_key", lit(1).alias("repeats")).distinct(),
    )


class _SimilarityJoin:
    """The stages of a single similarity join. A ``node`` is the id of a distinct shingle set, i.e. a matrix row."""

    def __init__(self, words: int, min_percent: int, block_rows: int):
        if words < 1 or block_rows < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "words and block_rows must be positive, and min_percent from 1 to 100"
            )
        self.words = words
        self.percent = min_percent
        self.block_rows = block_rows
        self.scratch = ScratchTables()

    def classes(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return ``(doc_id, n_shingles, leader, n_links)`` per row; ``leader`` is its component's smallest sort key."""
        texts = docs.select(
            "doc_id", row_key().alias("row_key"), text_or_empty().alias("text")
        )
        with self.scratch as scratch:
            shingled_docs = scratch.save(
                shingle_sets(
                    texts, self.words, _PREFIX_FACTOR * (100 - self.percent) / 100
                )
            )
            distinct_sets = scratch.save(self._distinct_sets(shingled_docs))
            matrix = scratch.save(
                self._shared_columns(texts, distinct_sets.filter("may_link"))
            )
            block_assignments = self._in_blocks(self._families(matrix))
            if count_links or block_assignments.filter("n_blocks > 3").isEmpty():
                links = scratch.save(
                    self._multiply(matrix, self._visits(block_assignments))
                )
            else:
                links = self._spanning_links(matrix, block_assignments)
            return scratch.keep(self._label(shingled_docs, distinct_sets, links))

    def _distinct_sets(self, shingled_docs: DataFrame) -> DataFrame:
        """Return one row per distinct non-empty shingle set, with ``may_link`` set if it passes the pre-filter."""
        set_hash = xxhash64("set_key")
        unique_shingle_counts = (
            shingled_docs.select(set_hash.alias("tag"), "shingles")
            .select("tag", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("tag").alias("tag"), F.max("tag").alias("last_tag"))
            .filter("tag = last_tag")
            .groupBy("tag")
            .agg(count("*").alias("n_private"))
        )
        # A hash collision makes the count unreliable for both sets, so neither can be pruned.
        has_collision = count("*").over(Window.partitionBy("tag")) > 1
        may_link = has_collision | (
            col("n_shingles") - zeroifnull("n_private") >= self._least_overlap()
        )
        return (
            shingled_docs.filter("n_shingles > 0")
            .groupBy("set_key", "n_shingles")
            .agg(
                count("*").alias("copies"),
                F.min(doc_id_sort_key("row_key")).alias("first"),
            )
            .withColumn("tag", set_hash)
            .join(unique_shingle_counts, "tag", "left")
            .select(
                "set_key", "n_shingles", "copies", "first", may_link.alias("may_link")
            )
            .withColumn("node", monotonically_increasing_id())
        )

    def _shared_columns(self, texts: DataFrame, candidate_sets: DataFrame) -> DataFrame:
        """Reduce each row to its shared shingles, rarest first, and drop rows that have too few to match."""
        candidate_texts = texts.dropDuplicates(["row_key"]).join(
            candidate_sets.select("first.row_key", "node", "copies"), "row_key"
        )
        rows = self.scratch.save(
            shingle_sets(candidate_texts.select("node", "copies", "text"), self.words)
        )
        entries = rows.select("node", explode("shingles").alias("shingle"))
        shared_shingles = (
            entries.groupBy("shingle")
            .agg(count("*").alias("height"))
            .filter("height > 1")
        )
        return (
            skew_aware_join(
                entries, shared_shingles, ["shingle"], row_id="node", how="inner"
            )
            .groupBy("node")
            .agg(
                sort_array(collect_list(struct("height", "shingle")))["shingle"].alias(
                    "shingles"
                )
            )
            .join(rows.select("node", "n_shingles", "copies"), "node")
            .filter(size("shingles") >= self._least_overlap())
        )

    def _families(self, matrix: DataFrame) -> DataFrame:
        """Compute each row's filtered prefix and blocking key (``family``), its most frequent prefix shingle.

        If a prefix shingle is the first that two rows share, only later shingles can add to their overlap.
        The shingle's ``reach`` is the largest candidate set size for which that can still meet the threshold.
        """
        prefix = F.slice(
            "shingles", 1, (size("shingles") - self._least_overlap() + 1).cast("int")
        )
        max_size_expr = f"bigint(n_shared - pos) * {100 + self.percent} div {self.percent} - n_shingles AS reach"
        postings = matrix.select(
            "node", "n_shingles", size("shingles").alias("n_shared"), posexplode(prefix)
        )
        postings = postings.selectExpr(
            "node", "n_shingles", "col AS shingle", max_size_expr
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("popularity"), *_size_bound_aggs()
        )
        return (
            skew_aware_join(
                postings,
                shingle_stats.filter("popularity > 1"),
                ["shingle"],
                row_id="node",
                how="inner",
            )
            .filter(_passes_size_filter())
            .groupBy("node", "n_shingles")
            .agg(
                F.max(struct("popularity", "shingle"))["shingle"].alias("family"),
                collect_list(struct("shingle", "reach")).alias("prefix"),
            )
            .withColumn("known_component", lit(None).cast("long"))
        )

    def _in_blocks(self, families: DataFrame) -> DataFrame:
        """Split each family into ``n_blocks`` blocks of bounded size and assign each row a ``block`` by hash."""
        families = self.scratch.save(families)
        effective_rows = greatest(
            count("*"), F.sum("n_shingles") / _ENTRIES_PER_BLOCK_ROW
        )
        block_counts = families.groupBy("family").agg(
            ceil(effective_rows / self.block_rows).alias("n_blocks")
        )
        sized_families = skew_aware_join(
            families, block_counts, ["family"], row_id="node", how="inner"
        )
        return self.scratch.save(
            sized_families.withColumn("block", pmod(xxhash64("node"), "n_blocks"))
        )

    def _visits(self, block_assignments: DataFrame) -> DataFrame:
        """Find the candidate families (``host``) that may contain a match for each row, and list their blocks."""
        postings = block_assignments.select("*", inline("prefix")).drop(
            "prefix", "n_blocks"
        )
        family_index = (
            block_assignments.select("*", inline("prefix"))
            .groupBy(
                "shingle",
                col("family").alias("host"),
                col("known_component").alias("host_component"),
                "n_blocks",
            )
            .agg(*_size_bound_aggs())
        )
        return (
            skew_aware_join(
                postings, family_index, ["shingle"], row_id="node", how="inner"
            )
            .filter(
                _passes_size_filter()
                & expr("(known_component = host_component) IS NOT TRUE")
            )
            .select("node", "family", "block", "host", "n_blocks")
            .distinct()
            .withColumn("host_blocks", expr("sequence(0L, n_blocks - 1)"))
        )

    def _spanning_links(
        self, matrix: DataFrame, block_assignments: DataFrame
    ) -> DataFrame:
        """Find enough links to connect every component without computing all tiles of a large family.

        The first pass multiplies each block only with itself and its neighbours. Large components found in that
        pass become separate families, and the second pass skips comparisons within them.
        """
        adjacent_blocks = expr(
            "sequence(greatest(block - 1, 0), least(block + 1, n_blocks - 1))"
        )
        adjacent_candidates = block_assignments.filter("n_blocks > 1").withColumns(
            {"host": col("family"), "host_blocks": adjacent_blocks}
        )
        initial_links = self.scratch.save(self._multiply(matrix, adjacent_candidates))
        components = _find_components(initial_links)
        large_components = (
            components.groupBy("component")
            .count()
            .filter(col("count") > self.block_rows)
        )
        known_components = skew_aware_join(
            components, large_components, ["component"], row_id="node", how="inner"
        )
        regrouped = block_assignments.join(known_components, "node", "left").selectExpr(
            "node",
            "n_shingles",
            "prefix",
            "xxhash64(family, component) AS family",
            "component AS known_component",
        )
        return initial_links.union(
            self.scratch.save(
                self._multiply(matrix, self._visits(self._in_blocks(regrouped)))
            )
        )

    def _multiply(self, matrix: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
        """Compute the tiles for ``candidate_blocks``, returning ``(node, root, n_links)`` per linked row and tile."""
        min_percent = self.percent

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile"):
                links = np.concatenate(
                    [tile_links(*blocks, min_percent) for blocks in _iter_tiles(batch)]
                )
                yield pa.record_batch(list(links.T), names=["node", "root", "n_links"])

        return (
            candidate_blocks.select(
                "node",
                xxhash64("family", "block").alias("own"),
                "host",
                explode("host_blocks"),
            )
            .groupBy("node", "own")
            .agg(collect_set(xxhash64("host", "col")).alias("others"))
            .join(matrix, "node")
            .select(*matrix.columns, "own", explode("others").alias("other"))
            .withColumns(
                {"low": least("own", "other"), "high": greatest("own", "other")}
            )
            .withColumn("tile", xxhash64("low", "high"))
            .repartition("tile")
            .sortWithinPartitions("tile", "low", "high", "own")
            .mapInArrow(multiply_tiles, "node BIGINT, root BIGINT, n_links BIGINT")
        )

    def _label(
        self, shingled_docs: DataFrame, distinct_sets: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Join the component and link count of each distinct set back to the input rows."""
        distinct_sets = self.scratch.save(
            distinct_sets.join(_find_components(links), "node", "left")
            .join(
                links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .selectExpr(
                "set_key",
                "first",
                "nvl(component, node) AS component",
                "nvl(n_links, 0) + copies - 1 AS n_links",
            )
        )
        representatives = distinct_sets.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        labelled_sets = skew_aware_join(
            distinct_sets, representatives, ["component"], row_id="set_key", how="inner"
        )
        return skew_aware_join(
            shingled_docs, labelled_sets, ["set_key"], row_id="row_key"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("leader", doc_id_sort_key("row_key")).alias("leader"),
            zeroifnull("n_links").alias("n_links"),
        )

    def _least_overlap(self) -> Column:
        return expr(f"(n_shingles * {self.percent} + 99) div 100")


def _size_bound_aggs() -> list[Column]:
    """Return the size-bound aggregates used to check whether any row containing a shingle could be a match."""
    return [F.min("n_shingles").alias("least_size"), F.max("reach").alias("most_reach")]


def _passes_size_filter() -> Column:
    return expr("reach >= least_size AND n_shingles <= most_reach")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"))


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[Block, Block]]:
    """Yield the pair of blocks for each tile in a sorted batch. Diagonal tiles pair a block with itself."""
    low, high, block_ids = (batch[name].to_numpy() for name in ("low", "high", "own"))
    tile_starts = np.flatnonzero((low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
    for start, end in pairwise([0, *tile_starts.tolist(), len(batch)]):
        split = start + int(np.count_nonzero(block_ids[start:end] == low[start]))
        left = Block.of(batch[start:split])
        yield left, left if low[start] == high[start] else Block.of(batch[split:end])
