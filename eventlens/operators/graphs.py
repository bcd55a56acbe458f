"""Iterative graph algorithms as joins and aggregations.

Every iteration is checkpointed to shared storage, so query plans stay short and a lost executor costs at
most one iteration. Skew from high-degree nodes is handled by aggregating before each shuffle and salting the joins.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from eventlens.operators.skew import SPLIT_ID, find_hot_keys, skew_aware_join
from eventlens.session import Checkpoints, cached, checkpoint

_EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``(a, b)`` edges with its component's smallest node: ``(node, component)``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and long chains need only logarithmically many
    iterations. Nodes with only a self-loop are omitted.
    """
    checkpoints = Checkpoints()
    links = checkpoints.save(_canonicalize_edges(edges))
    while not _is_star_forest(links):
        for step in (_small_star, _large_star):
            links = checkpoints.save(step(links))
    roots = links.select(col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    return (
        edges.filter("a != b")
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def _min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        links, _min_neighbour(links).withColumnRenamed("a", "b"), ["b"], row_id="a"
    )
    return joined.select("a", coalesce("lowest", "b").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(links, _min_neighbour(links), ["a"], row_id="b")
    new_source = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return joined.select(new_source.alias("a"), col("lowest").alias("b")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.selectExpr("stack(2, a, true, b, false) AS (node, is_upper)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_upper").alias("is_upper"), count("*").alias("links")
    )
    return degrees.filter("is_upper AND links > 1").isEmpty()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct ``(source, target, weight)`` edges: ``(node, score)``, summing to 1.

    The edges are partitioned, sorted and cached once; an iteration only shuffles scores.
    Dangling nodes (no outgoing edges) distribute their score over all nodes. Their total is observed while an
    iteration is written, so it needs no extra pass.
    """
    edges = checkpoint(edges.selectExpr("source", "target", "double(weight) AS weight"))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0D) AS (node, outflow)"
    )
    nodes = checkpoint(endpoints.groupBy("node").agg(F.sum("outflow").alias("outflow")))
    num_nodes, num_dangling = nodes.selectExpr(
        "count(*)", "count_if(outflow = 0)"
    ).first()
    if num_nodes == 0:
        return nodes.selectExpr("node", "outflow AS score")

    hot_keys = find_hot_keys(edges, ["source"], ["target"])
    keys = ["source", SPLIT_ID] if hot_keys else ["source"]
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With at least two partitions the edges are hash-partitioned, so the plan is the same at every input size.
    num_partitions = max(min(edges.count() // _EDGES_PER_TASK + 1, max_partitions), 2)
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    dangling_mass = num_dangling / num_nodes
    checkpoints = Checkpoints()
    with cached(
        (hot_keys.salt(edges) if hot_keys else edges)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    ) as cached_edges:
        for _ in range(iterations):
            rates = scores.filter("outflow > 0").selectExpr(
                "node AS source", "score / outflow AS rate"
            )
            contributions = cached_edges.join(
                hot_keys.repeat(rates) if hot_keys else rates, keys
            )
            base_score = (1 - damping + damping * dangling_mass) / num_nodes
            observation = Observation()
            scores = checkpoints.save(
                contributions.selectExpr(
                    "target AS node",
                    "0D AS outflow",
                    f"weight * rate * {damping}D AS flow",
                )
                .union(nodes.withColumn("flow", lit(base_score)))
                .groupBy("node")
                .agg(F.sum("outflow").alias("outflow"), F.sum("flow").alias("score"))
                .observe(
                    observation, expr("sum(if(outflow = 0, score, 0)) AS stranded")
                )
            )
            dangling_mass = observation.get["stranded"]
    return scores.select("node", "score")
