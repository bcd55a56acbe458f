"""Removal effects in a first-order Markov chain of journeys (Anderl et al., "Mapping the Customer Journey", 2016)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, isnull, lit

from eventlens.operators.skew import skew_aware_join
from eventlens.session import Checkpoints, checkpoint

# Convergence threshold: a total remaining walk probability below this is lost in double precision.
_EPSILON = 1e-17


def removal_effects(steps: DataFrame) -> DataFrame:
    """Compute the share of conversions lost if journeys ended on entering a state: ``(state, removal_effect)``.

    ``steps`` has one row per visit: ``(state, next_state, success)``. On a journey's last visit
    ``next_state`` is null and ``success`` indicates whether it converted. The effect is null if none converted.

    The chain does not have to be solved again per removed state. The conversions lost are the number of walks
    that ever enter the state (its visits divided by the expected visits per entering walk) times the conversion
    probability from that state. Self-transitions affect neither factor and are excluded.
    """
    counts = checkpoint(
        steps.filter(~col("state").eqNullSafe(col("next_state")))
        .groupBy("state", "next_state")
        .agg(
            count("*").alias("moves"),
            count_if(isnull("next_state") & col("success")).alias("wins"),
        )
    )
    states = counts.groupBy("state").agg(
        F.sum("moves").alias("visits"), F.sum("wins").alias("wins")
    )
    conversions = counts.agg(F.sum("wins")).first()[0]
    if not conversions:
        return states.select("state", lit(None).cast("double").alias("removal_effect"))

    transitions = skew_aware_join(
        counts.filter(isnotnull("next_state")).drop("wins"),
        states,
        ["state"],
        row_id="next_state",
    )
    visits = _expected_visits(
        transitions.selectExpr("state", "next_state AS at", "moves / visits AS chance"),
        states,
    )
    conversion_rates = states.selectExpr("state AS at", "wins / visits AS win")
    state_stats = (
        skew_aware_join(visits, conversion_rates, ["at"], row_id="state", how="inner")
        .groupBy("state")
        .agg(
            expr("sum(if(at = state, expected, 0)) AS returns"),
            expr("sum(expected * win) AS chance"),
        )
    )
    lost_conversions = col("visits") / col("returns") * col("chance")
    return states.join(state_stats, "state").select(
        "state", (lost_conversions / conversions).alias("removal_effect")
    )


def _expected_visits(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the fundamental matrix: the ``expected`` visits from each ``state`` to each reachable state ``at``.

    That is the sum of all powers of the transition matrix. One sparse matrix product doubles the number of powers
    summed, so walks of length n take about log2(n) iterations.
    """
    checkpoints = Checkpoints()
    identity = states.selectExpr(
        "state", "state AS at", "0D AS chance", "1D AS expected"
    )
    walks = checkpoints.save(
        transitions.withColumn("expected", lit(0.0)).unionByName(identity)
    )
    while walks.agg(F.sum("chance")).first()[0] > _EPSILON:
        matrix_power = walks.filter("chance > 0").selectExpr(
            "state AS at", "at AS target", "chance AS leap"
        )
        extended_walks = skew_aware_join(
            walks, matrix_power, ["at"], row_id="state", how="inner"
        ).selectExpr(
            "state",
            "target AS at",
            "chance * leap AS chance",
            "expected * leap AS expected",
        )
        walks = checkpoints.save(
            extended_walks.unionByName(walks.withColumn("chance", lit(0.0)))
            .groupBy("state", "at")
            .agg(F.sum("chance").alias("chance"), F.sum("expected").alias("expected"))
        )
    return walks.drop("chance")
