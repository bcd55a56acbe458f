"""Test every catalog query against its reference SQL on typical, edge-case and empty tables."""

import re
from collections import Counter

import pytest

from eventlens.operators.skew import SAMPLE_EVERY
from eventlens.plans.catalog import PLANS
from tests.helpers import assert_same_table, physical_plan, recorded_plans, run_sql

pytestmark = pytest.mark.background

WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]

# Physical operators that compare all row pairs, shuffle to a single partition or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
)


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql(spark, name, data_root):
    data_dir = data_root / "sf0.01"
    result = PLANS[name].run(spark, str(data_dir)).toArrow()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(PLANS[name].sql, data_dir))


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_edge_cases_skewed_keys_and_non_utc_time_zone(
    spark, name, awkward_data
):
    spark.conf.set(SAMPLE_EVERY, "1")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    with recorded_plans(spark) as plans:
        query = PLANS[name].run(spark, str(awkward_data))
    assert plans or not name.endswith(("_job", "_stream"))
    assert not UNSCALABLE_OPERATORS.findall("".join([*plans, physical_plan(query)]))
    result = query.toArrow()
    assert result.num_rows > 0
    if name in WITH_SQL:
        assert_same_table(result, run_sql(PLANS[name].sql, awkward_data))


@pytest.mark.parametrize("name", PLANS)
def test_plan_returns_no_rows_for_empty_tables(spark, name, empty_data):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    assert PLANS[name].run(spark, str(empty_data)).collect() == []


def test_item_ranking_uses_pushdown_and_prunes_before_shuffle(spark, data_root):
    plan = physical_plan(
        PLANS["hot_items_history"].run(spark, str(data_root / "sf0.001"))
    )
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp_ntz>" in plan
    assert "partial_count" in plan and re.search(
        r"WindowGroupLimit .* 3, Partial", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "payment_reconciliation_history",
        "reconciliation_by_id",
        "payments_without_receipt",
        "login_attack_episodes",
        "login_anomaly_scores",
    ],
)
def test_skew_handling_scans_each_table_at_most_twice(spark, name, awkward_data):
    spark.conf.set(SAMPLE_EVERY, "1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with recorded_plans(spark) as plans:
        query = PLANS[name].run(spark, str(awkward_data))
    scan_counts = Counter(
        re.findall(
            rf"{awkward_data}/(\w+)\.parquet", "".join([*plans, physical_plan(query)])
        )
    )
    assert plans and max(scan_counts.values()) <= 2
