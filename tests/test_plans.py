"""Plan properties that matter at scale."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from postpulse.plans import accounts, daily

JOBS = [
    (name, fn)
    for mod in (daily, accounts)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_") and "tables_dir" in inspect.signature(fn).parameters
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_udf_cartesian_or_global_window(spark, data_root, name, job):
    plan = executed_plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    assert "SinglePartition" not in plan or "Window" not in plan, f"{name}: unpartitioned window"


def test_date_range_reaches_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = executed_plan(daily.latest_daily_snapshot(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(stats_date,2017-12-05T00:00)" in plan
    assert "LessThan(stats_date,2017-12-19T00:00)" in plan
    assert "video_views" in plan


def test_totals_prune_unused_columns(spark, data_root):
    plan = executed_plan(daily.daily_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "video_views" not in plan


def test_type_list_is_broadcast(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(accounts.post_catalog(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(post_type_id" not in plan


def test_broadcast_needs_both_bounds(spark):
    from postpulse.operators.joins import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    # Made-up names, each a thousand bytes long: 1000 rows pass the row bound, not the byte bound.
    small = spark.range(1000).selectExpr("id AS k", "repeat('x', 1000) AS name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = executed_plan(big.join(bounded_broadcast(small, 10_000, max_bytes=500_000), "k"))
        narrow = executed_plan(big.join(bounded_broadcast(small, 10_000, max_bytes=5_000_000), "k"))
        many = executed_plan(big.join(bounded_broadcast(small, 999, max_bytes=5_000_000), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in wide
    assert "BroadcastHashJoin" in narrow
    assert "BroadcastHashJoin" not in many


def test_sketches_merge_in_two_levels(spark, data_root):
    plan = executed_plan(daily.approx_metric_quantiles_by_day(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"hashpartitioning\(stats_dt#\d+, variable#\d+, _slice#\d+, \d+\)", plan)
    assert re.search(r"hashpartitioning\(stats_dt#\d+, variable#\d+, \d+\)", plan)
    assert "kll_sketch_agg_bigint" in plan and "kll_merge_agg_bigint" in plan
    plan = executed_plan(daily.approx_distinct_posts_per_day(spark, os.path.join(data_root, "sf0.001")))
    assert "_slice" in plan and "hll_union_agg" in plan


def test_increments_join_shuffles_only_the_catalog(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(accounts.account_daily_increments(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange by post feeds the per-post window and is reused by the join; the other
    # brings the catalog to the same partitioning.
    assert "SortMergeJoin" in plan
    assert len(re.findall(r"hashpartitioning\(external_object_id#\d+, \d+\)", plan)) == 2


def test_size_check_moves_no_rows_into_one_task(spark, data_root):
    from postpulse.operators.joins import table_size

    accounts_df = spark.read.parquet(os.path.join(data_root, "sf0.001", "accounts.parquet"))
    plan = executed_plan(table_size(accounts_df))
    assert "Limit" not in plan
    assert "partial_count" in plan and "partial_sum" in plan
    assert table_size(accounts_df).first()["n"] == accounts_df.count()


def test_one_account_reports_filter_readings_first(spark, data_root, monkeypatch):
    tables_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filtered = accounts.account_series(spark, tables_dir)
        filtered_plan = executed_plan(filtered)
        monkeypatch.setattr(accounts, "ONE_ACCOUNT_BROADCAST_ROWS", 0)
        full = accounts.account_series(spark, tables_dir)
        full_plan = executed_plan(full)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Under the bound the readings are semi-joined to the account's posts before the snapshot;
    # beyond it the snapshot of all posts is used.  Both give the same rows.
    assert "LeftSemi" in filtered_plan and "LeftSemi" not in full_plan
    assert sorted(map(tuple, filtered.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
