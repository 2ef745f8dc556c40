"""Each job against its DuckDB reference SQL on the shared tables, including the odd rows."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from postpulse.plans import accounts, comparisons, counters, daily, followers
from tests.compare import assert_same_rows

CASES = [
    (mod, name[: -len("_SQL")].lower(), name)
    for mod in (daily, accounts, counters, followers, comparisons)
    for name in sorted(vars(mod))
    if name.endswith("_SQL") and name != "SNAPSHOT_SQL"
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, mod, job, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(mod, job)(spark, tables_dir), tables_dir, getattr(mod, sql))


def _snapshot_rel(tables_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW post_stats AS SELECT * FROM read_parquet('{tables_dir}/post_stats.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = _snapshot_rel(tables_dir)
    exact = dict(
        con.execute(daily.SNAPSHOT_SQL + " SELECT stats_dt, count(DISTINCT external_object_id) FROM snapshot GROUP BY 1").fetchall()
    )
    got = {r.stats_dt: r.n_posts_estimate for r in daily.approx_distinct_posts_per_day(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = _snapshot_rel(tables_dir)
    snap = con.execute(daily.SNAPSHOT_SQL + " SELECT * FROM snapshot").fetchall()
    cols = ["external_object_id", "engagement", "saved", "impressions", "reach", "video_views", "stats_dt"]
    values: dict = {}
    for row in snap:
        r = dict(zip(cols, row))
        for m in ("engagement", "impressions", "reach", "saved"):
            values.setdefault((r["stats_dt"], m), [])
            if r[m] is not None:
                values[(r["stats_dt"], m)].append(r[m])
    got = daily.approx_metric_quantiles_by_day(spark, tables_dir).collect()
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[(r.stats_dt, r.variable)])
        assert r.n_values == len(v)
        if not v:
            assert r.p50 is None and r.p90 is None
            continue
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v) + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_daily_reading_against_snapshot(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    snap = daily.latest_daily_snapshot(spark, tables_dir).collect()
    options: dict = {}
    for r in snap:
        options.setdefault((r.external_object_id, r.stats_dt), set()).add(
            (r.engagement, r.saved, r.impressions, r.reach, r.video_views)
        )
    got = daily.unique_daily_reading(spark, tables_dir).collect()
    assert len(got) == len(options)
    for r in got:
        assert (r.engagement, r.saved, r.impressions, r.reach, r.video_views) in options[(r.external_object_id, r.stats_dt)]
    # The choice is a function of the data: a different partitioning gives the same rows.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = daily.unique_daily_reading(spark, tables_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)
