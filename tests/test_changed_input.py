"""Jobs after their input has changed or is empty, and counter changes at the edges of a window.

All readings here are made up for the tests; the expected rows are worked out by hand.
"""

import datetime as dt
import glob
import posixpath
import shutil

import pytest

from postpulse.operators import joins, stats
from postpulse.params import ReportParams
from postpulse.plans import accounts, backfill, daily, ingest, refresh, reports, snapshot_store, storage
from postpulse.plans.snapshot_store import SnapshotStore
from postpulse.sources.schemas import POST_STATS_SCHEMA

DAY = dt.datetime(2017, 12, 5)
PARAMS = ReportParams(start=dt.date(2017, 12, 5), end=dt.date(2017, 12, 18))


def reading(post, day, value):
    at = DAY + dt.timedelta(days=day)
    return (post, at, at + dt.timedelta(hours=9), value, value, value, value, None)


@pytest.fixture()
def tables(spark, scratch):
    """Writes a table of the given rows into a folder of tables, which it returns."""
    folder = posixpath.join(scratch, "tables")

    def write(post_stats, mode="overwrite"):
        df = spark.createDataFrame(post_stats, POST_STATS_SCHEMA)
        df.coalesce(1).write.mode(mode).parquet(posixpath.join(folder, "post_stats.parquet"))
        return folder

    posts = "external_id string, account_id bigint, post_type_id bigint, platform_id int, published timestamp_ntz"
    for name, rows, schema in (
        ("posts", [("a", 1, 1, 1, DAY), ("a", 1, 1, 1, DAY), ("b", 1, 1, 1, DAY)], posts),
        ("accounts", [(1, "N", 1)], "id bigint, display_name string, platform_id int"),
        ("post_types", [(1, "image")], "id bigint, name string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(posixpath.join(folder, f"{name}.parquet"))
    return write


def test_changes_count_the_first_day_and_each_post_once(spark, tables):
    # Post a is catalogued twice; post b misses the second day.
    folder = tables([reading("a", -1, 10), reading("a", 0, 13), reading("a", 1, 20), reading("b", 0, 5), reading("b", 2, 9)])
    changes = {(r.external_object_id, r.stats_dt.day): r.reach_change for r in daily.post_daily_increments(spark, folder, PARAMS).collect()}
    assert changes == {("a", 5): 3, ("a", 6): 7}
    for job in (accounts.account_daily_increments, accounts.post_type_daily_increments):
        got = {r.stats_dt.day: (r.n_posts, r.saved_change) for r in job(spark, folder, PARAMS).collect()}
        assert got == {5: (1, 3), 6: (1, 7)}


def test_finished_steps_are_redone_when_the_input_grows(spark, tables, scratch):
    folder = tables([reading("a", 0, 1), reading("a", 1, 2)])
    suite, history = posixpath.join(scratch, "suite"), posixpath.join(scratch, "history")
    first = {r.output_name: r.n_rows for r in reports.run_report_suite(spark, folder, suite, PARAMS).collect()}
    assert first["account_totals_report"] == 3
    assert backfill.full_history_snapshot(spark, folder, history).count() == 2
    tables([reading("a", 1, 3), reading("b", 2, 4)], "append")
    grown = {r.output_name: r.n_rows for r in reports.run_report_suite(spark, folder, suite, PARAMS).collect()}
    assert grown["account_totals_report"] == 3
    assert spark.read.parquet(posixpath.join(suite, f"params={reports.params_key(PARAMS)}", "snapshot")).count() == 4
    assert backfill.full_history_snapshot(spark, folder, history).count() == 4
    tables([reading("b", 2, 4)])
    got = backfill.full_history_snapshot(spark, folder, history).collect()
    assert [(r.external_object_id, r.stats_dt.day, r.reach) for r in got] == [("b", 7, 4)]


def test_backfill_of_ingested_readings(spark, tables, scratch):
    folder = tables([reading("a", 0, 1), reading("a", 1, 2), reading("b", 1, 3)])
    readings = ingest.ingest_post_stats(spark, folder, posixpath.join(scratch, "ingested"))
    got = backfill.backfill_snapshot(spark, readings, posixpath.join(scratch, "from_ingested"))
    want = backfill.full_history_snapshot(spark, folder, posixpath.join(scratch, "from_raw"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_metric_without_values_has_a_trend_row(spark):
    rows = [(dt.date(2017, 12, 5), 1.0, None), (dt.date(2017, 12, 6), 3.0, None)]
    totals = spark.createDataFrame(rows, "stats_dt date, total_reach double, total_saved double")
    got = stats.metric_trend_slope(totals, dt.date(2017, 12, 5), ["total_reach", "total_saved"]).collect()
    assert sorted(map(tuple, got)) == [("total_reach", 2, 2.0, 1.0), ("total_saved", 0, None, None)]


def test_profile_of_an_empty_table(spark):
    got = ingest.key_profile(spark.createDataFrame([], "id bigint"), "accounts", "id").first()
    assert tuple(got) == ("accounts", 0, 0, 0, 0)


def test_account_totals_before_the_first_reading(spark, scratch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end)
    catalog = spark.createDataFrame([("a", "N"), ("b", "N"), ("c", "M")], "external_id string, display_name string")
    days = store.apply(spark.createDataFrame([reading("a", 60, 1)], POST_STATS_SCHEMA), "only")
    path = posixpath.join(scratch, "totals")
    refresh.refresh_account_totals(store, days, catalog, path)
    got = sorted((r.stats_dt, r.display_name, r.total_reach) for r in refresh.read_account_totals(spark, path).collect())
    assert got == [(None, "M", None), (None, "N", None)]


def test_weekly_gains_count_rises_across_unread_days(spark, tables):
    # Mondays are 4 and 11 December.  Post a is not read from the 6th to the 11th; post b is new on the 12th.
    folder = tables([reading("a", -9, 10), reading("a", 0, 13), reading("a", 7, 20), reading("b", 7, 5), reading("b", 8, 9)])
    got = accounts.top_accounts_weekly_gains(spark, folder, PARAMS).where("variable = 'reach_change'").collect()
    assert {(r.week_start.day, r.display_name): r.value for r in got} == {(4, "N"): 3, (11, "N"): 7 + 4}


def stored(store):
    return sorted((r.external_object_id, r.stats_dt.day, r.reach) for r in store.snapshot().collect())


def test_store_finishes_a_replacement_that_a_crash_cut_off(spark, scratch, monkeypatch):
    root = posixpath.join(scratch, "store")
    store = SnapshotStore(spark, root, PARAMS.start, PARAMS.end, slices=1)
    store.apply(spark.createDataFrame([reading("a", 0, 1), reading("b", 0, 2)], POST_STATS_SCHEMA), "first")

    def crash(self):
        shutil.rmtree(posixpath.join(self.snapshot_path, "stats_dt=2017-12-05"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(SnapshotStore, "put_in_place", crash)
        with pytest.raises(RuntimeError):
            store.apply(spark.createDataFrame([reading("c", 0, 3)], POST_STATS_SCHEMA), "second")
    assert stored(store) == []
    # Even if another batch comes next, the unfinished day is put in place and reported.
    days = SnapshotStore(spark, root, PARAMS.start, PARAMS.end, slices=1).apply(
        spark.createDataFrame([reading("a", 1, 4)], POST_STATS_SCHEMA), "third"
    )
    assert days == [dt.date(2017, 12, 5), dt.date(2017, 12, 6)]
    assert stored(store) == [("a", 5, 1), ("a", 6, 4), ("b", 5, 2), ("c", 5, 3)]
    assert spark.read.parquet(store.snapshot_path).count() == 4


def test_a_late_reading_rewrites_only_its_slice(spark, scratch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end)
    store.apply(spark.createDataFrame([reading(f"p{i}", 0, i) for i in range(40)], POST_STATS_SCHEMA), "first")
    before = set(store.stored().inputFiles())
    late = ("p7", DAY, DAY + dt.timedelta(days=3), 70, 70, 70, 70, None)
    store.apply(spark.createDataFrame([late], POST_STATS_SCHEMA), "late")
    assert len(before - set(store.stored().inputFiles())) == 1
    assert stored(store) == sorted((f"p{i}", 5, 70 if i == 7 else i) for i in range(40))


def test_an_emptied_day_leaves_no_rows(spark, scratch):
    path = posixpath.join(scratch, "days")
    days = [dt.date(2017, 12, 5), dt.date(2017, 12, 6), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "n int, stats_dt date")
    storage.overwrite_days(df, path, days)
    storage.overwrite_days(df.where("n = 1"), path, days)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, days[1])]


def test_a_batch_applied_again_replaces_its_readings(spark, scratch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end, slices=2)

    def put(key, *readings):
        return [d.day for d in store.apply(spark.createDataFrame(list(readings), POST_STATS_SCHEMA), key)]

    late = ("a", DAY, DAY + dt.timedelta(days=2), 9, 9, 9, 9, None)
    put("first", reading("a", 0, 1), reading("b", 0, 2))
    put("second", late, reading("b", 1, 5), reading("c", 2, 6))
    assert stored(store) == [("a", 5, 9), ("b", 5, 2), ("b", 6, 5), ("c", 7, 6)]
    assert put("second", late, reading("b", 1, 5), reading("c", 2, 6)) == [5, 6, 7]
    assert stored(store) == [("a", 5, 9), ("b", 5, 2), ("b", 6, 5), ("c", 7, 6)]
    # Without the late reading the first batch's is the latest again; a day without readings is cleared.
    assert put("second", reading("c", 2, 7)) == [5, 6, 7]
    assert stored(store) == [("a", 5, 1), ("b", 5, 2), ("c", 7, 7)]
    assert put("second") == [7]
    assert stored(store) == [("a", 5, 1), ("b", 5, 2)]
    assert store.history().count() == 2


def test_history_folders_do_not_grow_with_the_batches(spark, scratch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end, slices=2)
    for i in range(6):
        store.apply(spark.createDataFrame([reading(f"p{i}", 0, i)], POST_STATS_SCHEMA), f"batch {i}")
    folders = {posixpath.dirname(f) for f in store.history().inputFiles()}
    assert len(folders) <= 2 and len(store.history().inputFiles()) <= 2
    assert stored(store) == [(f"p{i}", 5, i) for i in range(6)]


def test_mark_follows_the_files_of_a_table(spark, scratch):
    path = posixpath.join(scratch, "numbers")
    spark.range(0, 10, 1, 2).write.parquet(path)

    def marks():
        table = spark.read.parquet(path)
        return [storage.input_mark(df) for df in (table, table.where("id % 5 > 1"), table.union(table))]

    first = marks()
    assert first == marks() and all(m.startswith("2-") for m in first)
    spark.range(4).coalesce(1).write.mode("append").parquet(path)
    assert all(m.startswith("3-") for m in marks())
    assert storage.input_mark(spark.createDataFrame([(1,)], "n int")) == ""


def test_a_batch_reads_only_its_own_stretch_of_the_history(spark, scratch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end)
    store.apply(spark.createDataFrame([reading("a", 0, 1)], POST_STATS_SCHEMA), "first")
    (folder,) = glob.glob(posixpath.join(store.history_path, "ts_dt=2017-12-05", "slice=*"))
    # Made up for the test: a file that no reader can open.
    with open(posixpath.join(folder, "damaged.parquet"), "w") as file:
        file.write("not a table")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Large tables are not broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store.apply(spark.createDataFrame([reading("a", 3, 2)], POST_STATS_SCHEMA), "second")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert stored(store) == [("a", 5, 1), ("a", 8, 2)]


def test_changed_keys_are_found_with_one_join(spark, scratch, monkeypatch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end)
    store.apply(spark.createDataFrame([reading("a", 0, 1), reading("b", 0, 4)], POST_STATS_SCHEMA), "first")
    write, plans = snapshot_store.overwrite_table, {}

    def noted(df, path, *args):
        plans[posixpath.basename(path)] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, path, *args)

    monkeypatch.setattr(snapshot_store, "overwrite_table", noted)
    store.apply(spark.createDataFrame([reading("a", 0, 2), reading("b", -1, 5)], POST_STATS_SCHEMA), "second")
    assert plans["keys"].count("Join ") == 1
    assert stored(store) == [("a", 5, 1), ("a", 5, 2), ("b", 5, 4)]


def test_only_history_at_changed_times_is_joined(spark, scratch, monkeypatch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end)
    old = [reading(f"p{i}", 0, i) for i in range(200)]
    at = old[7][2]
    store.apply(spark.createDataFrame(old, POST_STATS_SCHEMA), "first")
    among, counts = snapshot_store.possibly_among, []

    def noted(rows, keys, *columns):
        left = among(rows, keys, *columns)
        counts.append((rows.count(), left.count()))
        return left

    monkeypatch.setattr(snapshot_store, "possibly_among", noted)
    # Read at the same time as before, but filed under the next day: both days have both readings.
    next_day = ("p7", DAY + dt.timedelta(days=1), at, 1000, 1000, 1000, 1000, None)
    store.apply(spark.createDataFrame([next_day], POST_STATS_SCHEMA), "second")
    ((before, after),) = counts
    assert before == 201 and after < 10
    assert [r for r in stored(store) if r[0] == "p7"] == [("p7", 5, 7), ("p7", 5, 1000), ("p7", 6, 7), ("p7", 6, 1000)]


def test_unchanged_rows_of_a_rewritten_day_are_not_shuffled(spark, scratch, monkeypatch):
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), PARAMS.start, PARAMS.end, slices=1)
    store.apply(spark.createDataFrame([reading(f"p{i}", 0, i) for i in range(200)], POST_STATS_SCHEMA), "first")
    mark, counts = joins._marked, []

    def noted(rows, keys, *columns):
        marked = mark(rows, keys, *columns)
        if "stats_dt" in columns:
            counts.append((marked.count(), marked.where("_possible").count()))
        return marked

    monkeypatch.setattr(joins, "_marked", noted)
    later = ("p7", DAY, DAY + dt.timedelta(hours=10), 1000, 1000, 1000, 1000, None)
    store.apply(spark.createDataFrame([later], POST_STATS_SCHEMA), "second")
    ((stored_rows, shuffled),) = counts
    assert stored_rows == 200 and 1 <= shuffled < 10
    assert stored(store) == sorted([(f"p{i}", 5, i) for i in range(200) if i != 7] + [("p7", 5, 1000)])
