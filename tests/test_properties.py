"""Property tests: operators against brute-force versions on generated readings."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postpulse.operators import reshape, series, snapshots, totals
from postpulse.sources.schemas import POST_STATS_SCHEMA

LO, HI = dt.date(2017, 12, 5), dt.date(2017, 12, 9)
BASE = dt.datetime(2017, 12, 3)

# Generated readings: a few ids (one with a trailing space), report days around the range,
# reading times on a coarse grid so that ties and one time under two days are common.
reading = st.tuples(
    st.sampled_from(["a", "b", "a ", None]),
    st.integers(0, 8),
    st.integers(0, 8 * 4),
    st.one_of(st.none(), st.integers(-1, 50)),
    st.one_of(st.none(), st.integers(0, 500)),
    st.integers(0, 100),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.integers(0, 900)),
    st.booleans(),
)


def to_row(g):
    ident, day, slot, e, i, r, s, v, null_ts = g
    stats_date = BASE + dt.timedelta(days=day)
    stats_ts = None if null_ts and slot % 5 == 0 else BASE + dt.timedelta(hours=6 * slot)
    return (ident, stats_date, stats_ts, e, i, r, s, v)


def brute_snapshot(rows, lo, hi):
    usable = [r for r in rows if r[0] is not None and r[2] is not None and lo <= r[1].date() <= hi]
    latest = {}
    for r in usable:
        key = (r[0], r[1].date())
        latest[key] = max(latest.get(key, r[2]), r[2])
    out = []
    for (ident, day), t in latest.items():
        for r in usable:
            if r[0] == ident and r[2] == t:
                out.append((ident, r[3], r[6], r[4], r[5], r[7], day))
    return Counter(out)


def brute_totals(snap):
    by_day = {}
    for row, n in snap.items():
        by_day.setdefault(row[6], []).extend([row] * n)
    out = {}
    for day, rs in by_day.items():
        def total(idx):
            vals = [x[idx] for x in rs]
            return None if any(v is None for v in vals) else float(sum(vals))

        out[day] = (total(1), total(3), total(4), total(2))
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(reading, max_size=40))
def test_snapshot_and_totals_match_brute_force(spark, generated):
    rows = [to_row(g) for g in generated]
    df = spark.createDataFrame(rows, POST_STATS_SCHEMA)
    want = brute_snapshot(rows, LO, HI)
    snap = snapshots.latest_daily_snapshot(df, LO, HI)
    assert Counter(tuple(r) for r in snap.collect()) == want
    again = snapshots.latest_daily_snapshot(df.repartition(3), LO, HI)
    assert Counter(tuple(r) for r in again.collect()) == want
    got = {
        r.stats_dt: (r.total_engagement, r.total_impressions, r.total_reach, r.total_saved)
        for r in totals.daily_totals(snap).collect()
    }
    assert got == brute_totals(want)
    long = reshape.metrics_long(totals.daily_totals(snap), ["stats_dt"])
    assert long.count() == 4 * len(got)


@SETTINGS
@given(st.dictionaries(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 9)), st.one_of(st.none(), st.floats(-5, 5)), max_size=20))
def test_guarded_lag_equals_self_join(spark, points):
    rows = [(k[0], "total_reach", dt.date(2017, 12, 1) + dt.timedelta(days=k[1]), v) for k, v in points.items()]
    df = spark.createDataFrame(rows, "display_name string, variable string, stats_dt date, value double")
    got = Counter(tuple(r) for r in series.day_over_day(df).collect())
    index = {(r[0], r[2]): r[3] for r in rows}
    want = Counter(
        (name, var, d, v, d - dt.timedelta(days=1), index[(name, d - dt.timedelta(days=1))])
        for name, var, d, v in rows
        if (name, d - dt.timedelta(days=1)) in index
    )
    assert got == want


def _order(v):
    # Spark orders a missing struct field before any value.
    return (0,) if v is None else (1, v)


def brute_unique_reading(rows, lo, hi):
    best = {}
    for r in rows:
        if r[0] is None or r[2] is None or not lo <= r[1].date() <= hi:
            continue
        key = (r[0], r[1].date())
        rank = tuple(_order(x) for x in (r[2], r[3], r[6], r[4], r[5], r[7]))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (r[3], r[4], r[5], r[6], r[7]))
    return {k: v[1] for k, v in best.items()}


def brute_increments(unique):
    out = {}
    for (ident, day), cur in unique.items():
        prev = unique.get((ident, day - dt.timedelta(days=1)))
        if prev is not None:
            out[(ident, day)] = tuple(None if a is None or b is None else a - b for a, b in zip(cur, prev))
    return out


# A made-up catalog: one post under two names, one name over two posts, one post missing.
CATALOG_ROWS = [("a", "N1"), ("b", "N1"), ("b", "N2")]


@SETTINGS
@given(st.lists(reading, max_size=40))
def test_increments_match_brute_force(spark, generated):
    rows = [to_row(g) for g in generated]
    df = spark.createDataFrame(rows, POST_STATS_SCHEMA)
    increments = series.daily_increments(snapshots.unique_daily_reading(df, LO, HI))
    want = brute_increments(brute_unique_reading(rows, LO, HI))
    got = {(r[0], r[1]): tuple(r[3:]) for r in increments.collect()}
    assert got == want

    catalog = spark.createDataFrame(CATALOG_ROWS, "external_id string, display_name string")
    by_account = {}
    for (ident, day), changes in want.items():
        for post, name in CATALOG_ROWS:
            if post == ident:
                ids, sums = by_account.setdefault((day, name), (set(), [[] for _ in changes]))
                ids.add(ident)
                for acc, c in zip(sums, changes):
                    if c is not None:
                        acc.append(c)
    want_accounts = {k: (len(ids), *[sum(a) if a else None for a in sums]) for k, (ids, sums) in by_account.items()}
    got_accounts = {(r[0], r[1]): tuple(r[2:]) for r in totals.account_daily_increments(increments, catalog).collect()}
    assert got_accounts == want_accounts


@SETTINGS
@given(st.dictionaries(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 12)), st.one_of(st.none(), st.floats(-5, 5)), max_size=25))
def test_trend_series_matches_brute_force(spark, points):
    first = dt.date(2017, 12, 1)
    label_day = first + dt.timedelta(days=4)
    rows = [(k[0], "total_reach", first + dt.timedelta(days=k[1]), v) for k, v in points.items()]
    df = spark.createDataFrame(rows, "display_name string, variable string, stats_dt date, value double")
    got = Counter(tuple(r) for r in series.trend_series(df, label_day, ["display_name", "variable"]).collect())
    want = Counter()
    for name in {r[0] for r in rows}:
        days = {r[2]: r[3] for r in rows if r[0] == name}
        d = min(days)
        while d <= max(days):
            label = "total_reach" if d == label_day else None
            want[(name, "total_reach", d, days.get(d), d in days, d.strftime("%b %d"), label)] += 1
            d += dt.timedelta(days=1)
    assert got == want
