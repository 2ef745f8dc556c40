"""A small hand-built set of readings and dimensions covering the edge cases.

All rows are made up for the tests.  Range 2017-12-05..2017-12-18, platform 1, account 'Alpha',
label day 2017-12-15.
"""

from __future__ import annotations

import datetime as dt

from postpulse.sources.schemas import ACCOUNTS_SCHEMA, POST_STATS_SCHEMA, POST_TYPES_SCHEMA, POSTS_SCHEMA

D = dt.date
START, END = D(2017, 12, 5), D(2017, 12, 18)
LABEL = D(2017, 12, 15)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


POST_STATS_ROWS = [
    # id, stats_date, stats_ts, engagement, impressions, reach, saved, video_views
    ("p1", ts("2017-12-04 23:59:59"), ts("2017-12-04 23:59:59"), 1, 10, 5, 0, None),  # before the range
    ("p1", ts("2017-12-05 00:00:00"), ts("2017-12-05 08:00:00"), 4, 20, 10, 1, None),  # superseded
    ("p1", ts("2017-12-05 00:00:00"), ts("2017-12-05 20:00:00"), 3, 30, 15, 1, None),  # first day kept
    ("p1", ts("2017-12-14 00:00:00"), ts("2017-12-14 20:00:00"), 10, 100, 50, 2, None),  # after a gap
    ("p1", ts("2017-12-15 00:00:00"), ts("2017-12-15 20:00:00"), 12, 200, 80, 3, None),  # label day
    ("p2", ts("2017-12-15 00:00:00"), ts("2017-12-15 21:00:00"), 5, 50, 25, 1, 40),  # tie
    ("p2", ts("2017-12-15 00:00:00"), ts("2017-12-15 21:00:00"), 6, 60, 30, 1, 45),  # tie
    ("p3", ts("2017-12-16 00:00:00"), ts("2017-12-17 02:00:00"), 7, 70, 35, 2, None),  # one time, two days
    ("p3", ts("2017-12-17 00:00:00"), ts("2017-12-17 02:00:00"), 8, 80, 40, 2, None),  # one time, two days
    ("p3", ts("2017-12-18 23:59:59"), ts("2017-12-19 01:00:00"), 9, 2000000000, 45, None, None),  # null saved
    ("p9", ts("2017-12-18 00:00:00"), ts("2017-12-18 12:00:00"), 1, 2000000000, 5, 4, None),  # not in posts
    (None, ts("2017-12-15 00:00:00"), ts("2017-12-15 10:00:00"), 99, 99, 99, 99, 99),  # null id
    ("p4", ts("2017-12-15 00:00:00"), None, 99, 99, 99, 99, 99),  # null reading time
    ("p1", ts("2017-12-19 00:00:00"), ts("2017-12-19 20:00:00"), 20, 300, 90, 5, None),  # after the range
]

POSTS_ROWS = [
    ("p1", 1, 1, 1, ts("2017-12-01 09:00:00")),
    ("p2", 4, 2, 1, ts("2017-12-15 09:00:00")),  # second account named Alpha
    ("p3", 2, 1, 1, ts("2017-12-16 09:00:00")),
    ("p4", 1, 1, 1, ts("2017-11-01 09:00:00")),  # no surviving reading
    ("p5", 3, 1, 1, ts("2017-12-01 09:00:00")),  # account on another platform
    ("p6", 1, 1, 2, ts("2017-12-01 09:00:00")),  # post on another platform
    ("p7", 1, 9, 1, ts("2017-12-01 09:00:00")),  # unknown type
]

ACCOUNTS_ROWS = [(1, "Alpha", 1), (2, "Beta", 1), (3, "Gamma", 2), (4, "Alpha", 1)]
POST_TYPES_ROWS = [(1, "image"), (2, "video")]


def frames(spark):
    return (
        spark.createDataFrame(POST_STATS_ROWS, POST_STATS_SCHEMA),
        spark.createDataFrame(POSTS_ROWS, POSTS_SCHEMA),
        spark.createDataFrame(ACCOUNTS_ROWS, ACCOUNTS_SCHEMA),
        spark.createDataFrame(POST_TYPES_ROWS, POST_TYPES_SCHEMA),
    )
