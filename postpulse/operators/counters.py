"""What posts and accounts have reached: cumulative counters at a point in time, and their faults.

Counters are cumulative, so the latest reading of a period says all there is to say about it.
Repeated rows change nothing in any of these operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.snapshots import ID, TS

METRICS = ("engagement", "impressions", "reach", "saved", "video_views")


def latest_counters(readings: DataFrame, keys: Sequence[str] = (ID,), metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per key: each metric at the key's greatest reading time.

    Of several readings at that time the greatest value counts; null if none has one.  A null sorts
    before every value, so one maximum over (time, value) gives just that, combined before the shuffle.
    """
    return readings.groupBy(*keys).agg(*[F.max(F.struct(TS, m))[m].alias(m) for m in metrics])


def growth_curve(
    readings: DataFrame, catalog: DataFrame, metrics: Sequence[str] = ("engagement", "impressions", "reach", "saved")
) -> DataFrame:
    """Mean counters per content type name and day of age, over usable readings.

    A post is published on the earliest day that the catalog gives; posts without one are left out, and so
    are readings from before that day.
    """
    per_name = catalog.groupBy("external_id", "name").agg(F.min(F.to_date("published")).alias("day"))
    born = F.min("day").over(Window.partitionBy("external_id"))
    posts = per_name.select(F.col("external_id").alias(ID), "name", born.alias("born")).where("born IS NOT NULL")
    aged = (
        latest_counters(readings, [ID, "reading_dt"], metrics)
        .join(posts, ID)
        .withColumn("age_days", F.datediff("reading_dt", "born"))
        .where("age_days >= 0")
    )
    means = [F.avg(m).alias(f"mean_{m}") for m in metrics]
    return aged.groupBy("name", "age_days").agg(F.count(F.lit(1)).alias("n_posts"), *means)


def counters_at_age(
    readings: DataFrame, posts: DataFrame, age_days: int, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """``posts`` (``external_id``, ``published`` and names) with their counters ``age_days`` after publication.

    A post is published on the earliest day given for it.  Its latest reading of the day counts; posts without
    one are left out, and posts with several names have a row for each.
    """
    names = [c for c in posts.columns if c != "published"]
    born = F.min(F.to_date("published")).over(Window.partitionBy("external_id"))
    due = posts.withColumn("reading_dt", F.date_add(born, age_days)).select(*names, "reading_dt").distinct()
    # Readings of other days drop out before they are aggregated.
    read = readings.withColumnRenamed(ID, "external_id").join(
        due.select("external_id", "reading_dt").distinct(), ["external_id", "reading_dt"], "left_semi"
    )
    reached = latest_counters(read, ["external_id", "reading_dt"], metrics)
    return due.join(reached, ["external_id", "reading_dt"]).select(*names, *metrics)


def counter_drops(readings: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per metric and day, the steps between a post's successive known values, and those that fall.

    A post may hold a large share of all readings, so its steps are taken hour by hour.  One row an hour
    then carries the first and last values, from which the steps between hours follow.  The metrics stay side
    by side until they are counted, so each reading is shuffled once, not once for each metric.
    """
    hour = [ID, "read_dt", "hour"]
    known = (
        readings.where(F.col(ID).isNotNull() & F.col(TS).isNotNull())
        .select(ID, TS, *metrics, F.to_date(TS).alias("read_dt"), F.hour(TS).alias("hour"))
        .repartition(*hour)
        .groupBy(*hour, TS)
        .agg(*[F.max(m).alias(m) for m in metrics])
    )
    earlier = Window.partitionBy(*hour).orderBy(TS).rowsBetween(Window.unboundedPreceding, -1)
    falls = {f"{m}_fall": F.last(m, ignorenulls=True).over(earlier) - F.col(m) for m in metrics}
    within = []
    for m in metrics:
        fall, at = F.col(f"{m}_fall"), F.when(F.col(m).isNotNull(), F.col(TS))
        steps = F.struct(F.count(fall).alias("steps"), F.count_if(fall > 0).alias("drops"), F.max(fall).alias("most"))
        within += [
            F.when(F.count(fall) > 0, steps).alias(f"{m}_within"),
            F.min_by(m, at).alias(f"{m}_first"),
            F.max_by(m, at).alias(f"{m}_last"),
        ]
    hours = known.withColumns(falls).groupBy(*hour).agg(*within)
    before = Window.partitionBy(ID).orderBy("read_dt", "hour").rowsBetween(Window.unboundedPreceding, -1)
    between = {
        f"{m}_between": F.last(f"{m}_last", ignorenulls=True).over(before) - F.col(f"{m}_first") for m in metrics
    }
    counted = []
    for m in metrics:
        fall, inner = F.col(f"{m}_between"), F.col(f"{m}_within")
        most = F.greatest(inner["most"], fall)
        counted.append(
            F.struct(
                F.lit(m).alias("variable"),
                (F.count(fall) + F.coalesce(F.sum(inner["steps"]), F.lit(0))).alias("n_steps"),
                (F.count_if(fall > 0) + F.coalesce(F.sum(inner["drops"]), F.lit(0))).alias("n_drops"),
                F.max(F.when(most > 0, most)).alias("max_drop"),
            )
        )
    return (
        hours.withColumns(between)
        .groupBy("read_dt")
        .agg(F.array(*counted).alias("counted"))
        .select("read_dt", F.inline("counted"))
        .select("variable", "read_dt", "n_steps", "n_drops", "max_drop")
        .where("n_steps > 0")
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Runs of days without a usable reading between two days on which the post was read.

    Each window partition holds the days of one post, so the calendar bounds it.
    """
    days = readings.select(ID, "reading_dt").distinct()
    before = F.lag("reading_dt").over(Window.partitionBy(ID).orderBy("reading_dt"))
    return (
        days.withColumn("before", before)
        .withColumn("n_days", F.datediff("reading_dt", "before") - 1)
        .where("n_days > 0")
        .select(ID, F.date_add("before", 1).alias("gap_start"), F.date_sub("reading_dt", 1).alias("gap_end"), "n_days")
    )


def top_posts(readings: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` posts of each display name with the most engagement; ties at the edge are all kept."""
    names = catalog.select("display_name", "external_id").distinct()
    reached = latest_counters(readings).where("engagement IS NOT NULL").withColumnRenamed(ID, "external_id")
    rank = F.rank().over(Window.partitionBy("display_name").orderBy(F.desc("engagement")))
    ranked = names.join(reached, "external_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("display_name", "external_id", "rank", *METRICS)


def followers_by_day(account_readings: DataFrame) -> DataFrame:
    """``account_id, stats_dt, followers``: what an account's latest reading of each day says, null if nothing."""
    usable = account_readings.where("account_id IS NOT NULL AND stats_date IS NOT NULL AND stats_ts IS NOT NULL")
    return latest_counters(usable.withColumn("stats_dt", F.to_date("stats_date")), ["account_id", "stats_dt"], ["followers"])


def followers_by_name(account_readings: DataFrame, accounts: DataFrame, platform_id: int) -> DataFrame:
    """Followers per display name and report day: the sum over the name's accounts read on that day.

    An account counts with its latest reading of the day.  The sum is null if one of these has no count, as
    a total over part of the accounts would look like a loss of followers.
    """
    per_day = followers_by_day(account_readings)
    names = accounts.where(F.col("platform_id") == platform_id).select(F.col("id").alias("account_id"), "display_name")
    whole = F.count("followers") == F.count(F.lit(1))
    return (
        per_day.join(names.distinct(), "account_id")
        .groupBy("display_name", "stats_dt")
        .agg(F.when(whole, F.sum("followers")).alias("followers"))
    )


def scorecard(readings: DataFrame, published: DataFrame, followers: DataFrame) -> DataFrame:
    """Per display name: posts published, what they reached, followers, and engagement per follower.

    ``published`` holds the catalog rows to count, ``followers`` one row per display name.  A total is null
    if a post that was read lacks the value, or if no post was read.
    """
    metrics = ("engagement", "impressions", "reach", "saved")
    reached = latest_counters(readings, metrics=metrics).withColumnRenamed(ID, "external_id").withColumn("read", F.lit(1))
    posts = published.select("display_name", "external_id").distinct().join(reached, "external_id", "left")
    totals = [
        F.when(F.count(m) == F.count("read"), F.sum(m)).cast("double").alias(f"total_{m}") for m in metrics
    ]
    cards = posts.groupBy("display_name").agg(F.count("external_id").alias("n_posts"), *totals)
    known = followers.select(F.col("display_name").alias("_name"), "followers")
    joined = cards.join(known, F.col("display_name").eqNullSafe(F.col("_name")), "left").drop("_name")
    return joined.withColumn("engagement_per_follower", F.try_divide("total_engagement", "followers"))
