"""The post catalog: posts of one platform with their account name and content type name.

Posts join accounts and content types with inner equi-joins, so posts with an unknown or
null account or type drop out and repeated dimension keys multiply rows.  The type list has
only a handful of ids, so a shuffle on it would put each type's posts into one task; it is
broadcast after a row-count check.  Accounts are broadcast under a row bound too; beyond it
they take a shuffle join, where AQE splits the partition of an account owning a large share
of the posts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import in_day_range, report_day
from postpulse.operators.joins import ACCOUNTS_BROADCAST_ROWS, TYPES_BROADCAST_ROWS, bounded_broadcast

CATALOG_COLUMNS = ("external_id", "published", "display_name", "name")


def post_catalog(
    posts: DataFrame,
    accounts: DataFrame,
    post_types: DataFrame,
    platform_id: int,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Each combination of a post on the platform, its account on the same platform and its type.

    Returns ``external_id, published, display_name, name`` (plus ``extra_columns`` of posts),
    copied as stored.
    """
    p = posts.where(F.col("platform_id") == platform_id).select(
        "external_id", "published", "account_id", "post_type_id", *extra_columns
    )
    a = accounts.where(F.col("platform_id") == platform_id).select(
        F.col("id").alias("account_id"), "display_name"
    )
    t = post_types.select(F.col("id").alias("post_type_id"), "name")
    a = bounded_broadcast(a, ACCOUNTS_BROADCAST_ROWS)
    t = bounded_broadcast(t, TYPES_BROADCAST_ROWS)
    return p.join(a, "account_id", "inner").join(t, "post_type_id", "inner").select(
        *CATALOG_COLUMNS, *extra_columns
    )


def catalogued_posts(posts: DataFrame, accounts: DataFrame, post_types: DataFrame, platform_id: int) -> DataFrame:
    """``external_id, account_id, published`` of the posts in the catalog, each once."""
    p = posts.where(F.col("platform_id") == platform_id)
    a = accounts.where(F.col("platform_id") == platform_id).select(F.col("id").alias("account_id")).distinct()
    t = post_types.select(F.col("id").alias("post_type_id")).distinct()
    p = p.join(bounded_broadcast(a, ACCOUNTS_BROADCAST_ROWS), "account_id", "left_semi")
    p = p.join(bounded_broadcast(t, TYPES_BROADCAST_ROWS), "post_type_id", "left_semi")
    return p.select("external_id", "account_id", "published").distinct()


def attach_accounts(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog row beside each snapshot row of the same post, or once with nulls if none.

    Snapshot rows of posts outside the catalog are dropped.  Written as a left outer join
    from the catalog, which keeps the snapshot (the larger, non-preserved side) eligible for
    a shuffle hash or sort-merge join.
    """
    c = catalog.withColumnRenamed("external_id", "external_object_id")
    joined = c.join(snapshot, "external_object_id", "left")
    return joined.select(*snapshot.columns, *[x for x in c.columns if x != "external_object_id"])


def catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("external_id").alias("external_object_id")).distinct()


def uncatalogued_readings(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day, snapshot rows (and distinct posts) whose post is not in the catalog."""
    missing = snapshot.join(catalog_ids(catalog), "external_object_id", "left_anti")
    return missing.groupBy("stats_dt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("external_object_id").alias("n_posts")
    )


def catalogued_posts_without_readings(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per display name, catalog rows (and distinct posts) that have no snapshot row."""
    seen = snapshot.select(F.col("external_object_id").alias("external_id")).distinct()
    missing = catalog.join(seen, "external_id", "left_anti")
    return missing.groupBy("display_name").agg(
        F.count(F.lit(1)).alias("n_catalog_rows"), F.count_distinct("external_id").alias("n_posts")
    )


def catalog_fanout_audit(catalog: DataFrame) -> DataFrame:
    """Posts with more than one catalog row, with the distinct names and types among them."""
    return (
        catalog.groupBy("external_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("display_name").alias("n_names"),
            F.count_distinct("name").alias("n_types"),
        )
        .where(F.col("n_rows") > 1)
    )


def catalog_exclusions(posts: DataFrame, accounts: DataFrame, post_types: DataFrame, platform_id: int) -> DataFrame:
    """Why posts rows miss the catalog: the first failing reason per row, counted per reason.

    Accounts are reduced to one row per id (exists, any row on the platform) and types to
    their distinct ids before the joins, so the left joins cannot multiply posts rows.
    """
    account_flags = accounts.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("account_id")).agg(
        F.bool_or(F.coalesce(F.col("platform_id") == platform_id, F.lit(False))).alias("account_on_platform")
    )
    type_ids = post_types.where(F.col("id").isNotNull()).select(F.col("id").alias("post_type_id")).distinct()
    type_ids = bounded_broadcast(type_ids.withColumn("type_known", F.lit(True)), TYPES_BROADCAST_ROWS)
    account_flags = bounded_broadcast(account_flags, ACCOUNTS_BROADCAST_ROWS)
    flagged = posts.join(account_flags, "account_id", "left").join(type_ids, "post_type_id", "left")
    reason = (
        F.when(F.coalesce(F.col("platform_id") != platform_id, F.lit(True)), "post_platform")
        .when(F.col("account_on_platform").isNull(), "no_account")
        .when(~F.col("account_on_platform"), "account_platform")
        .when(F.col("type_known").isNull(), "no_type")
        .otherwise("included")
    )
    return flagged.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("external_id").alias("n_posts")
    )


def shared_display_names(accounts: DataFrame, platform_id: int) -> DataFrame:
    """Display names (exact text) held by two or more account ids on the platform."""
    return (
        accounts.where((F.col("platform_id") == platform_id) & F.col("display_name").isNotNull())
        .groupBy("display_name")
        .agg(F.count_distinct("id").alias("n_accounts"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_accounts") >= 2)
    )


def name_key(c: str):
    """Display name without surrounding white space (Unicode), lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def account_name_variants(accounts: DataFrame, platform_id: int) -> DataFrame:
    """Exact display names whose trimmed, lower-cased key is shared by another exact name.

    The window runs over one row per exact name, partitioned by key, so each window group
    holds only the few spellings of one name.
    """
    names = (
        accounts.where((F.col("platform_id") == platform_id) & F.col("display_name").isNotNull())
        .groupBy(name_key("display_name").alias("name_key"), "display_name")
        .agg(F.count_distinct("id").alias("n_accounts"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    return (
        names.withColumn("n_spellings", spellings)
        .where(F.col("n_spellings") >= 2)
        .select("name_key", "display_name", "n_accounts")
    )


def posts_published_by_type(catalog: DataFrame) -> DataFrame:
    """Distinct posts with a publication time per type name; types without any show 0."""
    return catalog.groupBy("name").agg(
        F.count_distinct(F.when(F.col("published").isNotNull(), F.col("external_id"))).alias("n_posts")
    )


def posts_by_account_and_type(catalog: DataFrame) -> DataFrame:
    """Distinct posts with a publication time per (display name, type name); empty pairs show 0."""
    return catalog.groupBy("display_name", "name").agg(
        F.count_distinct(F.when(F.col("published").isNotNull(), F.col("external_id"))).alias("n_posts")
    )


def posts_published_per_day_by_type(catalog: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct posts published per (day in range, type name)."""
    return (
        catalog.where(in_day_range("published", start, end))
        .groupBy(report_day("published").alias("pub_dt"), "name")
        .agg(F.count_distinct("external_id").alias("n_posts"))
    )
