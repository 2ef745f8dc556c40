"""Input schemas.  Every column is nullable and no key is enforced."""

from pyspark.sql import types as T

POST_STATS_SCHEMA = T.StructType(
    [
        T.StructField("external_object_id", T.StringType()),
        T.StructField("stats_date", T.TimestampNTZType()),
        T.StructField("stats_ts", T.TimestampNTZType()),
        T.StructField("engagement", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("reach", T.LongType()),
        T.StructField("saved", T.LongType()),
        T.StructField("video_views", T.LongType()),
    ]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("external_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("post_type_id", T.LongType()),
        T.StructField("platform_id", T.IntegerType()),
        T.StructField("published", T.TimestampNTZType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("platform_id", T.IntegerType()),
    ]
)

POST_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

ACCOUNT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("stats_date", T.TimestampNTZType()),
        T.StructField("stats_ts", T.TimestampNTZType()),
        T.StructField("followers", T.LongType()),
    ]
)

# The ingested readings table: the raw reading columns plus the report day it is partitioned by.
READINGS_SCHEMA = T.StructType(POST_STATS_SCHEMA.fields + [T.StructField("stats_dt", T.DateType())])

SCHEMAS = {
    "post_stats": POST_STATS_SCHEMA,
    "posts": POSTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "post_types": POST_TYPES_SCHEMA,
}
