"""Fixed schemas of the site's tables (read with these; never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("url_path", T.StringType(), False),
    T.StructField("method", T.StringType(), False),
    T.StructField("user_agent", T.StringType()),
    T.StructField("is_ai_bot", T.IntegerType(), False),
    T.StructField("bot_name", T.StringType()),
    T.StructField("ip_hash", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("is_other_bot", T.IntegerType(), False),
])

LOG_COLUMNS = [f.name for f in ACCESS_LOG_SCHEMA.fields]

# The stored log adds the UTC calendar day it is partitioned by.
STORED_LOG_SCHEMA = T.StructType(ACCESS_LOG_SCHEMA.fields + [T.StructField("day", T.DateType())])
STORED_COLUMNS = LOG_COLUMNS + ["day"]

# Merged files lie in a folder per version; a note names the version and one file that it replaces.
MERGED_LOG_SCHEMA = T.StructType(STORED_LOG_SCHEMA.fields + [T.StructField("version", T.StringType())])
COMPACTION_SCHEMA = "version string, replaced string"

# The layout before the status/other-bot migration: the first ten columns.
LEGACY_LOG_SCHEMA = T.StructType(ACCESS_LOG_SCHEMA.fields[:10])

RAW_REQUEST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("upstream_status", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
])

DOCS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("markdown", T.StringType(), False),
])

HTML_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("html", T.StringType(), False),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType(), False),
    T.StructField("account_id", T.LongType(), False),
    T.StructField("posted_at", T.TimestampNTZType(), False),
    T.StructField("post_type", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("bookmarks", T.LongType()),
    T.StructField("replies", T.LongType()),
])

POST_PAIRS_SCHEMA = T.StructType([
    T.StructField("left_id", T.LongType(), False),
    T.StructField("right_id", T.LongType(), False),
])

FOLLOWERS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType(), False),
    T.StructField("day", T.DateType(), False),
    T.StructField("followers", T.LongType()),
])

TABLE_SCHEMAS = {
    "access_logs": ACCESS_LOG_SCHEMA,
    "legacy_logs": LEGACY_LOG_SCHEMA,
    "raw_requests": RAW_REQUEST_SCHEMA,
    "docs": DOCS_SCHEMA,
    "html_pages": HTML_PAGES_SCHEMA,
    "posts": POSTS_SCHEMA,
    "post_pairs": POST_PAIRS_SCHEMA,
    "followers": FOLLOWERS_SCHEMA,
}
