"""Daily traffic totals that outlive the log.

The table is kept by day, and a run replaces the days that it covers. Nothing
is overwritten or deleted: each run writes its rows to a folder of its own and
then notes, in `<table>-runs`, which days they are for. Readers take every day
from the latest run noted for it. They see a day as it was or as it is now,
never a mix, and never anything of a run that was interrupted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.sources.logs import store_exists

TOTAL_KEYS = ("day", "url_path", "is_ai_bot", "bot_name", "is_other_bot", "status_code")
TOTAL_SCHEMA = (
    "url_path string, is_ai_bot int, bot_name string, is_other_bot int, status_code int, "
    "hits long, first_seen timestamp_ntz, last_seen timestamp_ntz, run string, day date"
)
RUN_SCHEMA = "day date, number long, run string"


def daily_totals(logs: DataFrame) -> DataFrame:
    """Requests per day, page, crawler, kind of client and status, with the first and the last; NULL is a value of its own."""
    return logs.groupBy(F.to_date("timestamp").alias("day"), *TOTAL_KEYS[1:]).agg(
        F.count(F.lit(1)).alias("hits"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def _runs(spark: SparkSession, table: str) -> DataFrame:
    if not store_exists(spark, f"{table}-runs"):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(f"{table}-runs")


def update_daily_totals(logs: DataFrame, table: str) -> None:
    """Replace the totals of all days that `logs` has rows of; all other days stay as they are.

    `logs` must hold these days whole. One run at a time may update a table.
    """
    spark, run = logs.sparkSession, uuid.uuid4().hex
    number = (_runs(spark, table).agg(F.max("number")).first()[0] or 0) + 1
    # The keys' shuffle leaves a day in every task, so days are brought together before the write.
    daily_totals(logs).repartitionByRange("day", "url_path").write.partitionBy("day").parquet(f"{table}/run={run}")
    written = spark.read.schema(TOTAL_SCHEMA).parquet(f"{table}/run={run}").select("day").distinct()
    written.select("day", F.lit(number).cast("long").alias("number"), F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{table}-runs")


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals of every day that was ever counted."""
    latest = _runs(spark, table).groupBy("day").agg(F.max_by("run", "number").alias("run"))
    rows = spark.read.schema(TOTAL_SCHEMA).parquet(table)
    return rows.join(latest, ["day", "run"]).select(*TOTAL_KEYS, "hits", "first_seen", "last_seen")


def bot_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Per AI crawler over all time: requests, distinct pages, first and last seen; most active first."""
    return (
        totals.where(F.col("is_ai_bot") == 1)
        .groupBy("bot_name")
        .agg(
            F.sum("hits").alias("access_count"),
            F.count_distinct("url_path").alias("unique_pages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .orderBy(F.desc("access_count"), F.col("bot_name").asc_nulls_first())
    )
