"""Report packs: several reports over one shared, once-read slice of the log.

The slice is read once (partition-pruned when the log is a day store) and
written as a table; every report of the pack reads that table, so all see
the same snapshot and the log is not scanned again. Each report's rows are
written under the pack folder and the pack returns one row per report with
its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crawlscope.operators import reports
from crawlscope.operators.flags import within_window

PACK_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())])


def _run(spark: SparkSession, logs: DataFrame, as_of, days: int, folder: str,
         plan: dict[str, Callable[[DataFrame], DataFrame]]) -> tuple[DataFrame, dict[str, str]]:
    slice_path = f"{folder}/slice"
    within_window(logs, as_of, days).write.mode("errorifexists").parquet(slice_path)
    shared = spark.read.parquet(slice_path)
    written: dict[str, str] = {}
    sizes = []
    for name, build in plan.items():
        path = f"{folder}/{name}"
        build(shared).write.mode("errorifexists").parquet(path)
        written[name] = path
        sizes.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(sizes, PACK_SCHEMA), written


def weekly_pack(spark: SparkSession, logs: DataFrame, as_of, folder: str, days: int = 7):
    """The six weekly reports over one seven-day slice."""
    plan = {
        "daily_audience": lambda s: reports.daily_audience(s, as_of, days),
        "bot_polling_split": lambda s: reports.bot_polling_split(s, as_of, days),
        "bot_content_fetches": lambda s: reports.bot_content_fetches(s, as_of, days),
        "human_pages": lambda s: reports.human_pages(s, as_of, days),
        "exposure_alerts": lambda s: reports.exposure_alerts(s, as_of, days, limit=20),
        "top_not_found": lambda s: reports.top_not_found(s, as_of, days, limit=20),
    }
    return _run(spark, logs, as_of, days, folder, plan)


def daily_pack(spark: SparkSession, logs: DataFrame, as_of, folder: str):
    """The daily observation reports over one fourteen-day slice."""
    plan = {
        "bot_content_coverage": lambda s: reports.bot_content_coverage(s, as_of, "GPTBot", 14),
        "user_agent_sightings": lambda s: reports.user_agent_sightings(s, as_of, "bingbot", 7, 10),
        "bot_content_log": lambda s: reports.bot_content_log(s, as_of, "OAI-SearchBot", 7),
        "top_not_found_24h": lambda s: reports.top_not_found(s, as_of, days=None, hours=24, limit=15),
        "bot_polling_split_24h": lambda s: reports.bot_polling_split_24h(s, as_of),
    }
    return _run(spark, logs, as_of, 14, folder, plan)

