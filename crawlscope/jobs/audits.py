"""Jobs that check the access log and the captured requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from crawlscope.jobs import REPORT_AS_OF, ingest
from crawlscope.operators import audits as A
from crawlscope.session import ensure_checkpoint_dir, run_folder, use_utc
from crawlscope.sources.logs import read_access_logs, read_table

LOG = logging.getLogger(__name__)


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_access_logs(spark, f"{folder}/access_logs.parquet")


def unlisted_crawlers(spark, folder):
    return A.unlisted_crawlers(_logs(spark, folder))


def relabel_access_log(spark, folder):
    """Write the relabelled log to a folder of its own, by day; the stored log stays as it is."""
    target = run_folder(spark, "relabelled-log")
    A.relabel_access_log(_logs(spark, folder)).repartitionByRange("day", "id").write.partitionBy("day").parquet(target)
    return spark.read.parquet(target)


def traffic_anomalies(spark, folder, as_of=REPORT_AS_OF):
    return A.traffic_anomalies(_logs(spark, folder), as_of)


def ingest_reconciliation(spark, folder, log: DataFrame | None = None):
    """Captured requests per day and outcome. Days on which the written log differs are reported as warnings.

    `log` holds the rows that an ingest of these captures wrote; without it, they are ingested into a new log.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    outcomes = A.ingest_reconciliation(read_table(spark, folder, "raw_requests")).checkpoint()
    written = ingest.ingest_requests(spark, folder) if log is None else log
    for row in A.unreconciled_days(outcomes, written).orderBy("day").collect():
        LOG.warning("%s: the log has %d rows, but %d requests should have been logged", row.day, row.written, row.expected)
    return outcomes


def ai_search_funnel(spark, folder):
    return A.ai_search_funnel(read_table(spark, folder, "docs"), _logs(spark, folder))
