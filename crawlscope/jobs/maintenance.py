"""Jobs that read, store and maintain the log: schema scan, partitioned store,
window scans with partition pruning, legacy upgrade, merge and retention."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crawlscope.jobs import REPORT_AS_OF
from crawlscope.operators import ingest as E
from crawlscope.session import run_folder, use_utc
from crawlscope.sources.logs import (
    append_new_rows,
    read_access_logs as read_log_export,
    read_log_store,
    read_table,
    retain_store,
    scan_window,
    upgrade_legacy_logs as upgrade,
    write_log_rows,
)
from crawlscope.sources.sharing import shareable_log
from crawlscope.sources.totals import read_daily_totals, update_daily_totals


def _store_export(spark: SparkSession, folder: str, label: str) -> str:
    """Lay the flat log export out as a day-partitioned store in a new run folder."""
    use_utc(spark)
    store = run_folder(spark, label)
    write_log_rows(read_log_export(spark, f"{folder}/access_logs.parquet"), store, mode="errorifexists")
    return store


def read_access_logs(spark, folder):
    use_utc(spark)
    return read_log_export(spark, f"{folder}/access_logs.parquet")


def scan_access_logs_window(spark, folder, as_of=REPORT_AS_OF, days=14):
    store = _store_export(spark, folder, "log-store")
    return scan_window(spark, store, as_of, days)


def upgrade_legacy_logs(spark, folder):
    """Upgrade the legacy export into the current layout and write the combined
    log partitioned by day."""
    use_utc(spark)
    store = run_folder(spark, "upgraded-log")
    logs = read_table(spark, folder, "access_logs")
    legacy = read_table(spark, folder, "legacy_logs")
    write_log_rows(upgrade(legacy, logs), store, mode="errorifexists")
    return read_log_store(spark, store)


def merge_into_access_log(spark, folder):
    """Upsert freshly ingested requests into the stored log. Stored rows are never rewritten."""
    store = _store_export(spark, folder, "merged-log")
    append_new_rows(spark, E.ingest_requests(read_table(spark, folder, "raw_requests")), store, deduped=True)
    return read_log_store(spark, store)


def apply_retention(spark, folder, as_of="2026-09-01 12:00:00", days=90):
    """Take expired day partitions out of the stored log and read what is left."""
    store = _store_export(spark, folder, "log-with-retention")
    retain_store(spark, store, as_of, days)
    return read_log_store(spark, store)


def daily_traffic_rollup(spark, folder, table=None):
    """Bring the daily totals in `table` (by default a new one) up to date with the log and read them all."""
    use_utc(spark)
    table = table or run_folder(spark, "daily-totals")
    update_daily_totals(read_log_export(spark, f"{folder}/access_logs.parquet"), table)
    return read_daily_totals(spark, table)


def share_access_log(spark, folder, secret="test-secret", target=None):
    """Write the log with all new requests to `target` (by default a new folder), without tokens and traceable clients."""
    target = target or run_folder(spark, "shared-log")
    # The store is laid out by day already, so the copy needs no shuffle.
    write_log_rows(shareable_log(merge_into_access_log(spark, folder), secret), target, mode="errorifexists", laid_out=True)
    return read_log_store(spark, target)
