"""Jobs over captured requests: the enrichment steps one by one, and the full
ingest into a day-partitioned log store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlscope.operators import ingest as E
from crawlscope.session import run_folder, use_utc
from crawlscope.sources.logs import append_new_rows, read_log_store, read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "raw_requests")


def _each_id(spark, folder) -> DataFrame:
    # Replayed deliveries are exact copies, so any copy stands for the id.
    return _raw(spark, folder).dropDuplicates(["id"])


def classify_ai_bots(spark, folder):
    return E.classify_ai_bots(_each_id(spark, folder)).select("id", "is_ai_bot", "bot_name")


def classify_other_bots(spark, folder):
    return E.classify_other_bots(_each_id(spark, folder)).select("id", "is_other_bot")


def drop_probe_paths(spark, folder):
    return E.drop_probe_paths(_each_id(spark, folder)).select("id", "path")


def drop_probe_queries(spark, folder):
    return E.drop_probe_queries(_each_id(spark, folder)).select("id", "query")


def drop_unlogged_routes(spark, folder):
    return E.drop_unlogged_routes(_each_id(spark, folder)).select("id", "path")


def hash_ips(spark, folder):
    return E.hash_ips(_each_id(spark, folder)).select("id", "ip_hash")


def normalize_requests(spark, folder):
    return E.normalize_requests(_each_id(spark, folder)).select("id", "url_path", "user_agent", "referer")


def resolve_redirects(spark, folder):
    return E.resolve_redirects(_each_id(spark, folder)).select("id", "redirect_to")


def classify_routes(spark, folder):
    return E.classify_routes(_each_id(spark, folder)).select("id", "route", "status_code")


def validate_raw_requests(spark, folder):
    """Quarantine: write malformed captures apart from the log, read them back."""
    target = run_folder(spark, "quarantine")
    E.quarantine_reason(_raw(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("id", "reason")


def ingest_requests(spark, folder):
    """Ingest the captured requests into a new log store and read it back.

    Malformed captures go, as they came, to the folder `<store>-quarantine`.
    """
    store, raw = run_folder(spark, "access-log"), _raw(spark, folder)
    E.quarantined(raw).write.mode("errorifexists").parquet(f"{store}-quarantine")
    append_new_rows(spark, E.ingest_requests(raw), store, same_day_ids=True, deduped=True)
    return read_log_store(spark, store)

