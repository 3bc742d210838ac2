"""Invariants, approximate answers within their bounds, and plan shapes."""

from __future__ import annotations

import os

import math

import pytest
from compare import duck

from crawlscope.jobs import behaviour, maintenance, traffic
from crawlscope.operators import reports
from crawlscope.session import run_folder
from crawlscope.sources.logs import read_access_logs, retain_store, scan_window, write_log_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audience_sums(spark, sf001):
    for r in traffic.daily_audience(spark, sf001).collect():
        assert r.ai_bot + r.other_bot + r.human == r.total
    for r in traffic.bot_polling_split(spark, sf001).collect():
        assert r.polling + r.content_hits == r.hits
    logs = read_access_logs(spark, f"{sf001}/access_logs.parquet")
    quality = {r.day: r.content_views for r in reports.daily_quality(logs, "2026-09-01", days=30).collect()}
    for r in traffic.daily_quality_strict(spark, sf001).collect():
        assert r.content_views_strict <= quality[r.day]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    logs = read_access_logs(spark, f"{sf001}/access_logs.parquet")
    a = sorted(tuple(r) for r in reports.bot_content_fetches(logs, "2026-09-01").collect())
    b = sorted(tuple(r) for r in reports.bot_content_fetches(logs.repartition(13, "url_path"), "2026-09-01").collect())
    assert a == b


def test_approx_unique_clients_within_bound(spark, sf001):
    got = {r.day: r for r in behaviour.approx_daily_unique_clients(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """SELECT CAST(timestamp AS DATE), count(*), count(DISTINCT CASE WHEN ip_hash <> '' THEN ip_hash END),
                  count(DISTINCT CASE WHEN ip_hash <> '' AND is_ai_bot = 0 AND is_other_bot = 0 THEN ip_hash END)
           FROM access_logs GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for day, n, clients, humans in exact:
        r = got[day]
        assert r.requests == n
        assert abs(r.clients - clients) <= 0.05 * clients
        assert abs(r.human_clients - humans) <= 0.05 * humans


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = {r.day: r for r in behaviour.approx_requests_per_client_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    per_day = con.execute(
        """SELECT CAST(timestamp AS DATE) AS day, list(n ORDER BY n) FROM (
             SELECT timestamp, ip_hash, count(*) OVER (PARTITION BY CAST(timestamp AS DATE), ip_hash) AS n,
                    row_number() OVER (PARTITION BY CAST(timestamp AS DATE), ip_hash) AS k
             FROM access_logs WHERE ip_hash IS NOT NULL AND ip_hash <> '') WHERE k = 1 GROUP BY 1"""
    ).fetchall()
    for day, counts in per_day:
        r = got[day]
        assert r.clients == len(counts) and r.max_requests == counts[-1]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * len(counts))
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert ranks, (q, value)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(counts))


def test_window_scan_prunes_partitions(spark, sf001):
    df = maintenance.scan_access_logs_window(spark, sf001)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-08-18" in plan
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan


def test_top_k_avoids_a_global_sort(spark, sf001):
    plan = _plan(traffic.top_not_found(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    plan = _plan(traffic.recent_non_ai(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["bot_summary_7d", "daily_summary", "human_referrers", "flag_scanner_noise"])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(traffic, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = _plan(traffic.bot_summary_7d(spark, sf001))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,url_path:string,is_ai_bot:int,bot_name:string>" in plan


def test_retention_keeps_the_whole_cutoff_day(spark):
    rows = [(1, "2026-06-03 01:00:00"), (2, "2026-06-02 23:59:59"), (3, "2026-09-05 00:00:00")]
    df = spark.createDataFrame(rows, "id long, ts string").selectExpr(
        "id", "CAST(ts AS TIMESTAMP_NTZ) AS timestamp", "'/' AS url_path", "'GET' AS method", "'' AS user_agent",
        "0 AS is_ai_bot", "CAST(NULL AS STRING) AS bot_name", "'' AS ip_hash", "CAST(NULL AS STRING) AS country",
        "CAST(NULL AS STRING) AS referer", "CAST(NULL AS INT) AS status_code", "0 AS is_other_bot",
        "CAST(CAST(ts AS TIMESTAMP_NTZ) AS DATE) AS day",
    )
    store = run_folder(spark, "retention-test")
    write_log_rows(df, store)
    files = {f.name for f in os.scandir(store)}
    for _ in range(2):
        expired = retain_store(spark, store, "2026-09-01 12:00:00", 90)
        assert [os.path.basename(x) for x in expired] == ["day=2026-06-02"]
        assert sorted(r.id for r in scan_window(spark, store).collect()) == [1, 3]
    assert {f.name for f in os.scandir(store)} == files
    retain_store(spark, store, "2026-08-01 12:00:00", 90)
    assert sorted(r.id for r in scan_window(spark, store).collect()) == [1, 3]

