"""Audits of the log on small hand-worked tables and on whole ones."""

from __future__ import annotations

import random
from datetime import date, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from crawlscope.jobs import audits as jobs
from crawlscope.jobs import ingest
from crawlscope.operators import audits

BROWSER = "Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36"


def logged(spark, rows):
    """Rows of (id, url_path, user_agent, is_ai_bot, bot_name, is_other_bot, status_code, referer), a minute apart."""
    names = "id long, url_path string, user_agent string, is_ai_bot int, bot_name string, is_other_bot int, status_code int, referer string"
    return spark.createDataFrame(rows, names).selectExpr(
        "*", "TIMESTAMP_NTZ '2026-07-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS timestamp", "if(id = 1, '', 'c') AS ip_hash"
    )


def test_unlisted_crawlers(spark):
    agents = ["SeoCrawler/3.1 SEOCRAWLER/3", "x MJ12bot/v1.4; a-bot/1", "https://a.example/bot)", "CUBOT X3", "GPTBot/1.0", None, "seocrawler/4"]
    logs = logged(spark, [(i, "/robots.txt" if i else "/", a, 0, None, 1, 200, None) for i, a in enumerate(agents)])
    got = {r.crawler: (r.hits, r.clients, r.pages, r.robots_hits) for r in audits.unlisted_crawlers(logs).collect()}
    assert got == {"seocrawler": (2, 1, 2, 1), "mj12bot": (1, 0, 1, 1), "a-bot": (1, 0, 1, 1)}


def test_relabelling_keeps_stored_labels_and_settles(spark):
    rows = [
        (1, "/", "cut agent", 1, "GPTBot", 0, None, None),
        (2, "/", "GPTBot/1.0", 0, None, 1, None, None),
        (3, "/", None, 0, None, 0, None, None),
        (4, "/", BROWSER, 0, None, 0, None, None),
        (5, "/", BROWSER, 0, None, 1, None, None),
    ]
    once = audits.relabel_access_log(logged(spark, rows))
    got = [(r.is_ai_bot, r.bot_name, r.is_other_bot) for r in once.orderBy("id").collect()]
    assert got == [(1, "GPTBot", 0), (1, "GPTBot", 0), (0, None, 1), (0, None, 0), (0, None, 1)]
    assert audits.relabel_access_log(once).exceptAll(once).isEmpty()


def test_funnel(spark):
    docs = spark.createDataFrame([("/index.md",), ("/a.md",), ("/b.md",)], "path string")
    rows = [
        (1, "/?x=1", "", 1, "GPTBot", 0, None, None),
        (2, "/a.md?view", "", 1, "ChatGPT-User", 0, 200, None),
        (3, "/a.md", "", 1, "ChatGPT-User", 0, 404, None),
        (4, "/a.md", "", 0, None, 0, 304, "https://chatgpt.com/"),
        (5, "/a.md", "", 0, None, 1, 200, "https://chatgpt.com/"),
        (6, "/a.mdx", "", 1, "GPTBot", 0, 200, None),
    ]
    found = audits.ai_search_funnel(docs, logged(spark, rows)).collect()
    got = {r.path: (r.training_fetches, r.search_fetches, r.user_fetches, r.visits) for r in found}
    assert got == {"/index.md": (1, 0, 0, 0), "/a.md": (0, 0, 1, 1), "/b.md": (0, 0, 0, 0)}
    assert {r.path: r.first_visit and r.first_visit.minute for r in found} == {"/index.md": None, "/a.md": 4, "/b.md": None}


def test_outcomes_of_small_captures(spark):
    rows = [(1, "/a.md", "GET"), (1, "/a.md", "GET"), (2, "/.env", "GET"), (3, None, "GET"), (4, "/admin/logs", "GET")]
    raw = spark.createDataFrame(rows, "id long, path string, method string").selectExpr(
        "*", "'' AS query", "TIMESTAMP_NTZ '2026-09-01 10:00:00' AS timestamp"
    )
    got = {(r.day, r.outcome): r.requests for r in audits.ingest_reconciliation(raw).collect()}
    names = ["logged", "duplicate", "probe_path", "malformed", "unlogged_route"]
    assert got == {(date(2026, 9, 1), name): 1 for name in names}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_every_capture_is_accounted_for(spark, request, tables):
    folder = request.getfixturevalue(tables)
    outcomes = jobs.ingest_reconciliation(spark, folder)
    total = outcomes.selectExpr("sum(requests)").first()[0]
    assert total == spark.read.parquet(f"{folder}/raw_requests.parquet").count()
    assert audits.unreconciled_days(outcomes, ingest.ingest_requests(spark, folder)).isEmpty()


def test_requests_lost_on_the_way_to_the_log_are_reported(spark, sf001, monkeypatch, caplog):
    log = ingest.ingest_requests(spark, sf001)
    jobs.ingest_reconciliation(spark, sf001)
    assert not caplog.messages
    lost = log.orderBy("id").first()
    monkeypatch.setattr(ingest, "ingest_requests", lambda *_: log.where(log["id"] != lost.id))
    assert jobs.ingest_reconciliation(spark, sf001).columns == ["day", "outcome", "requests"]
    assert [m[:10] for m in caplog.messages] == [str(lost.timestamp.date())]


def test_traffic_anomalies_equal_a_plain_calculation(spark):
    pick, first = random.Random(12), date(2026, 6, 1)
    hits = {"GPTBot": [pick.choice([0, 2, 3, 4]) for _ in range(60)], "human": [pick.randint(3, 30) for _ in range(60)], "other_bot": [0] * 50 + [1, 5, 6, 7, 0, 0, 9, 0, 0, 0]}
    hits["GPTBot"][40], hits["human"][0], hits["human"][45], hits["human"][50] = 30, 1, 0, 90
    rows = [(first + timedelta(days=i), name, n) for name, counts in hits.items() for i, n in enumerate(counts)]
    logs = (
        spark.createDataFrame(rows, "date date, name string, n int")
        .withColumn("again", F.explode(F.expr("array_repeat(0, n)")))
        .select(
            F.col("date").cast("timestamp_ntz").alias("timestamp"), F.lit(BROWSER).alias("user_agent"), (F.col("name") == "GPTBot").cast("int").alias("is_ai_bot"),
            F.when(F.col("name") == "GPTBot", "GPTBot").alias("bot_name"), (F.col("name") == "other_bot").cast("int").alias("is_other_bot"),
        )
    )
    want = set()
    for name, counts in hits.items():
        for i in range(28, 58):  # the last two days come after the time of the report
            usual = median(counts[i - 28 : i])
            spread = median(abs(n - usual) for n in counts[i - 28 : i])
            if abs(counts[i] - usual) > 5 * max(spread, 1):
                want.add((name, first + timedelta(days=i), counts[i], usual, spread, "high" if counts[i] > usual else "low"))
    assert {r[0] for r in want} == {"GPTBot", "human", "other_bot"} and want == {tuple(r) for r in audits.traffic_anomalies(logs, first + timedelta(days=58)).collect()}
    assert not audits.traffic_anomalies(logs.limit(0), first).collect()


def test_traffic_anomalies_job(spark, sf001):
    got = jobs.traffic_anomalies(spark, sf001)
    assert got.columns == ["series", "day", "hits", "usual", "spread", "direction"]
    assert all(abs(r.hits - r.usual) > 5 * max(r.spread, 1) for r in got.collect())
