"""The JSON envelope parses back to the report rows; the text report keeps columns."""

from __future__ import annotations

import json

from crawlscope.jobs import reporting, traffic


def test_json_envelope_round_trip(spark, sf001):
    text = reporting.export_report_json(spark, sf001).collect()[0]["json"]
    doc = json.loads(text)
    assert list(doc) == ["label", "view", "count", "rows"]
    assert doc["label"] == "AI Bot Summary" and doc["view"] == "bot"
    report = traffic.bot_summary(spark, sf001).collect()
    assert doc["count"] == len(report) == len(doc["rows"])
    for got, want in zip(doc["rows"], report):
        assert list(got) == ["bot_name", "access_count", "unique_pages", "first_seen", "last_seen"]
        assert got["bot_name"] == want["bot_name"]
        assert got["access_count"] == want["access_count"] and got["unique_pages"] == want["unique_pages"]
        assert got["first_seen"] == want["first_seen"].strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    assert text.startswith('{\n  "label": ') and '\n    {\n      "bot_name": ' in text


def test_json_envelope_keeps_nulls_and_empty_rows(spark):
    from pyspark.sql import functions as F

    from crawlscope.sources.export import json_envelope

    df = spark.createDataFrame([("a", None), (None, 2)], "name string, n long")
    doc = json.loads(json_envelope(df, "L", "v", [F.col("n").asc_nulls_first()]).collect()[0]["json"])
    assert doc["rows"] == [{"name": "a", "n": None}, {"name": None, "n": 2}]
    empty = json_envelope(df.filter("false"), "L", "v", [F.col("n")]).collect()[0]["json"]
    assert json.loads(empty) == {"label": "L", "view": "v", "count": 0, "rows": []}


def test_text_report_lines(spark, sf001):
    lines = [r.line for r in reporting.export_report_tsv(spark, sf001).orderBy("line_no").collect()]
    assert lines[0] == "# Daily Summary" and lines[1] == "" and lines[3] == ""
    assert lines[2].startswith("view=daily days=7 count=") and lines[2].endswith(" limit=50")
    assert lines[4].split("\t") == ["day", "total", "ai_bots", "humans_or_scanners", "legit_humans"]
    assert all(len(line.split("\t")) == 5 for line in lines[5:])


def test_text_report_of_crawlers_names_the_limit(spark, sf001, tmp_path):
    from crawlscope.plans.admin import publish_report
    from crawlscope.sources.logs import read_access_logs

    logs, target = read_access_logs(spark, f"{sf001}/access_logs.parquet"), str(tmp_path / "report")
    publish_report(logs, target, "bot", "7", None, "text", "2026-09-01 00:00:00")
    params = [r.value for r in spark.read.text(target).collect() if r.value.startswith("view=")]
    assert len(params) == 1 and params[0].startswith("view=bot days=7 count=") and params[0].endswith(" limit=50")
