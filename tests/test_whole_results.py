"""Hand-worked cases for rows that are easy to lose and figures that are easy to invent."""

from __future__ import annotations

import datetime as dt
import json
import os

from crawlscope.__main__ import main
from crawlscope.operators import behaviour, ingest, links
from crawlscope.session import run_folder
from crawlscope.sources.export import json_envelope
from crawlscope.sources.markdown import read_markdown

LOG = "id long, ts string, url_path string, is_ai_bot int, bot_name string, ip_hash string, status_code int"


def logs(spark, *rows):
    return spark.createDataFrame(rows, LOG).selectExpr("*", "CAST(ts AS TIMESTAMP_NTZ) AS timestamp").drop("ts")


def test_markdown_files_with_any_name_are_read(spark, tmp_path):
    files = {"a.md": "x\r\n", "_index.md": "y", ".h.md": "z", "_drafts/x.md": "w", "docs/deep/b +%.md": "é", "docs/empty.md": "", "n.txt": "no", "B.MD": "no"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(tmp_path / name), exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    got = {r.path: r.markdown for r in read_markdown(spark, str(tmp_path)).collect()}
    assert got == {f"/{k}": v for k, v in files.items() if k.endswith(".md")}


def test_malformed_captures_are_kept_whole(spark):
    rows = [(1, None, "/a", "GET"), (None, "2026-09-01", "/b", "GET"), (2, "2026-09-01", None, "GET"), (3, "2026-09-01", "/c", "GET"), (None, None, None, None)]
    raw = spark.createDataFrame(rows, "id long, timestamp string, path string, method string")
    got = sorted((str(r.id), str(r.path), r.reason) for r in ingest.quarantined(raw).collect())
    assert got == [("1", "/a", "missing_timestamp"), ("2", "None", "missing_path"), ("None", "/b", "missing_id"), ("None", "None", "missing_id")]


def test_delay_needs_a_date_and_a_served_page(spark):
    docs = spark.createDataFrame([("/a.md", "公開: 2026-06-01"), ("/b.md", "no date")], "path string, markdown string")
    log = logs(
        spark,
        (1, "2026-06-02 00:00:00", "/a.md", 1, "GPTBot", "c", 404),
        (2, "2026-06-04 00:00:00", "/a.md?view", 1, "GPTBot", "c", 200),
        (3, "2026-06-05 00:00:00", "/b.md", 1, "GPTBot", "c", None),
    )
    got = {r.path: (r.published, r.first_fetch.day, r.days_to_first_fetch) for r in links.publication_to_first_crawl(docs, log).collect()}
    assert got == {"/a.md": ("2026-06-01", 4, 3), "/b.md": (None, 5, None)}


def test_failed_share_counts_known_statuses_only(spark):
    log = logs(
        spark,
        *[(i, "2026-07-10 00:00:00", "/", 1, "GPTBot", "c", s) for i, s in enumerate([200, 404, None, None])],
        (9, "2026-07-10 00:00:00", "/", 1, "Old", "c", None),
    )
    assert {r.bot_name: r.failed_share for r in behaviour.bot_status_mix(log).collect()} == {"GPTBot": 0.5, "Old": None}


def test_new_probe_paths(spark):
    log = logs(
        spark,
        (1, "2026-08-01 00:00:00", "/old", 0, None, "a", 200),
        (2, "2026-08-30 00:00:00", "/old", 0, None, "a", 404),
        (3, "2026-08-30 00:00:00", "/new", 0, None, "a", 404),
        (4, "2026-08-31 00:00:00", "/new", 0, None, "a", 200),
        (5, "2026-08-29 00:00:00", "/new", 0, None, "", 404),
    )
    got = [tuple(r) for r in behaviour.new_probe_paths(log, "2026-09-01 00:00:00").collect()]
    assert got == [("/new", dt.datetime(2026, 8, 29), 3, 1)]


def test_json_keeps_values_with_odd_line_ends(spark):
    value = "a b\u0085c\nd"
    frame = spark.createDataFrame([(value,)], "v string")
    assert json.loads(json_envelope(frame, "L", "x", [frame.v]).first().json)["rows"] == [{"v": value}]


def test_report_from_the_command_line(spark, sf001):
    target = run_folder(spark, "cli-report")
    main(["report", sf001, "--view", "daily", "--days", "7", "--format", "text", "--as-of", "2026-09-01 00:00:00", "--out", target])
    lines = spark.read.text(target, wholetext=True).first().value.split("\n")
    assert lines[0] == "# Daily Summary" and lines[2].startswith("view=daily days=7 count=7") and lines[5].startswith("2026-08-31")
