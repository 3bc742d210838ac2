"""Example-based tests of the classification, filtering and text rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlscope.functions.columns import html_escape
from crawlscope.operators import flags, ingest
from crawlscope.plans.admin import UnknownView, parse_days, parse_limit, run_view


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


# ---------------------------------------------------------------- agents

@pytest.mark.parametrize(
    "agent, name, other",
    [
        ("Mozilla/5.0 (compatible; GPTBot/1.0; +https://openai.com/gptbot)", "GPTBot", 0),
        ("Mozilla/5.0 AppleWebKit/537.36 (KHTML, like Gecko; compatible; ClaudeBot/1.0)", "ClaudeBot", 0),
        ("Mozilla/5.0 (compatible; PerplexityBot/1.0)", "PerplexityBot", 0),
        ("Googlebot GPTBot", "GPTBot", 0),  # rule order wins over text position
        ("Mozilla/5.0 (compatible; Google-Extended)", "Google-Extended", 0),
        (None, None, 1),
        ("", None, 1),
        ("curl/8.5.0", None, 1),
        ("Mozilla/5.0", None, 1),
        ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36", None, 1),
        ("Applebot/0.1", None, 1),
        ("Mozilla/5.0 (Linux; CUBOT X30) Chrome/120.0", None, 1),
        ("Lynx/2.9", None, 0),
        ("Mozilla/5.0 (X11; Linux x86_64) Chrome/120.0 Safari/537.36", None, 0),
        ("mozilla/5.0 (X11)", None, 0),  # the browser prefix is case-sensitive
        ("x" * 500 + "GPTBot", "GPTBot", 0),  # classified on the full agent
    ],
)
def test_agent_rules(spark, agent, name, other):
    df = spark.createDataFrame([(agent,)], "user_agent string")
    row = ingest.classify_other_bots(ingest.classify_ai_bots(df)).collect()[0]
    assert row["bot_name"] == name
    assert row["is_ai_bot"] == (1 if name else 0)
    assert row["is_other_bot"] == other


def test_agent_is_cut_after_classification(spark):
    df = spark.createDataFrame([(1, "/", "", "x" * 500 + "GPTBot", "é" * 600)], "id long, path string, query string, user_agent string, referer string")
    row = ingest.normalize_requests(ingest.classify_ai_bots(df)).collect()[0]
    assert row["bot_name"] == "GPTBot" and row["user_agent"] == "x" * 500
    assert row["referer"] == "é" * 500  # cut on code points


# ---------------------------------------------------------------- scanner rules

@pytest.mark.parametrize(
    "url, dropped, noise",
    [
        ("/.env", True, True),
        ("/wp-login.php", True, True),
        ("/phpinfo.php.bak", True, True),
        ("//a", True, True),
        ("/main.ts", True, False),
        ("/API", True, False),
        ("/?debug=1", True, False),
        ("/data.json", False, True),
        ("/CREDENTIALS", False, True),
        ("/packages.md", False, True),
        ("/xenvironment", False, True),
        ("/index.md?f=a.php", False, True),
        ("/information.md", False, False),
        ("/?debugger=1", False, False),
        ("/robots.txt", False, False),
    ],
)
def test_probe_rules_and_denylist(spark, url, dropped, noise):
    path, _, query = url.partition("?")
    query = "?" + query if query else ""
    df = spark.createDataFrame([(path, query, url)], "path string, query string, url_path string")
    row = df.select(
        (ingest.probe_path(F.col("path")) | ingest.probe_query(F.col("query"))).alias("d"),
        flags.scanner_noise(F.col("url_path")).alias("n"),
    ).collect()[0]
    assert (row["d"], row["n"]) == (dropped, noise)


def test_probe_path_end_is_end_of_text(spark):
    # Java's '$' would also match before a final newline; the rule must not.
    df = one_col(spark, ["/app.js", "/app.js\n", "/Credentials", "/credentials", None])
    assert col_values(df, ingest.probe_path(F.col("v"))) == [True, False, False, True, False]


@pytest.mark.parametrize("query, dropped", [
    ("?debug=1", True), ("?a=1&CMD", True), ("?eval", True), ("?debugger=1", False),
    ("?mycmd=1", False), ("?x=shell", False), ("", False), (None, False),
])
def test_probe_query_keys(spark, query, dropped):
    df = one_col(spark, [query])
    assert col_values(df, ingest.probe_query(F.col("v"))) == [dropped]


@pytest.mark.parametrize("path, dropped", [
    ("/admin/logs", True), ("/static/a.png", True), ("/admin", False), ("/Admin/x", False), (None, False),
])
def test_unlogged_routes(spark, path, dropped):
    assert col_values(one_col(spark, [path]), ingest.unlogged_route(F.col("v"))) == [dropped]


# ---------------------------------------------------------------- hashing, routes

def test_ip_hash(spark):
    df = one_col(spark, ["192.0.2.1", "", None])
    assert col_values(df, ingest.ip_hash(F.col("v"))) == ["37fcff24bf62035b", "", ""]


@pytest.mark.parametrize(
    "path, query, upstream, logged, route, status",
    [
        ("/docs/principles.md", "?view", 404, None, "redirect", 301),
        ("/.well-known/security.txt", "", 404, None, "security_txt", 200),
        ("/", "", 200, None, "home", 200),
        ("/", "", 500, None, "home", 404),
        ("/a.md", "?x=1&view", 200, None, "view", 200),
        ("/a.md", "?view=1", 304, None, "raw", 304),
        ("/a.MD", "?view", 200, None, "raw", 200),
        ("/a.md", "?preview", 200, None, "raw", 200),
        ("/a.md", "?view", 200, 500, "view", 500),  # a render failure wins
        ("/x", None, None, None, "raw", None),
    ],
)
def test_routes(spark, path, query, upstream, logged, route, status):
    df = spark.createDataFrame(
        [(path, query, upstream, logged)], "path string, query string, upstream_status int, status_code int"
    )
    row = ingest.classify_routes(df).collect()[0]
    assert (row["route"], row["status_code"]) == (route, status)


def test_redirect_keeps_query_and_is_one_hop(spark):
    df = spark.createDataFrame(
        [("/docs/principles.md", "?view"), ("/llms-full.txt", None), ("/docs/growth-to-100.md", "")],
        "path string, query string",
    )
    assert col_values(ingest.resolve_redirects(df), "redirect_to") == [
        "/docs/weekly-review-template.md?view", "/llms.txt", None,
    ]


# ---------------------------------------------------------------- referrers

@pytest.mark.parametrize(
    "referer, host, category",
    [
        (None, None, "direct"), ("", None, "direct"),
        ("https://chatgpt.com/", "chatgpt.com", "ai_search"),
        ("https://gemini.google.com/app", "gemini.google.com", "ai_search"),
        ("https://www.google.co.jp/search?q=a", "www.google.co.jp", "search"),
        ("https://www.bing.com/chat", "www.bing.com", "search"),
        ("https://t.co/a", "t.co", "social"),
        ("https://www.netflix.com/", "www.netflix.com", "social"),
        ("https://demo.pages.dev/index.md", "demo.pages.dev", "internal"),
        ("https://Blog.Example.org/p", "blog.example.org", "other"),
        ("https://chatgpt.com:443/", "chatgpt.com:443", "other"),
        ("HTTPS://x.com/", "https:", "other"),
        ("android-app://com.google.android.gm/", "android-app:", "other"),
        ("/relative", "", "other"),
        ("reddit.com", "reddit.com", "social"),
        ("https://ＥＸＡＭＰＬＥ.jp/", "ＥＸＡＭＰＬＥ.jp", "other"),  # only ASCII letters are folded
    ],
)
def test_referrer_rules(spark, referer, host, category):
    df = spark.createDataFrame([(referer,)], "referer string")
    row = flags.categorize_referrers(df).collect()[0]
    assert (row["host"], row["category"]) == (host, category)


def test_only_ascii_letters_are_compared_without_case(spark):
    rows = spark.createDataFrame([("/PACKAGE", "https://Kagi.com/"), ("/pac\u212aage", "https://\u212aagi.com/")], "url_path string, referer string")
    got = [(r.is_scanner_noise, r.category) for r in flags.categorize_referrers(flags.flag_scanner_noise(rows)).collect()]
    assert got == [(True, "ai_search"), (False, "other")]


def test_content_and_exposure(spark):
    df = spark.createDataFrame(
        [(p, 200) for p in ["/", "/?view", "/README.MD", "/llms.txt?v=2", "/about.md", "/docs/a.md", "/index.md?view"]],
        "url_path string, status_code int",
    )
    got = df.select(
        flags.content_full(F.col("url_path")), flags.content_weekly(F.col("url_path")),
        flags.unexpected_exposure(F.col("status_code"), F.col("url_path")),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, True, False), (False, False, True), (True, True, True), (True, False, True),
        (True, True, True), (True, True, False), (True, True, False),
    ]


# ---------------------------------------------------------------- windows and admin parameters

def test_window_cutoff_is_inclusive(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 8, 25, 0, 0, 0)), (2, dt.datetime(2026, 8, 24, 23, 59, 59, 999000)), (3, dt.datetime(2026, 9, 3))],
        "id long, timestamp timestamp_ntz",
    )
    kept = [r.id for r in flags.within_window(df, "2026-09-01 00:00:00", days=7).collect()]
    assert sorted(kept) == [1, 3]


@pytest.mark.parametrize("raw, days", [(None, None), ("", None), ("0", 1), ("-5", 1), ("abc", 1), ("7x", 7), ("999", 365)])
def test_admin_days(raw, days):
    assert parse_days(raw) == days


def test_admin_limits():
    assert parse_limit(None) == 50 and parse_limit("5000") == 1000 and parse_limit("0") == 0
    for bad in ("-1", "abc", "5x", "1.5"):
        with pytest.raises(ValueError):
            parse_limit(bad)


def test_unknown_view_is_an_error(spark):
    df = spark.createDataFrame([], "id long")
    with pytest.raises(UnknownView):
        run_view(df, "nope")


# ---------------------------------------------------------------- documents


def test_html_escape_round_trip(spark):
    df = one_col(spark, ["<a & 'b'>"])
    assert col_values(df, html_escape(F.col("v"))) == ["&lt;a &amp; &#39;b&#39;&gt;"]
