"""Site index, broken links, stale copies, shared logs and weekly changes on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import tempfile
from html.parser import HTMLParser
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from crawlscope.operators import links
from crawlscope.sources import sharing, site_index


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(2)


def test_sitemaps_are_valid_and_split(spark):
    docs = [("/index.md", "公開: 2026-05-01\nHome"), *[(f"/docs/{i}&<b>.md", "最終更新: 2026-07-02\nText") for i in range(7)], ("/x.md", "")]
    folder = tempfile.mkdtemp(prefix="site-test-")
    index = site_index.publish_site_index(frame(spark, docs, "path string, markdown string"), folder, "https://site.example", per_file=4)
    assert {r.path: r.entry for r in index.collect()}["/x.md"] == "- [/x.md](/x.md): No description"
    texts = spark.read.text(f"{folder}/sitemaps", wholetext=True).orderBy("sitemap").collect()
    assert [r.sitemap for r in texts] == [1, 2, 3]
    found = []
    for r in texts:
        urls = [[x.text for x in url] for url in ElementTree.fromstring(r.value.encode())]
        assert len(urls) <= 4
        found += urls
    want = [["https://site.example" + p, *(["2026-07-02"] if "docs" in p else [])] for p, _ in docs[1:]]
    want += [["https://site.example/index.md", "2026-05-01"], ["https://site.example/", "2026-05-01"], ["https://site.example/llms.txt"]]
    assert found == sorted(want)
    overview = [r.value for r in spark.read.text(f"{folder}/llms.txt").collect()]
    assert overview[0] == "# Documents" and sorted(x for x in overview if x[:1] == "-") == sorted(r.entry for r in index.collect())


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.found = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.found += [v for k, v in attrs if k == "href" and v is not None][:1]


def test_anchor_targets_equal_an_html_parser(spark):
    pick = random.Random(4)
    parts = ['<a href="/a.md">', "<A\nHREF = '/b.md?x#y'>", '<a class="x > y" data-href="/no.md" href="/c.md">t</a>', "<a title='href=\"/no.md\"' href='/d.md'>"]
    parts += ["<a name=top>", "<abbr href='/no.md'>", "<link href='/no.md'>", "text a href='/no.md' ", '<a href="">', "</a>", "<a disabled href='it\"s.md'>", "<br/>"]
    pages = ["".join(pick.choices(parts, k=12)) for _ in range(60)] + ["", "<a href='/z.md'>" * 5000]
    rows = frame(spark, list(enumerate(pages)), "page_id long, html string").select("page_id", links.anchor_targets(F.col("html"))).collect()
    for i, got in rows:
        parser = Anchors()
        parser.feed(pages[i])
        assert got == parser.found


def test_broken_links(spark):
    html = '<a href="/old.md?view"><a href="/old.md#x"><a href=\'/gone.MD\'><a href="/here.md"><a href="//host/gone.md"><a href="x.md"><a href="/Here.md"><a href="/a.txt">'
    docs = frame(spark, [("/old.md", ""), ("/here.md", "")], "path string, markdown string")
    got = links.broken_links(frame(spark, [(1, html), (2, "")], "page_id long, html string"), docs, (("/old.md", "/new.md"),))
    want = [(1, "/Here.md", "missing", 1, None), (1, "/gone.MD", "missing", 1, None), (1, "/old.md", "retired", 2, "/new.md")]
    assert sorted(map(tuple, got.collect())) == want


def test_stale_copies(spark):
    docs = frame(spark, [("/a.md", "最終更新: 2026-07-10"), ("/b.md", "公開: 2026-07-10"), ("/c.md", "最終更新: 2026-07-10")], "path string, markdown string")

    def at(day, hour=0):
        return dt.datetime(2026, 7, day, hour)

    rows = [
        (at(9, 23), "/a.md", "GPTBot", 1, 200),
        (at(10), "/a.md?view", "GPTBot", 1, 304),
        (at(12), "/a.md", "GPTBot", 1, None),
        (at(9), "/a.md", "ClaudeBot", 1, 200),
        (at(11), "/a.md", "ClaudeBot", 1, 404),
        (at(11), "/a.mdx", "ClaudeBot", 1, 200),
        (at(11), "/b.md", "GPTBot", 1, 200),
        (at(11), "/c.md", None, 0, 200),
    ]
    logs = frame(spark, rows, "timestamp timestamp_ntz, url_path string, bot_name string, is_ai_bot int, status_code int")
    got = sorted(map(tuple, links.stale_crawler_copies(docs, logs).collect()))
    day = dt.date(2026, 7, 10)
    assert got == [("/a.md", "ClaudeBot", day, at(9), None, None, True), ("/a.md", "GPTBot", day, at(12), at(10), 0, False)]


def test_shared_log_hides_tokens_and_clients(spark):
    urls = ["/admin?Token=ab&x=1", "/a?x=1&token=#end", "/a?token", "/a?mytoken=1", "/a?token=a?token=b&TOKEN=c", None]
    rows = [(u, u, h) for u, h in zip(urls, ["0123456789abcdef", "", None, "0123456789abcdef", "f", "f"])]
    # The secret is made up for the test.
    shared = sharing.shareable_log(spark.createDataFrame(rows, "url_path string, referer string, ip_hash string"), "made-up-secret")
    got = shared.collect()
    hidden = ["/admin?Token=REDACTED&x=1", "/a?x=1&token=REDACTED#end", "/a?token", "/a?mytoken=1", "/a?token=REDACTED&TOKEN=REDACTED", None]
    assert [r.url_path for r in got] == [r.referer for r in got] == hidden
    own = hashlib.sha256(b"made-up-secret0123456789abcdef").hexdigest()[:16]
    assert [r.ip_hash for r in got][:4] == [own, "", None, own]
    assert "made-up-secret" not in shared._jdf.queryExecution().toString()
