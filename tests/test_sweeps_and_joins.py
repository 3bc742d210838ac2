"""Sweep boundaries against a brute-force sessioniser, and the salted join."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from crawlscope.functions.sequence import salted_join
from crawlscope.operators.behaviour import human_sessions, scanner_sweeps

T0 = dt.datetime(2026, 8, 1, 0, 0, 0)


def brute_sweeps(rows, gap=dt.timedelta(minutes=30), min_paths=5):
    out = []
    by_ip = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        by_ip.setdefault(r[2], []).append(r)
    for ip, rs in by_ip.items():
        current = [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            if r[1] - prev[1] > gap:
                out.append((ip, current))
                current = []
            current.append(r)
        out.append((ip, current))
    return sorted(
        (ip, s[0][1], s[-1][1], len(s), len({x[3] for x in s}))
        for ip, s in out
        if len({x[3] for x in s}) >= min_paths
    )


def test_sweep_boundaries_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    i = 0
    for ip in ("hot", "a", "b"):
        t = T0
        for _ in range(400 if ip == "hot" else 60):
            step = rnd.choice([dt.timedelta(minutes=30), dt.timedelta(minutes=30, milliseconds=1),
                               dt.timedelta(minutes=29, seconds=59), dt.timedelta(0), dt.timedelta(hours=2),
                               dt.timedelta(minutes=1), dt.timedelta(minutes=59)])
            t = t + step
            i += 1
            rows.append((i, t, ip, f"/probe-{rnd.randrange(12)}.php"))
    # Invented probe traffic for the test: every row is scanner noise.
    df = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, ip_hash string, url_path string").withColumn(
        "status_code", F.lit(404)
    )
    got = sorted(tuple(r) for r in scanner_sweeps(df).collect())
    assert got == brute_sweeps(rows)


def test_sessions_of_readers(spark):
    def view(i, minute, path, referer=None, client="a", status=200):
        return (i, T0 + dt.timedelta(minutes=minute), path, client, referer, status, 0, 0)

    rows = [
        view(2, 1425, "/a.md", "https://claude.ai/chat"), view(1, 1425, "/b.md?view"),  # equal times go by id
        view(3, 1455, "/b.md"), view(4, 1485.1, "/", "https://google.com/"),  # half an hour is one session, more is not
        view(5, 1425, "/a.md", client=""), view(6, 1425, "/a.md", client=None), view(7, 1426, "/c.md", status=404), view(8, 1427, "/x.png"),
    ]
    schema = "id long, timestamp timestamp_ntz, url_path string, ip_hash string, referer string, status_code int, is_ai_bot int, is_other_bot int"
    got = sorted(tuple(r) for r in human_sessions(spark.createDataFrame(rows, schema)).collect())
    assert got == [
        ("a", rows[0][1], rows[2][1], 3, 2, "/b.md?view", "/b.md", "direct"),
        ("a", rows[3][1], rows[3][1], 1, 1, "/", "/", "search"),
    ]


def test_salted_join_equals_plain_join(spark):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i % 7) for i in range(500)], "id long, g long")
    groups = spark.createDataFrame([(g, g * 10) for g in range(0, 6)], "g long, v long")
    plain = sorted(tuple(r) for r in rows.join(groups, "g", "left").select("id", "g", "v").collect())
    salted = sorted(tuple(r) for r in salted_join(rows, groups, ["g"], salts=8).select("id", "g", "v").collect())
    assert salted == plain
