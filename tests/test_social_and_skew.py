"""Worked examples for posts and followers, and the balanced group numbering."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from crawlscope.functions.sequence import exact_group_median, number_within_groups, with_previous

POSTS = "post_id long, account_id long, posted_at timestamp_ntz, post_type string, impressions long, likes long, bookmarks long, replies long"


def test_numbering_matches_window_on_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [(0 if rnd.random() < 0.6 else rnd.randrange(1, 20), rnd.randrange(0, 50), i) for i in range(3000)]
    rows += [(None, 3, 10_000), (None, 1, 10_001)]  # a NULL group is a group too
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = number_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "n")
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert {r.id: r.n for r in got.collect()} == want
    prev = {r.id: r.prev_id for r in with_previous(got, ["g"], "n", ["id"]).collect()}
    assert prev[10_001] == 10_000 and prev[10_000] is None


def test_exact_median_on_even_and_odd_groups(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1), ("a", 9.0, 2), ("a", 3.0, 3), ("a", 4.0, 4), ("b", 5.0, 5), ("b", None, 6), ("c", None, 7)],
        "g string, v double, id long",
    )
    got = {r.g: r.median for r in exact_group_median(df, ["g"], "v", "id").collect()}
    assert got == {"a": 3.5, "b": 5.0}
