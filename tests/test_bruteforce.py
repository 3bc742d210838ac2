"""Column rules against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlscope.functions import rules as R
from crawlscope.operators import flags, ingest

# Text built from the characters the rules care about, plus a little noise.
ALPHABET = "abcxyzHTPS:/.?&=%_#-0123456789 " + "GgEeNnVvWwPpIiOoMmDdLlTtRrQqUuJjSs"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=50, max_size=120)


def like(value: str, pattern: str) -> bool:
    """SQL LIKE, ASCII case ignored: '%' any run, '_' any one character."""
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, flags=re.IGNORECASE | re.ASCII | re.DOTALL) is not None


def py_host(ref):
    if ref is None or ref == "":
        return None
    s = ref.replace("https://", "").replace("http://", "")
    s = s.split("/", 1)[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def py_category(host):
    if host is None:
        return "direct"
    for name, exact, patterns in R.REFERRER_RULES:
        if host in exact or any(like(host, p) for p in patterns):
            return name
    return "other"


def py_noise(path):
    if path is None:
        return False
    return path in R.SCANNER_NOISE_EXACT or any(like(path, p) for p in R.SCANNER_NOISE_LIKE)


def py_probe_query(q):
    if not q:
        return False
    low = q.lower()
    for i in range(len(q)):
        if i == 0 or q[i - 1] in "?&":
            for key in R.PROBE_QUERY_KEYS:
                end = i + len(key)
                if low.startswith(key, i) and (end == len(q) or q[end] in "=&"):
                    return True
    return False


@settings(max_examples=4, deadline=None)
@given(texts)
def test_referrers_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "referer string")
    got = flags.categorize_referrers(df).collect()
    for v, row in zip(values, got):
        assert row["host"] == py_host(v), v
        assert row["category"] == py_category(py_host(v)), v


@settings(max_examples=4, deadline=None)
@given(texts)
def test_denylist_and_probe_keys_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(flags.scanner_noise(F.col("v")).alias("n"), ingest.probe_query(F.col("v")).alias("q")).collect()
    for v, row in zip(values, got):
        assert row["n"] == py_noise(v), v
        assert row["q"] == py_probe_query(v), v
