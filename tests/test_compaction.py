"""Compaction of a log store, on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlscope.session import run_folder
from crawlscope.sources import compaction
from crawlscope.sources.logs import read_log_store, read_with_files, retain_store, with_day, write_log_rows
from crawlscope.sources.schemas import ACCESS_LOG_SCHEMA


def log(spark, first, count):
    """`count` rows over three days; the third day has one row, and optional values are NULL now and then."""
    rows = []
    for i in range(first, first + count):
        when = dt.datetime(2026, 7, 3) if i == 5 else dt.datetime(2026, 7, 1 + i % 2, i % 24)
        rows.append((i, when, f"/{i % 7}.md", "GET", None if i % 3 else "agent", i % 2, None, "h", None, None, None if i % 5 else 200, 0))
    return with_day(spark.createDataFrame(rows, ACCESS_LOG_SCHEMA))


def contents(spark, store):
    return sorted(map(repr, read_log_store(spark, store).collect()))


@pytest.fixture
def store(spark):
    folder = run_folder(spark, "compaction-test")
    for batch in range(4):
        write_log_rows(log(spark, batch * 25, 25), folder)
    return folder


def test_few_files_and_the_same_rows(spark, store):
    before = contents(spark, store)
    opened = read_log_store(spark, store)  # a reader that started earlier
    got = {r.day.day: (r.rows, r.files) for r in compaction.compact_log_store(spark, store, max_rows=20).collect()}
    assert got == {1: (50, 3), 2: (49, 3), 3: (1, 1)}
    assert contents(spark, store) == before == sorted(map(repr, opened.collect()))
    again = compaction.compact_log_store(spark, store, max_rows=20).collect()
    assert all(r.files == r.files_before for r in again)


def test_later_rows_are_merged_with_merged_files(spark, store):
    compaction.compact_log_store(spark, store)
    write_log_rows(log(spark, 100, 10), store)
    assert len(contents(spark, store)) == 110
    got = {r.day.day: (r.rows, r.files_before > 1, r.files) for r in compaction.compact_log_store(spark, store).collect()}
    assert got == {1: (55, True, 1), 2: (54, True, 1), 3: (1, False, 1)}
    assert len(contents(spark, store)) == 110


def test_replaced_files_are_not_read(spark, store):
    compaction.compact_log_store(spark, store)
    read = read_log_store(spark, store).select(F.input_file_name().alias("f")).distinct().collect()
    # The third day was one file already.
    assert sorted(("day=2026-07-03" in r.f, "-compacted/" in r.f) for r in read) == [(False, True), (False, True), (True, False)]


def test_an_unequal_version_is_never_switched_to(spark, store, monkeypatch):
    before, numbered = contents(spark, store), compaction.number_within_groups
    monkeypatch.setattr(compaction, "number_within_groups", lambda *args: numbered(*args).where("id <> 7"))
    with pytest.raises(RuntimeError):
        compaction.compact_log_store(spark, store)
    assert contents(spark, store) == before


def test_expired_days_stay_hidden(spark, store):
    compaction.compact_log_store(spark, store)
    expired = retain_store(spark, store, "2026-07-03 00:00:00", days=1)
    assert [f.rsplit("/", 1)[1] for f in expired] == ["day=2026-07-01"] * 2
    assert {r.day.day for r in compaction.compact_log_store(spark, store).collect()} == {2, 3}


def test_rows_are_numbered_where_they_are(spark, store):
    """Numbers follow the files, so the log isn't sorted or copied for them."""
    numbered = compaction.number_within_groups(read_with_files(spark, store))
    assert "rangepartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
    days = {r.day.day: sorted(r.nth) for r in numbered.groupBy("day").agg(F.collect_list("nth").alias("nth")).collect()}
    assert days == {1: list(range(1, 51)), 2: list(range(1, 50)), 3: [1]}
