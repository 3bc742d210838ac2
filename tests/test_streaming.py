"""The ingest stream equals the batch ingest, across a restart and a replayed batch."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from crawlscope.operators.ingest import ingest_requests
from crawlscope.sources.schemas import RAW_REQUEST_SCHEMA
from crawlscope.streaming import ingest_stream
from crawlscope.streaming.ingest_stream import (
    StreamTables,
    ingest_batch,
    read_bot_hits,
    read_daily_audience,
    read_quarantine,
    read_stream_log,
    start_ingest_stream,
)

T0 = dt.datetime(2026, 9, 2, 10, 0, 0)


def _req(i, minutes, path="/docs/a.md", query="", agent="Mozilla/5.0 (X11) Chrome/120.0 Safari/537.36", status=200):
    # Invented requests for the test (documentation-range addresses).
    return (i, T0 + dt.timedelta(minutes=minutes), path, query, "GET", agent, None, "JP", f"192.0.2.{i % 250}", status, None)


def test_stream_restart_and_replay(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint, tables = f"{base}/landing", f"{base}/ckpt", StreamTables(f"{base}/out")
    wave1 = [_req(1, 0), _req(2, 5, agent="GPTBot/1.0"), _req(3, 6, path="/.env", status=404),
             (4, None, "/x", "", "GET", "curl/8", None, None, None, 200, None)]
    wave2 = [_req(2, 5, agent="GPTBot/1.0"),  # replayed delivery of an already logged request
             _req(5, -60 * 30, path="/robots.txt", agent="GPTBot/1.0"),  # late: a day earlier
             _req(6, 9, path="/", query="?debug=1"), _req(7, 10, path="/admin/logs"), _req(8, 11)]
    spark.createDataFrame(wave1, RAW_REQUEST_SCHEMA).write.parquet(landing)
    start_ingest_stream(spark, landing, tables, checkpoint).awaitTermination()
    spark.createDataFrame(wave2, RAW_REQUEST_SCHEMA).write.mode("append").parquet(landing)
    start_ingest_stream(spark, landing, tables, checkpoint).awaitTermination()

    batch = spark.createDataFrame(wave1 + wave2, RAW_REQUEST_SCHEMA)
    want = sorted(tuple(r) for r in ingest_requests(batch).collect())
    assert sorted(tuple(r) for r in read_stream_log(spark, tables).collect()) == want
    assert sorted(r.id for r in read_stream_log(spark, tables).collect()) == [1, 2, 5, 8]

    # Replaying a micro-batch changes nothing.
    ingest_batch(spark, spark.createDataFrame(wave2, RAW_REQUEST_SCHEMA), 1, tables)
    assert sorted(tuple(r) for r in read_stream_log(spark, tables).collect()) == want
    days = {r.day: (r.total, r.ai_bot) for r in read_daily_audience(spark, tables).collect()}
    assert days == {dt.date(2026, 9, 1): (1, 1), dt.date(2026, 9, 2): (3, 1)}
    quarantined = read_quarantine(spark, tables).collect()
    assert [(r.id, r.path, r.user_agent, r.reason) for r in quarantined] == [(4, "/x", "curl/8", "missing_timestamp")]


@pytest.mark.parametrize("step", ["write_log_rows", "daily_bot_hits"])
def test_a_batch_that_broke_off_counts_once(spark, monkeypatch, step):
    """Whatever step fails, the repeated batch completes it, and later ones add to it."""
    tables = StreamTables(tempfile.mkdtemp(prefix="stream-test-"))
    first = spark.createDataFrame([_req(1, 0), _req(2, 1, agent="GPTBot/1.0"), (None, T0, "/y", "", "GET", *[None] * 6)], RAW_REQUEST_SCHEMA)
    with monkeypatch.context() as broken:

        def fail(*_):
            raise OSError("made-up failure")

        broken.setattr(ingest_stream, step, fail)
        with pytest.raises(OSError):
            ingest_batch(spark, first, 0, tables)
    ingest_batch(spark, first, 0, tables)
    ingest_batch(spark, spark.createDataFrame([_req(1, 0), _req(3, 7, "/robots.txt", agent="GPTBot/1.0")], RAW_REQUEST_SCHEMA), 1, tables)
    ingest_batch(spark, first.limit(0), 2, tables)
    ingest_batch(spark, first, 0, tables, stream="started anew")
    assert [tuple(r) for r in read_daily_audience(spark, tables).collect()] == [(T0.date(), 3, 2, 0, 1, 1)]
    seen = T0 + dt.timedelta(minutes=7)
    assert [tuple(r) for r in read_bot_hits(spark, tables).collect()] == [("GPTBot", T0.date(), 2, 1, seen)]
    assert [(r.id, r.path, r.reason) for r in read_quarantine(spark, tables).collect()] == [(None, "/y", "missing_id")]


def test_a_batch_is_stored_once_before_it_is_logged(spark, monkeypatch):
    tables, stored = StreamTables(tempfile.mkdtemp(prefix="stream-test-") + "/out"), []
    batches = [spark.createDataFrame([_req(i, i), _req(9, 9)], RAW_REQUEST_SCHEMA) for i in range(2)]
    checkpoint = type(batches[0]).checkpoint
    monkeypatch.setattr(type(batches[0]), "checkpoint", lambda self, *args, **more: stored.append(1) or checkpoint(self, *args, **more))
    for i, batch in enumerate(batches):
        ingest_batch(spark, batch, i, tables)
    assert len(stored) == 2
    assert sorted(r.id for r in read_stream_log(spark, tables).collect()) == [0, 1, 9]
