"""Continuous ingest of captured requests with Structured Streaming.

The stream reads raw request files with an explicit schema and hands each
micro-batch to `ingest_batch`, which

1. puts malformed captures, as they came, into the quarantine;
2. runs the batch ingest (drops, labels, status, hash, one row per id) and
   keeps the ids that aren't stored yet. That check reads only the id column of
   the days and the id range of the batch;
3. writes what these new rows add to the per-day summaries;
4. appends the new rows to the log.

A batch costs what it holds, however much the log has of its days already.
Readers of a summary add up the changes of all batches, so late rows simply
count in their own day: there is no watermark and no lateness cutoff.

A batch may run again after a crash. Its summary changes are a single file
each, which is there as a whole or not at all, and is never written twice. As
the log comes last, a batch that has to write them again finds the same new
rows as before. No streaming state is kept; memory stays flat.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlscope.operators import ingest as E
from crawlscope.operators import reports
from crawlscope.operators.flags import polling
from crawlscope.session import ensure_checkpoint_dir
from crawlscope.sources.logs import has_files, new_rows_only, read_log_store, write_log_rows
from crawlscope.sources.schemas import RAW_REQUEST_SCHEMA


@dataclass(frozen=True)
class StreamTables:
    """Output tables of the stream, all under one base folder."""

    base: str

    @property
    def log(self) -> str:
        return f"{self.base}/access_log"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def daily_audience(self) -> str:
        return f"{self.base}/daily_audience"

    @property
    def bot_hits(self) -> str:
        return f"{self.base}/bot_hits"


def daily_bot_hits(logs: DataFrame) -> DataFrame:
    """Per crawler and day: hits, robots/sitemap polling, last seen."""
    return (
        logs.filter(F.col("is_ai_bot") == 1)
        .groupBy("bot_name", "day")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(polling(F.col("url_path"))).alias("polling"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def _add_change(change: DataFrame, path: str, batch: str) -> None:
    """Write a batch's change to a summary, unless an earlier try has done so."""
    folder = f"{path}/batch={batch}"
    if not has_files(change.sparkSession, folder):
        change.coalesce(1).write.mode("append").parquet(folder)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: StreamTables, stream: str = "stream") -> None:
    """Process one micro-batch idempotently (see the module notes). Batch ids must be unique within `stream`."""
    ensure_checkpoint_dir(spark)
    name = f"{stream}-{batch_id}"
    E.quarantined(batch).write.mode("append").parquet(f"{tables.quarantine}/batch={name}")

    incoming = batch.select("id", F.to_date("timestamp").alias("day"))
    fresh = new_rows_only(spark, E.ingest_requests(batch), tables.log, same_day_ids=True, incoming=incoming).checkpoint(eager=True)
    _add_change(reports.daily_audience(fresh, days=None), tables.daily_audience, name)
    _add_change(daily_bot_hits(fresh), tables.bot_hits, name)
    write_log_rows(fresh, tables.log)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    tables: StreamTables,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream over raw request files in `source`.

    Progress is kept in `checkpoint`; starting again with the same folder
    resumes after the last committed micro-batch. A stream that is to start
    anew needs a new folder, as its path tells the batches of streams apart.
    """
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    reader = spark.readStream.schema(RAW_REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, tables, name))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_log(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return read_log_store(spark, tables.log)


def _sum_changes(changes: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts], *[F.max(c).alias(c) for c in changes.columns if c == "last_seen"])


def read_daily_audience(spark: SparkSession, tables: StreamTables) -> DataFrame:
    counts = ["total", "ai_bot", "other_bot", "human", "human_content_view"]
    return _sum_changes(spark.read.parquet(tables.daily_audience), ["day"], counts)


def read_bot_hits(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return _sum_changes(spark.read.parquet(tables.bot_hits), ["bot_name", "day"], ["hits", "polling"])


def read_quarantine(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Malformed captures as they came, with the first required field each one misses; repeated deliveries count once."""
    return spark.read.parquet(tables.quarantine).drop("batch").distinct()
