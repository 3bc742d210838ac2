"""Reading, storing and maintaining the access log.

The stored log is Parquet partitioned by UTC `day`. Within each write task
rows are sorted by (day, is_ai_bot, bot_name, timestamp), so row-group
statistics let crawler reports skip human traffic and time filters skip old
row groups; the day partitions let trailing windows skip whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.functions.columns import ntz, to_instant, window_cutoff
from crawlscope.session import ensure_checkpoint_dir
from crawlscope.sources.schemas import (
    ACCESS_LOG_SCHEMA,
    COMPACTION_SCHEMA,
    LEGACY_LOG_SCHEMA,
    LOG_COLUMNS,
    MERGED_LOG_SCHEMA,
    STORED_COLUMNS,
    STORED_LOG_SCHEMA,
    TABLE_SCHEMAS,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def with_day(logs: DataFrame) -> DataFrame:
    """Add `day`, the calendar date of the UTC wall-clock timestamp."""
    return logs.withColumn("day", F.to_date("timestamp"))


def read_access_logs(spark: SparkSession, path: str) -> DataFrame:
    """Scan an exported log file with its fixed twelve-column schema, plus `day`."""
    return with_day(spark.read.schema(ACCESS_LOG_SCHEMA).parquet(path)).select(*STORED_COLUMNS)


def read_with_files(spark: SparkSession, store: str) -> DataFrame:
    """Rows of a log store with `file`, the path of the file that holds them, and their `place` there, from 0.

    Compaction writes merged files beside the store and then notes, in
    `<store>-compactions`, which files they replace. The noted paths are fewer
    than those that Spark lists for the scan anyway.
    """
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    rows = spark.read.schema(STORED_LOG_SCHEMA).parquet(store).select(*STORED_COLUMNS, *file)
    if not store_exists(spark, f"{store}-compactions"):
        return rows
    notes = spark.read.schema(COMPACTION_SCHEMA).parquet(f"{store}-compactions").collect()
    versions, replaced = {n.version for n in notes}, {n.replaced for n in notes}
    merged = spark.read.schema(MERGED_LOG_SCHEMA).parquet(f"{store}-compacted")
    merged = merged.where(F.col("version").isin(versions)).select(*STORED_COLUMNS, *file)
    return rows.unionByName(merged).where(~F.col("file").isin(replaced))


def read_log_store(spark: SparkSession, store: str) -> DataFrame:
    """Read a day-partitioned log store; filters on `day` prune folders.

    Days that retention has expired are never listed or read.
    """
    logs = read_with_files(spark, store).select(*STORED_COLUMNS)
    first = first_retained_day(spark, store)
    return logs if first is None else logs.filter(F.col("day") >= F.lit(first))


def scan_window(spark: SparkSession, store: str, as_of=None, days=None, hours=None) -> DataFrame:
    """Rows of a trailing window read from the store.

    The `day >= cutoff date` predicate prunes partitions before any file is
    opened; the exact timestamp predicate is pushed into the Parquet reader.
    """
    logs = read_log_store(spark, store)
    cutoff = window_cutoff(as_of, days, hours)
    if cutoff is None:
        return logs
    return logs.filter(F.col("day") >= F.lit(cutoff.date())).filter(F.col("timestamp") >= ntz(cutoff))


def layout_by_day(rows: DataFrame) -> DataFrame:
    """Cluster log rows for writing: range partitions on (day, id).

    The range bounds follow the data, so a busy day is split across many
    tasks and quiet days share one; each day ends up in a few files.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(*STORED_COLUMNS).repartitionByRange(parts, "day", "id")


def write_log_rows(rows: DataFrame, store: str, mode: str = "append", laid_out: bool = False) -> None:
    """Write log rows (with `day`) into a day-partitioned store.

    Rows are sorted inside each task by (day, is_ai_bot, bot_name, timestamp)
    so Parquet row-group statistics separate crawler rows and time ranges.
    """
    ready = rows if laid_out else layout_by_day(rows)
    (
        ready.select(*STORED_COLUMNS)
        .sortWithinPartitions("day", "is_ai_bot", "bot_name", "timestamp")
        .write.mode(mode)
        .partitionBy("day")
        .parquet(store)
    )


def store_exists(spark: SparkSession, store: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds a finished data file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


def new_rows_only(
    spark: SparkSession, rows: DataFrame, store: str, same_day_ids: bool = False, incoming: DataFrame | None = None
) -> DataFrame:
    """Rows whose id is not yet in the store (repeated incoming ids stay).

    Only the id column of the store is scanned, and the incoming ids drive a
    semi-join against it: adaptive execution broadcasts the side it measures
    small and sort-merges otherwise. With `same_day_ids` (a request id always
    carries the same timestamp, so it can only be stored in its own day),
    only the day partitions of the incoming rows are read, and of these only
    the row groups with ids in their range; their dates are few, bounded by
    the calendar.

    `incoming` (`id`, `day`) is read in place of `rows` to look up the store, so
    that rows which are costly to compute are computed once. It holds the ids and
    days of all of them; more do no harm.
    """
    incoming = rows if incoming is None else incoming
    if not store_exists(spark, store):
        return rows
    stored = read_log_store(spark, store)
    if same_day_ids:
        found = incoming.agg(F.collect_set("day").alias("days"), F.min("id").alias("least"), F.max("id").alias("most")).first()
        if not found.days:
            return rows
        stored = stored.filter(F.col("day").isin(found.days) & F.col("id").between(found.least, found.most))
    seen = stored.select("id").join(incoming.select("id"), "id", "left_semi")
    return rows.join(seen, "id", "left_anti")


def append_new_rows(
    spark: SparkSession, rows: DataFrame, store: str, same_day_ids: bool = False, deduped: bool = False
) -> int:
    """Idempotent append: write only ids not already stored, each once;
    returns the number of rows written.

    Rows from `ingest_requests` are already one per id (`deduped=True`).
    The new rows are checkpointed before the write, so the count and the
    write see the same rows and the range layout samples the checkpoint
    instead of recomputing the enrichment.
    """
    ensure_checkpoint_dir(spark)
    fresh = new_rows_only(spark, rows.select(*STORED_COLUMNS), store, same_day_ids)
    if not deduped:
        fresh = fresh.dropDuplicates(["id"])
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        write_log_rows(fresh, store)
    return n


def upgrade_legacy_logs(legacy: DataFrame, logs: DataFrame) -> DataFrame:
    """Bring ten-column legacy rows to the current layout and add them to the log.

    Legacy rows get `status_code` NULL and `is_other_bot` 0; every other value,
    stale bot labels included, is unchanged. A legacy id already in the log
    keeps the log's row (the legacy export is small, so its ids drive the
    semi-join against the log's id column).
    """
    legacy = legacy.select(*[f.name for f in LEGACY_LOG_SCHEMA.fields])
    current = logs.select(*LOG_COLUMNS)
    upgraded = (
        legacy.withColumn("status_code", F.lit(None).cast("int"))
        .withColumn("is_other_bot", F.lit(0))
        .dropDuplicates(["id"])
    )
    clash = current.select("id").join(upgraded.select("id"), "id", "left_semi")
    upgraded = upgraded.join(clash, "id", "left_anti")
    return with_day(current.unionByName(upgraded)).select(*STORED_COLUMNS)


def apply_retention(logs: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Keep rows whose date is on or after the date of (as_of - days).

    Whole-day granularity: every row of the cutoff date survives, whatever its
    time. Rows after `as_of` are kept. Filtering on `day` prunes partitions.
    """
    cutoff_day = (to_instant(as_of) - dt.timedelta(days=days)).date()
    if "day" not in logs.columns:
        logs = with_day(logs)
    return logs.filter(F.col("day") >= F.lit(cutoff_day))


def first_retained_day(spark: SparkSession, store: str) -> dt.date | None:
    """The first day that retention has left in the store; None if it never ran."""
    notes = f"{store}-retention"
    if not store_exists(spark, notes):
        return None
    return spark.read.schema("first_day date").parquet(notes).agg(F.max("first_day")).first()[0]


def retain_store(spark: SparkSession, store: str, as_of=None, days: int = 90) -> list[str]:
    """Take the expired day partitions out of the stored log.

    Notes the first day to keep beside the store, in `<store>-retention`; from
    then on `read_log_store` prunes all earlier days. No row is read or
    copied, and running it again changes nothing. The expired folders
    themselves are returned, for the storage's own clean-up to delete: this
    library never deletes data it did not write in the same run.
    """
    first = (to_instant(as_of) - dt.timedelta(days=days)).date()
    known = first_retained_day(spark, store)
    if known is None or first > known:
        spark.createDataFrame([(first,)], "first_day date").coalesce(1).write.mode("append").parquet(f"{store}-retention")
    hadoop, last = spark.sparkContext._jvm.org.apache.hadoop.fs, f"day={max(first, known or first)}"
    expired = []
    for folders in (f"{store}/day=[0-9]*", f"{store}-compacted/version=*/day=[0-9]*"):
        path = hadoop.Path(folders)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        expired += [str(f.getPath()) for f in found if f.getPath().getName() < last]
    return sorted(expired)
