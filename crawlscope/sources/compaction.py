"""Merge the many small files that repeated and streamed ingests leave in the log store.

Nothing is overwritten or deleted. The merged files of a run make a version of
their own beside the store; once they are checked against the files that they
stand for, one note switches all readers over. A run that is interrupted
leaves a version that no reader looks at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlscope.sources.logs import first_retained_day, read_with_files
from crawlscope.sources.schemas import MERGED_LOG_SCHEMA, STORED_COLUMNS


def _contents(rows: DataFrame) -> dict:
    """Per day the number of rows and the sum of their hashes, whatever their order."""
    # A hash of values skips NULLs, so where they stand is hashed as well.
    row = F.xxhash64(*STORED_COLUMNS, *[F.col(c).isNull() for c in STORED_COLUMNS])
    days = rows.groupBy("day").agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")))
    return {day: (count, total) for day, count, total in days.collect()}


def _files(rows: DataFrame) -> DataFrame:
    by_file = rows.groupBy("day", "file").agg(F.count(F.lit(1)).alias("rows"))
    return by_file.groupBy("day").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def number_within_groups(rows: DataFrame, name: str = "nth") -> DataFrame:
    """Number the rows of each day 1, 2, 3 ..., one file after the other.

    Rows have a place in their `file` already, so none of them is moved or
    sorted for it; only the files' row counts are added up.
    """
    earlier = Window.partitionBy("day").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("day", "file").agg(F.count(F.lit(1)).alias("_rows"))
    before = files.select("file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(before), "file").withColumn(name, F.col("_before") + F.col("place") + 1).drop("_before")


def compact_log_store(spark: SparkSession, store: str, max_rows: int = 1_000_000) -> DataFrame:
    """Bring each day of the store into as few files as `max_rows` rows a file allow.

    Only days in more files than that are rewritten. Rows that an ingest adds
    meanwhile stay where they are, for the next run. One compaction at a time
    may work on a store. Returns `day`, `rows`, `files_before` and `files` of
    each day that retention has left; rows without a time have a NULL day.
    """
    # A scan lists its files once, so all steps below see the same ones.
    old, first = read_with_files(spark, store), first_retained_day(spark, store)
    if first is not None:
        old = old.where(F.col("day") >= F.lit(first))
    before = _files(old).collect()
    scattered = [d.day for d in before if d.files > -(-d.rows // max_rows)]
    if scattered:
        known = F.col("day").isin([d for d in scattered if d is not None])
        _merge(old.where(F.coalesce(known, F.lit(None in scattered))), store, max_rows)

    now = _files(read_with_files(spark, store)).alias("now")
    then = spark.createDataFrame([(d.day, d.files) for d in before], "day date, files_before long").alias("then")
    return now.join(then, F.col("now.day").eqNullSafe(F.col("then.day"))).select("now.day", "rows", "files_before", "files")


def _merge(old: DataFrame, store: str, max_rows: int) -> None:
    """Write the rows of `old` as a new version and let it replace their files."""
    spark, version = old.sparkSession, uuid.uuid4().hex
    folder = f"{store}-compacted/version={version}"
    # All parts of a day but the last are full, so parts that meet in a task still make full files.
    numbered = number_within_groups(old).withColumn("part", F.floor((F.col("nth") - 1) / max_rows))
    parts = numbered.select(*STORED_COLUMNS, "part").repartition("day", "part").select(*STORED_COLUMNS)
    ordered = parts.sortWithinPartitions("day", "is_ai_bot", "bot_name", "timestamp")
    ordered.write.option("maxRecordsPerFile", max_rows).partitionBy("day").parquet(folder)

    merged = spark.read.schema(MERGED_LOG_SCHEMA).parquet(folder)
    if _contents(merged) != _contents(old):
        raise RuntimeError(f"{folder} does not hold the rows of the files it was made from; the log is unchanged")
    # One file, which appears at once: readers see all of the old files or all of the new ones.
    replaced = old.select(F.lit(version).alias("version"), F.col("file").alias("replaced")).distinct()
    replaced.coalesce(1).write.mode("append").parquet(f"{store}-compactions")
