"""Exact duplicates by a persistent, bucketed and sorted index of text digests.

The index is a Parquet table bucketed and sorted by digest in a folder of the
caller's choice. Any later session can open it again by its folder. A new batch
is grouped by digest, a sort-merge anti-join leaves the digests the index does
not hold, and these are appended with the row that stays. The index side of
the join is neither shuffled nor sorted, so adding a day's documents costs
what that day's documents cost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm.expressions import set_aside
from crawlscope.llm.row_numbers import leave_out, number_rows
from crawlscope.session import ensure_checkpoint_dir

RESULTS = ("keep_id", "group_size", "kept", "text_sha256")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), 256)


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the row that stays."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        """Open the index in `folder`, or start one there. `buckets` is fixed once an index exists."""
        self.spark, self.buckets = spark, int(buckets)
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, keep_row BIGINT, batch STRING) USING PARQUET "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{folder}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame, batch: str) -> None:
        """Append the groups (`digest`, `keep_id`, `keep_row`) whose digest is new, as one file a bucket."""
        new = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        # Otherwise each task would write a file for every bucket. Spark finds a row's bucket by this hash.
        gathered = new.repartition(F.pmod(F.hash("digest"), F.lit(self.buckets)))
        gathered.select("digest", "keep_id", "keep_row", F.lit(batch).alias("batch")).write.insertInto(self.table)


def mark_duplicates(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the batch to the index and return every row of `docs` with its fate.

    Added columns: `keep_id` (id of the row that stays), `group_size` (rows of
    this batch with the same text), `kept` and `text_sha256`. Of equal texts
    the largest id stays; a NULL id is smaller than any other; of rows equal in
    id too, one stays. Texts that an earlier batch brought are all dropped in
    favour of the earlier row. Columns of `docs` with these names are replaced.
    """
    docs, names = set_aside(docs.drop(*RESULTS), "_row", "_digest", "digest", "keep_row", "batch")
    return _mark_rows(number_rows(docs), index, doc_id, text).drop("_row").withColumnsRenamed(names)


def _mark_rows(docs: DataFrame, index: DigestIndex, doc_id: str, text: str) -> DataFrame:
    """`mark_duplicates` for rows that have their `_row` already."""
    ensure_checkpoint_dir(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, "_row")]
    batch = uuid.uuid4().hex
    hashed = docs.select(
        *[F.col(f"`{c}`") for c in others],
        "_row",
        F.unhex(text_digest(F.col(f"`{text}`"))).alias("_digest"),
    ).checkpoint()
    groups = hashed.groupBy(F.col("_digest").alias("digest")).agg(
        F.max(F.struct(F.col(f"`{doc_id}`").alias("keep_id"), F.col("_row").alias("keep_row"))).alias("_keep"),
        F.count(F.lit(1)).alias("group_size"),
    ).select("digest", "_keep.*", "group_size")
    index.add(groups, batch)
    known = groups.select("digest", "group_size").join(index.rows(), "digest")
    # Most texts are alone and new: only the others need the join back, whose hot keys Spark can split.
    shared = known.where((F.col("group_size") > 1) | (F.col("batch") != batch))
    found = F.col("digest").isNotNull()
    return hashed.join(shared, F.col("_digest") == F.col("digest"), "left").select(
        *[F.col(f"`{c}`") for c in others],
        F.when(found, F.col("keep_id")).otherwise(F.col(f"`{doc_id}`")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(found, (F.col("batch") == batch) & (F.col("keep_row") == F.col("_row"))).otherwise(F.lit(True)).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
        "_row",
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with their columns as they were."""
    columns = docs.columns
    docs, names = set_aside(docs, "_row")
    numbered = number_rows(docs)
    dropped = _mark_rows(numbered.select("_row", doc_id, text), index, doc_id, text).where(~F.col("kept")).select("_row")
    return leave_out(numbered, dropped).drop("_row").withColumnsRenamed(names).select(*[F.col(f"`{c}`") for c in columns])
