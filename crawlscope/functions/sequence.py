"""Ordered numbering within groups that stays balanced when one group is huge.

A window `row_number().over(partitionBy(g).orderBy(o))` sends every row of a
group to one task. On logs where one client, page or account holds a large
share of all rows that task becomes the whole job. Instead the rows are range
partitioned on (group, order) -- the range bounds split a hot group across
many tasks -- numbered inside each task, and stitched with a small table of
per-task group counts. Lags and medians are then equi-joins on
(group, number), whose keys are unique, so no join key is hot either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.session import ensure_checkpoint_dir


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "seq"
) -> DataFrame:
    """Add `name`: 1, 2, 3 ... within each group of `keys` in `order`.

    `order` must end in a unique tie-break so the numbering is deterministic.
    The numbered rows are checkpointed so that retried tasks see the same
    numbers (positions would otherwise depend on a re-sampled range shuffle).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [*_cols(keys), *order]
    positioned = (
        df.repartitionByRange(parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = positioned.groupBy(*keys, "_task").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    t = per_task.alias("_t")
    p = positioned.alias("_p")
    cond = F.col("_p._task") == F.col("_t._task")
    for k in keys:
        cond = cond & F.col(f"_p.{k}").eqNullSafe(F.col(f"_t.{k}"))
    return (
        p.join(t, cond)
        .select(
            "_p.*",
            (F.col("_p._pos") - F.col("_t._first") + F.col("_t._before") + 1).alias(name),
        )
        .drop("_task", "_pos")
    )


def with_previous(
    numbered: DataFrame, keys: Sequence[str], seq: str, columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Attach `columns` of the previous row (seq - 1) of the same group.

    The join key (group, seq) is unique per row, so a hot group spreads evenly.
    """
    prev = numbered.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        (F.col(seq) + 1).alias("_next"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    cond = F.col(seq) == F.col("_next")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    out = numbered.join(prev, cond, "left")
    return out.drop("_next", *[f"_k_{k}" for k in keys])


def exact_group_median(
    df: DataFrame, keys: Sequence[str], value: str, tie: str, name: str = "median"
) -> DataFrame:
    """Exact median of non-NULL `value` per group (even count: mean of the two
    middle values); groups without values are absent.

    Numbers the values in order, then picks the one or two middle ranks with a
    join on (group, rank) -- no group is ever gathered in one task.
    """
    vals = df.select(*keys, value, tie).filter(F.col(value).isNotNull())
    numbered = number_within_groups(vals, keys, [F.col(value).asc(), F.col(tie).asc()], "_r")
    counts = numbered.groupBy(*keys).agg(F.max("_r").alias("_n"))
    targets = counts.select(
        *keys,
        F.explode(
            F.array_distinct(
                F.array(F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2))
            )
        ).alias("_target"),
    )
    t = targets.alias("_t")
    n = numbered.alias("_v")
    cond = F.col("_v._r") == F.col("_t._target")
    for k in keys:
        cond = cond & F.col(f"_v.{k}").eqNullSafe(F.col(f"_t.{k}"))
    middle = n.join(t, cond).select(*[F.col(f"_t.{k}").alias(k) for k in keys], F.col(f"_v.{value}").alias("_m"))
    return middle.groupBy(*keys).agg(F.avg(F.col("_m").cast("double")).alias(name))


def salted_join(rows: DataFrame, per_group: DataFrame, keys: Sequence[str], salts: int = 32, how: str = "left") -> DataFrame:
    """Join a per-group table (one row per key) back to many rows per key.

    Each row gets a salt from a hash of all its columns and the per-group
    table is repeated once per salt, so the rows of a hot key spread over
    `salts` join keys instead of one task. The small side grows by `salts`
    times, bounded by the number of groups, never by the number of rows.
    """
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts)))
    fanned = per_group.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_rows.join(fanned, [*keys, "_salt"], how).drop("_salt")
