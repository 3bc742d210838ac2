"""Whiten embeddings: uncorrelated components of equal variance.

Covariances are found by polarisation. For each dimension and each sum of two
dimensions, the squared differences from the mean are added up. From these
variances all covariances follow, as

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.

Vectors hold whole numbers, so all these sums are exact, in any order and
however large the numbers' common offset is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.vectors import complete_vectors


def _matrix(vectors: pd.Series, centre: np.ndarray) -> np.ndarray:
    """Differences from `centre`, as numbers that can be squared and summed without loss."""
    moved = np.stack(vectors.to_numpy()).astype(np.int64) - centre
    top = int(np.abs(moved).max(initial=0))
    return moved if len(moved) * (2 * top) ** 2 < 1 << 63 else moved.astype(object)


def _mean(rows: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors there are, their mean rounded down, and what that leaves of each dimension's sum."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = 0, np.zeros(size, object)
        for batch in batches:
            count += len(batch)
            total += np.stack(batch["vector"].to_numpy()).astype(np.int64).sum(axis=0)
        yield pd.DataFrame({"a": np.arange(size), "n": count, "total": [str(x) for x in total]})

    parts = rows.select("vector").mapInPandas(add, "a int, n long, total string")
    sums = parts.groupBy("a").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("a").collect()
    count = sums[0].n
    return count, np.array([int(r.total) // count for r in sums]), np.array([int(r.total) % count for r in sums])


def covariance(rows: DataFrame, count: int, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Covariance matrix (divisor `count`) of `vector`, given what `_mean` tells."""
    size = len(centre)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size), object)
        for batch in batches:
            moved = _matrix(batch["vector"], centre)
            for i in range(size):
                total[i, i] += int((moved[:, i] ** 2).sum())
                total[i, i + 1 :] += ((moved[:, i : i + 1] + moved[:, i + 1 :]) ** 2).sum(axis=0)
        a, b = np.triu_indices(size)
        yield pd.DataFrame({"a": a, "b": b, "squares": [str(x) for x in total[a, b]]})

    parts = rows.select("vector").mapInPandas(squares, "a int, b int, squares string")
    # One row for each pair of dimensions, however many vectors there are.
    totals = parts.groupBy("a", "b").agg(F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares")).collect()
    variance = {}  # times count ** 2
    for r in totals:
        left = int(rest[r.a]) + (int(rest[r.b]) if r.a != r.b else 0)
        variance[r.a, r.b] = count * int(r.squares) - left**2
    out = np.empty((size, size))
    for a in range(size):
        for b in range(a, size):
            shared = variance[a, a] if a == b else (variance[a, b] - variance[a, a] - variance[b, b]) // 2
            out[a, b] = out[b, a] = shared / count**2
    return out


def whiten(vectors: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each vector's values on the `components` directions of largest variance, each brought to variance 1.

    `vector` is an array of whole numbers (see `whole_numbers`). Rows whose
    vector is NULL, holds a NULL, or has another length than most take no part
    and are absent. Repeated rows count each time.

    Returns a row for each vector and component: `vec_id`, `component` (from 1,
    by falling variance), `n` (vectors that count), `deviation` (squared distance
    from the mean, times n squared; exact, NULL if it fits no long), `whitened`
    (NULL for a direction without variance), `explained` (the component's share
    of all variance) and `identity_error`: how far the covariances of all
    `whitened` columns are from 1 for each with itself and 0 for two, at most.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").cast("array<long>").alias("vector"))
    rows, size = complete_vectors(rows)
    if not size:
        columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")])
    count, centre, rest = _mean(rows, size)
    matrix = covariance(rows, count, centre, rest)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    spread = values > size * np.finfo(float).eps * max(values[0], 0)
    scaled = directions / np.sqrt(np.where(spread, values, np.nan))
    share = values.clip(0) / (np.trace(matrix) or 1.0)

    def project(vectors: pd.Series) -> np.ndarray:
        return (_matrix(vectors, centre).astype(float) - rest / count) @ scaled

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            white = project(batch["vector"])
            total += white.T @ white  # their mean is 0, as the vectors' mean is taken off before
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"a": a, "b": b, "product": total[a, b]})

    measured = rows.select("vector").mapInPandas(products, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product").alias("product"))
    off = [abs(r["product"] / count - (r.a == r.b)) for r in measured.collect() if spread[r.a] and spread[r.b]]
    error = max(off, default=0.0)

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            moved = _matrix(batch, centre)
            if size * (count * (int(np.abs(moved).max()) + 1)) ** 2 >= 1 << 63:
                moved = moved.astype(object)
            squares = ((moved * count - rest) ** 2).sum(axis=1)
            deviation = pd.array([int(x) if x < 1 << 63 else None for x in squares], "Int64")
            yield pd.DataFrame({"deviation": deviation, "whitened": list(project(batch))})

    placed = rows.select("vec_id", place("vector").alias("_placed"))
    out = placed.select("vec_id", "_placed.deviation", F.posexplode("_placed.whitened").alias("_nth", "whitened"))
    return out.select(
        "vec_id",
        (F.col("_nth") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
        F.get(F.array(*[F.lit(float(x)) for x in share]), F.col("_nth")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
