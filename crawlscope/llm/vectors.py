"""Vectors of whole numbers, whose sums and products are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 40  # numbers of this size and above count as no numbers


def whole_numbers(vector: Column, scale: float = 1.0) -> Column:
    """A vector's entries in steps of 1 / `scale`, rounded down; NULL for entries that are no finite numbers."""

    def step(entry: Column) -> Column:
        scaled = entry.cast("double") * F.lit(float(scale))
        return F.when(F.abs(scaled) < F.lit(float(LARGEST)), F.floor(scaled))  # NaN is above all numbers

    return F.transform(vector, step)


def complete_vectors(rows: DataFrame, vector: str = "vector") -> tuple[DataFrame, int]:
    """The rows with vectors that lack no entry and have the usual length, and this length (0 without any vector).

    The usual length is the most frequent one, of equally frequent ones the largest.
    """
    whole = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
    usual = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    return whole.where(F.size(vector) == size), size
