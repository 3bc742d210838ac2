"""Small helpers for array expressions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often the body's loops use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """`docs` with all columns renamed that an operator's own columns would clash with, letter case ignored.

    `withColumnsRenamed` of the returned names gives them their old ones back.
    """
    taken, run = {n.lower() for n in names}, uuid.uuid4().hex
    moved = {c: f"aside_{i}_{run}" for i, c in enumerate(docs.columns) if c.lower() in taken}
    return docs.withColumnsRenamed(moved), {new: old for old, new in moved.items()}


def words(text: Column) -> Column:
    """Words of a text between blanks (space, tab, line ends); none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")
