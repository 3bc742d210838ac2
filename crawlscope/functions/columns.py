"""Column-expression builders shared by the operators.

Everything here returns a native Spark `Column`, so rule lists compile to
expressions that run inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def balanced_or(conditions: Sequence[Column]) -> Column:
    """OR of many conditions as a balanced tree (shallow plans for long rule lists)."""
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    while len(conditions) > 1:
        paired = [conditions[i] | conditions[i + 1] for i in range(0, len(conditions) - 1, 2)]
        if len(conditions) % 2:
            paired.append(conditions[-1])
        conditions = paired
    return conditions[0]


def fold_case(text: Column) -> Column:
    """Text for comparisons that ignore the case of A-Z.

    `lower` alone would also turn two other characters, the Kelvin sign and the
    dotted capital I, into ASCII letters; these become letters outside ASCII.
    """
    kelvin_kept = F.replace(text, F.lit("\u212a"), F.lit("\u0138"))
    return F.lower(F.replace(kelvin_kept, F.lit("\u0130"), F.lit("\u0131")))


def matches_any(col: Column, exact: Iterable[str] = (), like: Iterable[str] = ()) -> Column:
    """True when `col` equals one of `exact` (case-sensitive) or matches one of the
    SQL LIKE patterns in `like` ignoring the case of A-Z; NULL input gives NULL."""
    exact = list(exact)
    conditions = [fold_case(col).like(p.lower()) for p in like]
    if exact:
        conditions.insert(0, col.isin(exact))
    return balanced_or(conditions)


def java_regex(pattern: str, ignore_case: bool) -> str:
    """Translate a rule regex to Java syntax with JavaScript end-of-input semantics.

    Java's `$` also matches before a final line break; `\\z` only at the very end.
    """
    translated = re.sub(r"(?<!\\)\$", r"\\z", pattern)
    return f"(?i:{translated})" if ignore_case else f"(?:{translated})"


def first_match(col: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first rule whose substring `col` contains, else NULL.

    A CASE chain keeps rule priority; a single regex alternation would pick the
    leftmost match in the text instead.
    """
    expr = None
    for pattern, label in rules:
        cond = col.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal (UTC wall-clock), independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def to_instant(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise an `as_of` argument; `None` means the current UTC time."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value.replace("Z", ""))


def window_cutoff(as_of, days: float | None = None, hours: float | None = None) -> dt.datetime | None:
    """Start of a trailing window ending at `as_of` (no upper bound), or None for all time."""
    if days is None and hours is None:
        return None
    return to_instant(as_of) - dt.timedelta(days=days or 0, hours=hours or 0)


def week_start(date_col: Column) -> Column:
    """The Monday on or before a date (ISO weeks), without session time-zone effects."""
    return F.date_sub(date_col, (F.dayofweek(date_col) + 5) % 7)


def html_escape(col: Column) -> Column:
    """Escape '&' first, then '<', '>', '"' and "'"; nothing else changes."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def engagement_pct(likes: Column, impressions: Column) -> Column:
    """100 * likes / impressions in double precision; NULL when a figure is
    missing or impressions is 0 (never a division error)."""
    return F.when(
        likes.isNotNull() & impressions.isNotNull() & (impressions != 0),
        F.lit(100.0) * likes.cast("double") / impressions.cast("double"),
    )


def null_safe_keys(left, right, keys: Sequence[str]) -> Column:
    """Join condition treating NULL keys as equal (a NULL group is a group)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
