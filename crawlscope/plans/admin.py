"""The admin log view: six named reports behind one set of parameter rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions import rules as R
from crawlscope.operators import reports
from crawlscope.sources.export import export_json, export_tsv

# View name -> (report label, report function).
VIEWS = {
    "bot": ("AI Bot Summary", reports.bot_summary),
    "page": ("Page AI Views", reports.page_ai_views),
    "recent": ("Recent AI Bot Accesses", reports.recent_ai),
    "human": ("Recent Human Accesses", reports.recent_non_ai),
    "legit-human": ("Recent Legit Human Accesses", reports.recent_legit_humans),
    "daily": ("Daily Summary", reports.daily_summary),
}


class UnknownView(ValueError):
    """The requested view is not one of the six reports."""


def parse_days(days: str | None) -> int | None:
    """Missing or empty: all time (None). Otherwise the leading integer (none
    counts as 0) clamped to 1..365, so '0', '-5' and 'abc' mean 1, '7x' 7."""
    if days is None or days == "":
        return None
    m = re.match(r"\s*([+-]?\d+)", days)
    n = int(m.group(1)) if m else 0
    return min(max(n, 1), R.MAX_DAYS)


def parse_limit(limit: str | None) -> int:
    """Default 50, at most 1000; negative or non-numeric limits are rejected."""
    if limit is None or limit == "":
        return R.DEFAULT_LIMIT
    if not re.fullmatch(r"\s*\+?[0-9]+\s*", limit):
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    return min(int(limit), R.MAX_LIMIT)


@dataclass(frozen=True)
class AdminReport:
    view: str
    label: str
    days: int | None
    limit: int | None
    frame: DataFrame


def run_view(logs: DataFrame, view: str | None = "bot", days: str | None = None, limit: str | None = None, as_of=None) -> AdminReport:
    """Build the named report's DataFrame with the admin parameter rules.

    An unknown view raises `UnknownView` instead of returning an empty result.
    The `bot` view takes no limit and ignores one.
    """
    view = view or "bot"
    if view not in VIEWS:
        raise UnknownView(f"view must be one of: {', '.join(VIEWS)}")
    label, report = VIEWS[view]
    n_days = parse_days(days)
    n_limit = None if view == "bot" else parse_limit(limit)
    if view == "bot":
        frame = report(logs, as_of, n_days)
    else:
        frame = report(logs, as_of, n_days, limit=n_limit)
    return AdminReport(view, label, n_days, n_limit, frame)


def publish_report(
    logs: DataFrame, target: str, view: str | None = "bot", days: str | None = None, limit: str | None = None, format: str = "json", as_of=None
) -> AdminReport:
    """Write the named report as one file in the new folder `target`.

    `format` is `json`; anything else means tab-separated text. Without
    `as_of` the window ends now. Rows are in the report's own order in both
    formats, and times are ISO text with milliseconds. The text names the row
    limit for every view, also for `bot`, which doesn't use it.
    """
    report = run_view(logs, view, days, limit, as_of)
    if format == "json":
        export_json(report.frame, report.label, report.view, None, target)
    else:
        times = {c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'") for c, kind in report.frame.dtypes if kind.startswith("timestamp")}
        params = f"view={report.view} days={'all' if report.days is None else report.days} count={{count}} limit={parse_limit(limit)}"
        export_tsv(report.frame.withColumns(times) if times else report.frame, report.label, params, None, target)
    return report
