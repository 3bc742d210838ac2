"""SQL access to the log: the log itself and two all-time summary views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crawlscope.operators import reports


def register_log_views(logs: DataFrame, prefix: str = "") -> list[str]:
    """Register `access_logs`, `bot_summary` (all time, unsorted) and
    `page_ai_views` (all time, no limit) as temporary views for ad hoc SQL.

    The views are lazy plans: a query against them is optimised together
    with the log scan, so filters still reach the files.
    """
    names = [f"{prefix}access_logs", f"{prefix}bot_summary", f"{prefix}page_ai_views"]
    logs.createOrReplaceTempView(names[0])
    reports.bot_summary(logs, ordered=False).createOrReplaceTempView(names[1])
    reports.page_ai_views_all(logs).createOrReplaceTempView(names[2])
    return names
