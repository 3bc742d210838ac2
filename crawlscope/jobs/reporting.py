"""Jobs that serve reports: the admin view, the weekly and daily packs, SQL
views and the JSON / text exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlscope.jobs import REPORT_AS_OF
from crawlscope.operators import reports
from crawlscope.plans import packs
from crawlscope.plans.admin import VIEWS, publish_report, run_view
from crawlscope.plans.views import register_log_views as register
from crawlscope.session import run_folder, use_utc
from crawlscope.sources.export import export_json, export_tsv, read_json_export, read_tsv_export
from crawlscope.sources.logs import read_access_logs


def _logs(spark, folder):
    use_utc(spark)
    return read_access_logs(spark, f"{folder}/access_logs.parquet")


def admin_report(spark, folder, view="page", days="abc", limit="5000", as_of=REPORT_AS_OF):
    """The admin view with raw string parameters (here: page view, days 'abc'
    meaning one day, limit 5000 capped at 1000)."""
    return run_view(_logs(spark, folder), view, days, limit, as_of).frame


def publish_admin_reports(spark, folder, days="7", limit="50", as_of=REPORT_AS_OF):
    """All six admin views as JSON and as text files, read back one file a row."""
    logs, out = _logs(spark, folder), None
    for view in VIEWS:
        for kind in ("json", "text"):
            target = run_folder(spark, f"report-{view}-{kind}")
            rows = publish_report(logs, target, view, days, limit, kind, as_of).frame.count()
            content = F.regexp_replace("value", r"\n\z", "") if kind == "json" else F.col("value")
            part = spark.read.text(target, wholetext=True).select(
                F.lit(view).alias("view"), F.lit(kind).alias("format"), F.lit(rows).cast("long").alias("row_count"), content.alias("content")
            )
            out = part if out is None else out.unionByName(part)
    return out


def weekly_pack(spark, folder, as_of=REPORT_AS_OF):
    sizes, _ = packs.weekly_pack(spark, _logs(spark, folder), as_of, run_folder(spark, "weekly-pack"))
    return sizes


def daily_pack(spark, folder, as_of=REPORT_AS_OF):
    sizes, _ = packs.daily_pack(spark, _logs(spark, folder), as_of, run_folder(spark, "daily-pack"))
    return sizes


def register_log_views(spark, folder):
    """Register the three views and query the page view through SQL."""
    names = register(_logs(spark, folder))
    return spark.sql(f"SELECT url_path, ai_access_count, unique_bots, bot_names FROM {names[2]}")


def export_report_json(spark, folder, as_of=REPORT_AS_OF):
    """The all-time crawler summary as a JSON envelope file, read back."""
    report = reports.bot_summary(_logs(spark, folder), as_of)
    order = [F.col("access_count").desc(), F.col("bot_name").asc_nulls_first()]
    target = export_json(report, "AI Bot Summary", "bot", order, run_folder(spark, "report-json"))
    return read_json_export(spark, target)


def export_report_tsv(spark, folder, as_of=REPORT_AS_OF):
    """The seven-day daily summary as a text report file, read back by line."""
    report = reports.daily_summary(_logs(spark, folder), as_of, days=7, limit=50)
    params = "view=daily days=7 count={count} limit=50"
    target = export_tsv(report, "Daily Summary", params, [F.col("day").desc()], run_folder(spark, "report-tsv"))
    return read_tsv_export(spark, target)
