"""Jobs over the stored access log: flags, audiences and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlscope.jobs import REPORT_AS_OF
from crawlscope.operators import flags, reports
from crawlscope.session import use_utc
from crawlscope.sources.logs import read_access_logs


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_access_logs(spark, f"{folder}/access_logs.parquet")


# ---------------------------------------------------------------- flags

def within_window(spark, folder, as_of=REPORT_AS_OF, days=7):
    return flags.within_window(_logs(spark, folder), as_of, days).select("id", "timestamp", "url_path")


def flag_scanner_noise(spark, folder):
    return flags.flag_scanner_noise(_logs(spark, folder)).select("id", "url_path", "is_scanner_noise")


def flag_content(spark, folder):
    return flags.flag_content(_logs(spark, folder)).select("id", "is_content_full", "is_content_weekly")


def flag_polling(spark, folder):
    return flags.flag_polling(_logs(spark, folder)).select("id", "is_polling")


def flag_unexpected_exposure(spark, folder):
    return flags.flag_unexpected_exposure(_logs(spark, folder)).select("id", "is_exposed")


def reclassify_bots(spark, folder):
    return flags.reclassify_bots(_logs(spark, folder)).select("id", "bot")


def extract_referrer_host(spark, folder):
    return flags.extract_referrer_host(_logs(spark, folder)).select("id", "host")


def categorize_referrers(spark, folder):
    return flags.categorize_referrers(_logs(spark, folder)).select("id", "host", "category")


def audience_counts(spark, folder):
    return flags.audience_counts(_logs(spark, folder))


# ---------------------------------------------------------------- reports

def bot_summary(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_summary(_logs(spark, folder), as_of)


def bot_summary_7d(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_summary_7d(_logs(spark, folder), as_of)


def page_ai_views(spark, folder, as_of=REPORT_AS_OF):
    return reports.page_ai_views(_logs(spark, folder), as_of)


def recent_ai(spark, folder, as_of=REPORT_AS_OF):
    return reports.recent_ai(_logs(spark, folder), as_of)


def recent_non_ai(spark, folder, as_of=REPORT_AS_OF):
    return reports.recent_non_ai(_logs(spark, folder), as_of)


def recent_legit_humans(spark, folder, as_of=REPORT_AS_OF):
    return reports.recent_legit_humans(_logs(spark, folder), as_of)


def daily_summary(spark, folder, as_of=REPORT_AS_OF):
    return reports.daily_summary(_logs(spark, folder), as_of)


def daily_quality(spark, folder, as_of=REPORT_AS_OF):
    return reports.daily_quality(_logs(spark, folder), as_of)


def daily_quality_strict(spark, folder, as_of=REPORT_AS_OF):
    return reports.daily_quality_strict(_logs(spark, folder), as_of)


def bot_summary_reclassified(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_summary_reclassified(_logs(spark, folder), as_of)


def bot_crawl_trail(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_crawl_trail(_logs(spark, folder), as_of)


def content_views_by_page(spark, folder, as_of=REPORT_AS_OF):
    return reports.content_views_by_page(_logs(spark, folder), as_of)


def human_referrers(spark, folder, as_of=REPORT_AS_OF):
    return reports.human_referrers(_logs(spark, folder), as_of)


def daily_audience(spark, folder, as_of=REPORT_AS_OF):
    return reports.daily_audience(_logs(spark, folder), as_of)


def bot_polling_split(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_polling_split(_logs(spark, folder), as_of)


def bot_polling_split_24h(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_polling_split_24h(_logs(spark, folder), as_of)


def bot_content_fetches(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_content_fetches(_logs(spark, folder), as_of)


def human_pages(spark, folder, as_of=REPORT_AS_OF):
    return reports.human_pages(_logs(spark, folder), as_of)


def exposure_alerts(spark, folder, as_of=REPORT_AS_OF):
    return reports.exposure_alerts(_logs(spark, folder), as_of)


def top_not_found(spark, folder, as_of=REPORT_AS_OF):
    return reports.top_not_found(_logs(spark, folder), as_of)


def top_not_found_24h(spark, folder, as_of=REPORT_AS_OF):
    return reports.top_not_found_24h(_logs(spark, folder), as_of)


def bot_content_coverage(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_content_coverage(_logs(spark, folder), as_of)


def user_agent_sightings(spark, folder, as_of=REPORT_AS_OF):
    return reports.user_agent_sightings(_logs(spark, folder), as_of)


def bot_content_log(spark, folder, as_of=REPORT_AS_OF):
    return reports.bot_content_log(_logs(spark, folder), as_of)

