"""Jobs for behavioural traffic analyses over the stored access log."""

from __future__ import annotations

from crawlscope.jobs import REPORT_AS_OF
from crawlscope.operators import behaviour as B
from crawlscope.operators import learning
from crawlscope.session import use_utc
from crawlscope.sources.logs import read_access_logs


def _logs(spark, folder):
    use_utc(spark)
    return read_access_logs(spark, f"{folder}/access_logs.parquet")


def stale_label_audit(spark, folder):
    return B.stale_label_audit(_logs(spark, folder))


def referrer_category_by_week(spark, folder):
    return B.referrer_category_by_week(_logs(spark, folder))


def approx_daily_unique_clients(spark, folder):
    return B.approx_daily_unique_clients(_logs(spark, folder))


def approx_requests_per_client_quantiles(spark, folder):
    return B.approx_requests_per_client_quantiles(_logs(spark, folder))


def human_sessions(spark, folder):
    return B.human_sessions(_logs(spark, folder))


def scanner_sweeps(spark, folder):
    return B.scanner_sweeps(_logs(spark, folder))


def new_probe_paths(spark, folder, as_of=REPORT_AS_OF):
    return B.new_probe_paths(_logs(spark, folder), as_of)


def bot_revisit_intervals(spark, folder):
    return B.bot_revisit_intervals(_logs(spark, folder))


def week_over_week_bot_hits(spark, folder):
    return B.week_over_week_bot_hits(_logs(spark, folder))


def log_quality_audit(spark, folder):
    return B.log_quality_audit(_logs(spark, folder))


def learned_bot_detector(spark, folder):
    return learning.learned_bot_detector(_logs(spark, folder))


def bot_status_mix(spark, folder):
    return B.bot_status_mix(_logs(spark, folder))


def scanner_client_profiles(spark, folder):
    return B.scanner_client_profiles(_logs(spark, folder))


def referrer_host_first_seen(spark, folder, as_of=REPORT_AS_OF):
    return B.referrer_host_first_seen(_logs(spark, folder), as_of)
