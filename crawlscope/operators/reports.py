"""Traffic reports over the access log.

Every report takes the log (`access_logs` rows, optionally with `day`) and an
explicit `as_of`; trailing windows have no upper bound. Aggregations use
partial (map-side) aggregation, so a hot bot or page is combined inside each
task before the shuffle. Top-k reports end in `orderBy(...).limit(k)`, which
plans as a per-task top-k plus a final merge instead of a global sort.
Ties are broken on the group keys ascending (or on `id`), so limited results
are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions import rules as R
from crawlscope.operators.flags import (
    audience,
    categorize_referrers,
    google_crawler_agent,
    polling,
    reclassify_bots,
    unexpected_exposure,
    within_window,
)


def _ai(logs: DataFrame) -> DataFrame:
    return logs.filter(F.col("is_ai_bot") == 1)


def bot_summary(
    logs: DataFrame, as_of=None, days=None, names=("access_count", "unique_pages"), ordered: bool = True
) -> DataFrame:
    """Per AI crawler: rows, distinct pages, first and last seen; most active first."""
    hits, pages = names
    out = (
        _ai(within_window(logs, as_of, days))
        .groupBy("bot_name")
        .agg(
            F.count(F.lit(1)).alias(hits),
            F.count_distinct("url_path").alias(pages),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return out.orderBy(F.col(hits).desc(), F.col("bot_name").asc_nulls_first()) if ordered else out


def bot_summary_7d(logs: DataFrame, as_of=None, days=7) -> DataFrame:
    return bot_summary(logs, as_of, days, names=("hits", "pages"))


def page_ai_views_all(logs: DataFrame, as_of=None, days=None) -> DataFrame:
    """Per page read by AI crawlers: rows, distinct crawlers and their sorted names.

    `collect_set` is bounded by the number of crawler labels, never by traffic.
    """
    names = F.collect_set("bot_name")
    return (
        _ai(within_window(logs, as_of, days))
        .groupBy("url_path")
        .agg(F.count(F.lit(1)).alias("ai_access_count"), names.alias("_names"))
        .select(
            "url_path",
            "ai_access_count",
            F.size("_names").cast("long").alias("unique_bots"),
            F.when(F.size("_names") > 0, F.array_join(F.array_sort("_names"), ",")).alias("bot_names"),
        )
    )


def page_ai_views(logs: DataFrame, as_of=None, days=None, limit: int | None = 50) -> DataFrame:
    out = page_ai_views_all(logs, as_of, days).orderBy(F.col("ai_access_count").desc(), F.col("url_path").asc())
    return out.limit(limit) if limit is not None else out


def _recent(rows: DataFrame, cols, limit) -> DataFrame:
    out = rows.orderBy(F.col("timestamp").desc(), F.col("id").desc()).select(*cols)
    return out.limit(limit) if limit is not None else out


def recent_ai(logs: DataFrame, as_of=None, days=None, limit: int | None = 50) -> DataFrame:
    return _recent(_ai(within_window(logs, as_of, days)), ["timestamp", "bot_name", "url_path", "country"], limit)


def recent_non_ai(logs: DataFrame, as_of=None, days=None, limit: int | None = 50) -> DataFrame:
    rows = within_window(logs, as_of, days).filter(audience("non_ai"))
    return _recent(rows, ["timestamp", "url_path", "country", "user_agent"], limit)


def recent_legit_humans(logs: DataFrame, as_of=None, days=None, limit: int | None = 50) -> DataFrame:
    rows = within_window(logs, as_of, days).filter(audience("non_scanner"))
    return _recent(rows, ["timestamp", "url_path", "country", "user_agent"], limit)


def _day(logs: DataFrame):
    return F.col("day") if "day" in logs.columns else F.to_date("timestamp")


def daily_summary(logs: DataFrame, as_of=None, days=None, limit: int | None = 50) -> DataFrame:
    """Per day: all rows, AI rows, other rows and other rows that are not scanner noise."""
    w = within_window(logs, as_of, days)
    out = (
        w.groupBy(_day(w).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("is_ai_bot") == 1).alias("ai_bots"),
            F.count_if(F.col("is_ai_bot") == 0).alias("humans_or_scanners"),
            F.count_if(audience("non_scanner")).alias("legit_humans"),
        )
        .orderBy(F.col("day").desc())
    )
    return out.limit(limit) if limit is not None else out


def daily_quality(logs: DataFrame, as_of=None, days=7) -> DataFrame:
    w = within_window(logs, as_of, days)
    return (
        w.groupBy(_day(w).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("is_ai_bot") == 1).alias("ai"),
            F.count_if(F.col("is_ai_bot") == 0).alias("humans_or_scanners"),
            F.count_if(audience("content")).alias("content_views"),
        )
        .orderBy(F.col("day").desc())
    )


def daily_quality_strict(logs: DataFrame, as_of=None, days=30) -> DataFrame:
    """Per day: rows, AI rows counting unlabelled Google crawlers, and content
    views by neither."""
    w = within_window(logs, as_of, days)
    google = google_crawler_agent(F.col("user_agent"))
    return (
        w.groupBy(_day(w).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if((F.col("is_ai_bot") == 1) | google).alias("ai_reclassified"),
            F.count_if(audience("content_strict")).alias("content_views_strict"),
        )
        .orderBy(F.col("day").desc())
    )


def bot_summary_reclassified(logs: DataFrame, as_of=None, days=None) -> DataFrame:
    return (
        reclassify_bots(within_window(logs, as_of, days))
        .filter(F.col("bot").isNotNull())
        .groupBy("bot")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("url_path").alias("pages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .orderBy(F.col("hits").desc(), F.col("bot").asc())
    )


def bot_crawl_trail(logs: DataFrame, as_of=None, bot: str = "GPTBot", days=7) -> DataFrame:
    return (
        within_window(logs, as_of, days)
        .filter(F.col("bot_name") == bot)
        .orderBy(F.col("timestamp").asc(), F.col("id").asc())
        .select("timestamp", "url_path", "country")
    )


def _page_hits(rows: DataFrame) -> DataFrame:
    return rows.groupBy("url_path").agg(F.count(F.lit(1)).alias("hits"), F.max("timestamp").alias("last_seen"))


def content_views_by_page(logs: DataFrame, as_of=None, days=7) -> DataFrame:
    rows = within_window(logs, as_of, days).filter(audience("content"))
    return _page_hits(rows).orderBy(F.col("hits").desc(), F.col("url_path").asc())


def human_referrers(logs: DataFrame, as_of=None, days=7, site_name: str | None = None) -> DataFrame:
    """Human content readers by referral category and host, in display order."""
    rows = categorize_referrers(within_window(logs, as_of, days).filter(audience("human_lenient")), site_name)
    order = F.array_position(F.array(*[F.lit(c) for c in R.REFERRER_DISPLAY_ORDER]), F.col("category"))
    return (
        rows.groupBy("category", "host")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("url_path").alias("unique_paths"),
            F.max("timestamp").alias("last_seen"),
        )
        .select(
            "category",
            F.coalesce(F.col("host"), F.lit("(no referer)")).alias("referrer_host"),
            "hits",
            "unique_paths",
            "last_seen",
        )
        .orderBy(order.asc(), F.col("hits").desc(), F.col("referrer_host").asc())
    )


def daily_audience(logs: DataFrame, as_of=None, days=7) -> DataFrame:
    """Per day: AI crawlers, other automation, humans and human content views."""
    w = within_window(logs, as_of, days)
    return (
        w.groupBy(_day(w).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.coalesce(F.sum("is_ai_bot"), F.lit(0)).cast("long").alias("ai_bot"),
            F.coalesce(F.sum("is_other_bot"), F.lit(0)).cast("long").alias("other_bot"),
            F.count_if(audience("human")).alias("human"),
            F.count_if(audience("human_served")).alias("human_content_view"),
        )
        .orderBy(F.col("day").desc())
    )


def bot_polling_split(logs: DataFrame, as_of=None, days=7, hours=None, with_pages: bool = True) -> DataFrame:
    """Per AI crawler: hits split into robots/sitemap polling and content fetches."""
    is_poll = polling(F.col("url_path"))
    aggs = [
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_poll).alias("polling"),
        F.count_if(~is_poll).alias("content_hits"),
    ]
    if with_pages:
        aggs.append(F.count_distinct("url_path").alias("unique_pages"))
    aggs.append(F.max("timestamp").alias("last_seen"))
    return (
        _ai(within_window(logs, as_of, days, hours))
        .groupBy("bot_name")
        .agg(*aggs)
        .orderBy(F.col("hits").desc(), F.col("bot_name").asc_nulls_first())
    )


def bot_polling_split_24h(logs: DataFrame, as_of=None) -> DataFrame:
    return bot_polling_split(logs, as_of, days=None, hours=24, with_pages=False)


def bot_content_fetches(logs: DataFrame, as_of=None, days=7) -> DataFrame:
    """Per crawler and content page: hits, last fetch and the status of the latest fetch.

    `max_by` over (timestamp, id) takes the status of the latest row, NULL included.
    """
    rows = _ai(within_window(logs, as_of, days)).filter(~polling(F.col("url_path")))
    latest = F.struct(F.col("timestamp"), F.col("id"))
    return (
        rows.groupBy("bot_name", "url_path")
        .agg(
            F.max_by("status_code", latest).alias("status_code"),
            F.count(F.lit(1)).alias("hits"),
            F.max("timestamp").alias("last_seen"),
        )
        .orderBy(F.col("bot_name").asc_nulls_first(), F.col("last_seen").desc(), F.col("url_path").asc())
    )


def human_pages(logs: DataFrame, as_of=None, days=7) -> DataFrame:
    rows = within_window(logs, as_of, days).filter(audience("human_served"))
    return _page_hits(rows).orderBy(F.col("hits").desc(), F.col("url_path").asc())


def exposure_alerts(logs: DataFrame, as_of=None, days=7, limit: int | None = 20, extra_allowed=()) -> DataFrame:
    rows = within_window(logs, as_of, days).filter(unexpected_exposure(F.col("status_code"), F.col("url_path"), extra_allowed))
    out = (
        rows.groupBy("url_path")
        .agg(F.count(F.lit(1)).alias("hits"), F.max("timestamp").alias("last_seen"))
        .select("url_path", F.lit(200).alias("status_code"), "hits", "last_seen")
        .orderBy(F.col("hits").desc(), F.col("url_path").asc())
    )
    return out.limit(limit) if limit is not None else out


def top_not_found(logs: DataFrame, as_of=None, days=7, hours=None, limit: int | None = 20) -> DataFrame:
    rows = within_window(logs, as_of, days, hours).filter(F.col("status_code") == 404)
    out = _page_hits(rows).orderBy(F.col("hits").desc(), F.col("url_path").asc())
    return out.limit(limit) if limit is not None else out


def top_not_found_24h(logs: DataFrame, as_of=None, limit: int = 15) -> DataFrame:
    return top_not_found(logs, as_of, days=None, hours=24, limit=limit)


def bot_content_coverage(logs: DataFrame, as_of=None, bot: str = "GPTBot", days=14) -> DataFrame:
    rows = within_window(logs, as_of, days).filter((F.col("bot_name") == bot) & ~polling(F.col("url_path")))
    return (
        rows.groupBy("url_path")
        .agg(F.count(F.lit(1)).alias("hits"), F.max(F.to_date("timestamp")).alias("last_fetch"))
        .orderBy(F.col("last_fetch").desc(), F.col("hits").desc(), F.col("url_path").asc())
    )


def user_agent_sightings(logs: DataFrame, as_of=None, token: str = "bingbot", days=7, limit: int | None = 10) -> DataFrame:
    rows = within_window(logs, as_of, days).filter(F.coalesce(F.lower("user_agent").contains(token.lower()), F.lit(False)))
    return _recent(rows, ["timestamp", "url_path", "status_code", "user_agent"], limit)


def bot_content_log(logs: DataFrame, as_of=None, bot: str = "OAI-SearchBot", days=7) -> DataFrame:
    rows = within_window(logs, as_of, days).filter((F.col("bot_name") == bot) & (F.col("url_path") != "/robots.txt"))
    return _recent(rows, ["timestamp", "url_path", "status_code"], None)

