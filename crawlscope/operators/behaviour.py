"""Behavioural traffic analyses: label drift, client counts, scanner sweeps,
new probe paths, crawler revisit rhythm and log invariants.

Hot keys are expected here -- one scanner address sends a large share of all
requests, one crawler hammers a few pages -- so per-client and per-page work
is pre-aggregated before any shuffle, sessionised on time buckets rather than
one window per client, or numbered with the balanced numbering of
`crawlscope.functions.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.functions import rules as R
from crawlscope.functions.columns import ntz, week_start, window_cutoff
from crawlscope.functions.sequence import exact_group_median, number_within_groups, with_previous
from crawlscope.operators.flags import (
    audience,
    categorize_referrers,
    content_weekly,
    extract_referrer_host,
    polling,
    referrer_category,
    referrer_host,
    scanner_noise,
)
from crawlscope.operators.ingest import ai_bot_name
from crawlscope.session import ensure_checkpoint_dir


def _day(logs: DataFrame):
    return F.col("day") if "day" in logs.columns else F.to_date("timestamp")


def stale_label_audit(logs: DataFrame) -> DataFrame:
    """Rows whose stored crawler label differs from today's rules on the stored
    agent, per (stored, current) pair. The stored agent is cut to 500
    characters, so a token past that is lost and shows up here."""
    stored = F.when(F.col("is_ai_bot") == 1, F.col("bot_name"))
    current = ai_bot_name(F.col("user_agent"))
    return (
        logs.select(stored.alias("stored"), current.alias("current"), "timestamp")
        .filter(~F.col("stored").eqNullSafe(F.col("current")))
        .groupBy("stored", "current")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )


def referrer_category_by_week(logs: DataFrame, site_name: str | None = None) -> DataFrame:
    """Weekly human content traffic per referral category."""
    rows = categorize_referrers(logs.filter(audience("human_lenient")), site_name)
    return (
        rows.withColumn("week", week_start(_day(rows)))
        .groupBy("week", "category")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("host").alias("hosts"),
            F.count_distinct("url_path").alias("unique_paths"),
        )
    )


def _client(logs: DataFrame):
    return F.when(F.col("ip_hash").isNotNull() & (F.col("ip_hash") != ""), F.col("ip_hash"))


def approx_daily_unique_clients(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: rows (exact) and distinct clients, overall and human (HyperLogLog++).

    Sketches merge map-side, so one heavy client costs nothing extra.
    """
    client = _client(logs)
    human = F.when(audience("human"), client)
    return logs.groupBy(_day(logs).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(client, rsd).alias("clients"),
        F.approx_count_distinct(human, rsd).alias("human_clients"),
    )


def approx_requests_per_client_quantiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: clients, approximate p50/p90/p99 of requests per client, exact max.

    Requests are first counted per (day, client) with partial aggregation; the
    percentiles then use mergeable sketches whose rank error is 1/accuracy.
    """
    per_client = (
        logs.filter(_client(logs).isNotNull())
        .groupBy(_day(logs).alias("day"), "ip_hash")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        per_client.groupBy("day")
        .agg(F.count(F.lit(1)).alias("clients"), q.alias("_q"), F.max("n").alias("max_requests"))
        .select(
            "day",
            "clients",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
            "max_requests",
        )
    )


def _time_bucket(gap_us: int):
    """Number of the gap-sized span of time that a row's timestamp lies in."""
    return F.floor(F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("timestamp")) / F.lit(gap_us))


def _bursts(buckets: DataFrame, gap_us: int) -> DataFrame:
    """`start` of the burst that each (ip_hash, bucket) belongs to.

    `buckets` has the first and last time of a client's rows in each bucket
    (`b_first`, `b_last`). A burst ends where the next row is more than the gap away.
    """
    by_client = Window.partitionBy("ip_hash").orderBy("bucket")
    prev_last = F.lag("b_last").over(by_client)
    prev_bucket = F.lag("bucket").over(by_client)
    starts = (
        prev_last.isNull()
        | (prev_bucket < F.col("bucket") - 1)
        | (F.timestamp_diff("MICROSECOND", prev_last, F.col("b_first")) > F.lit(gap_us))
    )
    return (
        buckets.withColumn("_start", F.when(starts, F.col("b_first")))
        .withColumn("start", F.last("_start", ignorenulls=True).over(by_client.rowsBetween(Window.unboundedPreceding, 0)))
        .select("ip_hash", "bucket", "start")
    )


def human_sessions(logs: DataFrame, gap_minutes: int = 30, site_name: str | None = None) -> DataFrame:
    """Visits of human readers: where they came from, entered and left, and how much they read.

    Views of content pages that were served belong to one session as long as
    no more than `gap_minutes` lie between two of them. Sessions are found on
    gap-sized time buckets as in `scanner_sweeps`, so a client that sends a
    third of all views is no hot task. Rows without a client take no part.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    people = (F.col("is_ai_bot") == 0) & (F.col("is_other_bot") == 0) & (F.col("status_code") == 200)
    views = logs.where(people & content_weekly(F.col("url_path")) & _client(logs).isNotNull())
    category = referrer_category(referrer_host(F.col("referer")), site_name)
    view = F.struct("timestamp", "id", "url_path", category.alias("category"))
    ensure_checkpoint_dir(logs.sparkSession)
    per_page = (
        views.groupBy("ip_hash", _time_bucket(gap_us).alias("bucket"), F.substring_index("url_path", "?", 1).alias("page"))
        .agg(F.min(view).alias("first"), F.max(view).alias("last"), F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    buckets = per_page.groupBy("ip_hash", "bucket").agg(
        F.min("first.timestamp").alias("b_first"), F.max("last.timestamp").alias("b_last")
    )
    return (
        per_page.join(_bursts(buckets, gap_us), ["ip_hash", "bucket"])
        .groupBy("ip_hash", "start")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("views"), F.count_distinct("page").alias("pages"))
        .select(
            "ip_hash",
            F.col("start").alias("session_start"),
            F.col("last.timestamp").alias("session_end"),
            "views",
            "pages",
            F.col("first.url_path").alias("landing_page"),
            F.col("last.url_path").alias("exit_page"),
            "first.category",
        )
    )


def scanner_sweeps(logs: DataFrame, gap_minutes: int = 30, min_paths: int = 5) -> DataFrame:
    """Bursts of probe or not-found requests from one client.

    A new sweep starts when the gap to the client's previous probe exceeds
    `gap_minutes`. Probes are bucketed into gap-sized time buckets: a bucket
    never holds a gap larger than the threshold, and only the previous bucket
    can be within the threshold of a bucket's first probe. So sweeps are
    found on a per-(client, bucket) summary -- bounded by time span, not by
    traffic -- and the only row-level work is two partially aggregated
    group-bys. A client sending a third of all traffic is no hot task.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    probes = logs.filter(
        _client(logs).isNotNull() & (scanner_noise(F.col("url_path")) | F.coalesce(F.col("status_code") == 404, F.lit(False)))
    ).select(
        "ip_hash",
        "url_path",
        "timestamp",
        _time_bucket(gap_us).alias("bucket"),
    )
    # One aggregate of the probes per (client, bucket, path) feeds both the
    # bucket summary and the final counts; it is checkpointed so the log (and
    # the denylist on every row) is evaluated once.
    ensure_checkpoint_dir(logs.sparkSession)
    per_path = probes.groupBy("ip_hash", "bucket", "url_path").agg(
        F.min("timestamp").alias("p_first"), F.max("timestamp").alias("p_last"), F.count(F.lit(1)).alias("p_rows")
    ).checkpoint(eager=True)
    buckets = per_path.groupBy("ip_hash", "bucket").agg(
        F.min("p_first").alias("b_first"), F.max("p_last").alias("b_last")
    )
    sweep_of_bucket = _bursts(buckets, gap_us).withColumnRenamed("start", "sweep_start")
    return (
        per_path.join(sweep_of_bucket, ["ip_hash", "bucket"])
        .groupBy("ip_hash", "sweep_start")
        .agg(
            F.max("p_last").alias("sweep_end"),
            F.sum("p_rows").cast("long").alias("requests"),
            F.count_distinct("url_path").alias("paths"),
        )
        .filter(F.col("paths") >= min_paths)
        .select("ip_hash", "sweep_start", "sweep_end", "requests", "paths")
    )


def new_probe_paths(logs: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Paths answered 404 in the window that were never requested before it.

    History is reduced to its distinct paths and the window to one row per
    path and client before either is shuffled to a join, so a path that holds
    a tenth of all requests is sent once per task.
    """
    cutoff = ntz(window_cutoff(as_of, days))
    recent = logs.filter(F.col("timestamp") >= cutoff)
    candidates = recent.filter(F.col("status_code") == 404).select("url_path").distinct()
    seen_before = logs.filter(F.col("timestamp") < cutoff).select("url_path").distinct()
    fresh = candidates.join(seen_before, "url_path", "left_anti")
    by_client = recent.groupBy("url_path", _client(recent).alias("client")).agg(
        F.min("timestamp").alias("first"), F.count(F.lit(1)).alias("n")
    )
    # An inner join: Spark would move a semi-join below the aggregation.
    return (
        by_client.join(fresh, "url_path")
        .groupBy("url_path")
        .agg(F.min("first").alias("first_seen"), F.sum("n").alias("hits"), F.count("client").alias("clients"))
        .orderBy(F.col("hits").desc(), F.col("url_path").asc())
    )


def bot_revisit_intervals(logs: DataFrame) -> DataFrame:
    """Median hours between consecutive fetches of a content page by one crawler.

    Fetches are numbered per (crawler, page) in time order with the balanced
    numbering, consecutive pairs are joined on (group, number), and the exact
    median is selected by rank -- no (crawler, page) group is ever gathered
    in one task, however often a crawler re-reads one page.
    """
    keys = ["bot_name", "url_path"]
    fetches = logs.filter((F.col("is_ai_bot") == 1) & ~polling(F.col("url_path"))).select(*keys, "timestamp", "id")
    numbered = number_within_groups(fetches, keys, [F.col("timestamp").asc(), F.col("id").asc()], "_n")
    paired = with_previous(numbered, keys, "_n", ["timestamp"])
    # Gaps stay exact integers (microseconds) until the one final division.
    gaps = paired.filter(F.col("prev_timestamp").isNotNull()).select(
        *keys, "_n", F.timestamp_diff("MICROSECOND", F.col("prev_timestamp"), F.col("timestamp")).alias("gap_us")
    )
    medians = exact_group_median(gaps, keys, "gap_us", "_n", "_median_us").withColumn(
        "median_gap_hours", F.col("_median_us") / F.lit(3.6e9)
    )
    stats = fetches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fetches"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).filter(F.col("fetches") >= 2)
    m = medians.alias("m")
    s = stats.alias("s")
    cond = F.col("s.bot_name").eqNullSafe(F.col("m.bot_name")) & (F.col("s.url_path") == F.col("m.url_path"))
    return s.join(m, cond).select(
        "s.bot_name", "s.url_path", "s.fetches", "m.median_gap_hours", "s.first_seen", "s.last_seen"
    )


def week_over_week_bot_hits(logs: DataFrame) -> DataFrame:
    """Per crawler and week: hits, hits of the week before (0 if none), change."""
    weekly = (
        logs.filter(F.col("is_ai_bot") == 1)
        .groupBy("bot_name", week_start(_day(logs)).alias("week"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    prev = weekly.select(
        F.col("bot_name").alias("_b"), F.date_add("week", 7).alias("_w"), F.col("hits").alias("_prev")
    )
    cond = F.col("bot_name").eqNullSafe(F.col("_b")) & (F.col("week") == F.col("_w"))
    return weekly.join(prev, cond, "left").select(
        "bot_name",
        "week",
        "hits",
        F.coalesce(F.col("_prev"), F.lit(0)).alias("prev_hits"),
        (F.col("hits") - F.coalesce(F.col("_prev"), F.lit(0))).alias("change"),
    )


LOG_RULES = (
    "both_flags", "name_without_flag", "flag_without_name", "bad_flag", "bad_hash",
    "long_agent", "long_referer", "empty_referer", "status_before_migration",
)


def log_quality_audit(logs: DataFrame, max_len: int = 500) -> DataFrame:
    """Rows breaking each of the log's own invariants (0 included), in one pass."""
    ai, other = F.col("is_ai_bot"), F.col("is_other_bot")
    checks = {
        "both_flags": (ai == 1) & (other == 1),
        "name_without_flag": F.col("bot_name").isNotNull() & (ai == 0),
        "flag_without_name": (ai == 1) & F.col("bot_name").isNull(),
        "bad_flag": ~F.coalesce(ai.isin(0, 1) & other.isin(0, 1), F.lit(False)),
        "bad_hash": ~F.coalesce((F.col("ip_hash") == "") | F.col("ip_hash").rlike(r"^[0-9a-f]{16}\z"), F.lit(False)),
        "long_agent": F.length("user_agent") > max_len,
        "long_referer": F.length("referer") > max_len,
        "empty_referer": F.col("referer") == "",
        "status_before_migration": F.col("status_code").isNotNull() & (F.col("timestamp") < ntz(R.MIGRATION_INSTANT)),
    }
    counts = logs.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in LOG_RULES)
    return counts.selectExpr(f"stack({len(LOG_RULES)}, {stack}) AS (rule, violations)")


def bot_status_mix(logs: DataFrame) -> DataFrame:
    """Per AI crawler: hits by status class (2xx, 3xx, 4xx, 5xx, none) and the
    share of its hits with a recorded status that failed (4xx or 5xx; NULL if
    none has a status), to spot crawlers stuck on dead links."""
    s = F.col("status_code")
    klass = (
        F.when(s.isNull(), "none")
        .when(s.between(200, 299), "2xx")
        .when(s.between(300, 399), "3xx")
        .when(s.between(400, 499), "4xx")
        .when(s.between(500, 599), "5xx")
        .otherwise("other")
    )
    counts = logs.filter(F.col("is_ai_bot") == 1).withColumn("_k", klass).groupBy("bot_name").agg(
        F.count(F.lit(1)).alias("hits"),
        *[F.count_if(F.col("_k") == k).alias(f"status_{k}") for k in ("2xx", "3xx", "4xx", "5xx", "none")],
    )
    failed, known = F.col("status_4xx") + F.col("status_5xx"), F.col("hits") - F.col("status_none")
    return counts.withColumn("failed_share", F.when(known > 0, failed.cast("double") / known.cast("double")))


def scanner_client_profiles(logs: DataFrame) -> DataFrame:
    """Per client that probed at all (scanner noise or a 404): its requests,
    probes, distinct probe paths, probes answered 200 (it found something),
    and first and last probe. Partial aggregation absorbs a heavy client."""
    probe = _client(logs).isNotNull() & (
        scanner_noise(F.col("url_path")) | F.coalesce(F.col("status_code") == 404, F.lit(False))
    )
    rows = logs.filter(_client(logs).isNotNull()).withColumn("_probe", probe)
    out = rows.groupBy("ip_hash").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("_probe").alias("probes"),
        F.count_distinct(F.when(F.col("_probe"), F.col("url_path"))).alias("probe_paths"),
        F.count_if(F.col("_probe") & F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("probes_served"),
        F.min(F.when(F.col("_probe"), F.col("timestamp"))).alias("first_probe"),
        F.max(F.when(F.col("_probe"), F.col("timestamp"))).alias("last_probe"),
    )
    return out.filter(F.col("probes") > 0)


def referrer_host_first_seen(logs: DataFrame, as_of=None, days: int = 7, site_name: str | None = None) -> DataFrame:
    """Referring hosts whose first appearance in the log falls in the window:
    first time seen, the page they first sent a visitor to, hits in the
    window and their category. One row per host over all history (partial
    aggregation), then a filter on first appearance."""
    cutoff = ntz(window_cutoff(as_of, days))
    rows = extract_referrer_host(logs).filter(F.col("host").isNotNull())
    per_host = rows.groupBy("host").agg(
        F.min("timestamp").alias("first_seen"),
        F.min_by("url_path", F.struct("timestamp", "id")).alias("first_landing"),
        F.count_if(F.col("timestamp") >= cutoff).alias("hits"),
    )
    return (
        per_host.filter(F.col("first_seen") >= cutoff)
        .withColumn("category", referrer_category(F.col("host"), site_name))
        .select("host", "category", "first_seen", "first_landing", "hits")
        .orderBy(F.col("hits").desc(), F.col("host").asc())
    )
