"""Checks on what the log holds: crawlers nobody listed, outdated labels, requests that never arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.functions.columns import to_instant
from crawlscope.operators import ingest as E
from crawlscope.operators.flags import referrer_category, referrer_host
from crawlscope.session import ensure_checkpoint_dir

# A whole name with bot, crawler or spider in it, before a version such as /1.0 or /v2.
CRAWLER_NAME = r"(?i)(?<![a-z0-9_-])([a-z0-9_-]*(?:bot|crawler|spider)[a-z0-9_-]*)(?=/v?[0-9])"

# AI crawlers by what they fetch pages for.
FUNNEL = {
    "training": ("GPTBot", "ClaudeBot", "Google-Extended"),
    "search": ("OAI-SearchBot", "Claude-SearchBot", "Googlebot", "Bingbot"),
    "user": ("ChatGPT-User", "Claude-User"),
}


def unlisted_crawlers(logs: DataFrame) -> DataFrame:
    """Per crawler that the AI crawler rules don't know: its activity, to decide which to add.

    An agent that names several crawlers counts for each of them once.
    """
    names = F.array_distinct(F.regexp_extract_all(F.lower("user_agent"), F.lit(CRAWLER_NAME), 1))
    return (
        logs.filter((F.col("is_ai_bot") == 0) & E.ai_bot_name(F.col("user_agent")).isNull())
        .select(F.explode(names).alias("crawler"), "ip_hash", "url_path", "timestamp")
        .groupBy("crawler")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct(F.nullif("ip_hash", F.lit(""))).alias("clients"),
            F.count_distinct("url_path").alias("pages"),
            F.count_if(F.col("url_path") == "/robots.txt").alias("robots_hits"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def relabel_access_log(logs: DataFrame) -> DataFrame:
    """Every logged row with the bot labels that today's rules give it.

    Labels of AI crawlers stay: they were set from the full agent, of which the
    log holds the beginning only. For the same reason a stored `is_other_bot`
    of 1 stays, unless the row turns out to be an AI crawler's.
    """
    kept, name = F.col("is_ai_bot").eqNullSafe(1), E.ai_bot_name(F.col("user_agent"))
    other = F.greatest(F.coalesce("is_other_bot", F.lit(0)), E.other_bot_flag(F.col("user_agent"), F.lit(0)))
    return logs.withColumns(
        {
            "is_ai_bot": F.when(kept | name.isNotNull(), 1).otherwise(0),
            "bot_name": F.when(kept, F.col("bot_name")).otherwise(name),
            "is_other_bot": F.when(kept, F.col("is_other_bot")).when(name.isNotNull(), 0).otherwise(other),
            "day": F.to_date("timestamp"),
        }
    )


def _middle(values: Column) -> Column:
    """Median of an array of numbers without NULLs."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(values) / 2).cast("int"))) / 2


def traffic_anomalies(logs: DataFrame, as_of=None, days: int = 28, factor: float = 5) -> DataFrame:
    """Days on which a crawler, other bots or people came far more or less often than usual.

    A day is compared with the `days` days before it: `usual` is their median
    and `spread` the median distance from it, which a single flood or outage
    barely moves. Days without any request count as 0, so a crawler that stays
    away is noticed. Days before the log has that much history are not judged.

    Only the counts per series and day are put in order, so the work beyond one
    pass over the log depends on the length of the calendar, not on the traffic.
    """
    last = to_instant(as_of).date() - dt.timedelta(days=1)
    ensure_checkpoint_dir(logs.sparkSession)
    series = F.when(F.col("is_ai_bot") == 1, F.col("bot_name")).when(F.col("is_other_bot") == 1, "other_bot").otherwise("human")
    counts = (
        relabel_access_log(logs).where(F.col("day") <= F.lit(last)).groupBy(series.alias("series"), "day").agg(F.count(F.lit(1)).alias("hits")).checkpoint()
    )
    first = counts.agg(F.min("day")).first()[0] or last
    calendar = counts.select("series").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    filled = calendar.alias("c").join(counts.alias("n"), F.col("c.series").eqNullSafe(F.col("n.series")) & (F.col("c.day") == F.col("n.day")), "left")
    before = F.collect_list("hits").over(Window.partitionBy("series").orderBy("day").rowsBetween(-days, -1))
    judged = (
        filled.select("c.series", "c.day", F.coalesce("n.hits", F.lit(0)).alias("hits"))
        .withColumn("before", before)
        .where(F.size("before") == days)
        .withColumn("usual", _middle(F.col("before")))
        .withColumn("spread", _middle(F.transform("before", lambda hits: F.abs(hits - F.col("usual")))))
    )
    unusual = judged.where(F.abs(F.col("hits") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0)))
    return unusual.select("series", "day", "hits", "usual", "spread", F.when(F.col("hits") > F.col("usual"), "high").otherwise("low").alias("direction"))


def ingest_reconciliation(raw: DataFrame) -> DataFrame:
    """Captured requests per day and outcome; together they are all rows of `raw`.

    One row of each id has the outcome that the ingest gives it; the others are
    duplicates. These are counted as what a day has beyond its ids, so that
    no id's rows need to come together.
    """
    outcome = (
        F.when(E.malformed(raw), "malformed")
        .when(E.unlogged_route(F.col("path")), "unlogged_route")
        .when(E.probe_path(F.col("path")), "probe_path")
        .when(E.probe_query(F.col("query")), "probe_query")
        .otherwise("logged")
    )
    judged = raw.select("id", F.to_date("timestamp").alias("day"), outcome.alias("outcome"))
    each_id = judged.groupBy("id").agg(F.min(F.struct(F.col("outcome") != "logged", "day", "outcome")).alias("row"))
    counted = each_id.groupBy("row.day", "row.outcome").agg(F.count(F.lit(1)).alias("requests"))
    beyond = judged.groupBy("day").agg(F.count(F.lit(1)).alias("requests")).union(counted.select("day", -F.col("requests")))
    duplicates = beyond.groupBy("day").agg(F.sum("requests").alias("requests")).where("requests > 0")
    return counted.unionByName(duplicates.select("day", F.lit("duplicate").alias("outcome"), "requests"))


def unreconciled_days(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """Days on which the log holds more or fewer rows than `ingest_reconciliation` counts as logged."""
    expected = outcomes.where("outcome = 'logged'").select("day", F.col("requests").alias("expected"))
    written = log.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("written"))
    return expected.join(written, "day", "full").na.fill(0, ["expected", "written"]).where("expected <> written")


def ai_search_funnel(docs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per document: fetches for AI training, AI search and AI users, and visits from AI search, each with the first.

    Requests that failed don't count; older rows have no status and do. The log
    is reduced to one row per page before the join.
    """
    path = F.substring_index("url_path", "?", 1)
    human = (F.col("is_ai_bot") == 0) & (F.col("is_other_bot") == 0)
    stages = {stage: (F.col("is_ai_bot") == 1) & F.col("bot_name").isin(*names) for stage, names in FUNNEL.items()}
    stages["visit"] = human & (referrer_category(referrer_host(F.col("referer"))) == "ai_search")
    counts = {stage: "visits" if stage == "visit" else f"{stage}_fetches" for stage in stages}
    pages = (
        logs.where("status_code IS NULL OR status_code IN (200, 304)")
        .withColumn("path", F.when(path == "/", "/index.md").otherwise(path))
        .groupBy("path")
        .agg(
            *[F.count_if(of).alias(counts[stage]) for stage, of in stages.items()],
            *[F.min(F.when(of, F.col("timestamp"))).alias(f"first_{stage}") for stage, of in stages.items()],
        )
    )
    columns = [c for stage in stages for c in (F.coalesce(counts[stage], F.lit(0)).cast("long").alias(counts[stage]), F.col(f"first_{stage}"))]
    return docs.select("path").join(pages, "path", "left").select("path", *columns)
