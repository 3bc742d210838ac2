"""Log predicates and derived columns used by the reports.

All are projections or filters over the access log; none shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.functions import rules as R
from crawlscope.functions.columns import balanced_or, first_match, fold_case, matches_any, ntz, window_cutoff


def within_window(logs: DataFrame, as_of=None, days=None, hours=None) -> DataFrame:
    """Rows with `timestamp >= as_of - window`; no upper bound; no window keeps all.

    When the log carries `day`, a matching `day` predicate is added so a
    partitioned store prunes folders.
    """
    cutoff = window_cutoff(as_of, days, hours)
    if cutoff is None:
        return logs
    if "day" in logs.columns:
        logs = logs.filter(F.col("day") >= F.lit(cutoff.date()))
    return logs.filter(F.col("timestamp") >= ntz(cutoff))


def scanner_noise(url_path: Column) -> Column:
    """The report denylist over path plus query (not the ingest probe rules).

    Writing the lower-cased text once as the first operand of the OR tree lets
    code generation compute it once per row instead of once per pattern, which
    matters for paths several KB long.
    """
    low = fold_case(url_path)
    likes = balanced_or([low.like(p.lower()) for p in R.SCANNER_NOISE_LIKE])
    return F.coalesce(likes | url_path.isin(list(R.SCANNER_NOISE_EXACT)), F.lit(False))


def flag_scanner_noise(logs: DataFrame) -> DataFrame:
    return logs.withColumn("is_scanner_noise", scanner_noise(F.col("url_path")))


def content_full(url_path: Column) -> Column:
    """'/' or a Markdown page or llms file, query allowed."""
    return F.coalesce(matches_any(url_path, R.CONTENT_EXACT, R.CONTENT_LIKE_FULL), F.lit(False))


def content_weekly(url_path: Column) -> Column:
    """As `content_full` but without query-bearing llms files."""
    return F.coalesce(matches_any(url_path, R.CONTENT_EXACT, R.CONTENT_LIKE_WEEKLY), F.lit(False))


def flag_content(logs: DataFrame) -> DataFrame:
    return logs.withColumn("is_content_full", content_full(F.col("url_path"))).withColumn(
        "is_content_weekly", content_weekly(F.col("url_path"))
    )


def polling(url_path: Column, paths: Sequence[str] = R.POLLING_PATHS) -> Column:
    """Exactly robots.txt or sitemap.xml (case-sensitive whole value)."""
    return F.coalesce(url_path.isin(list(paths)), F.lit(False))


def flag_polling(logs: DataFrame) -> DataFrame:
    return logs.withColumn("is_polling", polling(F.col("url_path")))


def google_crawler_agent(user_agent: Column) -> Column:
    """The lower-cased agent names a Google crawler (older rows lack the label)."""
    lower = F.lower(F.coalesce(user_agent, F.lit("")))
    return balanced_or([lower.contains(p) for p, _ in R.GOOGLE_CRAWLER_RULES])


def reclassified_bot(is_ai_bot: Column, bot_name: Column, user_agent: Column) -> Column:
    """Stored name for AI rows; else a recovered Google label with a suffix; else NULL."""
    lower = F.lower(F.coalesce(user_agent, F.lit("")))
    recovered = first_match(lower, [(p, n + R.RECLASSIFIED_SUFFIX) for p, n in R.GOOGLE_CRAWLER_RULES])
    return F.when(is_ai_bot == 1, bot_name).otherwise(recovered)


def reclassify_bots(logs: DataFrame) -> DataFrame:
    return logs.withColumn("bot", reclassified_bot(F.col("is_ai_bot"), F.col("bot_name"), F.col("user_agent")))


def referrer_host(referer: Column) -> Column:
    """Remove every lower-case 'https://' then 'http://', keep the text before the
    first '/', lower-case ASCII letters. NULL or '' gives NULL. No URL parsing,
    so ports stay and odd schemes give odd hosts."""
    stripped = F.replace(F.replace(referer, F.lit("https://"), F.lit("")), F.lit("http://"), F.lit(""))
    host = F.substring_index(stripped, "/", 1)
    return F.when(referer.isNull() | (referer == ""), F.lit(None).cast("string")).otherwise(_ascii_lower(host))


def _ascii_lower(col: Column) -> Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_referrer_host(logs: DataFrame) -> DataFrame:
    return logs.withColumn("host", referrer_host(F.col("referer")))


def referrer_category(host: Column, site_name: str | None = None, rules=R.REFERRER_RULES) -> Column:
    """First matching category of a referring host (LIKE, ASCII case ignored)."""
    expr = F.when(host.isNull(), F.lit("direct"))
    for category, exact, like in rules:
        patterns = list(like)
        if category == "internal" and site_name:
            patterns.append(f"%{site_name}%")
        expr = expr.when(matches_any(host, exact, patterns), F.lit(category))
    return expr.otherwise(F.lit("other"))


def categorize_referrers(logs: DataFrame, site_name: str | None = None) -> DataFrame:
    if "host" not in logs.columns:
        logs = extract_referrer_host(logs)
    return logs.withColumn("category", referrer_category(F.col("host"), site_name))


def unexpected_exposure(status_code: Column, url_path: Column, extra_allowed: Sequence[str] = ()) -> Column:
    """A 200 for a path outside the published allowlist; NULL status is false."""
    allowed = matches_any(url_path, list(R.EXPOSURE_ALLOW_EXACT) + list(extra_allowed), R.EXPOSURE_ALLOW_LIKE)
    return F.coalesce((status_code == 200) & ~allowed, F.lit(False))


def flag_unexpected_exposure(logs: DataFrame, extra_allowed: Sequence[str] = ()) -> DataFrame:
    return logs.withColumn("is_exposed", unexpected_exposure(F.col("status_code"), F.col("url_path"), extra_allowed))


# ---------------------------------------------------------------- audiences

def audience(name: str) -> Column:
    """Row predicate of one of the eight audience definitions used by reports."""
    ai = F.col("is_ai_bot") == 1
    non_ai = F.col("is_ai_bot") == 0
    other0 = F.col("is_other_bot") == 0
    status = F.col("status_code")
    path = F.col("url_path")
    defs = {
        "ai": ai,
        "non_ai": non_ai,
        "non_scanner": non_ai & ~scanner_noise(path),
        "content": non_ai & content_full(path),
        "content_strict": non_ai & content_full(path) & ~google_crawler_agent(F.col("user_agent")),
        "human": non_ai & other0,
        "human_served": non_ai & other0 & F.coalesce(status == 200, F.lit(False)) & content_weekly(path),
        "human_lenient": non_ai
        & (F.col("is_other_bot").isNull() | other0)
        & (status.isNull() | (status == 200))
        & content_full(path),
    }
    if name not in defs:
        raise ValueError(f"unknown audience {name!r}; expected one of {sorted(defs)}")
    return F.coalesce(defs[name], F.lit(False))


AUDIENCES = ("ai", "non_ai", "non_scanner", "content", "content_strict", "human", "human_served", "human_lenient")


def filter_audience(logs: DataFrame, name: str) -> DataFrame:
    return logs.filter(audience(name))


def audience_counts(logs: DataFrame) -> DataFrame:
    """Rows under each audience definition, in one pass over the log."""
    counts = logs.agg(*[F.count_if(audience(a)).alias(a) for a in AUDIENCES])
    stack = ", ".join(f"'{a}', `{a}`" for a in AUDIENCES)
    return counts.selectExpr(f"stack({len(AUDIENCES)}, {stack}) as (audience, rows)")
