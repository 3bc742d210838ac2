"""Request enrichment: from captured requests to access-log rows.

Each operator is a `DataFrame -> DataFrame` transform over a table of raw
requests (`id, timestamp, path, query, method, user_agent, referer, country,
ip, upstream_status[, status_code]`). All of them are narrow: the only
shuffle is the one in `ingest_requests` that drops replayed copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.functions import rules as R
from crawlscope.functions.columns import balanced_or, first_match, java_regex
from crawlscope.sources.schemas import STORED_COLUMNS

REQUIRED_FIELDS = ("timestamp", "path", "method")


# ---------------------------------------------------------------- labels

def ai_bot_name(user_agent: Column, rules: Sequence[tuple[str, str]] = R.AI_BOT_RULES) -> Column:
    """Label of the first AI rule contained in the lower-cased full agent, else NULL."""
    return first_match(F.lower(F.coalesce(user_agent, F.lit(""))), rules)


def classify_ai_bots(df: DataFrame, rules: Sequence[tuple[str, str]] = R.AI_BOT_RULES) -> DataFrame:
    """Add `bot_name` and `is_ai_bot` (1 when a rule matched, else 0)."""
    return df.withColumn("bot_name", ai_bot_name(F.col("user_agent"), rules)).withColumn(
        "is_ai_bot", F.when(F.col("bot_name").isNotNull(), 1).otherwise(0)
    )


def other_bot_flag(
    user_agent: Column,
    is_ai_bot: Column,
    tokens: Sequence[str] = R.OTHER_BOT_TOKENS,
    browser_prefix: str = R.BROWSER_PREFIX,
    browser_tags: str = R.BROWSER_TAG_REGEX,
) -> Column:
    """1 for non-AI automation: empty agent, a tool token, or a browser-like
    agent without a browser tag; 0 otherwise (and always 0 for AI crawlers)."""
    token_regex = "(?i)(" + "|".join(_regex_literal(t) for t in tokens) + ")"
    incomplete_browser = user_agent.startswith(browser_prefix) & ~user_agent.rlike(browser_tags)
    return (
        F.when(is_ai_bot == 1, 0)
        .when(user_agent.isNull() | (user_agent == ""), 1)
        .when(user_agent.rlike(token_regex), 1)
        .when(incomplete_browser, 1)
        .otherwise(0)
    )


def classify_other_bots(df: DataFrame, tokens: Sequence[str] = R.OTHER_BOT_TOKENS) -> DataFrame:
    """Add `is_other_bot`; runs `classify_ai_bots` first when needed."""
    if "is_ai_bot" not in df.columns:
        df = classify_ai_bots(df)
    return df.withColumn("is_other_bot", other_bot_flag(F.col("user_agent"), F.col("is_ai_bot"), tokens))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\/" else ch for ch in text)


# ---------------------------------------------------------------- drops

def probe_path(path: Column, rules: Sequence[R.RegexRule] = R.PROBE_PATH_RULES) -> Column:
    """True when the path matches a scanner-probe rule (NULL path: false).

    One combined Java regex; each rule keeps its own case flag.
    """
    combined = "|".join(java_regex(r.pattern, r.ignore_case) for r in rules)
    return F.coalesce(path.rlike(combined), F.lit(False))


def probe_query(query: Column, keys: Sequence[str] = R.PROBE_QUERY_KEYS) -> Column:
    """True when the query carries a whole debugging/command key (any case)."""
    regex = r"(?i)(?:^|[?&])(?:" + "|".join(keys) + r")(?:=|&|\z)"
    return F.coalesce(query.rlike(regex), F.lit(False))


def unlogged_route(path: Column, prefixes: Sequence[str] = R.UNLOGGED_PREFIXES) -> Column:
    """True for the admin area and static assets (case-sensitive prefixes)."""
    return F.coalesce(balanced_or([path.startswith(p) for p in prefixes]), F.lit(False))


def drop_probe_paths(df: DataFrame, rules: Sequence[R.RegexRule] = R.PROBE_PATH_RULES) -> DataFrame:
    return df.filter(~probe_path(F.col("path"), rules))


def drop_probe_queries(df: DataFrame, keys: Sequence[str] = R.PROBE_QUERY_KEYS) -> DataFrame:
    return df.filter(~probe_query(F.col("query"), keys))


def drop_unlogged_routes(df: DataFrame, prefixes: Sequence[str] = R.UNLOGGED_PREFIXES) -> DataFrame:
    return df.filter(~unlogged_route(F.col("path"), prefixes))


# ---------------------------------------------------------------- fields

def ip_hash(ip: Column) -> Column:
    """First 16 hex digits of the unsalted SHA-256 of the address text; '' without one.

    A pseudonym, not anonymisation: IPv4 hashes can be reversed by enumeration.
    """
    return F.when(ip.isNull() | (ip == ""), F.lit("")).otherwise(F.substring(F.sha2(ip, 256), 1, 16))


def hash_ips(df: DataFrame) -> DataFrame:
    return df.withColumn("ip_hash", ip_hash(F.col("ip")))


def normalize_requests(df: DataFrame, max_len: int = 500) -> DataFrame:
    """Logged text fields: `url_path` = path + query; agent and referer cut to
    `max_len` code points ('' for a missing agent, NULL for an empty referer).

    Classification must run before this, on the full agent.
    """
    return (
        df.withColumn("url_path", F.concat(F.col("path"), F.coalesce(F.col("query"), F.lit(""))))
        .withColumn("user_agent", F.coalesce(F.substring("user_agent", 1, max_len), F.lit("")))
        .withColumn(
            "referer",
            F.when(F.col("referer").isNull() | (F.col("referer") == ""), F.lit(None).cast("string"))
            .otherwise(F.substring("referer", 1, max_len)),
        )
    )


def redirect_target(path: Column, mapping: Sequence[tuple[str, str]] = R.REDIRECTS) -> Column:
    """Exact, case-sensitive lookup of a retired path (NULL when not listed)."""
    expr = None
    for old, new in mapping:
        expr = F.when(path == old, F.lit(new)) if expr is None else expr.when(path == old, F.lit(new))
    return expr if expr is not None else F.lit(None).cast("string")


def resolve_redirects(df: DataFrame, mapping: Sequence[tuple[str, str]] = R.REDIRECTS) -> DataFrame:
    """Add `redirect_to`: the new location followed by the original query; one hop."""
    target = redirect_target(F.col("path"), mapping)
    return df.withColumn("redirect_to", F.concat(target, F.coalesce(F.col("query"), F.lit(""))))


def has_view_key(query: Column) -> Column:
    """The query has a key named exactly `view` (?view, ?view=1, ?a=1&view)."""
    return F.coalesce(query.rlike(r"(?:^\??|&)view(?:=|&|\z)"), F.lit(False))


def classify_routes(df: DataFrame, mapping: Sequence[tuple[str, str]] = R.REDIRECTS) -> DataFrame:
    """Add `route` and the logged `status_code`.

    First match: redirect (301), security.txt (200), home (200 when the index
    fetch succeeded, else 404), a successful `.md` with a `view` key (200),
    else raw (the upstream status). A status already decided upstream (render
    failures) replaces the derived one.
    """
    path = F.col("path")
    up = F.col("upstream_status")
    ok = up.between(200, 299)
    route = (
        F.when(redirect_target(path, mapping).isNotNull(), "redirect")
        .when(path == R.SECURITY_TXT_PATH, "security_txt")
        .when(path.isin("/", ""), "home")
        .when(path.endswith(".md") & has_view_key(F.col("query")) & F.coalesce(ok, F.lit(False)), "view")
        .otherwise("raw")
    )
    derived = (
        F.when(route == "redirect", 301)
        .when(route == "security_txt", 200)
        .when(route == "home", F.when(F.coalesce(ok, F.lit(False)), 200).otherwise(404))
        .when(route == "view", 200)
        .otherwise(up)
    )
    logged = F.col("status_code") if "status_code" in df.columns else F.lit(None).cast("int")
    return df.withColumn("route", route).withColumn("status_code", F.coalesce(logged, derived).cast("int"))


# ---------------------------------------------------------------- pipeline

def malformed(df: DataFrame) -> Column:
    """A capture that cannot be logged: a required field is missing."""
    return balanced_or([F.col("id").isNull()] + [F.col(c).isNull() for c in REQUIRED_FIELDS])


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Captures missing a required field, one row per id, with the first missing field."""
    reason = (
        F.when(F.col("timestamp").isNull(), "missing_timestamp")
        .when(F.col("path").isNull(), "missing_path")
        .when(F.col("method").isNull(), "missing_method")
    )
    return (
        df.filter(F.col("id").isNotNull())
        .select("id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["id"])
    )


def quarantined(df: DataFrame) -> DataFrame:
    """Malformed captures as they came, each with the first required field it misses as `reason`."""
    reason = F.coalesce(*[F.when(F.col(c).isNull(), f"missing_{c}") for c in ("id", *REQUIRED_FIELDS)])
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def enrich_requests(df: DataFrame) -> DataFrame:
    """Labels, route status, hash and logged fields for already-admitted requests."""
    if "status_code" not in df.columns:
        df = df.withColumn("status_code", F.lit(None).cast("int"))
    out = classify_other_bots(classify_ai_bots(df))
    out = classify_routes(out)
    out = hash_ips(out)
    out = normalize_requests(out)
    return out.withColumn("day", F.to_date("timestamp")).select(*STORED_COLUMNS)


def admitted(df: DataFrame) -> DataFrame:
    """Requests that are well-formed and neither unlogged routes nor probes."""
    keep = ~malformed(df) & ~unlogged_route(F.col("path")) & ~probe_path(F.col("path")) & ~probe_query(F.col("query"))
    return df.filter(keep)


def ingest_requests(raw: DataFrame) -> DataFrame:
    """Captured requests to access-log rows (with `day`), each request id once.

    Order: quarantine malformed rows, refuse unlogged routes and probes, label
    on the full agent, decide the status, hash the address and cut the text
    fields -- all narrow, on the map side -- then drop replayed copies in the
    one shuffle (hash on id).
    """
    return enrich_requests(admitted(raw)).dropDuplicates(["id"])
