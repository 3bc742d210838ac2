"""Judge URLs by allow and block rules on hosts and path prefixes.

Every URL is expanded into the host suffixes and path prefixes a rule could
name, these are equi-joined with the rules on the first four bytes of their
SHA-256 digest, and the full digest confirms a hit. Of several fitting rules
the longest wins.

Pages are reduced to their distinct scopes first (the last labels of the host
and the first parts of the path, as deep as the deepest rule looks), so a site
that holds a third of all pages is expanded and matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.expressions import set_aside

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _parts(name: str, mark: str, count: Column) -> Column:
    return F.call_function("substring_index", F.col(name), F.lit(mark), count)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages`.

    `rules` has `host`, `path` and `verdict`. A rule fits its host and all
    subdomains. A rule path ending in `/` fits every path that starts with it,
    an empty one fits all paths, any other only that exact path. The longest
    rule wins, then the longer host, then `block`. URLs without a fitting rule
    get a NULL rule and the `default` verdict; so do NULL URLs and texts
    without `://`, whose host and path are empty. Rules with a NULL host, path
    or verdict never fit; repeated rules count once. Columns of `pages` named
    like the four results are replaced.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    depth = rules.agg(
        F.coalesce(F.max(_labels(F.col("host"))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(_slashes(F.col("path"))), F.lit(0)).alias("slashes"),
    ).first()
    labels, slashes = depth["labels"], depth["slashes"]

    pages, names = set_aside(pages.drop("host", "path", "rule", "verdict"), "_scope_host", "_scope_path")
    others = [F.col(f"`{c}`") for c in pages.columns]
    split = pages.select(*others, url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    shallow = _slashes(F.col("path")) <= slashes
    scoped = split.select(
        "*",
        F.substring_index("host", ".", -labels).alias("_scope_host"),
        F.when(shallow, F.col("path"))
        .otherwise(F.concat(F.substring_index("path", "/", slashes), F.lit("/") if slashes else F.lit("")))
        .alias("_scope_path"),
    )
    scopes = scoped.select("_scope_host", "_scope_path").distinct()

    host_parts, path_parts = F.split("_scope_host", r"\."), F.split("_scope_path", "/")
    expressions = (
        scopes.withColumn(
            "_h", F.explode(F.transform(F.sequence(F.lit(1), F.size(host_parts)), lambda n: _parts("_scope_host", ".", -n)))
        )
        .withColumn(
            "_p",
            F.explode(
                F.array_distinct(
                    F.concat(
                        F.array(F.lit(""), F.col("_scope_path")),
                        F.transform(
                            F.slice(F.sequence(F.lit(0), F.size(path_parts) - 1), 2, F.size(path_parts)),
                            lambda n: F.concat(_parts("_scope_path", "/", n), F.lit("/")),
                        ),
                    )
                )
            ),
        )
        .withColumn("_digest", F.sha2(F.concat("_h", "_p"), 256))
        .withColumn("_short", F.substring("_digest", 1, 8))
    )
    listed = rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.length("host").alias("_host_length"),
        F.sha2(F.concat("host", "path"), 256).alias("_rule_digest"),
    ).withColumn("_short", F.substring("_rule_digest", 1, 8))
    best = (
        expressions.join(listed, "_short")
        .where(F.col("_digest") == F.col("_rule_digest"))
        .where(F.length("_h") == F.col("_host_length"))
        .groupBy("_scope_host", "_scope_path")
        .agg(F.max(F.struct(F.length("rule"), "_host_length", F.col("verdict") == "block", "rule", "verdict")).alias("_best"))
        .select("_scope_host", "_scope_path", "_best.rule", "_best.verdict")
    )
    return scoped.join(best, ["_scope_host", "_scope_path"], "left").select(
        *others, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    ).withColumnsRenamed(names)
