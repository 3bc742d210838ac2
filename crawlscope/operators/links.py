"""Internal link graph of the documents and crawler coverage of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions import rules as R
from crawlscope.functions.columns import ntz, window_cutoff
from crawlscope.operators.content import labelled_date, published
from crawlscope.operators.ingest import redirect_target
from crawlscope.session import ensure_checkpoint_dir

# A Markdown link to a site path: '](P)', '](P#...)' or '](P?...)'.
LINK_REGEX = r"\]\((/[^)#?]*)(?:[#?][^)]*)?\)"


def link_edges(docs: DataFrame) -> DataFrame:
    """Distinct (src, dst) links whose target is an existing document."""
    raw = docs.select(
        F.col("path").alias("src"),
        F.explode(F.regexp_extract_all(F.col("markdown"), F.lit(LINK_REGEX), 1)).alias("dst"),
    ).distinct()
    return raw.join(docs.select(F.col("path").alias("dst")), "dst", "left_semi")


def reachable_pages(docs: DataFrame, start: str = "/index.md", max_hops: int | None = None) -> DataFrame:
    """Documents reachable from `start` by internal links, with the least hop count.

    Breadth-first search as repeated joins: each round joins the frontier to
    the edges and removes what was already reached. Every round is
    checkpointed, so lineage stays one round deep. The number of rounds is the
    depth of the graph, not its size; the rows stay on the executors.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    edges = link_edges(docs).checkpoint(eager=True)
    reached = docs.filter(F.col("path") == start).select("path", F.lit(0).alias("hops")).distinct()
    reached = reached.checkpoint(eager=True)
    frontier = reached
    hop = 0
    while frontier.take(1) and (max_hops is None or hop < max_hops):
        hop += 1
        nxt = (
            frontier.select(F.col("path").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("path"))
            .distinct()
            .join(reached.select("path"), "path", "left_anti")
            .select("path", F.lit(hop).alias("hops"))
            .checkpoint(eager=True)
        )
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return reached


def crawler_coverage_gaps(docs: DataFrame, logs: DataFrame, as_of=None, bot: str = "GPTBot", days: int = 14) -> DataFrame:
    """Per document: the crawler's last fetch ever, and its fetches in the window.

    A fetch is a row of the crawler whose `url_path` is the document path,
    optionally followed by a query or fragment (site paths contain neither).
    The crawler's rows are aggregated per page before the join, so a page it
    hammers costs one row, not a hot join key.
    """
    cutoff = window_cutoff(as_of, days)
    fetches = (
        logs.filter(F.col("bot_name") == bot)
        .select(F.regexp_extract("url_path", r"^[^?#]*", 0).alias("path"), "timestamp")
        .groupBy("path")
        .agg(
            F.max("timestamp").alias("last_fetch"),
            F.count_if(F.col("timestamp") >= ntz(cutoff)).alias("fetches_14d"),
        )
    )
    return (
        docs.select("path")
        .join(fetches, "path", "left")
        .select(
            "path",
            "last_fetch",
            F.coalesce(F.col("fetches_14d") > 0, F.lit(False)).alias("fetched_recently"),
            F.coalesce(F.col("fetches_14d"), F.lit(0)).cast("long").alias("fetches_14d"),
        )
    )


def publication_to_first_crawl(docs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per document and AI crawler: the publication date, the crawler's first
    fetch, and the whole days between them (negative when the page was
    fetched before its stated date). A document without a publication line has
    neither a date nor a delay. Requests answered 404 are no fetches.

    Fetches are reduced to one row per (crawler, page) before the join.
    """
    first = (
        logs.filter((F.col("is_ai_bot") == 1) & ~F.col("status_code").eqNullSafe(404))
        .select("bot_name", F.regexp_extract("url_path", r"^[^?#]*", 0).alias("path"), "timestamp")
        .groupBy("bot_name", "path")
        .agg(F.min("timestamp").alias("first_fetch"))
    )
    pages = docs.select("path", published(F.col("markdown"), None).alias("published"))
    return pages.join(first, "path").select(
        "path",
        "bot_name",
        "published",
        "first_fetch",
        F.datediff(F.to_date("first_fetch"), F.try_to_date(F.col("published"), "yyyy-MM-dd")).alias("days_to_first_fetch"),
    )


def crawl_latency_by_depth(docs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per AI crawler and link depth from the home page: reachable documents
    it has fetched, and the mean and longest days from publication to its
    first fetch, over those with a publication date -- do crawlers find deep pages later?"""
    depth = reachable_pages(docs)
    first = publication_to_first_crawl(docs, logs)
    return (
        first.join(depth, "path")
        .groupBy("bot_name", "hops")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.avg("days_to_first_fetch").alias("mean_days_to_first_fetch"),
            F.max("days_to_first_fetch").alias("max_days_to_first_fetch"),
        )
    )


def stale_crawler_copies(docs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per updated document and AI crawler that has fetched it: did it come back after the update, and when?

    `refetched` is the first fetch on or after the stated day of the update,
    `days` the days until then; without one the crawler's copy `is_stale`.
    Documents without an update line, and crawlers that never fetched one, are
    absent. Requests that got neither 200 nor 304 are no fetches; a missing
    status counts as one.

    Fetches are reduced to one row per page, crawler and day before the join,
    so it needs no search by time, and no page is a hot key.
    """
    served = F.col("status_code").isNull() | F.col("status_code").isin(200, 304)
    fetches = (
        logs.filter((F.col("is_ai_bot") == 1) & F.col("bot_name").isNotNull() & served)
        .groupBy(F.substring_index("url_path", "?", 1).alias("path"), "bot_name", F.to_date("timestamp").alias("day"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    updated = docs.select("path", labelled_date(F.col("markdown"), "最終更新").alias("updated")).filter(F.col("updated").isNotNull())
    copies = updated.join(fetches, "path").groupBy("path", "bot_name", "updated").agg(
        F.max("last").alias("last_fetch"), F.min(F.when(F.col("day") >= F.col("updated"), F.col("first"))).alias("refetched")
    )
    return copies.select(
        "*", F.datediff(F.to_date("refetched"), "updated").alias("days"), F.col("refetched").isNull().alias("is_stale")
    )


# An <a> tag up to its first href: other attributes, quoted or not, may stand before it.
OTHER_ATTRIBUTE = r"""(?!href[\s=])[^\s"'>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?"""
ANCHOR_HREF = rf"""(?i)<a(?:[\s/]+{OTHER_ATTRIBUTE})*+[\s/]+href\s*=\s*("[^"]*"|'[^']*')"""


def anchor_targets(html: Column) -> Column:
    """The quoted href values of all <a> tags, entities as written."""
    return F.transform(F.regexp_extract_all(html, F.lit(ANCHOR_HREF), 1), lambda v: F.substring(v, F.lit(2), F.length(v) - 2))


def broken_links(pages: DataFrame, docs: DataFrame, redirects=R.REDIRECTS) -> DataFrame:
    """Per page, links to Markdown documents of the site that are retired or missing, and how many.

    Only targets that start with one '/' and end in '.md' are checked, without
    query and fragment. A retired document is named with its new location, even
    if there is a document in its place; any other is missing if no document
    has exactly this path.
    """
    target = F.regexp_extract("href", r"^[^?#]*", 0)
    links = (
        pages.select("page_id", F.explode(anchor_targets(F.col("html"))).alias("href"))
        .select("page_id", target.alias("target"))
        .filter(F.col("target").rlike(r"(?i)^/(?!/)(?s:.*)\.md\z"))
        .groupBy("page_id", "target")
        .agg(F.count(F.lit(1)).alias("links"))
        .withColumn("redirect_to", redirect_target(F.col("target"), redirects))
    )
    # Each target is looked up once, however many pages link to it.
    missing = links.filter("redirect_to is null").select("target").distinct().join(docs.select(F.col("path").alias("target")), "target", "left_anti")
    found = links.join(missing.withColumn("is_missing", F.lit(True)), "target", "left").filter("is_missing or redirect_to is not null")
    status = F.when(F.col("redirect_to").isNotNull(), "retired").otherwise("missing")
    return found.select("page_id", "target", status.alias("status"), "links", "redirect_to")
