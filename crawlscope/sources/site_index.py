"""The files that tell crawlers what the site holds: sitemaps and an overview for language models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.columns import html_escape
from crawlscope.functions.sequence import number_within_groups
from crawlscope.operators.content import description, last_changed

HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'


def site_index(docs: DataFrame, origin: str) -> DataFrame:
    """Per document its address, the stated date of its last change (NULL without one) and its overview entry."""
    path = F.col("path")
    entry = F.concat(F.lit("- ["), path, F.lit("]("), path, F.lit("): "), description(F.col("markdown")))
    return docs.select("path", F.concat(F.lit(origin), path).alias("loc"), last_changed(F.col("markdown")).alias("lastmod"), entry.alias("entry"))


def write_sitemaps(addresses: DataFrame, folder: str, per_file: int = 50_000) -> None:
    """Write `loc` and `lastmod` as sitemaps, by address, one XML file in each folder `<folder>/sitemap=<n>`.

    Search engines accept 50,000 addresses in a file at most.
    """
    numbered = number_within_groups(addresses.select("loc", "lastmod"), [], [F.col("loc")], "nth")
    changed = F.coalesce(F.concat(F.lit("<lastmod>"), F.col("lastmod").cast("string"), F.lit("</lastmod>")), F.lit(""))
    url = F.concat(F.lit("<url><loc>"), html_escape(F.col("loc")), F.lit("</loc>"), changed, F.lit("</url>"))
    lines = numbered.select(F.ceil(F.col("nth") / per_file).alias("sitemap"), "nth", url.alias("value"))
    files = lines.groupBy("sitemap").agg(F.min("nth").alias("first"), F.max("nth").alias("last"))
    head = files.select("sitemap", (F.col("first") - 1).alias("nth"), F.lit(HEAD).alias("value"))
    foot = files.select("sitemap", (F.col("last") + 1).alias("nth"), F.lit("</urlset>").alias("value"))
    whole = lines.unionByName(head).unionByName(foot)
    parts = int(addresses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole.repartition(parts, "sitemap").sortWithinPartitions("sitemap", "nth").select("sitemap", "value").write.partitionBy("sitemap").text(folder)


def write_overview(index: DataFrame, folder: str, title: str) -> None:
    """Write the entries of all documents, by path, as one Markdown text."""
    lines = index.select(F.lit(1).alias("part"), "path", F.col("entry").alias("value"))
    head = index.sparkSession.createDataFrame([(0, "", f"# {title}\n")], "part int, path string, value string")
    # One file is what crawlers ask for; it holds a line for each document.
    head.unionByName(lines).repartition(1).sortWithinPartitions("part", "path").select("value").write.text(folder)


def publish_site_index(docs: DataFrame, folder: str, origin: str, title: str = "Documents", per_file: int = 50_000) -> DataFrame:
    """Write `<folder>/sitemaps` and `<folder>/llms.txt`, and return what they are made of.

    The sitemaps also list the home page, with the date of `/index.md`, and the overview.
    """
    index = site_index(docs, origin)
    home = index.sparkSession.range(1).select(F.lit("/index.md").alias("path")).join(index.select("path", "lastmod"), "path", "left")
    others = home.select(F.lit(f"{origin}/").alias("loc"), "lastmod").union(home.select(F.lit(f"{origin}/llms.txt"), F.lit(None).cast("date")))
    write_sitemaps(index.select("loc", "lastmod").union(others), f"{folder}/sitemaps", per_file)
    write_overview(index, f"{folder}/llms.txt", title)
    return index
