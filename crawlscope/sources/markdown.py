"""Markdown corpus source: a folder tree of `.md` files as (path, markdown)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.session import ensure_checkpoint_dir


def read_markdown(spark: SparkSession, root: str) -> DataFrame:
    """Every file under `root`, at any depth, whose name ends in `.md`.

    One row per file: `path` = '/' + the path relative to `root`, `markdown`
    = the whole text unchanged. Spark's own file readers skip empty files and
    names that start with `_` or `.`, so folders are listed here level by
    level, and files read, inside the tasks.
    """
    ensure_checkpoint_dir(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    base = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    # Qualified local paths have a single slash after the scheme.
    base = "file:///" + base[len("file:/") :].lstrip("/") if base.startswith("file:/") else base

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        source, top = fs.FileSystem.from_uri(base)
        for batch in batches:
            for folder in batch["path"]:
                found = source.get_file_info(fs.FileSelector(top + folder))
                yield pd.DataFrame(
                    {"path": [f"{folder}/{f.base_name}" for f in found], "folder": [f.type == fs.FileType.Directory for f in found]}
                )

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        source, top = fs.FileSystem.from_uri(base)
        for batch in batches:
            for file in batch["path"]:
                with source.open_input_stream(top + file) as stream:
                    yield pd.DataFrame({"path": [file], "markdown": [stream.read().decode("utf-8", "replace")]})

    parts = spark.sparkContext.defaultParallelism
    folders, files = spark.createDataFrame([("",)], "path string"), []
    while folders.take(1):  # once per level of the tree
        listed = folders.mapInPandas(entries, "path string, folder boolean").checkpoint()
        files.append(listed.filter(~F.col("folder") & F.col("path").endswith(".md")).select("path"))
        folders = listed.filter("folder").select("path").repartition(parts)
    found = files[0]
    for level in files[1:]:
        found = found.unionByName(level)
    return found.repartition(parts).mapInPandas(texts, "path string, markdown string")
