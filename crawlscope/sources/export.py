"""Report sinks: a JSON envelope and a plain tab-separated text file.

Both produce one document, so they are meant for report-sized results (the
admin views are capped at 1000 rows; the crawler summary has one row per
crawler label). Each row is rendered to text in parallel; only the finished
lines are ordered and joined into the single file.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "dateFormat": "yyyy-MM-dd",
}


def _json_value(col: str) -> Column:
    """A column's value as JSON text (null kept), cut out of a one-field object."""
    wrapped = F.to_json(F.struct(F.col(col).alias("v")), JSON_OPTIONS)
    return F.regexp_extract(wrapped, r'(?s)^\{"v":(.*)\}\z', 1)


def _json_string(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


def _numbered(report: DataFrame, order: Sequence[Column] | None) -> DataFrame:
    # A report-sized result: one ordered window is cheap and keeps the order.
    if order is None:  # the order the report comes in
        placed = report.withColumn("_place", F.monotonically_increasing_id())
        return placed.withColumn("_pos", F.row_number().over(Window.orderBy("_place"))).drop("_place")
    return report.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))


def json_envelope(report: DataFrame, label: str, view: str, order: Sequence[Column] | None, indent: int = 2) -> DataFrame:
    """One row, one column `json`: {label, view, count, rows} pretty-printed
    with `indent` spaces per level; null fields kept; rows in report order."""
    pad = " " * indent
    fields = [
        F.concat(F.lit(pad * 3 + _json_string(c) + ": "), _json_value(c)) for c in report.columns
    ]
    row_text = F.concat(F.lit(pad * 2 + "{\n"), F.concat_ws(",\n", *fields), F.lit("\n" + pad * 2 + "}"))
    rows = _numbered(report, order).select("_pos", row_text.alias("_text"))
    gathered = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_text"))), lambda x: x["_text"]), ",\n").alias("_body"),
    )
    head = "{\n" + pad + '"label": ' + _json_string(label) + ",\n" + pad + '"view": ' + _json_string(view) + ",\n" + pad + '"count": '
    body = F.when(
        F.col("_n") > 0,
        F.concat(F.lit('"rows": [\n'), F.col("_body"), F.lit("\n" + pad + "]")),
    ).otherwise(F.lit('"rows": []'))
    return gathered.select(
        F.concat(F.lit(head), F.col("_n").cast("string"), F.lit(",\n" + pad), body, F.lit("\n}")).alias("json")
    )


def export_json(report: DataFrame, label: str, view: str, order: Sequence[Column] | None, target: str) -> str:
    """Write the envelope as one JSON text file under `target` (a new folder)."""
    json_envelope(report, label, view, order).coalesce(1).write.mode("errorifexists").text(target)
    return target


def read_json_export(spark: SparkSession, target: str) -> DataFrame:
    text = spark.read.text(target, wholetext=True)
    return text.select(F.regexp_replace("value", r"\n\z", "").alias("json"))


def tsv_lines(report: DataFrame, label: str, params: str, order: Sequence[Column] | None) -> DataFrame:
    """Lines of the text report: title, parameter line, header and rows.

    `params` is the parameter line with `{count}` standing for the row count.
    NULL prints as empty so columns never shift; an empty report is the title
    and '(no rows)'. Returns (line_no, line) with line numbers from 1.
    """
    spark = report.sparkSession
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in report.columns]
    rows = _numbered(report, order).select("_pos", F.concat_ws("\t", *cells).alias("line"))
    n = rows.count()
    schema = T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])
    if n == 0:
        return spark.createDataFrame([(1, f"# {label}"), (2, ""), (3, "(no rows)")], schema)
    head = [f"# {label}", "", params.format(count=n), "", "\t".join(report.columns)]
    header = spark.createDataFrame([(i + 1, line) for i, line in enumerate(head)], schema)
    body = rows.select((F.col("_pos") + len(head)).cast("int").alias("line_no"), "line")
    return header.unionByName(body)


def export_tsv(report: DataFrame, label: str, params: str, order: Sequence[Column] | None, target: str) -> str:
    """Write the text report as one file ending in a newline under `target`."""
    lines = tsv_lines(report, label, params, order)
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(target)
    return target


def read_tsv_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the text report back as (line_no, line) in file order."""
    text = spark.read.text(target, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return text.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
