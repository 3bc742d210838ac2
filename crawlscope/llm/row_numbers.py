"""Numbers by which the rows of a table can be told apart in every scan of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.session import ensure_checkpoint_dir, run_folder

FILE_ROWS = 1 << 40  # more rows than a file can have
BROADCAST_CHARS = 8 << 20  # of file paths that may go to every task
BROADCAST_WORDS = 1 << 20  # each for up to 64 row numbers, that may go to every task
STEPS = ("Project", "Filter", "SubqueryAlias", "View")


def _is_parquet_scan(docs: DataFrame) -> bool:
    """Whether each row of `docs` is one row of a Parquet file, and the same one in every scan."""
    plan = docs._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in STEPS:
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation" and plan.relation().toString().lower() == "parquet"


def number_rows(docs: DataFrame, name: str = "_row") -> DataFrame:
    """`docs` with a column `name` that numbers its rows by file and place in the file.

    Numbers by partition would not do where a table is read more than once:
    Spark cuts files by the cores it has at that moment, so they change when an
    executor comes or goes. What isn't a plain scan of Parquet files is written
    to such files first.
    """
    spark = docs.sparkSession
    if not _is_parquet_scan(docs):
        folder = run_folder(spark, "numbered-rows")
        docs.write.parquet(folder)
        docs = spark.read.schema(docs.schema).parquet(folder)
    # As the rows spell them: inputFiles() writes some paths differently.
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "_file_number long, _file string")
    if sum(map(len, paths)) <= BROADCAST_CHARS:
        files = F.broadcast(files)
    others = [F.col(f"`{c}`") for c in docs.columns if c != name]
    placed = docs.select(*others, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    number = (F.col("_file_number") * FILE_ROWS + F.col("_place")).alias(name)
    return placed.join(files, "_file").select(*others, number)


def leave_out(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `numbered` whose `_row` isn't in `dropped`.

    The numbers to drop are packed as bits, 64 neighbours in a word. So they can
    go to every task for tens of millions of rows, and no text is shuffled.
    """
    ensure_checkpoint_dir(numbered.sparkSession)

    def bit(row: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (row % 64).cast("int"))

    words = dropped.groupBy(F.shiftright("_row", 6).alias("word")).agg(F.bit_or(bit(F.col("_row"))).alias("bits")).checkpoint()
    if words.count() <= BROADCAST_WORDS:
        words = F.broadcast(words)
    row = numbered["_row"]
    return numbered.join(words, (F.shiftright(row, 6) == words["word"]) & (words["bits"].bitwiseAND(bit(row)) != 0), "left_anti")
