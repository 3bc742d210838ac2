"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read
again, so a lost executor repeats one stage at most. All stages but the last
return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm import exact_dedup, jobs, language_id, pii, similarity_join
from crawlscope.llm.expressions import set_aside
from crawlscope.llm.row_numbers import leave_out, number_rows
from crawlscope.session import run_folder

LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language that can be told; fill in missing language labels.

    If no text is labelled, no language can be learnt, and all texts with a letter stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs, names = set_aside(docs, "_judged")
    judged = docs.withColumn("_judged", language_id.predict(docs, model, F.col("text")))
    told = judged.where((F.col("_judged.lang_pred") != language_id.UNDETERMINED) & (F.col("_judged.score") >= LEAST_SCORE))
    return told.withColumn("lang", F.coalesce("lang", "_judged.lang_pred")).drop("_judged").withColumnsRenamed(names)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex(spark, run_folder(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that share 80 % of their five-word shingles."""
    docs, names = set_aside(docs, "_row", "_id")
    numbered = number_rows(docs)
    linked = similarity_join.link_rows(numbered.withColumn("_id", F.col("_row")), n=5, percent=80, doc_id="_id", text="text")
    return leave_out(numbered, linked.where("component_id <> _row")).drop("_row").withColumnsRenamed(names)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return jobs.pack_texts(docs)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
