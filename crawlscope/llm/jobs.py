"""Jobs over a folder of tables: each applies one operator to its whole table.

Jobs that need vocabulary files read them from `tokenizers`, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm import exact_dedup, language_id, language_model, packing, pii, sentencepiece_bpe, similarity_join, substring_dedup, toxicity, url_filters
from crawlscope.session import run_folder

#: Sites and sections that may be used or not: host, path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *columns)


def _vocabulary(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _held_out(doc_id: Column) -> Column:
    return _checksum(doc_id) % 5 == 0


def _checksum(doc_id: Column) -> Column:
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    docs = _documents(spark, folder, "lang").withColumn("held_out", _held_out(F.col("doc_id")))
    model = language_id.train(docs.where(~F.col("held_out")))
    judged = docs.select("doc_id", "held_out", language_id.predict(docs, model, F.col("text")).alias("_judged"))
    return judged.select("doc_id", "held_out", "_judged.lang_pred", "_judged.score")


def pack_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Texts as pieces of training sequences of up to 4096 tokens."""
    return packing.pack_documents(docs, _vocabulary(tokenizers, "word_bpe_49k.json").decode())


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack_texts(_documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str, max_rows: int = 20_000) -> DataFrame:
    """How likely every document is of low quality and toxic, learnt from the labelled ones.

    Low quality comes first in the chain, as it tells much about toxicity. Of
    the labelled documents about `max_rows` are learnt from.
    """
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    # So few labels can go to every task, and no text needs to be shuffled.
    chosen = toxicity.sample_rows(labels, F.xxhash64("doc_id"), max_rows).limit(2 * max_rows)
    chain = toxicity.train(docs.join(F.broadcast(chosen), "doc_id"), ["low_quality", "toxic"])
    return toxicity.predict(docs, chain).select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its site and section."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(pages, rules).drop("url")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or through others."""
    return similarity_join.link_similar(_documents(spark, folder), n=4, percent=85).select("doc_id", "n_shingles", "component_id")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, by kind and position."""
    found = pii.find_personal_data(_documents(spark, folder))
    core = [kind.name for kind in pii.KINDS if kind.core]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in core],
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*core))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    model = _vocabulary(tokenizers, "piece_bpe_32k.model")
    docs = _documents(spark, folder)
    return docs.select("doc_id", sentencepiece_bpe.round_trip_digests(docs, F.col("text"), model).alias("_digests")).select("doc_id", "_digests.*")


def find_copies(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Which of equal documents stays. `index` is the folder of the digest index to extend; by default a new one."""
    opened = exact_dedup.DigestIndex(spark, index or run_folder(spark, "digest-index"))
    marked = exact_dedup.mark_duplicates(_documents(spark, folder), opened)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 20 words or more that stand earlier, and a digest of the rest."""
    left = substring_dedup.remove_repeats(_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is by a model of words in context; a seventh of them is held out from training."""
    scored = language_model.score_texts(_documents(spark, folder), learn=_checksum(F.col("doc_id")) % 7 != 2)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
