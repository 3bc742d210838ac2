"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees the words of
a text and the probabilities of the categories before it. In training these
probabilities come from models that have not seen the row (out-of-fold), so a
later model learns to trust them as far as they deserve.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.session import ensure_checkpoint_dir

STEMS = (4, 5)
FOLDS = 3


def features(text: Column) -> Column:
    """Distinct lower-case words of a text, and the first letters of longer ones, marked by `*`."""
    found = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))

    def stems(letters: int) -> Column:
        longer = F.filter(found, lambda w: F.length(w) >= letters)
        return F.transform(longer, lambda w: F.concat(F.left(w, F.lit(letters)), F.lit("*")))

    return F.array_distinct(F.concat(F.filter(found, lambda w: w != ""), *[stems(n) for n in STEMS]))


@dataclass
class Chain:
    categories: list[str]
    vocabulary: CountVectorizerModel | None
    models: list[LogisticRegressionModel]


def _vectors(rows: DataFrame, vocabulary: CountVectorizerModel, text: str) -> DataFrame:
    return vocabulary.transform(rows.withColumn("_features", features(F.col(f"`{text}`")))).drop("_features")


def _probability(rows: DataFrame, model: LogisticRegressionModel, earlier: Sequence[str], name: str) -> DataFrame:
    scored = model.transform(VectorAssembler(inputCols=["_words", *earlier], outputCol="_input").transform(rows))
    return scored.withColumn(name, vector_to_array("probability")[1]).drop("_input", "rawPrediction", "probability", "prediction")


def _fit(rows: DataFrame, category: str, earlier: Sequence[str]) -> LogisticRegressionModel:
    assembled = VectorAssembler(inputCols=["_words", *earlier], outputCol="_input").transform(rows)
    learner = LogisticRegression(featuresCol="_input", labelCol=category, family="binomial", regParam=1e-3, maxIter=40, standardization=False)
    return learner.fit(assembled)


def sample_rows(rows: DataFrame, number: Column, size: int) -> DataFrame:
    """About `size` rows, chosen by the remainders of `number`, a hash; all if there are no more."""
    count = rows.count()
    return rows.where(F.pmod(number, F.lit(1_000_000)) < int(1_000_000 * size / count)) if count > size else rows


def train(
    labelled: DataFrame, categories: Sequence[str], text: str = "text", max_rows: int = 20_000, max_features: int = 4_000, least_rows: int = 5
) -> Chain:
    """Fit one model per category (columns of 0 and 1), in the order given.

    At most about `max_rows` rows are used, chosen by a hash of the text. The
    vocabulary holds the `max_features` features of at least `least_rows` rows
    that tell some category apart best. Rows with a NULL text or category teach
    nothing; without any rows the chain gives every text probability 0.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(F.col(f"`{text}`").alias("_text"), *[F.col(f"`{c}`").cast("double").alias(c) for c in categories]).dropna()
    count = rows.select(categories[0]).count()
    if not count:
        return Chain(list(categories), None, [])
    if count > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("_text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / count))
    rows = rows.checkpoint()

    totals = rows.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = (
        rows.select(F.explode(features(F.col("_text"))).alias("feature"), *categories)
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories])
        .where(F.col("n") >= least_rows)
    )

    def deviation(category: str) -> Column:
        share = F.lit((totals[category] + 1) / (totals["n"] + 2))
        return F.abs(F.col(category) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))

    best = counts.orderBy(F.greatest(*[deviation(c) for c in categories], F.lit(0.0)).desc(), "feature").limit(max_features)
    terms = [r["feature"] for r in best.select("feature").collect()] or ["*"]
    vocabulary = CountVectorizerModel.from_vocabulary(terms, inputCol="_features", outputCol="_words")
    vocabulary.setBinary(True)

    rows = _vectors(rows, vocabulary, "_text").withColumn("_fold", F.pmod(F.xxhash64("_text"), F.lit(FOLDS))).drop("_text").checkpoint()
    models, earlier = [], []
    for category in categories:
        models.append(_fit(rows, category, earlier))
        if category != categories[-1]:
            folds = []
            for fold in range(FOLDS):
                rest, held = rows.where(F.col("_fold") != fold), rows.where(F.col("_fold") == fold)
                model = _fit(rest, category, earlier) if rest.take(1) else models[-1]
                folds.append(_probability(held, model, earlier, f"_p_{category}"))
            rows = folds[0]
            for part in folds[1:]:
                rows = rows.unionByName(part)
            rows = rows.checkpoint()
            earlier.append(f"_p_{category}")
    return Chain(list(categories), vocabulary, models)


def predict(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Add `p_<category>`, the probability of each category of the chain.

    NULL and empty texts are judged as texts without any known word. Columns
    of `docs` with these names are replaced; all others, and all rows, stay.
    """
    results = [f"p_{c}" for c in chain.categories]
    others = [c for c in docs.columns if c not in results]
    if not chain.vocabulary:
        return docs.select(*[F.col(f"`{c}`") for c in others], *[F.lit(0.0).alias(c) for c in results])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_doc"), F.col(f"`{text}`").alias("_text"))
    rows, earlier = _vectors(rows, chain.vocabulary, "_text").drop("_text"), []
    for category, model in zip(chain.categories, chain.models):
        rows = _probability(rows, model, earlier, f"_p_{category}")
        earlier.append(f"_p_{category}")
    return rows.select("_doc.*", *[F.col(p).alias(r) for p, r in zip(earlier, results)])
