"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of a bounded sample of labelled texts on the executors;
only the summed counts reach the driver. The log-probability matrix, one row
per hash bucket and one column per language, is broadcast, and whole batches
of texts are scored by sparse look-ups in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
UNDETERMINED = "und"
CHUNK = 1_000_000  # characters of the largest piece of a text
LOT = 100_000  # characters of shorter texts taken together


def letter_table() -> np.ndarray:
    """Code point -> its lower-case letter; space for all that is no letter; 0 stays 0."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if (letter := chr(c)).isalpha():
            low = letter.lower()
            table[c] = ord(low) if len(low) == 1 else c
    table[0] = 0
    return table


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and texts in lots of at most LOT characters, or of one text; one above CHUNK comes in several pieces."""
    rows, lot, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), CHUNK):
            piece = text[at : at + CHUNK]
            if size + len(piece) > LOT and lot:
                yield rows, lot
                rows, lot, size = [], [], 0
            rows.append(row)
            lot.append(piece)
            size += len(piece)
    if lot:
        yield rows, lot


def hashed_ngrams(lot: list[str], letters: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per n-gram size: bucket of each n-gram, whether it counts, and where each text begins."""
    joined = "".join(f"\0 {t.replace(chr(0), ' ')} " for t in lot) + "\0" * max(SIZES)
    codes = letters[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    gap = codes == 32
    codes = codes[~(gap & np.roll(gap, 1))]  # runs of other characters count as one space
    n = len(codes) - max(SIZES)
    starts = np.flatnonzero(codes[:n] == 0)
    seen = (codes[:n] != 0) & (codes[:n] != 32)
    value = np.zeros(n, np.uint32)
    for size in range(1, max(SIZES) + 1):
        value = value * np.uint32(0x01000193) + codes[size - 1 : size - 1 + n] + np.uint32(1)
        if size in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield ((mixed ^ (mixed >> np.uint32(13))) % np.uint32(buckets)).astype(np.int64), seen, starts


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # (buckets + 1, languages); the last row is 0, for what does not count
    log_prior: np.ndarray

    def score(self, texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood per text and language, and the number of n-grams it rests on."""
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        buckets = len(self.log_probability) - 1
        for rows, lot in _pieces(texts):
            for bucket, seen, starts in hashed_ngrams(lot, letters, buckets):
                bucket = np.where(seen, bucket, buckets)
                np.add.at(total, rows, np.add.reduceat(self.log_probability[bucket], starts, axis=0, dtype=np.float64))
                np.add.at(count, rows, np.add.reduceat(seen, starts, dtype=np.int64))
        return total, count


def train(
    labelled: DataFrame, text: str = "text", label: str = "lang", max_rows: int = 20_000, buckets: int = 1 << 15
) -> LanguageModel:
    """Fit the model on at most about `max_rows` labelled rows, chosen by a hash of the text.

    Rows without a label or text teach nothing. No labelled row at all gives a
    model without languages, which finds every text undetermined.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    rows = labelled.select("label").count()
    if rows > max_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / rows))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, counts, texts = letter_table(), {}, {}
        for batch in batches:
            for lang, group in batch.groupby("label"):
                total = counts.setdefault(lang, np.zeros(buckets, np.int64))
                texts[lang] = texts.get(lang, 0) + len(group)
                for _, lot in _pieces(list(group["text"])):
                    for bucket, seen, _ in hashed_ngrams(lot, letters, buckets):
                        total += np.bincount(bucket[seen], minlength=buckets)
        for lang, total in counts.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"label": lang, "bucket": np.append(found, -1), "n": np.append(total[found], texts[lang])})

    sums = labelled.mapInPandas(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    found = sums.toPandas()  # at most languages x buckets rows, whatever the input
    languages = sorted(found["label"].unique())
    counts = np.zeros((buckets + 1, len(languages)))
    counts[found["bucket"].to_numpy(np.int64), [languages.index(x) for x in found["label"]]] = found["n"].to_numpy(float)
    texts = counts[-1].copy()
    smoothed = counts[:-1] + 0.5
    log_probability = np.vstack([np.log(smoothed / smoothed.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(list(map(str, languages)), log_probability.astype(np.float32), np.log(texts / max(texts.sum(), 1)))


def predict(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct of `lang_pred` and `score` (0 to 1) for a text column of `docs`.

    The score is the winner's share of the per-n-gram posterior, tempered so
    that long texts do not all end at exactly 1. Texts that are NULL, empty or
    without letters are `und` with score 0. Ties go to the first language name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, model = letter_table(), shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            total, count = model.score([t if isinstance(t, str) else None for t in texts], letters)
            if not model.languages:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            tempered = (total + model.log_prior) / np.maximum(1.0, np.sqrt(count))[:, None]
            odds = np.exp(tempered - tempered.max(axis=1, keepdims=True))
            best = np.where(count > 0, odds.argmax(axis=1), len(model.languages))
            yield pd.DataFrame({"lang_pred": names[best], "score": np.where(count > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0)})

    # Otherwise a filter on the result has Spark judge each text a second time, in Python workers of its own.
    return judge.asNondeterministic()(text)
