"""Log-probabilities of texts by an n-gram model of the corpus.

The model is a weighted backoff automaton. States are the n-grams that words
have followed. A state has an arc for each word seen after it, with the word's
smoothed log-probability, and a failure arc to the state without its first
word, with the weight that smoothing leaves to unseen words. A text's
log-probability is the sum of the weights on its way through the automaton.

The automaton grows with the corpus and would fit no single machine. Texts are
therefore read in lots. A lot asks for the counts of just those n-grams that
its texts hold and builds the part of the automaton that they can reach. The
n-grams are counted by ranges of their hashes, each lot sending every n-gram
once, so a very frequent one makes no task larger than the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from crawlscope.llm.packed_arrays import from_steps, planes, steps, values_of
from crawlscope.llm.word_hashes import hash_words, run_hashes
from crawlscope.session import run_folder

LOT_BYTES = 4 << 20  # of text read at a time
GROUP_NGRAMS = 2 << 20  # counted at a time, repeats within a lot included
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASH_BITS = 56  # enough for trillions of n-grams, and shorter to send than 64
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, like a last word


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (id, learn, text) in lots of about LOT_BYTES of text, at least one row each."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            held.append(row)
            size += len(row[2])
            if size >= LOT_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _ngrams(words: np.ndarray, sizes: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For n = 1 to `order`, the hashes of all distinct n-grams in rising order, a place where each ends,
    and for each word the number of the n-gram that ends there (-1 where the text is too short)."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = []
    for n in range(1, order + 1):
        ends = np.flatnonzero(place >= n - 1)
        hashes, first, number = np.unique(run_hashes(words, ends - n + 1, ends + 1) >> np.uint64(64 - HASH_BITS), return_index=True, return_inverse=True)
        numbers = np.full(len(words), -1)
        numbers[ends] = number
        out.append((hashes, ends[first], numbers))
    return out


def _cuts(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Where each of `groups` equal ranges begins in sorted hashes, and the end."""
    borders = np.array([(g << HASH_BITS) // groups for g in range(groups)], np.uint64)
    return np.append(np.searchsorted(hashes, borders), len(hashes))


class Automaton:
    """What each word of one lot adds to the log-probability of its text.

    The state in which a word is read depends on the few words before it alone.
    So each distinct n-gram takes its last step once, all of them at a time: by
    its arc, or by a failure arc and the step of the shorter n-gram. `base` has
    the weights of the distinct words without context, `weights` those of all
    words where they stand.
    """

    def __init__(self, ngrams: list, counts: list[np.ndarray], total: int, vocabulary: int, strengths: Sequence[float]):
        numbers = [x[2] for x in ngrams]
        chance = (counts[0] + 1) / (total + vocabulary + 1)
        self.base = step = np.log10(chance)
        self.weights = self.base[numbers[0]]
        for n, strength in enumerate(strengths, 1):
            at = ngrams[n][1]
            state, suffix = counts[n - 1][numbers[n - 1][at - 1]], numbers[n - 1][at]
            chance = (counts[n] + strength * chance[suffix]) / (state + strength)
            failure = np.log10(strength / (state + strength))
            step = np.where(counts[n] > 0, np.log10(chance), failure + step[suffix])
            ends = numbers[n] >= 0
            self.weights[ends] = step[numbers[n][ends]]


def score_texts(
    docs: DataFrame, learn: Column, strengths: Sequence[float] = (1000.0,), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The log10 probability of every text, by a model learnt from the rows where `learn` is true.

    Words are what stands between blanks, A to Z lower-cased; the end of a text
    counts as one more. A word's chance after n words is mixed with its chance
    after n - 1: the latter weighs as much as `strengths[n - 1]` occurrences.
    There are as many words of context at most as there are strengths; each
    further one about doubles what is shuffled. Single words get
    (count + 1) / (all + distinct + 1).

    Returns a row for each row of `docs`: `doc_id`, `learnt`, `n_tokens`,
    `n_known` (words that the model has seen), `train_tokens`, `base_score`
    (by single words alone) and `score`. NULL texts count as empty ones. Repeated
    rows are learnt and scored each time. If no row is to be learnt from, every
    word has chance 1. Other columns of `docs` aren't read.
    """
    spark, order = docs.sparkSession, len(strengths) + 1
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    id_type = rows.schema["doc_id"].dataType
    id_kind = to_arrow_type(id_type)
    lot_type = StructType(
        [
            StructField("lot", LongType()),
            StructField("ids", ArrayType(id_type)),
            StructField("learn", ArrayType(BooleanType())),
            StructField("sizes", ArrayType(IntegerType())),
            StructField("words", BinaryType()),
            StructField("distinct", BinaryType()),
            StructField("tokens", LongType()),
            StructField("learnt", LongType()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, lot in enumerate(_lots(batches)):
            ids, learnt, texts = zip(*lot)
            words, begins = hash_words([t.translate(LOWER) for t in texts])
            words, sizes = np.insert(words, begins[1:], END), np.diff(begins) + 1
            distinct, numbers = np.unique(words, return_inverse=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "lot": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
                    "ids": pa.array([ids], pa.list_(id_kind)),
                    "learn": [learnt],
                    "sizes": pa.array([sizes.astype(np.int32)], pa.list_(pa.int32())),
                    "words": [planes(numbers.astype(np.uint32))],
                    "distinct": [steps(distinct)],
                    "tokens": pa.array([len(words)], pa.int64()),
                    "learnt": pa.array([int(sizes[np.array(learnt)].sum())], pa.int64()),
                }
            )

    # Lots are stored, as their n-grams are read twice and have to be the same ones.
    folder = run_folder(spark, "language-model")
    rows.mapInArrow(read, lot_type).write.parquet(f"{folder}/lots")
    lots = spark.read.schema(lot_type).parquet(f"{folder}/lots")
    size = lots.agg(F.sum("tokens"), F.sum("learnt")).first()
    total, groups = size[1] or 0, max(1, -(-order * (size[0] or 0) // GROUP_NGRAMS))

    def unpack(words: bytes, distinct: bytes) -> np.ndarray:
        return from_steps(distinct, np.uint64)[values_of(words, np.uint32)]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lot in (lot for batch in batches for lot in batch.itertuples()):
            words, sizes = unpack(lot.words, lot.distinct), np.array(lot.sizes)
            taught = np.repeat(np.array(lot.learn, bool), sizes)
            parts = []
            for hashes, _, numbers in _ngrams(words, sizes, order):
                counts = np.bincount(numbers[taught & (numbers >= 0)], minlength=len(hashes)).astype(np.uint32)
                parts.append((hashes, counts, _cuts(hashes, groups)))
            for group in range(groups):
                own = [(h[c[group] : c[group + 1]], n[c[group] : c[group + 1]]) for h, n, c in parts]
                hashes, counts = (np.concatenate(x) for x in zip(*own))
                if len(hashes):
                    yield pd.DataFrame({"group": group, "lot": lot.lot, "words": len(own[0][0]), "hashes": [steps(hashes)], "counts": [planes(counts)]})

    def count(parts: pd.DataFrame) -> pd.DataFrame:
        hashes = [from_steps(x, np.uint64) for x in parts["hashes"]]
        single = np.concatenate([np.arange(len(x)) < n for x, n in zip(hashes, parts["words"])])
        distinct, number = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(number, np.concatenate([values_of(x, np.uint32) for x in parts["counts"]]), len(distinct)).astype(np.uint64)
        known = np.zeros(len(distinct), bool)
        known[number[single]] = True
        ends = np.cumsum([len(x) for x in hashes])
        answers = [planes(totals[x]) for x in np.split(number, ends[:-1])]
        vocabulary = [int((known & (totals > 0)).sum())] + [0] * (len(parts) - 1)
        return pd.DataFrame({"lot": parts["lot"], "group": parts["group"], "totals": answers, "vocabulary": vocabulary})

    asked = lots.select("lot", "learn", "sizes", "words", "distinct").mapInPandas(ask, "group long, lot long, words long, hashes binary, counts binary")
    asked.groupBy("group").applyInPandas(count, "lot long, group long, totals binary, vocabulary long").write.parquet(f"{folder}/counts")
    counted = spark.read.schema("lot long, group long, totals binary, vocabulary long").parquet(f"{folder}/counts")
    vocabulary = counted.agg(F.sum("vocabulary")).first()[0] or 0
    answers = counted.groupBy("lot").agg(F.sort_array(F.collect_list(F.struct("group", "totals"))).alias("answers"))

    def judge(packed: bytes, distinct: bytes, sizes: np.ndarray, found: Sequence) -> tuple:
        """What the texts of one lot get."""
        words = unpack(packed, distinct)
        ngrams = _ngrams(words, sizes, order)
        cuts = [_cuts(hashes, groups) for hashes, _, _ in ngrams]
        counts = [np.empty(len(hashes)) for hashes, _, _ in ngrams]
        for answer in found:
            group, at, totals = answer["group"], 0, values_of(answer["totals"], np.uint64)
            for known, cut in zip(counts, cuts):
                begin, end = cut[group], cut[group + 1]
                known[begin:end] = totals[at : at + end - begin]
                at += end - begin
        automaton, numbers = Automaton(ngrams, counts, total, vocabulary, strengths), ngrams[0][2]
        begins = np.cumsum(sizes) - sizes
        known = np.add.reduceat((counts[0][numbers] > 0).astype(np.int64), begins)
        return known, np.add.reduceat(automaton.base[numbers], begins), np.add.reduceat(automaton.weights, begins)

    @F.pandas_udf("n_known array<long>, base_score array<double>, score array<double>")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([judge(*lot) for lot in zip(*batch)], columns=["n_known", "base_score", "score"])

    scored = lots.join(answers, "lot").withColumn("_found", score("words", "distinct", "sizes", "answers"))
    texts = F.arrays_zip("ids", "learn", "sizes", "_found.n_known", "_found.base_score", "_found.score")
    return scored.select(F.explode(texts).alias("_text")).select(
        F.col("_text.ids").alias("doc_id"),
        F.col("_text.learn").alias("learnt"),
        F.col("_text.sizes").cast("long").alias("n_tokens"),
        "_text.n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "_text.base_score",
        "_text.score",
    )
