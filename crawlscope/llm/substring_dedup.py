"""Remove passages that other documents, or earlier parts of the same one, hold already.

The suffixes of all documents, as far as `window` words, form one tree whose
nodes at that depth with more than one leaf are the repeated passages. The
tree is built in parts. Suffixes are grouped by a prefix of one word; prefixes
too frequent for one task's memory are extended to two, four, eight words or
the whole window until their groups fit. Which prefixes are frequent is read
off a small sample; a wrong guess changes the size of a group, never a result.

A subtree is held as the hashes of its paths, since the suffixes' own words
would be twenty times the input. Before anything is shuffled, each task keeps
only the first of equal windows, so a passage that a third of all documents
share sends one row per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.expressions import set_aside
from crawlscope.llm.packed_arrays import from_steps, planes, steps, values_of
from crawlscope.llm.row_numbers import number_rows
from crawlscope.llm.word_hashes import hash_words, run_hashes

PREFIXES = (1, 2, 4, 8)
GROUP_BYTES = 6 << 20  # of text whose suffixes make a group
CHUNK_BYTES = 4 << 20  # of text searched at a time
SAMPLE_ROWS = 2_000


def seen_before(labels: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each suffix, whether one with the same path label stands at a smaller place."""
    if not len(labels):
        return np.zeros(0, bool)
    order = np.argsort(labels)
    ordered = labels[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    earliest = np.minimum.reduceat(places[order], first)
    out = np.empty(len(labels), bool)
    out[order] = places[order] > np.repeat(earliest, np.diff(np.append(first, len(labels))))
    return out


def _prefix_groups(words: np.ndarray, at: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    """Hash of the shortest prefix of each suffix that isn't frequent; of the whole window if all are."""
    out = run_hashes(words, at, at + 1)
    for length in [*[n for n in PREFIXES[1:] if n < window], window]:
        longer = np.flatnonzero(np.isin(out, frequent))
        if not len(longer):
            break
        out[longer] = run_hashes(words, at[longer], at[longer] + length)
    return out


def _frequent_prefixes(docs: DataFrame, window: int, share: float, rows: int) -> np.ndarray:
    """Hashes of prefixes that more than `share` of all suffixes start with, by a sample of about SAMPLE_ROWS texts."""
    part = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = docs.where(F.pmod(F.xxhash64("_row"), F.lit(1_000_000)) < int(1_000_000 * part)).select("_text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, _ = hash_words([t.encode("utf-8", "replace") for t in batch["_text"]])
            at = np.arange(max(0, len(words) - window + 1))
            for n in [n for n in PREFIXES if n < window]:
                label, times = np.unique(run_hashes(words, at, at + n), return_counts=True)
                often = times > 1
                yield pd.DataFrame({"n": n, "label": label[often].view(np.int64), "times": times[often], "of": 0})
            yield pd.DataFrame({"n": 0, "label": [0], "times": 0, "of": [len(at)]})

    counts = sample.mapInPandas(count, "n int, label long, times long, of long")
    total = counts.agg(F.sum("of")).first()[0] or 0
    # No more than 1 / share prefixes of a length can pass.
    found = counts.groupBy("n", "label").agg(F.sum("times").alias("times")).where(F.col("times") > max(1.0, share * total))
    return found.select("label").toPandas()["label"].to_numpy(np.int64).view(np.uint64)


def find_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Windows that also start earlier: `_row` and `starts` (binary, word numbers as `steps` packs them).

    `docs` has `_row`, `_id` and `_text`; earlier means a smaller `_id`, then
    `_row`, then start. Rows without such windows are absent.
    """
    size = docs.agg(F.sum(F.octet_length("_text")), F.count(F.lit(1))).first()
    groups = max(1, -(-(size[0] or 0) // GROUP_BYTES))
    frequent = _frequent_prefixes(docs, window, 0.25 / groups, size[1]) if groups > 4 else np.empty(0, np.uint64)
    spread = docs.sparkSession.sparkContext.broadcast(frequent)

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lot in _lots(batches):
            lot = lot.sort_values(["_id", "_row"])
            words, begins = hash_words([t.encode("utf-8", "replace") for t in lot["_text"]])
            owner = np.repeat(np.arange(len(lot), dtype=np.uint32), np.diff(begins))
            at = np.arange(max(0, len(words) - window + 1))
            at = at[owner[at] == owner[at + window - 1]]
            if not len(at):
                continue
            label = run_hashes(words, at, at + window)
            repeated = seen_before(label, at)
            group = (_prefix_groups(words, at, window, spread.value) % np.uint64(groups)).astype(np.int64)
            group[repeated] = groups  # known already, so these need no comparison
            order = np.lexsort((np.where(repeated, at.astype(np.uint64), label), group))
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            ids, rows = lot["_id"].to_numpy(np.int64), lot["_row"].to_numpy(np.int64)
            for part in np.split(order, cuts[1:]):
                known = group[part[0]] == groups
                docs_here, doc = np.unique(owner[at[part]], return_inverse=True)
                yield pd.DataFrame(
                    {
                        "group": [int(rows[0] % groups if known else group[part[0]])],
                        "lot": [int(rows[0])],
                        "ids": [steps(ids[docs_here])],
                        "rows": [steps(rows[docs_here])],
                        "labels": [b"" if known else steps(label[part])],
                        "doc": [planes(doc.astype(np.uint32))],
                        "starts": [planes((at[part] - begins[owner[at[part]]]).astype(np.uint32))],
                    }
                )

    def subtree(parts: pd.DataFrame) -> pd.DataFrame:
        rows_of = [from_steps(x, np.int64) for x in parts["rows"]]
        ids, rows = np.concatenate([from_steps(x, np.int64) for x in parts["ids"]]), np.concatenate(rows_of)
        rank = np.empty(len(ids), np.uint64)
        rank[np.lexsort((rows, ids))] = np.arange(len(ids))
        base = np.cumsum([0, *map(len, rows_of)])
        docs_of = [values_of(x, np.uint32) + np.int64(b) for x, b in zip(parts["doc"], base)]
        ends = np.cumsum([len(x) for x in docs_of])
        doc = np.concatenate(docs_of)
        starts = np.concatenate([values_of(x, np.uint32) for x in parts["starts"]])
        compared = np.repeat([len(x) > 0 for x in parts["labels"]], [len(x) for x in docs_of])
        labels = np.concatenate([from_steps(x, np.uint64) if x else np.empty(0, np.uint64) for x in parts["labels"]])
        repeated = ~compared
        repeated[compared] = seen_before(labels, (rank[doc[compared]] << np.uint64(32)) | starts[compared])
        out = []
        for lot, begin, end in zip(parts["lot"], [0, *ends[:-1]], ends):
            again = np.flatnonzero(repeated[begin:end]) + begin
            if len(again):
                again = again[np.lexsort((starts[again], rows[doc[again]]))]
                out.append((lot, steps(rows[doc[again]]), steps(starts[again])))
        return pd.DataFrame(out, columns=["lot", "doc", "starts"])

    def by_document(parts: pd.DataFrame) -> pd.DataFrame:
        doc = np.concatenate([from_steps(x, np.int64) for x in parts["doc"]])
        starts = np.concatenate([from_steps(x, np.uint32) for x in parts["starts"]])
        order = np.lexsort((starts, doc))
        doc, starts = doc[order], starts[order]
        cuts = np.flatnonzero(np.diff(doc, prepend=-1))
        return pd.DataFrame({"_row": doc[cuts], "starts": [steps(x) for x in np.split(starts, cuts[1:])]})

    sent = docs.mapInPandas(suffixes, "group long, lot long, ids binary, rows binary, labels binary, doc binary, starts binary")
    # Answers go back by the lot of documents that asked, so their number follows that of the questions.
    answers = sent.groupBy("group").applyInPandas(subtree, "lot long, doc binary, starts binary")
    return answers.groupBy("lot").applyInPandas(by_document, "_row long, starts binary")


def _lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in lots of about CHUNK_BYTES of text, at least one row each."""
    held, size = [], 0
    for batch in batches:
        sizes = batch["_text"].str.len().to_numpy(np.int64)
        at = 0
        while at < len(batch):
            end = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), CHUNK_BYTES - size, "right")))
            held.append(batch.iloc[at:end])
            size += int(sizes[at:end].sum())
            at = end
            if size >= CHUNK_BYTES or at < len(batch):
                yield pd.concat(held)
                held, size = [], 0
    if held:
        yield pd.concat(held)


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of `docs` without the words covered by a window that also starts earlier.

    Windows are `window` consecutive words of one document, judged on the
    input. Earlier means a smaller id, or an earlier start in the same
    document; NULL ids come first; rows equal in id come in input order. Added
    columns: `n_words`, `n_removed` and `kept_text`, the kept words joined by
    one space. NULL texts have no words. Columns with these names are replaced.
    """
    docs, names = set_aside(docs.drop("n_words", "n_removed", "kept_text"), "_row", "_starts", "_kept")
    others = docs.columns
    numbered = number_rows(docs)
    texts = numbered.select(
        "_row",
        F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("_id"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"),
    )
    repeats = find_repeats(texts, window).withColumnRenamed("starts", "_starts")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def keep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for value, found in zip(*batch):
                words = value.encode("utf-8", "replace").split() if isinstance(value, str) else []
                removed = 0
                if found is not None:
                    starts = from_steps(found, np.uint32)
                    turns = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + np.uint32(window), minlength=len(words) + 1)
                    kept = np.cumsum(turns)[:-1] == 0
                    removed = int(len(words) - kept.sum())
                    words_kept = [words[i] for i in np.flatnonzero(kept)]
                else:
                    words_kept = words
                out.append((len(words), removed, b" ".join(words_kept).decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    joined = numbered.join(repeats, "_row", "left").withColumn("_kept", keep(F.col(f"`{text}`"), F.col("_starts")))
    return joined.select(*[F.col(f"`{c}`") for c in others], "_kept.*").withColumnsRenamed(names)
