"""Pack tokenised documents into training sequences of several context sizes.

Each document is tokenised once. Whole windows of the longest size are
sequences of their own; what is left of a document is routed to the smallest
context size that holds it. Packing is planned on the histogram of these rest
lengths, which has one entry per possible length however many documents there
are:

1. the longest tier first: a rest and the largest shorter ones that fill its gap;
2. shorter tiers next, but only in sequences that come out exactly full, since
   any other would be padded to the longest size;
3. what remains shares sequences of the longest size;
4. rests for which no good company is left are cut at the context sizes.

Sequences are then dealt to training steps of one context size each, so that
the steps' attention costs are alike.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.session import ensure_checkpoint_dir

WINDOWS = (4096, 2048, 1024, 512)
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 200
PUNCTUATION = punctuation.encode()
ACCENTS = (b"\xcc", b"\xcd")  # first bytes of the combining accents in UTF-8
MAX_PADDING = 1 / 128  # of a sequence; fuller ones are wanted before documents are cut


def word_tokenizer(tokenizer_json: str, end_id: int):
    """A function from a text to its ids as little-endian 32-bit bytes, ending in `end_id`.

    Texts are taken apart at spaces and line feeds, which the tokenizer drops,
    and before closing punctuation, which it never joins to a letter or digit.
    The ids of words without it are remembered. New words are encoded many at a
    time, as one text; the place of each id in it tells whose it is.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    folds = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
    added = [token.content.encode().lower() for token in tokenizer.get_added_tokens_decoder().values()]
    known: dict[bytes, bytes] = {b"": b""}
    end = np.array([end_id], "<u4").tobytes()

    def learn(words: list[bytes]) -> None:
        lot = b" ".join([*words, b""]).decode()
        encoded = tokenizer.encode(lot, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        places = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(ids) // 4)
        spaces = np.flatnonzero(np.frombuffer(lot.encode("utf-32-le"), "<u4") == ord(" "))
        start = 0
        for word, stop in zip(words, (4 * np.searchsorted(places, spaces)).tolist()):
            known[word] = ids[start:stop]
            start = stop

    def encode(text: str | None) -> bytes:
        raw = (text or "").encode()
        folded = raw.lower()
        if any(token in folded for token in added):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + end
        # With an accent that follows, some small letters have a composed form where the capital has none.
        if folds and not any(lead in raw for lead in ACCENTS):
            raw = folded
        words = raw.replace(b"\n", b" ").split(b" ")
        new = set(words).difference(known)
        closed = {}
        for word in new:
            bare = word.rstrip(PUNCTUATION)
            if len(bare) < len(word) and bare[-1:].isalnum():
                closed[word] = bare, word[len(bare) :]
        unknown = list(new.difference(closed).union(*closed.values()).difference(known))
        for at in range(0, len(unknown), WORDS_AT_ONCE):
            learn(unknown[at : at + WORDS_AT_ONCE])
        for word, (bare, closing) in closed.items():
            known[word] = known[bare] + known[closing]
        ids = b"".join(map(known.__getitem__, words)) + end
        for word in [*closed, *(w for w in unknown if len(w) > 64)]:
            del known[word]
        if len(known) > CACHED_WORDS:
            known.clear()  # frequent words are soon back
            known[b""] = b""
        return ids

    return encode


def cuts(rest: int, windows: Sequence[int] = WINDOWS) -> list[int]:
    """Lengths of the pieces that a rest is cut into: whole shorter windows, longest first, then the tail."""
    out = []
    for window in windows[1:]:
        out += [window] * (rest // window)
        rest %= window
    return out + [rest] * bool(rest)


def measure(docs: DataFrame, text: Column, tokenizer_json: str, end_id: int, windows: Sequence[int]) -> Column:
    """A struct of the token count and the CRC-32 of every piece the plan may choose."""
    longest = windows[0]
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n long, full array<long>, rest long, parts array<long>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(model.value, end_id)
        for texts in batches:
            rows = []
            for text in texts:
                ids = memoryview(encode(text if isinstance(text, str) else None))
                n = len(ids) // 4
                whole = n // longest
                full = [zlib.crc32(ids[4 * longest * i : 4 * longest * (i + 1)]) for i in range(whole)]
                at, parts = longest * whole, []
                for length in cuts(n - at, windows):
                    parts.append(zlib.crc32(ids[4 * at : 4 * (at + length)]))
                    at += length
                rows.append((n, full, zlib.crc32(ids[4 * longest * whole :]), parts))
            yield pd.DataFrame(rows, columns=["n", "full", "rest", "parts"])

    return pieces(text)


class _Pool:
    """Pieces still to be packed: per length, ranges of (rest length, part, first rank, count)."""

    def __init__(self) -> None:
        self.ranges: dict[int, list[list[int]]] = defaultdict(list)
        self.count: dict[int, int] = defaultdict(int)
        self.lengths: list[int] = []

    def put(self, length: int, rest: int, part: int, first: int, count: int) -> None:
        if count:
            if not self.count[length]:
                self.lengths = sorted({*self.lengths, length})
            self.ranges[length].append([rest, part, first, count])
            self.count[length] += count

    def take(self, length: int, count: int) -> Iterator[tuple[int, int, int, int]]:
        self.count[length] -= count
        if not self.count[length]:
            self.lengths.remove(length)
        while count:
            rest, part, first, n = top = self.ranges[length][-1]
            used = min(n, count)
            top[2], top[3] = first + used, n - used
            if not top[3]:
                self.ranges[length].pop()
            count -= used
            yield rest, part, first, used

    def filling(self, first: int, window: int) -> dict[int, int]:
        """`first` and the largest pieces that fit beside it, length -> how many."""
        chosen, gap = {first: 1}, window - first
        at = bisect_right(self.lengths, gap)
        while gap and at:
            length = self.lengths[at - 1]
            if fits := min(gap // length, self.count[length] - chosen.get(length, 0)):
                chosen[length] = chosen.get(length, 0) + fits
                gap -= fits * length
            at = min(at - 1, bisect_right(self.lengths, gap))
        return chosen


def plan(histogram: dict[int, int], windows: Sequence[int] = WINDOWS) -> tuple[pd.DataFrame, int]:
    """Where each rest goes, given how many documents leave a rest of each length.

    A row covers `count` rests of length `rest` from rank `first` on (part -1:
    whole; else that part of a cut one). The i-th goes to sequence
    `base + (skip + i) div each` at `offset + (skip + i) mod each * length`.
    Also returns the number of sequences.
    """
    pool, sequences, longest = _Pool(), [], windows[0]
    for rest, count in histogram.items():
        pool.put(rest, rest, -1, 0, count)

    def use(chosen: dict[int, int], window: int) -> None:
        times = min(pool.count[length] // n for length, n in chosen.items())
        taken = [(length, n, list(pool.take(length, n * times))) for length, n in chosen.items()]
        sequences.append((window, sum(n * length * length for length, n in chosen.items()), times, taken))

    def pack(window: int, above: int, least: float) -> None:
        skipped: set[int] = set()
        while wanted := [x for x in pool.lengths if above < x <= window and x not in skipped]:
            chosen = pool.filling(wanted[-1], window)
            if sum(length * n for length, n in chosen.items()) >= least * window:
                use(chosen, window)
            else:
                skipped.add(wanted[-1])

    for window, above in zip(windows, [*windows[1:], 0]):
        pack(window, above, 1 - MAX_PADDING if window == longest else 1)
    pack(longest, 0, 1 - MAX_PADDING)
    for length in [x for x in pool.lengths if x > windows[-1]]:
        for rest, _, first, count in list(pool.take(length, pool.count[length])):
            for part, piece in enumerate(cuts(rest, windows)):
                pool.put(piece, rest, part, first, count)
    for window in windows:
        if pool.count[window]:
            use({window: 1}, window)
    pack(longest, 0, 0)

    rows, base = [], 0
    for window, cost, times, taken in sorted(sequences, key=lambda s: s[:2]):
        offset = 0
        for length, each, ranges in taken:
            skip = 0
            for rest, part, first, count in ranges:
                rows.append((rest, part, first, count, base, skip, each, offset, length, window, cost))
                skip += count
            offset += each * length
        base += times
    names = ["rest", "part", "first", "count", "base", "skip", "each", "offset", "length", "window", "cost"]
    return pd.DataFrame(rows, columns=names, dtype="int64"), base


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    windows: Sequence[int] = WINDOWS,
    step_sequences: int = 256,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: `doc_id`, `start` and `length` (in the document's ids), `ids_crc32`,
    `doc_tokens`, `sequence_id`, `offset`, `window` (the sequence's context size)
    and `step`. Every document ends in `end_id`, so NULL and empty texts are one
    token each. Repeated rows are packed as documents of their own; a NULL id
    stays NULL. An empty table gives no rows. `windows` are powers of two,
    longest first.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    longest = windows[0]
    measured = (
        docs.select(F.col(f"`{doc_id}`").alias("doc_id"), measure(docs, F.col(f"`{text}`"), tokenizer_json, end_id, windows).alias("_m"))
        .select("doc_id", "_m.*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"))
        .withColumn("_left", F.col("n") % longest)
        .checkpoint()
    )
    # Ranks within one length count up from task to task; no length is gathered in one place.
    per_task = measured.groupBy("_left", "_task").agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.size("full")).alias("_full"))
    lengths = per_task.groupBy("_left").agg(F.sum("_rows").alias("rows"), F.sum("_full").alias("full")).collect()
    slots, packed = plan({x["_left"]: x["rows"] for x in lengths if x["_left"]}, windows)
    classes = step_classes(slots, packed, sum(x["full"] for x in lengths), windows, step_sequences)

    earlier = Window.partitionBy("_left").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("_left", "_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    in_task = Window.partitionBy("_task", "_left").orderBy("_row")
    ranked = (
        measured.where("_left > 0")
        .withColumn("_local", F.row_number().over(in_task) - 1)
        .join(before, ["_task", "_left"])
        .withColumn("_rank", F.col("_before") + F.col("_local"))
    )
    schema = ", ".join(f"p_{c} long" for c in slots.columns)
    # The plan's size depends on the longest window alone, never on the number of documents.
    place = F.broadcast(spark.createDataFrame(slots.to_numpy().tolist(), schema))
    since = F.col("_rank") - F.col("p_first")
    nth = F.col("p_skip") + since
    shorter = F.array(*[F.lit(w).cast("long") for w in windows[1:]])
    part_start = F.aggregate(
        F.sequence(F.lit(0), F.size("parts") - 1),
        F.struct(F.lit(0).cast("long").alias("at"), F.col("_left").alias("left")),
        lambda at, i: F.when(i < F.col("p_part"), F.struct((at.at + _largest(shorter, at.left)).alias("at"), (at.left - _largest(shorter, at.left)).alias("left"))).otherwise(at),
    ).at
    rests = ranked.join(place, (F.col("_left") == F.col("p_rest")) & (since >= 0) & (since < F.col("p_count"))).select(
        "doc_id",
        (F.col("n") - F.col("_left") + F.when(F.col("p_part") < 0, F.lit(0)).otherwise(part_start)).alias("start"),
        F.col("p_length").alias("length"),
        F.when(F.col("p_part") < 0, F.col("rest")).otherwise(F.get("parts", F.col("p_part").cast("int"))).alias("ids_crc32"),
        F.col("n").alias("doc_tokens"),
        (F.col("p_base") + F.floor(nth / F.col("p_each"))).alias("sequence_id"),
        (F.col("p_offset") + nth % F.col("p_each") * F.col("p_length")).alias("offset"),
        F.col("p_window").alias("window"),
    )

    by_task = per_task.groupBy("_task").agg(F.sum("_full").alias("_full"))  # one row per task
    first = by_task.select("_task", (F.sum("_full").over(Window.orderBy("_task")) - F.col("_full") + packed).alias("_first"))
    running = Window.partitionBy("_task").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    wholes = (
        measured.where(F.size("full") > 0)
        .withColumn("_local", F.coalesce(F.sum(F.size("full")).over(running), F.lit(0)))
        .join(first, "_task")
        .select("doc_id", "n", "_first", "_local", F.posexplode("full").alias("_i", "ids_crc32"))
        .select(
            "doc_id",
            (F.col("_i") * F.lit(longest).cast("long")).alias("start"),
            F.lit(longest).cast("long").alias("length"),
            "ids_crc32",
            F.col("n").alias("doc_tokens"),
            (F.col("_first") + F.col("_local") + F.col("_i")).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            F.lit(longest).cast("long").alias("window"),
        )
    )
    step = F.lit(None).cast("long")
    for window, (base, steps, first_step) in classes.items():
        turn = (F.col("sequence_id") - base) % (2 * steps)
        step = F.when(F.col("window") == window, first_step + F.least(turn, 2 * steps - 1 - turn)).otherwise(step)
    return rests.unionByName(wholes).withColumn("step", step)


def _largest(windows: Column, left: Column) -> Column:
    """The longest of `windows` that `left` fills, else `left` itself."""
    return F.coalesce(F.array_max(F.filter(windows, lambda w: w <= left)), left)


def step_classes(slots: pd.DataFrame, packed: int, full: int, windows: Sequence[int], size: int) -> dict[int, tuple[int, int, int]]:
    """Per context size: its first sequence id, its number of steps, its first step.

    Sequence ids rise with context size and cost, so dealing them out back and
    forth gives every step its share of cheap and costly sequences.
    """
    firsts = slots.groupby("window")["base"].min().to_dict() if len(slots) else {}
    firsts.setdefault(windows[0], packed)
    ends = [*sorted(firsts.values())[1:], packed + full]
    out, step = {}, 0
    for (window, base), end in zip(sorted(firsts.items(), key=lambda x: x[1]), ends):
        steps = max(1, -(-(end - base) // size))
        out[int(window)] = (int(base), steps, step)
        step += steps
    return out
