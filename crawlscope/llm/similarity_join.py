"""Link texts whose sets of word n-grams have a Jaccard similarity above a threshold.

A text's n-grams are hashed into groups. How many fall into each group is a
point, and the sum of the smaller counts of two points bounds what the texts
can share. An R-tree over the points finds the pairs that pass this bound; the
texts of those pairs are then compared exactly.

One tree over everything would compare most texts with most others, as the
counts of unrelated long texts look alike. So the points are first brought
together by what similar texts must have in common: two sets that differ in at
most d n-grams agree fully in at least one of d + 1 groups. The hash of a
group's content is the key of a block, and each block has its tree.

Only connected texts are asked for, not all pairs. So the first pass compares
each text of a block with the block's most central text only. The blocks whose
texts are not yet connected are then put together by their central text, as a
family shares most of its blocks, and a tree searches each family. It compares
whole sets and returns only links between different components, never more than
a family has texts. A thousand near copies cost a thousand comparisons, and no
link between different components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.llm.components import connected_components
from crawlscope.llm.expressions import set_aside
from crawlscope.llm.row_numbers import number_rows
from crawlscope.llm.word_hashes import hash_words, mix, run_hashes
from crawlscope.session import ensure_checkpoint_dir, run_folder

SPARE = 4  # one group more for so many that linked sets may differ in
DIMENSIONS = 256  # groups whose counts make a point
COARSE = 32  # dimensions that inner nodes of a tree have
LEAF = 32
TILE = 1 << 19  # n-grams of a family searched in one go
LOT_BYTES = 4 << 20
SENT_KEYS = 250_000  # handed to Spark at a time
FILTER_BITS = 1 << 26
LOT = 1 << 18  # n-grams of small families searched by one call


def _lots(texts: list[str | None]) -> Iterator[list[bytes]]:
    lot, size = [], 0
    for text in texts:
        lot.append((text if isinstance(text, str) else "").encode("utf-8", "replace").lower())  # A-Z only
        size += len(lot[-1])
        if size > LOT_BYTES:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `n` words; of all its words if there are fewer."""
    for lot in _lots(texts):
        words, begins = hash_words(lot)
        for first, last in zip(begins, begins[1:]):
            if first == last:
                yield np.empty(0, np.uint64)
            else:
                own = words[first:last]
                at = np.arange(max(1, len(own) - n + 1))
                yield np.unique(run_hashes(own, at, np.minimum(at + n, len(own))))


@lru_cache(maxsize=8)
def size_classes(percent: int) -> np.ndarray:
    """Smallest set size of each class; similar sets are in the same class or in neighbouring ones."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows)


def block_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, of which two sets linked at `percent` share one at least.

    Of `differ + 1 + spare` groups, linked sets agree in all but `differ`. So
    they also agree in one of their first `differ + 1` groups, in any order that
    depends on a group's content alone. The fullest groups come first: a group
    of one n-gram would bring together all texts that quote the same passage.
    """
    lows, out = size_classes(percent), []
    own = int(np.searchsorted(lows, len(members), "right")) - 1
    mixed = mix(members)
    for size_class in range(max(0, own - 1), own + 1):
        # |A xor B| <= (1 - t) |A or B| <= (1 - t) / t * |A|, for the smaller set A
        differ = (100 - percent) * int(lows[size_class + 1] - 1) // percent
        spare = -(-differ // SPARE)
        groups = differ + 1 + spare
        group = (members % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        found = np.flatnonzero(np.diff(group[order], prepend=-1))
        content = np.zeros(groups, np.uint64)
        content[group[order][found]] = np.add.reduceat(mixed[order], found)
        keys = mix(content + mix(np.arange(groups, dtype=np.uint64) + np.uint64(size_class << 40) + np.uint64(1)))
        fullest = np.lexsort((keys, -np.bincount(group, minlength=groups)))
        out.append(keys[fullest[: differ + 1]])
    return np.concatenate(out)


def may_link(shared: np.ndarray, size: int | np.ndarray, other: int | np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be linked if they share at most so many n-grams."""
    return shared * (100 + percent) >= percent * (size + other)


class CountTree:
    """An R-tree over count vectors, packed level by level from points in order of size and first counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        coarse = points.reshape(len(points), -1, COARSE).sum(axis=1)
        self.order = np.lexsort((coarse[:, 1], coarse[:, 0], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        level = (coarse[self.order], self.sizes, self.sizes)
        self.levels = [level]  # per level, from the root: largest counts, smallest and largest size of each node
        while len(level[0]) > 1:
            tops, low, high = level
            cuts = np.arange(0, len(tops), LEAF)
            level = (np.maximum.reduceat(tops, cuts, axis=0), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts))
            self.levels.insert(0, level)

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Places of the points that may be linked with this one."""
        coarse, at = point.reshape(-1, COARSE).sum(axis=0), np.zeros(1, np.int64)
        for depth, (tops, low, high) in enumerate(self.levels):
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(tops)]
            fits = may_link(np.minimum(tops[at], coarse).sum(axis=1), size, low[at], percent)
            at = at[fits & (high[at] * 100 >= percent * size) & (low[at] * percent <= 100 * size)]
        return self.order[at[may_link(np.minimum(self.points[at], point).sum(axis=1), size, self.sizes[at], percent)]]


def _pack(point: np.ndarray) -> bytes:
    """Counts up to 255 in a byte each; what lies above is summed up in one more dimension.

    The sum of smaller counts stays a bound, if no longer quite as sharp.
    """
    return np.minimum(point, 255).astype(np.uint8).tobytes() + np.array([np.maximum(point - 255, 0).sum()], "<u4").tobytes()


def _points(column: pd.Series) -> np.ndarray:
    """Packed points as rows of counts; the extra dimension leads a block of its own."""
    raw = np.frombuffer(b"".join(column), np.uint8).reshape(-1, DIMENSIONS + 4)
    out = np.zeros((len(raw), DIMENSIONS + COARSE), np.int64)
    out[:, :DIMENSIONS] = raw[:, :DIMENSIONS]
    out[:, DIMENSIONS] = np.ascontiguousarray(raw[:, DIMENSIONS:]).view("<u4")[:, 0]
    return out


def describe(docs: DataFrame, n: int, percent: int, keys: bool) -> DataFrame:
    """Per row of `docs` (`_row`, `_id`, `_text`): size, hash and point of its set; or the keys of each set, once a task."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, key, members in zip(batch["_row"], batch["_id"].astype("Int64"), shingle_sets(list(batch["_text"]), n)):
                point = np.bincount((members % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)
                out.append((row, key, len(members), int(_set_hash(members)), _pack(point)))
            yield pd.DataFrame(out, columns=["_row", "_id", "size", "set", "point"]).astype({"_id": "Int64"})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: set[int] = set()
        found, owner, count = [], [], 0
        for batch in batches:
            for members in shingle_sets(list(batch["_text"]), n):
                label = int(_set_hash(members))
                if len(members) and label not in known:
                    known.add(label)
                    found.append(block_keys(members, percent).view(np.int64))
                    owner.append(np.full(len(found[-1]), label, np.int64))
                    count += len(found[-1])
                if count >= SENT_KEYS:
                    yield pd.DataFrame({"key": np.concatenate(found), "set": np.concatenate(owner)})
                    found, owner, count = [], [], 0
        if found:
            yield pd.DataFrame({"key": np.concatenate(found), "set": np.concatenate(owner)})

    if keys:
        return docs.select("_text").mapInPandas(blocks, "key long, set long")
    return docs.select("_row", "_id", "_text").mapInPandas(sets, "_row long, _id long, size long, set long, point binary")


def _set_hash(members: np.ndarray) -> np.int64:
    total = np.add.reduce(mix(members + np.uint64(7)), dtype=np.uint64) + np.uint64(len(members))
    return mix(np.array([total], np.uint64)).view(np.int64)[0]


def _spot() -> Column:
    """The bit of a row in the filter of `_marks`."""
    return F.pmod(F.xxhash64("_row"), F.lit(FILTER_BITS))


def _marks(rows: DataFrame) -> Callable[[pd.Series], np.ndarray]:
    """Tells by its `_spot` whether a row may be in `rows`.

    A filter of FILTER_BITS bits, whatever the number of rows, marks the
    remainders of the rows that are wanted. It lets others pass now and then.
    """
    words = rows.groupBy(F.shiftright(_spot(), 5).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (_spot() % 32).cast("int"))).alias("bits"))
    found, marks = words.toArrow(), np.zeros(FILTER_BITS >> 5, np.uint32)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    sent = rows.sparkSession.sparkContext.broadcast(marks)

    def marked(spots: pd.Series) -> np.ndarray:
        at = spots.to_numpy()
        return (sent.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1

    return marked


def _probably_in(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """`texts` without most of those whose `_row` isn't in `rows`, before anything is shuffled."""
    marks = _marks(rows)

    @F.pandas_udf("boolean")
    def marked(spots: pd.Series) -> pd.Series:
        return pd.Series(marks(spots))

    return texts.where(marked(_spot()))


def link(pairs: DataFrame, sets: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of sets (`a`, `b`) that are linked: first by their points, then by their texts."""
    one = sets.select(F.col("set").alias("a"), F.col("size").alias("size_a"), F.col("point").alias("point_a"), F.col("first").alias("row_a"))
    other = sets.select(F.col("set").alias("b"), F.col("size").alias("size_b"), F.col("point").alias("point_b"), F.col("first").alias("row_b"))

    @F.pandas_udf("boolean")
    def likely(point_a: pd.Series, size_a: pd.Series, point_b: pd.Series, size_b: pd.Series) -> pd.Series:
        return pd.Series(may_link(np.minimum(_points(point_a), _points(point_b)).sum(axis=1), size_a.to_numpy(), size_b.to_numpy(), percent))

    # Written as a table, as it is read several times.
    folder = run_folder(pairs.sparkSession, "close-pairs")
    close = pairs.join(one, "a").join(other, "b").where(likely("point_a", "size_a", "point_b", "size_b"))
    close.select("a", "b", "row_a", "row_b").write.parquet(folder)
    close = pairs.sparkSession.read.parquet(folder)

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(shingle_sets(list(left), n), shingle_sets(list(right), n)):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(out, dtype=bool)

    texts = _probably_in(texts.select("_row", "_text"), close.select("row_a").union(close.select("row_b")).toDF("_row"))
    left = texts.withColumnsRenamed({"_row": "row_a", "_text": "text_a"}).join(close, "row_a").select("a", "b", "row_b", "text_a")
    right = texts.withColumnsRenamed({"_row": "row_b", "_text": "text_b"}).join(close.select("row_b").distinct(), "row_b", "left_semi")
    return left.join(right.select("row_b", "text_b"), "row_b").where(linked("text_a", "text_b")).select("a", "b")


def block_centres(shared: DataFrame) -> DataFrame:
    """The `centre` of each block (`key`, `set`, `weight`).

    Copies that were edited on their own are closer to the original than to
    each other, and so share more keys with it. The set that meets the most
    others over all its blocks is taken as the centre.
    """
    sizes = shared.groupBy("key").agg((F.count(F.lit(1)) - 1).alias("others"))
    meetings = shared.join(sizes, "key").groupBy("set").agg(F.sum(F.col("others") * F.col("weight")).alias("met"))
    return shared.join(meetings, "set").groupBy("key").agg(F.max(F.struct("met", "set"))["set"].alias("centre"))


def central_pairs(shared: DataFrame, centres: DataFrame) -> DataFrame:
    """Each set of a block with the block's centre, as pairs `a` < `b`."""
    pairs = shared.join(centres, "key").where("set <> centre")
    return pairs.select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b")).distinct()


def whole_sets(members: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """The n-grams of each `set` of `members`, read again from the text of its row `first`."""
    wanted = members.select(F.col("first").alias("_row"), "set").distinct()
    marked = _marks(wanted)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[marked(batch["spot"])]
            found, count = [], 0
            for row, grams in zip(batch["_row"], shingle_sets(list(batch["_text"]), n)):
                found.append((row, grams.tobytes()))
                count += len(grams)
                if count >= SENT_KEYS:
                    yield pd.DataFrame(found, columns=["_row", "grams"])
                    found, count = [], 0
            if found:
                yield pd.DataFrame(found, columns=["_row", "grams"])

    return texts.select("_row", "_text", _spot().alias("spot")).mapInPandas(sets, "_row long, grams binary").join(wanted, "_row").select("set", "grams")


def missing_links(members: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Links (`a`, `b`) that connect the components of a family (`family`, `set`, `component`, `size`).

    A large family is searched tile by tile, so no task holds all of it.
    """
    tiles = members.groupBy("family").agg(F.ceil(F.sum("size") / TILE).alias("tiles"))
    tiled = members.join(tiles, "family").withColumn("tile", F.pmod(F.col("set"), F.col("tiles")))
    meeting = tiled.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "family", "tiles", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"), "tile", "set", "component"
    )

    def search(part: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        for (_, low, high), unit in part.groupby(["family", "low", "high"]):
            tile, sets, of = (unit[c].to_numpy(copy=True) for c in ("tile", "set", "component"))
            inside, asking = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
            if low == high:  # one side of each missing link lies outside the largest component
                names, counts = np.unique(of, return_counts=True)
                asking = np.flatnonzero(of != names[counts.argmax()])
            if not len(inside) or not len(asking):
                continue
            grams = [np.frombuffer(g, np.uint64) for g in unit["grams"]]
            sizes = np.array([len(g) for g in grams])
            starts = np.cumsum(sizes) - sizes
            points = np.array([np.bincount((g % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS) for g in grams])
            names, places = np.unique(np.concatenate(grams), return_inverse=True)
            del grams
            tree, own = CountTree(points[inside], sizes[inside]), np.zeros(len(names), bool)
            for i in asking:
                near = inside[tree.search(points[i], sizes[i], percent)]
                near = near[of[near] != of[i]]
                if not len(near):
                    continue
                mine = places[starts[i] : starts[i] + sizes[i]]
                own[mine] = True
                shared = np.add.reduceat(own[places], starts, dtype=np.int64)[near]
                own[mine] = False
                for j in near[may_link(shared, sizes[i], sizes[near], percent)]:
                    if of[j] != of[i]:
                        found.append((sets[i], sets[j]))
                        of[of == of[j]] = of[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Small families go together in lots, whose number grows with their n-grams; two tiles of a large one are a lot of their own.
    lots = (members.agg(F.sum("size")).first()[0] or 0) // LOT + 1
    unit = F.xxhash64("family", "low", "high")
    lot = F.when(F.col("tiles") > 1, unit).otherwise(F.pmod(unit, F.lit(lots)))
    return meeting.withColumn("lot", lot).join(grams, "set").groupBy("lot").applyInPandas(search, "a long, b long")


def link_similar(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of `docs` with `n_shingles` and `component_id`.

    Two texts are linked when 100 * shared n-grams >= `percent` * all n-grams of
    both. `component_id` is the smallest id that can be reached by links, the
    row's own included. Words are what lies between blanks, with A-Z
    lower-cased. A text of fewer than `n` words has all its words as its only
    n-gram. Texts without words, and NULL, have none and are linked with
    nothing. Rows with a NULL id are linked like others, but an id that isn't
    NULL comes before NULL. Columns of `docs` with the results' names are replaced.
    """
    docs, names = set_aside(docs.drop("n_shingles", "component_id"), "_row")
    numbered = number_rows(docs)
    results = link_rows(numbered, n, percent, doc_id, text)
    return numbered.join(results, "_row").drop("_row").withColumnsRenamed(names)


def link_rows(numbered: DataFrame, n: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """`n_shingles` and `component_id` as in `link_similar`, for each `_row` that `number_rows` gave."""
    ensure_checkpoint_dir(numbered.sparkSession)
    texts = numbered.select("_row", F.col(f"`{doc_id}`").cast("long").alias("_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    rows = describe(texts, n, percent, keys=False).checkpoint()
    sets = (
        rows.where("size > 0")
        .groupBy("set")
        .agg(F.min("_row").alias("first"), F.min("_id").alias("least_id"), F.first("size").alias("size"), F.first("point").alias("point"))
        .checkpoint()
    )

    # Blocks of the same sets are one block, whose weight is their number.
    block = Window.partitionBy("key")
    shared = (
        describe(texts, n, percent, keys=True)
        .withColumns({"least": F.min("set").over(block), "last": F.max("set").over(block), "all": F.bit_xor(F.xxhash64("set")).over(block)})
        .where("least < last")
        .groupBy(F.xxhash64("least", "last", "all").alias("key"), "set")
        .agg(F.count(F.lit(1)).alias("weight"))
        .checkpoint()
    )
    centres = block_centres(shared).checkpoint()
    links = link(central_pairs(shared, centres), sets, texts, n, percent).checkpoint()
    found = connected_components(links)

    labelled = shared.join(found, shared["set"] == found["node"], "left").select("key", "set", F.coalesce("component", "set").alias("component"))
    # The two sets of a block of two have been compared already.
    ends = [F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("sets")]
    open_keys = labelled.groupBy("key").agg(*ends).where("low < high and sets > 2")
    families = labelled.join(open_keys.select("key"), "key").join(centres, "key").select(F.col("centre").alias("family"), "set", "component").distinct()
    members = families.join(sets.select("set", "size", "first"), "set").checkpoint()
    links = links.union(missing_links(members, whole_sets(members, texts, n), percent)).checkpoint()

    found = connected_components(links).join(sets.select(F.col("set").alias("node"), "least_id"), "node")
    classes = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    reached = sets.select("set", "least_id").join(found.select(F.col("node").alias("set"), "component"), "set", "left").join(classes, "component", "left")
    by_set = reached.select("set", F.coalesce("component_id", "least_id").alias("component_id"))
    return rows.join(by_set, "set", "left").select(
        "_row", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id")
    )
