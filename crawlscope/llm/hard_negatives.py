"""Hard negatives for contrastive training: rows of other labels that look much like an anchor.

All rows are packed into R-trees by sort-tile-recursion: sorted by label and one
coordinate after the other and cut into pages, which gives small bounding
boxes. From a box follows an interval for the inner product of an anchor with
any row in it. A search opens boxes by falling upper bound and leaves out those
whose interval misses the score window or lies strictly below the k-th best
score so far.

The trees are stored in tiles of a bounded size. Anchors go to all tiles in
blocks of a bounded size; each task keeps its best rows per anchor over all of
its tiles, and Spark merges these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.llm.packed_arrays import planes, values_of
from crawlscope.llm.vectors import complete_vectors, whole_numbers
from crawlscope.session import run_folder

TILE_NUMBERS = 1 << 20  # vector entries in a tile
ANCHOR_NUMBERS = 1 << 20  # vector entries of the anchors searched at a time
PAGE_ROWS = 256
FANOUT = 8
TILE_TYPE = "ids binary, labels binary, vectors binary"
FOUND_TYPE = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_rows(labels: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Rows in pages of about PAGE_ROWS that lie close together; large labels have pages of their own."""

    def tile(rows: np.ndarray, dimension: int) -> list[np.ndarray]:
        pages = math.ceil(len(rows) / PAGE_ROWS)
        if pages <= 1:
            return [rows]
        left = vectors.shape[1] - dimension
        slabs = math.ceil(pages ** (1 / left) - 1e-9) if left > 1 else pages
        rows = rows[np.argsort(vectors[rows, dimension], kind="stable")]
        step = PAGE_ROWS * math.ceil(pages / slabs)
        return [page for at in range(0, len(rows), step) for page in (tile(rows[at : at + step], dimension + 1) if left > 1 else [rows[at : at + step]])]

    order = np.argsort(labels, kind="stable")
    begins, cuts = np.flatnonzero(np.diff(labels[order], prepend=labels[order[0]] + 1)), []
    for begin, end in zip(begins, [*begins[1:], len(order)]):
        if not cuts or end - begin >= PAGE_ROWS or begin - cuts[-1] >= PAGE_ROWS:
            cuts.append(begin)
    return [page for run in np.split(order, cuts[1:]) for page in tile(run, 0)]


class Tree:
    """An R-tree over packed rows; nodes are numbered from the pages up to the roots."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        pages = pack_rows(labels, vectors)
        order = np.concatenate(pages)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.begins = np.cumsum([0, *map(len, pages)])
        levels = [[x.reduceat(y, self.begins[:-1]) for y in (self.vectors, self.labels) for x in (np.minimum, np.maximum)]]
        self.children: dict[int, range] = {}
        first, count = 0, len(pages)
        while count > FANOUT:
            cuts = np.arange(0, count, FANOUT)
            for node, cut in enumerate(cuts.tolist(), first + count):
                self.children[node] = range(first + cut, first + min(cut + FANOUT, count))
            levels.append([x.reduceat(y, cuts) for x, y in zip((np.minimum, np.maximum) * 2, levels[-1])])
            first, count = first + count, len(cuts)
        self.roots = range(first, first + count)
        self.low, self.high, self.least_label, self.greatest_label = (np.concatenate(x) for x in zip(*levels))

    def search(self, query: np.ndarray, label: int, same_label: bool, own_id: int, bests: list[Best]) -> None:
        """Offer to `bests` all rows that may be among them: of the same label, or of all others."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        upper, lower = (self.high @ up + self.low @ down).tolist(), (self.low @ up + self.high @ down).tolist()
        if same_label:
            fits = (self.least_label <= label) & (label <= self.greatest_label)
        else:
            fits = (self.least_label != label) | (self.greatest_label != label)
        queue = [(-upper[node], node) for node in self.roots if fits[node]]
        heapify(queue)
        while queue:
            most, node = heappop(queue)
            if -most < min(best.least for best in bests):
                break
            wanted = [best for best in bests if best.least <= -most and lower[node] <= best.most]
            if not wanted:
                continue
            if node in self.children:
                for child in self.children[node]:
                    if fits[child]:
                        heappush(queue, (-upper[child], child))
                continue
            page = slice(self.begins[node], self.begins[node + 1])
            taken = ((self.labels[page] == label) == same_label) & (self.ids[page] != own_id)
            scores, ids = (self.vectors[page] @ query)[taken], self.ids[page][taken]
            for best in wanted:
                best.offer(scores, ids)


class Best:
    """The `size` first rows with a score from `least` to `most`: higher scores first, then smaller ids."""

    def __init__(self, size: int, least: float = -math.inf, most: float = math.inf):
        self.size, self.least, self.most, self.rows = size, least, most, []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.least) & (scores <= self.most))
        if len(fit):
            self.rows = sorted(self.rows + list(zip((-scores[fit]).tolist(), ids[fit].tolist())))[: self.size]
            if len(self.rows) == self.size:
                self.least = -self.rows[-1][0]


def _exact(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers in a form whose inner products are exact: doubles if they are small, else Python's integers."""
    top = int(np.abs(vectors).max(initial=0))
    return vectors.astype(float) if vectors.shape[-1] * top**2 < 1 << 51 else vectors.astype(object)


def build_index(rows: DataFrame, size: int, folder: str) -> DataFrame:
    """Store all rows (`vec_id`, `label` as a number, `vector`) in tiles of neighbouring rows."""
    tile_rows = max(1, TILE_NUMBERS // size)

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0

        def tile() -> pd.DataFrame:
            part = pd.concat(held)
            vectors = np.stack(part["vector"].to_numpy()).astype(np.int64)
            return pd.DataFrame({"ids": [planes(part["vec_id"].to_numpy())], "labels": [planes(part["label"].to_numpy())], "vectors": [planes(vectors.ravel())]})

        for batch in batches:
            for at in range(0, len(batch), tile_rows):
                held.append(batch.iloc[at : at + tile_rows])
                count += len(held[-1])
                if count >= tile_rows:
                    yield tile()
                    held, count = [], 0
        if held:
            yield tile()

    parts = max(1, math.ceil(rows.count() / tile_rows))
    # The id comes last, so that equal vectors can lie in several tiles.
    laid = rows.repartitionByRange(parts, "label", F.col("vector")[0], "vec_id")
    laid.mapInPandas(tiles, TILE_TYPE).write.parquet(folder)
    return rows.sparkSession.read.schema(TILE_TYPE).parquet(folder)


def _search(index: DataFrame, size: int, queries: list[tuple], bests: dict[int, list[Best]], same_label: bool) -> DataFrame:
    """The rows that `bests` ask for, from all tiles: `anchor_id`, `window` (place in its list), `row_id`, `score` and `rank`."""
    sent = index.sparkSession.sparkContext.broadcast((queries, {own: [(b.size, b.least, b.most) for b in x] for own, x in bests.items()}))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, asked = sent.value
        own_bests = {own: [Best(*b) for b in x] for own, x in asked.items() if x}
        for tile in (tile for batch in batches for tile in batch.itertuples()):
            vectors = _exact(values_of(tile.vectors, np.int64).reshape(-1, size))
            tree = Tree(values_of(tile.ids, np.int64), values_of(tile.labels, np.int64), vectors)
            for own, label, query in queries:
                if own in own_bests:
                    tree.search(query, label, same_label, own, own_bests[own])
        found = [(own, w, i, int(-score)) for own, x in own_bests.items() for w, best in enumerate(x) for score, i in best.rows]
        yield pd.DataFrame(found, columns=["anchor_id", "window", "row_id", "score"])

    found = index.mapInPandas(search, "anchor_id long, window int, row_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    wanted = max((b.size for x in bests.values() for b in x), default=0)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: float = 256.0,
    vec_id: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of other labels within a score window.

    Entries are read in steps of 1 / `scale`; scores are inner products of these
    whole numbers. Higher scores come first, then smaller ids. An anchor's
    positives are its first `positives` rows with the same label and another id.
    Negatives score from `window[0]` to `window[1]` percent of the positive.

    Rows without an id, a label or a complete finite vector of the usual length
    take no part. Ids should be unique: repeated rows count each time, but only
    the first of equal ids (by label, then vector) is an anchor. Anchors without
    positives, and positives without negatives, are absent.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`,
    `positive_score` and `negative_score`.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(f"`{vec_id}`").cast("long").alias("vec_id"),
        F.when(F.col(f"`{label}`").isNotNull(), F.xxhash64(F.col(f"`{label}`"))).alias("label"),
        whole_numbers(F.col(f"`{vector}`"), scale).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("vec_id is not null and label is not null")
    rows, size = complete_vectors(rows)
    folder = run_folder(spark, "hard-negatives")
    index = build_index(rows.drop("anchor"), max(size, 1), f"{folder}/tiles")
    asked = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    asked.write.parquet(f"{folder}/anchors")
    asked = spark.read.schema(asked.schema).parquet(f"{folder}/anchors")
    blocks = math.ceil(asked.count() * size / ANCHOR_NUMBERS)
    for block in range(blocks):
        anchors = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        entries = anchors["vector"].combine_chunks().flatten().to_numpy()
        queries = list(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), _exact(entries.reshape(-1, size))))
        nearest = _search(index, size, queries, {own: [Best(positives)] for own, _, _ in queries}, same_label=True)
        # At most `positives` rows for each anchor of the block.
        pairs = nearest.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")).toArrow()
        windows: dict[int, list[Best]] = {own: [] for own, _, _ in queries}
        numbers: dict[tuple[int, int], int] = {}
        for own, score in zip(pairs["anchor_id"].to_pylist(), pairs["positive_score"].to_pylist()):
            if (own, score) not in numbers:
                numbers[own, score] = len(windows[own])
                windows[own].append(Best(negatives, -(-window[0] * score // 100), window[1] * score // 100))
        which = [numbers[x] for x in zip(pairs["anchor_id"].to_pylist(), pairs["positive_score"].to_pylist())]
        chosen = spark.createDataFrame(pairs.append_column("window", pa.array(which, pa.int32())))
        hard = _search(index, size, queries, windows, same_label=False)
        hard.join(chosen, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(FOUND_TYPE).parquet(f"{folder}/found") if blocks else spark.createDataFrame([], FOUND_TYPE)
