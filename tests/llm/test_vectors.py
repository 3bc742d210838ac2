"""Whitening and hard negatives against plain numpy, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlscope.llm import hard_negatives, vectors, whitening

SCHEMA = "vec_id long, vector array<double>, label string, n string, rank string"


def rows_of(seed: int, count: int, size: int = 6):
    """Random vectors around a few centres, a third of them equal, and rows that can't be used."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(4, size))
    out = []
    for i in range(count):
        label = int(pick.integers(4))
        entries = centres[0] if i % 3 == 0 else centres[label] + pick.normal(size=size) / 3
        out.append((i, [float(x) for x in entries], f"l{label}", "n", "r"))
    odd = [None, [], [1.0] * (size - 1), [float("nan")] * size, [None] * size, [float("inf")] * size]
    out += [(count + i, v, "l1", "n", "r") for i, v in enumerate(odd)]
    return out + [(count + 50, [0.5] * size, None, "n", "r")]


def usable(rows, size: int = 6):
    return [r for r in rows if r[1] and len(r[1]) == size and all(x is not None and np.isfinite(x) for x in r[1])]


def test_whitened_components_equal_plain_numpy(spark):
    rows = rows_of(1, 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    df = df.withColumn("vector", F.transform(vectors.whole_numbers(F.col("vector"), 64), lambda x: x + 1_000_000))
    got = whitening.whiten(df, components=4).toPandas()
    kept = usable(rows)
    whole = np.floor(64 * np.array([r[1] for r in kept])).astype(np.int64) + 1_000_000
    count, sums = len(whole), whole.sum(axis=0)
    assert len(got) == 4 * count and (got.n == count).all()
    centred = whole - sums / count
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    white = got.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in kept]].to_numpy()
    for i in range(4):
        want = centred @ directions[:, -1 - i] / np.sqrt(values[-1 - i])
        assert min(abs(white[:, i] - want).max(), abs(white[:, i] + want).max()) < 1e-7
    assert abs(white.T @ white / count - np.eye(4)).max() == pytest.approx(got.identity_error[0], abs=1e-12)
    assert got.groupby("component").explained.first().tolist() == pytest.approx((values[::-1][:4] / values.sum()).tolist())
    first = got[got.component == 1].set_index("vec_id").deviation
    assert first.loc[[r[0] for r in kept]].tolist() == ((count * whole - sums) ** 2).sum(axis=1).tolist()


def test_whitening_large_numbers_and_flat_directions(spark):
    big = 1 << 38
    df = spark.createDataFrame([(1, [big, 7]), (2, [-big, 7]), (2, [-big, 7])], "vec_id int, vector array<long>")
    got = sorted((r.vec_id, r.component, r.deviation, r.whitened and round(abs(r.whitened), 9), r.explained) for r in whitening.whiten(df).collect())
    assert got[:2] == [(1, 1, None, round(2**0.5, 9), 1.0), (1, 2, None, None, 0.0)]
    assert len(got) == 6
    empty = whitening.whiten(df.limit(0))
    assert empty.collect() == [] and empty.columns[-1] == "identity_error"


def plain_negatives(rows, positives, negatives, low, high, scale):
    kept = [(r[0], r[2], np.floor(scale * np.array(r[1])).astype(int)) for r in usable(rows) if r[2] is not None]
    out = []
    for own, label, query in kept:
        if own % 10 == 0:
            scored = sorted((-int(v @ query), i, other) for i, other, v in kept if i != own)
            for p, i, _ in [x for x in scored if x[2] == label][:positives]:
                fit = [x for x in scored if x[2] != label and low * -p <= 100 * -x[0] <= high * -p]
                out += [(own, i, n, x[1], -p, -x[0]) for n, x in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile, page, block", [(1 << 20, 256, 1 << 20), (240, 5, 60)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, tile, page, block):
    for name, value in (("TILE_NUMBERS", tile), ("PAGE_ROWS", page), ("ANCHOR_NUMBERS", block)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = rows_of(2, 400)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 3, 4, 30, 90, 256)


def test_hard_negatives_odd_tables(spark):
    df = spark.createDataFrame([(10, [1.0, 0.0], "a"), (10, [1.0, 0.0], "a"), (11, [1.0, 0.5], "a"), (12, [0.5, 0.0], "b"), (12, [0.5, 0.0], "b")], "vec_id int, vector array<float>, label string")
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") == 10, scale=2).collect()
    assert sorted(map(tuple, got)) == [(10, 11, 1, 12, 4, 2), (10, 11, 2, 12, 4, 2)]
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(df, F.lit(None).cast("boolean")).collect() == []


def test_boxes_spare_most_pages():
    """A search opens only pages whose box can hold a better row."""
    pick = np.random.default_rng(0)
    points = pick.uniform(-1000, 1000, (20_000, 2)).round()
    tree = hard_negatives.Tree(np.arange(len(points)), np.zeros(len(points), np.int64), points)
    offered = []

    class Counting(hard_negatives.Best):
        def offer(self, scores, ids):
            offered.append(len(scores))
            super().offer(scores, ids)

    best = Counting(5)
    tree.search(np.array([3.0, 1.0]), 0, True, -1, [best])
    scores = points @ [3.0, 1.0]
    assert [-s for s, _ in best.rows] == sorted(scores.tolist(), reverse=True)[:5]
    assert sum(offered) < len(points) / 10
