"""Text probabilities against a plain n-gram model, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlscope.llm import language_model


def plain_scores(texts, learn, strengths):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["<end>"] for t in texts]
    counts = Counter(tuple(x[i : i + n]) for x, taught in zip(tokens, learn) if taught for n in range(1, 5) for i in range(len(x) - n + 1))
    total = sum(c for k, c in counts.items() if len(k) == 1)
    vocabulary = sum(len(k) == 1 for k in counts)

    def chance(before, word):
        if not before:
            return (counts[(word,)] + 1) / (total + vocabulary + 1)
        strength = strengths[len(before) - 1]
        return (counts[(*before, word)] + strength * chance(before[1:], word)) / (counts[before] + strength)

    out = []
    for x in tokens:
        context = [tuple(x[max(0, i - len(strengths)) : i]) for i in range(len(x))]
        out.append(
            (
                len(x),
                sum(counts[(w,)] > 0 for w in x),
                total,
                sum(math.log10(chance((), w)) for w in x),
                sum(math.log10(chance(c, w)) for c, w in zip(context, x)),
            )
        )
    return out


@pytest.mark.parametrize("strengths", [(), (5.0,), (20.0, 2.0), (9.0, 3.0, 1.0)])
def test_scores_equal_a_plain_model(spark, monkeypatch, strengths):
    monkeypatch.setattr(language_model, "LOT_BYTES", 700)
    monkeypatch.setattr(language_model, "GROUP_NGRAMS", 900)
    pick = random.Random(3)
    texts = [None, "", " \n", "ONE two One TWO", "é" * 40, "only-here", "a b " * 2000]
    texts += [" ".join(pick.choices("a b c d e f g A B".split(), k=pick.randint(1, 40))) for _ in range(80)]
    texts += [texts[-1]] * 5
    rows = [(i if i != 9 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    got = language_model.score_texts(docs, F.col("doc_id") % 5 != 0, strengths).collect()
    want = plain_scores(texts, [i % 5 != 0 and i != 9 for i in range(len(texts))], strengths)
    assert len(got) == len(texts)
    for r in got:
        i = 9 if r.doc_id is None else r.doc_id
        assert r.learnt == (i % 5 != 0 and i != 9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[i][:3]
        assert (r.base_score, r.score) == pytest.approx(want[i][3:], abs=1e-6)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    got = language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in got) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_no_python_step_for_each_word():
    """Long texts are weighed by a fixed number of statements, not by a loop over their words."""

    def statements(size):
        lines = 0

        def count(frame, event, _):
            nonlocal lines
            lines += event == "line"
            return count

        pick = np.random.default_rng(1)
        words = pick.choice(pick.integers(0, 1 << 63, 50, np.uint64), size)
        ngrams = language_model._ngrams(words, np.array([size]), 3)
        counts = [np.bincount(numbers[numbers >= 0]).astype(float) for _, _, numbers in ngrams]
        before = sys.gettrace()
        sys.settrace(count)
        try:
            weights = language_model.Automaton(ngrams, counts, size, 50, (5.0, 2.0)).weights
        finally:
            sys.settrace(before)
        assert len(weights) == size and (weights < 0).all()
        return lines

    assert statements(100) == statements(10_000)
