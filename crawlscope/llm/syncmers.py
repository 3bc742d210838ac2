"""Fingerprints of texts by closed syncmers.

A run of `K` tokens is chosen when the smallest hash of its inner token pairs
lies at its first or last place. The choice depends on the run alone, not on
its surroundings, so an edit can only disturb the runs that it touches. All
chosen runs, with their places in the text, make the fingerprint, so a passage
has as many anchors in a long text as on its own. Two fingerprints are alike
as far as they share anchors that are shifted by about the same distance.

Tokens are words. A word too long to be one, such as a Chinese paragraph or
encoded data, counts as its characters. Short texts have anchors over their
characters too, as few of their runs of words would survive an edit.

All of it is built from Spark's own functions; the work stays in the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlscope.llm.expressions import let, words

K = 5
LONG_WORD = 40  # characters; longer words are taken apart
SHORT_TEXT = 256  # characters up to which a text has anchors over characters too
DRIFT = 100  # tokens by which the shift of an anchor may differ from the middle shift

# An anchor is one number: whether it is over characters, its hash, a free bit and its place.
PLACE_BITS = 24
HASH_BITS = 37
OVER_CHARACTERS = 1 << (HASH_BITS + PLACE_BITS + 1)
LAST_PLACE = (1 << PLACE_BITS) - 1


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE_BITS + 1)


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(LAST_PLACE))


def _anchor(value: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(value, 64 - HASH_BITS), PLACE_BITS + 1) + F.least(place, F.lit(LAST_PLACE))


def closed_syncmers(tokens: Column) -> Column:
    """Anchors of an array of tokens, in order of their place; none for fewer than `K`."""

    def choose(hashes: Column) -> Column:
        pairs = F.zip_with(
            F.slice(hashes, F.lit(1), F.size(hashes) - 1),
            F.slice(hashes, F.lit(2), F.size(hashes) - 1),
            lambda a, b: F.xxhash64(a, b),
        )

        def run(p: Column, i: Column) -> Column:
            inner = [F.get(p, i + j) for j in range(K - 1)]
            first, last = inner[0], inner[-1]
            closed = (F.least(*inner[:-1]) >= last) | (F.least(*inner[1:]) >= first)
            return F.when(closed, _anchor(F.xxhash64(*inner), i))

        runs = let(pairs, lambda p: F.filter(F.transform(F.sequence(F.lit(0), F.size(p) - (K - 1)), lambda i: run(p, i)), lambda r: r.isNotNull()))
        return F.when(F.size(hashes) >= K, runs).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(tokens, lambda t: F.xxhash64(t)), choose)


def _tokens(text: Column) -> Column:
    def apart(found: Column) -> Column:
        pieces = F.flatten(F.transform(found, lambda w: F.when(F.length(w) > LONG_WORD, F.split(w, "")).otherwise(F.array(w))))
        return F.when(F.exists(found, lambda w: F.length(w) > LONG_WORD), pieces).otherwise(found)

    return let(words(text), apart)


def fingerprint(text: Column) -> Column:
    """All anchors of a text, each hash once with its first place, in order of hash.

    A text without chosen runs of words, most of them shorter than `K` words,
    has one anchor for its words as a whole; texts without words have none.
    """

    def over_words(tokens: Column) -> Column:
        whole = F.array(_anchor(F.xxhash64(tokens), F.lit(0)))
        return let(
            closed_syncmers(tokens),
            lambda runs: F.when((F.size(runs) > 0) | (F.size(tokens) == 0), runs).otherwise(whole),
        )

    def first_of_each(anchors: Column) -> Column:
        return F.filter(anchors, lambda a, i: (i == 0) | (_hash(a) != _hash(F.get(anchors, i - 1))))

    characters = F.split(F.array_join(words(text), " "), "")
    over_characters = F.transform(closed_syncmers(characters), lambda a: a + F.lit(OVER_CHARACTERS))
    more = F.when(F.length(text) <= SHORT_TEXT, over_characters).otherwise(F.array().cast("array<bigint>"))
    return let(F.sort_array(F.concat(let(_tokens(text), over_words), more)), first_of_each)


def as_text(anchors: Column) -> Column:
    """A fingerprint as text: `hash@place` in hexadecimal and decimal, joined by blanks."""
    return F.array_join(F.transform(anchors, lambda a: F.concat(F.hex(_hash(a)), F.lit("@"), _place(a).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors two texts have in common at a steady shift, 0 to 1.

    Short texts are compared by their characters, all others by their words.
    Two texts without words are alike.
    """

    def compare(both: Column) -> Column:
        short = [F.coalesce(F.get(side, F.size(side) - 1) >= OVER_CHARACTERS, F.lit(False)) for side in (both.x, both.y)]

        def comparable(side: Column) -> Column:
            kept = F.filter(side, lambda r: (r >= OVER_CHARACTERS) == (short[0] & short[1]))
            return F.when(short[0] | short[1], kept).otherwise(side)

        # The free bit tells the sides apart; equal hashes of both become neighbours, the left one first.
        marked = F.transform(comparable(both.y), lambda r: r + F.lit(1 << PLACE_BITS))
        return let(F.sort_array(F.concat(comparable(both.x), marked)), steady)

    def steady(merged: Column) -> Column:
        def shift(r: Column, i: Column) -> Column:
            before = F.get(merged, i - 1)
            return F.when((i > 0) & (_hash(before) == _hash(r)), _place(before) - _place(r))

        def share(shifts: Column) -> Column:
            middle = F.get(shifts, F.floor(F.size(shifts) / 2).cast("int"))
            near = let(middle, lambda m: F.size(F.filter(shifts, lambda d: F.abs(d - m) <= DRIFT)))
            return near / (F.size(merged) - F.size(shifts))

        shifts = F.sort_array(F.filter(F.transform(merged, shift), lambda d: d.isNotNull()))
        return F.when(F.size(merged) == 0, F.lit(1.0)).otherwise(let(shifts, share))

    return let(F.struct(a.alias("x"), b.alias("y")), compare)
