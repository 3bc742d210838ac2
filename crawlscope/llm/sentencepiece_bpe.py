"""Encode and decode texts with a SentencePiece BPE vocabulary.

Merging pairs by score, as the vocabulary prescribes, gives every prefix of a
text one encoding, and hence one last token. Going through a text once, an
automaton finds the tokens that end at each position; the last token of the
prefix is the one that is compatible with the last token of the prefix before
it, which means that merging the two tokens' text gives back just these two.
The table of last tokens is then read backwards from the end. The time is
linear in the length of the text, also for texts without any spaces.

No token has a space mark after another character, so words are encoded on
their own and frequent ones are remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
CACHED_WORDS = 300_000
CACHED_PAIRS = 500_000


class Vocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if source.is_byte(i)}
        self.silent = {i for i in ids if source.is_control(i)}
        self.unknown = source.unk_id()
        special = {*self.bytes.values(), *self.silent, self.unknown}
        self.ids = {self.pieces[i]: i for i in ids if i not in special and not source.is_unused(i)}
        self.scores = {piece: source.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids):
            raise ValueError("pieces must have space marks at their start only, and no line feeds")


class Encoder:
    """Encodes and decodes single texts; holds the automaton and what it has learnt of the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.compatible: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.decoded = [piece.replace(SPACE, " ") for piece in vocabulary.pieces]
        self.byte_values = {i: b for b, i in vocabulary.bytes.items()}
        self.odd = np.isin(np.arange(len(self.decoded)), [*self.byte_values, *vocabulary.silent, vocabulary.unknown])

    @cached_property
    def automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for piece in self.vocabulary.ids:
            if len(piece) == 1 or self.merge(piece) == [piece]:  # others can never come out of merging
                automaton.add_word(piece, (self.vocabulary.ids[piece], len(piece)))
        automaton.make_automaton()
        return automaton

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by falling score, leftmost first; only for the few characters of one or two tokens."""
        parts, scores = list(text), self.vocabulary.scores
        while True:
            best = max(
                ((scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores), default=None
            )
            if best is None:
                return parts
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, left: int, right: int) -> bool:
        pieces = self.vocabulary.pieces
        pair = left * len(pieces) + right
        if (known := self.compatible.get(pair)) is None:
            known = self.merge(pieces[left] + pieces[right]) == [pieces[left], pieces[right]]
            if len(self.compatible) < CACHED_PAIRS:
                self.compatible[pair] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        last: list[int | None] = [None] * (len(word) + 1)  # last token of each prefix; None for an unknown character
        for end, (token, length) in self.automaton.iter(word):
            start = end + 1 - length
            if last[end + 1] is None and (not start or last[start] is None or self.follows(last[start], token)):
                last[end + 1] = token
        ids, at, vocabulary = [], len(word), self.vocabulary
        while at:
            if (token := last[at]) is not None:
                ids.append(token)
                at -= len(vocabulary.pieces[token])
            else:
                at -= 1
                found = [vocabulary.bytes.get(b, vocabulary.unknown) for b in word[at].encode("utf-8", "replace")]
                ids += reversed(found)
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        known, out = self.words, []
        for word in WORDS.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                ids = np.array(self.encode_word(word), np.int32).tobytes()
                if len(known) < CACHED_WORDS and len(word) <= 64:
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        v, decoded = self.vocabulary, self.decoded
        if not len(ids):
            return ""
        values = self.byte_values
        if not self.odd[ids].any():
            text = "".join([decoded[i] for i in ids.tolist()])
        else:
            out, raw = [], bytearray()
            for i in ids.tolist():
                if i in values:
                    raw.append(values[i])
                    continue
                if raw:
                    out.append(_text(raw))
                    raw = bytearray()
                out.append("" if i in v.silent else " \u2047 " if i == v.unknown else decoded[i])
            text = "".join([*out, _text(raw)])
        return text[1:] if v.pieces[ids[0]].startswith(SPACE) else text


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> Encoder:
    """The encoder of a model file's content; a Python worker keeps what it has learnt from task to task."""
    return Encoder(Vocabulary(model))


def _text(raw: bytearray) -> str:
    """Valid UTF-8 sequences as text, each other byte as one replacement character."""
    out = []
    while raw:
        try:
            return "".join([*out, raw.decode()])
        except UnicodeDecodeError as e:
            out += [raw[: e.start].decode(), "\ufffd"]
            raw = raw[e.start + 1 :]
    return "".join(out)


def encode(docs: DataFrame, text: Column, model: bytes) -> Column:
    """Token ids (array of int) of a text column of `docs`, without begin and end ids.

    `model` is the content of a SentencePiece model file. NULL and empty texts
    have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t if isinstance(t, str) else "") for t in texts], dtype=object)

    return ids(text)


def decode(docs: DataFrame, ids: Column, model: bytes) -> Column:
    """Text of a column of token ids; NULL and empty arrays give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(shared.value)
        for rows in batches:
            yield pd.Series([encoder.decode(np.asarray(() if x is None else x, np.int32)) for x in rows], dtype=object)

    return texts(ids)


def round_trip_digests(docs: DataFrame, text: Column, model: bytes) -> Column:
    """For each text the number of its ids, and SHA-256 digests of the ids, in decimals joined by commas, and of the text decoded from them.

    One Python step does it all, so neither ids nor texts travel back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text if isinstance(text, str) else "")
                listed, decoded = ",".join(map(str, ids.tolist())), encoder.decode(ids)
                rows.append((len(ids), *(hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in (listed, decoded))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
