"""Operators against plain Python on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crawlscope.llm import exact_dedup, language_id, packing, pii, row_numbers, sentencepiece_bpe, similarity_join, substring_dedup, syncmers, toxicity, url_filters
from crawlscope.session import run_folder

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ra", "vi", "go", "pe")]
SCHEMA = "doc_id long, text string, size int, spans string, host string"


def texts(seed: int, count: int = 60) -> list[str | None]:
    """Random texts with copies, near copies and shared passages, and odd ones."""
    pick = random.Random(seed)
    out: list[str | None] = [None, "", " \n\t", "one", "ONE", "é" * 50, "a b c", "x " * 3000]
    passage = " ".join(pick.choices(WORDS, k=30))
    for _ in range(count):
        words = pick.choices(WORDS, k=pick.randint(1, 120))
        out.append(" ".join(words))
        near = list(words)
        near[pick.randrange(len(near))] = "changed"
        out += [" ".join(near), " ".join(words[:40]) + "\n" + passage, out[-1].upper()]
    return out


def frame(spark, values):
    rows = [(i, t, 1, "s", "h") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def stored(spark, df, name):
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_exact_copies_across_batches(spark):
    values, folder = texts(1), run_folder(spark, "index")
    docs = stored(spark, frame(spark, values), "copies")
    got = {r.doc_id: r for r in exact_dedup.mark_duplicates(docs, exact_dedup.DigestIndex(spark, folder, 4)).collect()}
    for i, text in enumerate(values):
        same = [j for j, other in enumerate(values) if lower(other) == lower(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
    # The next session knows the first batch's texts; a repeated new row stays once.
    later = spark.createDataFrame([(500, "KARA new"), (500, "KARA new"), (501, "one"), (None, "other")], "doc_id long, text string")
    left = exact_dedup.drop_duplicates(stored(spark, later, "later"), exact_dedup.DigestIndex(spark, folder, 4)).collect()
    assert sorted(r.text for r in left) == ["KARA new", "other"]


def test_links_match_all_pairs(spark):
    values = texts(2)
    docs = stored(spark, frame(spark, values), "links")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.link_similar(docs, n=4, percent=85).collect()}
    sets = []
    for text in values:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:  # labels sink to the smallest id that is reached
        before = list(root)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("tile", [1 << 20, 4_000])
def test_a_family_is_connected_without_all_its_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(similarity_join, "TILE", tile)
    pick = np.random.default_rng(5)
    base, other = pick.integers(0, 1 << 62, (2, 300)).astype(np.uint64)
    sets = [np.sort(np.append(common, pick.integers(0, 1 << 62, own).astype(np.uint64))) for common, own in [(base, 5)] * 40 + [(other, 5)] * 20 + [(base, 100)] * 10]
    members = spark.createDataFrame([(1, i, i, len(s)) for i, s in enumerate(sets)], "family long, set long, component long, size long")
    grams = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "set long, grams binary")
    links = similarity_join.missing_links(members, grams, percent=80).collect()
    reached = {0, 40}
    for _ in sets:
        reached |= {x for pair in links if reached & {pair.a, pair.b} for x in pair}
    assert reached == set(range(60))
    assert all((a < 40) == (b < 40) for a, b in links)
    assert len(links) == 58 if tile > 4_000 else len(links) < 400  # of 970 linked pairs


def test_each_text_is_judged_once(spark):
    docs = frame(spark, ["the cat and the dog", "der Hund und die Katze"]).withColumn("lang", F.when(F.col("doc_id") == 0, "en").otherwise("de"))
    plan = corpus_pipeline.identify_language(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.fixture
def recut(spark, monkeypatch):
    """Makes Spark cut files anew after a function has run, as it does when an executor comes or goes."""
    name = "spark.sql.files.maxPartitionBytes"

    def after(module, function):
        run = getattr(module, function)

        def wrapped(*args, **more):
            out = run(*args, **more)
            spark.conf.set(name, "128m")
            return out

        monkeypatch.setattr(module, function, wrapped)

    spark.conf.set(name, "2k")
    yield after
    spark.conf.unset(name)


def in_row_groups(spark, values, name):
    """One file that can be read in many parts."""
    path = run_folder(spark, name)
    rows = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").coalesce(1).sortWithinPartitions("doc_id")
    rows.write.option("parquet.block.size", 2048).option("parquet.block.size.row.check.min", 10).option("parquet.page.size.row.check.min", 10).parquet(path)
    return spark.read.parquet(path)


def test_rows_keep_their_numbers_when_files_are_cut_anew(spark, recut):
    docs = in_row_groups(spark, [f"{i} " + " ".join(texts(8)[9:12]) for i in range(2000)], "cut")
    assert docs.rdd.getNumPartitions() > 1
    before = {r.doc_id: r._row for r in row_numbers.number_rows(docs.select("doc_id")).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert before == {r.doc_id: r._row for r in row_numbers.number_rows(docs.select("doc_id")).collect()}
    assert len(set(before.values())) == 2000


def test_links_hold_when_files_are_cut_anew(spark, recut):
    docs = in_row_groups(spark, [" ".join(f"{w}{i // 2}" for w in WORDS) for i in range(2000)], "cut-links")
    recut(similarity_join, "connected_components")
    got = {r.doc_id: r.component_id for r in similarity_join.link_similar(docs).collect()}
    assert got == {i: i // 2 * 2 for i in range(2000)}


def test_copies_are_dropped_when_files_are_cut_anew(spark, recut):
    docs = in_row_groups(spark, [" ".join(f"{w}{i // 2}" for w in WORDS) for i in range(2000)], "cut-copies")
    recut(exact_dedup.DigestIndex, "add")
    left = exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex(spark, run_folder(spark, "cut-index"), 4))
    assert sorted(r.doc_id for r in left.collect()) == list(range(1, 2000, 2))


def test_near_copies_are_dropped_when_files_are_cut_anew(spark, recut):
    docs = in_row_groups(spark, [" ".join(f"{w}{i // 2}" for w in WORDS * 3) + " end" * (i % 2) for i in range(1000)], "cut-near")
    recut(similarity_join, "connected_components")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == list(range(0, 1000, 2))


def test_repeated_windows_match_a_plain_search(spark):
    values = texts(3)
    docs = stored(spark, frame(spark, values), "repeats")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(docs, window=20).collect()}
    seen = set()
    for i, text in enumerate(values):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            if run in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(run)
        kept = " ".join(w for w, c in zip(words, covered) if not c)
        assert got[i] == (len(words), sum(covered), kept), i


def test_sentencepiece_matches_the_library():
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library, own, pick = SentencePieceProcessor(model_proto=model), sentencepiece_bpe.Encoder(sentencepiece_bpe.Vocabulary(model)), random.Random(4)
    odd = ["".join(pick.choices(" \n\tabetho.é日😀\0▁<0x41>\r", k=pick.randint(0, 40))) for _ in range(500)]
    for text in [*odd, *(t or "" for t in texts(4)), *(" " * n for n in range(40))]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())


def test_sentencepiece_columns(spark):
    from sentencepiece import SentencePieceProcessor

    model, values = tokenizer_file("piece_bpe_32k.model"), [*texts(7, 10), "é日😀\0▁", "x" * 100_000]
    library, docs = SentencePieceProcessor(model_proto=model), frame(spark, values)
    ids = sentencepiece_bpe.encode(docs, F.col("text"), model)
    coded = docs.select("doc_id", ids.alias("ids"), sentencepiece_bpe.round_trip_digests(docs, F.col("text"), model).alias("d"))
    for r in coded.withColumn("back", sentencepiece_bpe.decode(docs, F.col("ids"), model)).collect():
        want = library.encode(values[r.doc_id] or "")
        assert r.ids == want and r.back == library.decode(want)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, want)), r.back)]
        assert tuple(r.d) == (len(want), *digests)


def test_short_texts_are_judged_in_small_lots():
    lots = list(language_id._pieces(["word " * 1000] * 500 + [None, "long " * 300_000]))
    assert max(len(text) for _, lot in lots for text in lot) == language_id.CHUNK
    assert all(len(lot) == 1 or sum(map(len, lot)) <= 100_000 for _, lot in lots)
    assert [row for rows, _ in lots for row in rows] == [*range(500), 501, 501]


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    values, model = texts(5), tokenizer_file("word_bpe_49k.json").decode()
    pieces = packing.pack_documents(frame(spark, values), model).toPandas()
    tokenizer = Tokenizer.from_str(model)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids, at = np.array([*tokenizer.encode(values[doc_id] or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in own.itertuples():
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert pieces["doc_id"].nunique() == len(values)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= sequence["window"].iloc[0]


def test_words_are_encoded_once_in_all_their_forms(monkeypatch):
    import tokenizers

    model, encoded = tokenizer_file("word_bpe_49k.json").decode(), []
    whole = tokenizers.Tokenizer.from_str(model)

    class Recorder:
        """Notes every word that the tokenizer is given."""

        from_str = classmethod(lambda cls, _: cls())

        def __getattr__(self, name):
            return getattr(whole, name)

        def encode(self, text, **options):
            encoded.extend(text.split())
            return whole.encode(text, **options)

        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return whole.encode_batch_fast(words, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorder)
    encode = packing.word_tokenizer(model, 2)
    # Made-up texts; some hold the names of special tokens, or accents that join their letter.
    for text in ["Harbour harbour, HARBOUR. harbour?!", "it's IT'S. dogs' 1,000. x_. (a).", "a<|endoftext|>. b", "<|ENDOFTEXT|>.",
                 "H\u0331. h\u0331. J\u030c, I\u0307. \u0130. \u0958.", "\u00c9t\u00e9. \u00e9t\u00e9\tx\n\u0301a  b ", "\u0301 \u0308. \0 \0.", ""]:
        want = [*whole.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(encode(text), "<u4").tolist() == want, text
    assert sum("harbour" in word.lower() for word in encoded) == 1


@pytest.mark.parametrize("histogram", [{2500: 9}, {1: 5000, 4000: 3}, {700: 11, 90: 2}, {}])
def test_plan_places_every_rest(histogram):
    slots, sequences = packing.plan(histogram)
    placed = {}
    for s in slots.itertuples():
        placed[s.rest] = placed.get(s.rest, 0) + s.count * s.length
        assert s.offset + s.each * s.length <= s.window
    assert placed == {rest: rest * count for rest, count in histogram.items()}
    assert (sequences == 0) == (not histogram)


def test_personal_data(spark):
    text = "é a@b.co c_d@e.fr 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111 1111 1111 x 4111111111111112 +1 (555) 010-0199 DE89 3704 0044 0532 0130 00"
    docs = frame(spark, [text, None, "", "plain", "1 " * 5000])
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert got[0] == [
        ("email", "a@b.co"), ("email", "c_d@e.fr"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-0199"), ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    assert all(not got[i] for i in range(1, 5))
    spans = pii.find_personal_data(docs).where("doc_id = 0").first().spans
    assert all(text[s.start : s.stop] == s.value for s in spans)
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[0].startswith("é [email] [email] [ip].[ip] 999.1.1.1, [card] x 41") and masked[1] is None and masked[3] == "plain"


def test_local_phone_numbers_need_context(spark):
    # Numbers made up for the test.
    cases = {
        "Call (555) 010-0199 now": ["(555) 010-0199"], "Part 555-010-0199 fits": [], "tel. 030 1234 5678": ["030 1234 5678"],
        "call 4111 1111 1111 1112 x": [], "phone +1 555 010 0199": [], "tel 555 010 0199 or " + "far " * 20 + "555 010 0198": ["555 010 0199"],
    }
    docs = frame(spark, list(cases))
    found = {r.text: [s.value for s in r.spans if s.kind == "local_phone"] for r in pii.find_personal_data(docs).collect()}
    assert found == cases
    for r in pii.mask_personal_data(docs).collect():
        text = list(cases)[r.doc_id]
        for value in cases[text]:
            text = text.replace(value, "[local_phone]")
        assert r.text == text.replace("+1 555 010 0199", "[phone]")


def test_personal_data_equals_a_plain_search(spark):
    pick = random.Random(11)
    cases = ["".join(pick.choices(["1", "23", "4111", " ", ".", "-", "+", "(", ")", "@", "a.b", "é", "\n", "199"], k=pick.randint(0, 60))) for _ in range(3000)]

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    for r in pii.find_personal_data(frame(spark, cases)).collect():
        want = [(m.start(), rank, m.end()) for rank, (p, valid) in enumerate(plain.values()) for m in re.finditer(p, r.text) if valid(m[0])]
        assert [(s.start, s.rank, s.stop) for s in r.spans if s.kind in plain] == sorted(want), r.text


def test_columns_with_the_names_of_inner_ones_stay(spark):
    names = ["batch", "Digest", "keep_row", "_row", "_starts", "_kept", "_email", "_scope_host", "_id", "_judged"]
    table = frame(spark, ["one two", "one two", "http://a.com/x"]).select("doc_id", "text", *[F.lit(n).alias(n) for n in names], F.lit("old").alias("Spans"), F.lit("old").alias("Path"))
    docs = stored(spark, table, "clashes")
    index = [exact_dedup.DigestIndex(spark, run_folder(spark, "clash-index"), 4) for _ in range(2)]
    rules = spark.createDataFrame([("a.com", "/", "block")], "host string, path string, verdict string")
    results = {
        "mark": exact_dedup.mark_duplicates(docs, index[0]), "drop": exact_dedup.drop_duplicates(docs, index[1]),
        "links": similarity_join.link_similar(docs), "repeats": substring_dedup.remove_repeats(docs), "find": pii.find_personal_data(docs),
        "mask": pii.mask_personal_data(docs), "urls": url_filters.judge_urls(docs, rules, url="text"), "near": corpus_pipeline.drop_near_copies(spark, docs, ""),
        "language": corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit("en")), ""),
    }
    for name, result in results.items():
        rows = result.collect()
        assert rows and all(r[n] == n for r in rows for n in names), name
        lower_case = [c.lower() for c in result.columns]
        assert len(set(lower_case)) == len(lower_case), name


def test_credentials_in_every_notation(spark):
    value = "0123456789abcdef0123456789abcdef01234567"  # made up for the test, as are the texts around it
    found = [f'token = "{value}"', f"TOKEN='{value.upper()}'", f'"apikey": "{value}"', f"Password:\t{value}", f"mysecret={value}"]
    docs = frame(spark, [f"so {f} on" for f in found] + ["the token = short1", "secret: internationalisation", f"token {value}"])
    spans = {r.doc_id: [s.value for s in r.spans if s.kind == "credential"] for r in pii.find_personal_data(docs).collect()}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    for i, text in enumerate(found):
        text = text.removeprefix('"')
        assert spans[i] == [text] and masked[i].endswith("[credential] on") and value not in masked[i].lower()
    assert not spans[5] and not spans[6]


def test_span_positions_in_long_texts(spark):
    text = "a@b.co, " * 700
    spans = pii.find_personal_data(frame(spark, [text])).first().spans
    assert [s.start for s in spans] == list(range(0, 8 * 700, 8))


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("b.net", "", "block"), (None, "/", "block")]
    urls = {
        "http://A.com/x/1": "a.com/x/", "https://www.a.com/x/?q": "www.a.com/x/", "http://m.a.com/y": "com/", "http://b.net": "b.net",
        "http://xb.net/": None, "http://a.com": None, "no scheme": None, None: None, "http://a.com#/x/": None,
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    got = {r.url: r for r in url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert {u: r.rule for u, r in got.items()} == urls
    assert got["http://A.com/x/1"].verdict == "block" and got[None].host == "" and got["no scheme"].verdict == "allow"


def test_fingerprints(spark):
    words = random.Random(6).choices([f"w{i}" for i in range(3000)], k=400)
    cases = [" ".join(words), " ".join(words[:300] + ["new"] * 100), " ".join(reversed(words)), "", None, "two words", " ".join(words)]
    prints = frame(spark, cases).select("doc_id", syncmers.fingerprint(F.col("text")).alias("p")).cache()
    pairs = prints.alias("a").join(prints.select(F.col("doc_id").alias("other"), F.col("p").alias("q")))
    near = {(r.doc_id, r.other): r.near for r in pairs.select("doc_id", "other", syncmers.likeness(F.col("p"), F.col("q")).alias("near")).collect()}
    assert near[0, 6] == 1 and near[3, 4] == 1 and near[5, 5] == 1 and near[0, 3] == 0
    assert near[0, 1] > 0.5 and near[0, 2] < 0.05


def likenesses(spark, pairs):
    pairs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    near = syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b")))
    return [r.near for r in pairs.select("i", near.alias("near")).orderBy("i").collect()]


def test_long_texts_keep_the_anchors_of_their_passages(spark):
    words = random.Random(9).choices([f"w{i}" for i in range(3000)], k=20_000)
    passage, text = " ".join(words[9_000:9_400]), " ".join(words)
    one = frame(spark, [text, passage]).select("doc_id", syncmers.fingerprint(F.col("text")).alias("p"))
    hashes = {r.doc_id: {a >> syncmers.PLACE_BITS + 1 for a in r.p} for r in one.collect()}
    assert len(hashes[1]) > 100 and hashes[1] <= hashes[0]
    near = likenesses(spark, [(text, passage), (text, " ".join(words[:15_000] + ["new"] * 5_000))])
    assert 0.015 < near[0] < 0.025 and 0.7 < near[1] < 0.8


def test_short_and_unspaced_texts_survive_an_edit(spark):
    pick = random.Random(10)
    cases = ["only six words are in here", "短い文章でも最後だけが変わった場合は似ている", "".join(pick.choices("0123456789abcdef", k=4000)),
             "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(3000))]
    edited = [t[: len(t) - len(t) // 4] + "zyxw" * (len(t) // 16) for t in cases]
    assert all(near > 0.4 for near in likenesses(spark, zip(cases, edited)))
    assert all(near < 0.1 for near in likenesses(spark, zip(cases, [*cases[1:], cases[0]])))


def test_languages_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.train(docs.where("doc_id % 5 <> 0"))
    judged = docs.where("doc_id % 5 = 0").select("lang", language_id.predict(docs, model, F.col("text")).alias("j"))
    assert judged.agg(F.avg((F.col("lang") == F.col("j.lang_pred")).cast("int"))).first()[0] > 0.95
    odd = frame(spark, [None, "", "123 !"]).select(language_id.predict(docs, model, F.col("text")).alias("j")).collect()
    assert all(r.j.lang_pred == "und" and r.j.score == 0 for r in odd)


def test_texts_without_any_label_stay(spark):
    docs = frame(spark, ["some words", "été", "語", "", None, "12 !"]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {0, 1, 2}


def test_toxicity_chain(spark):
    pick = random.Random(7)
    rows = []
    for i in range(300):
        bad = i % 3 == 0
        rows.append((i, " ".join(pick.choices(WORDS, k=30) + (["nasty", "vile"] if bad else [])), int(bad), int(bad and i % 2 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, rude int, severe int")
    chain = toxicity.train(labelled.where("doc_id < 200"), ["rude", "severe"])
    got = toxicity.predict(labelled.where("doc_id >= 200"), chain).collect()
    assert all((r.p_rude > 0.5) == (r.rude == 1) for r in got)
    assert toxicity.predict(frame(spark, [None, ""]), chain).count() == 2


def test_empty_tables(spark):
    none = frame(spark, []).select("doc_id", "text")
    assert similarity_join.link_similar(none).count() == substring_dedup.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json").decode()).count() == 0
    assert exact_dedup.mark_duplicates(none, exact_dedup.DigestIndex(spark, run_folder(spark, "none"))).count() == 0
    assert pii.find_personal_data(none).count() == 0 and not language_id.train(none.withColumn("lang", F.lit("x"))).languages
    assert toxicity.predict(none, toxicity.train(none.withColumn("bad", F.lit(1)), ["bad"])).count() == 0


@pytest.mark.parametrize("words", [0, 1 << 20])
def test_dropped_rows_are_left_out_without_moving_texts(spark, monkeypatch, words):
    monkeypatch.setattr(row_numbers, "BROADCAST_WORDS", words)
    docs = stored(spark, spark.range(1000).select("id", F.col("id").cast("string").alias("text")).repartition(3), "left-out")
    numbered = row_numbers.number_rows(docs)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = row_numbers.leave_out(numbered, numbered.where("id % 3 = 0").select("_row"))
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in left.collect()) == [i for i in range(1000) if i % 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ("SortMergeJoin" in plan) == (not words)


def test_digest_index_has_one_file_a_bucket(spark):
    folder = run_folder(spark, "bucket-files")
    index = exact_dedup.DigestIndex(spark, folder, 4)
    groups = spark.range(2000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"), F.col("id").alias("keep_id"), F.col("id").alias("keep_row"))
    index.add(groups.repartition(7), "first")
    assert index.rows().select("_metadata.file_path").distinct().count() == 4
    assert index.rows().count() == 2000
