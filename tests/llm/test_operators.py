"""Text preparation against brute force on small tables; all texts, pages and numbers here are made up for the tests.

Every table holds nulls, blanks, repeated rows and columns whose names the
operators use themselves; each operator also runs on an empty table.
"""

import hashlib
import html
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wikipulse.llm import (fingerprints, html_text, language_model, mixing, near_duplicates, packing, personal_data,
                           sharding, vectors, warc)
from wikipulse.sources import storage

WORDS = "the of and river stone light walked under seven green houses when nobody spoke of winter again".split()
SCHEMA = "doc_id long, text string, lang string, source string, length long, slot long, block long, place long, size long"


def _texts() -> list[tuple]:
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))
    base = [make(n) for n in (3, 5, 12, 60, 200, 900, 4000)]
    edited = [" ".join(w for k, w in enumerate(t.split(" ")) if k % 97 != 50) for t in base]
    texts = [*base, *edited, base[3], base[3].upper(), None, "", " \t\n", "é", "one", "x" * 30_000, make(300), make(301)]
    rows = [(k, t, ("en", "de", None)[k % 3], ("a", "a", "b", None)[k % 4]) for k, t in enumerate(texts)]
    return [(*r, -1, -1, -1, -1, -1) for r in [*rows, rows[4], (None, base[2], "en", "a")]]


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shingles(text, width=5):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_pieces_hold_the_tokenizers_ids(docs, no_docs):
    tokenizer = Tokenizer.from_file(_tokenizer())
    placed = packing.pack_pieces(packing.token_pieces(docs, _tokenizer(), 128, with_ids=True), 128).collect()
    got = {}
    for r in sorted(placed, key=lambda r: r.piece):
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length and (r.length == 128 or r.start + r.length >= r.start)
        got.setdefault((r.doc_id, r.piece), []).append(bytes(r.ids))
    for doc_id, text in {(r[0], r[1]) for r in ROWS}:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        for piece, at in enumerate(range(0, len(ids), 512)):
            assert ids[at : at + 512] in got[doc_id, piece]
    for number in {r.sequence_id for r in placed}:
        at = 0
        for r in sorted((r for r in placed if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128
    assert packing.packed_documents(no_docs).count() == 0


def test_best_fit_closes_the_fullest_first():
    packer = packing.BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 4, 8, 9, 3)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (4, 0)]
    assert packer.place(2) == (2, 8)  # sequence 3, the fullest, had to close for sequence 4


def test_sequences_are_assembled(docs):
    placed = packing.pack_pieces(packing.token_pieces(docs, _tokenizer(), 256, with_ids=True), 256)
    assert all(len(r.ids) == 4 * r.length <= 1024 for r in packing.assemble_sequences(placed).collect())


def test_fingerprints(docs, no_docs):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    texts = {r[0]: r[1] or "" for r in ROWS if r[0] is not None}
    for k, text in texts.items():
        after = texts[(k - 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, rows[k].near_edited), (after, rows[k].near_next)):
            a, b = _shingles(text.lower()), _shingles(other.lower())
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
    assert rows[3].fingerprint == rows[14].fingerprint
    assert fingerprints.edited_fingerprints(docs).count() == len(ROWS)
    assert fingerprints.edited_fingerprints(no_docs).count() == 0


@pytest.mark.parametrize("rows_per_block", [512, 2, 1])
def test_following_documents_of_widely_spread_ids(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(fingerprints, "_ROWS_PER_BLOCK", rows_per_block)
    ids = [-(2**63), 2**63 - 1, -9 * 10**18, 9 * 10**18, *range(300)]
    texts = {k: f"text number {n} of {n * 7} words in all" for n, k in enumerate(ids)}
    rows = fingerprints.edited_fingerprints(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    after = dict(zip(sorted(ids, reverse=True), [*sorted(ids, reverse=True)[1:], max(ids)]))
    assert len(rows) == len(ids)
    for r in rows:
        text, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + texts[after[r.doc_id]][:half]).encode()).hexdigest()


@pytest.mark.parametrize("text", ["İ!", "İ, İ.", "DİN! diN?"])
def test_marks_after_letters_that_grow_in_lower_case(spark, text):
    ids = [*Tokenizer.from_file(_tokenizer()).encode(text, add_special_tokens=False).ids, 0]
    found = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), _tokenizer(), with_ids=True).first()
    assert np.frombuffer(found.ids, "<u4").tolist() == ids


def test_sketches_of_parts_merge(spark):
    words = [f"w{k}" for k in range(3000)]
    parts = spark.createDataFrame([("d", " ".join(words[a : a + 1004])) for a in (0, 1000, 1996)], "doc string, text string")
    whole = fingerprints.with_sketch(spark.createDataFrame([(" ".join(words),)], "text string"), "text", "s")
    merged = fingerprints.merge_sketches(fingerprints.with_sketch(parts, "text", "s"), "doc", "s")
    assert sorted(r.hash for r in merged.collect()) == whole.first().s
    assert abs(whole.select(fingerprints.distinct_shingles(F.col("s"))).first()[0] / 2996 - 1) < 0.2


def _groups(sets, percent=75):
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = label[a], label[b]
                label = {k: min(x, y) if v in (x, y) else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("block", [2048, 4])
def test_near_duplicates(docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # 4: families spread over several blocks
    monkeypatch.setattr(near_duplicates, "PIVOTS", min(block, 2))
    sets = {r[0]: _shingles(r[1]) for r in ROWS if r[0] is not None}
    expected = _groups(sets)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
        else:
            assert r.kept
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_family_is_joined_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    rng = random.Random(2)
    words = [f"w{k}" for k in range(120)]
    texts = [" ".join(w for k, w in enumerate(words) if k not in rng.sample(range(120), n % 5)) for n in range(60)]
    expected = _groups({k: _shingles(t) for k, t in enumerate(texts)})
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()} == expected


def test_archives_round_trip(spark):
    rows = [(5, "http://a.example/x y", "<p>" + "same " * 40), (3, None, "<p>" + "same " * 40), (9, "u\r\nX: 1", "<p>" + "same " * 40), (1, "a", None), (2, "a", ""), (4, "é", "short"), (6, "é", "short"),
            (None, "n", "text " * 60), (7, "b", "é" * 70_000), (7, "b", "é" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()), key=str)
    data = lambda h: (h or "").encode()
    expected = sorted(((i or 0, len(data(h)), hashlib.sha256(data(h)).hexdigest(), *(("revisit", 3) if i in (5, 9) else ("response", None))) for i, _, h in rows), key=str)
    assert got == expected
    assert warc.archived_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("damage", [lambda f: f[:-9], lambda f: re.sub(rb"(\d+)(\r\n\r\nHTTP)", rb"1\1\2", f), lambda f: f.replace(b"WARC-Date", b"WARC-Dote")])
def test_damaged_archives_are_refused(damage, tmp_path):
    good = warc.record("revisit", 1, "u", b"ab", hashlib.sha256(b"ab").hexdigest(), 2, "2026-01-01T00:00:00Z")
    dictionary = zstandard.train_dictionary(1024, [os.urandom(30) + b"WARC/1.1 words " * 9 for _ in range(200)])
    frame = zstandard.ZstdCompressor(dict_data=dictionary)
    path = tmp_path / "a.warc.zst"
    path.write_bytes(warc.dictionary_frame(zstandard.compress(dictionary.as_bytes())) + frame.compress(good))
    with path.open("rb") as source:
        assert [warc.parse_record(c)[0]["warc-type"] for c in warc._frames(source)] == ["revisit"]
    path.write_bytes(warc.dictionary_frame(dictionary.as_bytes()) + frame.compress(damage(good)))
    with path.open("rb") as source, pytest.raises(warc.ArchiveError):
        [warc.parse_record(c) for c in warc._frames(source)]
    assert struct.unpack("<I", path.read_bytes()[:4])[0] == 0x184D2A5D


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    judged = language_model.quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {(r.quality, r.toxic): r.share for r in judged.groupBy("quality", "toxic").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert share[1, 0] >= 0.98 and share[0, 0] <= 0.05 and share[0, 1] <= 0.05 and share[1, 1] <= 0.2


def test_toxic_words_are_learned_and_clean_text_is_kept(spark):
    # Texts with a made-up insult; half of the documents are labelled.
    plain = [(k, f"the river walked under seven green houses number {k}", "en") for k in range(200)]
    rude = [(1000 + k, f"you zargle the river walked, total blorft under houses number {k}", "en") for k in range(40)]
    docs = spark.createDataFrame([*plain, *rude, (5000, "zargle", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1, int(k >= 1000)) for k, _, _ in [*plain, *rude] if k % 2], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in language_model.quality(docs, labels).collect()}
    assert not any(r.accepted for k, r in rows.items() if 1000 <= k < 5000) and sum(r.accepted for k, r in rows.items() if k < 1000) >= 196


def test_quality_of_odd_documents(spark, docs, no_docs):
    labels = spark.createDataFrame([(k, 1) for k in range(12)] + [(None, 1)], "doc_id long, quality int")
    rows = language_model.quality(docs, labels).collect()
    assert len(rows) == len(ROWS) and not any(r.accepted for r in rows if r.doc_id in (16, 17))
    assert language_model.quality(docs, labels.limit(0)).where("accepted").count() == sum(bool(r[1]) for r in ROWS)
    assert language_model.quality(no_docs, labels).count() == 0


def _plain_kneser_ney(texts):
    """ln p(word | two words before it) of a modified Kneser-Ney model, straight from its definition."""
    counts = {3: Counter(g for t in texts for g in zip(*[language_model.tokens(t, repeats=False)[k:] for k in range(3)]))}
    for order in (2, 1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])

    def discount(order, n):
        t = [sum(c == k for c in counts[order].values()) for k in range(5)]
        k = min(n, 3)
        return min(max(k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k], 0.05), k - 0.05) if all(t[1:]) else 0.5 * k**0.5

    def p(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        followers = [n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]]
        if not followers:
            return p(gram[1:])
        n, left = counts[len(gram)][gram], sum(discount(len(gram), n) for n in followers)
        return (n - discount(len(gram), n) if n else 0) / sum(followers) + left / sum(followers) * p(gram[1:])

    return p, {g[0] for g in counts[1]}


def test_perplexity_is_that_of_a_plain_model_of_words(spark):
    texts = ["the river walked under the green houses", "nobody spoke of the river , nobody spoke", "Ветер шёл под дом", "the green river spoke of winter again and again",
             "of the river", "under the river the stone walked under the river"]
    asked = [*texts, "the river spoke spoke of зима", "houses green the under walked river the", "ветер под дом"]
    table = lambda rows: spark.createDataFrame([("en", t) for t in rows], "lang string, text string")
    got = {r.text: r.perplexity for r in language_model.perplexities(table(asked), language_model.train(table(texts))).join(
        table(asked).withColumn("text_id", F.xxhash64("lang", "text")), "text_id").collect()}
    p, words = _plain_kneser_ney(texts)
    for text in asked:
        found = language_model.tokens(text)
        assert got[text] == pytest.approx(np.exp(-np.mean([np.log(p(g)) for g in zip(found, found[1:], found[2:])])), rel=1e-9)
    assert got[asked[7]] > 2 * got[asked[0]]  # the same words in another order
    for context in [("the", "river"), ("spoke", "of"), ("unseen", "river")]:
        assert sum(p((*context, w)) for w in [*words, "unseen"]) == pytest.approx(1)


def test_parts_and_shards_do_not_change_perplexities(spark, monkeypatch):
    # Made-up words; many small parts and blocks must give what one gives, and no files of n-grams may stay.
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 60))), rng.choice(["en", "de", None])) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k in range(0, 80, 2)], "doc_id long, quality int")
    found = lambda: {r.doc_id: r.perplexity for r in language_model.quality(docs, labels).collect()}
    before = set(storage.list_names(spark, f"{storage.work_root(spark)}/wikipulse"))
    whole = found()
    monkeypatch.setattr(language_model, "_PART_BIGRAMS", 200)
    monkeypatch.setattr(language_model, "_PART_TEXTS", 30)
    monkeypatch.setattr(language_model, "_HELD_WORDS", 100)
    assert found() == pytest.approx(whole, rel=1e-12) and None not in whole.values()
    left = set(storage.list_names(spark, f"{storage.work_root(spark)}/wikipulse")) - before
    assert all(name.startswith("perplexities") for name in left) and not [t for t in spark.catalog.listTables() if t.name.startswith("wikipulse_")]


def test_a_shard_meets_a_bounded_share_of_the_texts(spark, monkeypatch):
    # Made-up words: few trusted texts and many others, so the texts and not the model must set the number of shards.
    rng = random.Random(7)
    docs = spark.createDataFrame([("en", " ".join(rng.choice(WORDS) for _ in range(200))) for _ in range(60)], "lang string, text string")
    model = language_model.train(docs.limit(3))
    found = lambda: {r.text_id: r.perplexity for r in language_model.perplexities(docs, model).collect()}
    whole, met = found(), []
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 2000)
    weighed = language_model.weighed
    monkeypatch.setattr(language_model, "weighed", lambda docs, weights: met.append(weights.shards) or weighed(docs, weights))
    assert found() == pytest.approx(whole, rel=1e-12) and len(whole) == 60
    assert met[0] >= sum(len(r.text) for r in docs.collect()) // 2000 > 8


def test_the_pipeline_drops_shuffled_and_stuttering_prose(spark, tmp_path):
    # Made-up sentences; twenty documents hold the words of the first ones, shuffled, and the last three stutter.
    rng = random.Random(3)
    parts = [["the old river", "a green stone", "the winter light"], ["walked slowly under", "spoke again of", "never came near"], ["seven empty houses", "the other river", "a quiet town"]]
    prose = [" and then ".join(" ".join(rng.choice(p) for p in parts) for _ in range(12)) for _ in range(300)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in prose[:20]]
    stutter = [" ".join([w] * 80) for w in ("River.", "the", "old,")]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*prose, *shuffled, *stutter])], "doc_id long, text string, lang string")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.accept_quality(spark, docs, str(tmp_path)).collect()}
    assert len(kept & set(range(300))) >= 294 and not kept & set(range(300, 323))


def test_probabilities_of_a_context_add_up(docs):
    for order, table in language_model.train(docs).items():
        # What the seen words of a context have, and what it leaves to all others by the shorter n-grams.
        sums = table.groupBy("lang", *language_model.WORDS[-order:-1]).agg((F.sum("p") + F.first("gamma") * (1 - F.sum("below"))).alias("s")).collect()
        assert sums and np.allclose([r.s for r in sums], 1, atol=1e-9)


def _plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        doubled = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1]))
        if 16 <= len(digits) <= 19 and doubled % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("1234567890.+-@ a(%é") for _ in range(50))
        assert personal_data.base_spans(text) == _plain_spans(text), text
    assert personal_data.base_spans("1" * 200_000 + "@" + "a" * 200_000) == []


def test_contexts_reveal_unknown_identifiers(spark, no_docs):
    known = [(k, f"Please write to member mail x{k}@mail.example today") for k in range(20)]
    more = [(100, "Please write to member mail ZX-99817-Q today"), (101, "In room 1234567 nothing happened"), (102, None), (103, 'api_key = "a1b2c3d4e5f6a7b8"')]
    docs = spark.createDataFrame(known + more, "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert rows[100].spans == "identifier:28:38" and rows[100].n_email == 0
    assert rows[101].spans == rows[102].spans == "" and rows[102].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[103].spans == "identifier:11:27"
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "Please write to member mail [EMAIL] today" and masked[102] is None
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_long_secrets_are_masked_whole(spark):
    secret = "aB3+" * 400  # made up for the test
    docs = spark.createDataFrame([(1, f"api_key = {secret} end")], "doc_id long, text string")
    assert personal_data.mask_personal_data(docs).first().text == "api_key = [IDENTIFIER] end"


@pytest.mark.parametrize("text, masked", [  # all secrets are made up for the test
    ("password: hunter22 works", "password: [IDENTIFIER] works"),
    ("password = correct-horse-battery-staple", "password = [IDENTIFIER]"),
    ("token: 123456789012", "token: [IDENTIFIER]"),
    ("The secret: patience, and a password: required", None),
    ("token: 100000 and secret = well-known", None),
])
def test_named_secrets_of_any_form(spark, text, masked):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.mask_personal_data(docs).first().text == (masked or text)


def test_identifiers_with_many_letters_are_candidates():
    word = "x" * 500 + "7"
    text = f"a1 {word} {'y' * 300_000} 2026-10-01"
    assert [text[s:e] for s, e in personal_data._candidates(text, [])] == [word, "2026-10-01"]


def test_many_contexts_of_known_forms_hide_no_identifier(spark):
    letters = lambda k: "".join(chr(97 + k // 26**i % 26) for i in range(4))
    # Addresses and the member number are made up for the test.
    known = [(k, " ".join(f"{letters(k)} mail x{n}@m{k}.example" for n in range(5))) for k in range(10_050)]
    members = [(20_000 + k, f"member code y{k}@mail.example") for k in range(20)]
    docs = spark.createDataFrame([*known, *members, (30_000, "member code ZX-99817-Q")], "doc_id long, text string").repartition(4)
    assert personal_data.find_personal_data(docs).where("doc_id = 30000").first().spans == "identifier:12:22"


@pytest.mark.parametrize("shards", [8, 3])
def test_shards_are_balanced(docs, no_docs, spark, shards):
    dimensions = {"id": F.col("doc_id"), "length": F.length("text")}
    many = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', int(id % 37)) AS text")
    rows = sharding.balanced_shards(many, dimensions, shards).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 4000 and len(sizes) == shards and sizes.max() - sizes.min() < 0.01 * sizes.sum()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.balanced_shards(docs, dimensions, shards).count() == len(ROWS)
    assert sharding.balanced_shards(no_docs, dimensions, shards).count() == 0


@pytest.mark.parametrize("pairs", [1 << 20, 50])
def test_near_vectors(spark, monkeypatch, pairs):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    monkeypatch.setattr(vectors, "_MOST_PAIRS", pairs)  # 50: products outright for most blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 16))
    x = np.vstack([centres[k % 9] + rng.normal(size=16) * (0.1, 0.35, 3)[k % 3] for k in range(200)]).astype(np.float32)
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0, 0.5]), (906, [3.0, 2.0]), (907, [1.5, 1.0]), (908, [-1.0, 1.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(200)
    for _ in range(200):
        label = np.array([min(label[k], label[linked[k]].min(initial=200)) for k in range(200)])
    got = vectors.near_vectors(table).collect()
    assert len(got) == 210 and linked.sum() > 100
    for r in got:
        expected = (linked[r.vec_id].sum(), label[r.vec_id]) if r.vec_id < 200 else (1, 906) if r.vec_id in (906, 907) else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (*expected, expected[1] == r.vec_id)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_main_text(spark):
    article = "<html><nav><a>Home</a></nav><header>Top</header><article><h1>A &amp; B</h1><p>one<b>two</b>\n three<br>four</p><div class='comments'>no</div><script>1<2</script></article><footer>f</footer>"
    loose = [f"<div>Welcome to the site of rivers</div><p>{t}</p><div>All rights belong to someone else</div>" for t in ("first own words", "second own words", "third text")]
    rows = [(1, "http://a.example/1", article), (2, "http://a.example/2", article), (3, None, None), (4, "u", ""), *[(10 + k, f"http://b.example/{k}", h) for k, h in enumerate(loose)]]
    got = {r.page_id: r for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: r.text for k, r in got.items()} == {1: "A & B onetwo three four", 2: "A & B onetwo three four", 3: "", 4: "", 10: "first own words", 11: "second own words", 12: "third text"}
    assert all(r.n_chars == len(r.text) for r in got.values()) and html.unescape("&amp;") == "&"


def test_site_notices_inside_articles_are_left_out(spark):
    notice = "<p>Read more stories like this one every morning</p>"
    page = lambda own, note=notice: f"<article><p>{own}</p>{note}</article>"
    copied = "a copied article of several words stays on every page"
    htmls = [*[page(f"own text number {k}") for k in range(3)], *[page(copied, "")] * 4, f"<!-- <article> --><p>loose words</p>{notice}"]
    rows = [(k, f"http://a.example/{k}", h) for k, h in enumerate(htmls)]
    got = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{k: f"own text number {k}" for k in range(3)}, **{k: copied for k in range(3, 7)}, 7: "loose words"}


def test_only_what_most_stories_share_is_boilerplate(spark, monkeypatch):
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))
    site, some, block, few = make(40), make(40), make(7), make(7)
    own = [(make(20), make(20)) for _ in range(300)]
    pages = [f"<p>{a} {b} {site}{' ' + some if k % 5 == 0 else ''}</p><p>{block}</p>" + f"<p>{few}</p>" * (k % 5 == 1) for k, (a, b) in enumerate(own)]
    table = spark.createDataFrame([(k, f"http://a.example/{k}", h) for k, h in enumerate(pages)], "page_id long, url string, html string")
    expected = {k: f"{a} {b}{' ' + some if k % 5 == 0 else ''}{' ' + few if k % 5 == 1 else ''}" for k, (a, b) in enumerate(own)}
    for size in (html_text.PART_BYTES, 50_000):  # one part, and several
        monkeypatch.setattr(html_text, "PART_BYTES", size)
        assert {r.page_id: r.text for r in html_text.main_texts(table).collect()} == expected


def test_near_copies_of_an_article_stay_whole():
    rng = random.Random(6)
    words = [rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(120)]
    copies = [" ".join([*words[: 30 * k], f"changed{k}", *words[30 * k + 1 :]]) for k in range(4)]
    assert html_text.own_texts([("A headline of just five words", c) for c in copies]) == [f"A headline of just five words {c}" for c in copies]


def test_a_bare_bracket_is_text():
    page = "<article><p>5 < 6, don't stop</p><p>a <3 b</p><p>it's here</p><?x '?><!x '></article>"
    assert html_text.blocks_of(page)[0] == ["5 < 6, don't stop", "a <3 b", "it's here"]


@pytest.mark.parametrize("name", ["comment-list", "reader-comments", "ad-slot", "cookie-banner", "x_sidebar y"])
def test_parts_of_names_tell_chrome(name):
    assert html_text.blocks_of(f"<article><p>own</p><div class='{name}'>no</div><article class=comment>no</article><p class='has-comments'>text</p></article>")[0] == ["own", "text"]


def test_layout_classes_do_not_hide_articles():
    for outer in ("div class='content has-sidebar'", "div class='sidebar'", "div id=header", "form"):
        page = f"<{outer}><p>menu</p><article>the text<div class='wide comments'>no</div></article></{outer.split()[0]}>"
        assert html_text.blocks_of(page) == (["the text"], True)
    assert html_text.blocks_of("<div class='no-sidebar'>text</div><div class='sidebar'><!-- <article> -->no</div>") == (["text"], False)


def test_suffix_array_is_sorted():
    tokens = np.random.default_rng(1).integers(0, 3, 200)
    assert html_text.suffix_array(tokens).tolist() == sorted(range(200), key=lambda k: tokens[k:].tolist())


def test_mix_stays_within_one_block(spark, docs, no_docs):
    weights = spark.createDataFrame([("a", 0.55), ("b", 0.3), ("c", 0.149), (None, 0.001)], "source string, weight double")
    plan = mixing.cycle_schedule(mixing.cycle_parts(weights)).toPandas().sort_values("slot")
    assert plan.slot.tolist() == list(range(1000))
    for _, turns in plan.groupby("source", dropna=False):
        given = np.zeros(1001)
        given[turns.slot.to_numpy() + 1] = 1
        assert np.abs(given.cumsum() - np.arange(1001) * turns.parts.iloc[0] / 1000).max() < 1
    order = mixing.mixed_order(docs, mixing.tempered_weights(docs), block_bytes=500)
    assert order.count() == len(ROWS)
    assert mixing.mixed_documents(docs, mixing.tempered_weights(docs), 500).columns == docs.columns
    assert mixing.mixed_documents(docs, mixing.tempered_weights(docs), 500).count() == len(ROWS)
    assert mixing.mixed_order(no_docs, mixing.tempered_weights(no_docs)).count() == 0


def test_packed_sequences_follow_the_mix(spark, monkeypatch):
    import corpus_pipeline

    rng = random.Random(8)
    rows = [(k, " ".join(rng.choice(WORDS) for _ in range(rng.randrange(20, 900))), "en", "ab"[k % 3 == 0]) for k in range(600)]
    docs, folder = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), storage.new_folder(spark, "mix-test")
    order = {r.doc_id: (r.slot, r.place) for r in mixing.mixed_order(docs, mixing.tempered_weights(docs), 1 << 14).collect()}
    place = {doc_id: k for k, doc_id in enumerate(sorted(order, key=order.get))}
    mixed = mixing.mixed_documents(docs, mixing.tempered_weights(docs), 1 << 14)
    mixed.repartitionByRange(6, *[F.element_at(F.create_map(*[F.lit(x) for kv in place.items() for x in kv]), F.col("doc_id").cast("int"))]).write.parquet(f"{folder}/mixed")
    monkeypatch.setattr(packing, "RANGE_BYTES", 1)
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{folder}/mixed"), "").collect()
    ranges = {}
    for r in packed:
        ranges.setdefault(r.sequence_id >> 40, set()).add(place[r.doc_id])
    assert len(ranges) == 6 and {r.doc_id for r in packed} == set(place)
    assert all(max(ranges[a]) < min(ranges[b]) for a, b in zip(sorted(ranges), sorted(ranges)[1:]))


def test_pipeline_keeps_columns_and_drops_copies(spark, data_dir):
    import corpus_pipeline

    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, folder = docs.columns, storage.new_folder(spark, "pipeline-test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns and docs.count() > 0
    kept = near_duplicates.near_duplicates(docs)
    assert kept.where("kept").count() >= 0.99 * kept.count()
