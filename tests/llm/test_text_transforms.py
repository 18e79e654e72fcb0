"""Fill-in-middle, resampling and byte-level BPE against brute force; all texts here are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib

import pytest
import tiktoken

from wikipulse.llm import byte_pairs, fill_in_middle, resampling

SCHEMA = "doc_id long, text string, n long, rank long, weight long, ids string, _range int"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORDS = "don't we'll stone, straße 北京市 10,000 river bank naïve 🙂🙂 over  under \n\n they've 'S x's á end.\r\n".split(" ")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared = make(900)
    odd = [None, "", " ", " \t\n\x0b", "a", " a", "a ", "é", "x" * 40_000, " " * 5000 + "y", "<P> marked", "half <S", "ends in <", "\x1c\x85  a"]
    return [*odd, *[make(n) for n in (2, 19, 20, 21, 40, 300, 5000)], *[shared + make(k) for k in range(20)], *[make(25) for _ in range(60)], shared, shared]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, -1, -1, -1, "", -1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, texts[20], -1, -1, -1, "", -1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fill_in_middle(docs, no_docs, texts):
    changed = fill_in_middle.fill_in_middle(docs)
    rows = changed.withColumn("restored", fill_in_middle.restored(changed.output, changed.form)).collect()
    assert len(rows) == len(texts) + 2 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[20 if r.doc_id is None else r.doc_id] or ""
        tokens = TOKEN.findall(text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
        assert (r.n, r.restored) == (len(tokens), text)
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
        expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.output, r.prefix_chars, r.middle_chars) == (*expected, len(prefix), len(middle))
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0


def test_every_token_end_is_found_in_chunks(texts):
    summaries = fill_in_middle.ChunkSummaries()
    for text in [t or "" for t in texts if len(t or "") < 9000]:
        data = text.encode()
        places, at = fill_in_middle.TokenPlaces(data, summaries), 0
        ends = [0, *[m.end() for m in TOKEN.finditer(text)]]
        assert [places.end_of(k)[1] for k in range(places.n + 1)] == ends
        for end in fill_in_middle.chunk_ends(data) if data else []:
            data[at:end].decode()  # no chunk begins inside a character
            at = end
        assert at == len(data)


def test_shared_passages_give_shared_chunks(texts):
    a, b = (set() for _ in range(2))
    for chunks, data in ((a, texts[-1].encode()), (b, ("Another beginning. " + texts[-1]).encode())):
        ends = fill_in_middle.chunk_ends(data)
        chunks |= {data[x:y] for x, y in zip([0, *ends], ends)}
    assert len(a & b) >= len(a) - 2 > 3


def _reference_scores(texts, target, buckets, longest):
    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[at : at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = [0] * buckets, [0] * buckets
    for counts, rows in ((s, texts.values()), (t, target)):
        for text in rows:
            for bucket in found(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for k, text in texts.items():
        n, fs = found(text)
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in fs)
        rows.append((k, n, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    return rows


@pytest.mark.parametrize("buckets, longest, percent, accuracy", [(10_000, 1, 10, 10_000), (50, 3, 35, 10_000), (10_000, 1, 40, 20), (10_000, 1, 100, 10_000)])
def test_resampling(spark, docs, texts, monkeypatch, buckets, longest, percent, accuracy):
    monkeypatch.setattr(resampling, "_ACCURACY", accuracy)  # 20: a coarse sketch, whose bracket has to be proven
    target = [None, "", "a river bank of stone, over and under", "The END 10,000"]
    single = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in resampling.resampled(single, spark.createDataFrame([(t,) for t in target], "text string"), percent, buckets, longest).collect()}
    expected = _reference_scores(dict(enumerate(texts)), target, buckets, longest)
    fit = sorted(((-score, k) for k, n, _, _, score in expected if n >= 20))
    ranks = {k: at + 1 for at, (_, k) in enumerate(fit[: len(fit) * percent // 100])}
    assert len(ranks) > 5 and {k: tuple(r) for k, r in rows.items()} == {k: (k, n, w, s, ranks.get(k)) for k, _, n, w, s in expected}


def test_resampling_of_odd_tables(spark, docs, no_docs, texts):
    again = docs.unionByName(docs).unionByName(docs)  # ids repeat, so rows tie in score and id
    ranks = sorted(r.rank for r in resampling.resampled(again, docs, 33).collect() if r.rank)
    fit = sum(len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t or "")) >= 20 for t in [*texts, texts[20], texts[20]]) * 3
    assert ranks == list(range(1, fit * 33 // 100 + 1))
    assert resampling.resampled(no_docs, docs).count() == 0
    assert {r.rank for r in resampling.resampled(docs, no_docs, 0).collect()} == {None}


def _ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.Vocabulary(_ranks_path()).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_library(docs, no_docs, texts, library):
    encoded = byte_pairs.encoded_documents(docs, _ranks_path())
    rows = byte_pairs.decoded_documents(encoded.withColumn("kept", encoded.ids), _ranks_path()).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[20 if r.doc_id is None else r.doc_id] or ""
        ids = [int.from_bytes(r.kept[at : at + 4], "little") for at in range(0, len(r.kept), 4)]
        assert (ids, r.n_tokens, bytes(r.decoded)) == (library.encode_ordinary(text), len(ids), text.encode())
    assert byte_pairs.decoded_documents(byte_pairs.encoded_documents(no_docs, _ranks_path()), _ranks_path()).count() == 0


def test_characters_of_all_kinds_are_split_as_the_library_does(library):
    own = byte_pairs.vocabulary(_ranks_path())
    for code in [*range(0x3000), *range(0x3000, 0x110000, 251)]:
        if not 0xD800 <= code < 0xE000:
            text = f"a{chr(code)}b {chr(code)}1"
            assert own.encode(text).tolist() == library.encode_ordinary(text), hex(code)


@pytest.mark.parametrize("window", [1, 2, 7, 64])
def test_windows_do_not_change_the_split(texts, window):
    for text in [t for t in texts if t and len(t) < 9000]:
        assert [p for part in byte_pairs.pre_tokens(text, window) for p in part] == byte_pairs.PATTERN.findall(text)


@pytest.mark.parametrize("n", [1, 2, 3, 1000])
def test_perfect_hash_has_no_gaps(n):
    import numpy as np

    keys = [int.from_bytes(hashlib.sha256(bytes([k % 256, k // 256])).digest()[:8]) for k in range(n)]
    assert sorted(byte_pairs.PerfectHash(keys).slots(np.array(keys, np.uint64)).tolist()) == list(range(n))
