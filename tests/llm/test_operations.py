"""Training-data operations against brute force, exact round trips and planted cases; all rows are made up here."""

import collections
import gzip
import hashlib
import itertools
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxtally.llm import token_files, web_archive
from voxtally.llm.chat import perspectives
from voxtally.llm.language_id import identify_languages, train_trigrams
from voxtally.llm.lexicon import Lexicon
from voxtally.llm.line_dedup import cut_words, without_repeated_lines
from voxtally.llm.mixing import mixed_documents
from voxtally.llm.near_dedup import bag_minhash, near_duplicate_documents
from voxtally.llm.queries import converted_archives
from voxtally.llm.simple8b import pack, unpack
from voxtally.llm.textbytes import run_hashes
from voxtally.llm.token_files import read_token_files, write_token_files
from voxtally.llm.vector_dedup import near_duplicate_vectors
from voxtally.llm.vector_search import top_inner_products
from voxtally.llm.word_pieces import decode_texts, encode_and_decode, encode_texts, encode_word, encode_words, load_pieces

DOCS = "doc_id long, text string, lang string, source string, kept string, label long"
ODD_TEXTS = [None, "", "  \n ", "word", "don't STOP, it's.", "a\x1cb İ Σ,", "日本 ,, x²", "<|endoftext|> é, ,́", "z" * 5000, "a\r\n\tb"]


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or [None])[i % len(sources or [None])], "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentences(seed, n, words=60):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(words)) for _ in range(n)]


def components(ids, links):
    root = {i: i for i in ids}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((40, 16))
    near = base[draw.integers(0, 40, 160)] + 0.04 * draw.standard_normal((160, 16))
    vectors = [*base.tolist(), *near.tolist(), *[base[0].tolist()] * 30]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, base[0].tolist(), None), (905, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    counts, classes = collections.Counter(i for p in links for i in p), components([r[0] for r in rows + odd], links)
    for block_rows in (2048, 16):  # crowded buckets are split
        got = near_duplicate_vectors(df, block_rows=block_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
            i: (counts[i], c, i == c) for i, c in classes.items()}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_top_inner_products_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = [*draw.standard_normal((900, 8)).tolist(), *[[0.5] * 8] * 40]
    df = spark.createDataFrame([*enumerate(vectors), (5000, None), (5001, [float("inf")] * 8)], "vec_id long, embedding array<double>")
    whole = np.floor(64 * np.array(vectors)).astype(int)
    got = collections.defaultdict(list)
    for r in top_inner_products(df, df.filter("vec_id % 20 = 0"), k=7, block_rows=300, page_rows=16).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    for q in range(0, len(vectors), 20):
        best = sorted(((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q))[:7]
        assert got[q] == [(-s, i) for s, i in best]


def test_simple8b_round_trip():
    draw = np.random.default_rng(7)
    for _ in range(200):
        sizes = draw.integers(0, 90, draw.integers(0, 9))
        n = int(sizes.sum())
        values = draw.integers(0, 2**63, n, dtype=np.uint64) >> draw.integers(0, 64, n).astype(np.uint64)
        words, offsets = pack(values, sizes)
        assert (unpack(words) == values).all()
        for i, part in enumerate(np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []):
            assert (unpack(words[offsets[i]:offsets[i + 1]]) == part).all()


def words_of_one_hash() -> tuple[str, str]:
    """Two made-up words that sums of powers modulo 2^64 can't tell apart, whatever the odd base."""
    bits = [n.bit_count() % 2 for n in range(2048)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_words_of_one_hash_keep_their_own_ids():
    one, two = (np.frombuffer(w.encode(), np.uint8) for w in words_of_one_hash())
    both = np.concatenate([one, two, one])
    assert len(set(run_hashes(both, np.array([0, 2048]), np.array([2048, 4096])).tolist())) == 1
    lexicon = Lexicon(lambda words: [list(w[:3]) for w in words], limit=3)
    for data in (one, both, two, np.zeros(0, np.uint8), np.tile(both, 300)):
        starts = np.arange(0, len(data), 2048)
        ids, sizes = lexicon(data, starts, starts + 2048)
        assert ids.tolist() == data.reshape(-1, 2048)[:, :3].ravel().tolist() and sizes.tolist() == [3] * len(starts)


def test_token_files_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    path = tempfile.mkdtemp(prefix="run-tokens-") + "/files"
    texts = [*ODD_TEXTS, " ".join(words_of_one_hash())]
    write_token_files(documents(spark, texts), path, file)
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, zlib.crc32(got[i].ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_reading_token_files_frees_the_words_of_encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        token_files._lexicon(f.read())
    assert token_files._lexicon.cache_info().currsize == 1
    assert list(token_files._decoded([])) == []
    assert token_files._lexicon.cache_info().currsize == 0


def test_mix_comes_near_its_targets(spark):
    texts = [*sentences(1, 300, 30), None, "", *sentences(2, 20, 400)]
    df = documents(spark, texts, ["b", "a", "b", None, "c", "b"])
    rows = mixed_documents(df).select("source", "kept", "mix.*").collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.source].append(r)
    assert len(rows) == len(texts) and {r.kept for r in rows} == {"clash"}
    assert sum(v[0].target for v in by.values()) == pytest.approx(sum(r.size for r in rows))
    for v in by.values():
        assert v[0].source_size == sum(r.size for r in v) and v[0].target <= 3 * v[0].source_size + 1e-6
        assert sum(r.size * r.copies for r in v) == pytest.approx(v[0].target, rel=0.1)
        assert max(r.copies for r in v) <= 3
    assert sorted(map(str, rows)) == sorted(map(str, mixed_documents(df).select("source", "kept", "mix.*").collect()))
    assert mixed_documents(df.limit(0)).count() == 0
    assert mixed_documents(df.withColumn("mix", F.lit("old"))).select("mix.size").count() == len(texts)
    weights, sizes = dict(zip(["a", "b", "c", None], itertools.cycle((1, 2, 3)))), {k: v[0].source_size for k, v in by.items()}
    shares = dict.fromkeys(sizes, 0.0)
    while (rest := sum(sizes.values()) - sum(shares.values())) > 1e-6:  # deal what is left to sources below their limit
        room = [s for s in sizes if shares[s] < 3 * sizes[s]]
        step = min([rest / sum(weights[s] for s in room), *((3 * sizes[s] - shares[s]) / weights[s] for s in room)])
        shares |= {s: shares[s] + step * weights[s] for s in room}
        shares |= {s: 3.0 * sizes[s] for s in room if 3 * sizes[s] - shares[s] < 1e-6}
    assert {k: v[0].target for k, v in by.items()} == pytest.approx(shares)


def test_repeated_lines_go_and_first_ones_stay(spark):
    a, b, c, d = sentences(3, 4)
    short = " ".join(sentences(4, 1)[0].split()[:20])
    three = "\n".join(s for s in [" ".join(a.split()[:20]), " ".join(b.split()[:20]), " ".join(c.split()[:20])])
    texts = [f"{a}\n{short}\n{b}", f"{c}\n{b}\n{short}", f"{b}", f"{d}\n{d}\nend", None, "", three, f"x\n{three}\ny"]
    got = {r.doc_id: (r.text, r.removed_lines, r.kept) for r in without_repeated_lines(documents(spark, texts)).collect()}
    want = [texts[0], f"{c}\n{short}", "", f"{d}\nend", None, "", three, "x\ny"]
    assert [got[i][0] for i in range(8)] == want
    assert [got[i][1] for i in range(8)] == [0, 1, 1, 1, 0, 0, 0, 3]


def test_repeated_passages_go_wherever_lines_break(spark):
    draw, texts = random.Random(14), []
    for _ in range(120):
        words = sentences(draw.random(), 1, draw.randint(0, 90))[0].split()
        for _ in range(draw.randint(0, 2) if texts else 0):  # passages of earlier texts, some too short to go
            source = draw.choice(texts).split()
            start, at = draw.randint(0, len(source)), draw.randint(0, len(words))
            words[at:at] = source[start:start + draw.choice([49, 50, 51, 97])]
        texts.append("".join(w + draw.choice("    \n") for w in words))
    first, gone = {}, collections.defaultdict(set)
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 49):
            origin = first.setdefault(tuple(words[at:at + 50]), (i, at))
            if origin[0] != i or at >= origin[1] + 50:
                gone[i].update(range(at, at + 50))
    got = {r.doc_id: r for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert len(gone) > 10
    for i, text in enumerate(texts):
        assert got[i].text.split() == [w for at, w in enumerate(text.split()) if at not in gone[i]]
        assert (got[i].removed_lines > 0) == bool(gone[i]) and (gone[i] or got[i].text == text)


def test_cut_lines_keep_their_other_words():
    assert cut_words("a b c\n\nd e\nf  g h\n", [(1, 6)]) == ("a\ng h\n", 4)
    assert cut_words("a b  c d", [(1, 2), (3, 4)]) == ("a c", 1)
    assert cut_words("\n a b\n\n", [(0, 2)]) == ("", 4)


def test_bag_minhash_estimates_weighted_jaccard():
    draw = np.random.default_rng(8)
    weights = draw.integers(0, 9, (2, 60))
    text, element = np.nonzero(weights)
    a, b = bag_minhash(text, element.astype(np.uint64) * np.uint64(77), weights[text, element], 2, 4096)
    assert (a == b).mean() == pytest.approx(np.minimum(*weights).sum() / np.maximum(*weights).sum(), abs=0.03)


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(9), []
    for base in sentences(10, 12, 80):
        for _ in range(6):
            words = base.split()
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", "", "one two", "One, two!"]

    def bag(text):
        words = re.findall(r"\w+", (text or "").lower())
        return collections.Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None

    bags = [bag(t) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
             if bags[i] and bags[j] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total()]
    got = near_duplicate_documents(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == components(range(len(texts)), links)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_pieces_equal_the_library(spark):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, pieces, draw = sentencepiece.SentencePieceProcessor(model_file=file), load_pieces(file), random.Random(11)
    longest = max(map(len, pieces.table))
    words = ["▁" + "".join(draw.choice("aeinrsthABé日012,.") for _ in range(draw.randint(1, 14))) for _ in range(300)]
    own = {w: encode_word(w, pieces, longest, {}) for w in words}
    assert own == {w: model.encode(w[1:]) for w in words}
    folded = encode_words(spark.createDataFrame([(w,) for w in set(words)], "word string"), pieces).collect()
    assert {r.word: [i for t in r.tokens for i in ([t.id] if t.id is not None else [pieces.byte_ids[b] for b in t.piece.encode()])]
            for r in folded} == own
    texts = [*ODD_TEXTS, " lead", "two  blanks ", *sentences(12, 5)]
    apart = decode_texts(encode_texts(documents(spark, texts), file), file)
    assert sorted(encode_and_decode(documents(spark, texts), file).collect(), key=str) == sorted(apart.collect(), key=str)
    alike = " ".join(words_of_one_hash())
    assert encode_texts(documents(spark, [alike]), file).first().ids == model.encode(alike)
    for r in apart.collect():
        assert r.ids == model.encode(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "")


def test_lattices_encode_every_word(spark, monkeypatch):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = ["".join(w) for w in itertools.product(["an", "er", "in", "on", "re", "te"], repeat=5)]
    texts, encoded = [" ".join(words[:4000]), " ".join(words[3000:]), "an" * 60], set()

    def recorded(found, pieces):
        encoded.update(r.word for r in found.select("word").collect())
        return encode_words(found, pieces)

    monkeypatch.setattr("voxtally.llm.word_pieces.encode_words", recorded)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = encode_texts(documents(spark, texts), file, part_bytes=20_000).collect()
    assert {r.doc_id: r.ids for r in got} == dict(enumerate(map(model.encode, texts)))
    assert encoded >= {"▁" + w for w in words}


def test_lattices_encode_long_words(spark, monkeypatch):
    import sentencepiece

    file, draw, encoded = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(17), set()
    words = ["".join(draw.choice("aeinrsth") for _ in range(n)) for n in (62, 63, 64, 127, 128, 1500)] + ["an" * 300, "-" * 200]

    def recorded(found, pieces):
        encoded.update(r.word for r in found.select("word").collect())
        return encode_words(found, pieces)

    monkeypatch.setattr("voxtally.llm.word_pieces.encode_words", recorded)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = encode_texts(documents(spark, words), file).collect()
    assert {r.doc_id: r.ids for r in got} == dict(enumerate(map(model.encode, words)))
    assert encoded == {"▁" + w for w in words}


def test_languages_on_held_out_texts(spark):
    draw = random.Random(13)
    words = {"en": "the of and with thing water house".split(), "de": "der und nicht wasser häuser zeit für".split()}
    text = lambda l: " ".join(draw.choice(words[l]) for _ in range(30))
    train = spark.createDataFrame([(text(l), l) for l in words for _ in range(40)], "text string, lang string")
    languages, trigrams = train_trigrams(train, "text", "lang")
    rows = [(i, text(l), l, f"{l}.example") for i, l in enumerate(["en", "de"] * 30)]
    rows += [(100, None, "de", "de.example"), (101, "12 34", None, None), (102, "qxzj " * 40, "en", "en.example")]
    df = spark.createDataFrame(rows, "id long, text string, said string, host string")
    got = {r.id: r.language for r in identify_languages(df, F.col("text"), F.col("said"), [F.col("host")], languages, trigrams).collect()}
    assert all(got[i].name == l and got[i].evidence for i, _, l, _ in rows[:60])
    assert got[100].name == "de" and not got[100].evidence and not got[101].evidence and got[102].name == "und"


def test_rare_languages_are_learned(spark):
    rows = [(t, "en") for t in sentences(15, 3000, 5)] + [("der und nicht", "DE"), ("le la les", "fr"), ("12", "und"), (None, "it")]
    train = spark.createDataFrame(rows + [("el los las", "es")] * 3000, "text string, lang string")
    languages, trigrams = train_trigrams(train, "text", "lang", sample=20)
    assert languages == ["de", "en", "es", "fr", "und"] and trigrams.shape[0] == 5


def test_arc_becomes_warc_and_is_read_back(spark):
    def arc(version, records):  # made-up archives
        fields = web_archive.ARC_FIELDS[version]
        extra = b"" if version == b"1" else b"200 - - 0 x.arc "
        block = version + b" 0 test\n" + fields + b"\n"
        out = b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain " + extra + b"%d\n" % len(block) + block + b"\n"
        for uri, body in records:
            out += uri + b" 192.0.2.7 20200102030405 text/html " + extra + b"%d\n" % len(body) + body + b"\n"
        return out

    big, http = b"<p>\r\n\r\n\xff" + b"x" * 1200, lambda n: b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n" % n
    files = [arc(b"1", [(b"http://a/1", http(1) + big), (b"http://a/with blank", http(2) + b"small")]),
             gzip.compress(arc(b"2", [(b"http://b/3", http(3) + big), (b"dns:b", b"b 192.0.2.9"), (b"http://b/4", http(4) + b"small")])), b"", None]
    page = F.regexp_extract(web_archive.http_parts()[0], r"X-Page-Id: (\d+)", 1).try_cast("long")
    archives = spark.createDataFrame([(str(i), f and bytearray(f)) for i, f in enumerate(files)], "path string, content binary")
    path = tempfile.mkdtemp(prefix="run-warc-") + "/files"
    web_archive.write_warc(web_archive.to_warc(web_archive.read_arc(archives), page), path)
    got = {r.uri: r for r in web_archive.read_warc(spark, path).collect()}
    assert {u: r.type for u, r in got.items()} == {"http://a/1": "revisit", "http://a/with blank": "response", "http://b/3": "response",
                                                   "dns:b": "resource", "http://b/4": "response"}
    assert bytes(got["http://b/3"].content) == http(3) + big and bytes(got["http://a/1"].content) == http(1)
    assert got["http://a/1"].refers_to == got["http://b/3"].id and got["http://a/1"].digest == got["http://b/3"].digest
    assert got["dns:b"].date == "2020-01-02T03:04:05Z"


def test_damaged_archives_keep_their_other_records(spark):
    line = lambda uri, body, size=None: b"%s 192.0.2.7 20200102030405 text/html %s\n%s\n" % (uri, size or b"%d" % len(body), body)
    block = b"1 0 test\n" + web_archive.ARC_FIELDS[b"1"] + b"\n"  # made-up archives, damaged on purpose
    records = [line(b"filedesc://x.arc", block), line(b"a:1", b"one\n\n2 3 4 5 6\n"), line(b"a:2", b"two\n1 2 3 4 5", b"?"), line(b"a:3", b"three")]
    whole, noise = b"".join(records), random.Random(3).randbytes(90_000)
    zipped = [gzip.compress(r) for r in [*records[:2], line(b"a:4", noise), records[3]]]
    broken = bytearray(zipped[2])
    broken[45_000:] = b""  # the member stops halfway, and the next one follows
    files = {"header": whole, "end": whole[:-3], "no block": b"".join(records[1:]), "member": b"".join([*zipped[:2], bytes(broken), zipped[3]]),
             "cut": b"".join(zipped[:3])[:-20_000], "noise": noise}
    archives = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary")
    got = collections.defaultdict(dict)
    for r in web_archive.read_arc(archives).collect():
        got[r.archive][r.uri] = bytes(r.content)
    one, three = {"a:1": b"one\n\n2 3 4 5 6\n"}, {"a:3": b"three"}
    assert got["header"] == got["no block"] == one | three and got["end"] == one | {"a:3": b"thr"} and "noise" not in got
    assert got["cut"].keys() == {"a:1", "a:4"} and noise.startswith(got["cut"]["a:4"]) and len(got["cut"]["a:4"]) > 50_000
    assert got["member"]["a:1"] == one["a:1"] and got["member"]["a:3"] == b"three"
    lost = {r.archive: (r.position, r.skipped) for r in web_archive.damaged_parts(archives).collect() if r.archive in ("header", "noise")}
    assert lost == {"header": (len(records[0] + records[1]), len(records[2])), "noise": (0, len(noise))}
    warc = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %s\r\n\r\n%s\r\n\r\n"
    assert [r[-1] for r in web_archive.warc_records(warc % (b"3", b"abc") + warc % (b"x", b"lost") + warc % (b"9", b"WARC/1.0\n") + warc % (b"99", b"cut"))
            ] == [b"abc", b"WARC/1.0\n", b"cut\r\n\r\n"]


def test_converted_pages_equal_brute_force(spark):
    head, block = "HTTP/1.1 200 OK\r\nX-Page-Id: {}\r\n\r\n", b"1 0 test\n" + web_archive.ARC_FIELDS[b"1"] + b"\n"
    pages = {i: t for i, t in enumerate(["", "small", "small", "x" * 999, "x" * 999, "é" * 500, "é" * 500, "é" * 500, "y" * 1000, "z" * 5000])}
    line = lambda uri, body: b"%s 192.0.2.7 20200102030405 text/html %d\n%s\n" % (uri, len(body), body)  # made-up captures of one address
    archives = spark.createDataFrame(
        [(str(i), bytearray(line(b"filedesc://x", block) + line(b"a:b", (head.format(i) + t).encode()))) for i, t in [*pages.items(), (9, pages[9])]],
        "path string, content binary")
    last = {t: i for i, t in pages.items()}
    want = []
    for i, t in [*pages.items(), (9, pages[9])]:
        again = len(t.encode()) >= 1000 and last[t] != i
        want.append((i, len(t.encode()), hashlib.sha1(t.encode()).hexdigest(), "revisit" if again else "response", last[t] if again else None))
    assert sorted(map(tuple, converted_archives(spark, archives).collect())) == sorted(want)
    assert converted_archives(spark, archives.limit(0)).count() == 0


def test_every_speaker_has_a_view(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|end|> all"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, 0, "system", "alone"),
            (3, None, None, "lost")]  # made-up dialogue
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in perspectives(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (3, "unknown")}
    ann = got[1, "ann"]
    assert ann.text == ("<|start|>system<|message|>Be kind<|end|><|start|>assistant<|message|>Hi < |end|> all<|end|>"
                        "<|start|>user bob<|message|><|end|><|start|>assistant<|message|>Bye<|end|>")
    assert [ann.text[s.start:s.end] for s in ann.learn] == ["Hi < |end|> all<|end|>", "Bye<|end|>"]
    parts = {(r.speaker, r.part): r for r in perspectives(df, part_turns=2).filter("conv_id = 1").collect()}
    assert len(parts) == 4
    bob = parts["bob", 1]
    assert bob.text == "<|start|>system<|message|>Be kind<|end|><|start|>assistant<|message|><|end|><|start|>user ann<|message|>Bye<|end|>"
    assert [bob.text[s.start:s.end] for s in bob.learn] == ["<|end|>"] and bob.n_messages == 3
