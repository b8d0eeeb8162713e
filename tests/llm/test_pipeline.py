"""The corpus pipeline stage by stage, on documents made up here, and languages in large numbers and sizes."""

import os
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from voxtally.llm.language_id import identify_languages, train_trigrams
from voxtally.llm.word_pieces import encode_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"
WORDS = {"en": "the of and with thing water house seven bridge letter morning under".split(),
         "de": "der und nicht wasser häuser zeit für sieben brücke brief morgen unter".split()}


def prose(seed, lang="en", words=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", "en"]) for _ in range(words))


def docs(spark, texts, langs=None, sources=None):
    at = lambda given, i: given[i % len(given)] if given else "en"
    return spark.createDataFrame([(i, t, at(langs, i), at(sources, i), None if t is None else len(t), "kept") for i, t in enumerate(texts)], DOCS)


def by_id(df):
    assert df.columns == [c.split()[0] for c in DOCS.split(", ")]
    return {r["doc_id"]: r for r in df.collect()}


def test_only_known_languages_stay(spark):
    texts = [prose(i, ("en", "de")[i % 2]) for i in range(60)] + [None, "", "12 34 56"]
    assert set(by_id(pipeline.known_language(spark, docs(spark, texts, ["en", "de"]), ""))) == set(range(60))


def test_repeated_passages_go(spark):
    passage = prose(1, words=70)
    texts = [f"{prose(2)}\n{passage}", f"{prose(3)}\n{passage}\nend", passage, None, "short"]
    found = by_id(pipeline.unrepeated_lines(spark, docs(spark, texts), ""))
    assert found[0]["text"] == texts[0] and found[4]["text"] == "short" and 3 in found
    assert found[1]["text"] == f"{prose(3)}\nend" and found[1]["n_chars"] == len(found[1]["text"])
    assert 2 not in found  # nothing is left of it


def test_one_document_of_each_group_stays(spark):
    long = prose(5, words=200).split()
    near = " ".join([*long[:100], "changed", *long[101:]])
    texts = [prose(6), " ".join(long), near, " ".join(long), None, None, prose(7)]
    assert set(by_id(pipeline.one_of_each_group(spark, docs(spark, texts), ""))) >= {0, 1, 6}
    assert not {2, 3} & set(by_id(pipeline.one_of_each_group(spark, docs(spark, texts), "")))


def test_sources_meet_their_weights(spark):
    texts, sources = [prose(i, words=20) for i in range(400)], ["a", "b"]
    mixed = pipeline.mixed_sources(spark, docs(spark, texts, sources=sources), "")
    taken = Counter(r["source"] for r in mixed.collect())  # equal sizes: weights 1 and 2 share all 400
    assert abs(taken["a"] - 400 / 3) < 6 and abs(taken["b"] - 800 / 3) < 6


def test_encoded_texts_come_back(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [prose(8), "a  b\nß 日本 \U0001f600", None, "", "word " * 450_000]
    found = {r["doc_id"]: r for r in pipeline.encoded(spark, docs(spark, texts), "").collect()}
    for i, text in enumerate(texts):
        assert found[i]["decoded"] == (text or "") and (i == 4 or found[i]["ids"] == library.encode(text or ""))


def test_a_hundred_languages_and_a_very_long_text(spark):
    draw = random.Random(9)
    words = {f"x{chr(97 + i // 10)}{chr(97 + i % 10)}": ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(12)]
             for i in range(100)}
    text = lambda name, n=60: " ".join(draw.choice(words[name]) for _ in range(n))
    train = spark.createDataFrame([(text(name), name) for name in words for _ in range(5)], "text string, lang string")
    languages, trigrams = train_trigrams(train, "text", "lang")
    rows = [(i, text(name), name) for i, name in enumerate(words)] + [(100, text("xaa", 1000) * 2900, "xab")]
    pages = spark.createDataFrame(rows, "id long, text string, said string")
    assert len(rows[100][1]) > 20_000_000
    found = identify_languages(pages, F.col("text"), F.col("said"), [], languages, trigrams)
    names = {r[0]: r[1] for r in found.select("id", "language.name").collect()}
    assert names == {i: name for i, name in enumerate(words)} | {100: "xaa"}


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_empty_tables_stay_empty(spark, stage):
    assert stage(spark, docs(spark, []), "").count() == 0


def test_lattices_encode_every_word_of_the_corpus(spark, monkeypatch):
    words, encoded = ["".join(w) for w in product(["an", "er", "in", "on", "re", "te"], repeat=5)], set()

    def recorded(found, pieces):
        encoded.update(r.word for r in found.select("word").collect())
        return encode_words(found, pieces)

    monkeypatch.setattr("voxtally.llm.word_pieces.encode_words", recorded)
    texts = [" ".join(words[:4000]), " ".join(words[4000:])]
    assert {r["doc_id"]: r["decoded"] for r in pipeline.encoded(spark, docs(spark, texts), "").collect()} == dict(enumerate(texts))
    assert encoded >= {"▁" + w for w in words}
