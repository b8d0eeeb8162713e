"""Toxicity scores on texts made up for these tests, with mild stand-ins for insults."""

import random

import pytest
from pyspark.sql import functions as F

from voxtally.llm.toxicity import Lexicon, Matcher, fold, learn_lexicon, toxicity

DOCS = "doc_id long, text string, toxic string, score string"
PLAIN = ["river", "stone", "window", "garden", "paper", "morning", "sailor", "kettle", "bridge", "orange", "silent", "market"]


@pytest.mark.parametrize("text, folded", [
    ("An Idiot!", " an idiot "), ("1D10T", " idiot "), ("$tupid$$$ id!ot", " stupid idiot "), ("іdіοt", " idiot "),  # Cyrillic, Greek
    ("ＩＤＩＯＴ ídïôt", " idiot idiot "), ("2024, 10 lions", " 2024 10 iions "), ("", "  "), ("\n_-", "  "), ("日本 я", " 日本 я "),
])
def test_folding(text, folded):
    assert fold(text) == folded


def test_matches_equal_direct_search():
    weights = {" ab": 2.0, " abc ": 3.0, " b": 1.0, " cab ": 4.0}
    exceptions = {" a abc ", " b b "}
    draw = random.Random(6)
    for _ in range(300):
        text = fold(" ".join("".join(draw.choice("abc") for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(0, 12))))
        places = {i: max((e for e in weights if text.startswith(e, i)), key=weights.get, default=None) for i in range(len(text))}
        for i in range(len(text)):
            for phrase in exceptions:
                if text.startswith(phrase, i):
                    places |= {at: None for at in range(i, i + len(phrase) - 1)}
        assert Matcher(weights, exceptions).hits(text) == {i: e for i, e in places.items() if e}


def labelled(spark, n, first=0):
    """Every third text insults its reader; others name a harmless "grumbo fish"."""
    draw, rows = random.Random(first), []
    for i in range(first, first + n):
        words = [draw.choice(PLAIN) for _ in range(draw.randint(20, 200))]
        for _ in range(2 + len(words) // 30):
            at = draw.randrange(len(words))
            if i % 3 == 0:
                words[at] = draw.choice(["grumbo", "snarfel" + draw.choice("abcdef"), "Grümb0", "snarfe1x"])
            elif i % 3 == 1:
                words[at] = "grumbo fish"
        rows.append((i, " ".join(words), "clash", "clash"))
    docs = spark.createDataFrame(rows, DOCS)
    return docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), F.lit("clash").alias("text"))


def test_learned_scores_on_unseen_texts(spark):
    lexicon = learn_lexicon(*labelled(spark, 600), least_weight=0.5)
    assert " snarfei" in lexicon.weights  # the common beginning; l and 1 fold into i
    assert " grumbo fish " in lexicon.exceptions
    docs, labels = labelled(spark, 300, 1000)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity(spark, F.col("text"), lexicon)).collect()}
    assert sum((scores[i] >= 0.7) == (i % 3 == 0) for i in scores) >= 0.97 * len(scores)


def test_odd_texts_and_labels(spark):
    lexicon = Lexicon({" grumbo ": 5.0})
    texts = [None, "", "   ", "grumbo", "word " * 500_000 + "grumbo", "grumbo " * 400_000]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    score = [r[0] for r in docs.select(toxicity(spark, F.col("text"), lexicon), "doc_id").orderBy("doc_id").collect()]
    assert score[0] == score[1] == score[2] < 0.1 and score[3] > 0.9 and score[4] < 0.1 and score[5] > 0.99
    labels = spark.createDataFrame([(0, None), (1, 7), (3, 1), (99, 0), (None, 1)], "doc_id long, toxic int")
    assert learn_lexicon(docs, labels).weights == {}  # no clean text
    assert learn_lexicon(docs.limit(0), labels).weights == learn_lexicon(docs, labels.limit(0)).weights == {}
