import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import toxicity as m
from cardsentry.llm.queries import document_toxicity

# Mild insults and disguises of them, made up for the tests.
CLEAN = ["the garden was lit by lamps", "a worthy moral tale of an idiom", "she told us not to loiter, so we moved on"]
TOXIC = ["you idiot", "what a moron you are", "idiot and moron alike"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(t,) for t in (CLEAN + TOXIC) * 5]
    return m.character_model(spark.createDataFrame(texts, "text string"))


def test_character_counts(spark):
    texts = ["Ab  é1", None, "", "ab\nab", "語a"]
    words = [w for t in texts for w in (t or "").lower().replace("語", " ").split()]
    code = lambda c: int(m._code[ord(c)]) if c != " " else 0
    joined = [code(c) for c in " " + " ".join(words) + " "]
    expected = {}
    for a, b, c in zip(joined, joined[1:], joined[2:]):
        gram = (a * m.SYMBOLS + b) * m.SYMBOLS + c
        expected[gram] = expected.get(gram, 0) + 1
    got = m.character_counts(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    assert {r.gram: r.n for r in got.collect()} == expected


@pytest.mark.parametrize("text", ["1d10t", "i d 1 o", "mooor0n", "a55", "x.y.z", "l00k", "$o!"])
def test_decoding_finds_the_cheapest_path(model, text):
    cost = model.ravel().tolist()
    latin = text.encode("latin-1")

    def price(path):
        a = b = 0
        total = sum(extra for _, _, extra in path)
        for c in itertools.chain(*(codes for codes, _, _ in path), [0]):
            if c or b:
                total += cost[(a * m.SYMBOLS + b) * m.SYMBOLS + c]
                a, b = b, c
        return total

    written = lambda path: "".join(w if w is not None else "".join(m._LETTERS[c].decode("latin-1") for c in codes) for codes, w, _ in path)
    paths = sorted(itertools.product(*m._choices(text, latin, 0, len(text), cost)), key=price)
    got = m.decode(text, latin, 0, len(text), cost)
    assert got in {written(p) for p in paths if price(p) < price(paths[0]) + 1e-6}


def test_disguises_are_restored_and_plain_text_stays(model):
    restore = m.Restorer(model)
    for disguised in ["you 1diot", "you i d i o t", "you idiooot", "you id!ot", "you !d10t"]:
        assert restore(disguised) == "you idiot"
    for plain in [*CLEAN, "", "call 555 0199 now!!!", "語 текст naïve", "a, b", "line one\nline two"]:
        assert restore(plain) == plain.lower()


def test_toxic_words_are_learned_and_found_in_disguise(spark, model):
    texts = (CLEAN + TOXIC) * 10
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    labels = spark.createDataFrame([(i, int(t in TOXIC)) for i, t in enumerate(texts)], "id long, label int")
    words = m.fit(rows, labels, model)
    odd = [None, "", "\n\n", "a 1d1ot", "a 1d1ot", "a gardener", "é" * 200_000, "the garden " * 50_000 + "m0ron"]
    got = m.score(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(odd)], "doc_id long, text string, score string"), words, model).collect()
    assert [r.predicted for r in sorted(got, key=lambda r: r.doc_id)] == [0, 0, 0, 1, 1, 0, 0, 1]
    assert m.score(spark.createDataFrame([], "doc_id long, text string"), words, model).count() == 0


def test_without_labels_nothing_is_toxic(spark, model):
    rows, labels = spark.createDataFrame([(1, "you idiot")], "id long, text string"), spark.createDataFrame([], "id long, label int")
    assert m.score(rows, m.fit(rows, labels, model), model).first().predicted == 0


def test_sample_is_bounded(spark):
    from cardsentry.llm.batches import labelled_sample

    rows = spark.createDataFrame([(i % 50, "x" * 1000) for i in range(400)], "id long, text string")
    labels = spark.createDataFrame([(i % 50, i % 2) for i in range(400)], "id long, label int")
    assert labelled_sample(rows, labels, 1000, 1 << 20).count() == 400
    assert labelled_sample(rows, labels, 10, 1 << 20).count() == 80
    assert labelled_sample(rows, labels, 1000, 100_000).count() == 96


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    joined = document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out")
    right = {r.toxic: r.share for r in joined.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.85 and right[0] > 0.98 and not np.isnan(right[0])
