"""The line field: exact marginals, and held-out accuracy."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from cardsentry.llm import quality as m
from cardsentry.llm.queries import document_quality


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(9)
    lengths, steps = np.array([1, 4, 2, 5, 1]), rng.normal(size=(2, 2))
    emission = rng.normal(size=lengths.sum()) * 3
    good, expected = m.marginals(emission, steps, lengths)
    totals, place = np.zeros((2, 2)), 0
    for n in lengths:
        e = emission[place : place + n]
        weights = {y: np.exp(sum(e[i] * y[i] for i in range(n)) + sum(steps[a, b] for a, b in itertools.pairwise(y))) for y in itertools.product((0, 1), repeat=int(n))}
        z = sum(weights.values())
        np.testing.assert_allclose(good[place : place + n], [sum(w for y, w in weights.items() if y[i]) / z for i in range(n)])
        for y, w in weights.items():
            for a, b in itertools.pairwise(y):
                totals[a, b] += w / z
        place += n
    np.testing.assert_allclose(expected, totals)


def test_odd_texts_get_a_score(spark):
    field = m.LineField(np.full(m.FEATURES, 0.1), np.eye(2))
    texts = [None, "", "\n\n", "a", "é\n" * 50_000, "x" * 1_000_000, "a"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = m.score(spark.createDataFrame(rows, "doc_id long, text string, score string"), field).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[3] == scores[6]
    assert m.score(spark.createDataFrame([], "doc_id long, text string"), field).count() == 0


def test_without_labels_nothing_is_rejected(spark):
    documents, labels = spark.createDataFrame([(1, "a")], "id long, text string"), spark.createDataFrame([], "id long, label int")
    assert m.score(documents, m.fit(documents, labels)).first().predicted == 1


def test_fitting_reads_a_bounded_number_of_lines(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(m, "fit_lines", lambda lines, label: seen.append((len(label), len(lines.length))))
    # 400 rows of one id, and documents of 100 lines each.
    documents = spark.createDataFrame([(0, "a")] * 400 + [(i, "b\n" * 99) for i in range(1, 40)], "id long, text string")
    labels = spark.createDataFrame([(0, 0)] * 400 + [(i, 1) for i in range(1, 40)], "id long, label int")
    m.fit(documents, labels)
    m.fit(documents, labels, max_lines=2_000)
    assert seen == [(439, 4_300), (410, 1_400)]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    joined = document_quality(spark, folder).join(labels, "doc_id").filter("held_out")
    right = joined.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share")).collect()
    assert {r.quality for r in right} == {0, 1} and min(r.share for r in right) > 0.9
