"""Language profiles on made-up languages and real tables."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import language as m
from cardsentry.llm.queries import document_languages


def text(kind, seed, n=60):
    rng = random.Random(seed)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ß"], "cc": ["да", "не", "ло"]}[kind]
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n))


def test_identifies_languages_and_odd_texts(spark):
    labelled = [(i, text(k, i), k) for i, k in enumerate(["aa", "bb", "cc"] * 20)] + [(90, None, "aa"), (91, "x", None)]
    profiles = m.fit_profiles(spark.createDataFrame(labelled, "id long, text string, lang string"), max_documents=15)
    assert sorted(profiles) == ["aa", "bb", "cc"]
    rows = [(i, text(k, 1_000 + i), k) for i, k in enumerate(["aa", "bb", "cc"] * 5)]
    rows += [(50, None, "und"), (51, "", "und"), (52, "12 !? \n", "und"), (53, text("bb", 5, 300_000), "bb"), (0, rows[0][1], "aa")]
    got = m.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), profiles).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got) == sorted((i, k) for i, _, k in rows)
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "id long, text string, lang string")
    assert m.fit_profiles(none) == {}
    assert [r.lang_pred for r in m.identify(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), {}).collect()] == ["und"]
    assert m.identify(none, {"aa": [97]}).count() == 0


def test_counts_do_not_depend_on_blocks(monkeypatch):
    words = text("bb", 3, 500) + ", 42  x\n"
    whole = m.count_ngrams(words)
    monkeypatch.setattr(m, "CHARS_AT_ONCE", 37)
    for a, b in zip(whole, m.count_ngrams(words), strict=True):
        np.testing.assert_array_equal(a, b)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_held_out_accuracy(spark, request, name):
    folder = request.getfixturevalue(name)
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang", "text").distinct()
    joined = document_languages(spark, folder).distinct().join(truth, "doc_id").filter("held_out and lang is not null and length(text) > 50")
    assert joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
