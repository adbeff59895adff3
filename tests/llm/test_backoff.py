"""Stupid-backoff scores against plain counting."""

import math
import random
from collections import Counter

import pytest

from cardsentry.llm import backoff, queries


def brute(documents, order):
    grams = [Counter(tuple(d[i : i + n]) for n in range(1, order + 1) for i in range(len(d) - n + 1)) for d in documents]
    total, n_words = sum(grams, Counter()), sum(map(len, documents))
    for d, own in zip(documents, grams, strict=True):
        c = lambda g: total[g] - own[g]
        score = 0.0
        for i, word in enumerate(d):
            s = max(c((word,)), 1) / max(n_words - len(d), 1)
            for n in range(2, min(order, i + 1) + 1):
                g = tuple(d[i - n + 1 : i + 1])
                s = c(g) / c(g[:-1]) if c(g) else 0.4 * s
            score += math.log(s)
        yield len(d), score


@pytest.mark.parametrize("order, batch", [(2, 300), (3, 1 << 20), (1, 50)])
def test_scores_equal_plain_counts(spark, monkeypatch, order, batch):
    monkeypatch.setattr(backoff, "BATCH_BYTES", batch)
    monkeypatch.setattr(backoff, "PART_ENTRIES", 200)
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["the", "of", "é", "cat", *map(str, range(30))], [20, 9, 5, 5] + [1] * 30, k=rng.randrange(50))) for _ in range(60)]
    texts += [texts[0], "unique", "", None, "the " * 2_000]
    rows = [(2**60 + i, t, 0) for i, t in enumerate(texts)] + [(None, texts[1], 0)]
    got = backoff.backoff_scores(spark.createDataFrame(rows, "doc_id long, text string, words int"), order).collect()
    expected = {}
    for (i, *_), value in zip(rows, brute([(t or "").split() for _, t, _ in rows], order), strict=True):
        expected[i] = value
    assert len(got) == len(rows)
    for r in got:
        n, score = expected[r.doc_id]
        assert r.n_words == n and math.isclose(r.log_score, score, abs_tol=1e-6) and (r.mean_log_score is None) == (n == 0)


def test_no_documents(spark):
    assert backoff.backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_longer_phrases_count(spark, tmp_path):
    """Two texts of equally common words and word pairs differ if only one has known triples."""
    texts = ["a b c", "a b c", "x b y", "x b y", "a b y"]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.log_score for r in queries.document_model_scores(spark, str(tmp_path)).collect()}
    for i, (_, score) in enumerate(brute([t.split() for t in texts], 3)):
        assert math.isclose(got[i], score, abs_tol=1e-6)
