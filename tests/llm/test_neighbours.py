"""Nearest neighbours against brute force."""

import numpy as np
import pytest

from cardsentry.llm import neighbours


def brute(rows, queries, k):
    out = {}
    for q, v in queries:
        near = [(-float(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)), i) for i, w in rows if i != q and len(w) == len(v)]
        out[q] = [i for _, i in sorted((round(s, 12), i) for s, i in near)[:k]]
    return out


@pytest.mark.parametrize("clusters", [0, 30])
def test_recall_and_order(spark, monkeypatch, clusters):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2_000, 24)) * (0.3 if clusters else 1)
    if clusters:
        vectors += rng.normal(size=(clusters, 24))[rng.integers(0, clusters, 2_000)]
    vectors[1_000:1_300] = vectors[3]  # one very common vector
    rows = list(enumerate(vectors.tolist()))
    odd = [(5_000, None), (5_001, [0.0] * 24), (5_002, [None] + [1.0] * 23), (5_003, [float("nan")] * 24), (5_004, [float("inf")] * 24), (5_005, [1.0, 2.0]), (None, vectors[5].tolist())]
    table = spark.createDataFrame(rows + odd + rows[:9], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0 or vec_id = 3"), 5).toPandas().sort_values(["query_id", "rank"])
    queries = [(i, v) for i, v in rows if i % 20 == 0 or i == 3]
    expected = brute(rows, queries, 5)
    found = {q: r.vec_id.tolist() for q, r in got.groupby("query_id")}
    assert found[3] == [1_000, 1_001, 1_002, 1_003, 1_004] and found[1_020] == [3, 1_000, 1_001, 1_002, 1_003]
    assert set(found) == set(expected) and all(len(f) == 5 for f in found.values())
    assert sum(len(set(found[q]) & set(expected[q])) for q in expected) / (5 * len(expected)) > 0.95
    for q, w, s in zip(got.query_id, got.vec_id, got.score, strict=True):
        assert abs(s - np.dot(vectors[q], vectors[w]) / np.linalg.norm(vectors[q]) / np.linalg.norm(vectors[w])) < 1e-12


def test_fewer_candidates_than_wanted(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id = 1"), 5).collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 2), (2, 3)]
    assert neighbours.nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_parallel_vectors_tie(spark):
    rng = np.random.default_rng(6)
    one = rng.normal(size=8)
    rows = [(i, (one * rng.uniform(0.1, 9)).tolist()) for i in range(40)] + [(100 + i, rng.normal(size=8).tolist()) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id in (2, 30)"), 5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_queries_are_not_sent_to_every_machine(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 10)
    rng = np.random.default_rng(7)
    table = spark.createDataFrame(list(enumerate(rng.normal(size=(300, 8)).tolist())), "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id % 3 = 0"), 5)
    assert len(got.collect()) == 500
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
