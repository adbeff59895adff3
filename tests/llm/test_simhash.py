"""Fingerprints and components against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardsentry.llm import simhash
from cardsentry.llm.components import components


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(root[a], root[b])
            changed |= root[a] != m or root[b] != m
            root[a] = root[b] = m
    return root


def test_components_of_random_links(spark):
    random.seed(1)
    links = [(random.randrange(400), random.randrange(400)) for _ in range(230)] + [(i, i + 1) for i in range(500, 540)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    ids = {x for link in links if link[0] != link[1] for x in link}
    assert got == brute_components(ids, [x for x in links if x[0] != x[1]])


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tree_finds_every_pair_within_the_radius():
    rng = np.random.default_rng(2)
    values = np.unique(np.r_[rng.integers(0, 1 << 63, 300, dtype="u8"), *[np.uint64(5) ^ np.uint64(1 << int(i)) for i in rng.integers(0, 63, 60)]].astype("u8"))
    a, b = simhash.BKTree(values).search(values, 3)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == sorted(map(tuple, np.argwhere(near).tolist()))


@pytest.mark.parametrize("task_rows, shard_rows", [(50_000, 2_000), (7, 20)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, task_rows, shard_rows):
    monkeypatch.setattr(simhash, "TASK_ROWS", task_rows)
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "one", "One TWO", "a b c", "É a b"]
    for _ in range(25):
        base = [random.choice(words) for _ in range(300)]
        texts += [" ".join(base[:k] + ["x"] + base[k + 1 :]) for k in range(0, 300, 60)] + [" ".join(base)] * 2
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(9, texts[9], 0)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp int")).collect()
    prints = {i: brute_fingerprint(t) for i, t, _ in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    root = brute_components(prints, links)
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", root[i]) for i, *_ in rows)
    assert len(set(root.values())) < len(root)


def test_long_text_and_empty_table(spark, monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5_000))
    whole = simhash.fingerprint(text.encode(), 3)
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 113)
    assert simhash.fingerprint(text.encode(), 3) == whole == brute_fingerprint(text)
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (2, "a b c d"), (None, "no id"), (3, "other words here now"), (3, "other words here now")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "3", "None"]


def test_rows_without_an_id_link_others(spark, monkeypatch):
    # Three made-up fingerprints, each two bits from the next; only the outer ones have an id.
    monkeypatch.setattr(simhash, "fingerprints", lambda rows, _: rows.withColumn("fp", F.col("text").cast("long")))
    rows = [(1, "0"), (None, "3"), (7, "15"), (None, "4080"), (None, "4080")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), max_bits=2).collect()
    assert sorted((r.fingerprint[-3:], r.component_id) for r in got) == [("000", 1), ("003", 1), ("00f", 1), ("ff0", None), ("ff0", None)]


def test_only_the_copy_goes_of_rows_that_share_an_id(spark):
    rows = [(1, "a b c d"), (4, "a b c d"), (4, "nothing like the others"), (4, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d"), (4, "nothing like the others"), (4, None)]
