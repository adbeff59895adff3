"""Contamination against a plain search for every window."""

import hashlib
import random
import re

import pytest

from cardsentry.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
    listed = sorted(x for x in found if x is not None)
    return len(own), len(hit), len(listed), hashlib.sha256(",".join(listed).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block", [1 << 21, 64])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(c, "BATCH_BYTES", block)
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "É", "straße", "x1", "42", "naïve", "word"] + [f"w{i}" for i in range(40)]
    passage = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(f"i{k}", passage(rng.choice([12, 30, 10, 4, 7]))) for k in range(25)]
    items += [("i3", items[3][1]), ("same", items[0][1]), (None, items[1][1]), ("none", None), ("blank", " .,"), ("one", "unique1"), ("two", "w1 w2")]
    texts = [None, "", "...", "unique1", "w1", "W1,\n(w2)", passage(9)]
    for _ in range(40):
        part = rng.choice(items)[1] or ""
        cut = rng.randrange(3)
        texts.append(passage(rng.randrange(30)) + " ; " + " - ".join(part.upper().split(" ")[cut:]) + "\t" + passage(rng.randrange(60)))
    texts.append(passage(3_000) + " " + items[0][1] + " " + items[0][1])
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(8, texts[8], 0), (None, texts[9], 0)]
    got = c.contamination(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(str((i, *brute(t, items))) for i, t, _ in rows)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id string, text string")
    assert c.contamination(documents, items).collect()[0].contaminated is False
    assert c.contamination(documents.limit(0), items).count() == 0
