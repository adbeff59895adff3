"""Duplicate lines against brute force."""

import random

import pytest

from cardsentry.llm import lines as m


def jaccard(a, b):
    a, b = ({x.lower()[i : i + 7] for i in range(len(x) - 6)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(m, "PART_KEYS", 500)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzéß") for _ in range(rng.randrange(2, 9)))
    pool = [" ".join(word() for _ in range(rng.randrange(10, 50))) for _ in range(60)]
    texts = [None, "", "short line\nshort line"]
    for _ in range(120):
        picked = []
        for line in rng.sample(pool, 2) + [" ".join(word() for _ in range(20))]:
            words = line.split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = word()
            picked.append(" ".join(words))
        texts.append("\n".join(picked))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[5], "clash")]
    table = spark.createDataFrame(rows, "doc_id long, text string, line string").coalesce(1)
    got = {(r.doc_id, r.line): (r.kept_id, r.kept_line) for r in m.duplicate_lines(table).collect()}

    every = [((i, k), x) for i, t, _ in rows if i is not None for k, x in enumerate((t or "").split("\n")) if x.strip()]
    root = {place: place for place, _ in every}
    links = [(p, q) for n, (p, x) in enumerate(every) for q, y in every[:n] if jaccard(x, y) >= 0.8]
    for _ in range(12):
        for p, q in links:
            root[p] = root[q] = min(root[p], root[q])
    expected = {p: r for p, r in root.items() if p != r}
    assert len(expected) > 80
    assert set(got.items()) <= set(expected.items()) and len(got) >= 0.98 * len(expected)


def test_one_line_of_each_stays(spark):
    long = "this made up line is long enough to count as a repeat"
    rows = [(1, f"{long}\nown text", 0), (2, f"head\n{long.upper()}", 0), (3, long, 0), (4, "", 0), (5, None, 0), (None, long, 0), (1, f"{long}\nown text", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n int").coalesce(1)
    got = sorted((str(r.doc_id), r.text) for r in m.without_duplicate_lines(table).collect())
    assert got == sorted([("1", f"{long}\nown text")] * 2 + [("2", "head"), ("4", ""), ("5", None), ("None", long)], key=lambda x: (x[0], x[1] or ""))


def test_short_copies_and_rows_of_one_id(spark):
    rows = [(1, "Yes.\n\nonly here"), (1, "No.\nYes."), (2, "Yes.\n\nNo.\nfresh"), (3, "ok")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.text) for r in m.without_duplicate_lines(table).collect())
    assert got == [(1, "No."), (1, "Yes.\n\nonly here"), (2, "\nfresh"), (3, "ok")]


def test_many_variants_of_one_line(spark):
    """A group far larger than any band's direct comparisons still ends as one component."""
    rng = random.Random(7)
    base = [f"{rng.randrange(10**6)}" for _ in range(60)]
    rows = []
    for i in range(3_000):
        words = list(base)
        for _ in range(2):
            words[rng.randrange(60)] = str(rng.randrange(10**6))
        rows.append((i, " ".join(words)))
    assert m.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 2_999


def test_pairs_among_many_lines_of_one_template(spark):
    """Lines that mostly are just too different to be repeats do not hide the pairs that are repeats."""
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template, texts = word(176), []
    for _ in range(1_500):
        shared = word(14)
        texts += [template + shared + word(14), template + shared + word(14)]
    assert jaccard(texts[0], texts[1]) > 0.8 > jaccard(texts[0], texts[2]) > 0.75
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {(r.doc_id, r.kept_id) for r in m.duplicate_lines(table).collect()}
    assert got <= {(i + 1, i) for i in range(0, 3_000, 2)} and len(got) >= 0.99 * 1_500


@pytest.mark.parametrize("rows", [[], [(1, "no repeats at all in this one line of made up text")]])
def test_nothing_to_find(spark, rows):
    assert m.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
