from hashlib import sha256

from pyspark.sql import functions as F

from cardsentry.llm import manifest as m

COLUMNS = ["doc_id", "source", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root, and for every node the digests beside its way there, level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 3
            beside[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 3])))
            at[i] = place // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def check(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, root string")
    got = m.verify_versions(table, COLUMNS, "source", "doc_id", {"text": F.replace("text", F.lit("x"), F.lit(""))}, copies=True)
    found = {r.doc_id: r for r in got.collect()}
    assert len(found) == len(rows)
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(*r) for r in groups[s]]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    for k, s in enumerate(names):
        for r, lower in zip(groups[s], trees[s][1]):
            node, copies = leaf(r[0], r[1], r[2] and r[2].replace("x", "")), []
            for before, after in lower + upper[k]:
                node = digest(before + node + after)
                copies.append(node)
            proof = digest("".join(a + b for a, b in lower + upper[k]))
            unchanged = "x" not in (r[2] or "")
            assert tuple(found[r[0]]) == (r[0], leaf(*r), trees[s][0], root, proof, node, unchanged, [] if unchanged else copies)


def test_equals_a_plain_tree(spark):
    rows = [(i, "big", "text x" if i % 3 else "text") for i in range(5000)]  # more than one block, the last run of one
    rows += [(5000 + i, None, None) for i in range(4)] + [(6000, "é", "x"), (6001, "", ""), (6002, "z", "ü\n" * 100_000)]
    check(spark, rows)


def test_small_trees(spark):
    check(spark, [(1, "a", "x")])
    check(spark, [(1, "a", "x"), (2, "b", "y")])
    check(spark, [(i, "a", "x") for i in range(4)])


def test_repeated_rows_and_missing_ids(spark):
    table = spark.createDataFrame([(None, "a", "1"), (None, "a", "1"), (1, "a", "2"), (1, "a", "3")], "doc_id long, source string, text string")
    got = m.verify_versions(table, COLUMNS, "source", "doc_id", {}).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert m.verify_versions(table.limit(0), COLUMNS, "source", "doc_id", {}).count() == 0
