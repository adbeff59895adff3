"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint's bit is 1 if it is set in more than half of the hashes of the
document's word shingles.  Fingerprints within ``max_bits`` differing bits are
linked; a document's component is all it can reach over links.

Two fingerprints that differ in at most ``max_bits`` bits agree in at least one
of ``max_bits + 1`` blocks of bits.  So each distinct fingerprint goes to one
shard per block, chosen by the block's leading bits, and every link is found
inside some shard.  A shard's BK-tree keeps the children of a node by their
integer Hamming distance to it, and a search follows only the edges within
``max_bits`` of the probe's own distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from cardsentry.llm.batches import map_text
from cardsentry.llm.components import components
from cardsentry.session import materialize

SHARD_ROWS = 2_000  # wanted fingerprints in a shard
TASK_ROWS = 50_000  # a larger shard is cut into slices, compared pair by pair
FRONTIER = 1 << 21  # (probe, node) pairs in memory at once
WORDS_AT_ONCE = 200_000
NO_ID = 1 << 62  # nodes from here on stand for fingerprints without any id


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text; fewer words than a shingle form one shingle, none give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), 0
    last = max(1, len(words) - shingle_words + 1)
    for start in range(0, last, WORDS_AT_ONCE):
        part = words[start : min(start + WORDS_AT_ONCE, last) + shingle_words - 1]
        rows = zip(*(part[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in rows], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """Add ``fp``, the document's fingerprint as a signed 64-bit number."""

    def make():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], "<u8").view("<i8").tolist()]

    return map_text(documents, text, "fp long", make)


class BKTree:
    """A BK-tree in flat arrays, in breadth-first order.

    ``edges[i]`` is ``parent * 65 + distance`` of node ``i + 1``; it ascends, so
    the children of a node at a range of distances are one slice.
    """

    def __init__(self, values: np.ndarray):
        order, edges = [np.zeros(1, np.int64)], []
        rest, parent, made = np.arange(1, len(values)), np.zeros(len(values) - 1, np.int64), 1
        above = np.zeros(1, np.int64)  # node number -> item, for the level above
        first = 0
        while len(rest):
            key = parent * 65 + np.bitwise_count(values[rest] ^ values[above[parent - first]])
            by = np.argsort(key, kind="stable")
            rest, key = rest[by], key[by]
            new = np.r_[True, key[1:] != key[:-1]]
            order.append(rest[new])
            edges.append(key[new])
            above, first = rest[new], made
            parent = (made + np.cumsum(new) - 1)[~new]
            made += int(new.sum())
            rest = rest[~new]
        self.items = np.concatenate(order)
        self.values = values[self.items]
        self.edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (probe's position, item) within ``radius`` bits."""
        who, node = np.arange(len(probes)), np.zeros(len(probes), np.int64)
        found = []
        while len(who):
            distance = np.bitwise_count(probes[who] ^ self.values[node]).astype(np.int64)
            hit = distance <= radius
            found.append((who[hit], self.items[node[hit]]))
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right")
            n = high - low
            who = np.repeat(who, n)
            node = np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(who)) + 1
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For every value the smallest position it can reach over links."""
    tree, root = BKTree(values), np.arange(len(values))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    step = max(1, FRONTIER // len(values))
    for start in range(0, len(values), step):
        a, b = tree.search(values[start : start + step], radius)
        a, b = root[a + start], root[b]
        apart = a != b
        for x, y in np.unique(np.stack([a[apart], b[apart]], 1), axis=0).tolist():
            x, y = find(x), find(y)
            root[max(x, y)] = min(x, y)
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def near_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all ids of ``(id, fp)`` within ``max_bits`` bits of each other."""
    blocks = max_bits + 1
    width = 64 // blocks
    lead = min(width, max(0, math.ceil(math.log2(max(1, distinct.count()) / SHARD_ROWS))))
    # With one shard for all, one block is enough.
    shards = [
        F.shiftrightunsigned(F.shiftleft("fp", i * width), 64 - lead) * blocks + i if lead else F.lit(0).cast("long")
        for i in range(blocks if lead else 1)
    ]
    routed = distinct.select("id", "fp", F.explode(F.array(*shards)).alias("shard"))
    large = routed.groupBy("shard").count().filter(F.col("count") > TASK_ROWS)
    large = large.select("shard", F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("slices"))
    cut = (
        routed.join(large, "shard", "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("id"), "slices").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("id", "fp", "shard", F.least("own", "other").alias("s"), F.greatest("own", "other").alias("t"))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        root = linked(rows["fp"].to_numpy().view("<u8"), max_bits)
        moved = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return cut.groupBy("shard", "s", "t").applyInPandas(link, "a long, b long")


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int, id: str, text: str) -> DataFrame:
    """``id, digest, fp, component_id`` of every row; the digest tells texts apart that share an id."""
    rows = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    table = materialize(fingerprints(rows, shingle_words), "fingerprints")
    # A fingerprint without any id still links others, under a number above all ids.
    stand_in = F.lit(2 * NO_ID - 1) - F.monotonically_increasing_id()
    distinct = table.groupBy("fp").agg(F.min("id").alias("id")).select("fp", F.coalesce("id", stand_in).alias("id"))
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = components(near_fingerprints(distinct, max_bits))
    component = F.coalesce("component", "id")
    groups = distinct.join(roots, distinct.id == roots.node, "left").select("fp", F.when(component < NO_ID, component).alias("component_id"))
    return table.join(groups, "fp").select("id", "digest", "fp", "component_id")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and component: ``id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Ids are below 2 ** 62.  Documents without words have
    fingerprint zero and are linked like any other, and so are rows without an
    id: they get their group's component, or null if nothing in it has an id.
    Rows that share an id keep a row each.
    """
    return _grouped(documents, shingle_words, max_bits, id, text).select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of each component.

    Rows without an id stay, as do repeated rows of an id that is kept.  Of rows
    that share an id but not a text, only those go that are near-duplicates.
    """
    found = _grouped(documents, shingle_words, max_bits, id, text)
    copies = found.filter("id <> component_id").select("id", "digest")
    same = (documents[id] == copies["id"]) & (F.xxhash64(documents[text]) == copies["digest"])
    return documents.join(copies, same, "left_anti")
