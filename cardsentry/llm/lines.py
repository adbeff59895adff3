"""Fuzzy duplicate lines across documents, by MinHash.

Every line gets a signature of its character shingles.  Lines
that agree in a whole band of the signature are candidates, an exact Jaccard
similarity of their shingles decides, and a distributed union-find joins the
pairs; of each component one line is kept.

Exact copies are taken out first.  All lines that share a band are compared,
but a band that many lines share is not expanded into all its pairs.  Its lines
are described by how they differ from what most of them have in common.  Two
lines whose differences have nothing in common are at most as similar as each is
to the line nearest the middle, so that line links them; only lines too far from
it are looked up by the differences they share with others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardsentry.llm.batches import by_bytes, write_text
from cardsentry.llm.components import components

SHINGLE = 7
BANDS, ROWS = 12, 4
MIN_CHARS = 1
MIN_SIMILARITY = 0.8
BATCH_BYTES = 1 << 18
PART_KEYS = 500_000
CROWD = 16  # lines of a band up to which all pairs are written out
SAMPLE = 64  # lines that tell what a crowded band has in common
TINY = 1e-6
FACTOR = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64((1 << 64) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


def band_keys(lines: list[str]) -> np.ndarray:
    """One key per line and band.

    A signature takes the smallest hash in each of its bins; a bin without any
    borrows from the next.
    """
    bins = BANDS * ROWS
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    count = np.array([len(x) for x in lines]) - SHINGLE + 1
    line = np.repeat(np.arange(len(lines)), count)
    at = np.arange(len(line)) + line * (SHINGLE - 1)
    shingle = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        shingle = shingle * FACTOR + codes[i : i + len(shingle)]
    hashes = _mixed(_mixed(shingle)[at])
    # Sort by line, bin and hash in one number: 20 + 6 + 38 bits.
    place = line.astype(np.uint64) << np.uint64(6) | (hashes >> np.uint64(32)) % np.uint64(bins)
    order = np.sort(place << np.uint64(38) | (hashes & np.uint64((1 << 38) - 1)))
    place = order >> np.uint64(38)
    first = np.r_[True, place[1:] != place[:-1]]
    place = place[first].astype(np.int64)
    signature = np.full((len(lines), bins), EMPTY)
    signature[place >> 6, place & 63] = order[first] & np.uint64((1 << 38) - 1)
    short = np.flatnonzero((signature == EMPTY).any(axis=1))
    part = signature[short]
    while len(part) and (part == EMPTY).any():
        after = np.roll(part, -1, axis=1)
        part = np.where((part == EMPTY) & (after != EMPTY), _mixed(after + FACTOR) >> np.uint64(1), part)
    signature[short] = part
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for row in range(ROWS):
        keys = _mixed(keys * FACTOR + signature[:, row::ROWS])
    return keys


def link_groups(keys: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of lines that share a key, and ``(line, key)`` for keys that more than ``CROWD`` lines share."""
    by = np.argsort(keys, kind="stable")
    keys, lines = keys[by], lines[by]
    _, index, size = np.unique(keys, return_inverse=True, return_counts=True)
    crowded = size[index] > CROWD
    crowds = np.stack([lines[crowded], keys[crowded].view(np.int64)], 1)
    keys, lines = keys[~crowded], lines[~crowded]
    pairs = [np.zeros((0, 2), np.int64)]
    for gap in range(1, min(CROWD, len(keys))):
        same = np.flatnonzero(keys[gap:] == keys[:-gap])
        pairs.append(np.stack([lines[same], lines[same + gap]], 1))
    return np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0), crowds


def candidates(lines: DataFrame, count: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``lines (line, text)`` that agree in a band; where ``crowded``, a line and its band's key.

    Keys travel packed into arrays, one per batch and part of the key range.
    """
    parts = max(1, count * BANDS // PART_KEYS)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].str.lower().tolist(), np.repeat(batch["line"].to_numpy(), BANDS)
            keys = [band_keys(texts[part]) for part in by_bytes(texts, BATCH_BYTES)]
            if not keys:
                continue
            keys = np.concatenate(keys).ravel()
            part = (keys % np.uint64(parts)).astype(np.int64)
            by = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[by])) + 1
            rows = [(int(part[at[0]]), keys[at].tobytes(), ids[at].tobytes()) for at in np.split(by, cuts)]
            yield pd.DataFrame(rows, columns=["part", "keys", "lines"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, crowds = link_groups(np.frombuffer(b"".join(rows["keys"]), np.uint64), np.frombuffer(b"".join(rows["lines"]), np.int64))
        return pd.DataFrame(np.concatenate([pairs, crowds]), columns=["a", "b"]).assign(crowded=np.arange(len(pairs) + len(crowds)) >= len(pairs))

    packed = lines.select("line", "text").mapInPandas(pack, "part long, keys binary, lines binary")
    return packed.groupBy("part").applyInPandas(link, "a long, b long, crowded boolean")


def _shingles(text: str) -> np.ndarray:
    """Distinct hashes of a line's shingles, in order."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    found = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        found = found * FACTOR + codes[i : i + len(found)]
    return np.unique(_mixed(found))


def link_distant(lines: np.ndarray, excess: np.ndarray, differences: list[np.ndarray], min_similarity: float) -> list[tuple[int, int]]:
    """Links that join all similar lines of a crowd, beyond those to its middle line.

    Lines too far from the middle are compared with every line that shares a
    difference with them; a link is left out if others join its lines already.
    """
    middle = int(excess.argmin())
    near = excess + excess[middle] <= TINY
    group = np.where(near, middle, np.arange(len(lines)))
    owner = np.repeat(np.arange(len(lines)), [len(d) for d in differences])
    _, index, size = np.unique(np.concatenate(differences), return_inverse=True, return_counts=True)
    starts, holders = np.cumsum([0, *size]), owner[np.argsort(index, kind="stable")]
    firsts, links = np.cumsum([0, *(len(d) for d in differences)]), []
    for i in np.flatnonzero(~near):
        own = index[firsts[i] : firsts[i + 1]]
        shared = [holders[starts[e] : starts[e + 1]] for e in own[size[own] > 1]]
        if not shared:
            continue
        common = np.bincount(np.concatenate(shared), minlength=len(lines))
        alike = np.flatnonzero((common > 0) & (excess + excess[i] <= 2 * (1 + min_similarity) * common + TINY))
        groups, one = np.unique(group[alike], return_index=True)
        other = groups != group[i]
        links += [(int(lines[i]), int(lines[alike[k]])) for k in one[other]]
        if other.any():
            group[np.isin(group, groups)] = group[i]
    return links


def crowd_links(crowds: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """Links ``(a, b)`` between similar lines that join all similar lines of each of ``crowds (line, key)``.

    With ``d`` differences from any common set, a line of ``n`` shingles has an
    excess of ``(1 + s) d - (1 - s) n``.  Two lines that share ``c`` differences
    have a similarity of ``s`` or more exactly if their excesses sum to at most
    ``2 (1 + s) c``.
    """
    rows = write_text(crowds.join(lines.select("line", "text"), "line"), "crowds")
    sizes = rows.groupBy("key").agg(F.count("*").alias("n"))
    some = rows.join(sizes, "key").filter(F.pmod(F.xxhash64("line", "key"), "n") < SAMPLE)

    @F.pandas_udf("binary")
    def common(samples: pd.Series) -> pd.Series:
        out = []
        for texts in samples:
            found, count = np.unique(np.concatenate([_shingles(t) for t in texts]), return_counts=True)
            out.append(found[2 * count > len(texts)].tobytes())
        return pd.Series(out, dtype=object)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            excess, differences = [], []
            for text, centre in zip(batch["text"], batch["centre"], strict=True):
                own = _shingles(text)
                different = np.setxor1d(own, np.frombuffer(centre or b"", np.uint64), assume_unique=True)
                excess.append((1 + min_similarity) * len(different) - (1 - min_similarity) * len(own))
                differences.append(different.tobytes())
            yield batch[["key", "line"]].assign(excess=excess, differences=differences)

    centres = some.groupBy("key").agg(F.collect_list("text").alias("texts")).select("key", common("texts").alias("centre"))
    described = rows.join(centres, "key", "left").select("key", "line", "text", "centre")
    described = write_text(described.mapInPandas(describe, "key long, line long, excess double, differences binary"), "differences")
    middles = described.groupBy("key").agg(F.min(F.struct("excess", "line")).alias("middle"), F.max("excess").alias("most"))
    middles = write_text(middles.select("key", F.col("middle.line").alias("b"), F.col("middle.excess").alias("least"), "most"), "middles")
    near = described.select("key", "line", "excess").join(middles, "key").filter((F.col("excess") + F.col("least") <= TINY) & (F.col("line") != F.col("b")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        differences = [np.frombuffer(d, np.uint64) for d in rows["differences"]]
        return pd.DataFrame(link_distant(rows["line"].to_numpy(), rows["excess"].to_numpy(), differences, min_similarity), columns=["a", "b"])

    spread = described.join(middles.filter(F.col("most") + F.col("least") > TINY).select("key"), "key", "left_semi")
    return near.select(F.col("line").alias("a"), "b").unionAll(spread.groupBy("key").applyInPandas(link, "a long, b long"))


def similar(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``(a, b, text_a, text_b)`` whose shingle sets have at least that Jaccard similarity."""

    def shingles(text: str) -> set[str]:
        return {text[i : i + SHINGLE] for i in range(len(text) - SHINGLE + 1)}

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep, last, of_last = [], None, set()
            for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
                a, b = a.lower(), b.lower()
                if b != last:
                    last, of_last = b, shingles(b)
                own = shingles(a)
                both = len(own & of_last)
                keep.append(both >= min_similarity * (len(own) + len(of_last) - both))
            yield batch.loc[keep, ["a", "b"]]

    return pairs.mapInPandas(check, "a long, b long")


def _repeats(documents: DataFrame, min_similarity: float, min_chars: int, id: str, text: str) -> DataFrame:
    """``id, row, line, kept_id, kept_line``, where ``row`` is a hash of the text that tells rows of one id apart."""
    source = documents.filter(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.xxhash64(text).alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "text"))
    source = source.filter((F.length("text") >= min_chars) & F.col("text").rlike("\\S")).withColumn("line", F.monotonically_increasing_id())
    lines = write_text(source.withColumn("h", F.xxhash64("text")).withColumn("g", F.xxhash64("text", F.lit(1))), "lines")

    # Copies first: 128 bits of hash tell them, and they need no comparison.
    # The first of each is written out, so that the join can split a line with very many copies.
    firsts = lines.groupBy("h", "g").agg(F.min("line").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    firsts = write_text(firsts, "firsts")
    copies = write_text(lines.select("line", "h", "g").join(firsts, ["h", "g"]).filter("line <> first").select("line", "first"), "copies")
    originals = lines.select("line", "text").join(copies.select("line"), "line", "left_anti")
    originals = originals.filter(F.length("text") >= SHINGLE)
    found = write_text(candidates(originals, lines.count()), "candidates")
    pairs = found.filter("not crowded").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    crowds = found.filter("crowded").select(F.col("a").alias("line"), F.col("b").alias("key"))

    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    texts = write_text(lines.select("line", "text").join(wanted, "line", "left_semi"), "texts")
    compared = pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a")
    compared = compared.join(texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b")
    near = components(similar(compared, min_similarity).unionAll(crowd_links(crowds, lines, min_similarity)))

    repeats = copies.unionAll(near.filter("node <> component").select("node", "node"))
    repeats = repeats.join(near.withColumnRenamed("node", "first"), "first", "left").select("line", F.coalesce("component", "first").alias("kept"))
    places = lines.select("line", "id", "row", "at")
    kept = places.select(F.col("line").alias("kept"), F.col("id").alias("kept_id"), F.col("row").alias("kept_row"), F.col("at").alias("kept_line"))
    found = repeats.join(places, "line").join(kept, "kept").filter("not (id = kept_id and row = kept_row and at = kept_line)")
    return found.select("id", "row", F.col("at").alias("line"), "kept_id", "kept_line").distinct()


def duplicate_lines(documents: DataFrame, min_similarity: float = MIN_SIMILARITY, min_chars: int = MIN_CHARS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines that repeat another line: ``id, line, kept_id, kept_line``.

    Lines count from 0.  The kept line is the first of its component in the
    order of the table.  Exact copies count from ``min_chars`` characters on,
    similar lines from the length of a shingle; blank lines never do.  Rows
    without an id or text are left out.  A row that occurs more than once
    repeats nothing of itself.
    """
    return _repeats(documents, min_similarity, min_chars, id, text).drop("row").withColumnRenamed("id", id).distinct()


def without_duplicate_lines(documents: DataFrame, min_similarity: float = MIN_SIMILARITY, min_chars: int = MIN_CHARS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines; those of which nothing is left go."""
    found = _repeats(documents, min_similarity, min_chars, id, text)
    removed = found.groupBy("id", "row").agg(F.collect_list("line").alias("_removed"))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, lines in zip(texts, removed, strict=True):
            if lines is not None:
                gone = set(lines.tolist())
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        return pd.Series(out, dtype=object)

    same = (F.col(f"d.{id}") == F.col("r.id")) & (F.xxhash64(f"d.{text}") == F.col("r.row"))
    joined = documents.alias("d").join(removed.alias("r"), same, "left").select("d.*", "_removed").withColumn(text, rest(text, "_removed"))
    return joined.filter(F.col("_removed").isNull() | (F.trim(F.regexp_replace(text, "\\s+", " ")) != "")).select(*documents.columns)
