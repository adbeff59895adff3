"""Benchmark passages in documents, found by a prefix-filtered set join.

A window is ``window_words`` consecutive words of a benchmark item, or a whole
shorter item.  A document that contains a window contains each of the window's
shingles, so one of them is enough to find it: the one that is rarest over all
documents.  Documents are joined to windows on that shingle alone, bounds on
position and length drop windows that would stick out of the document, and the
words at that place must then equal the window's.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from cardsentry.llm.batches import map_text
from cardsentry.session import materialize

SHINGLE_WORDS = 5
SLOTS = 1 << 22  # slots of the filter that documents' shingles pass first
BATCH_BYTES = 1 << 21
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

_word = np.zeros(256, bool)
_word[48:58] = _word[97:123] = _word[128:] = True


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(FACTOR)
    return x ^ (x >> np.uint64(29))


class Words:
    """Words of a lower-cased UTF-8 text: where they start and end, and their hashes."""

    def __init__(self, text: bytes):
        self.text = text.lower()
        data = np.frombuffer(self.text, np.uint8)
        inside = np.r_[False, _word[data], False]
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = turns[::2], turns[1::2]
        self.hash = np.zeros(len(self.start), np.uint64)
        first = 0
        while first < len(self.start):  # sums of byte x power, block by block
            offset = self.start[first]
            last = max(first + 1, int(np.searchsorted(self.end, offset + BATCH_BYTES, side="right")))
            size = 1 << int(self.end[last - 1] - offset).bit_length()
            block = data[offset : self.end[last - 1]].astype(np.uint64) + np.uint64(1)
            sums = np.r_[np.uint64(0), np.cumsum(block * _powers(FACTOR, size)[: len(block)], dtype=np.uint64)]
            low, high = self.start[first:last] - offset, self.end[first:last] - offset
            self.hash[first:last] = _mixed((sums[high] - sums[low]) * _powers(INVERSE, size)[low])
            first = last

    def __len__(self) -> int:
        return len(self.start)

    def shingles(self, n: int) -> np.ndarray:
        """Hash of every ``n`` consecutive words."""
        count = max(0, len(self) - n + 1)
        out = np.full(count, n, np.uint64)
        for i in range(n):
            out = out * np.uint64(FACTOR) + self.hash[i : i + count]
        return _mixed(out)

    def join(self, first: int, last: int) -> str:
        """The words ``first`` to ``last - 1``, a blank between them."""
        return " ".join(self.text[self.start[i] : self.end[i]].decode("utf-8", "replace") for i in range(max(first, 0), min(last, len(self))))


def benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Windows of ``items (item_id, text)``: ``item_id, window, words, shingles`` in order of place."""

    def make():
        def describe(texts):
            found = []
            for words in map(Words, (t or b"" for t in texts)):
                w = min(window_words, len(words))
                n = min(SHINGLE_WORDS, w)
                hashes = words.shingles(n).view("<i8").tolist() if w else []
                found.append([{"window": words.join(i, i + w), "words": w, "shingles": hashes[i : i + w - n + 1]} for i in range(len(words) - w + 1 if w else 0)])
            return [found]

        return describe

    rows = map_text(items, "text", "found array<struct<window:string,words:int,shingles:array<long>>>", make)
    return rows.select("item_id", F.inline("found"))


def candidates(documents: DataFrame, windows: DataFrame, window_words: int) -> DataFrame:
    """Every document with ``n_words`` and the places whose shingle may be one of the windows'.

    A place has its position, shingle hash and the words around it.  The filter
    has a fixed size, however many windows there are.
    """
    shingles = windows.select("words", F.explode("shingles").alias("shingle"))
    sizes = [r[0] for r in shingles.select(F.least("words", F.lit(SHINGLE_WORDS))).distinct().collect()]
    slots = np.zeros(SLOTS, bool)
    filled = shingles.select(F.col("shingle").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct()
    slots[filled.toPandas()["slot"].to_numpy(np.int64)] = True
    packed = documents.sparkSession.sparkContext.broadcast(np.packbits(slots))

    def make():
        slots = np.unpackbits(packed.value).view(bool)

        def places(text: bytes) -> tuple[int, list[dict]]:
            words, found = Words(text), []
            for n in sizes:
                hashes = words.shingles(n)
                for i in np.flatnonzero(slots[(hashes & np.uint64(SLOTS - 1)).view(np.int64)]).tolist():
                    low = max(0, i + n - window_words)
                    found.append({"at": i, "shingle": int(hashes[i].view(np.int64)), "low": low, "around": words.join(low, i + window_words)})
            return len(words), found

        return lambda texts: list(zip(*(places(t or b"") for t in texts), strict=True)) or [[], []]

    return map_text(documents, "text", "n_words long, places array<struct<at:int,shingle:long,low:int,around:string>>", make)


def occurrences(found: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: ``row, start, words, window``."""
    places = found.select("row", "n_words", F.inline("places"))
    counts = places.groupBy("shingle").agg(F.count("*").alias("n"))
    distinct = windows.dropDuplicates(["window"]).select("window", "words", F.posexplode("shingles").alias("offset", "shingle"))
    # A shingle that no document has rules its windows out.
    rarity = distinct.join(counts, "shingle", "left").groupBy("window", "words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest")
    )
    prefixes = rarity.filter("rarest.n > 0").select("window", "words", "rarest.offset", "rarest.shingle")
    start = F.col("at") - F.col("offset")
    joined = places.join(prefixes, "shingle").withColumn("start", start).filter("start >= 0 and start + words <= n_words")
    same = F.array_join(F.slice(F.split("around", " "), F.col("start") - F.col("low") + 1, F.col("words")), " ") == F.col("window")
    return joined.filter(same).select("row", "start", "words", "window")


def contamination(documents: DataFrame, items: DataFrame, window_words: int = 10, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which words of every document lie in windows of ``items (item_id, text)``.

    One row per document: ``id, n_words, n_hit, n_items, items_sha256,
    contaminated``.  Words are runs of digits, letters a to z (A to Z count as
    lower case) and non-ASCII characters.  Null texts have no words, and items
    without words no windows; an item without an id marks words but is not
    listed.
    """
    windows = materialize(benchmark_windows(items.select("item_id", "text"), window_words), "windows")
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = materialize(candidates(source, windows, window_words).withColumn("row", F.monotonically_increasing_id()), "places")
    hits = materialize(occurrences(found, windows), "occurrences")
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", "start", (F.col("start") + F.col("words")).alias("end")).distinct()
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    n_hit = spans.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0))).groupBy("row").agg(F.sum("new").alias("n_hit"))
    owners = windows.select("window", F.col("item_id").cast("string").alias("item_id")).distinct()
    listed = hits.select("row", "window").distinct().join(owners, "window").groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    rows = found.select("row", "id", "n_words").join(n_hit, "row", "left").join(listed, "row", "left")
    listed_items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select(
        F.col("id").alias(id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed_items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
