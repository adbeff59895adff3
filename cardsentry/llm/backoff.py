"""Language-model scores of documents by stupid backoff over the corpus itself.

A word's score is its n-gram's count over the count of the n-gram's history;
an n-gram that is not seen elsewhere backs off to a shorter one at a fixed
cost.  A document's own n-grams are not counted when it is scored, or every
rare text would predict itself.

The count tables are partitioned by n-gram hash.  Documents are exploded into
n-grams in batches of some megabytes; each batch sends every partition its
distinct n-grams with their counts, packed into arrays, and gets the counts of
all other batches back.  So even the most common n-gram is one entry per batch.
Hashes travel sorted, as steps from one to the next, and all arrays and texts
compressed, which keeps the shuffled n-grams small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from cardsentry.llm.batches import by_bytes, write_text
from cardsentry.llm.contamination import Words

BATCH_BYTES = 4 << 20
PART_ENTRIES = 4_000_000
BACKOFF = 0.4


class Grams:
    """All n-grams of a batch of texts, order by order: hashes, and where each document's begin."""

    def __init__(self, texts, order: int):
        words = [Words(t or b"") for t in texts]
        self.n_words = np.array([len(w) for w in words], np.int64)
        self.hashes = [np.concatenate([w.shingles(n) for w in words]) for n in range(1, order + 1)]
        self.per_document = [np.maximum(self.n_words - n + 1, 0) for n in range(1, order + 1)]
        self.distinct, self.index = np.unique(np.concatenate(self.hashes), return_inverse=True)
        self.counts = np.bincount(self.index, minlength=len(self.distinct))


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte of equal weight."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def _texts(sizes: np.ndarray, packed: bytes) -> list[bytes]:
    """The texts of a batch from their sizes and their compressed whole."""
    ends = np.cumsum(sizes, dtype=np.int64)
    whole = pa.decompress(packed, int(ends[-1]), "zstd", asbytes=True) if ends[-1] else b""
    return [whole[end - size : end] for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]


def _parts(distinct: np.ndarray, parts: int) -> np.ndarray:
    """Which slice of the distinct hashes, in order, each of the partitions gets."""
    part = ((distinct >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _others(batches: DataFrame, parts: int, order: int) -> DataFrame:
    """What all other batches count of a batch's n-grams: ``batch, part, others``, in the order of its distinct n-grams."""
    # Within a partition 40 bits tell its few million n-grams apart.
    unused = np.uint64(max(0, 24 - parts.bit_length()))

    def ask(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for several in rows:
            for number, sizes, texts in zip(*(several.column(c) for c in ("batch", "sizes", "texts")), strict=True):
                grams = Grams(_texts(sizes.values.to_numpy(), texts.as_py()), order)
                keys, cuts = grams.distinct >> unused, _parts(grams.distinct, parts)
                slices = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                found = [(number.as_py(), p, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(grams.counts[a:b])) for p, a, b in slices]
                columns = [pa.array(list(x), t) for x, t in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=False)]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, ["batch", "part", "keys", "counts"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in rows["keys"]]
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        _, index = np.unique(np.concatenate(keys), return_inverse=True)
        own = np.concatenate([_unpack(x) for x in rows["counts"]]).astype(np.int64)
        others = np.bincount(index, own).astype(np.int64)[index] - own
        return rows[["batch", "part"]].assign(others=[_pack(x) for x in np.split(others, cuts)])

    asked = batches.select("batch", "sizes", "texts").mapInArrow(ask, "batch long, part int, keys binary, counts binary")
    return asked.groupBy("part").applyInPandas(count, "batch long, part int, others binary")


def _score(grams: Grams, totals: np.ndarray, corpus_words: int) -> np.ndarray:
    """Sum of log scores per document."""
    n_documents = len(grams.n_words)
    starts = np.cumsum([0, *(len(h) for h in grams.hashes)])
    others = []
    for n, per_document in enumerate(grams.per_document):
        index = grams.index[starts[n] : starts[n + 1]]
        owner = np.repeat(np.arange(n_documents), per_document)
        _, same, own = np.unique(owner * len(totals) + index, return_inverse=True, return_counts=True)
        others.append(totals[index] - own[same])
    document = np.repeat(np.arange(n_documents), grams.n_words)
    place = np.arange(len(document)) - np.repeat(np.cumsum(grams.n_words) - grams.n_words, grams.n_words)
    score = np.maximum(others[0], 1) / np.maximum(corpus_words - grams.n_words, 1)[document]
    for n in range(1, len(others)):
        last = np.flatnonzero(place >= n)  # the words that end an n-gram of this order, in order
        shorter = np.flatnonzero(place >= n - 1)
        history = np.zeros(len(document), np.int64)
        history[shorter] = others[n - 1]
        seen = others[n] > 0
        score[last] = np.where(seen, others[n] / np.maximum(history[last - 1], 1), BACKOFF * score[last])
    return np.bincount(document, np.log(score), minlength=n_documents).astype(np.float64)


def backoff_scores(documents: DataFrame, order: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole document by the n-grams of all other documents.

    One row per document: ``id, n_words, log_score, mean_log_score``, natural
    logarithms.  A word that no other document has counts as seen once.  Texts
    without words have sum 0 and no mean.
    """
    kind = documents.schema[id].dataType.simpleString()

    def gather(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, codec = TaskContext.get().partitionId() << 33, pa.Codec("zstd", compression_level=6)
        for batch in rows:
            texts = batch.column("text").to_pylist()
            for part in by_bytes(texts, BATCH_BYTES):
                words, size = sum(len(Words(t or b"")) for t in texts[part]), part.stop - part.start
                ids = pa.ListArray.from_arrays([0, size], batch.column("id").slice(part.start, size))
                sizes = pa.array([[len(t or b"") for t in texts[part]]], pa.list_(pa.int32()))
                packed = pa.array([codec.compress(b"".join(t or b"" for t in texts[part]), asbytes=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([words]), ids, sizes, packed], ["batch", "words", "ids", "sizes", "texts"])
                number += 1

    source = documents.select(F.col(id).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    batches = write_text(source.mapInArrow(gather, f"batch long, words long, ids array<{kind}>, sizes array<int>, texts binary"), "batches")
    corpus_words = batches.agg(F.sum("words")).first()[0] or 0
    parts = max(1, corpus_words * order // PART_ENTRIES)
    others = _others(batches, parts, order)

    def score(batch: pa.Table, counts: pa.Table) -> pa.Table:
        grams = Grams(_texts(batch["sizes"][0].values.to_numpy(), batch["texts"][0].as_py()), order)
        found = [_unpack(x).astype(np.int64) for x in counts.sort_by("part")["others"].to_pylist()]
        sums = _score(grams, np.concatenate([*found, np.zeros(0, np.int64)]) + grams.counts, corpus_words)
        mean = pa.array(sums / np.maximum(grams.n_words, 1), mask=grams.n_words == 0)
        return pa.table({"id": batch["ids"][0].values, "n_words": grams.n_words, "log_score": sums, "mean_log_score": mean})

    scored = batches.groupBy("batch").cogroup(others.groupBy("batch"))
    schema = f"id {kind}, n_words long, log_score double, mean_log_score double"
    return scored.applyInArrow(score, schema).withColumnRenamed("id", id)
