"""Packed sequences: whole texts, no gaps, few bins."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsentry.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(5))
def test_bins_hold_every_item_once_and_are_few(seed):
    rng = random.Random(seed)
    lengths = [min(100, int(rng.expovariate(1 / 35)) + 1) for _ in range(600)]
    number, offset = packing.pack_lengths(lengths, 100)
    for b in range(number.max() + 1):
        items = sorted(np.flatnonzero(number == b), key=lambda i: offset[i])
        assert [offset[i] for i in items] == np.cumsum([0, *(lengths[i] for i in items[:-1])]).tolist()
        assert sum(lengths[i] for i in items) <= 100
    assert number.max() + 1 <= -(-sum(lengths) // 100) + 1


def test_exchanges_empty_a_bin():
    lengths = [6, 3, 5, 4, 2]  # two bins of 10 are enough, but only after an exchange
    bins = packing.empty_bins([[0, 1], [2, 3], [4]], lengths, 10)
    assert len(bins) == 2 and sorted(x for b in bins for x in b) == [0, 1, 2, 3, 4]
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)


def test_no_exchange_is_left():
    """Long items, of which three barely fit into a bin, are exchanged until nothing helps."""
    rng = random.Random(3)
    lengths = [max(1, int(rng.gauss(1_300, 150))) for _ in range(1_500)]
    bins = packing.empty_bins(packing.best_fit(lengths, 4_096), lengths, 4_096)
    assert sorted(x for b in bins for x in b) == list(range(1_500))
    fills = [sum(lengths[i] for i in b) for b in bins]
    assert max(fills) <= 4_096
    assert len(bins) > -(-sum(lengths) // 4_096)
    loads = [(b, load) for b, items in enumerate(bins) for load in [0, *(lengths[x] for x in items), *(lengths[x] + lengths[y] for x in items for y in items if x < y)]]
    where, load = np.array(loads).T
    fills = np.array(fills)
    for source, items in enumerate(bins):
        for i in items:
            moved = np.where(where == source, 0, lengths[i] - load)
            assert not ((moved > 0) & (fills[where] + moved <= 4_096) & (fills[where] + moved > fills[source])).any()


def test_pieces_hold_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 5)
    texts = [None, "", "one two", "the cat sat on the mat " * 40, "x y z", "x y z"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "x y z", "clash"), (None, "no id", "clash")]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, offset string"), PATH, capacity=16).toPandas()
    whole = Tokenizer.from_file(PATH)
    expected = []
    for i, text, _ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(str(i), s // 16, s, len(ids[s : s + 16]), zlib.crc32(ids[s : s + 16].tobytes())) for s in range(0, len(ids), 16)]
    ids = ["None" if x != x else str(int(x)) for x in got.doc_id]
    assert sorted(zip(ids, got.piece, got.start, got.length, got.ids_crc32, strict=True)) == sorted(expected)
    for _, rows in got.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 16


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
