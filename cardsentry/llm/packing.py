"""Best-fit packing of tokenized documents into training sequences.

Lengths are first packed by best fit, longest first.  A local search then
empties the least filled sequences: it moves their documents into gaps elsewhere,
or exchanges one or two of them for a smaller load, so that fuller sequences
become fuller still.  The sum of squared fills only rises, and the search goes
on until no exchange raises it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardsentry.llm.batches import map_text
from cardsentry.llm.tokens import Encoder, token_ids
from cardsentry.session import materialize

GROUP_ROWS = 5_000  # the local search takes time by the square of these
LINE = 1 << 32  # sequence numbers of one packing group


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items longest first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        room -= size
        by_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def _choices(items: list[int], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single items and pairs of a bin, at least one of every load they can have."""
    items = np.array(sorted(items, key=lengths.__getitem__), np.int64)
    size = lengths[items]
    items = items[np.r_[True, True, size[2:] != size[:-2]][: len(items)]]  # two of each length are enough
    return items[:, None], np.stack([items[x] for x in np.triu_indices(len(items), 1)], 1)


def _exchange(source: int, choices: dict, lengths: np.ndarray, fill: np.ndarray, capacity: int):
    """The exchange that moves most tokens from bin ``source`` to another and raises the squared fill.

    ``choices`` has the items and pairs of every bin with room.  Returns (items
    to give, items to take, bin), or None.
    """
    best, gain = None, 0
    others = np.array([b for b in choices if b != source], np.int64)
    if not len(others):
        return None
    takes = [(np.zeros((len(others), 0), np.int64), others)]
    for n in (0, 1):
        found = [choices[b][n] for b in others.tolist()]
        takes.append((np.concatenate(found), np.repeat(others, [len(x) for x in found])))
    takes = [(items, where, lengths[items].sum(axis=1), capacity - fill[where], fill[source] - fill[where]) for items, where in takes]
    for n, gives in enumerate(choices[source]):
        loads, first = np.unique(lengths[gives].sum(axis=1), return_index=True)
        for load, give in zip(loads.tolist(), gives[first].tolist(), strict=True):
            for items, where, size, room, ahead in takes[: 3 - n]:
                moved = load - size
                moved[(moved > room) | (moved <= ahead)] = 0
                k = int(moved.argmax()) if len(moved) else 0
                if len(moved) and moved[k] > gain:
                    best, gain = (give, items[k].tolist(), int(where[k])), int(moved[k])
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move and exchange items between underfull bins until no more bins can be emptied.

    Bins are taken from the least filled on.  The search ends when the items
    fill as few bins as their total needs, or when no exchange raises the sum
    of squared fills.
    """
    size, bins = np.array(lengths, np.int64), [list(b) for b in bins]
    fill = np.array([size[b].sum() for b in bins], np.int64)
    needed, used = -(-int(size.sum()) // capacity), len(bins)
    choices = {b: _choices(bins[b], size) for b in range(len(bins)) if fill[b] < capacity}
    changed = True
    while changed and used > needed:
        changed = False
        for source in sorted(choices, key=fill.__getitem__):
            while source in choices and used > needed and (found := _exchange(source, choices, size, fill, capacity)):
                give, take, target = found
                bins[source] = [x for x in bins[source] if x not in give] + take
                bins[target] = [x for x in bins[target] if x not in take] + give
                for b in (source, target):
                    fill[b] = size[bins[b]].sum() if bins[b] else 0
                    if 0 < fill[b] < capacity:
                        choices[b] = _choices(bins[b], size)
                    else:
                        del choices[b]
                used -= not bins[source]
                changed = True
    return [b for b in bins if b]


def pack_lengths(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, none longer than ``capacity``."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, items in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
        number[items] = i
        offset[items] = np.cumsum([0, *(lengths[x] for x in items[:-1])])
    return number, offset


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Tokenize whole documents, end each with ``end_id`` and cut those over ``capacity``.

    One row per piece: the other columns, ``piece``, ``start``, ``length`` and
    ``ids_crc32``.  Null and empty texts are the end token alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(ids: bytes) -> list[dict]:
        step = 4 * capacity
        parts = [(i // 4, ids[i : i + step]) for i in range(0, len(ids), step)]
        return [{"start": start, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)} for start, part in parts]

    def make():
        encoder = Encoder(tokenizer, ids=True)
        return lambda texts: [[cut(ids + end) for ids in token_ids(texts, encoder)]]

    found = map_text(documents, text, "pieces array<struct<start:long,length:long,ids_crc32:long>>", make)
    rest = [F.col(f"`{c}`") for c in found.columns if c != "pieces"]
    return found.select(*rest, F.posexplode("pieces").alias("piece", "p")).select(*rest, "piece", "p.start", "p.length", "p.ids_crc32")


def pack(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as it can.

    One row per piece: ``id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Pieces are packed in groups of about 5,000, of which each leaves
    at most a few sequences partly empty.  Repeated rows are packed as often as
    they occur.
    """
    found = token_pieces(documents.select(F.col(id).alias("id"), F.col(text).alias("text")), tokenizer, capacity, end_id)
    table = materialize(found.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, table.count() // GROUP_ROWS)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        number, offset = pack_lengths(rows["length"].tolist(), capacity)
        return rows.drop(columns="row").assign(sequence_id=rows["pack"] * LINE + number, offset=offset).drop(columns="pack")

    grouped = table.withColumn("pack", F.pmod(F.xxhash64("row"), F.lit(groups)))
    kind = documents.schema[id].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return grouped.groupBy("pack").applyInPandas(fill, schema).withColumnRenamed("id", id)
