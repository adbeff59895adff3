"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent character n-grams (one to three
letters, words bounded by blanks) by rank.  A document gets the language whose
profile is nearest to the document's own list, by the sum over its n-grams of
how far each is out of place.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardsentry.llm.batches import hashed_sample, map_text

UNKNOWN = "und"
PROFILE_SIZE = 400
CHARS_AT_ONCE = 1 << 20
BLANK = 32


@cache
def _letters() -> np.ndarray:
    """For every code point: 2 for letters, 1 for marks, which belong to words, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(sys.maxunicode + 1)], np.uint8)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, each packed into an integer, and their counts."""
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.array([BLANK], np.int64)
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[start : start + CHARS_AT_ONCE].lower() + " " * (start + CHARS_AT_ONCE >= len(text))
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        codes = np.r_[before, np.where(_letters()[codes] > 0, codes, BLANK)]
        keep = np.r_[True, (codes[1:] != BLANK) | (codes[:-1] != BLANK)]
        keep[: len(before)] = True
        codes = codes[keep]
        pairs = codes[:-1] << 21 | codes[1:]
        new, old = codes[len(before) :], len(before) - 1
        found = np.concatenate([new[new != BLANK], pairs[old:], codes[:-2] << 42 | pairs[1:]])
        part_grams, part_counts = np.unique(found, return_counts=True)
        if len(grams):
            grams, where = np.unique(np.r_[grams, part_grams], return_inverse=True)
            counts = np.bincount(where, np.r_[counts, part_counts]).astype(np.int64)
        else:
            grams, counts = part_grams, part_counts
        before = codes[-2:]
    return grams, counts


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go to the smaller code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(labelled: DataFrame, max_documents: int = 5_000, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles from rows ``(id, text, lang)``; rows without text or language are left out.

    Fitting reads the whole texts of at most ``max_documents`` ids of each
    language, picked by a hash; every language takes part.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    picked = hashed_sample(labelled.select("id", "lang"), "lang", max_documents)
    texts = labelled.select("id", "lang", "text").join(F.broadcast(picked), ["id", "lang"]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                grams, counts = count_ngrams(" \n".join(rows["text"]))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counts = texts.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).filter(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, judged by its whole text.

    The score is 1 for a document whose list equals the profile and 0 for one
    that shares no n-gram with it.  Texts that are null or hold no letter are
    ``und`` with score 0, as is everything if there are no profiles.  Equal
    distances go to the first language by name.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.array(profiles[n], np.int64) for n in names)]))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int32)  # the last row is for unknown n-grams
    for i, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), i] = np.arange(len(profiles[name]))

    def judge(text: bytes | None) -> tuple[str, float]:
        grams = most_frequent(*count_ngrams((text or b"").decode("utf-8", "replace")), size)
        if not names or not len(grams) or not (_letters()[grams[grams < 1 << 21]] == 2).any():
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        rank = ranks[np.where(known[at] == grams, at, len(known))]
        apart = np.where(rank < 0, size, np.abs(rank - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return names[best], float(1 - apart[best] / (size * len(grams)))

    def make():
        return lambda texts: list(zip(*map(judge, texts), strict=True)) or [[], []]

    return map_text(documents, text, "lang_pred string, score double", make)


def held_out(id: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % parts == part, F.lit(False))
