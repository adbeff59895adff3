"""Toxicity of documents, also where its words are disguised.

Writers hide words by swapping letters for look-alikes (``1d10t``), spacing
them out (``i d i o t``) or stretching them (``idiooot``).  Such a passage is
read as a noisy channel: every way to restore it is a path through a lattice
of characters, and the Viterbi algorithm finds the likeliest one under a
character model of the whole corpus.  Text that shows none of these signs has
one path only and stays as written.

The restored text is then scored.  A document is toxic if any of its words is:
the probability of that is one minus the product of each word being harmless,
and a word is judged by how it begins and, if short, as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardsentry.llm.batches import by_bytes, labelled_sample, map_text

BATCH_BYTES = 2 << 20

# Characters of the model: 0 for everything between words, then a-z, the accented letters of Latin-1, and digits.
SYMBOLS, DIGIT = 64, 60
_code = np.zeros(256, np.uint8)
_code[97:123] = np.arange(1, 27)
_code[223:256] = np.arange(27, 60)
_code[247] = 0
_code[48:58] = DIGIT
_LETTERS = {int(c): bytes([b]) for b, c in enumerate(_code) if 0 < c < DIGIT}

# Look-alikes and the letters they stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_lookalike = {ord(k): [int(_code[ord(x)]) for x in v] for k, v in LOOKALIKES.items()}
_disguise = np.zeros(256, bool)
_disguise[[k for k in _lookalike if not 48 <= k < 58]] = True
_gap = np.zeros(256, bool)
_gap[list(b" .-_*")] = True
_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160]] = True
_SPACED = re.compile(r"(?:[^\W_]|[@$!|+])(?:[ .\-_*](?:[^\W_]|[@$!|+])(?![^\W_]))+")

# Costs, as negative logarithms: a letter swapped, a letter stretched, and a real gap between words among spaced-out letters.
SWAP, STRETCH, REAL_GAP = 2.0, 2.0, 1.5


def _latin(text: str) -> np.ndarray:
    """One byte per character; characters outside Latin-1 become question marks."""
    return np.frombuffer(text.encode("latin-1", "replace"), np.uint8)


def character_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``gram, n``: how often each three characters follow each other in all texts, lower-cased.

    There are at most 64 ** 3 of them, however large the table is.
    """

    def run(batches):
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in by_bytes(texts, BATCH_BYTES):
                code = _code[_latin("\n".join(t or "" for t in ["", *texts[part], ""]).lower())].astype(np.int32)
                code = code[np.r_[True, (code[1:] > 0) | (code[:-1] > 0)]]
                total += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=SYMBOLS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["gram", "n"])

    return documents.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def character_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Cost of every character after each two others, as a negative logarithm; shape 64 x 64 x 64."""
    count = np.zeros(SYMBOLS**3)
    for gram, n in character_counts(documents, text).collect():
        count[gram] = n
    count = count.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = count.sum(0)
    lone = pairs.sum(0) + 1.0
    one = lone / lone.sum()
    two = (pairs + 5 * one) / (pairs.sum(1, keepdims=True) + 5)
    three = (count + 5 * two) / (count.sum(2, keepdims=True) + 5)
    return -np.log(three).astype(np.float32)


def _choices(text: str, latin: bytes, start: int, end: int, cost: list[float]) -> list[list[tuple[tuple[int, ...], str | None, float]]]:
    """The lattice of a passage: for every run of one character the ways to read it.

    A way is the characters it adds for the model, the text it puts out (None: those characters) and its cost.
    """
    solid = lambda i: 0 <= i < len(latin) and (_code[latin[i]] > 0 or latin[i] in _lookalike)
    found, i = [], start
    while i < end:
        char, n = latin[i], 1
        while i + n < end and text[i + n] == text[i]:
            n += 1
        written, code = text[i : i + n], int(_code[char])
        if 0 < code < DIGIT:
            ways = [((code,) * min(n, 2), written, max(n - 2, 0) * cost[(code * SYMBOLS + code) * SYMBOLS + code])]
            if n > 1:
                ways.append(((code,), None, STRETCH))
            if n > 2:
                ways.append(((code, code), None, STRETCH))
        else:
            ways = [((code,) * min(n, 2), written, max(n - 2, 0) * (cost[(code * SYMBOLS + code) * SYMBOLS + code] if code else 0.0))]
            for letter in _lookalike.get(char, ()):
                ways.append(((letter,), None, SWAP + STRETCH * (n > 1)))
                if n > 1:
                    ways.append(((letter, letter), None, 2 * SWAP + STRETCH * (n > 2)))
            if n == 1 and _gap[char] and solid(i - 1) and solid(i + 1) and not solid(i - 2) and not solid(i + 2):
                ways = [(codes, out, extra + REAL_GAP) for codes, out, extra in ways] + [((), "", 0.0)]
        found.append(ways)
        i += n
    return found


def decode(text: str, latin: bytes, start: int, end: int, cost: list[float]) -> str:
    """The likeliest reading of ``text[start:end]``, by the Viterbi algorithm over pairs of characters."""
    best = {(0, 0): (0.0, None)}
    for ways in _choices(text, latin, start, end, cost):
        after: dict = {}
        for (a, b), (so_far, path) in best.items():
            for codes, written, extra in ways:
                x, y, total = a, b, so_far + extra
                for c in codes:
                    if c or y:  # several marks between words count once
                        total += cost[(x * SYMBOLS + y) * SYMBOLS + c]
                        x, y = y, c
                if (x, y) not in after or total < after[x, y][0]:
                    after[x, y] = (total, (path, codes, written))
        best = after
    _, path = min((total + (cost[(x * SYMBOLS + y) * SYMBOLS] if y else 0), i, path) for i, ((x, y), (total, path)) in enumerate(best.items()))[1:]
    out = []
    while path is not None:
        path, codes, written = path
        out.append(written if written is not None else b"".join(_LETTERS[c] for c in codes).decode("latin-1"))
    return "".join(reversed(out))


def _passages(text: str, code: np.ndarray) -> list[tuple[int, int]]:
    """Where a lower-cased text shows signs of disguise: whole tokens, and spaced-out letters."""
    if len(code) < 2:
        return []
    kind = _code[code]
    letter, digit, odd = (kind > 0) & (kind < DIGIT), kind == DIGIT, _disguise[code]
    mixed = letter[:-1] & digit[1:] | digit[:-1] & letter[1:] | odd[:-1] & letter[1:]
    long = letter[2:] & (code[2:] == code[1:-1]) & (code[2:] == code[:-2])
    hits = np.union1d(np.flatnonzero(mixed), np.flatnonzero(long))
    spans = []
    if len(hits):
        breaks = np.flatnonzero(_space[code])
        place = np.unique(np.searchsorted(breaks, hits))
        edges = np.r_[-1, breaks, len(code)]
        spans = list(zip((edges[place] + 1).tolist(), edges[place + 1].tolist()))
    solid, gap = np.r_[False, letter | digit | odd, False, False, False], _gap[code]
    if len(code) > 4:  # a lone character, a gap, a lone character, a gap, a lone character
        n = len(code) - 4
        lone = ~solid[:n] & solid[1 : n + 1] & gap[1 : n + 1] & solid[3 : n + 3] & gap[3 : n + 3] & solid[5 : n + 5] & ~solid[6 : n + 6]
        end = 0
        for i in np.flatnonzero(lone).tolist():
            if i >= end and (m := _SPACED.match(text, i)):
                end = m.end()
                spans.append((i, end))
        spans.sort()
    merged: list[tuple[int, int]] = []
    for a, b in spans:
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


class Restorer:
    """Restores disguised words; remembers passages it has read."""

    def __init__(self, model: np.ndarray, memory: int = 50_000):
        self.cost, self.known, self.memory = model.ravel().tolist(), {}, memory

    def __call__(self, text: str) -> str:
        """The lower-cased text with every disguised passage restored; line ends stay in place."""
        text = text.lower()
        code = _latin(text)
        latin, out, last = code.tobytes(), [], 0
        for a, b in _passages(text, code):
            passage = text[a:b]
            if (read := self.known.get(passage)) is None:
                read = decode(passage, latin[a:b], 0, b - a, self.cost)
                if len(self.known) >= self.memory:
                    self.known.clear()
                if b - a <= 100:
                    self.known[passage] = read
            out += [text[last:a], read]
            last = b
        return "".join([*out, text[last:]])


def restored(documents: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """The documents with ``restored``, their text in lower case without disguises, in place of ``text``; null stays null."""

    def make():
        restore = Restorer(model)
        return lambda texts: [[None if t is None else restore(t.decode()) for t in texts]]

    return map_text(documents, text, "restored string", make)


SHORTEST, LONGEST, SLOTS = 3, 11, 1 << 18
_word = np.zeros(256, bool)
_word[48:58] = _word[97:123] = _word[128:] = True


def beginnings(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and hashes of its first 3 to 11 bytes, its end counting as one; -1 where it is shorter."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    inside = _word[data]
    data = np.where(inside, data, 0)
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    size = np.flatnonzero(inside[:-1] & ~inside[1:]) + 2 - start
    found = np.full((len(start), LONGEST - SHORTEST + 1), -1, np.int32)
    rows, hashed = np.arange(len(start)), np.zeros(len(start), np.uint32)
    for k in range(LONGEST):
        if k:
            on = size[rows] > k
            rows, hashed = rows[on], hashed[on]
        hashed = (hashed ^ data[start[rows] + k]) * np.uint32(0x01000193) + np.uint32(0x9E3779B1)
        if k >= SHORTEST - 1:
            found[rows, k - SHORTEST + 1] = (hashed ^ hashed >> 15) % SLOTS
    return start - 1, found


@dataclass
class ToxicWords:
    """Weight of each beginning of a word (0: says nothing), that of any known one, and what every document has besides."""

    weights: np.ndarray
    base: float
    any_document: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each restored text being toxic."""
        data = [t.encode() for t in texts]
        start, found = beginnings(b"\n".join(data))
        weight = np.r_[self.weights, np.float32(0)][found]  # -1 is the last
        telling = np.flatnonzero(weight.any(1))
        edges = np.cumsum([len(d) + 1 for d in data])
        harm = np.logaddexp(0, self.base + weight[telling].sum(1, dtype=np.float64))
        total = np.bincount(np.searchsorted(edges, start[telling], side="right"), harm, minlength=len(data))
        return -np.expm1(-total - self.any_document)


def fit_words(texts: list[str], label: np.ndarray, least: int = 3, times: float = 3.0, rounds: int = 150, penalty: float = 0.02) -> ToxicWords:
    """Fit on restored texts by gradient ascent on the likelihood.

    Beginnings take part that occur in at least ``least`` toxic documents, and
    there at least ``times`` as often as in others.
    """
    share = np.array([np.sum(label == 0), np.sum(label == 1)])
    if not share.all():  # one kind only: every document is as that kind
        return ToxicWords(np.zeros(SLOTS, np.float32), 0.0, 10.0 if share[1] else 0.0)
    data = [t.encode() for t in texts]
    parts = list(by_bytes(data, BATCH_BYTES))

    def words(part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Document and beginnings of every word of some documents."""
        start, found = beginnings(b"\n".join(data[part]))
        return part.start + np.searchsorted(np.cumsum([len(d) + 1 for d in data[part]]), start, side="right"), found

    seen = np.zeros((2, SLOTS))
    for document, found in map(words, parts):
        for column in found.T:
            on = column >= 0
            pairs = np.unique(document[on].astype(np.int64) * SLOTS + column[on])
            for y in (0, 1):
                seen[y] += np.bincount(pairs[label[pairs // SLOTS] == y] % SLOTS, minlength=SLOTS)
    telling = (seen[1] >= least) & (seen[1] / share[1] > times * (seen[0] + 1) / share[0])
    place = np.r_[np.where(telling, np.cumsum(telling), 0), 0].astype(np.int32)
    kept = []
    for document, found in map(words, parts):
        rows = place[found]
        some = rows.any(1)
        kept.append((document[some], rows[some]))
    document, rows = (np.concatenate(x) for x in zip(*kept))
    size = int(telling.sum()) + 1
    theta = np.r_[np.zeros(size), -2.0, -4.0]  # weights, the first always 0, then the base and the log of what any document has
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        score = theta[:size][rows].sum(1) + theta[size]
        total = np.bincount(document, np.logaddexp(0, score), minlength=len(data)) + np.exp(theta[-1])
        pull = np.where(label == 1, 1 / np.expm1(np.clip(total, 1e-9, 50)), -1.0)
        each = pull[document] / (1 + np.exp(-score))
        slope = np.bincount(rows.ravel(), np.repeat(each, rows.shape[1]), minlength=size)
        slope = np.r_[slope - penalty * theta[:size], each.sum(), pull.sum() * np.exp(theta[-1])] / len(data)
        slope[0] = 0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    weights = np.zeros(SLOTS, np.float32)
    weights[telling] = theta[1:size]
    return ToxicWords(weights, float(theta[size]), float(np.exp(theta[-1])))


def fit(documents: DataFrame, labels: DataFrame, model: np.ndarray, max_documents: int = 8_000, max_bytes: int = 32 << 20) -> ToxicWords:
    """Fit on whole texts of ``documents (id, text)`` with ``labels (id, label)`` of 0 and 1, where 1 is toxic.

    The sample is bounded by ``max_documents`` and ``max_bytes``, see
    :func:`cardsentry.llm.batches.labelled_sample`.  Without labelled
    documents nothing is toxic.
    """
    rows = restored(labelled_sample(documents, labels, max_documents, max_bytes), model).collect()
    return fit_words([r.restored or "" for r in rows], np.array([r.label for r in rows], np.int64))


def score(documents: DataFrame, words: ToxicWords, model: np.ndarray, text: str = "text") -> DataFrame:
    """Every document's ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from a half on).

    Null and empty texts have no words.  Other columns pass through, except
    those named like the results; rows keep their number, repeated ones included.
    """

    def make():
        restore = Restorer(model)

        def judge(texts):
            found = [np.zeros(0)]
            for part in by_bytes(texts, BATCH_BYTES):
                lines = restore(b"\n".join(t or b"" for t in texts[part]).decode()).split("\n")
                ends = np.cumsum([(t or b"").count(b"\n") + 1 for t in texts[part]]).tolist()
                found.append(words.scores(["\n".join(lines[a:b]) for a, b in zip([0, *ends], ends)]))
            scores = np.clip(np.concatenate(found), 0, 1)
            return [scores.tolist(), (scores >= 0.5).astype(int).tolist()]

        return judge

    return map_text(documents, text, "score double, predicted int", make)
