"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field sees a line's own features and those of
the lines before and after it, and how labels follow each other; a document's
score is the mean of its lines' marginal probabilities of being good, weighted
by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from cardsentry.llm.batches import by_bytes, labelled_sample, map_text

OWN = 9
FEATURES = 3 * OWN + 3
BATCH_BYTES = 2 << 20

_upper, _lower, _digit, _mark = (np.zeros(256, bool) for _ in range(4))
_upper[65:91] = _lower[97:123] = _lower[128:] = _digit[48:58] = True
_mark[33:127] = ~(_upper | _lower | _digit)[33:127]


@dataclass
class Lines:
    """Lines of several documents: features, UTF-8 lengths, and lines per document."""

    features: np.ndarray
    length: np.ndarray
    per_document: np.ndarray


def line_features(texts: list[bytes | None]) -> Lines:
    """Features of every line; an empty or null text is one empty line."""
    lines = [line for text in texts for line in (text or b"").split(b"\n")]
    per_document = np.array([(text or b"").count(b"\n") + 1 for text in texts], np.int64)
    data = np.frombuffer(b"\n".join([*lines, b""]), np.uint8)
    length = np.array([len(line) for line in lines], np.int64)
    starts = np.cumsum(length + 1) - length - 1
    mark = _mark[data]
    twice = mark & np.r_[False, mark[:-1]]
    upper, lower, digit, mark, twice = (np.add.reduceat(x, starts, dtype=np.int64) for x in (_upper[data], _lower[data], _digit[data], mark, twice))
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    some, size = np.maximum(n_words, 1), np.maximum(length, 1)
    own = np.stack(
        [
            np.log1p(length) / 6,
            upper / np.maximum(upper + lower, 1),
            digit / size,
            np.sqrt(mark / size),
            np.sqrt(twice / size),
            np.minimum((upper + lower) / some / 10, 3),
            1 - distinct / some,
            np.log1p(n_words - distinct) / 4,
            n_words > 0,
        ],
        axis=1,
    ).astype(np.float32)
    first = np.zeros(len(lines), bool)
    first[np.cumsum(per_document) - per_document] = True
    last = np.r_[first[1:], True]
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return Lines(np.column_stack([np.ones(len(lines), np.float32), own, before, after, first, last]).astype(np.float32), length, per_document)


def marginals(emission: np.ndarray, steps: np.ndarray, per_document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once.

    ``emission`` is the score of each line being good, ``steps`` the 2 x 2
    scores of a label following another.  Returns each line's probability of
    being good, and the expected number of each step.
    """
    by = np.argsort(-per_document, kind="stable")  # long documents first: those still running are a prefix
    start, size = (np.cumsum(per_document) - per_document)[by], per_document[by]
    potential = np.exp(np.stack([-emission, emission], 1) / 2 - np.abs(emission)[:, None] / 2)
    step = np.exp(steps - steps.max())
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    for t, n in enumerate(running):
        at = start[:n] + t
        f = potential[at] * (forward[at - 1] @ step if t else 1)
        forward[at] = f / f.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(running) - 1, 0, -1):
        at = start[: running[t]] + t
        after = potential[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * after[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        b = after @ step.T
        backward[at - 1] = b / b.sum(1, keepdims=True)
    good = forward * backward
    return good[:, 1] / good.sum(1), expected


@dataclass
class LineField:
    """Weights of a fitted field."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean probability of good lines per document."""
        good, _ = marginals(lines.features @ self.weights, self.steps, lines.per_document)
        starts = np.cumsum(lines.per_document) - lines.per_document
        weight = lines.length + 1.0
        return np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 0, 1)


def fit_lines(lines: Lines, label: np.ndarray, rounds: int = 200, penalty: float = 1.0) -> LineField:
    """Fit the field by gradient ascent on the likelihood; lines carry their document's label."""
    truth = np.repeat(label, lines.per_document).astype(np.float64)
    follows = np.ones(len(truth), bool)
    follows[np.cumsum(lines.per_document) - lines.per_document] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[np.flatnonzero(follows) - 1].astype(int), truth[follows].astype(int)), 1)
    x, theta = lines.features.astype(np.float64), np.zeros(FEATURES + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        good, expected = marginals(x @ theta[:FEATURES], theta[FEATURES:].reshape(2, 2), lines.per_document)
        slope = np.r_[x.T @ (truth - good), (seen - expected).ravel()] - penalty * theta
        slope /= len(truth)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.2 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return LineField(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 4_000, max_lines: int = 400_000) -> LineField:
    """Fit on whole texts of ``documents (id, text)`` with ``labels (id, label)`` of 0 and 1.

    Of each label at most half of ``max_documents`` with half of ``max_lines``
    are used, picked by a hash of their id; that bounds what reaches the
    driver.  Without labelled documents every line is as likely good as bad.
    """
    lines_of = F.coalesce(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    sample = labelled_sample(documents, labels, max_documents, max_lines, lines_of)

    def make():
        def describe(texts):
            found = [line_features([t]) for t in texts]
            return [[f.features.tobytes() for f in found], [f.length.tobytes() for f in found]]

        return describe

    rows = map_text(sample, "text", "features binary, length binary", make).collect()
    if not rows:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    features = np.concatenate([np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows])
    length = [np.frombuffer(r.length, np.int64) for r in rows]
    lines = Lines(features, np.concatenate(length), np.array([len(x) for x in length]))
    return fit_lines(lines, np.array([r.label for r in rows]))


def score(documents: DataFrame, field: LineField, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Every document's ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a half on).

    Null and empty texts are one empty line.  Other columns pass through,
    except those named like the results; ``keep_text`` adds the texts as ``_text``.
    """

    def make():
        def judge(texts):
            found = [field.scores(line_features(texts[part])) for part in by_bytes(texts, BATCH_BYTES)]
            scores = np.concatenate([np.zeros(0), *found])
            return [scores.tolist(), (scores >= 0.5).astype(int).tolist()]

        return judge

    return map_text(documents, text, "score double, predicted int", make, keep_text)
