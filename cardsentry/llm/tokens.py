"""Token ids and token counts of whole texts.

The encoder works on words: a tokenizer whose pre-tokenizer drops white space
gives the same ids for a text as for its words one after another, so white
space is a safe boundary for long texts and each distinct word needs encoding
only once per task.  Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache
from itertools import filterfalse
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cardsentry.llm.batches import by_bytes, map_text, pieces

BATCH_BYTES = 2 << 20
MAX_WORDS = 600_000
WORDS_AT_ONCE = 4_096
# A word with marks around it; the tokenizer splits between marks and letters.
_MARKED = re.compile(rb"([!-/:-@\[-`{-~]*)([A-Za-z\x80-\xff]+)([!-/:-@\[-`{-~]*)")


@cache
def _load(path: str) -> tuple[Tokenizer, Tokenizer | None, np.ndarray | None]:
    """A tokenizer, and if it drops white space and marks word ends, one for lower-case letters, with the ids that end a word.

    A Spark task has one core, so the tokenizers start no threads of their own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    full, suffix = Tokenizer.from_str(json.dumps(spec)), spec["model"].get("end_of_word_suffix")
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    if not suffix or steps[0].get("behavior") != "Removed" or not steps[0].get("invert"):
        return full, None, None
    by_space = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, steps[-1]]}
    letters = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": by_space}))
    last = np.zeros(full.get_vocab_size(), bool)
    last[[i for token, i in letters.get_vocab().items() if token.endswith(suffix)]] = True
    return full, letters, last


class Encoder:
    """Encodes words in batches and remembers their ids as bytes, or only how many they are."""

    def __init__(self, path: str, ids: bool):
        self.full, self.letters, self.last = _load(path)
        self.by_word = self.letters is not None
        self.value = (lambda x: np.array(x, "<u4").tobytes()) if ids else len
        self.ids = ids
        self.known: dict[bytes, bytes | int] = {}

    def _values(self, tokenizer: Tokenizer, words: list[str]) -> list:
        parts = (words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))
        return [self.value(e.ids) for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _letter_values(self, words: list[str]) -> list:
        """Values of words of lower-case letters: encoded as one text, cut after the ids that end a word."""
        found: list = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            ids = np.array(self.letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = [0, *(np.flatnonzero(self.last[ids]) + 1).tolist()]
            if len(ends) != len(part) + 1:  # a letter that the vocabulary lacks at the end of a word
                found += self._values(self.letters, part)
            elif self.ids:
                data = ids.tobytes()
                found += [data[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
            else:
                found += [b - a for a, b in zip(ends, ends[1:])]
        return found

    def learn(self, words: set[bytes]) -> None:
        """Encode words not seen before, apart from the marks around them.

        A word goes to the tokenizer as it is if the normalizer may change more
        than its case, if it may hold a special token, or if it starts with an
        apostrophe, which can belong to a contraction.
        """
        known, whole = self.known, []
        if len(known) + len(words) > MAX_WORDS:
            known.clear()
        # Lists of strings rather than tuples: the garbage collector need not follow them.
        plain, stems, marked, heads, marked_stems, tails = [], [], [], [], [], []
        for word in words:
            if word.isalpha():  # ASCII letters
                plain.append(word)
                stems.append(word.lower().decode())
            elif (m := _MARKED.fullmatch(word)) and not m[1].endswith(b"'") and b"|" not in word:
                text = m[2].decode("utf-8", "replace")
                lower = text.lower()
                if lower.isalpha() and (text.isascii() or "\u03a3" not in text and is_normalized("NFC", text)):
                    marked.append(word)
                    heads.append(m[1])
                    marked_stems.append(lower)
                    tails.append(m[3])
                else:
                    whole.append(word)
            else:
                whole.append(word)
        whole += {*heads, *tails} - {b""}
        for word, value in zip(whole, self._values(self.full, [w.decode("utf-8", "replace") for w in whole]), strict=True):
            known[word] = value
        new = list({*stems, *marked_stems})
        found = dict(zip(new, self._letter_values(new), strict=True))
        known.update(zip(plain, map(found.__getitem__, stems)))
        none = b"" if self.ids else 0
        for word, head, stem, tail in zip(marked, heads, marked_stems, tails):
            known[word] = (known[head] if head else none) + found[stem] + (known[tail] if tail else none)

    def encode(self, texts: list[bytes | None]) -> list[list]:
        """For each text the values to add up; null texts give none."""
        if not self.by_word:
            values = iter(self._values(self.full, [t.decode("utf-8", "replace") for t in texts if t]))
            return [[next(values)] if t else [] for t in texts]
        split = [t.split() if t else [] for t in texts]
        missing: set[bytes] = set()
        for words in split:
            missing.update(filterfalse(self.known.__contains__, words))
        if missing:
            if len(self.known) + len(missing) > MAX_WORDS:
                missing = {w for words in split for w in words}
            self.learn(missing)
        return [map(self.known.__getitem__, words) for words in split]


def token_ids(texts: list[bytes | None], encoder: Encoder) -> list[bytes]:
    """Ids of every text as little-endian unsigned 32-bit numbers."""
    made: list[bytes] = []
    for part in by_bytes(texts, BATCH_BYTES):
        long = len(texts[part.start] or b"") > BATCH_BYTES
        groups = ([[p] for p in pieces(texts[part.start], BATCH_BYTES)] if long and encoder.by_word else [texts[part]])
        ids = [b"".join(v) for group in groups for v in encoder.encode(group)]
        made += [b"".join(ids)] if long else ids
    return made


def count_tokens(documents: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """Number of tokens of every whole text: ``n_bytes, n_tokens, over_limit``.

    No begin, end or padding tokens are added; special strings inside a text
    count as the tokenizer has them by default.  Null and empty texts have 0
    tokens.  Other columns pass through, except those named like the results.
    """

    def make():
        encoder = Encoder(tokenizer, ids=False)

        def count(texts):
            counts: list[int] = []
            for part in by_bytes(texts, BATCH_BYTES):
                if len(texts[part.start] or b"") > BATCH_BYTES and encoder.by_word:
                    cut = pieces(texts[part.start], BATCH_BYTES)
                    counts.append(sum(sum(encoder.encode([p])[0]) for p in cut))
                else:
                    counts += [sum(v) for v in encoder.encode(texts[part])]
            return [[len(t or b"") for t in texts], counts, [n > limit for n in counts]]

        return count

    return map_text(documents, text, "n_bytes long, n_tokens long, over_limit boolean", make)
