"""Token counts against the tokenizer itself on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from cardsentry.llm.tokens import Encoder, count_tokens, token_ids

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json")]
# Made-up texts.
TEXTS = [
    None, "", "  \n\t ", "Hello, World!", "it's we'll DON'T ... a,, b. c", "x <|endoftext|> y <|ENDOFTEXT|><|startoftext|>",
    "étude École İstanbul ΟΔΟΣ Å", "a b\x1cc　d\x85e", "3rd 42 1,000.5 ½", "漢字かな 한국어 👩‍👩‍👧 ok", "a ̸= . ́", "word " * 400_000 + "end",
]


@pytest.mark.parametrize("path", PATHS)
def test_counts_equal_whole_text_encoding(spark, path):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), path, 5).collect()
    whole = Tokenizer.from_file(path)
    expected = sorted((i, len((t or "").encode()), n := len(whole.encode(t or "", add_special_tokens=False).ids), n > 5) for i, t, _ in rows)
    assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("path", PATHS)
def test_ids_equal_whole_text_encoding(path):
    import numpy as np

    whole = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, token_ids([t if t is None else t.encode() for t in TEXTS], Encoder(path, ids=True)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATHS[0], 5).count() == 0
