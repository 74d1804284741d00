"""Token ids against the ``tokenizers`` library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_corpus_jobs import odd_rows
from tillwatch.llm.encoders import ByteLevelEncoder, WordEndEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SPECIAL = [
    "a <|EndOfText|> b", "<|ENDOFTEXT|>", "<|endoftext|> It's DON'T Well-Known, (Yes) NO.", "x<|endoftext|><|startoftext|>", "<| |>",
    "a  b\n\n\tc ", "don't 'tis ''s \"'s o'clock we'll've 12,5 ½ Ⅷ ²", "日本語 🎉 é é ΣΑΣ İI", "  x", "a\x1cb\x85c\xa0d　e​f\x0b\x0c",
    "\n\n a  b\t" * 9, "x" * 500, "", "...wait?! no--1999's", "สวัสดี हिन्दी",
]


@pytest.mark.parametrize("encoder, file", [(ByteLevelEncoder.from_file, "byte_bpe_50k.json"), (WordEndEncoder, "word_bpe_49k.json")])
def test_ids_equal_the_tokenizers(odd_rows, encoder, file):
    path = os.path.join(FOLDER, file)
    tokenizer, encoder = Tokenizer.from_file(path), encoder(path)
    r = random.Random(8)
    signs = "abcXYZ é ß Σ ñ 0 7 ½ ' ' s t . , \" - \n \t   ’ 中 १ ª _ \x00 \x7f".split(" ") + [" ", "'s", "'ll", " "]
    mixed = ["".join(r.choice(signs) for _ in range(r.randint(1, 40))) for _ in range(3000)]
    long = [" " * 1_000_000 + "x", "ab" * 100_000, "word " * 50_000, "é." * 60_000]
    for text in [t or "" for _, t, _ in odd_rows] + SPECIAL + mixed + long:
        found = encoder.encode(text)
        assert np.array_equal(found, tokenizer.encode(text, add_special_tokens=False).ids), text[:50]
