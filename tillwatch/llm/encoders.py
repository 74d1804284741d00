"""Token ids of whole texts, equal to those of the ``tokenizers`` library but faster.

Both encoders hand a vocabulary file of ``tokenizers`` to ``tiktoken``, which merges
bytes by the same ranks in a fraction of the time.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import regex
import tiktoken

# How GPT-2 style vocabularies split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}")
_WORD_END = "</w>"


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: itself if it prints, else the next free one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def _special_tokens(vocabulary_file: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in vocabulary_file["added_tokens"]}


def _load(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class ByteLevelEncoder:
    """For byte-level vocabularies, whose tokens keep case and white space.

    ``ranks`` gives the id of each token's bytes, ``special`` that of strings which are one token.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self._words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.id_type = "<u2" if self._words.max_token_value < 1 << 16 else "<u4"

    @classmethod
    def from_file(cls, path: str) -> ByteLevelEncoder:
        """The encoder for a vocabulary file of ``tokenizers``."""
        file, alphabet = _load(path), _byte_alphabet()
        special = _special_tokens(file)
        ranks = {bytes(alphabet[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        return cls(ranks, special)

    def encode(self, text: str) -> np.ndarray:
        found, at = [], 0
        # Looking ahead fails on very long white space. All of it but the last character, which may
        # belong to the word behind it, is a piece of its own, so it can be encoded alone.
        for run in _LONG_SPACE.finditer(text) if len(text) > 50_000 else ():
            end = run.end() - (run.end() < len(text))
            found.append(self._words.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            found.append(self._spaces.encode_to_numpy(text[run.start() : end]))
            at = end
        last = self._words.encode_to_numpy(text[at:] if at else text, allowed_special="all")
        return np.concatenate([*found, last]) if found else last


class WordEndEncoder:
    """For vocabularies that ignore case, drop white space and mark the last token of each word.

    A space takes the place of that mark: every word, number sign and run of other
    signs gets one behind it, and is then a piece of its own to merge.
    """

    # Contractions, single digits, and runs of other signs: whatever may follow a word without a space.
    _SIGNS_ASCII = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[0-9]|[^ a-z0-9]+")
    _SIGNS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^ \p{L}\p{N}]+")
    _OTHER_SPACE = regex.compile(r"[\p{White_Space}--[ ]]+", regex.V1)
    _SPACES_ASCII = str.maketrans("\t\n\v\f\r", "     ")

    def __init__(self, path: str):
        file, alphabet = _load(path), _byte_alphabet()
        self._special = _special_tokens(file)
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        ranks = {}
        for token, rank in file["model"]["vocab"].items():
            if token not in self._special:
                plain = token.removesuffix(_WORD_END)
                ranks[bytes(alphabet[c] for c in plain) + b" " * (plain != token)] = rank
        self._fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if "<|" not in text:
            return self._encode(text)
        parts = self._special_split.split(text)
        found = [np.array([self._special[p]], np.uint32) if p in self._special else self._encode(p) for p in parts]
        return np.concatenate(found)

    def _encode(self, text: str) -> np.ndarray:
        if text.isascii():
            spaced = self._SIGNS_ASCII.sub(r" \g<0> ", text.translate(self._SPACES_ASCII).lower())
        else:
            # The vocabulary's rule for small letters looks at one letter at a time, so a final sigma is like any other.
            plain = self._OTHER_SPACE.sub(" ", unicodedata.normalize("NFC", text))
            spaced = self._SIGNS.sub(r" \g<0> ", plain.replace("Σ", "σ").lower())
        return self._fast.encode_to_numpy(spaced + " ", disallowed_special=())
