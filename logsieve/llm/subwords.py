"""Subword ids from a byte-level BPE vocabulary file (``tokenizer.json`` layout)."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"""
_PAIRS = ("  ", " \n", "\n ", "\n\n")
#: White space besides the space and the line feed.
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The vocabulary file's content, to be sent to the executors (1.5 MB)."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def read_piece_model(path: str | None = None) -> bytes:
    """A sentence-piece model's content (0.5 MB); by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class SubwordEncoder:
    """Texts to subword ids, equal to those of the vocabulary's own tokenizer.

    Most texts hold no two white-space characters in a row. For them the split
    into words needs no look-ahead, which makes encoding about half as long.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.size = len(ranks) + len(self.special)
        self.full = tiktoken.Encoding(
            "full", pat_str=_WORDS + r"\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens=self.special
        )
        self.plain = tiktoken.Encoding("plain", pat_str=_WORDS + r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Subword ids of one text, as unsigned 32-bit integers."""
        if not text:
            ids = []
        elif any(s in text for s in self.special):
            ids = self.full.encode(text, allowed_special="all")
        elif any(p in text for p in _PAIRS) or any(c in text for c in _OTHER_SPACE):
            ids = self.full.encode_ordinary(text)
        else:
            ids = self.plain.encode_ordinary(text)
        return np.array(ids, np.uint32)
