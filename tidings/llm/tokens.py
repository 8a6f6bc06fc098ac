"""Token ids of texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(path: str | None = None) -> str:
    """The tokenizer file as text: ``path``, or the 50k byte-level BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(vocabulary_text: str) -> tiktoken.Encoding:
    """An encoder with the file's own ids, which give the order of merges too."""
    described = json.loads(vocabulary_text)
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, vocabulary_text: str, special: bool = True) -> np.ndarray:
    """The ids of ``text``, without added special tokens; a null text has none.

    Names of special tokens in the text become their ids, or ordinary text if
    ``special`` is false.
    """
    encoding = _encoding(vocabulary_text)
    allowed = encoding.special_tokens_set if special else set()
    return encoding.encode_to_numpy(text or "", allowed_special=allowed, disallowed_special=()).astype("<u4")
