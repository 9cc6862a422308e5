"""Token ids of whole texts, with repeated words encoded once.

Byte-level BPE splits a text before every single space that stands between
two visible characters, and encodes what lies between such spaces on its own.
So a text's ids are the ids of those pieces in a row, and most pieces are
words that were met before.  New pieces of Latin letters and ASCII marks are
split here and handed to the tokenizer's model, which costs a fraction of
encoding them as texts.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A space between two characters that no definition of white space includes.
_BETWEEN_WORDS = re.compile(r" (?<=[!-~\w] )(?=[!-~\w])")
# Characters that every version of Unicode puts in the same class.
_LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
_PLAIN = re.compile(rf"[\n -~{_LATIN}]*")
# How byte-level BPE splits a text of such characters before it merges bytes.
_PARTS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+")
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible bytes stand for themselves; the others are numbered from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _splits_as_parts(tokenizer: Tokenizer) -> bool:
    """Whether ``_PARTS`` and the tokenizer's model are all that plain text goes through."""
    split = tokenizer.pre_tokenizer
    return (
        isinstance(split, ByteLevel)
        and split.use_regex
        and not split.add_prefix_space
        and tokenizer.normalizer is None
        and all(token.special for token in tokenizer.get_added_tokens_decoder().values())
    )


class _Pieces(dict):
    """The ids of pieces that follow a space, encoded when they are first asked for."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            # What was met first is mostly what is met often.
            kept = dict(islice(self.items(), self.most // 2))
            self.clear()
            self.update(kept)
        ids = self[piece] = self.encode(" " + piece)
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, remembering pieces."""

    def __init__(self, path: str, remembered: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merged = self.tokenizer.model.tokenize
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.plain = _splits_as_parts(self.tokenizer)
        self.known = _Pieces(self._ids, remembered)

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers, then ``end_id``."""
        first, *others = _BETWEEN_WORDS.split(text or "")
        ids = [self._ids(first), *map(self.known.__getitem__, others), struct.pack("<I", end_id)]
        return np.frombuffer(b"".join(ids), "<u4")

    def _ids(self, piece: str) -> bytes:
        if self.plain and _PLAIN.fullmatch(piece):
            parts = [part.encode().decode("latin-1").translate(self.letters) for part in _PARTS.findall(piece)]
            ids = [token.id for part in parts for token in self.merged(part)]
        else:
            ids = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(path)
