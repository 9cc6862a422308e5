"""Splitting UTF-8 text into words, block by block, and hashing them with numpy.

Very long texts are handled in blocks that end between words, so memory does
not grow with the length of a text beyond a few bytes per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A random odd 64-bit value per byte, the letters of the polynomial word hash.
_BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_blocks(text: bytes, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` (ASCII white space separates them) in lists of bounded size."""
    for piece in _pieces(text, block):
        yield piece.split()


def _pieces(text: bytes, block: int) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + block)
        end = cut.start() if cut else len(text)
        yield text[start:end] if start or cut else text
        start = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * _MULTIPLIER
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order.

    A word's hash is a polynomial of its bytes, read off a running sum, so no
    Python code runs per word.
    """
    found = [_hashes(piece) for piece in _pieces(text, block)]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _hashes(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece, np.uint8)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(byte_sums(data), starts, ends) if len(starts) else np.empty(0, np.uint64)


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``data``, from which ``span_hashes`` reads hashes of any part of it."""
    powers, inverses = _powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=running[1:])
    return running, inverses[: len(data) + 1]


def span_hashes(
    sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit hash of the bytes from each of ``starts`` to each of ``ends``."""
    running, inverses = sums
    return mixed((running[ends] - running[starts]) * inverses[starts])


_TABLES: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``size`` of each."""
    if not _TABLES or len(_TABLES[0]) < size:
        size = max(size, 1 << 16)
        base = 0xD1342543DE82EF95
        factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(size, axis=1)
        factors[:, 0] = 1
        _TABLES[:] = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _TABLES[0], _TABLES[1]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * _MULTIPLIER + hashes[k : len(hashes) - n + 1 + k]
    return mixed(total)


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values
