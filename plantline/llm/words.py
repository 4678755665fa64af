"""Words of many texts as NumPy arrays.

A word is a maximal run of bytes outside 0x20 and 0x09-0x0D; A-Z count as
a-z. Texts are hashed in blocks of a few megabytes, so memory follows the
block and the longest single text, not the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20_240_117)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            grown = []
            for base in (_BASE, _BACK):
                a = np.full(size, base, np.uint64)
                a[0] = 1
                grown.append(np.cumprod(a, dtype=np.uint64))
            self.up, self.down = grown
        return self.up[:n], self.down


_powers = _Powers()


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `most` bytes; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


@dataclass
class Words:
    """Hashes of the words of several texts; text i has words first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def hash_words(texts: list[bytes]) -> Words:
    """Hash each word of each text. starts and ends are byte offsets within the word's own text."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    up, down = _powers.upto(len(data))
    sums = np.cumsum(_BYTE[data] * up, dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64))
    begin = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begin)
    shift = np.repeat(begin[:-1], np.diff(first))
    return Words(hashes, first, starts - shift, ends - shift)


def shingle_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each k consecutive words of one sequence of at least k words."""
    n = len(hashes) - k + 1
    total = np.zeros(max(n, 0), np.uint64)
    for j in range(k if n > 0 else 0):
        total += hashes[j:j + n] * _PLACE[j]
    return mix(total)


def text_shingles(words: Words, k: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its k-word shingles in order; a shorter text is one shingle, an empty one none."""
    run = shingle_hashes(words.hashes, k)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= k:
            yield run[a:b - k + 1]
        elif b > a:
            yield mix(np.array([(words.hashes[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)]))
        else:
            yield np.empty(0, np.uint64)
