"""Words of a text and their hashes, for operators that compare word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words a worker remembers at once, about 100 bytes each.
MEMO_WORDS = 250_000


class WordHashes(dict):
    """64-bit hashes of words, each computed once while remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that scatters near ones."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    factor = 1
    for i in range(size):
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
        total += hashes[i:i + count] * np.uint64(factor)
    return mix(total)
