"""Word shingles of texts as sorted arrays of 64-bit hashes.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z in lower case.  A text's set holds its distinct runs of `width` words; a
text with fewer words has its whole word sequence as its only member, and a
text without words has an empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

_CACHED_WORDS = 200_000


class WordHashes(dict):
    """Hash of each word, computed once and kept while the table is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def shingle_set(text: bytes | None, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a UTF-8 text (null: empty)."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(width, len(h))
    combined = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += h[k : len(h) - size + 1 + k]
        combined ^= combined >> np.uint64(29)
    return np.unique(_mix(combined))
