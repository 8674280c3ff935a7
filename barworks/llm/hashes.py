"""64-bit hashes of words, remembered by each Python worker."""

from __future__ import annotations

import numpy as np
import xxhash


# Longer words are not remembered: without spaces, a whole text is one word.
REMEMBERED_BYTES = 64
# Hashing a word again is cheap, and most words of a large corpus are rare.
REMEMBERED_WORDS = 200_000

_holder = None  # what remembers words in this Python worker


def hold_words(owner) -> None:
    """Let ``owner`` remember words; what did so before forgets its own.

    One worker gets the tasks of many steps, whose words would add up in its memory.
    """
    global _holder
    if owner is not _holder:
        if _holder is not None:
            _holder.forget()
        _holder = owner


class _Words(dict):
    """Hashes of the words met so far; forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def forget(self) -> None:
        self.clear()


_WORDS = _Words()


def word_hashes(words: list[bytes]) -> np.ndarray:
    hold_words(_WORDS)
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, in order; a run of another width has another hash."""
    runs = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width if len(runs) else 0):
        runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)])
    return runs
