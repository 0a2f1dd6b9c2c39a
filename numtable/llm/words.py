"""Words of a text as 64-bit hashes, and hashes of runs of words.

Two different words or runs share a hash with a chance of about 2^-64 a pair.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a worker remembers: the frequent ones, in about 10 MB.
REMEMBERED = 50_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words, with A-Z in lower case; words end at ASCII white space."""
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    words = (text or "").encode().lower().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words."""
    out = words[: len(words) - n + 1] if len(words) >= n else words[:0]
    for i in range(1, n):
        out = mix(out) + words[i: len(words) - n + 1 + i]
    return mix(out)
