"""Words and shingles of texts as arrays of 64-bit hashes, for the operations that compare texts."""

from __future__ import annotations

import numpy as np
import xxhash

#: A worker keeps the hashes of so many words at most, none of them longer than this many bytes.
KEPT_WORDS, KEPT_BYTES = 200_000, 64
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= KEPT_BYTES:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = value
        return value


_word_hashes = _WordHashes()


def words(text: str | None, fold_case: bool = True) -> list[bytes]:
    """The runs of a text without blank, tab or line break (U+0009 to U+000D), A-Z lower-cased if asked.

    Both the splitting and the lower-casing of bytes touch ASCII characters only.
    """
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if fold_case else data).split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_word_hashes.__getitem__, found), np.uint64, len(found))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    size = min(len(left), len(right))
    return mix(left[:size] * _STEP + right[:size])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, built by doubling."""
    run, done, power, width = None, 0, hashes, 1
    while width <= length:
        if length & width:
            run = power if run is None else _joined(run, power[done:])
            done += width
        power, width = _joined(power, power[width:]), width * 2
    return run[: max(0, len(hashes) - length + 1)]


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """The distinct shingles of a text in ascending order of hash.

    A text with fewer words than a shingle is one shingle as a whole; one without words has none.
    """
    hashes = word_hashes(words(text))
    if not len(hashes):
        return hashes
    return np.unique(run_hashes(hashes, min(length, len(hashes))) if len(hashes) >= length else mix(run_hashes(hashes, len(hashes)) + _STEP))
