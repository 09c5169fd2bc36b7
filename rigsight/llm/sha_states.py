"""SHA-256 over many rows at once, with states that can be kept in a table and resumed.

A library's hash object can be copied but not stored. Here a state is eight 32-bit words a
row. Only whole digests are fed in, as hex text: 64 characters, exactly one block each, so
a state between two of them has no unfinished block.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, isqrt(n) + 1))]


def _root_fraction(number: int, power: int) -> int:
    """The first 32 bits behind the point of a number's square or cube root."""
    low, high = 0, number << 32
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**power <= number << 32 * power else (low, middle - 1)
    return low & 0xFFFFFFFF


#: The standard's constants: the state before the first block, and one word for each step.
START = np.array([_root_fraction(p, 2) for p in _PRIMES[:8]], np.uint32)
_STEPS = np.array([_root_fraction(p, 3) for p in _PRIMES[:64]], np.uint32)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _turn(words: np.ndarray, bits: int) -> np.ndarray:
    return words >> np.uint32(bits) | words << np.uint32(32 - bits)


def started(rows: int) -> np.ndarray:
    """States of hashes that nothing was fed to yet."""
    return np.tile(START, (rows, 1))


def _block(states: np.ndarray, block: np.ndarray) -> np.ndarray:
    """States after one more block of sixteen words, a row each."""
    words = list(block.T.astype(np.uint32))
    for at in range(16, 64):
        before, last = words[at - 15], words[at - 2]
        mixed = _turn(before, 7) ^ _turn(before, 18) ^ before >> np.uint32(3)
        words.append(words[at - 16] + mixed + words[at - 7] + (_turn(last, 17) ^ _turn(last, 19) ^ last >> np.uint32(10)))
    a, b, c, d, e, f, g, h = states.T
    for word, step in zip(words, _STEPS):
        first = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ e & (f ^ g)) + step + word
        second = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def fed(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """States after the hex text of one digest (eight words) each."""
    data = np.ascontiguousarray(digests.astype(">u4")).view(np.uint8)
    text = np.stack([_HEX[data >> 4], _HEX[data & 15]], axis=2).reshape(len(data), 64)
    return _block(states, text.view(">u4"))


def finished(states: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Digests of hashes that ``counts`` digests were fed to."""
    ending = np.zeros((len(states), 16), np.uint32)
    bits = counts.astype(np.uint64) * np.uint64(512)
    ending[:, 0] = 1 << 31
    ending[:, 14], ending[:, 15] = bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)
    return _block(states, ending)
