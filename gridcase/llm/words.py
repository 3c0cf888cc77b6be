"""Words of whole texts as 64-bit hashes, computed with numpy inside tasks.

Words are runs of bytes that are not ASCII white space; A-Z counts as a-z.  Equal
words have equal hashes in every task.  Two different words share a hash with a
probability of about 2**-64, which the operators built on this accept.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

PIECE_BYTES = 1 << 20
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_CODE[65:91] = _CODE[97:123]
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if _powers[base].size < n:
        steps = np.full(max(n, 2 * _powers[base].size), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _hash_piece(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    total = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_CODE[data] * _power(_BASE, data.size), out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, data.size)[start])


def word_hashes(text: bytes | memoryview) -> np.ndarray:
    """The hash of every word, in text order; long texts are taken in pieces cut at white space."""
    data = np.frombuffer(text, np.uint8)
    if data.size <= PIECE_BYTES:
        return _hash_piece(data) if data.size else np.empty(0, np.uint64)
    gaps = np.flatnonzero(SPACE[data])
    at = np.searchsorted(gaps, np.arange(PIECE_BYTES, data.size, PIECE_BYTES))
    cuts = np.unique(gaps[at[at < gaps.size]])
    return np.concatenate([_hash_piece(part) for part in np.split(data, cuts) if part.size])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words."""
    count = words.size - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count] + _U(length)
    for shift in range(1, length):
        out = out * _STEP + words[shift:shift + count]
    return mix(out) if length > 1 else words[:count]


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter, non-empty text is one shingle as a whole."""
    return np.unique(sequence_hashes(words, min(length, words.size))) if words.size \
        else np.empty(0, np.uint64)


def text_buffer(scalar) -> memoryview | bytes:
    """The UTF-8 bytes of one Arrow string value, without a copy; a null is empty."""
    return memoryview(scalar.as_buffer()) if scalar.is_valid else b""
