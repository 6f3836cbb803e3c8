"""Hashed word shingles of whole texts, as sorted arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xBF58476D1CE4E5B9)
SHIFT = np.uint64(31)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; the same input always gives the same output."""
    values = (values ^ (values >> SHIFT)) * FOLD
    values = (values ^ (values >> np.uint64(27))) * MULTIPLIER
    return values ^ (values >> SHIFT)


#: A random-looking value for each byte, A-Z as a-z.
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
LETTERS[65:91] = LETTERS[97:123]
BASE = int(MULTIPLIER)
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (BASE, INVERSE)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64 from the zeroth on; the longest table so far is kept."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 17), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each run of bytes between ASCII white space, with A-Z in lower case.

    A word's hash is its polynomial modulo 2**64, taken as the difference of
    two running sums over the text and shifted back to the word's start.
    """
    data = np.frombuffer(text, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.cumsum(LETTERS[data] * _powers_of(BASE, len(data)))
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mixed((sums[ends - 1] - before) * _powers_of(INVERSE, len(data))[starts])


def span_hashes(letters: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values from each start up to its stop, from running sums as in ``word_hashes``."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(letters + np.uint64(1)) * _powers_of(BASE, len(letters))))
    return mixed((sums[stops] - sums[starts]) * _powers_of(INVERSE, len(letters))[starts])


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of each run of ``words`` words; of the whole text if it has fewer; none without words.

    64-bit hashes stand for the shingles: in texts with a million words, two
    different ones coincide about once in forty million texts.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    total = np.full(len(hashes) - length + 1, length, np.uint64)
    for place, factor in enumerate(_powers_of(BASE, length + 1)[1:]):
        total += hashes[place : place + len(total)] * factor
    total = np.sort(mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def text_buffers(column) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null as empty."""
    for value in column:
        yield value.as_buffer() if value.is_valid else b""
