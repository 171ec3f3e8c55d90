"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes of a given class. All classes used here treat
every byte of a non-ASCII character alike, so working on UTF-8 bytes gives the
same words as working on characters. Two different words share a hash with a
chance of about 2**-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
PRIME = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ranges."""
    flags = np.zeros(256, bool)
    for first, last in ranges:
        flags[first : last + 1] = True
    return flags


#: Everything but the space and the five ASCII control characters that break lines or columns.
SPACED_WORD = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC_WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mixed(h: np.ndarray) -> np.ndarray:
    """Each value spread over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * MIX[0]
    h = (h ^ (h >> np.uint64(33))) * MIX[1]
    return h ^ (h >> np.uint64(33))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    """A random-looking value for each byte; A-Z have those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(PRIME))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(8)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """PRIME**i and its inverse modulo 2**64, for i below n."""

    def table(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(PRIME), table(pow(PRIME, -1, 1 << 64))


def _chunks(ends: np.ndarray):
    """(first, past last) text of runs of about CHUNK_BYTES bytes; a longer text is a run of its own."""
    first = 0
    while first < len(ends) - 1:
        past = int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, side="right")) - 1
        past = max(past, first + 1)
        yield first, past
        first = past


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, and where each text's words start (one entry more than texts).

    A null text has no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, past in _chunks(ends):
        base, limit = ends[first], ends[past]
        part = data[base:limit]
        bounds = ends[first : past + 1] - base
        inside = word_bytes[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = bounds[:-1][bounds[:-1] < len(part)]
        begins[cut] = inside[cut]
        starts = np.flatnonzero(begins)
        if len(starts):
            power, inverse = powers(max(CHUNK_BYTES + 1, 1 << int(len(part)).bit_length()))
            values = _byte_values()[part] * power[: len(part)]
            values[~inside] = 0
            hashes.append(mixed(np.add.reduceat(values, starts) * inverse[starts]))
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the distinct hashes, sorted, of its runs of size words.

    A text of fewer words, but not none, has its whole sequence as one run.
    """
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = mixed(runs * np.uint64(PRIME) + words[k : k + len(runs)])
    found = []
    for first, past in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if past - first >= size:
            found.append(np.unique(runs[first : past - size + 1]))
        elif past > first:
            whole = np.array([past - first], np.uint64)
            for k in range(first, past):
                whole = mixed(whole * np.uint64(PRIME) + words[k : k + 1])
            found.append(whole)
        else:
            found.append(np.zeros(0, np.uint64))
    return found
