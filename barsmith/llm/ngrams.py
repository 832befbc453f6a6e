"""Numbers that stand for word sequences, and compact arrays of them for a shuffle."""

from __future__ import annotations

import numpy as np
import xxhash

#: Bits of an n-gram's number. Two of ten billion n-grams share one with a chance of 1 in 30,000 each.
BITS = 48

_FACTOR, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


#: A random number for every byte, and an odd factor for each step to the right with its inverse.
_BYTES = np.random.default_rng(20240301).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
CACHED_WORDS = 200_000


class WordHashes(dict):
    """64-bit hashes of words, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of ``text``; words stand between ASCII white space.

    A word's bytes are the digits of a number. All of them come from one running sum
    over the text, which takes a few passes of numpy and no step per word.
    """
    raw = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(raw), _STEP))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[raw] * powers)])
    out = (sums[ends] - sums[starts]) * np.cumprod(np.full(len(raw), _BACK))[starts]
    out = (out ^ (out >> np.uint64(32))) * _FACTOR
    return out ^ (out >> np.uint64(29))


def following(so_far: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of sequences that are each one word longer."""
    out = (so_far ^ (words >> np.uint64(29))) * _NEXT + words
    return (out ^ (out >> np.uint64(32))) * _FACTOR


def numbers(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - BITS)


def part_bounds(ordered: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal shares of all numbers begins in a sorted array, and its end."""
    shares = np.array([(i << BITS) // parts for i in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(ordered, shares), len(ordered))


def pack(values: np.ndarray, width: int) -> bytes:
    """Unsigned integers of at most ``width`` bytes, byte by byte, so that equal high bytes compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def pack_sorted(ordered: np.ndarray) -> bytes:
    """Sorted n-gram numbers by their distances."""
    return pack(np.diff(ordered, prepend=np.uint64(0)), BITS // 8)


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, BITS // 8), dtype=np.uint64)
