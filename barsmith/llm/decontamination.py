"""Removes benchmark passages from training text with an FM-index of each shard.

The documents of a batch are dealt into shards of bounded size, each with its own index: the words that occur
in the benchmark, sorted by suffix, give a Burrows-Wheeler transform in a wavelet
matrix. All test phrases are searched backwards in it at once, their places come
from sampled suffix positions, and overlapping places merge into spans.

A word outside the benchmark cannot be part of a phrase, so it only separates
runs of words that can; runs shorter than the shortest phrase are left out of
the index. Nothing is shuffled, and a frequent passage costs no more than a rare
one. The benchmark is searched in blocks of at most BLOCK_WORDS words, one pass
over the documents each.

Words are runs of ASCII letters and digits and of all other non-ASCII characters,
in lower case. A phrase is ``size`` words of an item in a row, or the whole item
if it is shorter. Null and empty texts, and items without words, match nothing.
Repeated items count once, repeated documents each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASE_WORDS = 10
BLOCK_WORDS = 2_000_000
SAMPLE = 8
#: A shard ends after so many bytes of text, or 8 for each phrase if those are more.
SHARD_BYTES = 4_000_000

FOUND = "n_words long, items array<string>, starts array<int>, ends array<int>"

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TABLE = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def clean(text: str | None) -> bytes:
    """The text's words in lower case, every other byte replaced by a blank."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE)


class Phrases:
    """The distinct phrases of benchmark items, with the items that hold each."""

    def __init__(self, items: Iterable[tuple[object, str | None]], size: int = PHRASE_WORDS):
        self.holders: dict[tuple[int, ...], set[str]] = {}
        self.ids: dict[bytes, int] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in clean(text).split()]
            for i in range(max(len(words) - size, 0) + 1 if words else 0):
                self.holders.setdefault(tuple(words[i:i + size]), set()).add(str(item))
        self.phrases = list(self.holders)
        self.lengths = np.array([len(p) for p in self.phrases], dtype=np.int64)
        self.padded = np.zeros((len(self.phrases), size), dtype=np.int64)      # aligned at the end
        for row, p in zip(self.padded, self.phrases):
            row[size - len(p):] = p


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, for many places at once."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.shifts = range(most.bit_length() - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            bits = (symbols >> shift & 1).astype(np.uint8)
            packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, np.uint8)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    @staticmethod
    def _ones(level: tuple, at: np.ndarray) -> np.ndarray:
        packed, before, _ = level
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(packed[at >> 6] & mask)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` in front of ``at``, plus a constant of the symbol."""
        for shift, level in zip(self.shifts, self.levels):
            ones = self._ones(level, at)
            at = np.where(symbol >> shift & 1, level[2] + ones, at - ones)
        return at

    def symbol(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), dtype=np.int64)
        for level in self.levels:
            bit = (level[0][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._ones(level, at)
            at = np.where(bit, level[2] + ones, at - ones)
            out = out << 1 | bit
        return out


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling; every 0 ends a run and sorts by its place."""
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends), text + ends.sum())
    width = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:n - width] = rank[width:]
        keys = rank * (int(rank.max()) + 1) + after
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        width *= 2
        if rank[order[-1]] == n or width >= n:
            return order


class FMIndex:
    """Searches runs of symbols, each ended by a 0."""

    def __init__(self, text: np.ndarray, most: int):
        order = sort_suffixes(text)
        self.matrix = WaveletMatrix(text[order - 1], most)
        symbols = np.arange(most + 1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 1))])
        self.shift = self.smaller[:-1] - self.matrix.rank(symbols, np.zeros(most + 1, dtype=np.int64))
        # Run starts are sampled too, so no walk leaves its run.
        starts = np.concatenate([[True], text[:-1] == 0])
        run_start = np.maximum.accumulate(np.where(starts, np.arange(len(text)), 0))
        sampled = (np.arange(len(text)) - run_start) % SAMPLE == 0
        self.places = order[sampled[order]]
        self.sampled = np.where(sampled[order], np.cumsum(sampled[order]) - 1, -1)

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.shift[symbol] + self.matrix.rank(symbol, at)

    def find(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase number, place)."""
        last = phrases.padded[:, -1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for column in range(phrases.padded.shape[1] - 2, -1, -1):
            symbol = phrases.padded[:, column]
            go = np.flatnonzero((symbol > 0) & (low < high))
            low[go], high[go] = self._step(symbol[go], low[go]), self._step(symbol[go], high[go])
        n = high - low
        phrase = np.repeat(np.arange(len(n)), n)
        row = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        place, steps, left = np.empty(len(row), dtype=np.int64), 0, np.arange(len(row))
        while len(left):
            known = self.sampled[row[left]] >= 0
            place[left[known]] = self.places[self.sampled[row[left[known]]]] + steps
            left = left[~known]
            row[left] = self._step(self.matrix.symbol(row[left]), row[left])
            steps += 1
        return phrase, place


def search_shard(texts: Iterable[str | None], phrases: Phrases) -> list[tuple[int, list[str], list[int], list[int]]]:
    """For each text its number of words, the items found in it, and where the merged spans of words start and end."""
    get, words, sizes = phrases.ids.get, [], []
    for text in texts:                     # all documents in a row, a 0 after each
        own = clean(text).split()
        words += [get(w, 0) for w in own]
        words.append(0)
        sizes.append(len(own))
    out = [(n, [], [], []) for n in sizes]
    words, first = np.array(words, dtype=np.int64), np.cumsum([0, *(n + 1 for n in sizes)])[:-1]
    if not len(phrases.lengths) or not words.any():
        return out
    # Only the runs that can hold a phrase; each ends with its 0.
    run = np.diff(np.concatenate([[-1], np.flatnonzero(words == 0)]))
    kept = np.flatnonzero(np.repeat(run > phrases.lengths.min(), run))
    if not len(kept):
        return out
    phrase, place = FMIndex(words[kept], len(phrases.ids)).find(phrases)
    place = kept[place]
    order = np.argsort(place)
    phrase, place = phrase[order], place[order]
    doc = np.searchsorted(first, place, "right") - 1
    start = place - first[doc]
    found: dict[int, set[int]] = {}
    for d, p, a, b in zip(doc.tolist(), phrase.tolist(), start.tolist(), (start + phrases.lengths[phrase]).tolist()):
        found.setdefault(d, set()).add(p)
        _, _, starts, ends = out[d]
        if ends and a <= ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)
    for d, own in found.items():
        out[d][1].extend(sorted(set().union(*(phrases.holders[phrases.phrases[p]] for p in own))))
    return out


def search_texts(texts: Iterable[str | None], phrases: Phrases) -> list[tuple[int, list[str], list[int], list[int]]]:
    """What ``search_shard`` finds, one shard after the other, so that only one index is in memory."""
    out, shard, size = [], [], 0
    for text in texts:
        shard.append(text)
        size += len(text or "")
        if size >= max(SHARD_BYTES, 8 * len(phrases.phrases)):
            out += search_shard(shard, phrases)
            shard, size = [], 0
    return out + search_shard(shard, phrases)


def benchmark_blocks(benchmark: DataFrame, size: int, words: int = BLOCK_WORDS) -> Iterable[Phrases]:
    """The phrases of ``benchmark`` (item_id, text) in blocks of about ``words`` words."""
    block, n = [], 0
    for item in benchmark.select("item_id", "text").distinct().toLocalIterator():
        block.append((item.item_id, item.text))
        n += len(item.text or "") // 2 + 1
        if n >= words:
            yield Phrases(block, size)
            block, n = [], 0
    yield Phrases(block, size)


def _search(text: Column, shared: Broadcast, earlier: Column | None) -> Column:
    """What is found in the texts, with what an earlier block of the benchmark has found."""
    names = [f.split()[0] for f in FOUND.split(", ")]

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(search_texts(texts, shared.value), columns=names)

    @F.pandas_udf(FOUND)
    def search_on(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        before = earlier[names].itertuples(index=False, name=None)
        return pd.DataFrame([_merge(*x) for x in zip(before, search_texts(texts, shared.value))], columns=names)

    return search(text) if earlier is None else search_on(text, earlier)


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a column ``found`` (FOUND): its words, the items found in it and their merged spans of words."""
    out = docs
    for phrases in benchmark_blocks(benchmark, size, words):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)      # a block has a bounded size
        out = out.withColumn("found", _search(F.col("text"), shared, F.col("found") if out is not docs else None))
    return out


def _merge(a: tuple, b: tuple) -> tuple:
    """The findings of two blocks of the benchmark in the same text."""
    starts, ends = [], []
    for start, end in sorted([*zip(a[2], a[3]), *zip(b[2], b[3])]):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    return a[0], sorted({*a[1], *b[1]}), starts, ends


def items_digest(items: Column) -> Column:
    """SHA-256 of the item ids, sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)


def cut_passages(text: Column, found: Column) -> Column:
    """The texts without the words found and what stands between them."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_cut(*x) for x in zip(texts, starts, ends)], dtype=object)

    return F.when(F.size(found["starts"]) > 0, cut(text, found["starts"], found["ends"])).otherwise(text)


def _cut(text: str | None, starts: Iterable[int], ends: Iterable[int]) -> str | None:
    if text is None or not len(starts):
        return text
    raw, out, at = text.encode("utf-8", "surrogatepass"), [], 0
    words = [m.span() for m in _WORD.finditer(clean(text))]
    for start, end in zip(starts, ends):
        out.append(raw[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")
