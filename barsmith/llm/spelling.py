"""Groups spelling variants: words that differ in one letter, led by the most frequent spelling.

Two words are near if one inserted, deleted or replaced code point turns one into
the other. One error leaves either the first or the second half of the shorter
word intact. So every word is searched twice in the vocabulary: its first half is
matched exactly and the search goes on through the rest with one error, then the
same from its end. An FM-index of the delimited words gives the range of suffix
ranks of all words that begin (or end) so far as the one searched; each letter
narrows it. There is an index for each direction, and as a search begins at a
word's delimiter it never turns round.

Words meet in shards by the half that must match, so no task needs the whole
vocabulary. If more than BLOCK words share a half, they are dealt to several
indexes and each is searched.

Words are runs of Latin letters, A-Z in lower case. Null and empty texts have none;
repeated rows count as often as they occur; among near words of equal frequency
the first in code-point order leads; an empty table gives no rows. Other columns
are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.decontamination import WaveletMatrix, sort_suffixes
from barsmith.llm.tables import stored

#: Code points and occurrences that make a word part of the vocabulary.
LEAST_CHARS = 5
LEAST_COUNT = 3
#: A form occurs at least so many times as often as its variant.
LEAD = 2
HELD_WORDS = 250_000
SHARD = 100_000
BLOCK = 100_000

#: a-z and U+00C0 to U+00FF in lower-cased UTF-8.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def vocabulary(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and its occurrences ``n`` in ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(_WORD.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower()))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    counts = docs.select("text").mapInArrow(count, "word binary, n long")
    word = F.col("word").cast("string")
    return (counts.filter(F.char_length(word) >= least_chars).groupBy(word.alias("word")).agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least_count))


class WordIndex:
    """Ranges of all words that begin alike, found letter by letter from the first."""

    def __init__(self, words: list[np.ndarray], most: int):
        # Searches run backwards, so the words stand reversed, a 0 after each.
        text = np.concatenate([x for w in words for x in ([0], w)])[::-1].astype(np.int64)
        order = sort_suffixes(text)
        before = text[order - 1]
        self.matrix = WaveletMatrix(before, most)
        symbols = np.arange(most + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 1))])[:-1]
        self.shift = smaller - self.matrix.rank(symbols, np.zeros(most + 1, dtype=np.int64))
        self.ends = np.flatnonzero(before == 0)                # rows of whole words
        self.names = len(words) - 1 - (np.cumsum(text == 0) - (text == 0))[order[self.ends]]

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.shift[symbol] + self.matrix.rank(symbol, low), self.shift[symbol] + self.matrix.rank(symbol, high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every next symbol of every range: the range's number, the symbol and the narrower range."""
        of, symbol = np.arange(len(low)), np.zeros(len(low), dtype=np.int64)
        for level in self.matrix.levels:
            a, b = self.matrix._ones(level, low), self.matrix._ones(level, high)
            low, high = np.concatenate([low - a, level[2] + a]), np.concatenate([high - b, level[2] + b])
            of, symbol = np.tile(of, 2), np.concatenate([symbol * 2, symbol * 2 + 1])
            some = low < high
            of, symbol, low, high = of[some], symbol[some], low[some], high[some]
        return of, symbol, self.shift[symbol] + low, self.shift[symbol] + high

    def whole(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that is complete in each range, or -1."""
        at = np.searchsorted(self.ends, low)
        at[at == len(self.ends)] = 0
        return np.where((self.ends[at] >= low) & (self.ends[at] < high), self.names[at], -1)


def search(words: list[str], indexed: np.ndarray, exact: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, indexed word) that are equal in their first ``exact`` letters and have one error behind them.

    A ``longer`` word finds those with one letter less, any other those of its length with a greater letter.
    """
    sizes = np.array([len(w) for w in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
    letters, flat = np.unique(points, return_inverse=True)
    flat, starts = np.append(flat + 1, 0), np.cumsum(sizes) - sizes
    own = np.flatnonzero(indexed)
    if not len(own):
        return own, own
    index = WordIndex([flat[starts[i]:starts[i] + sizes[i]] for i in own], len(letters))

    query, found = np.arange(len(words)), []
    low, high = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(own))
    wrong = [np.empty(0, dtype=np.int64)] * 3             # searches behind their error: query, low, high
    at = 0
    while len(query) or len(wrong[0]):
        symbol = flat[starts[wrong[0]] + at]              # meaningless for words that have ended; they are gone
        wrong = [wrong[0], *index.step(symbol, *wrong[1:])]
        new = [wrong]
        free = np.flatnonzero(at >= exact[query])
        if len(free):
            q, a, b = query[free], low[free], high[free]
            symbol, short = flat[starts[q] + at], longer[q]
            # Of equal letters in a row the last one is left out; the others would give the same word.
            skip = short & ((at + 1 == sizes[q]) | (flat[starts[q] + at + 1] != symbol))
            new.append([q[skip], a[skip], b[skip]])
            q, a, b, symbol = q[~short], a[~short], b[~short], symbol[~short]
            of, other, a, b = index.branches(a, b)
            more = other > symbol[of]
            new.append([q[of[more]], a[more], b[more]])
        wrong = [np.concatenate(x) for x in zip(*new)]
        low, high = index.step(flat[starts[query] + at], low, high)
        at += 1
        some = wrong[1] < wrong[2]
        wrong = [x[some] for x in wrong]
        done = sizes[wrong[0]] == at
        match = index.whole(wrong[1][done], wrong[2][done])
        found.append((wrong[0][done][match >= 0], match[match >= 0]))
        wrong = [x[~done] for x in wrong]
        # A range that holds only the searched word itself leads to no other.
        some = (high - low > indexed[query]) & (sizes[query] > at)
        query, low, high = query[some], low[some], high[some]
    return np.concatenate([q for q, _ in found]), own[np.concatenate([m for _, m in found])]


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for both words of every near pair in ``words`` (word, n)."""
    size = F.char_length("word")
    sides = []
    for mirrored in (False, True):
        # The shorter word's length tells where its halves meet; it is this one's or one less.
        same = words.select(F.explode(F.array(size, size - 1)).alias("shorter"), "word", "n",
                            (F.reverse("word") if mirrored else F.col("word")).alias("read"))
        half = F.floor(F.col("shorter") / 2).cast("int")
        sides.append(same.withColumn("exact", F.col("shorter") - half if mirrored else half)
                     .withColumn("mirrored", F.lit(mirrored)))
    rows = sides[0].union(sides[1]).withColumn("key", F.xxhash64("mirrored", "shorter", F.expr("left(read, exact)")))
    crowded = (rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1"))
    shards = words.count() * 4 // SHARD + 1
    dealt = (rows.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("longer", size > F.col("shorter"))
             .withColumn("indexed", ~F.col("longer") & (F.pmod(F.xxhash64("word"), "blocks") == F.col("block")))
             .select(F.pmod(F.xxhash64("key", "block"), F.lit(shards)).alias("shard"),
                     "read", "n", "mirrored", "exact", "longer", "indexed"))

    def pairs(table: pa.Table) -> pa.Table:
        out = []
        for mirrored in (False, True):
            own = table.filter(pa.compute.equal(table["mirrored"], mirrored))
            read = own["read"].to_pylist()
            exact, longer, indexed = (own[c].to_numpy() for c in ("exact", "longer", "indexed"))
            a, b = search(read, indexed, exact, longer)
            turned = [w[::-1] for w in read] if mirrored else read
            names, n = pa.array(turned, pa.string()), own["n"].to_numpy()
            out.append(pa.table({"a": names.take(pa.array(a)), "a_n": n[a], "b": names.take(pa.array(b)), "b_n": n[b]}))
        return pa.concat_tables(out)

    found = dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(pairs, "a string, a_n long, b string, b_n long")
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return found.select(F.inline(both)).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """word and root for ``forms`` (word, form): where following forms ends. They must not lead in a circle."""
    step = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(step.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "roots")
        if step.filter("moved").isEmpty():
            return step.select("word", "root")
        step = step.select("word", "root")


def spelling_variants(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of ``docs`` (text) with its form, the root that forms lead to, and how many words are near.

    The form is the most frequent near word if it occurs LEAD times as often or more.
    Counts: ``n`` of the word, ``form_n`` of the form, ``n_near`` of near words.
    """
    words = stored(vocabulary(docs, least_chars, least_count), "vocabulary")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    leads = -F.col("best.less") >= LEAD * F.col("n")
    named = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "spellings")
    return (named.join(follow(named.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
