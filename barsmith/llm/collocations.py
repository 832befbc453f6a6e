"""Finds phrases whose words stand together far more often than chance, per language.

Most word sequences occur a few times only, so counting them all exactly would
shuffle many times the text. First they are counted in Misra-Gries summaries: they
are dealt to hash partitions, every batch of texts gives one summary per
partition, and merging keeps no more counters than the partition's mass divided
by the least frequency. What a summary then loses of a count stays below that
frequency, so every frequent sequence survives. Words and pairs come first, then
the longer sequences made of surviving pairs. The survivors set bits in a map of
fixed size. A last pass counts their occurrences exactly, as text; any others let
in by chance drop out by their counts. The map's size bounds what is sent to the
tasks however large the corpus; a map that fills up costs a larger last shuffle,
never a phrase.

A phrase is scored at its weakest cut: how much more often it occurs than its two
parts would by chance.

Texts are split into pieces at punctuation and line ends, and pieces into words at
blanks and tabs, A-Z in lower case. A null text is empty and a null language
``und``. Repeated rows count as often as they occur. Ties go by the order stated
in ``collocations``; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.ngrams import WordHashes, following, numbers, pack, pack_sorted, part_bounds, unpack, unpack_sorted
from barsmith.llm.tables import stored

LEAST = 100
LONGEST = 5
TOP = 2000
#: Bytes of text for each hash partition, words in a summary, distinct phrases counted before they are sent on.
PART_BYTES = 32 << 20
SUMMARY_WORDS = 2_000_000
HELD_PHRASES = 400_000
#: Bits of the map of survivors: 16 MB.
MAP_BITS = 27
#: Tables of at most so many languages are broadcast.
FEW_LANGUAGES = 10_000

_BREAK = b"\xff"          # stands in no UTF-8 text
_BREAK_HASH = np.uint64(xxhash.xxh3_64_intdigest(_BREAK))
_TABLE = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words in order, with a break between pieces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).replace(_BREAK, b" \xff ").split()


def sequences(words: list[bytes], known: WordHashes, lang: str, longest: int) -> list[np.ndarray]:
    """For each length the numbers of the sequences that start at every word, 0 where a break interrupts one."""
    raw = np.array([known[w] for w in words], dtype=np.uint64)
    whole = real = raw != _BREAK_HASH
    so_far = following(np.full(len(raw), xxhash.xxh3_64_intdigest(lang), dtype=np.uint64), raw)
    out = [np.where(whole, numbers(so_far), np.uint64(0))]
    for n in range(2, longest + 1):
        so_far, whole = following(so_far[:-1], raw[n - 1:]), whole[:-1] & real[n - 1:]
        out.append(np.where(whole, numbers(so_far), np.uint64(0)))
    return out


def is_set(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = (ids & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return (ids > 0) & (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def merge_summaries(a: tuple, b: tuple, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Misra-Gries summaries (numbers, counts, what any count may lack) of both inputs together."""
    ids, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([a[1], b[1]])).astype(np.int64)
    lack = a[2] + b[2]
    if len(ids) > capacity:
        cut = int(np.partition(counts, -capacity - 1)[-capacity - 1])
        ids, counts, lack = ids[counts > cut], counts[counts > cut] - cut, lack + cut
    return ids, counts, lack


def _summaries(docs: DataFrame, parts: int, pairs: Broadcast | None, longest: int) -> DataFrame:
    """part, mass, ids and counts for every batch of texts and hash partition.

    Counts words and pairs or, given the surviving ``pairs``, the longer sequences made of them.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = WordHashes(), [], 0

        def counted(words: list[bytes], lang: str) -> list[np.ndarray]:
            if pairs is None:
                return sequences(words, known, lang, 2)
            every = sequences(words, known, lang, longest)
            run = linked = is_set(pairs.value, every[1])
            out = []
            for n in range(3, longest + 1):
                run = run[:-1] & linked[n - 2:]
                out.append(every[n - 1][run])
            return out

        def rows() -> pa.RecordBatch:
            ids, counts = np.unique(np.concatenate(held), return_counts=True)
            ids, counts = ids[ids > 0], counts[ids > 0]
            bounds = part_bounds(ids, parts)
            some = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in some], pa.int32()),
                 pa.array([int(counts[a:b].sum()) for _, a, b in some], pa.int64()),
                 pa.array([pack_sorted(ids[a:b]) for _, a, b in some], pa.binary()),
                 pa.array([pack(counts[a:b], 4) for _, a, b in some], pa.binary())], ["part", "mass", "ids", "counts"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = words_and_breaks(text.as_py())
                if words:
                    held += counted(words, lang)
                    size += len(words)
                if size >= SUMMARY_WORDS:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return docs.mapInArrow(summarise, "part int, mass long, ids binary, counts binary")


def frequent_numbers(docs: DataFrame, least: int, parts: int, pairs: Broadcast | None = None,
                     longest: int = 2) -> DataFrame:
    """Numbers of all sequences that occur ``least`` times or more in ``docs`` (lang, text), and of few others."""

    def survivors(rows: pa.Table) -> pa.Table:
        capacity = sum(rows["mass"].to_pylist()) // least + 1
        merged = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), 0
        for ids, counts in zip(rows["ids"], rows["counts"]):
            merged = merge_summaries(merged, (unpack_sorted(ids.as_py()), unpack(counts.as_py(), 4), 0), capacity)
        ids, counts, lack = merged
        return pa.table({"id": ids[counts + lack >= least].astype(np.int64)})

    return (_summaries(docs, parts, pairs, longest).repartition(parts, "part").groupBy("part")
            .applyInArrow(survivors, "id long"))


def _survivor_map(ids: DataFrame) -> np.ndarray:
    """A map with the bit of every number set; its size is fixed."""
    bit = F.col("id").bitwiseAND(F.lit((1 << MAP_BITS) - 1)) + 1
    blocks = (ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    out = np.zeros(1 << MAP_BITS - 3, dtype=np.uint8)
    for r in blocks.collect():              # at most 4,096 blocks of 4 KB
        out[(r["block"] - 1) * len(r["bits"]):][:len(r["bits"])] = np.frombuffer(r["bits"], dtype=np.uint8)
    return out


def phrase_counts(docs: DataFrame, survivors: Broadcast, least: int, longest: int) -> DataFrame:
    """lang, phrase and its occurrences ``f`` where they reach ``least``; an empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = WordHashes(), {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, own in held.items() for _ in own], pa.string()),
                 pa.array([p for own in held.values() for p in own], pa.binary()),
                 pa.array([n for own in held.values() for n in own.values()], pa.int64())], ["lang", "phrase", "f"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = words_and_breaks(text.as_py())
                if not words:
                    continue
                own = held.setdefault(lang, Counter())
                every = sequences(words, known, lang, longest)
                own[b""] += int(np.count_nonzero(every[0]))
                own.update(compress(words, is_set(survivors.value, every[0]).tolist()))
                for n, ids in enumerate(every[1:], 2):
                    own.update(b" ".join(words[i:i + n]) for i in np.flatnonzero(is_set(survivors.value, ids)).tolist())
                if sum(map(len, held.values())) > HELD_PHRASES:
                    yield rows()
                    held = {}
        if held:
            yield rows()

    counts = docs.mapInArrow(count, "lang string, phrase binary, f long")
    return (counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))
            .filter((F.col("f") >= least) | (F.col("phrase") == "")))


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more that no longer one explains, with a, l, r, n and score at the weakest cut."""
    words = F.split("phrase", " ")
    phrases = counts.filter(F.instr("phrase", " ") > 0).withColumnRenamed("f", "a")
    totals = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    totals = F.broadcast(totals) if totals.count() <= FEW_LANGUAGES else totals
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
            .withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " "))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    wide = lambda c: f"cast({c} as decimal(19, 0))"      # products pass 64 bits
    score = F.expr(f"{wide('1000 * a')} * {wide('n')} div ({wide('l')} * {wide('r')})")
    weakest = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
               .select("lang", "phrase", "cut.*"))
    # A phrase is never rarer than one that holds it, so one word more tells whether any longer one is as frequent.
    shorter = F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "),
                                F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " ")))
    longer = (phrases.filter(F.size(words) > 2).select("lang", shorter.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (weakest.join(longer, ["lang", "phrase"], "left").filter("longer is null or longer < a")
            .select("lang", "phrase", "a", "l", "r", "n", "score"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (lang, text), by score, frequency and then the phrase itself."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    share = docs.sparkSession.sparkContext.broadcast
    short = share(_survivor_map(frequent_numbers(docs, least, parts)))
    every = short
    if longest > 2:
        every = share(short.value | _survivor_map(frequent_numbers(docs, least, parts, short, longest)))
    counts = stored(phrase_counts(docs, every, least, longest), "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored(counts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
