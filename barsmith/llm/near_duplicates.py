"""Groups near-duplicate documents by MinHash, with every link confirmed on the full sets.

A document is the set of its shingles of SHINGLE_WORDS words. Documents with equal
sets form a class, and only classes go on. Each gets a signature of HASHES minima
under universal hash functions; documents that agree on all ROWS minima of a band
share a bucket. With five rows in 32 bands a pair of similarity 0.8 misses every
bucket three times in a million.

Pairs are never listed per bucket, since a group of near copies may hold a large
part of the corpus. Instead each bucket ties its documents to the smallest one,
and the connected components of these ties, neighbourhoods, hold every possible
link. Within a neighbourhood, signatures rule out the dissimilar pairs, the full
sets confirm the others, and pairs that are connected already are not compared.
A large neighbourhood is dealt out in blocks: a few pivots first connect most of
it. Then short signatures tell which of the documents outside its main group may
have a link to another group at all, and only those are compared in full. Both
sides of each comparison are dealt out, so no task holds more than two blocks.

A null text or one without words has an empty set and is linked with nothing, as
is a document without a doc_id. A text with fewer words than a shingle is one
shingle. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.ngrams import word_hashes
from barsmith.llm.tables import stored

SHINGLE_WORDS = 2
PERCENT = 80
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
#: Five standard errors below PERCENT.
LEAST_AGREEMENT = HASHES * (PERCENT / 100 - 5 * (PERCENT / 100 * (1 - PERCENT / 100) / HASHES) ** 0.5)
BLOCK = 512
PIVOTS = 16
#: Documents in a block of short signatures, one byte a hash.
SHORT_BLOCK = 8192
#: Equal lowest bits expected at PERCENT, less five standard errors; half of all unequal minima share that bit.
_EQUAL_BITS = (1 + PERCENT / 100) / 2
LEAST_EQUAL_BITS = HASHES * (_EQUAL_BITS - 5 * (_EQUAL_BITS * (1 - _EQUAL_BITS) / HASHES) ** 0.5)
#: Their values under all hash functions stay in a processor's cache.
SHINGLES_AT_ONCE = 256

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(1 << 63, size=HASHES, dtype=np.uint64)
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted set of hashed shingles. Lower-cases A-Z and splits at ASCII white space."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1] + np.uint64(size)
    for i in range(1, size):
        out = out * _NEXT + words[i:len(words) - size + 1 + i]
    return np.unique(out)


def signature(own: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set that is not empty."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(own), SHINGLES_AT_ONCE):
        values = own[i:i + SHINGLES_AT_ONCE, None] * _FACTORS
        values += _TERMS
        np.minimum(out, values.min(axis=0), out=out)
    return (out >> np.uint64(32)).astype(np.uint32)


def bands(minima: np.ndarray) -> np.ndarray:
    """One key for each band."""
    rows, out = minima.astype(np.uint64).reshape(BANDS, ROWS), np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        out = (out ^ rows[:, i]) * _NEXT
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document a hash of its text, the size of its set, a 128-bit digest of it and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            # One text at a time becomes a Python string; a batch of them can hold very long ones.
            for doc_id, tie, text in zip(batch["doc_id"].to_pylist(), batch["tie"].to_pylist(), batch["text"]):
                own = shingles(text.as_py(), size)
                digest = xxhash.xxh3_128_digest(own.tobytes())
                rows.append((doc_id, tie, len(own), int.from_bytes(digest[:8], "little", signed=True),
                             int.from_bytes(digest[8:], "little", signed=True), bands(signature(own)) if len(own) else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "tie", "n_shingles", "set_a", "set_b", "bands"]
    types = [pa.int64()] * 5 + [pa.list_(pa.int64())]
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text").mapInArrow(
        sketch, "doc_id long, tie long, n_shingles long, set_a long, set_b long, bands array<long>")


def link_texts(nodes: list[int], texts: list[str], asking: list[bool], size: int, percent: int) -> list[tuple[int, int]]:
    """Edges that connect the nodes linked with each other, as far as one of a pair is ``asking``."""
    parent = list(range(len(nodes)))
    sets = [shingles(t, size) for t in texts]
    minima = np.array([signature(s) for s in sets])

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    edges = []
    for i in (i for i, ask in enumerate(asking) if ask):
        for j in np.flatnonzero((minima == minima[i]).sum(axis=1) >= LEAST_AGREEMENT).tolist():
            if root(i) == root(j) or not percent * len(sets[j]) <= 100 * len(sets[i]) <= 10000 * len(sets[j]) / percent:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[root(i)] = root(j)
                edges.append((nodes[i], nodes[j]))
    return edges


def _places(n: str, n_asking: str, size: int) -> Column:
    """Where a node (``node``, ``asking``) goes, as (block, asked_by, asks), so that all asking nodes meet all nodes.

    Every place holds a block of all nodes and a block of the asking ones, each of about ``size``.
    """
    def upto(count: str) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.ceil(F.col(count) / size).cast("int"), F.lit(1)) - 1)

    blocks, askers = upto(n), upto(n_asking)
    own = F.pmod(F.xxhash64("node"), F.size(blocks)).cast("int")
    own_asker = F.pmod(F.xxhash64(F.lit("asker"), "node"), F.size(askers)).cast("int")

    def place(block: Column, asker: Column, asks: bool) -> Column:
        return F.struct(block.alias("block"), asker.alias("asked_by"), F.lit(asks).alias("asks"))

    asked = F.transform(F.filter(askers, lambda a: ~F.col("asking") | (a != own_asker)), lambda a: place(own, a, False))
    return F.when(F.col("asking"), F.concat(F.transform(blocks, lambda b: place(b, own_asker, True)), asked)).otherwise(asked)


def _link_blocks(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges from the asking nodes of ``members`` (node, text, area, n, n_asking, asking) to all nodes of their area.

    Areas of at most BLOCK nodes are one block, and many of them share a task.
    """
    shares = max(1, members.count() // BLOCK)
    dealt = (members.select("node", "text", "area", "n", F.inline(_places("n", "n_asking", BLOCK)))
             .withColumnRenamed("asks", "asking")
             .withColumn("share", F.when(F.col("n") > BLOCK, F.xxhash64("area", "block", "asked_by"))
                         .otherwise(F.pmod(F.xxhash64("area"), F.lit(shares)))))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, own in rows.groupby(["area", "block", "asked_by"]):
            edges += link_texts(own.node.tolist(), own.text.tolist(), own.asking.tolist(), size, percent)
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("share").applyInPandas(link, "a long, b long")


def similar_signatures(minima: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``minima`` the rows of ``others`` that may be linked with it, where there are any.

    A matrix product over the lowest bits rules out most pairs before whole bytes are compared.
    """
    signs = (others & 1).astype(np.float32).T * 2 - 1
    for first in range(0, len(minima), 256):
        own = minima[first:first + 256]
        near = ((own & 1).astype(np.float32) * 2 - 1) @ signs >= 2 * LEAST_EQUAL_BITS - HASHES
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            at = np.flatnonzero(near[i])
            at = at[(others[at] == own[i]).sum(axis=1) >= LEAST_AGREEMENT]
            if len(at):
                yield first + i, at


def _with_partners(large: DataFrame, size: int) -> DataFrame:
    """The nodes of ``large`` (node, text, area, component, n, n_asking, asking) that may have a link to another component."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [signature(shingles(t.as_py(), size)).astype(np.uint8).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(short, pa.binary())], [*kept, "short"])

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        nodes, groups = rows["node"].to_numpy(), rows["component"].to_numpy()
        minima = np.frombuffer(b"".join(rows["short"]), np.uint8).reshape(-1, HASHES)
        own, found = np.flatnonzero(asks), np.zeros(len(rows), dtype=bool)
        for i, at in similar_signatures(minima[own], minima):
            at = at[groups[at] != groups[own[i]]]
            found[at] = True
            found[own[i]] |= len(at) > 0
        return pd.DataFrame({"node": nodes[found]})

    kept = ["node", "area", "component", "n", "n_asking", "asking"]
    signed = stored(large.select(*kept, "text").mapInArrow(
        sign, "node long, area long, component long, n long, n_asking long, asking boolean, short binary"), "short_signatures")
    dealt = signed.select("node", "area", "component", "short", F.inline(_places("n", "n_asking", SHORT_BLOCK)))
    return dealt.groupBy("area", "block", "asked_by").applyInPandas(find, "node long").distinct()


def _counted(members: DataFrame) -> DataFrame:
    """``members`` (area, asking) with the number of nodes and of asking nodes in each area."""
    counts = members.groupBy("area").agg(F.count("*").alias("n"), F.count_if("asking").alias("n_asking"))
    return members.drop("n", "n_asking").join(counts, "area")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, tie, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    ``tie`` is a hash of the text, and component_id the smallest doc_id reachable over links.
    """
    rows = stored(sketches(docs, size), "sketches")
    classes = stored(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "set_classes")
    keys = classes.select("node", F.explode("bands").alias("band"))
    least = keys.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    ties = keys.join(least, "band").filter("node != least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    areas = connected_components(stored(ties.distinct(), "bucket_ties"))
    areas = areas.join(areas.groupBy("component").agg(F.count("*").alias("n")), "component")
    # A doc_id may stand for several texts; the one that made the class has its digest.
    # Neighbourhoods grow with the corpus, so neither side is broadcast at any size.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").hint("merge")
    members = stored(texts.join(areas.withColumnRenamed("component", "area"), "node").dropDuplicates(["node", "text"]),
                     "neighbourhoods")
    pivot = F.pmod(F.xxhash64(F.lit("pivot"), "node"), F.col("n")) < PIVOTS
    # About PIVOTS nodes ask in a large neighbourhood, and all in a small one: one block of them in either.
    asking = members.withColumn("asking", (F.col("n") <= BLOCK) | pivot).withColumn("n_asking", F.lit(1))
    links = stored(_link_blocks(asking, size, percent), "links")
    large = members.filter(F.col("n") > BLOCK)
    if not large.isEmpty():
        groups = connected_components(links)
        large = large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        main = (large.groupBy("area", "component").agg(F.count("*").alias("size"))
                .groupBy("area").agg(F.max_by("component", F.struct("size", "component")).alias("main")))
        outside = stored(_counted(large.join(main, "area").withColumn("asking", F.col("component") != F.col("main"))), "outside")
        left = _counted(outside.join(stored(_with_partners(outside, size), "with_partners"), "node"))
        links = links.union(stored(_link_blocks(left, size, percent), "further_links"))
    groups = connected_components(links)
    named = classes.join(groups, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    linked = F.col("n_shingles") > 0
    return (rows.select("doc_id", "tie", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "tie", "n_shingles", F.when(linked & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
