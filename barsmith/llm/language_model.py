"""Scores texts by how likely a smoothed n-gram model of the corpus finds them.

The model is a weighted automaton with backoff. Its states are the word sequences
that may stand in front of a word. A state has an arc for every word seen behind
it in training, with the smoothed log-probability, and a failure arc to the state
of the same sequence without its first word, with the price of forgetting it.
Reading a text once from left to right, a search follows arcs, falls back where
there is none, and adds up what it passes.

An n-gram's probability mixes its relative frequency with the shorter one's, as if
PRIOR more words had been drawn from that (MacKay and Peto, 1995). The base is the
frequency of single words, with half an occurrence for each and for unknown ones.

The model of a large corpus fits into no task, and no chunk of texts needs it
whole. Every chunk asks for the counts of its own n-grams; the corpus-wide counts
are made where the n-grams of all chunks meet, by hash, and go back to each. From
them every chunk builds the part of the automaton that its texts can reach.

Words are runs of anything but ASCII white space, A-Z in lower case. A null text is
empty, and its end is still scored. Repeated rows are counted and scored as often
as they occur. An empty table gives no rows; without training texts every token has
the same probability. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.ngrams import WordHashes, following, numbers, pack, pack_sorted, part_bounds, unpack, unpack_sorted
from barsmith.llm.tables import stored

#: Words in the longest n-gram, two or more.
ORDER = 2
PRIOR = 500.0
#: Bytes of text in a chunk, and for each hash partition of the n-grams.
CHUNK_BYTES = 12 << 20
PART_BYTES = 24 << 20
#: Tokens that one search reads; it starts as many tokens earlier as a state remembers.
STRETCH = 1024

_START, _END = (np.uint64(xxhash.xxh3_64_intdigest(b)) for b in (b"\xfe", b"\xff"))     # in no UTF-8 text


@dataclass
class Chunk:
    """Tokens of several texts, each behind a start, and their distinct n-grams."""

    starts: np.ndarray         # place of every text's start
    sizes: np.ndarray          # tokens of every text with its end, without the start
    words: np.ndarray          # sorted numbers of the distinct tokens
    tokens: np.ndarray         # for every place its token in ``words``; len(words) for a start
    longer: np.ndarray         # sorted numbers of the distinct longer n-grams
    places: list[np.ndarray]   # for each length from 2 the n-gram in ``longer`` that starts at every place, or -1


def read_chunk(texts: Iterable[str | None], order: int) -> Chunk:
    known, hashes, sizes = WordHashes(), [], []
    for text in texts:
        own = (text or "").encode("utf-8", "surrogatepass").lower().split()
        hashes.append(np.array([_START, *map(known.__getitem__, own), _END], dtype=np.uint64))
        sizes.append(len(own) + 1)
    raw, sizes = np.concatenate(hashes), np.array(sizes)
    starts = np.cumsum(sizes + 1) - sizes - 1
    so_far = following(np.zeros(len(raw), dtype=np.uint64), raw)
    ids = numbers(so_far)
    real = np.ones(len(raw), dtype=bool)
    real[starts] = False
    words, own = np.unique(ids[real], return_inverse=True)
    tokens = np.full(len(raw), len(words))
    tokens[real] = own
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    whole, found = [], []
    for n in range(2, order + 1):
        so_far = following(so_far[:-1], raw[n - 1:])
        whole.append(np.flatnonzero(text[:len(so_far)] == text[n - 1:]))
        found.append(numbers(so_far)[whole[-1]])
    longer, at = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *found]), return_inverse=True)
    places = []
    for own in whole:
        places.append(np.full(len(raw), -1))
        places[-1][own], at = at[:len(own)], at[len(own):]
    return Chunk(starts, sizes, words, tokens, longer, places)


def _log10(x: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(x, 1e-300))


class Automaton:
    """The states and arcs that the texts of a chunk can reach.

    State 0 remembers nothing, state 1 + w the token w, and the others longer sequences.
    """

    def __init__(self, chunk: Chunk, word_counts: np.ndarray, counts: np.ndarray, base: np.ndarray, end: int, prior: float):
        n = len(chunk.words)
        self.alphabet = n + 1
        totals = np.concatenate([[0], word_counts, [end], counts]).astype(float)      # as many starts as ends
        fail = np.zeros(len(totals), dtype=np.int64)
        chance = np.zeros(len(counts))
        keys, weights, targets = [], [], []
        for shorter, own in enumerate(chunk.places):
            length = shorter + 2
            at = np.full(len(counts), -1)
            at[own[own >= 0]] = np.flatnonzero(own >= 0)
            some = np.flatnonzero((at >= 0) & (counts > 0))
            at = at[some]
            if length == 2:
                before, rest, lower = 1 + chunk.tokens[at], 1 + chunk.tokens[at + 1], base[chunk.tokens[at + 1]]
            else:
                before, rest = (self.alphabet + 1 + chunk.places[shorter - 1][at + i] for i in (0, 1))
                lower = chance[rest - self.alphabet - 1]
            chance[some] = (counts[some] + prior * lower) / (totals[before] + prior)
            fail[self.alphabet + 1 + some] = rest
            keys.append(before * self.alphabet + chunk.tokens[at + length - 1])
            weights.append(_log10(chance[some]))
            targets.append(rest if shorter == len(chunk.places) - 1 else self.alphabet + 1 + some)
        order = np.argsort(np.concatenate(keys))
        self.keys, self.weights, self.targets = (np.concatenate(x)[order] for x in (keys, weights, targets))
        self.fail, self.price = fail, _log10(prior / (totals + prior))
        self.first = np.append(_log10(base), 0.0)

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of every search and the weight it passed."""
        weight, state = np.zeros(len(state)), state.copy()
        target, left = np.zeros(len(state), dtype=np.int64), np.arange(len(state))
        while len(left):
            bottom = state[left] == 0
            own = left[bottom]
            weight[own] += self.first[token[own]]
            target[own] = 1 + token[own]
            left = left[~bottom]
            key = state[left] * self.alphabet + token[left]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1) if len(self.keys) else key * 0
            hit = self.keys[at] == key if len(self.keys) else np.zeros(len(left), dtype=bool)
            weight[left[hit]] += self.weights[at[hit]]
            target[left[hit]] = self.targets[at[hit]]
            left = left[~hit]
            weight[left] += self.price[state[left]]
            state[left] = self.fail[state[left]]
        return target, weight

    def read(self, chunk: Chunk) -> np.ndarray:
        """The log10-probability of every text. Long texts are read in stretches, all at once."""
        memory = len(chunk.places)
        pieces = -(-chunk.sizes // STRETCH)
        text = np.repeat(np.arange(len(pieces)), pieces)
        skipped = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        start = chunk.starts[text] + 1 + skipped
        end = np.minimum(start + STRETCH, chunk.starts[text] + 1 + chunk.sizes[text])
        at = np.maximum(start - memory, chunk.starts[text])
        longest = np.argsort(at - end, kind="stable")
        text, start, end, at = text[longest], start[longest], end[longest], at[longest]
        state, total = np.zeros(len(text), dtype=np.int64), np.zeros(len(text))
        while len(at) and at[0] < end[0]:
            active = int(np.searchsorted(at - end, 0))
            at, end, start, state = at[:active], end[:active], start[:active], state[:active]
            state, weight = self.step(state, chunk.tokens[at])
            total[:active] += np.where(at >= start, weight, 0.0)
            at = at + 1
        return np.bincount(text, total, minlength=len(pieces))


def _requests(docs: DataFrame, parts: int, order: int) -> DataFrame:
    """The sorted n-grams of every chunk by hash partition, with their counts in training texts."""

    def gather(rows: pa.Table) -> pa.Table:
        chunk = read_chunk((t.as_py() for t in rows["text"]), order)
        trained = np.repeat(rows["trained"].to_numpy().astype(float), chunk.sizes + 1)
        held = len(chunk.words)
        words = np.bincount(chunk.tokens, trained, minlength=held + 1)[:held]
        longer = np.zeros(len(chunk.longer))
        for own in chunk.places:
            longer += np.bincount(own[own >= 0], trained[own >= 0], minlength=len(longer))
        out = []
        for single, ids, counts in ((True, chunk.words, words), (False, chunk.longer, longer)):
            bounds = part_bounds(ids, parts)
            out += [(rows["chunk"][0].as_py(), single, i, pack_sorted(ids[a:b]), pack(counts[a:b], 4))
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
        return pa.table(dict(zip(["chunk", "single", "part", "ids", "counts"], zip(*out))), schema=pa.schema(
            [("chunk", pa.int64()), ("single", pa.bool_()), ("part", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary())]))

    return docs.groupBy("chunk").applyInArrow(gather, "chunk long, single boolean, part int, ids binary, counts binary")


def _answers(requests: DataFrame, parts: int) -> DataFrame:
    """Corpus-wide counts for every request, and once per partition its distinct n-grams and their sum."""

    def answer(rows: pa.Table) -> pa.Table:
        asked = [unpack_sorted(x.as_py()) for x in rows["ids"]]
        own = np.concatenate([unpack(x.as_py(), 4) for x in rows["counts"]])
        at = np.unique(np.concatenate(asked), return_inverse=True)[1]
        totals = np.bincount(at, own).astype(np.int64)
        ends = np.cumsum([len(a) for a in asked])
        once = lambda x: pa.array([int(x), *[0] * (len(asked) - 1)], pa.int64())
        return pa.table({"chunk": rows["chunk"], "single": rows["single"], "part": rows["part"],
                         "counts": pa.array([pack(totals[x], 5) for x in np.split(at, ends[:-1])], pa.binary()),
                         "distinct": once((totals > 0).sum()), "mass": once(totals.sum())})

    return requests.repartition(2 * parts, "single", "part").groupBy("single", "part").applyInArrow(
        answer, "chunk long, single boolean, part int, counts binary, distinct long, mass long")


def language_model_scores(docs: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Scores ``docs`` (doc_id, text, trained), learning from the rows that are ``trained``.

    Returns doc_id, trained, n_tokens (words and the end), n_known (those met in
    training), train_tokens, base_score (by single words) and score, both log10.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = size // CHUNK_BYTES + 1, size // PART_BYTES + 1
    docs = (docs.select("doc_id", "text", F.coalesce("trained", F.lit(False)).alias("trained"))
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))).repartition(chunks, "chunk"))
    answers = stored(_answers(_requests(docs, parts, order), parts), "ngram_counts")
    known, tokens = answers.filter("single").agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("mass"), F.lit(0))).first()

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = read_chunk((t.as_py() for t in rows["text"]), order)
        answers = answers.sort_by("part")
        own = lambda single: np.concatenate([np.empty(0, dtype=np.uint64), *(
            unpack(c.as_py(), 5) for c, s in zip(answers["counts"], answers["single"].to_pylist()) if s == single)]).astype(np.int64)
        words, longer = own(True), own(False)
        base = (words + 0.5) / (tokens + 0.5 * (known + 1))
        end = words[chunk.tokens[chunk.starts[0] + chunk.sizes[0]]]
        text = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes + 1)
        real = chunk.tokens < len(words)
        total = lambda x: np.bincount(text[real], x[chunk.tokens[real]], minlength=len(chunk.sizes))
        return pa.table({
            "doc_id": rows["doc_id"], "trained": rows["trained"], "n_tokens": chunk.sizes,
            "n_known": total(words > 0).astype(np.int64), "train_tokens": np.full(len(chunk.sizes), tokens),
            "base_score": total(np.log10(base)), "score": Automaton(chunk, words, longer, base, end, prior).read(chunk)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("chunk").cogroup(answers.repartition(chunks, "chunk").groupBy("chunk")).applyInArrow(
        score, f"doc_id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
