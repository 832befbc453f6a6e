"""Toxicity scores from positive-unlabelled learning.

Moderators confirm toxic examples but rarely certify a text as clean, so the
classifiers are trained from confirmed positives and unlabelled text only. The
non-negative risk estimator (Kiryo et al., 2017) corrects the unlabelled risk by
the class prior:

    risk = prior * risk(positives as 1) + max(0, risk(unlabelled as 0) - prior * risk(positives as 0))

Several numpy classifiers are fitted in parallel Spark tasks, each on its own
bounded sample, and their scores are averaged. Scoring is one pass over the
texts without a shuffle.

A null or empty text holds no word and gets the score of the bias alone, which
is below one half. Repeated rows are scored alike. Without any confirmed
example every text gets one low score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSIFIERS = 3
MAX_POSITIVES = 2000      # per classifier
MAX_UNLABELLED = 4000     # per classifier
MIN_EXAMPLES = 3          # confirmed examples that must hold a feature
SIGNIFICANCE = 5.0
EPOCHS = 20
STEPS = 24                # per epoch
RATE = 0.005
DECAY = 1e-3
CACHED_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """A word's beginnings of three to seven letters, and the whole word."""
    return [word[:n] for n in range(3, min(len(word), 7) + 1)] + [word + "$"]


def distinct_words(text: str | None) -> list[str]:
    return sorted(set(_WORD.findall(text.lower()))) if text else []


def _vocabulary(positives: list[str | None], unlabelled: list[str | None]) -> dict[str, int]:
    """Features that confirmed examples hold more often than unlabelled texts, by SIGNIFICANCE standard errors."""
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for texts, seen in ((positives, inside), (unlabelled, outside)):
        for text in texts:
            seen.update({f for w in distinct_words(text) for f in word_features(w)})
    n, m, chosen = len(positives), len(unlabelled), []
    for f, k in inside.items():
        both = (k + outside[f]) / (n + m)
        error = (both * (1 - both) * (1 / n + 1 / m)) ** 0.5
        if k >= MIN_EXAMPLES and k / n - outside[f] / m > SIGNIFICANCE * error:
            chosen.append(f)
    return {f: i for i, f in enumerate(sorted(chosen))}


def _vectors(texts: list[str | None], ids: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as a sparse matrix: row starts, feature ids and values."""
    cache: dict[str, list[int]] = {}
    starts, columns, values = [0], [], []
    for text in texts:
        words = distinct_words(text)
        row: list[int] = []
        for w in words:
            if w not in cache:
                cache[w] = [ids[f] for f in word_features(w) if f in ids]
            row += cache[w]
        found, counts = np.unique(np.array(row, dtype=np.int64), return_counts=True)
        columns.append(found)
        values.append(np.log1p(counts))
        starts.append(starts[-1] + len(found))
    return np.array(starts), np.concatenate(columns), np.concatenate(values)


def fit_nnpu(positives: list[str | None], unlabelled: list[str | None], prior: float,
             seed: int) -> tuple[dict[str, float], float]:
    """Feature weights and the bias of a linear classifier that minimises the non-negative risk.

    A fifth of the unlabelled texts sets the bias, by the prior. Without examples every text gets one low score.
    """
    rng = np.random.default_rng(seed)
    if not positives or len(unlabelled) < 10 or not (ids := _vocabulary(positives, unlabelled)):
        return {}, -2.0
    starts, columns, values = _vectors([*positives, *unlabelled], ids)
    n, n_pos = len(ids), len(positives)
    others = n_pos + rng.permutation(len(unlabelled))
    aside, others = np.split(others, [len(others) // 5])
    weights, bias, squares = np.zeros(n), -1.0, np.full(n + 1, 1e-6)

    def margins(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = starts[rows + 1] - starts[rows]
        own = np.repeat(np.arange(len(rows)), sizes)
        at = np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(own, weights[columns[at]] * values[at], len(rows)).astype(float), own, columns[at], values[at]

    steps = min(STEPS, n_pos, len(others))
    for _ in range(EPOCHS):
        for p, u in zip(np.array_split(rng.permutation(n_pos), steps), np.array_split(rng.permutation(others), steps)):
            z, own, x, v = margins(np.concatenate([p, u]))
            z += bias
            s, as_clean, k = _sigmoid(z), np.logaddexp(0, z), len(p)
            clean = np.concatenate([-prior * s[:k] / k, s[k:] / len(u)])      # gradient of the clean class's risk
            if as_clean[k:].mean() - prior * as_clean[:k].mean() < 0:         # overfitted below zero: undo it
                g = -clean
            else:
                g = clean
                g[:k] += prior * (s[:k] - 1) / k
            gradient = np.append(np.bincount(x, g[own] * v, n), g.sum())
            squares = 0.99 * squares + 0.01 * gradient**2
            step = RATE * gradient / (np.sqrt(squares) + 1e-4)
            weights -= step[:n] + RATE * DECAY * weights
            bias -= step[n]
    # The share above the threshold is about the prior; the widest gap there parts the classes.
    z = np.sort(np.append(margins(aside)[0], 2.0))
    first, last = (int(len(aside) * (1 - share * prior)) for share in (1.5, 0.9))
    last = int(np.searchsorted(z, z[last], "right")) - 1             # a gap of some width, even if many are alike
    gap = max(first - 1, 0) + int(np.diff(z[max(first - 1, 0):last + 2]).argmax())
    bias = -float(z[gap] + z[gap + 1]) / 2
    return {f: float(weights[i]) for f, i in ids.items()}, bias


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Scorer:
    """Mean toxicity over the classifiers; remembers the weights of words met before."""

    def __init__(self, models: list[tuple[dict[str, float], float]]):
        self.bias = np.array([bias for _, bias in models])
        self.weights: dict[str, np.ndarray] = {}
        for i, (weights, _) in enumerate(models):
            for f, w in weights.items():
                self.weights.setdefault(f, np.zeros(len(models)))[i] = w
        self.known: dict[str, list[str]] = {}

    def score(self, text: str | None) -> float:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        counts: Counter[str] = Counter()
        for w in distinct_words(text):
            if w not in self.known:
                self.known[w] = [f for f in word_features(w) if f in self.weights]
            if self.known[w]:
                counts.update(self.known[w])
        z = self.bias + sum((self.weights[f] * np.log1p(n) for f, n in counts.items()), np.zeros(len(self.bias)))
        return float(_sigmoid(z).mean())


def _chosen(key: Column, salt: str, wanted: int, there: int) -> Column:
    """Keeps about ``wanted`` of ``there`` keys, the same ones in every run."""
    share = min(1.0, wanted / max(there, 1))
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1 << 30)) < int(share * (1 << 30))


def train_classifiers(docs: DataFrame, labels: DataFrame) -> list[tuple[dict[str, float], float]]:
    """Fits CLASSIFIERS classifiers from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    ``docs`` and ``labels`` hold only what may be learned from. The confirmed
    examples are the texts labelled toxic; all texts count as unlabelled. Each
    classifier sees all of them up to about MAX_POSITIVES and MAX_UNLABELLED, and a
    sample of its own beyond.
    """
    labels = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    known = labels.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    n_toxic, n_docs = int(known.toxic or 0), docs.count()
    prior = n_toxic / max(known.n, 1)
    models = range(CLASSIFIERS)
    chosen = lambda salt, wanted, there: F.array_compact(F.array(*[
        F.when(_chosen(F.col("doc_id"), f"{salt}{i}", wanted, there), F.lit(i)) for i in models]))
    positives = (labels.filter("toxic = 1").select("doc_id", chosen("toxic", MAX_POSITIVES, n_toxic).alias("as_toxic"))
                 .filter(F.size("as_toxic") > 0))
    has = lambda c: F.coalesce(F.array_contains(c, F.col("model")), F.lit(False))
    sample = (docs.select("doc_id", "text")
              .join(F.broadcast(positives), "doc_id", "left")      # at most the sampled ids
              .withColumn("as_any", F.coalesce(chosen("any", MAX_UNLABELLED, n_docs), F.array().cast("array<int>")))
              .withColumn("model", F.explode(F.array_union(F.coalesce("as_toxic", F.array().cast("array<int>")), "as_any")))
              .select("doc_id", "text", "model", has("as_toxic").alias("toxic"), has("as_any").alias("unlabelled")))

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        weights, bias = fit_nnpu(list(rows.text[rows.toxic]), list(rows.text[rows.unlabelled]), prior, int(key[0]))
        return pd.DataFrame({"features": [list(weights)], "weights": [list(weights.values())], "bias": [bias]})

    models = sample.groupBy("model").applyInPandas(fit, "features array<string>, weights array<double>, bias double")
    return [(dict(zip(m.features, m.weights)), m.bias) for m in models.collect()] or [({}, -2.0)]


def toxicity(text: Column, models: list[tuple[dict[str, float], float]]) -> Column:
    """The score of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(models)
        for texts in batches:
            yield texts.map(scorer.score, na_action=None).astype("float64")

    return score(text)
