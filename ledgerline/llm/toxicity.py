"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed.  Besides a weight
per term the machine learns a short vector per term; the product of two terms'
vectors is what their meeting in one text adds, such as an insult next to the
mention of a group, which weights alone cannot tell from either word by itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORD = re.compile(r"\w+")
#: Terms are hashed to this many features.
TERM_BITS = 18
#: Letters of a word's beginning that count as terms of their own.
STEMS = (4, 5)
#: Labelled texts of each class that the machine is fitted on, at most.
TEXTS_PER_CLASS = 8_000
FACTORS = 8
#: Passes over the texts that fit weights alone, then weights and vectors.
WEIGHT_PASSES = 12
VECTOR_PASSES = 6
BATCH = 256
#: Terms count if so many fitted texts have them.
LEAST_TEXTS = 4
#: A weight or vector leaves zero if its pull exceeds so many standard deviations of chance.
WEIGHT_DEVIATIONS = 2.0
VECTOR_DEVIATIONS = 4.0


def terms(text: str | None) -> np.ndarray:
    """The distinct features of a text."""
    words = set(WORD.findall((text or "").lower()))
    words |= {w[:stem] + "-" for stem in STEMS for w in words if len(w) > stem}
    hashes = np.fromiter((xxhash.xxh32_intdigest(w) for w in words), np.uint32, len(words))
    return np.unique(hashes >> np.uint32(32 - TERM_BITS)).astype(np.int32)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over term pairs of the product of their vectors``."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The value of each text; its features start at ``first`` and are never none."""
        own = self.vectors[features]
        met = np.add.reduceat(own, first) ** 2 - np.add.reduceat(own**2, first)
        return self.bias + np.add.reduceat(self.weights[features], first) + met.sum(1) / 2

    def score(self, features: np.ndarray) -> float:
        """The chance (0 to 1) that a text with these features is toxic."""
        margin = self.margins(features, np.array([0]))[0] if len(features) else self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _shrunk(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``values`` moved towards zero, and no further."""
    return np.sign(values) * np.maximum(np.abs(values) - by, 0)


def fit(texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fits the machine to the features and labels of texts by AdaGrad steps on the log-loss.

    Every term that is frequent enough takes part, as words that say nothing by
    themselves can tell much together.  What chance alone would pull a term by
    is held against it at each step, so that only telling terms and pairs stay.
    """
    size = 1 << TERM_BITS
    rng = np.random.default_rng(seed)
    seen = np.bincount(np.concatenate([*texts, np.zeros(0, np.int32)]), minlength=size)
    share = np.average(toxic, weights=weight) if len(toxic) else 0.0
    spread = np.sqrt(np.mean((weight * (toxic - share)) ** 2)) if len(toxic) else 0.0
    chance = spread / np.sqrt(np.maximum(seen, 1))
    known = seen >= LEAST_TEXTS
    vectors = (rng.normal(0, 0.02, (size, FACTORS)) * known[:, None]).astype(np.float32)
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    machine = FactorizationMachine(bias, np.zeros(size, np.float32), np.zeros_like(vectors))
    texts = [t[known[t]] for t in texts]
    use = np.array([i for i, t in enumerate(texts) if len(t)], np.int64)
    steps, turns = np.ones(size), np.ones((size, FACTORS))
    for turn in range(WEIGHT_PASSES + VECTOR_PASSES):
        if turn == WEIGHT_PASSES:
            machine.vectors = vectors
        rng.shuffle(use)
        for at in range(0, len(use), BATCH):
            rows = use[at : at + BATCH]
            sizes = np.array([len(texts[i]) for i in rows])
            features, first = np.concatenate([texts[i] for i in rows]), np.cumsum(sizes) - sizes
            margin = machine.margins(features, first)
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[rows]) * weight[rows]
            each = np.repeat(slope, sizes)
            touched, spot, times = np.unique(features, return_inverse=True, return_counts=True)
            by_chance = chance[touched] * times
            slopes = np.bincount(spot, each, len(touched))
            steps[touched] += slopes**2
            rate = 0.1 / np.sqrt(steps[touched])
            machine.weights[touched] = _shrunk(machine.weights[touched] - rate * slopes, rate * WEIGHT_DEVIATIONS * by_chance)
            if turn < WEIGHT_PASSES:
                continue
            own = machine.vectors[features]
            others = np.repeat(np.add.reduceat(own, first), sizes, axis=0) - own
            usual = np.sqrt((others**2).mean(0))
            for f in range(FACTORS):
                slopes = np.bincount(spot, each * others[:, f], len(touched))
                turns[touched, f] += slopes**2
                rate = 0.05 / np.sqrt(turns[touched, f])
                machine.vectors[touched, f] = _shrunk(
                    machine.vectors[touched, f] - rate * slopes, rate * VECTOR_DEVIATIONS * usual[f] * by_chance
                )
    return machine


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TEXTS_PER_CLASS) -> FactorizationMachine:
    """Fits on at most ``most`` labelled texts of each class, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Each class weighs what it
    has among all labels, so scores are chances.  Without labels every score is 0.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), "toxic")
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(most) for c in (0, 1)]
    drawn = F.broadcast(drawn[0].union(drawn[1]))

    @arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t.as_py()) for t in texts], pa.list_(pa.int32()))

    docs = docs.select("doc_id", "text")
    rows = docs.join(drawn, F.col("doc_id") == F.col("_id")).select("_id", "toxic", features(F.col("text")).alias("terms"))
    found = rows.toArrow().combine_chunks().sort_by([("_id", "ascending"), ("toxic", "ascending")])
    toxic = found["toxic"].to_numpy().astype(np.float64)
    texts = [t.values.to_numpy(zero_copy_only=False) for t in found["terms"]]
    used = {c: max(1, int((toxic == c).sum())) for c in (0, 1)}
    weight = np.array([totals[c] / used[c] for c in toxic.astype(int).tolist()])
    return fit(texts, toxic, weight / max(weight.mean(), 1e-9) if len(weight) else weight)


def toxicity_of(text: Column, machine: FactorizationMachine) -> Column:
    """The score (0 to 1) of every text; NULL and empty texts get that of a text without terms."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([machine.score(terms(t.as_py())) for t in texts], pa.float64())

    return score(text)
