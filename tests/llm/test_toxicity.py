from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.language import held_out
from ledgerline.llm.toxicity import FactorizationMachine, fit, learn_toxicity, terms, toxicity_of
from tests.conftest import data_dir


def test_value_is_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 3)))
    for features in ([4], [1, 7, 9, 30]):
        pairs = sum(machine.vectors[i] @ machine.vectors[j] for k, i in enumerate(features) for j in features[k + 1 :])
        value = machine.margins(np.array(features), np.array([0]))[0]
        assert np.isclose(value, 0.3 + machine.weights[features].sum() + pairs)


def made_up(rng, marks: list[str]) -> list[np.ndarray]:
    """Terms of made-up texts, each of 12 ordinary words and one of ``marks``."""
    return [terms(" ".join([*(f"word{k}" for k in rng.integers(0, 300, 12)), mark])) for mark in marks]


def test_as_many_toxic_as_clean_texts():
    rng = np.random.default_rng(3)
    toxic = np.arange(16_000) % 2
    texts = made_up(rng, [f"insult{i % 7}" if y else f"other{i % 7}" for i, y in enumerate(toxic)])
    machine = fit(texts, toxic.astype(float), np.ones(len(texts)))
    assert min(machine.score(t) for t in made_up(rng, ["insult3"] * 100)) > 0.5
    assert max(machine.score(t) for t in made_up(rng, ["other3"] * 100)) < 0.5


def test_only_a_pair_of_ordinary_words_tells():
    """Each of the four words is as common in clean texts as in toxic ones."""
    rng = np.random.default_rng(4)
    toxic, clean = ["those people", "these things"], ["those things", "these people"]
    texts = made_up(rng, (toxic + clean) * 750)
    machine = fit(texts, np.array([1.0, 1.0, 0.0, 0.0] * 750), np.ones(len(texts)))
    assert np.mean([machine.score(t) > 0.5 for t in made_up(rng, toxic * 100)]) > 0.95
    assert np.mean([machine.score(t) > 0.5 for t in made_up(rng, clean * 100)]) < 0.05


def test_held_out_documents(spark):
    large = data_dir("sf0.1")
    docs = spark.read.parquet(f"{large}/documents.parquet")
    labels = spark.read.parquet(f"{large}/labels.parquet")
    machine = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    test = docs.join(labels.where(held_out(F.col("doc_id"))), "doc_id")
    rows = test.select("toxic", toxicity_of(F.col("text"), machine).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in rows)
    clean, toxic = ([r.s >= 0.3 for r in rows if r.toxic == y] for y in (0, 1))
    assert np.mean(clean) < 0.01
    assert np.mean(toxic) > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "word", 1), (2, "x " * 200000, 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (9, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        machine = learn_toxicity(docs, known)
        scores = [r.s for r in docs.select(toxicity_of(F.col("text"), machine).alias("s")).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert len(terms(None)) == 0
