from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.language import best_labels, held_out, language_of, learn_languages, with_known_language

SCHEMA = "doc_id long, text string, lang string, score string"
# Made-up training lines.
LINES = {
    "en": "the weather was fine and they walked through the old town with their friends",
    "de": "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt",
    "el": "ο καιρός ήταν καλός και περπάτησαν στην παλιά πόλη με τους φίλους τους",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + j, " ".join(line.split()[i % 5 :]), lang, "x") for i in range(20) for j, (lang, line) in enumerate(LINES.items())]
    odd = [(100, None, "en", None), (101, "", None, None), (102, "12 + 7 = 19", "de", None), (103, "they walked with friends", None, None), (None, "durch die stadt", "de", None)]
    return spark.createDataFrame(rows + odd + odd[:1], SCHEMA)


def test_labels_and_spans(docs):
    model = learn_languages(docs)
    assert model.languages == ["de", "el", "en"]
    mixed = f"{LINES['en']}, {LINES['de']}! ο καιρός"
    spark = docs.sparkSession
    texts = [mixed, None, "", "7 8 9", "Καιρός", "длинный", LINES["de"] * 3000]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(language_of(F.col("t"), model).alias("l")).collect()
    spans = [(s.lang, mixed[s.begin : s.end]) for s in got[0].l.spans]
    assert [s[0] for s in spans] == ["en", "de", "el"]
    assert [s[1] for s in spans] == [LINES["en"], LINES["de"], "ο καιρός"]
    assert [g.l.lang for g in got[1:4]] == ["und"] * 3 and all(g.l.score == 0 for g in got[1:4])
    assert (got[4].l.lang, got[4].l.score) == ("el", 1.0)
    assert got[6].l.lang == "de"


def test_best_labels_is_the_best_path():
    rng = np.random.default_rng(5)
    doc = np.repeat([0, 2, 3, 5], [4, 1, 6, 3])
    scores = rng.normal(size=(len(doc), 3)).astype(np.float32)
    got = best_labels(scores, doc, 6, cost=0.7)
    for d in set(doc.tolist()):
        own = scores[doc == d]
        def value(path):
            return sum(own[i, s] for i, s in enumerate(path)) - 0.7 * sum(a != b for a, b in itertools.pairwise(path))
        best = max(itertools.product(range(3), repeat=len(own)), key=value)
        assert value(got[doc == d]) == pytest.approx(value(best), abs=1e-5)


def test_stage_keeps_columns_and_fills_language(docs):
    kept = with_known_language(docs)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r.lang for r in kept.collect()}
    assert not {100, 101, 102} & set(rows)
    assert rows[103] == "en" and rows[None] == "de" and len(rows) == 62


def test_held_out_accuracy(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    test = docs.where(held_out(F.col("doc_id"))).where("lang IS NOT NULL")
    right = test.select((language_of(F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert with_known_language(docs).count() == 0
    assert with_known_language(docs.limit(0)).count() == 0
