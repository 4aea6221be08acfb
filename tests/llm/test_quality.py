from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.quality import base_measures, judge, target_ratios, trusted_texts


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside), failed


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \n \n",
        "a b c d e f g h",
        "a b c d e f g h a b c d e f g h",
        "a " * 40,
        "x #1 <b> é ü\x1cz\n" * 5 + "x\r\n y \n\n y ",
        " ".join(str(i % 97) for i in range(500)) + " " + " ".join(map(str, range(300, 390))),
    ],
)
def test_base_measures(text):
    assert base_measures(text) == plain_measures(text)


def test_verdicts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    ratios = target_ratios(docs, trusted_texts(docs, labels))
    judged = docs.join(labels, "doc_id").select("quality", judge(F.col("text"), ratios).alias("j"))
    by_label = {r.quality: r for r in judged.where("NOT j.base_failed").groupBy("quality").agg(F.avg(F.col("j.kept").cast("int")).alias("kept")).collect()}
    assert by_label[1].kept > 0.98
    assert by_label[0].kept < 0.1


def test_without_labels_only_base_rules_decide(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(40))), 0), (2, None, 0), (None, "few words", 0)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ratios = target_ratios(docs, trusted_texts(docs, labels))
    got = docs.select("doc_id", judge(F.col("text"), ratios)["kept"].alias("kept")).collect()
    assert {r.doc_id: r.kept for r in got} == {1: True, 2: False, None: False}
    assert docs.limit(0).select(judge(F.col("text"), ratios)).count() == 0
