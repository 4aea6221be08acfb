from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from ledgerline.llm.passages import drop_repeated_passages, sampled_positions
from ledgerline.llm.queries import passage_duplicates


def plain(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up(seed: int) -> list[str | None]:
    """Texts that share, repeat and alter passages of a few hundred characters."""
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choice("abcdeé fgh\n") for _ in range(n))
    passages = [fresh(rng.randrange(30, 400)) for _ in range(12)] + ["ab" * 90, "z" * 150]
    texts: list[str | None] = [None, "", "short", "q" * 64, "q" * 63, "y" * 400]
    while len(texts) < 90:
        parts = [rng.choice(passages) if rng.random() < 0.5 else fresh(rng.randrange(120)) for _ in range(rng.randrange(5))]
        text = "".join(parts)
        if text and rng.random() < 0.5:
            at = rng.randrange(len(text))
            text = text[:at] + fresh(1) + text[at + 1 :]
        texts += [text] * rng.choice([1, 1, 1, 2])
    return texts


@pytest.mark.parametrize("length", [64, 100])
def test_matches_brute_force(spark, length):
    texts = made_up(length)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha256) for r in drop_repeated_passages(docs, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_documents_equal_brute_force(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in passage_duplicates(spark, odd).collect()}
    assert [got[i] for i in texts] == plain(list(texts.values()), 400)
    assert sum(n > 0 for _, n, _, _ in got.values()) > 100


def test_every_start_has_one_position():
    data = made_up(1)[-1].encode() * 9
    seen = []
    for at, first, last in sampled_positions(data, 64):
        for a, b, c in zip(at, first, last):
            assert b <= a or a <= c + 64
            seen += range(b, c + 1)
    assert seen == list(range(len(data) - 63))


def test_repeated_rows_and_empty_table(spark):
    text = "word " * 3 + "".join(map(str, range(300)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (2, "other " + text[:100])], "doc_id long, text string")
    got = [(r.doc_id, r.n_removed) for r in drop_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, len(text)), (1, len(text)), (None, 0), (2, 0)], key=str)
    assert drop_repeated_passages(docs.limit(0)).count() == 0
