from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerline.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def expected_targets(sizes: dict, weights: dict, most: int) -> dict:
    """Shares by weight; what is over a limit is shared again among the others."""
    held, total = {}, sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in held]
        left, weight = total - sum(held.values()), sum(weights[s] for s in free)
        over = [s for s in free if left * weights[s] / weight > most * sizes[s]]
        if not over:
            return held | {s: left * weights[s] / weight for s in free}
        held |= {s: most * sizes[s] for s in over}


@pytest.fixture(scope="module")
def rows():
    out = []
    for i in range(400):
        source = ["a", "b", "B", None, "tiny"][0 if i % 3 else i % 4 + 1 if i % 40 else 4]
        out.append((i, " ".join(["w"] * (i * 37 % 90)), source, "x"))
    return out + [(1000, None, "a", None), (1001, " \n\t", "b", None), (5, "again here", "a", None), (5, "again here", "a", None), (None, "one two", "b", None)]


def test_targets_and_words_taken(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    documents, pieces = mix_sources(docs, block_words=50)
    got = documents.collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets = expected_targets(sizes, weights, 3)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs, block_words=50)[0].collect()), key=str)

    # The mix keeps near its weights from the start, and blocks are full.
    source_of = {r.doc_id: r.source for r in got}
    turns = defaultdict(int)
    owner = {}
    for p in pieces.collect():
        turns[p.turn] += p.n_words
        owner[p.turn] = source_of[p.doc_id]
    assert max(turns.values()) == 50
    assert sum(n == 50 for n in turns.values()) >= len(turns) - len(sizes)
    first = sorted(turns)[: len(turns) // 2]
    for s in sizes:
        assert abs(sum(turns[t] for t in first if owner[t] == s) - targets[s] / 2) <= 3 * 50


def test_whole_documents_keep_columns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = mixed.collect()
    assert {1000, 1001} <= {r.doc_id for r in got}
    assert set(map(tuple, got)) <= set(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs)[0].count() == 0
    assert mixed_documents(docs).count() == 0
