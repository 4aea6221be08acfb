"""The ready-made corpus jobs on whole tables with odd rows, every column held against plain Python."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import queries
from tests.llm.test_lines import plain
from tests.llm.test_mixing import expected_targets
from tests.llm.test_quality import plain_measures
from tests.llm.test_simhash import plain_fingerprint, roots


@pytest.fixture(scope="module")
def docs(spark, odd) -> dict:
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def test_simhash_groups(spark, odd, docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, odd).collect()}
    prints = {i: plain_fingerprint(d.text) for i, d in docs.items()}
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    links = [(i, ids[k]) for i, v in zip(ids, values) for k in np.flatnonzero(np.bitwise_count(values ^ v) <= 2)]
    groups = roots(ids, links)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in ids}


def test_line_duplicates(spark, odd, docs):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.line_duplicates(spark, odd).collect()}
    assert got == plain({i: d.text for i, d in docs.items()})


def test_shard_documents(spark, odd, docs):
    got = queries.shard_documents(spark, odd).collect()
    assert len(got) == len(docs)
    slots = defaultdict(list)
    for r in got:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, queries.SHARDS)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(queries.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_documents(spark, odd, docs):
    words = {i: len((d.text or "").encode().split()) for i, d in docs.items()}
    sizes = defaultdict(int)
    for i, d in docs.items():
        sizes[d.source] += words[i]
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    targets = expected_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    taken = defaultdict(int)
    got = queries.mix_documents(spark, odd).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[source])
        assert r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_document_quality(spark, odd, docs):
    got = queries.document_quality(spark, odd).collect()
    assert len(got) == len(docs)
    for r in got:
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert measured == plain_measures(docs[r.doc_id].text)
        assert r.kept in (True, False) and not (r.base_failed and r.kept)


def test_predictions(spark, odd, docs):
    def held_out(i) -> bool:
        return zlib.crc32(str(i).encode()) % 4 == 2

    toxic = {r.doc_id: r for r in queries.toxicity_scores(spark, odd).collect()}
    spoken = {r.doc_id: r for r in queries.document_languages(spark, odd).collect()}
    assert set(toxic) == set(spoken) == set(docs)
    known = {d.lang for i, d in docs.items() if d.lang is not None and not held_out(i)}
    right = []
    for i, d in docs.items():
        assert toxic[i].held_out == spoken[i].held_out == held_out(i)
        assert 0 <= toxic[i].score <= 1 and toxic[i].predicted == int(toxic[i].score >= 0.3)
        assert 0 <= spoken[i].score <= 1
        if any(c.isalpha() for c in d.text or ""):
            assert spoken[i].lang_pred in known
            right += [spoken[i].lang_pred == d.lang] if held_out(i) and d.lang is not None else []
        else:
            assert spoken[i].lang_pred == "und"
    assert np.mean(right) > 0.95
