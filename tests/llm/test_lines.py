from __future__ import annotations

import hashlib
import random

import numpy as np

from ledgerline.llm import lines
from ledgerline.llm.lines import CuckooFilter, LineIndex, drop_repeated_lines, line_keys


def plain(docs: dict[int, str | None], stored: dict[int, str | None] | None = None) -> dict:
    """What stays of ``docs`` when ``stored`` documents count too."""
    strip = " \t\n\r\x0b\x0c"

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(strip))

    holders: dict[str, set] = {}
    for i, text in ((stored or {}) | docs).items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def made_up(seed: int, ids) -> dict:
    rng = random.Random(seed)
    common = [f"Common line number {i} of the site" for i in range(12)] + ["short", "", "É" + "x" * 19, "É" + "x" * 18]
    pick = lambda: rng.choice([rng.choice(common), rng.choice(common).upper() + " \t", f"own line {rng.random():.12f} of this text"])
    return {i: None if i % 11 == 5 else "\n".join(pick() for _ in range(rng.randrange(12))) for i in ids}


def result(df) -> dict:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.sha256) for r in df.collect()}


def frame(spark, docs: dict):
    return spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, key string")


def test_filter():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 1 << 64, 30000, dtype=np.uint64))
    kept, gone, other = hashes[:12000], hashes[12000:24000], hashes[24000:]
    made = CuckooFilter.of(hashes[:24000])
    assert made.has(hashes[:24000]).all()
    assert made.has(other).mean() < 0.01
    made.remove(gone)
    assert made.has(kept).all()
    assert made.has(gone).mean() < 0.01


def test_filter_forgets_equal_marks_one_by_one():
    """Hashes that share mark and bucket are told apart by their number only."""
    same = np.array([(7 << 48) + (i << 40) + 1 for i in range(6)], np.uint64)
    made = CuckooFilter(np.zeros((64, CuckooFilter.SLOTS), np.uint16))
    assert made.add(same)
    made.remove(same[:5])
    assert (made.buckets != 0).sum() == 1 and made.has(same[5:]).all()
    made.remove(same[5:])
    assert not made.buckets.any()


def test_shards_follow_the_first_batch(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_SIZE", 2)
    monkeypatch.setattr(lines, "LEAST_SHARDS", 1)
    docs = made_up(4, range(60))
    index, got = drop_repeated_lines(frame(spark, docs), LineIndex.empty(spark))
    assert result(got) == plain(docs)
    assert index.shards == index.references.count() // 2 > 20
    again, _ = drop_repeated_lines(frame(spark, made_up(5, range(100, 110))), index)
    assert again.shards == index.shards


def test_additions_and_deletions(spark):
    first, second = made_up(1, range(0, 60)), made_up(2, range(40, 90))
    index, got = drop_repeated_lines(frame(spark, first), LineIndex.empty(spark, shards=3))
    assert result(got) == plain(first)
    # Taking out what the second batch replaces, then adding that batch.
    gone = spark.createDataFrame([(i,) for i in range(30, 60)], "doc_id long")
    index = index.remove(gone)
    stored = {i: t for i, t in first.items() if i < 30}
    index, got = drop_repeated_lines(frame(spark, second), index)
    assert result(got) == plain(second, stored)
    # Removing the batch again leaves what was there before it.
    index = index.remove(frame(spark, second).select("doc_id"))
    third = made_up(3, range(100, 120))
    assert result(drop_repeated_lines(frame(spark, third), index)[1]) == plain(third, stored)


def test_lines_with_equal_marks(spark):
    """Forgetting a line leaves another one known that has the same mark in the filter."""
    seen: dict[int, str] = {}
    for i in range(100_000):
        line = f"a line of some length, number {i}"
        mark = int.from_bytes(line_keys([line])[0][6:8], "little") | 1
        if mark in seen:
            break
        seen[mark] = line
    first, second = seen[mark], line
    index, _ = drop_repeated_lines(frame(spark, {1: first, 2: first}), LineIndex.empty(spark, shards=1))
    index, _ = drop_repeated_lines(frame(spark, {3: second}), index)
    index = index.remove(spark.createDataFrame([(3,)], "doc_id long"))
    _, got = drop_repeated_lines(frame(spark, {4: first, 5: "another"}), index)
    assert result(got) == plain({4: first, 5: "another"}, {1: first, 2: first})
    _, got = drop_repeated_lines(frame(spark, {4: first, 5: first}), index)
    assert result(got) == plain({4: first, 5: first}, {1: first, 2: first})


def test_odd_rows(spark):
    line = "a line that three documents hold"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, None), (3, line + "\n" + line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, LineIndex.empty(spark))[1].collect() if r.doc_id)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 2, 0)]
    assert drop_repeated_lines(docs.limit(0), LineIndex.empty(spark))[1].count() == 0
