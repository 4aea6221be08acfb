from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm.components import components, spanning_stars
from ledgerline.llm.simhash import fingerprint, near_duplicates, near_links, one_per_group, trie_pairs


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links) -> dict:
    lowest = {n: n for n in nodes}

    def find(n):
        while lowest[n] != n:
            n = lowest[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        lowest[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def close_prints(seed: int, n: int) -> list[int]:
    """Distinct signed fingerprints, many of them a few bits from another."""
    rng = random.Random(seed)
    out = [0]
    while len(out) < n:
        base = rng.choice(out) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 3)):
            base ^= 1 << rng.randrange(64)
        out.append(base & (1 << 64) - 1)
    return [x - (1 << 64) if x >> 63 else x for x in set(out)]


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c d a b c d É É", "x " * 70000 + "y"])
def test_fingerprint(text):
    assert fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("budget", [0, 1, 2, 3])
def test_trie_pairs_are_all_pairs_in_reach(budget):
    rng = np.random.default_rng(budget)
    keys = np.unique(rng.integers(0, 1 << 12, 300, dtype=np.uint64))
    depth = 10
    got = {(int(min(a, b)), int(max(a, b))) for x, y in trie_pairs(keys, depth, budget) for a, b in zip(x, y)}
    want = {
        (i, j)
        for i in range(len(keys))
        for j in range(i + 1, len(keys))
        if keys[i] >> np.uint64(depth) == keys[j] >> np.uint64(depth) and int(keys[i] ^ keys[j]).bit_count() <= budget
    }
    assert got == want


def test_links_connect_what_brute_force_connects(spark):
    prints = close_prints(1, 700)
    found = near_links(spark.createDataFrame([(x,) for x in prints], "fp long"), 2).collect()
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert roots(prints, found) == roots(prints, near)


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)]
    links += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)] + [(5, 5)]
    rng.shuffle(links)
    want = roots({n for link in links for n in link if link[0] != link[1]}, links)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want)
    assert dict(map(tuple, got)) == want
    a, b = spanning_stars(*np.array(links).T)
    assert {n: want[n] for n in a.tolist()} == dict(zip(a.tolist(), b.tolist()))


def test_groups_of_documents(spark):
    long = " ".join(f"word{i}" for i in range(400))
    docs = [(9, long, 0), (4, long.upper(), 0), (12, long + " end", 0), (3, "something else entirely", 0), (8, None, 0), (2, "", 0), (3, "something else entirely", 0), (None, long, 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, fp int")
    got = near_duplicates(df).collect()
    assert len(got) == len(docs)
    group = {r.doc_id: r.component_id for r in got}
    close = (plain_fingerprint(long) ^ plain_fingerprint(long + " end")).bit_count() <= 2
    assert group == {9: 4, 4: 4, 12: 4 if close else 12, 3: 3, 8: 2, 2: 2, None: 4}
    kept = one_per_group(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([4, 3, 3, 2, None, *([] if close else [12])], key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(df).count() == 0
    assert one_per_group(df).count() == 0
