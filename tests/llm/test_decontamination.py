from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm.decontamination import WORD, ItemIndex, allowed_edits, edit_distance_within, find_items, without_items

WORDS = ["the", "of", "and", "to"] * 3 + [f"w{i}" for i in range(60)]


def plain_distance(item, text) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        last, row = row, [i + 1]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
    return min(row)


def sentence(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def damaged(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[at : at + (kind != 0)] = [] if kind == 1 else [rng.choice(WORDS)]
    return words


def test_edit_distance():
    rng = random.Random(0)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert edit_distance_within(np.array(a), np.array(b)) == plain_distance(a, b)


def test_finds_what_brute_force_finds():
    rng = random.Random(1)
    items = [sentence(rng, rng.randint(5, 70)) for _ in range(60)]
    texts = []
    for i in range(240):
        item = items[i % 60]
        passage = damaged(rng, item, rng.randint(0, allowed_edits(len(item), 0.8))) if i % 4 else []
        texts.append(sentence(rng, rng.randint(0, 60)) + passage + sentence(rng, rng.randint(0, 60)))
    index = ItemIndex(list(range(60)), [" ".join(i) for i in items])
    found = {(t, i): e for t, hits in enumerate(index.search([" ".join(t) for t in texts])) for i, e in hits.items()}
    near = {(t, i): plain_distance(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    near = {k: e for k, e in near.items() if e <= allowed_edits(len(items[k[1]]), 0.8)}
    assert set(found) <= set(near)
    assert len(found) >= 0.97 * len(near)
    assert all(near[k] == e for k, e in found.items())
    assert {k for k, e in near.items() if e == 0} <= set(found)


@pytest.mark.parametrize("lengths", [range(1, 12), range(12, 36), range(36, 71)])
def test_recall_at_every_item_length(lengths):
    rng = random.Random(lengths[0])
    items = [[f"w{rng.randrange(900)}" for _ in range(n)] for n in lengths for _ in range(4)]
    index = ItemIndex(list(range(len(items))), [" ".join(i) for i in items])
    missed = total = 0
    for i, item in enumerate(items):
        for edits in range(allowed_edits(len(item), 0.8) + 1):
            passages = [damaged(rng, item, edits) for _ in range(3)]
            if edits and len(item) == 5:
                passages += [item[:at] + middle + item[at + 1 :] for at in range(5) for middle in ([], ["x"])]
            for passage in passages:
                text = sentence(rng, 20) + passage + sentence(rng, 20)
                near = plain_distance(item, text)
                if near <= allowed_edits(len(item), 0.8):
                    total += 1
                    found = index.search([" ".join(text)])[0].get(i)
                    missed += found is None
                    assert found in (None, near)
                    assert found is not None or near
    assert missed <= 0.01 * total


def test_items_without_blanks_and_short_items():
    chinese = "水在标准大气压下的沸点是多少摄氏度，请选择正确的答案"
    index = ItemIndex([0, 1, 2], [chinese, "Who wrote Hamlet?", "沸点"])
    texts = ["问题：" + chinese + "。", chinese.replace("多少", "几"), "who wrote  HAMLET", "who wrote Hamlets", "who never wrote Hamlet", "沸水"]
    assert index.search(texts) == [{0: 0, 2: 0}, {0: 2, 2: 0}, {1: 0}, {}, {}, {}]


def test_rows(spark):
    rng = random.Random(2)
    items = [" ".join(sentence(rng, 30)) for _ in range(4)]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (7, items[0]), (8, None), (9, ""), (10, "the of and"), (None, items[1])], "item_id long, text string"
    )
    long = "filler " * 900_000
    docs = spark.createDataFrame(
        [(1, "so: " + items[0].upper() + "."), (2, None), (3, ""), (4, "the of and"), (5, long + items[2] + " " + long), (1, items[0]), (None, items[1]), (6, " ".join(sentence(rng, 200)))],
        "item_id long, text string",
    ).withColumnRenamed("item_id", "doc_id").selectExpr("*", "'x' AS item_id")
    for size in (4_000_000, 100):
        got = find_items(docs, benchmark, block_chars=size).collect()
        assert sorted(map(tuple, got), key=str) == sorted(
            [(1, 0, 0), (1, 7, 0), (1, 0, 0), (1, 7, 0), (4, 10, 0), (5, 2, 0), (None, 1, 0), (None, None, 0)], key=str
        )
        clean = without_items(docs, benchmark, block_chars=size)
        assert clean.columns == docs.columns
        assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 6]
    assert {r.doc_id for r in without_items(docs, benchmark, least_words=5).collect()} == {2, 3, 4, 6}
    assert find_items(docs, benchmark.limit(0)).count() == 0
    assert find_items(docs.limit(0), benchmark).count() == 0
    assert WORD.findall("a-b") == ["a", "b"]
