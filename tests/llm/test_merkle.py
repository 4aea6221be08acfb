from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerline.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """Root over ``nodes``, and the siblings that prove the one in place ``at``."""
    siblings = []
    while len(nodes) > 1:
        run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
        siblings += run[: at % 16] + run[at % 16 + 1 :]
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at //= 16
    return nodes[0], siblings


def proofs_by_hand(rows: list[tuple]) -> list[tuple]:
    """``(id, root, proof)`` of every ``(id, group, text)``, from a plain walk up each tree."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((i is not None, i or 0, leaf_by_hand(i, g, t)) for i, h, t in rows if h == g) for g in groups}
    subroots = [climb([x[2] for x in leaves[g]], 0)[0] for g in groups]
    out = []
    for n, g in enumerate(groups):
        root, shared = climb(subroots, n)
        for at, (known, i, _) in enumerate(leaves[g]):
            out.append((i if known else None, root, sha(*climb([x[2] for x in leaves[g]], at)[1], *shared)))
    return out


def manifest_of(spark, rows: list[tuple]) -> merkle.Manifest:
    df = spark.createDataFrame(rows, "id long, part string, text string")
    leaf = merkle.digest_of(F.col("id"), F.col("part"), F.col("text"))
    return merkle.Manifest.build(df.select("id", "part", leaf.alias("leaf")), group="part", order=["id"])


def odd_rows() -> list[tuple]:
    """Groups of 1 to 5,000 rows, with NULLs and repeated rows."""
    sizes = {None: 17, "": 1, "a": 16, "é": 300, "z": 5000, "日": 2} | {f"g{i}": i for i in range(1, 15)}
    rows = [(n * 10_000 + 3 * i, g, f"text {i}") for n, (g, size) in enumerate(sizes.items()) for i in range(size)]
    return [*rows, (None, "a", None), (None, "a", None), (10, "a", ""), (10, "a", ""), (10, "a", "x" * 100_000)]


def test_proofs_of_all_rows_equal_a_plain_walk(spark):
    rows = odd_rows()
    manifest = manifest_of(spark, rows)
    got = merkle.verify(manifest.rows, manifest, "leaf").collect()
    assert all(r.verified and r.folded_root == manifest.root for r in got)
    want = proofs_by_hand(rows)
    assert sorted(((r.id, r.folded_root, r.proof_sha256) for r in got), key=str) == sorted(want, key=str)


def test_proofs_of_some_rows_fetch_what_they_lack(spark):
    manifest = manifest_of(spark, odd_rows())
    some = manifest.rows.where("id % 7 = 0").withColumn("now", F.when(F.col("id") % 2 == 0, F.lit("0" * 64)).otherwise(F.col("leaf")))
    got = merkle.verify(some, manifest, "now").collect()
    assert len(got) == some.count() > 500
    assert all(r.verified == (r.id % 2 == 1) for r in got)


def test_one_row_and_none(spark):
    manifest = manifest_of(spark, [(1, None, None)])
    assert manifest.root == leaf_by_hand(1, None, None)
    assert [r.proof_sha256 for r in merkle.verify(manifest.rows, manifest, "leaf").collect()] == [sha()]
    empty = manifest_of(spark, [(1, None, None)][:0])
    assert empty.root is None and merkle.verify(empty.rows, empty, "leaf").count() == 0
