"""SimHash near-duplicates by a self-join of binary tries.

A text's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes.  Two fingerprints link when at most ``max_bits`` bits differ.  The join
walks pairs of trie nodes from the top, adds up the bits in which they differ
and drops a pair as soon as that exceeds the budget.

To spread the work, the bits are cut into ``max_bits + 2`` chunks.  Two
fingerprints within the budget agree on at least two of them, so one trie is
built for each choice of two chunks, with these bits on top, and each subtrie
below a full agreement on top is joined with itself by one task.  A subtrie
holds distinct fingerprints only, so copies add nothing to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import settle
from ledgerline.llm.components import components, spanning_stars

#: Seed of the shingle hash, the one Spark's own xxhash64 uses.
HASH_SEED = 42
#: Hashes counted at once, and node pairs walked at once, to bound memory.
HASH_STEP = 1 << 16
PAIR_STEP = 1 << 19


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text; 0 without words.

    Words are split at ASCII blanks after lower-casing A-Z.  A text with fewer
    words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    for done in range(0, n, HASH_STEP):
        block = np.fromiter(hashes, np.dtype(">u8"), min(HASH_STEP, n - done))
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(shingle_words: int):
    """A column function from text to its fingerprint as a signed 64-bit integer."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of


def trie_pairs(keys: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``keys`` that agree above the lowest ``depth`` bits and differ in at most ``max_bits`` below.

    ``keys`` are sorted and distinct.  A trie node is a range of them.
    """
    tops = keys >> np.uint64(depth)
    edges = np.flatnonzero(np.concatenate([[True], tops[1:] != tops[:-1], [True]]))
    lo, hi = edges[:-1], edges[1:]
    keep = hi - lo > 1
    lo, hi = lo[keep], hi[keep]
    todo = [(depth, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    while todo:
        bit, alo, ahi, blo, bhi, far = todo.pop()
        if len(alo) > PAIR_STEP:
            half = len(alo) // 2
            todo += [(bit, *(x[half:] for x in (alo, ahi, blo, bhi, far))), (bit, *(x[:half] for x in (alo, ahi, blo, bhi, far)))]
            continue
        # Two leaves: their remaining bits are compared at once.
        leaves = (ahi - alo == 1) & (bhi - blo == 1)
        if leaves.any():
            a, b = alo[leaves], blo[leaves]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
            yield a[near], b[near]
            alo, ahi, blo, bhi, far = (x[~leaves] for x in (alo, ahi, blo, bhi, far))
        if not len(alo) or not bit:
            continue
        bit -= 1

        def split(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
            one = ((keys[lo] >> np.uint64(bit)) | np.uint64(1)) << np.uint64(bit)
            return np.clip(np.searchsorted(keys, one), lo, hi)

        amid, bmid = split(alo, ahi), split(blo, bhi)
        same = alo == blo
        parts = [
            (alo, amid, blo, bmid, far),
            (amid, ahi, bmid, bhi, far),
            (alo, amid, bmid, bhi, far + 1),
            tuple(x[~same] for x in (amid, ahi, blo, bmid, far + 1)),
        ]
        alo, ahi, blo, bhi, far = (np.concatenate(x) for x in zip(*parts))
        # A node paired with itself needs two fingerprints to go on.
        live = (ahi > alo) & (bhi > blo) & (far <= max_bits) & ~((alo == blo) & (ahi - alo == 1))
        todo.append((bit, *(x[live] for x in (alo, ahi, blo, bhi, far))))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``max_bits`` bits, directly or by steps.

    Each task gives a star per connected set that it finds, never all pairs.
    """
    chunks = max_bits + 2
    cuts = [64 * i // chunks for i in range(chunks + 1)]

    def arranged(first: int, second: int):
        """The bits of ``fp`` with two chunks moved to the top."""
        order = [first, second, *[c for c in range(chunks) if c not in (first, second)]]
        out, room = F.lit(0).cast("long"), 64
        for c in order:
            width = cuts[c + 1] - cuts[c]
            room -= width
            bits = F.shiftrightunsigned("fp", cuts[c]).bitwiseAND(F.lit((1 << width) - 1))
            out = out.bitwiseOR(F.shiftleft(bits, room))
        depth = 64 - sum(cuts[c + 1] - cuts[c] for c in (first, second))
        return F.struct(
            F.lit(depth).alias("depth"), F.lit(first * chunks + second).alias("trie"), out.alias("key")
        )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            trie, depth, key, fp = (np.asarray(c) for c in batch.columns)
            for t in np.unique(trie):
                of = trie == t
                held.setdefault((int(t), int(depth[of][0])), []).append((key[of].view(np.uint64), fp[of]))
        for (_, depth), parts in held.items():
            key, fp = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(key)
            key, fp = key[order], fp[order]
            stars = (fp[:0], fp[:0])
            for a, b in trie_pairs(key, depth, max_bits):
                found = (np.concatenate([stars[0], fp[a]]), np.concatenate([stars[1], fp[b]]))
                stars = spanning_stars(*found) if len(found[0]) > len(key) else found
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in spanning_stars(*stars)], names=["a", "b"])

    tries = F.explode(F.array(*[arranged(i, j) for i, j in combinations(range(chunks), 2)]))
    rows = prints.select("fp", tries.alias("t")).select("t.trie", "t.depth", "t.key", "fp")
    top = F.expr("shiftrightunsigned(key, depth)")
    return rows.repartition("trie", top).mapInArrow(join, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``doc_id``, ``fp`` (signed 64-bit fingerprint) and ``component_id`` of every row.

    A component holds all documents reachable over links; its id is the
    smallest document id in it.  Texts without words (NULL included) share
    fingerprint 0 and link like any other.  Repeated rows stay.  Rows without
    an id belong to the component of their fingerprint and never name it; a
    component of such rows alone has a NULL id.
    """
    of = fingerprints(shingle_words)
    rows = settle(docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fp")), "fingerprints")
    prints = settle(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_links(prints, max_bits))
    known = prints.join(groups, prints["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    named = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = settle(known.join(named, "component").select(F.col("fp").alias("_fp"), "component_id"), "fingerprint-components")
    return rows.join(labelled, rows["fp"] == labelled["_fp"], "left").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near-duplicates: of each component only the smallest id stays.

    Rows without an id are kept, as no other row can stand for them.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(extra, docs[id_col] == extra["_id"], "left_anti")
