"""Removing passages that stand in a corpus more than once.

Asked is every byte covered by a string of ``length`` bytes that also starts
elsewhere.  As in a difference-cover suffix sort, only sampled positions are
named and compared across the corpus, and every other start is decided from the
sampled position next to it.  The sample follows the content: each start is
answered for by the smallest hash in the window of bytes after it, so two equal
strings always meet at equally distant sampled positions.

* A sampled position is named by the bytes that all its starts share.  A name
  that occurs once rules out all its starts, which settles nearly all text.
* If the whole span of a sampled position occurs twice, all its starts repeat.
* What is left, the edges of repeated passages, is compared in blocks of starts,
  and start by start only where a block is neither new nor repeated as a whole.

Only equality matters here, so names are digests rather than sorted ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import settle

#: Bytes of one hashed gram.
GRAM = 8
#: Starts looked at together, to bound memory.
STEP = 1 << 21
#: Neighbouring starts at the edge of a repeated passage that are first compared together.
BLOCK = 16


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def window_of(length: int) -> int:
    """The window in which a start looks for its sampled position: a power of two below ``length``."""
    if length < 4 * GRAM:
        raise ValueError(f"length must be at least {4 * GRAM}")
    return 1 << (length - GRAM - 1).bit_length() - 1


def sampled_positions(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(position, first, last)``: every start from ``first`` to ``last`` looks to ``position``."""
    window = window_of(length)
    whole = np.frombuffer(data, np.uint8)
    for begin in range(0, len(data) - length + 1, STEP):
        starts = min(STEP, len(data) - length + 1 - begin)
        part = whole[begin : begin + starts + window + GRAM - 2].astype(np.uint32)
        half = (part[:-3] | part[1:-2] << np.uint32(8) | part[2:-1] << np.uint32(16) | part[3:] << np.uint32(24)) * np.uint32(0x9E3779B1)
        half ^= half >> np.uint32(15)
        grams = (half[:-4] * np.uint32(0x85EBCA77)) ^ (half[4:] * np.uint32(0xC2B2AE3D))
        grams = (grams ^ grams >> np.uint32(13)) * np.uint32(0x27D4EB2F)
        # The leftmost smallest gram of each window, by doubling its reach.
        least = grams.astype(np.uint64) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        position = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        change = np.flatnonzero(position[1:] != position[:-1]) + 1
        first = np.concatenate([[0], change])
        yield position[first] + begin, first + begin, np.concatenate([change, [len(position)]]) - 1 + begin


def _signed(digests: list[int]) -> pa.Array:
    return pa.array(np.array(digests, np.uint64).view(np.int64))


def name_positions(text: Column, length: int) -> Column:
    """Per text an array of its sampled positions: ``at, first, last, name, span``."""
    kind = "array<struct<at: int, first: int, last: int, name: long, span: long>>"

    @arrow_udf(kind)
    def name(texts: pa.Array) -> pa.Array:
        shared = length - window_of(length) + 1
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        names: list[int] = []
        spans: list[int] = []
        ends = [0]
        for text in texts:
            data = as_bytes(text.as_py())
            for found in sampled_positions(data, length):
                for column, values in zip(columns, found):
                    column.append(values)
                at, first, last = (x.tolist() for x in found)
                names += [xxhash.xxh3_64_intdigest(data[a : a + shared]) for a in at]
                spans += [xxhash.xxh3_64_intdigest(data[a : b + length]) for a, b in zip(first, last)]
            ends.append(len(names))
        at, first, last = (pa.array(np.concatenate(c).astype(np.int32)) for c in columns)
        rows = pa.StructArray.from_arrays([at, first, last, _signed(names), _signed(spans)], ["at", "first", "last", "name", "span"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return name(text)


def contexts_of(text: Column, spans: Column, length: int) -> Column:
    """``spans`` (``name, span, n, at, first, last``) with the bytes that their starts cover, as ``data``.

    Places become distances back from the sampled position, ``most`` to
    ``least``, which are the same wherever the bytes stand.
    """
    fields = [("name", pa.int64()), ("span", pa.int64()), ("n", pa.int64()), ("most", pa.int32()), ("least", pa.int32()), ("data", pa.binary())]

    @arrow_udf("array<struct<name: long, span: long, n: long, most: int, least: int, data: binary>>")
    def cover(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, wanted):
            data = as_bytes(text.as_py())
            out.append(
                [
                    {
                        "name": s["name"],
                        "span": s["span"],
                        "n": s["n"],
                        "most": s["at"] - s["first"],
                        "least": s["at"] - s["last"],
                        "data": data[s["first"] : s["last"] + length],
                    }
                    for s in spans.as_py()
                ]
            )
        return pa.array(out, pa.list_(pa.struct(fields)))

    return cover(text, spans)


def digest_blocks(within: Column, length: int, width: int) -> Column:
    """Digests of blocks of ``width`` neighbouring starts inside the ranges ``within``.

    ``inner`` names the bytes that all strings of the block share, ``outer``
    those that they cover together.
    """
    fields = [("low", pa.int32()), ("high", pa.int32()), ("inner", pa.int64()), ("outer", pa.int64())]

    def named(data: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(data)
        return found - (1 << 64) if found >> 63 else found

    @arrow_udf("array<struct<low: int, high: int, inner: long, outer: long>>")
    def digest(datas: pa.Array, mosts: pa.Array, within: pa.Array) -> pa.Array:
        out = []
        for data, most, ranges in zip(datas.to_pylist(), mosts.to_pylist(), within.to_pylist()):
            blocks = []
            for r in ranges:
                for begin in range(r["low"] // width * width, r["high"] + 1, width):
                    low, high = max(r["low"], begin), min(r["high"], begin + width - 1)
                    inner = named(data[most - begin : most - begin - width + 1 + length])
                    outer = named(data[most - high : most - low + length]) if width > 1 else inner
                    blocks.append({"low": low, "high": high, "inner": inner, "outer": outer})
            out.append(blocks)
        return pa.array(out, pa.list_(pa.struct(fields)))

    return digest(F.col("data"), F.col("most"), within)


def repeated_blocks(contexts: DataFrame, within: Column, length: int, width: int) -> DataFrame:
    """The blocks of which a start may repeat; ``sure`` says that all their starts do."""
    blocks = settle(
        contexts.select("name", "span", "n", F.explode(digest_blocks(within, length, width)).alias("b")).select("name", "span", "n", "b.*"),
        "passage-blocks",
    )

    def often(digest: str) -> DataFrame:
        return blocks.groupBy("name", digest).agg(F.sum("n").alias("all")).where("all > 1").select("name", digest)

    if width == 1:
        return blocks.join(often("inner"), ["name", "inner"], "left_semi").withColumn("sure", F.lit(True))
    return (
        blocks.join(often("inner"), ["name", "inner"], "left_semi")
        .join(often("outer").withColumn("sure", F.lit(True)), ["name", "outer"], "left")
        .withColumn("sure", F.coalesce("sure", F.lit(False)))
    )


def cut(text: Column, ranges: Column) -> Column:
    """The bytes of ``text`` outside ``ranges``: ``n_bytes`` before, ``n_removed``, ``n_spans``, ``removed``, ``sha256``.

    ``removed`` lists the joined ranges, in bytes, with exclusive ends.
    """
    kind = "n_bytes long, n_removed long, n_spans long, removed array<struct<begin: long, end: long>>, sha256 string"

    @arrow_udf(kind)
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts, ranges):
            data = as_bytes(text.as_py())
            joined: list[dict] = []
            for begin, end in sorted((r["begin"], r["end"]) for r in gone.as_py() or ()):
                if joined and begin <= joined[-1]["end"]:
                    joined[-1]["end"] = max(end, joined[-1]["end"])
                else:
                    joined.append({"begin": begin, "end": end})
            digest, at = hashlib.sha256(), 0
            for r in joined:
                digest.update(data[at : r["begin"]])
                at = r["end"]
            digest.update(data[at:])
            rows.append((len(data), sum(r["end"] - r["begin"] for r in joined), len(joined), joined, digest.hexdigest()))
        columns = list(zip(*rows)) or [[]] * 5
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), span, pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "removed", "sha256"]
        )

    return remove(text, ranges)


def repeated_edges(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """The outermost repeated starts, ``most`` and ``least``, of spans that occur once under a repeated name.

    Two starts of a span are closer than ``length``, so their strings cover all
    bytes between them, and the outermost ones say all.
    """
    edges = spans.groupBy("name").agg(F.min("n").alias("fewest")).where("fewest = 1").select("name")
    # Written first, so that Spark can split a very common name in the join.
    edges = settle(edges, "passage-edges")
    wanted = (
        spans.join(edges, "name", "left_semi")
        .groupBy(F.col("one.key").alias("_key"))
        .agg(F.collect_list(F.struct("name", "span", "n", "one.at", "one.first", "one.last")).alias("spans"))
    )
    # Repeated rows give their spans more than once; those spans repeat anyway.
    contexts = settle(
        texts.join(wanted, F.col("key") == F.col("_key"))
        .select(F.explode(contexts_of(F.col("text"), F.col("spans"), length)).alias("c"))
        .select("c.*"),
        "passage-contexts",
    )
    everywhere = F.array(F.struct(F.col("least").alias("low"), F.col("most").alias("high")))
    blocks = settle(repeated_blocks(contexts, everywhere, length, BLOCK), "passage-undecided")
    # A start of an undecided block may repeat in a block that is sure, so both are compared.
    unsure = blocks.where("NOT sure").select("name", "inner").distinct()
    open_blocks = (
        blocks.join(unsure, ["name", "inner"], "left_semi")
        .groupBy("name", "span")
        .agg(F.collect_set(F.struct("low", "high")).alias("within"))
    )
    starts = repeated_blocks(contexts.join(open_blocks, ["name", "span"]), F.col("within"), length, 1)
    found = blocks.where("sure").unionByName(starts)
    return found.groupBy("name", "span").agg(F.max("high").alias("most"), F.min("low").alias("least"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """``doc_id`` and the fields of :func:`cut` for every row.

    All bytes go that a string of ``length`` bytes covers which also starts
    elsewhere, in the same text or another; strings never cross texts.  A NULL
    text is empty.  Repeated rows are separate texts, so they remove each other.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Rows with equal keys have equal texts, so they may share what is found.
    # Two hashes make the key wide enough for any number of rows.
    texts = texts.withColumn("key", F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    names = texts.select("key", F.explode(name_positions(F.col("text"), length)).alias("p")).select("key", "p.*")
    names = settle(names, "passage-names")
    # Written first, so that Spark can split a very common name in the join.
    common = settle(names.groupBy("name").count().where("count > 1").select("name"), "passage-common")
    names = settle(names.join(common, "name", "left_semi"), "passage-repeats")
    where = F.struct("key", "at", "first", "last")
    spans = settle(
        names.groupBy("name", "span").agg(F.count("*").alias("n"), F.min(where).alias("one")), "passage-spans"
    )
    whole = spans.where("n > 1").select(
        "name", "span", F.expr("one.at - one.first").alias("most"), F.expr("one.at - one.last").alias("least")
    )
    partly = repeated_edges(texts, spans, length)
    marked = settle(whole.union(partly.join(whole, ["name", "span"], "left_anti")), "passage-marks")
    ranges = (
        names.join(marked, ["name", "span"])
        .select(
            "key",
            F.struct(
                (F.col("at") - F.col("most")).cast("long").alias("begin"),
                (F.col("at") - F.col("least") + length).cast("long").alias("end"),
            ).alias("r"),
        )
        .groupBy(F.col("key").alias("_key"))
        .agg(F.collect_set("r").alias("ranges"))
    )
    found = texts.join(ranges, F.col("key") == F.col("_key"), "left")
    return found.select("doc_id", cut(F.col("text"), F.col("ranges")).alias("c")).select("doc_id", "c.*")
