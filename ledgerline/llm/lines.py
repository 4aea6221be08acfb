"""Removing repeated lines, in a way that later additions and deletions can revise.

The index knows which document holds which line key.  It is cut into shards by
key; each shard keeps its exact references and a cuckoo filter of its keys.  A
new batch first asks the filters.  Only keys that may be known look up exact
references, so a batch costs what it brings, not what is stored.  A filter can
also forget, which makes deletions as cheap.  Every change writes new tables
beside the old ones, so an interrupted change loses nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import settle

#: Shorter keys are never removed; a key counts as repeated from so many documents on.
LEAST_CHARS = 20
LEAST_DOCS = 3
#: A new index has a shard for so many references, and this many shards at least.
SHARD_SIZE = 250_000
LEAST_SHARDS = 64
BLANKS = " \t\n\r\x0b\x0c"
A_TO_Z = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def line_keys(lines: list[str]) -> list[bytes | None]:
    """A 128-bit digest of each line's key (blanks stripped, A-Z lower-cased); None for short keys."""
    keys = (line.strip(BLANKS) for line in lines)
    return [
        xxhash.xxh128_digest(key.translate(A_TO_Z).encode("utf-8", "surrogatepass")) if len(key) >= LEAST_CHARS else None
        for key in keys
    ]


class CuckooFilter:
    """A set of 64-bit hashes that may give false positives and supports removal.

    A hash leaves a 16-bit mark in one of two buckets of four slots; the other
    bucket follows from the mark.  Hashes are added many at a time: each round
    places all marks that find a free slot, and lets the others push out a
    random one.
    """

    SLOTS = 4

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of distinct ``hashes``, with room for some more."""
        bits = max(1, int(np.ceil(np.log2(len(hashes) / cls.SLOTS / 0.8 + 1))))
        while True:
            made = cls(np.zeros((1 << bits, cls.SLOTS), np.uint16))
            if made.add(hashes):
                return made
            bits += 1

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        return marks, (hashes & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ ((marks.astype(np.int64) * 0x5BD1E995) & (len(self.buckets) - 1))

    def add(self, hashes: np.ndarray, rounds: int = 500) -> bool:
        """Adds all ``hashes``; False if the filter is too full to hold them."""
        marks, at = self._places(hashes)
        rng = np.random.default_rng(len(hashes))
        for turn in range(rounds):
            if not len(marks):
                return True
            # One mark per bucket and round; the others wait.
            _, first = np.unique(at, return_index=True)
            rows, free = at[first], self.buckets[at[first]] == 0
            slot = np.where(free.any(1), free.argmax(1), rng.integers(0, self.SLOTS, len(first)))
            out = self.buckets[rows, slot]
            self.buckets[rows, slot] = marks[first]
            waits = np.ones(len(marks), bool)
            waits[first] = False
            pushed = out != 0
            marks, at = (
                np.concatenate([marks[waits], out[pushed]]),
                np.concatenate([self._other(marks[waits], at[waits]) if turn % 2 else at[waits], self._other(out[pushed], rows[pushed])]),
            )
        return not len(marks)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        marks, at = self._places(hashes)
        return ((self.buckets[at] == marks[:, None]) | (self.buckets[self._other(marks, at)] == marks[:, None])).any(1)

    def remove(self, hashes: np.ndarray) -> None:
        """Forgets ``hashes``, each of which must have been added once."""
        marks, at = self._places(hashes)
        for _ in range(2):
            missed = [(marks[:0], at[:0])]
            while len(marks):
                # One mark per bucket and round, as when adding.
                _, first = np.unique(at, return_index=True)
                rows, found = at[first], self.buckets[at[first]] == marks[first, None]
                hit = found.any(1)
                self.buckets[rows[hit], found[hit].argmax(1)] = 0
                missed.append((marks[first[~hit]], rows[~hit]))
                marks, at = np.delete(marks, first), np.delete(at, first)
            marks, at = (np.concatenate(part) for part in zip(*missed))
            at = self._other(marks, at)


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2].copy()


def _filter(stored: pd.DataFrame) -> CuckooFilter:
    """The filter in the only row of ``stored``."""
    return CuckooFilter(np.frombuffer(stored["filter"].iloc[0], np.uint16).reshape(-1, CuckooFilter.SLOTS).copy())


@dataclass
class LineIndex:
    """Which document holds which line: ``references(shard, key, doc_id)`` and ``filters(shard, filter)``.

    One task holds the distinct keys that a batch brings to one shard, and the
    shard's filter.  So the number of ``shards`` follows from the first batch,
    unless it is given.
    """

    references: DataFrame
    filters: DataFrame
    shards: int | None

    @classmethod
    def empty(cls, spark, shards: int | None = None) -> LineIndex:
        return cls(
            spark.createDataFrame([], "shard int, key binary, doc_id long"),
            spark.createDataFrame([], "shard int, filter binary"),
            shards,
        )

    def references_of(self, docs: DataFrame) -> DataFrame:
        """One row per document and line key in ``docs(doc_id, text)``."""

        @arrow_udf("array<binary>")
        def keys(texts: pa.Array) -> pa.Array:
            found = [sorted({k for k in line_keys((t or "").split("\n")) if k}) for t in texts.to_pylist()]
            return pa.array(found, pa.list_(pa.binary()))

        return docs.where("doc_id IS NOT NULL").select(F.explode(keys(F.col("text"))).alias("key"), "doc_id").distinct()

    def _known(self, keys: DataFrame) -> DataFrame:
        """Those of the distinct ``keys(shard, key)`` that the filters may hold."""

        def ask(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            if not len(new) or not len(old):
                return new[:0]
            return new[_filter(old).has(_hashes(new["key"]))]

        return keys.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(ask, "shard int, key binary")

    def _update(self, keys: DataFrame, forget: bool) -> DataFrame:
        """The filters with distinct ``keys(shard, key)`` added or forgotten; one that ran full is empty.

        Filters only forget rightly what was added once.  So keys to add must be
        in no reference yet, and are added even if the filter says it has them.
        """

        def change(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            shard = (new if len(new) else old)["shard"].iloc[0]
            hashes = _hashes(new["key"])
            fits = True
            if not len(old):
                filter_ = CuckooFilter.of(hashes)
            else:
                filter_ = _filter(old)
                if forget:
                    filter_.remove(hashes)
                else:
                    fits = filter_.add(hashes)
            return pd.DataFrame({"shard": [shard], "filter": [filter_.buckets.tobytes() if fits else b""]})

        return keys.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(change, "shard int, filter binary")

    def add(self, docs: DataFrame) -> tuple[LineIndex, DataFrame]:
        """The index with ``docs`` added, and ``key, n_docs, last_doc`` of every key in them.

        Counts cover old and new documents.  Adding a document again changes nothing.
        """
        found = settle(self.references_of(docs), "line-references")
        shards = self.shards or max(LEAST_SHARDS, found.count() // SHARD_SIZE)
        new = found.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "key", "doc_id")
        keys = new.select("shard", "key").distinct()
        both = references = new
        if not self.is_empty():
            old = settle(self.references.join(self._known(keys), ["shard", "key"], "left_semi"), "line-references")
            keys = keys.join(old, ["shard", "key"], "left_anti")
            both = new.union(old).distinct()
            references = settle(self.references.union(new).distinct(), "line-references")
        counts = both.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        made = settle(self._update(keys, forget=False), "line-filters")
        return LineIndex(references, self._filters(made, references), shards), counts

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents in ``doc_ids(doc_id)``."""
        gone = self.references.join(doc_ids, "doc_id", "left_semi").select("shard", "key").distinct()
        references = settle(self.references.join(doc_ids, "doc_id", "left_anti").select("shard", "key", "doc_id"), "line-references")
        lost = gone.join(references, ["shard", "key"], "left_anti")
        made = settle(self._update(lost, forget=True), "line-filters")
        return LineIndex(references, self._filters(made, references), self.shards)

    def is_empty(self) -> bool:
        return self.references.isEmpty()

    def _filters(self, made: DataFrame, references: DataFrame) -> DataFrame:
        """The new filter of every shard; one that ran full is built anew from its references."""
        full = made.where(F.length("filter") == 0).select("shard")
        if full.isEmpty():
            return made

        def build(keys: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"shard": keys["shard"][:1], "filter": [CuckooFilter.of(_hashes(keys["key"])).buckets.tobytes()]})

        keys = references.join(full, "shard", "left_semi").select("shard", "key").distinct()
        rebuilt = keys.groupBy("shard").applyInPandas(build, "shard int, filter binary")
        return settle(made.where(F.length("filter") > 0).union(rebuilt), "line-filters")


def drop_lines(text: Column, keys: Column) -> Column:
    """``text`` without the lines whose key is in ``keys``: ``text``, ``n_lines`` before, ``n_dropped``, ``sha256``.

    A NULL or empty text is one empty line.
    """
    kind = "text string, n_lines long, n_dropped long, sha256 string"

    @arrow_udf(kind)
    def drop(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, drops in zip(texts, gone):
            text, drops = text.as_py() or "", set(drops.as_py() or ())
            lines = text.split("\n")
            kept = [line for line, key in zip(lines, line_keys(lines)) if key not in drops] if drops else lines
            text = "\n".join(kept)
            digest = hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
            rows.append((text, len(lines), len(lines) - len(kept), digest))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["text", "n_lines", "n_dropped", "sha256"])

    return drop(text, keys)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, least_docs: int = LEAST_DOCS) -> tuple[LineIndex, DataFrame]:
    """Adds ``docs(doc_id, text)`` to the index and drops their repeated lines.

    A key held by at least ``least_docs`` documents, old ones included, loses
    its lines everywhere but in the largest ``doc_id``.  Returns the new index
    and ``doc_id`` with the fields of :func:`drop_lines`.  Rows that share an id
    count as one document; rows without one keep all lines.
    """
    grown, counts = index.add(docs)
    # Written first, so that the join below can split the references of a very common line.
    repeated = settle(counts.where(F.col("n_docs") >= least_docs).select("key", "last_doc"), "repeated-lines")
    gone = (
        grown.references.join(repeated, "key")
        .where("doc_id < last_doc")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list("key").alias("_keys"))
    )
    rows = docs.join(gone, F.col("doc_id") == F.col("_id"), "left")
    return grown, rows.select("doc_id", drop_lines(F.col("text"), F.col("_keys")).alias("_kept")).select("doc_id", "_kept.*")
