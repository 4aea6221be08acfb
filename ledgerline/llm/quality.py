"""Text quality: base rules, and how much a text looks like trusted text.

Character four-grams are hashed into a fixed number of buckets and counted
twice: over trusted texts and over the whole corpus.  A text's verdict is the
log-likelihood ratio of the two multinomials per four-gram, held against a
fixed threshold; texts that the trusted set makes less likely fall below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Four-grams are hashed to this many buckets.
BUCKET_BITS = 16
#: Texts whose ratio per four-gram is lower are turned down.
LEAST_RATIO = -0.25
#: Trusted texts that the target multinomial is learned from, at most.
TRUSTED_TEXTS = 20_000
#: Words in a row that count as a repeat, and bytes hashed at once.
WINDOW = 8
STEP = 1 << 22

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"


def four_grams(text: str | None) -> Iterator[np.ndarray]:
    """The bucket of every four bytes in a row."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(data) - 3, STEP):
        part = data[at : at + STEP + 3].astype(np.uint32)
        gram = part[:-3] | part[1:-2] << np.uint32(8) | part[2:-1] << np.uint32(16) | part[3:] << np.uint32(24)
        gram *= np.uint32(0x9E3779B1)
        yield (gram ^ gram >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of eight that occurs twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ ids[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(32)
    order = np.argsort(windows, kind="stable")
    twin = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    if not len(twin):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    found = np.union1d(order[twin], order[twin + 1])
    np.add.at(covered, found, 1)
    np.add.at(covered, found + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def base_measures(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Words, their characters, symbols, repeated lines, repeated words, and whether the base rules fail."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    lines = repeats = 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            lines += 1
            seen.add(line)
    repeats = repeated_words(words)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        lines - len(seen),
        repeats,
        len(words) < 20 or 100 * repeats > 30 * len(words),
    )


def count_four_grams(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the only column of ``texts``; tasks send sums, never texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for grams in four_grams(text.as_py()):
                    total += np.bincount(grams, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[found["bucket"]] = found["n"]
    return counts


def trusted_texts(docs: DataFrame, labels: DataFrame, most: int = TRUSTED_TEXTS) -> DataFrame:
    """The texts of at most ``most`` documents labelled good, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(most)
    return docs.join(F.broadcast(good), F.col("doc_id") == F.col("_id"), "left_semi").select("text")


def target_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket the log-ratio of trusted texts to the whole corpus; 0 where nothing is known."""
    target, corpus = count_four_grams(trusted) + 0.5, count_four_grams(docs.select("text")) + 0.5
    if target.sum() <= len(target):
        return np.zeros(len(target), np.float32)
    return (np.log(target / target.sum()) - np.log(corpus / corpus.sum())).astype(np.float32)


def judge(text: Column, ratios: np.ndarray, least: float = LEAST_RATIO) -> Column:
    """A struct of the base measures, ``base_failed``, ``ratio`` and ``kept``.

    NULL and empty texts have no words and fail the base rules.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept"]
    kinds = [*[pa.int64()] * 5, pa.bool_(), pa.float64(), pa.bool_()]

    @arrow_udf(", ".join(f"{n} {k}" for n, k in zip(names, [*["long"] * 5, "boolean", "double", "boolean"])))
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            value = value.as_py()
            base = base_measures(value)
            total = size = 0
            for grams in four_grams(value):
                total += float(ratios[grams].sum(dtype=np.float64))
                size += len(grams)
            ratio = total / max(size, 1)
            rows.append((*base, ratio, not base[-1] and ratio >= least))
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return measure(text)
