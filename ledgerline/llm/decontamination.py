"""Finding benchmark items in a corpus, with edits.

An item is found when some passage of a text is within ``1 - similarity`` word
edits per item word of it.  Three steps lead there:

* A passage that close shares many three-word sequences with the item, so only
  windows with enough of them go on.  This loses no match.
* Each window is embedded by random walks (the CGK embedding): a walk reads a
  word and, by a coin drawn from the word and the step, moves on or stays.  Two
  texts a few edits apart fall in step again, so edit distance becomes Hamming
  distance.  Items and windows meet where sampled positions of a walk agree;
  the walks are repeated until ``recall`` is reached.
* The exact edit distance decides on every pair that met.

Of an item of five words an edit of the middle one leaves no three in a row, so
such passages are looked up by the other four.  Items with fewer words are found
only word for word.  In scripts written without
blanks between words, every character counts as a word.

Benchmark items are searched in blocks of bounded size, each against all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, udf
from pyspark.sql.pandas.types import to_arrow_type

WORD = re.compile(r"\w+")
#: Letters of scripts without blanks: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ebd\u0ec0-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af"
)
UNSPACED_LETTER = re.compile(f"[{UNSPACED}]")
MIXED_WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
#: Items with fewer words are found only word for word.
LEAST_WORDS = 5
#: Characters of benchmark text searched in one pass; bounds what is sent to executors.
BLOCK_CHARS = 4_000_000
#: Positions sampled from one walk, and the share of positions that still agree
#: on average when an item has as many edits as allowed (measured).
SAMPLED = 2
AGREEING = 0.5
#: Characters of a text searched at once.
PIECE_CHARS = 1 << 22
#: Windows embedded at once.
WINDOWS_AT_ONCE = 1 << 15


def words_of(text: str) -> list[str]:
    """The lower-case words of ``text``; single characters in scripts without blanks."""
    text = text.lower()
    return (MIXED_WORD if not text.isascii() and UNSPACED_LETTER.search(text) else WORD).findall(text)


def runs_of(ids: np.ndarray, places: Iterable[int]) -> np.ndarray:
    """For every start a number drawn from the words at these places after it."""
    places = list(places)
    out = np.zeros(max(0, len(ids) - places[-1]), np.uint64)
    for k in places:
        out = (out ^ ids[k : k + len(out)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def allowed_edits(words: int, similarity: float) -> int:
    """Word edits that an item of so many words may have; none in the shortest items."""
    return int(words * (1 - similarity) + 1e-9) if words >= LEAST_WORDS else 0


def _cuts_word(text: str, at: int) -> bool:
    """Whether a cut before character ``at`` goes through a word."""
    return at < len(text) and WORD.fullmatch(text, at - 1, at + 1) is not None


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits between ``item`` and any part of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item):
        change = np.concatenate([[i + 1], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(change - steps) + steps
    return int(row.min())


def class_end(low: int) -> int:
    """Items of ``low`` words up to this number, exclusive, are searched together."""
    return max(low + 1, low * 5 // 4)


@dataclass
class ItemIndex:
    """One block of benchmark items, ready to be searched for."""

    ids: list
    texts: list[str]
    similarity: float = 0.8
    recall: float = 0.99
    words: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.items = []
        for text in self.texts:
            found = words_of(text or "")
            self.items.append(np.array([self.words.setdefault(w, len(self.words) + 1) for w in found], np.int64))
        keep = [i for i, item in enumerate(self.items) if len(item)]
        self.ids, self.items = [self.ids[i] for i in keep], [self.items[i] for i in keep]
        self.walks = math.ceil(math.log(1 - self.recall) / math.log(1 - AGREEING**SAMPLED))
        self.longest = max((len(t or "") for t in self.texts), default=0)
        #: Items of a few words: by the places of words in a text, and :func:`runs_of` the words, with the edits that makes.
        self.short: dict[tuple[int, ...], dict[int, list[tuple[int, int]]]] = {}
        for i, item in enumerate(self.items):
            if len(item) < LEAST_WORDS:
                self._look_up(range(len(item)), item, i, 0)
            elif len(item) == LEAST_WORDS == 5 and allowed_edits(5, self.similarity):
                ends = item[[0, 1, 3, 4]]
                # The middle word is left out, or another stands in its place.
                self._look_up((0, 1, 2, 3), ends, i, 1)
                self._look_up((0, 1, 3, 4), ends, i, 1)
        triples = [self._triples(item) for item in self.items if len(item) >= LEAST_WORDS]
        self.triples = np.unique(np.concatenate(triples)) if triples else np.zeros(1, np.int64)
        #: Items of similar length form a class: shortest length, walk steps, and least shared triples.
        self.classes = []
        lengths = np.array([len(item) for item in self.items], np.int64)
        low = LEAST_WORDS
        while len(lengths) and low <= lengths.max():
            high = class_end(low)
            of = np.flatnonzero((lengths >= low) & (lengths < high))
            if len(of):
                shared = min(n - 2 - 4 * allowed_edits(n, self.similarity) for n in set(lengths[of].tolist()))
                rows = np.zeros((len(of), high + 1), np.int64)
                for row, i in zip(rows, of):
                    row[: len(self.items[i])] = self.items[i]
                keys = self._keys(rows, low)
                order = np.argsort(keys, axis=None, kind="stable")
                self.classes.append((low, max(1, shared), keys.ravel()[order], of[order // self.walks]))
            low = high

    def _look_up(self, places: Iterable[int], words: np.ndarray, item: int, edits: int) -> None:
        run = int(runs_of(words, range(len(words)))[0])
        self.short.setdefault(tuple(places), {}).setdefault(run, []).append((item, edits))

    def _triples(self, ids: np.ndarray) -> np.ndarray:
        """A number for every three words in a row; negative if one is in no item."""
        size = len(self.words) + 1
        if len(ids) < 3:
            return np.zeros(0, np.int64)
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, -1)

    def _keys(self, rows: np.ndarray, low: int) -> np.ndarray:
        """Per row and walk, a number drawn from the sampled positions of the embedded row."""
        steps = low + low // 2
        rng = np.random.default_rng(low)
        out = np.zeros((len(rows), self.walks), np.uint64)
        lines = np.arange(len(rows))
        for walk in range(self.walks):
            sampled = set(rng.choice(steps, SAMPLED, replace=False).tolist())
            coins = rng.integers(0, 1 << 64, steps, dtype=np.uint64) | np.uint64(1)
            at = np.zeros(len(rows), np.int64)
            key = np.full(len(rows), walk + 1, np.uint64)
            for step in range(max(sampled) + 1):
                word = rows[lines, at].astype(np.uint64)
                if step in sampled:
                    key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                at += ((word + np.uint64(1)) * coins[step] >> np.uint64(63)).astype(np.int64)
                np.minimum(at, rows.shape[1] - 1, out=at)
            out[:, walk] = key
        return out

    def search(self, texts: list[str | None]) -> list[dict[int, int]]:
        """Per text the items found in it, by position in the index, with their fewest edits."""
        found: list[dict[int, int]] = [{} for _ in texts]
        waiting: list[tuple[int, np.ndarray, list[np.ndarray]]] = []
        windows = 0
        for i, text in enumerate(texts):
            text = text or ""
            for at in range(0, len(text), PIECE_CHARS):
                end = at + PIECE_CHARS + 2 * self.longest
                ids = np.fromiter(map(self.words.get, words_of(text[at:end]), repeat(0)), np.int64)
                # Words cut at an end of the piece stand whole in the next one or the last.
                ids = ids[int(at > 0 and _cuts_word(text, at)) : len(ids) - int(_cuts_word(text, end))]
                for item, edits in self._short_items(ids):
                    found[i][item] = min(edits, found[i].get(item, edits))
                starts = self._windows(ids)
                if any(map(len, starts)):
                    waiting.append((i, ids, starts))
                    windows += sum(map(len, starts))
            if windows > WINDOWS_AT_ONCE:
                self._decide(waiting, found)
                waiting, windows = [], 0
        self._decide(waiting, found)
        return found

    def _short_items(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """The items of a few words that stand in the numbered words of a text, with their edits."""
        found = []
        for places, items in self.short.items():
            runs = runs_of(ids, places)
            for run in np.unique(runs[np.isin(runs, np.fromiter(items, np.uint64, len(items)))]).tolist():
                found += items[run]
        return found

    def _windows(self, ids: np.ndarray) -> list[np.ndarray]:
        """Per class, where windows with enough shared triples start in the numbered words of a text."""
        triples = self._triples(ids)
        live = np.flatnonzero(triples >= 0)
        if len(live):
            there = np.minimum(np.searchsorted(self.triples, triples[live]), len(self.triples) - 1)
            live = live[self.triples[there] == triples[live]]
        if not len(live):
            return []
        hits = np.zeros(len(ids) + 1, np.int64)
        hits[live + 1] = 1
        hits = np.cumsum(hits)
        starts = []
        for low, shared, _, _ in self.classes:
            high = class_end(low)
            reach = np.zeros(len(ids) + 1, np.int64)
            np.add.at(reach, np.maximum(live - high + 1, 0), 1)
            np.add.at(reach, live + 1, -1)
            # A match starts at a word of an item.
            first = np.flatnonzero((np.cumsum(reach)[:-1] > 0) & (ids > 0))
            until = np.minimum(first + high, len(ids))
            starts.append(first[hits[until] - hits[first] >= shared])
        return starts

    def _decide(self, waiting: list, found: list[dict[int, int]]) -> None:
        """Embeds the waiting windows, and checks each text against the items its windows meet."""
        pairs: dict[tuple[int, int], list[int]] = {}
        for c, (low, _, keys, owner) in enumerate(self.classes):
            span = np.arange(class_end(low) + 1)
            rows = [np.append(ids, np.zeros(len(span), np.int64))[starts[c][:, None] + span] for _, ids, starts in waiting]
            if not sum(map(len, rows)):
                continue
            met = self._keys(np.concatenate(rows), low)
            begin, end = np.searchsorted(keys, met, "left"), np.searchsorted(keys, met, "right")
            text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            first = np.concatenate([starts[c] for _, _, starts in waiting])
            for row, walk in zip(*np.nonzero(end > begin)):
                for item in set(owner[begin[row, walk] : end[row, walk]].tolist()):
                    pairs.setdefault((int(text[row]), item), []).append(int(first[row]))
        for (w, i), starts in pairs.items():
            text, ids, _ = waiting[w]
            item = self.items[i]
            most = allowed_edits(len(item), self.similarity)
            near = np.zeros(len(ids), bool)
            for start in set(starts):
                near[max(0, start - most) : start + len(item) + 2 * most] = True
            around = np.where(near, ids, 0)[near.argmax() : len(ids) - near[::-1].argmax()]
            if np.isin(self._triples(item), self._triples(around)).sum() < len(item) - 2 - 3 * most:
                continue
            edits = edit_distance_within(item, around)
            if edits <= most:
                found[text][i] = min(edits, found[text].get(i, edits))


def item_blocks(
    benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS, **options
) -> list[ItemIndex]:
    """The benchmark in blocks of about ``block_chars`` characters; items without text are left out."""
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    rows = (items.where(part == b).distinct().orderBy("id", "text").collect() for b in range(blocks))
    return [ItemIndex([r.id for r in block], [r.text for r in block], **options) for block in rows]


def items_in(text: Column, index: ItemIndex, id_type: T.DataType) -> Column:
    """An array of the items found in ``text``: ``item_id`` and ``edits``, the fewest word edits."""
    kind = T.ArrayType(T.StructType().add("item_id", id_type).add("edits", T.IntegerType()))

    @arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        found = [
            [{"item_id": index.ids[i], "edits": e} for i, e in sorted(items.items())]
            for items in index.search(texts.to_pylist())
        ]
        return pa.array(found, to_arrow_type(kind))

    return search(text)


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    **options,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` (fewest word edits) of every item found in a text.

    Clean texts, NULL texts and texts without words have no row.  Repeated rows
    are searched and listed each, and so are items with equal texts.
    """
    id_type = benchmark.schema[item_col].dataType
    found = [
        docs.select(
            F.col(id_col).alias("doc_id"), F.explode(items_in(F.col(text_col), index, id_type)).alias("_found")
        ).select("doc_id", "_found.*")
        for index in item_blocks(benchmark, item_col, **options)
    ]
    return reduce(DataFrame.union, found)


def without_items(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", least_words: int = 1, **options
) -> DataFrame:
    """``docs`` in whose text no benchmark item is found, with the same columns.

    Items of fewer than ``least_words`` words are no reason to drop a text: an
    answer such as a city's name stands in many that have nothing to do with it.
    """
    long_enough = udf(lambda text: len(words_of(text or "")) >= least_words, "boolean")
    benchmark = benchmark.where(long_enough("text"))
    id_type = benchmark.schema[item_col].dataType
    for index in item_blocks(benchmark, item_col, **options):
        docs = docs.where(F.size(items_in(F.col(text_col), index, id_type)) == 0)
    return docs
