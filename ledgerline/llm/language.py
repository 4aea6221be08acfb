"""Language labels for texts that may mix languages.

Every word is scored for each language by the letter trigrams it is made of,
as counted in the labelled texts.  Only languages that use the word's script
are candidates.  A Viterbi pass finds the best sequence of labels when each
change of language costs ``SWITCH_COST``, so single odd words do not break a
span.  The language with the most letters names the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: The label of texts without a letter.
UNDETERMINED = "und"
#: Trigrams are hashed to this many features.
FEATURE_BITS = 15
#: What a change of language costs, in nats of word score.
SWITCH_COST = 16.0
#: A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.02
#: Characters whose words are scored at once, and labelled at once.
SCORE_CHARS = 1 << 20
LABEL_CHARS = 1 << 23

#: First code point of each run of scripts; a run ends where the next begins.
SCRIPT_STARTS = {
    0x0000: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "devanagari",
    0x0980: "bengali",
    0x0A00: "gurmukhi",
    0x0A80: "gujarati",
    0x0B80: "tamil",
    0x0C00: "telugu",
    0x0C80: "kannada",
    0x0D00: "malayalam",
    0x0E00: "thai",
    0x0E80: "lao",
    0x10A0: "georgian",
    0x1100: "hangul",
    0x1200: "ethiopic",
    0x1780: "khmer",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "han",
    0xAC00: "hangul",
    0xD7B0: "other",
    0xF900: "han",
    0xFB00: "other",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))

_tables: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter; built once per process."""
    if "letters" not in _tables:
        table = np.zeros(0x110000, np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                table[i] = ord(low) if len(low) == 1 else i
        _tables["letters"] = table
    return _tables["letters"]


@dataclass
class Words:
    """Words in text order: where each begins and ends, its script, and its letters' features."""

    begin: np.ndarray
    end: np.ndarray
    script: np.ndarray
    features: np.ndarray
    first: np.ndarray


def find_words(text: str) -> Words:
    """Runs of letters and their trigrams; the edge of a word counts as a letter of its own."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _letters()[points], [0]]).astype(np.uint32)
    inside = letters != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    at = np.flatnonzero(inside)
    mixed = letters[at] * np.uint32(0x9E3779B1) + letters[at - 1] * np.uint32(0x85EBCA77) + letters[at + 1] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    features = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - FEATURE_BITS)
    first = np.concatenate([[0], np.cumsum(end - begin)[:-1]]).astype(np.int64) if len(begin) else begin
    runs = np.searchsorted(np.array(list(SCRIPT_STARTS)), letters[begin + 1], "right") - 1
    script = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()], np.int16)[runs]
    return Words(begin, end, script, features, first)


def pieces(text: str, most: int = SCORE_CHARS) -> Iterator[tuple[int, str]]:
    """``text`` in parts of at most ``most`` characters, cut at a blank where there is one."""
    at = 0
    while at < len(text):
        cut = at + most
        if cut < len(text):
            blank = text.rfind(" ", at, cut)
            cut = blank + 1 if blank > at else cut
        yield at, text[at:cut]
        at = cut


@dataclass
class LanguageModel:
    """Log-probabilities of features per language, and the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        """A row of language scores per word."""
        scores = np.add.reduceat(self.scores[words.features], words.first, axis=0)
        uses = self.uses[words.script]
        # A script that no language was seen with says nothing.
        known = uses.any(axis=1)
        scores[~known] = 0
        scores[known[:, None] & ~uses] = -1e4
        return scores


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Counts the trigrams and scripts of all ``docs`` with a text and a language.

    The result has languages x 2**15 numbers, whatever the size of ``docs``.
    """
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                counts = seen.setdefault(lang.as_py(), np.zeros(size + len(SCRIPTS), np.int64))
                for _, part in pieces(text.as_py()):
                    words = find_words(part)
                    counts[:size] += np.bincount(words.features, minlength=size)
                    counts[size:] += np.bincount(words.script, words.end - words.begin, len(SCRIPTS)).astype(np.int64)
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], names=["lang", "feature", "n"]
            )

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    counted = labelled.mapInArrow(count, "lang string, feature long, n long")
    totals = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    counts = np.zeros((size + len(SCRIPTS), len(languages)))
    counts[totals["feature"], np.searchsorted(languages, totals["lang"])] = totals["n"]
    features, scripts = counts[:size] + 0.5, counts[size:]
    return LanguageModel(
        languages,
        np.log(features / features.sum(0)).astype(np.float32),
        scripts > SCRIPT_SHARE * scripts.sum(0),
    )


def best_labels(scores: np.ndarray, doc: np.ndarray, docs: int, cost: float = SWITCH_COST) -> np.ndarray:
    """The label of every word on its document's best path.

    ``doc`` (ascending) is the document of each word.  All documents advance
    together, the longest first, so that a step works on one block of rows.
    """
    sizes = np.bincount(doc, minlength=docs)
    longest = np.argsort(-sizes, kind="stable")
    rank = np.empty(docs, np.int64)
    rank[longest] = np.arange(docs)
    steps = int(sizes.max(initial=0))
    alive = docs - np.cumsum(np.bincount(sizes, minlength=steps + 1))[:steps]
    start = np.concatenate([[0], np.cumsum(alive)])
    place = np.arange(len(doc)) - (np.cumsum(sizes) - sizes)[doc]
    moved = start[place] + rank[doc]
    ordered = np.empty_like(scores)
    ordered[moved] = scores

    total = np.zeros((docs, scores.shape[1]), np.float64)
    source = np.zeros(len(doc), np.int16)
    stays = np.zeros(scores.shape, bool)
    for t in range(steps):
        rows = slice(start[t], start[t + 1])
        now = total[: alive[t]]
        source[rows] = top = now.argmax(1)
        switched = (now[np.arange(len(now)), top] - cost)[:, None]
        stays[rows] = now >= switched
        np.maximum(now, switched, out=now)
        now += ordered[rows]
    label = total.argmax(1)
    out = np.zeros(len(doc), np.int16)
    for t in range(steps - 1, -1, -1):
        rows = slice(start[t], start[t + 1])
        now = label[: alive[t]]
        out[rows] = now
        label[: alive[t]] = np.where(stays[rows][np.arange(len(now)), now], now, source[rows])
    return out[moved]


def label_texts(texts: list[str | None], model: LanguageModel) -> tuple[list, list, list]:
    """Language, score and spans ``(begin, end, lang)`` of every text; ``end`` is exclusive."""
    scores, doc, begin, end = [], [], [], []
    for i, text in enumerate(texts):
        for at, part in pieces(text or ""):
            words = find_words(part)
            if len(words.begin):
                scores.append(model.score(words))
                doc.append(np.full(len(words.begin), i))
                begin.append(words.begin + at)
                end.append(words.end + at)
    n, names = len(texts), np.array([*model.languages, UNDETERMINED], object)
    if not scores or not model.languages:
        return [UNDETERMINED] * n, [0.0] * n, [[] for _ in texts]
    scores, doc, begin, end = (np.concatenate(x) for x in (scores, doc, begin, end))
    label = best_labels(scores, doc, n)
    k = len(model.languages)
    letters = np.bincount(doc * k + label, end - begin, n * k).reshape(n, k)
    total = letters.sum(1)
    best = np.where(total > 0, letters.argmax(1), k)
    share = np.divide(letters.max(1), total, out=np.zeros(n), where=total > 0)
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (label[1:] != label[:-1])]))
    last = np.concatenate([first[1:], [len(doc)]]) - 1
    spans: list[list] = [[] for _ in texts]
    for i, a, b, lang in zip(doc[first].tolist(), begin[first].tolist(), end[last].tolist(), names[label[first]]):
        spans[i].append({"begin": a, "end": b, "lang": lang})
    return names[best].tolist(), share.tolist(), spans


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (share of the letters in it, 0 to 1) and ``spans``.

    A NULL text or one without a letter is ``und`` with score 0 and no spans,
    and so is every text if the model has learned no language.
    """
    kind = "lang string, score double, spans array<struct<begin: long, end: long, lang: string>>"

    @arrow_udf(kind)
    def label(texts: pa.Array) -> pa.Array:
        out: tuple[list, list, list] = ([], [], [])
        group, chars = [], 0
        for i, text in enumerate(texts):
            group.append(text.as_py())
            chars += len(group[-1] or "")
            if chars > LABEL_CHARS or i == len(texts) - 1:
                for whole, part in zip(out, label_texts(group, model)):
                    whole += part
                group, chars = [], 0
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
        return pa.StructArray.from_arrays(
            [pa.array(out[0], pa.string()), pa.array(out[1], pa.float64()), pa.array(out[2], span)],
            names=["lang", "score", "spans"],
        )

    # Marked as not deterministic so that a filter on the label does not run it twice.
    return label.asNondeterministic()(text)


def held_out(key: Column) -> Column:
    """True for the quarter of the keys from which nothing is learned."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_known_language(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least_share: float = 0.5
) -> DataFrame:
    """``docs`` whose text has a main language, with the same columns.

    Texts without a letter go, and texts of which no language has
    ``least_share`` of the letters.  A NULL language is filled in; given ones stay.
    """
    model = learn_languages(docs.where(~held_out(F.col(id_col))), text_col, lang_col)
    found = docs.withColumn("_found", language_of(F.col(text_col), model))
    kept = found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= least_share))
    return kept.withColumn(lang_col, F.coalesce(F.col(lang_col), F.col("_found.lang"))).select(*docs.columns)
