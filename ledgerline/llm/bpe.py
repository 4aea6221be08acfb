"""Byte-pair encoding and decoding of texts as streams, in constant memory.

A merge can only change what stands shortly before it.  From the merge list
follows how far back that may reach, the *lookahead*: a token that ends so many
bytes before the end of what was read stays, whatever comes next.  The encoder
emits such tokens and forgets their bytes, so neither a long text nor a word
without an end makes it keep more than a few kilobytes.  The decoder holds back
no more than the bytes of one unfinished character.

Vocabularies are byte-level BPE files of the ``tokenizers`` library, and ids and
texts equal that library's.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: Words between which nothing merges.
WORD = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: How a word goes on once it is longer than a short form.  The last blank before a word is not part of a run.
RUNS = [regex.compile(r) for r in (r"\p{L}*", r"\p{N}*", r"[^\s\p{L}\p{N}]*", r"\s*(?!\S)")]
#: Words up to this many characters are encoded at once and remembered; longer ones are streamed.
WORD_CHARS = 64
#: Bytes of a long word that are merged at once, besides the lookahead.
BLOCK_BYTES = 512
#: Characters of a text, or ids, that are worked on at once.
PIECE = 1 << 16
#: Encoded words that a Python worker remembers.
REMEMBERED = 1 << 17
#: Bits of a token id, and the rank of pairs that never merge.
ID_BITS = 24
NEVER = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes in turn for those from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Token ids, the merges in the order of their rank, and strings that are tokens of their own."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Reads a byte-level BPE file in the JSON form of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        split = stored["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or stored["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in stored["added_tokens"]})

    def __reduce__(self):
        # Tables are built where they are used; only the vocabulary itself travels.
        return Vocabulary, (self.ids, self.merges, self.specials)

    @cached_property
    def lookahead(self) -> int:
        """How many bytes before the end of a text its tokens may still change when the text goes on.

        A merge across a token boundary moves the first difference between two
        continuations back by its left part.  The next such merge has a higher
        rank, and its right part begins with what now stands at the difference.
        The longest chain of that kind bounds the way back.
        """
        first: dict[str, str] = {}
        back: dict[str, int] = {}
        for left, right in self.merges:
            if any(len(part) > 1 and part not in first for part in (left, right)) or left + right in first:
                raise ValueError(f"merge of {left!r} and {right!r} does not follow from the merges before it")
            reach, start = 0, right
            while start:
                reach = max(reach, back.get(start, 0))
                start = first.get(start, "")
            back[left] = max(back.get(left, 0), len(left) + reach)
            first[left + right] = left
        return max(back.values(), default=0)

    @cached_property
    def merged(self) -> list[dict[int, int]]:
        """For every id the ids it merges with, with the rank and, in the low ``ID_BITS``, the merged id."""
        ids = self.ids
        after: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 1)]
        for rank, (a, b) in enumerate(self.merges):
            after[ids[a]][ids[b]] = rank << ID_BITS | ids[a + b]
        return after

    @cached_property
    def letters(self) -> list[int]:
        """The id of every single byte."""
        return [self.ids[letter] for letter, _ in sorted(byte_letters().items(), key=lambda x: x[1])]

    @cached_property
    def bytes_of(self) -> dict[int, bytes]:
        """The bytes that every id stands for."""
        letters = byte_letters()
        plain = {i: bytes(map(letters.__getitem__, token)) for token, i in self.ids.items() if token not in self.specials}
        return plain | {i: token.encode() for token, i in self.specials.items()}

    @cached_property
    def special(self) -> regex.Pattern | None:
        """Finds the strings that are tokens of their own, the longest first."""
        names = sorted(self.specials, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    @cached_property
    def word(self):
        """The ids of a short word; the latest ones are remembered."""
        return lru_cache(REMEMBERED)(lambda word: tuple(self.merge(word.encode())))

    def merge(self, data: bytes) -> list[int]:
        """The ids of ``data`` as one word: the pair of the lowest rank merges first, the leftmost of equals."""
        letters, after = self.letters, self.merged
        ids = [letters[b] for b in data]
        pairs = [after[a].get(b, NEVER) for a, b in zip(ids, ids[1:])]
        while pairs and (lowest := min(pairs)) < NEVER:
            i = pairs.index(lowest)
            ids[i] = new = lowest & (1 << ID_BITS) - 1
            del ids[i + 1], pairs[i]
            if i:
                pairs[i - 1] = after[ids[i - 1]].get(new, NEVER)
            if i < len(pairs):
                pairs[i] = after[new].get(ids[i + 1], NEVER)
        return ids


class Encoder:
    """Turns a text that arrives in pieces into ids: ``feed`` each piece, then ``finish``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        #: Characters that may yet begin a special string, and those whose word may yet change.
        self.unread = self.rest = ""
        #: What goes on with the long word being read, and its bytes whose tokens may yet change.
        self.run: regex.Pattern | None = None
        self.open = b""

    def feed(self, text: str) -> list[int]:
        text = self.unread + text
        special = self.vocabulary.special
        if not special:
            return self._words(text, ends=False)
        out: list[int] = []
        *parts, text = special.split(text)
        for part, name in zip(parts[::2], parts[1::2]):
            out += self._words(part, ends=True)
            out.append(self.vocabulary.specials[name])
        keep = next((k for k in range(min(len(text), max(map(len, self.vocabulary.specials)) - 1), 0, -1)
                     if any(name.startswith(text[-k:]) for name in self.vocabulary.specials)), 0)
        self.unread = text[len(text) - keep :]
        return out + self._words(text[: len(text) - keep], ends=False)

    def finish(self) -> list[int]:
        text, self.unread = self.unread, ""
        return self._words(text, ends=True)

    def _words(self, text: str, ends: bool) -> list[int]:
        """The ids that are certain after ``text``, or all if the text ends there."""
        out: list[int] = []
        text = self.rest + text
        self.rest = ""
        if self.run:
            end = self.run.match(text).end()
            going_on = end == len(text) and not ends
            # The last character decides where a run of blanks ends.
            end -= going_on and end > 0
            out += self._long(text[:end], not going_on)
            text = text[end:]
            if going_on:
                self.rest = text
                return out
        words = WORD.findall(text)
        if not ends:
            # More text can change the last word, and an apostrophe before it.
            self.rest = "".join(words[-2:])
            last = words[-1] if words else ""
            if len(last) > WORD_CHARS:
                words.insert(-1, "")
                self.rest = last[-1]
            del words[-2:]
            if len(last) > WORD_CHARS:
                out += self._short(words)
                self.run = next(run for run in RUNS if run.fullmatch(last[-1]))
                return out + self._long(last[:-1], ends=False)
        return out + self._short(words)

    def _short(self, words: list[str]) -> list[int]:
        out: list[int] = []
        encode = self.vocabulary.word
        for word in words:
            if len(word) <= WORD_CHARS:
                out.extend(encode(word))
            else:
                out += self._long(word, ends=True)
        return out

    def _long(self, part: str, ends: bool) -> list[int]:
        """Merges a long word as it is read, emitting the tokens out of reach of what follows."""
        out: list[int] = []
        vocabulary, data, at = self.vocabulary, self.open + part.encode(), 0
        while len(data) - at > BLOCK_BYTES + vocabulary.lookahead:
            sure = at + BLOCK_BYTES
            for token in vocabulary.merge(data[at : sure + vocabulary.lookahead]):
                end = at + len(vocabulary.bytes_of[token])
                if end > sure:
                    break
                out.append(token)
                at = end
        self.open = data[at:]
        if ends:
            out += vocabulary.merge(self.open) if self.open else []
            self.open, self.run = b"", None
        return out


class Decoder:
    """Turns ids that arrive in pieces into text; bytes that form no character become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_of = vocabulary.bytes_of
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """The characters that ``ids`` complete; ids outside the vocabulary say nothing."""
        return self.characters.decode(b"".join([self.bytes_of.get(i, b"") for i in ids]))

    def finish(self) -> str:
        return self.characters.decode(b"", final=True)


def encode(text: str, vocabulary: Vocabulary) -> Iterator[list[int]]:
    """The ids of ``text``, piece by piece."""
    encoder = Encoder(vocabulary)
    for at in range(0, len(text), PIECE):
        yield encoder.feed(text[at : at + PIECE])
    yield encoder.finish()


def encode_all(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """The ids of every text; none for a NULL or empty one."""
    found, ends = [], [0]
    for value in texts:
        size = ends[-1]
        for ids in encode(value.as_py() or "", vocabulary):
            found.append(np.array(ids, np.int32))
            size += len(ids)
        ends.append(size)
    values = np.concatenate(found) if found else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def decode_all(arrays: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text that every array of ids stands for; NULL for a NULL array."""
    texts = []
    for value in arrays:
        if not value.is_valid:
            texts.append(None)
            continue
        decoder, ids = Decoder(vocabulary), value.values.to_numpy(zero_copy_only=False)
        parts = [decoder.feed(ids[at : at + PIECE].tolist()) for at in range(0, len(ids), PIECE)]
        texts.append("".join([*parts, decoder.finish()]))
    return pa.array(texts, pa.string())


def _shared(vocabulary: Vocabulary) -> Broadcast[Vocabulary]:
    """The vocabulary as Python workers keep it, with its tables and remembered words, from task to task."""
    return SparkSession.active().sparkContext.broadcast(vocabulary)


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text as an array, see :func:`encode_all`."""
    shared = _shared(vocabulary)
    # Marked as not deterministic so that two uses of the ids do not encode twice.
    return arrow_udf(lambda texts: encode_all(texts, shared.value), "array<int>").asNondeterministic()(text)


def text_of(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that an array of ids stands for, see :func:`decode_all`."""
    shared = _shared(vocabulary)
    return arrow_udf(lambda arrays: decode_all(arrays, shared.value), "string")(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """A struct of the ``ids`` of a text and the text they decode to (``decoded``), in one pass."""
    shared = _shared(vocabulary)

    def both(texts: pa.Array) -> pa.Array:
        ids = encode_all(texts, shared.value)
        return pa.StructArray.from_arrays([ids, decode_all(ids, shared.value)], names=["ids", "decoded"])

    return arrow_udf(both, "struct<ids: array<int>, decoded: string>").asNondeterministic()(text)
