from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import bpe
from ledgerline.llm.queries import token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up bits of text that join into words, blanks, special strings and halves of them.
BITS = [" ", "\n", "\t", "　", "'s", "'r", "'", "e", "l", "a", "the", "token", "ization", "guarantee", "ing",
        "1", "23", "!", "...", "-", "é", "日本", "🙂", "<|endoftext|>", "<|endof", "|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(PATH)


def streamed(text: str, vocabulary: bpe.Vocabulary, size: int) -> list[int]:
    encoder, ids = bpe.Encoder(vocabulary), []
    for at in range(0, len(text), size):
        ids += encoder.feed(text[at : at + size])
        assert len(encoder.open) + len(encoder.rest) + len(encoder.unread) < 4096
    return ids + encoder.finish()


@pytest.mark.parametrize("size", [1, 3, 17, 1000])
def test_ids_equal_the_library_s_however_the_text_arrives(library, vocabulary, size):
    rng = random.Random(size)
    for _ in range(500):
        repeats = (rng.randint(1, 200) if rng.random() < 0.05 else 1 for _ in range(rng.randint(0, 30)))
        text = "".join(rng.choice(BITS) * n for n in repeats)
        assert streamed(text, vocabulary, size) == library.encode(text, add_special_tokens=False).ids


def test_words_without_an_end(library, vocabulary):
    rng = random.Random(5)
    tokens = [t for t in vocabulary.ids if t.isascii() and t.isalpha()]
    words = ["".join(rng.choices(letters, k=9000)) for letters in ("aeth", "ABab", "-=_*", "0123456789", " \n\t", " ", "日é本")]
    for word in [*words, "".join(rng.choices(tokens, k=3000))]:
        assert streamed(word, vocabulary, 1000) == library.encode(word, add_special_tokens=False).ids


def test_lookahead_of_a_small_merge_list():
    letters = {chr(i): i for i in range(97, 101)}
    ids = letters | {"cd": 1, "bc": 2, "ab": 3}
    # Whether "abc" begins with "ab" depends on a "d" that follows.
    assert bpe.Vocabulary(ids, [("c", "d"), ("b", "c"), ("a", "b")], {}).lookahead == 3
    assert bpe.Vocabulary(ids, [("a", "b"), ("b", "c"), ("c", "d")], {}).lookahead == 1
    with pytest.raises(ValueError):
        bpe.Vocabulary(ids, [("a", "bc"), ("b", "c")], {}).lookahead


def test_text_of_ids_equals_the_library_s(library, vocabulary):
    rng = random.Random(2)
    for _ in range(1000):
        # Low ids are single bytes, most of which form no character together.
        ids = [rng.randrange(50300) if rng.random() < 0.3 else rng.randrange(94, 256) for _ in range(rng.randint(0, 12))]
        decoder = bpe.Decoder(vocabulary)
        got = "".join(decoder.feed([i]) for i in ids) + decoder.finish()
        assert got == library.decode(ids, skip_special_tokens=False)


def test_columns(spark, vocabulary):
    rows = [("a b", 1), (None, 2), ("", 3), ("x" * 200_000, 4), ("a b", 1)]
    df = spark.createDataFrame(rows, "text string, ids int")
    found = df.select("text", bpe.token_ids(F.col("text"), vocabulary).alias("found"))
    got = found.select("text", "found", bpe.text_of(F.col("found"), vocabulary).alias("back")).collect()
    assert [r.back for r in got] == [text or "" for text, _ in rows]
    assert [r.found for r in got][1:3] == [[], []]
    assert df.limit(0).select(bpe.token_ids(F.col("text"), vocabulary)).count() == 0


def test_digests_of_documents(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = token_digests(spark, odd).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()
