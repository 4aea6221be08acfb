"""The corpus operators applied to whole delivered tables.

Each job takes ``(spark, folder)`` for a folder of ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, language, lines, markup, mixing, passages, quality, sharding, simhash, toxicity, whitening
from ledgerline.llm.common import read_corpus

SHARDS = 24


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Puts every document into one of 24 shards by its id, with its place after one more shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_corpus(spark, folder, "documents", "doc_id", "text").select(
        "doc_id",
        (F.length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(sized, shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text", "source")
    documents, _ = mixing.mix_sources(docs)
    return documents.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text", "lang")
    held = language.held_out(F.col("doc_id"))
    model = language.learn_languages(docs.where(~held))
    found = docs.select("doc_id", held.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, word for word or with few edits."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    return decontamination.find_items(docs, read_corpus(spark, folder, "benchmark", "item_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    labels = read_corpus(spark, folder, "labels", "doc_id", "toxic")
    machine = toxicity.learn_toxicity(docs, labels.where(~language.held_out(F.col("doc_id"))))
    scored = docs.select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_of(F.col("text"), machine).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of every document and whether it is kept, held against documents labelled good."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    trusted = quality.trusted_texts(docs, read_corpus(spark, folder, "labels", "doc_id", "quality"))
    ratios = quality.target_ratios(docs, trusted)
    return docs.select("doc_id", quality.judge(F.col("text"), ratios).alias("found")).select(
        "doc_id",
        *[f"found.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")],
    )


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once lines found in three documents or more stand only in the last."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    _, kept = lines.drop_repeated_lines(docs, lines.LineIndex.empty(spark))
    return kept.select("doc_id", "n_lines", "n_dropped", F.col("sha256").alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    pages = read_corpus(spark, folder, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", markup.visible_text(F.col("html")).alias("text"))


def passage_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 400 bytes that stand elsewhere too are removed."""
    kept = passages.drop_repeated_passages(read_corpus(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("sha256").alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text they decode to.

    ``vocabulary`` is a byte-level BPE file; by default that of ``TOKENIZER_DIR``.
    """
    words = bpe.Vocabulary.read(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    coded = docs.select("doc_id", bpe.round_trip(F.col("text"), words).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """The strongest components of every embedding, one row each, uncorrelated and of variance one."""
    stored = read_corpus(spark, folder, "embeddings", "vec_id", "embedding").where(whitening.is_finite(F.col("embedding")))
    vectors = stored.select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))
    learned = whitening.learn_whitening(vectors.select("x"), components)
    explained = F.array(*[F.lit(share) for share in learned.explained])
    found = vectors.select("vec_id", whitening.whitened(F.col("x"), learned).alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(learned.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).cast("double").alias("explained"),
        F.lit(whitening.identity_error(vectors.select("x"), learned)).alias("identity_error"),
    )
