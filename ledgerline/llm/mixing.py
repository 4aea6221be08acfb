"""Mixing sources to target weights on a low-discrepancy schedule.

Every source is a stream: its documents in shuffled order, repeated up to
``max_epochs`` times and cut into blocks of equally many words.  The blocks
that a source may give lie side by side on a line, source after source, so its
part of the line is its weight.  Van der Corput points visit the line one by
one; each visit is a turn of the source it falls on, and a source's n-th turn
takes its n-th block.  After any number of turns every source is therefore
within a few blocks of its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD_PATTERN, settle, sum_before

#: Bits of a van der Corput point.
POINT_BITS = 62


def van_der_corput(number: Column) -> Column:
    """The bits of a non-negative ``number`` in reverse, as an integer fraction of 2**62."""
    bits = F.lpad(F.bin(number), POINT_BITS, "0")
    return F.conv(F.reverse(bits), 2, 10).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: the given weights in turn, by source code point order, NULL last.

    ``sources`` has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    options = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(options, (place % len(weights)).cast("int")))


def source_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Adds ``target``: the words each source gives to a mix as large as all sources.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    Shares follow the weights, but none exceeds ``max_epochs`` times its
    source; what is over goes to the others by weight.  Taken by the share at
    which they hit that limit, the first sources are held at it and the rest
    split what remains, so one running sum finds the point where both agree.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The level (words per weight) if this source and all later ones are not held.
    level = F.when(left / weight_left * F.col("weight") <= limit, left / weight_left)
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.min_by("_level", F.when(F.col("_level").isNotNull(), limit / F.col("weight"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("_level") * F.col("weight"), limit), limit))
        .drop("_level")
    )


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """One row per turn: ``source_no``, ``block`` and ``turn``, whose order is the mix.

    ``sources`` has ``source_no`` and ``quota``, the words to give.
    """
    blocks = F.ceil(F.col("quota") / F.lit(block_words)).cast("long")
    start = F.coalesce(
        F.sum(blocks).over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    visits = (
        sources.select("source_no", start.alias("_start"), blocks.alias("_blocks"))
        .where("_blocks > 0")
        .select("source_no", F.explode(F.expr("sequence(_start, _start + _blocks - 1)")).alias("_spot"))
        .select("source_no", van_der_corput(F.col("_spot")).alias("turn"))
    )
    return sum_before(
        visits,
        group="source_no",
        bucket=F.shiftright("turn", POINT_BITS - 8).cast("int"),
        order=[F.col("turn")],
        weight=F.lit(1).cast("long"),
        name="block",
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    max_epochs: int = 3,
    block_words: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """The mix of all ``docs`` and what it takes of each.

    Returns ``(documents, pieces)``.  ``documents`` has a row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    its source gives) and ``taken`` (words of the row in the mix, repeats
    counted, at most ``max_epochs`` times its size).  ``pieces`` lists the mix
    itself: by ``turn`` and ``place``, ``n_words`` words of ``doc_id`` from word
    ``first_word`` on.

    NULL is a source of its own; NULL or blank texts have size 0 and take no
    part.  Repeated rows are separate documents.  Reruns give the same mix.
    """
    sized = settle(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("_crc"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = settle(
        source_targets(cyclic_weights(totals, weights), max_epochs)
        .withColumn("quota", F.least(F.round("target").cast("long"), F.col("source_size") * max_epochs))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
        "mix-sources",
    )
    known = sized.join(
        sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "quota"),
        F.col("source").eqNullSafe(F.col("_source")),
    ).drop("_source")
    draw = F.xxhash64("doc_id", F.lit("mix"))
    placed = sum_before(
        known.where("size > 0"),
        group="source_no",
        bucket=F.pmod(draw, F.lit(256)).cast("int"),
        order=[draw, F.col("doc_id"), F.col("_crc"), F.col("_row")],
        weight=F.col("size"),
        name="_start",
    )
    # A document's words in the repeated stream, up to the quota, cut at block ends.
    repeats = placed.withColumn(
        "_from", F.explode(F.expr(f"transform(sequence(0, {max_epochs - 1}), e -> e * source_size + _start)"))
    ).withColumn("_to", F.expr("least(_from + size, quota)"))
    cut = (
        repeats.where("_from < _to")
        .withColumn("block", F.explode(F.expr(f"sequence(_from div {block_words}, (_to - 1) div {block_words})")))
        .withColumn("_first", F.expr(f"greatest(_from, block * {block_words})"))
        .withColumn("_last", F.expr(f"least(_to, (block + 1) * {block_words})"))
    )
    pieces = cut.join(schedule(sources, block_words), ["source_no", "block"]).select(
        "turn",
        (F.col("_first") - F.col("block") * block_words).alias("place"),
        "doc_id",
        (F.col("_first") - F.col("_from")).alias("first_word"),
        (F.col("_last") - F.col("_first")).alias("n_words"),
        "_row",
    )
    taken = pieces.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    documents = known.join(taken, "_row", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )
    return documents, pieces.drop("_row")


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """``docs`` as the mix takes them, whole documents only, with the same columns.

    A document comes as often as the mix takes its words, rounded to whole
    copies.  Documents without words weigh nothing and stay once.  Rows that
    share an id are repeated or left out together.
    """
    documents, _ = mix_sources(docs, id_col, text_col, source_col, **options)
    copies = documents.groupBy(F.col("doc_id").alias("_id")).agg(
        F.when(F.sum("size") == 0, 1).otherwise(F.round(F.sum("taken") / F.sum("size"))).cast("int").alias("_copies")
    )
    return (
        docs.join(copies.where("_copies > 0"), F.col(id_col).eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )
