"""A Merkle manifest of a table: one digest that proves every row of it.

Every group of rows (a source, say) is a tree whose leaves stand by a given
order and whose nodes hash up to sixteen children; the groups' roots are the
leaves of a last tree.  To prove many rows at once, neighbouring leaves are
handled in blocks.  A block computes which nodes its proofs need but its own
leaves do not yield, fetches each of them once, derives the nodes its proofs
share, and writes the single proofs from those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import settle

#: Children of a node.
FAN_OUT = 16
#: Leaves that are proved together.
BLOCK = FAN_OUT**3
#: The number of the tree over the groups' roots; groups are numbered from 0.
TOP = -1


def digest_of(*columns: Column) -> Column:
    """The SHA-256 of a row, in hexadecimal.

    A value enters as its length in UTF-8 bytes, ``:`` and itself, a NULL as
    ``-``, so that different rows never yield the same string.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds to each row its place in its group, gapless from 0.

    Rows are dealt in ranges over all tasks, so a group of any size is spread;
    only the number of rows of each range is brought together.  Equal rows take
    places in the order in which they are stored.
    """
    keys = [group, *order, "_stored"]
    dealt = rows.withColumn("_stored", F.monotonically_increasing_id()).repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
    dealt = settle(dealt.withColumn("_range", F.spark_partition_id()), "ranges")
    counts = dealt.groupBy(group, "_range").count()
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(group, "_range").orderBy(*[F.col(k).asc_nulls_first() for k in [*order, "_stored"]])
    return (
        dealt.join(counts, [group, "_range"])
        .withColumn(name, F.col("_first") + F.row_number().over(inside) - 1)
        .drop("_first", "_range", "_stored")
    )


def parents(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that has more than one node on this one."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    return (
        nodes.where("width > 1")
        .groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("parent"))
        .agg(
            F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256).alias("digest"),
            F.ceil(F.first("width") / FAN_OUT).alias("width"),
            (F.first("level") + 1).alias("level"),
        )
        .select("tree", "level", F.col("parent").alias("place"), "width", "digest")
    )


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves(tree, level, place, width, digest)``."""
    levels = [leaves]
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        levels.append(settle(parents(levels[-1]), "nodes"))
        widest = -(-widest // FAN_OUT)
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    return nodes


@dataclass
class Manifest:
    """A table's rows with their places, the trees over them, and the root of all."""

    #: The rows given, with ``tree``, ``place`` and ``width`` (leaves of their tree).
    rows: DataFrame
    #: Every node: ``tree``, ``level``, ``place``, ``width`` (nodes on its level) and ``digest``.
    nodes: DataFrame
    #: Every group with its ``tree``, ``width`` and ``subroot``.
    groups: DataFrame
    n_groups: int
    #: NULL for a table without rows.
    root: str | None

    @classmethod
    def build(cls, rows: DataFrame, group: str, order: list[str]) -> Manifest:
        """The manifest of ``rows``, whose column ``leaf`` holds each row's digest.

        Leaves stand by ``order`` and groups by their name, NULL first.  Columns
        of ``rows`` may not be called ``tree``, ``place``, ``width``, ``before``
        or ``after``, nor begin with an underscore.
        """
        # Ranges are drawn from a first pass over the rows, which should not hash the texts again.
        rows = settle(rows, "digests")
        sizes = rows.groupBy(F.col(group).alias("_name")).agg(F.count("*").alias("width"))
        trees = settle(numbered(sizes.withColumn("_all", F.lit(0)), "_all", ["_name"], "tree").drop("_all"), "trees")
        placed = rows.join(trees, F.col(group).eqNullSafe(F.col("_name"))).drop("_name")
        placed = settle(numbered(placed, "tree", [*order, "leaf"], "place"), "leaves")
        below = grown(placed.select("tree", F.lit(0).alias("level"), "place", "width", F.col("leaf").alias("digest")))
        subroots = below.where("width = 1").select("tree", F.col("digest").alias("subroot"))
        groups = settle(trees.join(subroots, "tree").withColumnRenamed("_name", group), "groups")
        n_groups = groups.count()
        above = grown(
            groups.select(
                F.lit(TOP).cast("long").alias("tree"),
                F.lit(0).alias("level"),
                F.col("tree").alias("place"),
                F.lit(n_groups).cast("long").alias("width"),
                F.col("subroot").alias("digest"),
            )
        )
        top = above.where("width = 1").select("digest").first()
        return cls(placed, below.unionByName(above), groups, n_groups, top and top[0])


def needed(places: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Level and places of the nodes that proofs of ``places`` need and that their leaves do not yield."""
    level, known = 0, np.unique(places)
    while width > 1:
        above = np.unique(known // FAN_OUT)
        family = (above[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        yield level, np.setdiff1d(family[family < width], known, assume_unique=True)
        level, known, width = level + 1, above, -(-width // FAN_OUT)


class Branches:
    """The nodes over one block of leaves, derived from them and from the nodes ``fetched`` by level and place."""

    def __init__(self, width: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]):
        #: Per level and parent, the joined digests of its children.
        self.runs: list[dict[int, str]] = []
        known = leaves
        while width > 1:
            level, runs = len(self.runs), {}
            for parent in {place // FAN_OUT for place in known}:
                places = range(parent * FAN_OUT, min(width, parent * FAN_OUT + FAN_OUT))
                runs[parent] = "".join([known.get(p) or fetched[level, p] for p in places])
            self.runs.append(runs)
            known = {parent: hashlib.sha256(run.encode()).hexdigest() for parent, run in runs.items()}
            width = -(-width // FAN_OUT)
        self.root = next(iter(known.values()))

    def proof(self, place: int) -> tuple[list[str], list[str]]:
        """Per level the joined digests of the siblings before and after the leaf's ancestor."""
        before, after = [], []
        for runs in self.runs:
            place, at = divmod(place, FAN_OUT)
            before.append(runs[place][: 64 * at])
            after.append(runs[place][64 * at + 64 :])
        return before, after


def with_proofs(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """``rows``, some or all of the manifest's, each with its proof.

    The proof is two arrays, ``before`` and ``after``: level by level up to the
    root of all, the joined digests of the siblings on either side.
    """
    n_groups = manifest.n_groups
    blocks = rows.withColumn("_block", F.floor(F.col("place") / BLOCK))

    def missing(leaves: pa.Table) -> pa.Table:
        tree, block, width = (leaves[c][0].as_py() for c in ("tree", "_block", "width"))
        asked = [(tree, *x) for x in needed(leaves["place"].to_numpy(), width)]
        asked += [(TOP, *x) for x in needed(np.array([tree]), n_groups)]
        rows = [(tree, block, t, level, place) for t, level, places in asked for place in places.tolist()]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.table(columns, names=["for_tree", "for_block", "tree", "level", "place"])

    asked = (
        blocks.select("tree", "_block", "place", "width")
        .groupBy("tree", "_block")
        .applyInArrow(missing, "for_tree long, for_block long, tree long, level int, place long")
    )
    fetched = asked.join(manifest.nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])

    def prove(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        tree, places = leaves["tree"][0].as_py(), leaves["place"].to_pylist()
        known: dict[int, dict[tuple[int, int], str]] = {tree: {}, TOP: {}}
        for of, level, place, digest in zip(*(nodes[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
            known[of][level, place] = digest
        low = Branches(leaves["width"][0].as_py(), dict(zip(places, leaves["leaf"].to_pylist())), known[tree])
        shared = Branches(n_groups, {tree: low.root}, known[TOP]).proof(tree)
        own = [low.proof(place) for place in places]
        out = leaves.drop_columns("_block")
        for i, name in enumerate(("before", "after")):
            out = out.append_column(name, pa.array([proof[i] + shared[i] for proof in own], pa.list_(pa.string())))
        return out

    side = T.ArrayType(T.StringType())
    schema = T.StructType([*rows.schema.fields, T.StructField("before", side), T.StructField("after", side)])
    return blocks.groupBy("tree", "_block").cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(prove, schema)


def folded(digest: Column, before: Column, after: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    levels = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(levels, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def verify(rows: DataFrame, manifest: Manifest, found: str) -> DataFrame:
    """Holds the digests in column ``found`` against the manifest.

    Adds ``proof_sha256`` (of all siblings in the proof, level by level), the
    root ``folded_root`` that ``found`` leads to, and whether that is the
    manifest's (``verified``).
    """
    siblings = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    return (
        with_proofs(rows, manifest)
        .withColumn("proof_sha256", F.sha2(siblings, 256))
        .withColumn("folded_root", folded(F.col(found), F.col("before"), F.col("after")))
        .withColumn("verified", F.col("folded_root") == F.lit(manifest.root))
        .drop("before", "after")
    )
