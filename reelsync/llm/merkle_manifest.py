"""A Merkle manifest of a table, and proofs for its rows.

Every row is a leaf, the digest of its columns. The leaves of each group are
folded, three neighbours at a time, into one digest, and the groups' digests
likewise into the root: one digest that changes with any row. A row is proved by
the digests beside its path to the root.

The tree is stored as blocks, each the record of one digest and of the up to
3**6 = 729 digests below it that it was folded from. The digits of a leaf's rank
lead from the root through the blocks down to the leaf. On the way the children
that are not taken are collected, a segment of the path for each block; reversed,
the segments are the proof from the leaf up. However many leaves there are, three
or four blocks lie above each, and no group has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelsync.llm.batches import bound_batches

ARITY = 3
BLOCK_LEVELS = 6
BLOCK = ARITY ** BLOCK_LEVELS

STEPS = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256, as lowercase hex, of the columns' texts: each its length in bytes,
    a colon and the text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to, with the digests beside its path."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _fold(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a block of ``nodes``, lowest first. Its tree has ``size`` nodes at the lowest level: where these
    are no more than a block, folding ends at one node, which may be before the sixth level."""
    levels = [nodes]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        below, size = levels[-1], -(-size // ARITY)
        levels.append([hashlib.sha256("".join(below[i:i + ARITY]).encode()).hexdigest()
                       for i in range(0, len(below), ARITY)])
    return levels


@F.arrow_udf(StringType())
def _block_digest(nodes: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array([_fold(row.as_py(), size.as_py())[-1][0] for row, size in zip(nodes, sizes)], pa.string())


def _ranked(nodes: DataFrame, folder: str) -> DataFrame:
    """Add ``number``, the rank from 0 in each ``part_of`` by key and digest, and ``size``, the number of nodes there.

    Nodes are sorted over all tasks; only counts for each task and group are summed to find where a task's ranks begin."""
    order = ["part_of", "node.key", "node.digest"]
    (nodes.repartitionByRange(*map(F.col, order)).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at"))
     .write.parquet(f"{folder}/ordered"))
    ordered = nodes.sparkSession.read.parquet(f"{folder}/ordered")
    runs = ordered.groupBy("task", "part_of").agg(F.count("at").alias("n"), F.min("at").alias("first"))
    group = Window.partitionBy("part_of")
    before = F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("task", "part_of", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(group).alias("size"))
    return ordered.join(starts, ["task", "part_of"]).select(
        "part_of", "node", (F.col("at") + F.col("shift")).alias("number"), "size")


def _write_tree(nodes: DataFrame, folder: str) -> DataFrame:
    """Fold the nodes of each ``part_of`` into one digest, writing the blocks; return ``part_of, digest``."""
    spark, tier = nodes.sparkSession, 0
    level = _ranked(nodes, folder)
    while True:
        blocks = (level.groupBy("part_of", F.expr(f"number div {BLOCK}").alias("number"))
                  .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("number", "node"))).alias("found"))
                  .select("part_of", "number", "size", F.col("found.node").alias("nodes")))
        blocks.withColumn("digest", _block_digest("nodes.digest", "size")).write.parquet(f"{folder}/blocks/tier={tier}")
        written = spark.read.parquet(f"{folder}/blocks/tier={tier}")
        if (written.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return written.select("part_of", "digest")
        node = nodes.schema["node"].dataType
        level = written.select(
            "part_of", "number", F.ceil(F.col("size") / BLOCK).alias("size"),
            F.struct("digest", *[F.lit(None).cast(f.dataType).alias(f.name) for f in node.fields[1:]]).alias("node"))
        tier += 1


def write_manifest(df: DataFrame, folder: str, columns: Sequence[str], key: str, group: str,
                   keep: dict[str, Column] | None = None) -> None:
    """Write the manifest of all rows to ``folder``, which must not exist yet and must be on shared storage.

    A leaf is the ``row_digest`` of ``columns``. Leaves are ordered by ``key`` in
    each group, null first, and groups by the bytes of their text, null first.
    Rows with the same key are ordered by their digests, and equal rows are leaves
    of their own. ``keep`` names expressions over ``df`` that are kept beside each
    leaf without being part of its digest. An empty table has no root.
    """
    bound_batches(df.sparkSession)
    name = F.col(f"`{group}`").cast("string")
    kept = F.struct(*[value.alias(k) for k, value in (keep or {}).items()]) if keep else F.lit(None).cast("string")
    leaves = df.select(
        F.coalesce(F.concat(F.lit(":"), name), F.lit("")).alias("part_of"),  # null sorts before all texts
        F.struct(row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"), F.col(f"`{key}`").alias("key"),
                 kept.alias("kept")).alias("node"))
    leaves.write.parquet(f"{folder}/leaves")  # texts are read once, not again to find the order
    subroots = _write_tree(df.sparkSession.read.parquet(f"{folder}/leaves"), f"{folder}/groups")
    _write_tree(subroots.select(F.lit("").alias("part_of"), F.struct("digest", F.col("part_of").alias("key")).alias("node")),
                f"{folder}/top")


def _children(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with its steps to the root: those inside its block, then the block's own."""
    kinds = {f.name: f.dataType.simpleString() for f in blocks.schema.fields}
    node = kinds["nodes"].removeprefix("array<")[:-1]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part_of, number, size, above, tops = (
                    batch.column(name)[row] for name in ("part_of", "number", "size", "steps", "tops"))
                nodes = batch.column("nodes")[row].values
                levels = _fold(nodes.field("digest").to_pylist(), size.as_py())[:-1]
                above = [(step["before"], step["after"]) for step in above.as_py()]
                before, after = [], []
                for at in range(len(nodes)):
                    for level in levels:
                        run = at - at % ARITY
                        before.append("".join(level[run:at]))
                        after.append("".join(level[at + 1:run + ARITY]))
                        at //= ARITY
                    before += [step[0] for step in above]
                    after += [step[1] for step in above]
                ends = np.arange(len(nodes) + 1, dtype=np.int32) * (len(levels) + len(above))
                steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                                   ["before", "after"])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part_of, len(nodes)), pa.array(number.as_py() * BLOCK + np.arange(len(nodes))), nodes,
                     pa.ListArray.from_arrays(pa.array(ends), steps), pa.repeat(tops, len(nodes))],
                    ["part_of", "number", "node", "steps", "tops"])

    return (blocks.select("part_of", "number", "size", "nodes", "steps", "tops")
            .mapInArrow(opened, f"part_of string, number long, node {node}, steps {STEPS}, tops {kinds['tops']}"))


def _descend(spark: SparkSession, folder: str, starts: DataFrame | None, wanted: DataFrame | None = None) -> DataFrame:
    """The lowest nodes of a tree with their steps. ``starts`` has the steps of each ``part_of``; without it, the tree's
    own digest is the root. ``wanted`` (``part_of, number``) limits the descent to the blocks above these nodes."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    for tier in range(blocks.agg(F.max("tier")).first()[0] or 0, -1, -1):
        here = blocks.where(F.col("tier") == tier)
        if wanted is not None:
            above = wanted.select("part_of", F.expr(f"number div {BLOCK ** (tier + 1)}").alias("number")).distinct()
            here = here.join(above, ["part_of", "number"], "left_semi")
        if starts is None:
            here = here.select("*", F.array().cast(STEPS).alias("steps"), F.array("digest").alias("tops"))
        else:
            here = here.join(starts.select("part_of", "number", "steps", "tops"), ["part_of", "number"])
        starts = _children(here)
    return starts


def prove(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """Proofs of the leaves of a manifest: ``key, leaf, subroot, root, steps, kept``.

    ``steps`` holds the digests before and after the path at each level, from the
    leaf up; ``folded`` leads from a leaf to the root with them. With ``keys``, a
    table of one column, only those leaves are looked up, and only blocks above
    them are opened; keys that the manifest lacks give no row.
    """
    bound_batches(spark)
    wanted = None
    if keys is not None:
        keys = keys.select(F.col(f"`{keys.columns[0]}`").alias("key")).distinct()
        lowest = spark.read.parquet(f"{folder}/groups/blocks").where("tier = 0")
        wanted = (lowest.select("part_of", F.posexplode("nodes.key").alias("at", "key"), F.col("number").alias("block"))
                  .join(keys, "key", "left_semi").select("part_of", (F.col("block") * BLOCK + F.col("at")).alias("number")))
    top = _descend(spark, f"{folder}/top", None)
    groups = top.select(F.col("node.key").alias("part_of"), F.lit(0).cast("long").alias("number"), "steps",
                        F.array(F.col("node.digest"), F.col("tops")[0]).alias("tops"))
    found = _descend(spark, f"{folder}/groups", groups, wanted)
    if wanted is not None:
        found = found.join(wanted, ["part_of", "number"], "left_semi")
    return found.select(F.col("node.key").alias("key"), F.col("node.digest").alias("leaf"), F.col("tops")[0].alias("subroot"),
                        F.col("tops")[1].alias("root"), "steps", F.col("node.kept").alias("kept"))
