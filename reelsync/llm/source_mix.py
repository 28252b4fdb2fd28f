"""A training mix that draws sources towards target weights.

Each source's documents fall into permuted blocks. A source gives whole passes
over its blocks and then as many more blocks as its target asks for, so every
drawn block is used up at once and draws never overlap. The draws are then
dealt to output shards by a splitting tree: each node hands a random half of
its draws to either side, which splits the exact number of blocks of every
source as a multivariate hypergeometric draw does. The halves of all nodes are
cut from one random order, so draws are ranked once and by many tasks. Within a
shard, documents are shuffled.

All steps are DataFrame operations. Documents meet only sums: one row for each
source and block, of which a source has ``BLOCKS`` at any size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.llm.batches import spare_name
from reelsync.session import shared_root

#: Weights by place in the order of sources, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix over words of the corpus, and how often a source may be repeated.
SHARE = 1.5
MOST_PASSES = 2
BLOCKS = 1024
#: Words that an output shard should hold; the number of shards is the power of two that comes near it.
SHARD_WORDS = 50_000_000
#: Random parts of a shard, so that several tasks shuffle, write and later read it.
SHARD_PARTS = 64
#: With at most this many sources, the table of drawn blocks is small enough to be sent to every task.
BROADCAST_SOURCES = 200
#: Drawn blocks are ranked in so many slices (a power of two), each in a task of its own.
RANK_SLICES = 1024


def word_count(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``: words shared by weight,
    where no source gives more than ``most_passes`` times its size.

    What a full source cannot take goes to the others by weight. In the order in
    which sources fill up, the level that all others reach rises with every
    source that is full and falls from the first one that is not: its maximum
    settles all targets. Sources are ordered by code point, null last. One
    window task sees a row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_passes))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full_before) / weight_left
    return (rows.withColumn("level", level)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def _matched(left: DataFrame, right: DataFrame, keys: dict[str, str], how: str = "inner") -> DataFrame:
    """Join where a key of the left table equals the right one that it is mapped to, null matching null.

    The right keys are dropped; they must not be columns of the left table."""
    same = [F.col(f"`{own}`").eqNullSafe(F.col(f"`{other}`")) for own, other in keys.items()]
    return left.join(right, same, how).drop(*keys.values())


def _draws(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Drawn blocks as ``source, block, pass``: whole passes, then permuted blocks up to the target,
    and last the block that fits best into what is missing."""
    passes = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MOST_PASSES))
    known = _matched(blocks, targets.withColumnRenamed("source", "of"), {"source": "of"}).withColumn("passes", passes)
    rest = F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    own = Window.partitionBy("source")
    # Blocks of empty documents fit into any rest, but not into a source that is full.
    drawn = (F.sum("words").over(order) <= F.col("rest")) & (F.col("passes") < MOST_PASSES)
    dealt = known.withColumn("rest", rest).withColumn("drawn", drawn)
    gap = F.col("rest") - F.coalesce(F.sum(F.when(F.col("drawn"), F.col("words"))).over(own), F.lit(0))
    dealt = dealt.withColumn("gap", gap)
    misfit = F.when(~F.col("drawn"), F.struct(F.abs(F.col("words") - F.col("gap")).alias("by"), "block"))
    best = F.min(misfit).over(own)
    last = ~F.col("drawn") & (F.col("block") == best["block"]) & (best["by"] < F.col("gap"))
    count = F.col("passes") + (F.col("drawn") | F.coalesce(last, F.lit(False))).cast("int")
    return (dealt.select("source", "block", count.cast("int").alias("count")).where("count > 0")
            .select("source", "block", F.explode(F.sequence(F.lit(1), "count")).alias("pass")))


def _deal(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Add the ``shard`` of every draw: one random order of all draws, halved ``levels`` times."""
    key = F.xxhash64(F.lit(seed), "source", "block", "pass")
    sliced = draws.withColumn("key", key).withColumn("slice", F.shiftright("key", 65 - RANK_SLICES.bit_length()))
    sizes = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("own"))
    # One row for each slice, so a single task and a broadcast are enough.
    before = sizes.select(F.col("slice").alias("of"), F.sum("own").over(Window.partitionBy()).alias("size"),
                          (F.sum("own").over(Window.orderBy("slice")) - F.col("own")).alias("before"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy("key", "source", "block", "pass"))
    made = _matched(sliced.withColumn("place", place), F.broadcast(before), {"slice": "of"})
    made = made.withColumn("place", F.col("place") + F.col("before")).withColumn("shard", F.lit(0))
    for _ in range(levels):
        half = F.expr("size div 2")
        right = F.col("place") > half
        made = made.withColumns({"shard": 2 * F.col("shard") + right.cast("int"),
                                 "place": F.when(right, F.col("place") - half).otherwise(F.col("place")),
                                 "size": F.when(right, F.col("size") - half).otherwise(half)})
    return made.select("source", "block", "pass", "shard")


def mix_sources(df: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                shard_words: int = SHARD_WORDS, seed: int = 11, mix: str = "mix") -> DataFrame:
    """Add the struct ``mix`` to documents with ``doc_id``, ``source`` and ``text``.

    Its fields are ``size`` (the document's words), ``source_size``, ``target`` and
    ``shards``: the output shard of each copy that the mix takes, so an empty
    array leaves the document out. All rows are returned. Null texts have size
    0, and null is a source like any other. Repeated rows are drawn together. The
    same rows give the same mix. A column called like ``mix`` is replaced.
    """
    shared_root(df.sparkSession)  # the sums are saved there
    names = [F.col(f"`{name}`") for name in df.columns if name.lower() != mix.lower()]
    size, own_block, of, of_block, plan_name = (
        spare_name(df, name) for name in ("own_size", "own_block", "of_source", "of_block", "plan"))
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS)).cast("int")
    documents = df.select(*names, word_count(F.col("text")).alias(size), block.alias(own_block))
    # Checkpointed: the corpus is summed once, and all later steps start from the sums.
    blocks = (documents.groupBy("source", F.col(own_block).alias("block"))
              .agg(F.sum(size).alias("words")).checkpoint())
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    sources, words = targets.agg(F.count(F.lit(1)), F.sum("target")).first()
    levels = max(0, round(math.log2(max(1.0, (words or 0) / shard_words))))
    dealt = _deal(_draws(blocks, targets, seed), levels, seed)
    shards = dealt.groupBy(F.col("source").alias("of"), F.col("block").alias("at")).agg(
        F.sort_array(F.collect_list("shard")).alias("shards"))
    known = _matched(blocks, targets.withColumnRenamed("source", "of"), {"source": "of"})
    plan = _matched(known, shards, {"source": "of", "block": "at"}, "left").select(
        F.col("source").alias(of), F.col("block").alias(of_block),
        F.struct("source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
        .alias(plan_name)).checkpoint()
    if sources <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    made = F.struct(F.col(size).alias("size"), *[F.col(f"{plan_name}.{name}") for name in ("source_size", "target", "shards")])
    return _matched(documents, plan, {"source": of, own_block: of_block}).select(*names, made.alias(mix))


def mixed_rows(mixed: DataFrame, mix: str = "mix", seed: int = 11) -> DataFrame:
    """The rows of the mix without the column ``mix``: every copy in its shard, shuffled within it."""
    names = [F.col(f"`{name}`") for name in mixed.columns if name != mix]
    copies = mixed.select(F.struct(*names).alias("row"), F.posexplode(f"`{mix}`.shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "row.doc_id", "row.text", "copy")
    made = copies.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(SHARD_PARTS)))
    return made.repartition("shard", "part").sortWithinPartitions("shard", "part", "order").select("row.*")
