"""Ordering a feed and cutting it into delivery batches.

A global rank must not funnel the whole feed through one task. Rows are
range-partitioned on the sort key and sorted within partitions; each row's
position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33), and the
offset of each partition is a running sum over the per-partition counts, a
table with one row per partition. The tagged rows are checkpointed once so
both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[str], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order`` (ascending), computed without a global window.

    Ties in ``order`` should be broken by a unique column (e.g. the id) for
    the rank to be deterministic.
    """
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    tagged = (ranged.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running count before it is its offset.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))


def assign_batches(ranked: DataFrame, size: int = 100, position: str = "position") -> DataFrame:
    """Batch number from 0 for rows ranked from 1: full batches except the last."""
    return ranked.withColumn("batch", F.floor((F.col(position) - 1) / F.lit(size)).cast("bigint"))


def batch_high_water_marks(batched: DataFrame, key: str = "id", time: str = "modified",
                           position: str = "position") -> DataFrame:
    """Per batch: rows, the cursor saved after it (largest time) and its first/last key."""
    return (batched.groupBy("batch")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(time).alias("high_water"),
                 F.min_by(key, position).alias("first_id"),
                 F.max_by(key, position).alias("last_id")))


def assign_sharded_batches(df: DataFrame, size: int, shards: int, key: str = "id",
                           time: str = "modified") -> DataFrame:
    """Batches of at most ``size`` rows within each of ``shards`` shards.

    Rows go to shard ``pmod(xxhash64(key), shards)`` and are ranked by
    ``(time, key)`` inside it, so shards can be delivered in parallel, each in
    change order. One shard gives a single global sequence of batches.
    """
    sharded = df.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards)).cast("int"))
    ranked = global_rank(sharded, ["shard", time, key], "_global")
    # One row per shard: where its ranks start.
    starts = ranked.groupBy("shard").agg(F.min("_global").alias("_start"))
    return (ranked.join(F.broadcast(starts), "shard")
            .withColumn("position", (F.col("_global") - F.col("_start") + 1).cast("bigint"))
            .drop("_global", "_start")
            .transform(lambda d: assign_batches(d, size)))
