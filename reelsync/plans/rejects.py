"""Jobs over the log of records that past cycles refused (``cycle_at, collection, id, reasons``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.ids import canonical_uuid
from reelsync.plans.sync import _start, _target
from reelsync.plans.touched import outcomes, publish
from reelsync.session import prepare
from reelsync.sources.tables import read_table


def _record() -> Column:
    """The id of a refused record as a UUID, or as stored if it is none."""
    return F.coalesce(canonical_uuid("id"), "id").alias("id")


def count_rejects(log: DataFrame) -> DataFrame:
    """``cycle_at, collection, reason, rejects``: distinct records refused in each cycle for each reason.

    Records are made distinct first and counted then, so that one cycle with most
    of the rows is summed by many tasks.
    """
    return (log.select("cycle_at", "collection", _record(), F.explode(F.array_distinct("reasons")).alias("reason"))
            .where(F.col("reason").isNotNull()).distinct()
            .groupBy("cycle_at", "collection", "reason").agg(F.count(F.lit(1)).alias("rejects")))


def rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejects for each collection and reason in every cycle, to watch the quality of the source."""
    prepare(spark)
    return count_rejects(read_table(spark, source_dir, "reject_log"))


def replay_rejects(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Try every record that past cycles refused again, and write those that have become valid.

    Returns ``collection, id, cycles, outcome, reasons, document``. Records that
    are still invalid are logged with today's reasons; feed cursors stay.
    """
    kv, _ = _start(spark, source_dir)
    t = _target(spark, target, "replay")
    refused = (read_table(spark, source_dir, "reject_log").where(F.col("collection").isin(*schemas.COLLECTIONS))
               .select("collection", _record(), "cycle_at").distinct()
               .groupBy("collection", "id").agg(F.count("cycle_at").alias("cycles"))).checkpoint()
    found = outcomes(kv, refused.select("collection", "id")).checkpoint()
    publish(t, found)
    return refused.join(found, ["collection", "id"]).select("collection", "id", "cycles", "outcome", "reasons", "document")
