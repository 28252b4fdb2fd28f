"""One stream of change events that keeps all three collections in sync, deletions included.

Each micro-batch is reduced to the documents that it touches, and the current
tables alone decide what becomes of them. Every write carries the stream's id and
the number of the micro-batch. If the stream stops between two writes, the batch
is repeated after the restart, and what was already written is passed over.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.documents_json import document_json
from reelsync.functions.ids import canonical_uuid, uuid_bytes, uuid_text
from reelsync.operators.store import read_small_file
from reelsync.plans.feeds import Keyed
from reelsync.plans.sync import SyncTarget
from reelsync.plans.touched import outcomes, publish
from reelsync.session import new_run_folder, prepare
from reelsync.sources.tables import load_catalog
from reelsync.streaming.sync import _run, events_path, read_events

#: What became of each touched document last: ``key`` is the collection and the id.
TOUCHED = "key string, collection string, id string, outcome string"


def touched_documents(kv: Keyed, events: DataFrame) -> DataFrame:
    """``collection, id`` of each document that events touch, once.

    An event touches its own document; that of a person or genre also touches
    every existing film linked to it, even if the person or genre is gone. Events
    are made distinct first, so that many of one person reach their films once.
    """
    changed = events.select("entity", canonical_uuid("entity_id").alias("key")).where("key is not null").distinct()
    own = changed.select(F.expr("case entity when 'film_work' then 'movies' when 'person' then 'persons' when 'genre' then 'genres' end")
                         .alias("collection"), F.col("key").alias("id")).where("collection is not null")

    def films(entity: str, links: DataFrame, key: str) -> DataFrame:
        wanted = changed.where(F.col("entity") == entity).select(uuid_bytes("key").alias(key))
        return links.select(uuid_bytes("fid").alias("fid"), uuid_bytes(key).alias(key)).join(wanted, key, "left_semi").select("fid")

    linked = films("person", kv.credits, "pid").unionByName(films("genre", kv.links, "gid")).distinct()
    existing = linked.join(kv.films.select(uuid_bytes("fid").alias("fid")), "fid", "left_semi").select(uuid_text("fid").alias("fid"))
    return own.unionByName(existing.select(F.lit("movies").alias("collection"), F.col("fid").alias("id"))).distinct()


def stream_sync_catalog(spark: SparkSession, source_dir: str, events: str | None = None, target: str | None = None,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None,
                        before_write: Callable[[str], None] | None = None) -> DataFrame:
    """Keep movies, persons and genres in sync from one stream of change events.

    Documents whose source row is gone are deleted; invalid records go to rejects
    and leave their stored documents alone. Returns ``collection, id, outcome,
    document`` for every document touched so far. ``before_write`` is called with
    the name of each table before it is written; an error in it stops the stream.
    """
    prepare(spark)
    root = target or new_run_folder(spark, "stream-catalog")
    t, checkpoint = SyncTarget(spark, root), f"{root}/checkpoint"
    t.ensure_collections()
    t.store.ensure("touched", spark.createDataFrame([], TOUCHED).schema)

    def process(batch: DataFrame, number: int) -> None:
        stream = json.loads(read_small_file(spark, f"{checkpoint}/metadata"))["id"].replace("-", "")
        tag = f"{stream}.{number}"
        kv = Keyed.of(load_catalog(spark, source_dir))
        buckets = {name: kv.buckets_in(t.store, name) for name in schemas.COLLECTIONS}
        found = outcomes(kv, touched_documents(kv, batch).checkpoint(), buckets).checkpoint()
        publish(t, found, delete=True, tag=tag, before_write=before_write, buckets=buckets)
        t.store.upsert("touched", found.select(
            F.concat_ws("/", "collection", "id").alias("key"), "collection", "id",
            F.when(F.col("outcome") == "gone", "deleted").otherwise(F.col("outcome")).alias("outcome")),
                       key="key", tag=tag)

    stream = read_events(spark, events or events_path(source_dir), max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), checkpoint, trigger)
    documents = None
    for name, schema in schemas.DOCUMENT_SCHEMAS.items():
        found = t.store.read(name).select(F.lit(name).alias("collection"), "id", document_json(schema).alias("document"))
        documents = found if documents is None else documents.unionByName(found)
    return (t.store.read("touched").join(documents, ["collection", "id"], "left")
            .select("collection", "id", "outcome", F.when(F.col("outcome") == "written", F.col("document")).alias("document")))
