"""Structured Streaming jobs driven by change-event files.

Change events (``event_id, entity, entity_id, op, modified, arrived``) land
as parquet files; the jobs read them with ``readStream`` and keep the
collections in sync in micro-batches:

* Only the changed keys are streamed. For each micro-batch,
  ``foreachBatch`` re-reads the current source tables and rebuilds the
  affected documents from them, so no stream-stream join or join state is
  needed and late, out-of-order or repeated events are harmless.
* Writes are upserts of whole documents by id, so replaying a micro-batch
  after a failure (foreachBatch is at-least-once) gives the same collection;
  the checkpoint records progress only after the batch function returns,
  i.e. after its documents are written.
* Stateful steps use the state store: the affected-film table keeps the
  latest change time per changed entity with a streaming aggregation, and late labels
  remember every event id, on disk, to drop repeated deliveries.

``trigger`` defaults to ``availableNow`` (process what has arrived, then
stop); pass ``{"processingTime": "5 seconds"}`` to run as a service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.cursors import complete_cursors
from reelsync.functions.ids import canonical_uuid, uuid_bytes, uuid_text
from reelsync.operators import documents
from reelsync.operators.store import CollectionStore, TableVersions
from reelsync.operators.validation import PERSON_DOCUMENT_RULES, split_valid
from reelsync.plans.feeds import PERSON_COLUMNS, Keyed, documents_of
from reelsync.session import new_run_folder, prepare, shared_root
from reelsync.sources.tables import load_catalog, load_cursors

DEFAULT_TRIGGER = {"availableNow": True}

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def events_path(source_dir: str) -> str:
    """Change files of a source folder: every ``change_event*.parquet`` in it."""
    return f"{source_dir.rstrip('/')}/change_event*.parquet"


def read_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change events as a stream, with their declared schema."""
    reader = spark.readStream.schema(schemas.CHANGE_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str, trigger: dict | None, stop_after_batches: int | None = None):
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(**(trigger or DEFAULT_TRIGGER)).start())
    if stop_after_batches is None:
        q.awaitTermination()
    else:
        while q.isActive and (q.lastProgress is None
                              or q.lastProgress["batchId"] < stop_after_batches - 1):
            q.awaitTermination(0.2)
        q.stop()
    return q


def keyed_events(events: DataFrame) -> DataFrame:
    """Non-delete events as ``entity, key, modified`` with canonical keys."""
    return (events.where(F.col("op") != "delete")
            .select("entity", canonical_uuid("entity_id").alias("key"), "modified")
            .where(F.col("key").isNotNull()))


def latest_per_entity(events: DataFrame) -> DataFrame:
    """A batch's events reduced to one row per entity, so that many events of a
    much-credited person do not each reach all of their films."""
    return (keyed_events(events).groupBy("entity", "key").agg(F.max("modified").alias("modified"))
            .select(F.lit("update").alias("op"), "entity", F.col("key").alias("entity_id"), "modified"))


def affected_films(kv: Keyed, events: DataFrame) -> DataFrame:
    """``fid, modified``: each existing film that events touch, once, with their latest change time.

    A film event touches its film, a person event every film crediting the
    person (any role), a genre event every film linked to the genre.
    """
    ev = keyed_events(events)

    def of(entity: str, key: str) -> DataFrame:
        return ev.where(F.col("entity") == entity).select(uuid_bytes("key").alias(key), "modified")

    def reached(entity: str, links: DataFrame, key: str) -> DataFrame:
        ends = links.where(F.col("fid").isNotNull()).select(uuid_bytes("fid").alias("fid"), uuid_bytes(key).alias(key))
        return of(entity, key).join(ends, key).select("fid", "modified")

    touched = of("film_work", "fid").unionByName(reached("person", kv.credits, "pid")).unionByName(reached("genre", kv.links, "gid"))
    existing = kv.films.where(F.col("fid").isNotNull()).select(uuid_bytes("fid").alias("fid"))
    return (touched.groupBy("fid").agg(F.max("modified").alias("modified")).join(existing, "fid", "left_semi")
            .withColumn("fid", uuid_text("fid")))


class _Sink:
    """Collections, rejects and checkpoints of one streaming sync."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.store = CollectionStore(spark, f"{root}/collections")
        self.tables = TableVersions(spark, f"{root}/state")
        for name, schema in schemas.DOCUMENT_SCHEMAS.items():
            self.store.ensure(name, schema)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _movies_batch(spark: SparkSession, sink: _Sink, source_dir: str):
    def process(batch: DataFrame, epoch_id: int) -> None:
        kv = Keyed.of(load_catalog(spark, source_dir))
        # Saved, so that documents and rejects are built from the same films, which are looked for once.
        touched = affected_films(kv, latest_per_entity(batch)).select(F.col("fid").alias("key")).checkpoint()
        docs, rejects = documents_of(kv, "movies", touched)
        sink.store.upsert("movies", docs)
        sink.tables.write("rejects", rejects, partitions=None)
    return process


def stream_sync_movies(spark: SparkSession, source_dir: str, events: str | None = None,
                       target: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Keep the movies collection in sync from film, person and genre events.

    Every affected valid film is rebuilt in full from the current tables and
    upserted; invalid films go to rejects. Returns the collection.
    """
    prepare(spark)
    shared_root(spark)  # the films of each micro-batch are saved there
    sink = _Sink(spark, target or new_run_folder(spark, "stream-movies"))
    stream = read_events(spark, events or events_path(source_dir), max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(_movies_batch(spark, sink, source_dir)),
         sink.checkpoint, trigger, stop_after_batches)
    return sink.store.read("movies")


def resume_sync_movies(spark: SparkSession, source_dir: str, events: str,
                       target: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Stop the movies stream after its first committed micro-batch, restart it
    from the checkpoint, and finish; the collection equals an uninterrupted run."""
    prepare(spark)
    root = target or new_run_folder(spark, "stream-resume")
    stream_sync_movies(spark, source_dir, events, root,
                       max_files_per_trigger=max_files_per_trigger, stop_after_batches=1)
    return stream_sync_movies(spark, source_dir, events, root,
                              max_files_per_trigger=max_files_per_trigger)


def stream_sync_persons(spark: SparkSession, source_dir: str, events: str | None = None,
                        target: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep the persons collection in sync from person events."""
    prepare(spark)
    sink = _Sink(spark, target or new_run_folder(spark, "stream-persons"))

    def process(batch: DataFrame, epoch_id: int) -> None:
        kv = Keyed.of(load_catalog(batch.sparkSession, source_dir))
        keys = (keyed_events(batch).where(F.col("entity") == "person")
                .select(F.col("key").alias("pid")).distinct())
        persons = kv.persons.join(keys, "pid", "left_semi")
        valid, rejects = split_valid(persons, PERSON_DOCUMENT_RULES, "persons", PERSON_COLUMNS)
        sink.store.upsert("persons", documents.build_persons(valid, kv.credits))
        sink.tables.write("rejects", rejects, partitions=None)

    stream = read_events(spark, events or events_path(source_dir))
    _run(stream.writeStream.foreachBatch(process), sink.checkpoint, trigger)
    return sink.store.read("persons")


def stream_sync_genres(spark: SparkSession, source_dir: str, events: str | None = None,
                       target: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep the genres collection in sync from genre events."""
    prepare(spark)
    sink = _Sink(spark, target or new_run_folder(spark, "stream-genres"))

    def process(batch: DataFrame, epoch_id: int) -> None:
        kv = Keyed.of(load_catalog(batch.sparkSession, source_dir))
        keys = (keyed_events(batch).where(F.col("entity") == "genre")
                .select(F.col("key").alias("gid")).distinct())
        genres = kv.genres.join(keys, "gid", "left_semi") \
            .where(F.col("id").isNotNull() & F.col("name").isNotNull())
        sink.store.upsert("genres", documents.build_genres(genres))

    stream = read_events(spark, events or events_path(source_dir))
    _run(stream.writeStream.foreachBatch(process), sink.checkpoint, trigger)
    return sink.store.read("genres")


def stream_affected_film_keys(spark: SparkSession, source_dir: str, events: str | None = None,
                              target: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Films whose documents need rebuilding, with the latest change time touching each.

    The state store keeps the latest change time of each changed film, person and
    genre, so that many events of one person reach that person's films once. Each micro-batch
    saves those that changed, joins them to the current link tables and upserts
    the films reached. A film's time never moves backwards, so a repeated
    micro-batch changes nothing.
    """
    prepare(spark)
    root = target or new_run_folder(spark, "stream-keys")
    store = CollectionStore(spark, f"{root}/collections")
    store.ensure("affected_films", _AFFECTED)
    tables = TableVersions(spark, f"{root}/state")
    kv = Keyed.of(load_catalog(spark, source_dir))
    latest = latest_per_entity(read_events(spark, events or events_path(source_dir)))

    def process(batch: DataFrame, epoch_id: int) -> None:
        # Read back in the job's own session, whose adaptive execution splits the credits of a much-credited person.
        changed = tables.read("changed", tables.write("changed", batch, partitions=None))
        reached = affected_films(kv, changed).select(F.col("fid").alias("id"), F.col("modified").alias("now"))
        before = store.read("affected_films").withColumnRenamed("last_change", "before")
        store.upsert("affected_films", reached.join(before, "id", "left").select("id", F.greatest("now", "before").alias("last_change")))

    _run(latest.writeStream.outputMode("update").foreachBatch(process),
         f"{root}/checkpoint", trigger)
    return store.read("affected_films")


_AFFECTED = schemas.T.StructType([
    schemas.T.StructField("id", schemas.T.StringType()),
    schemas.T.StructField("last_change", schemas.T.TimestampType()),
])

# Feed whose cursor decides lateness, per event entity.
LATE_FEED = {"film_work": "filmwork_fw", "person": "person", "genre": "genre"}


def late_labels(events: DataFrame, cursors: DataFrame) -> DataFrame:
    """``event_id, entity, entity_id, is_late`` for each event.

    Late: the change time is at or before the feed's cursor while the event
    arrived after it, so polling from the cursor never picks it up. Null when
    the change time is null. ``cursors`` is the small, complete cursor table.
    """
    feed_of = F.create_map(*[x for kv in LATE_FEED.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    joined = events.withColumn("feed", feed_of[F.col("entity")]).join(
        F.broadcast(cursors.select("feed", "cursor")), "feed", "left")
    late = F.when(F.col("modified").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce((F.col("modified") <= F.col("cursor")) & (F.col("arrived") > F.col("cursor")),
                   F.lit(False)))
    return joined.select("event_id", "entity", "entity_id", late.alias("is_late"))


def stream_late_change_labels(spark: SparkSession, source_dir: str, events: str | None = None,
                              target: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Late-arrival labels produced as events arrive; repeated deliveries dropped.

    An event may arrive, or be repeated, however late. So no watermark drops
    events or forgets their ids; the ids are kept in a store on disk, with
    copies in the checkpoint, and not in executor memory. The cursor table is read once, as a fixed table. Labels go to a parquet sink whose
    log, with the checkpoint, makes restarts exactly-once.
    """
    prepare(spark)
    root = target or new_run_folder(spark, "stream-late")
    cursors = complete_cursors(load_cursors(spark, source_dir))
    stream = read_events(spark, events or events_path(source_dir)).dropDuplicates(["event_id"])
    labels = late_labels(stream, cursors)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        _run(labels.writeStream.format("parquet").option("path", f"{root}/labels"),
             f"{root}/checkpoint", trigger)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    return spark.read.parquet(f"{root}/labels")
