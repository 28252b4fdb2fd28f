"""Sync jobs: run feeds against a folder of source tables and publish results.

Every job reads one catalog snapshot, runs its feeds as DataFrame plans and
writes, in this order: documents (upsert by id into versioned collections),
rejects, and only then the new cursors. A crash before the cursor write makes
the next run select the same rows again, which is harmless because upserts
replace whole documents by id. Cursors are committed once per cycle, after the
whole delta is written, so rows sharing one timestamp are never split across
a crash.

Outputs go to ``target`` (a folder on shared storage) or, by default, to a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.cursors import cursor_literal, cursor_texts
from reelsync.functions.ids import uuid_bytes, uuid_text
from reelsync.operators.store import CollectionStore, TableVersions
from reelsync.plans.feeds import (FeedOutput, Keyed, documents_of, merge_film_feeds_changed_only, run_feed,
                                  saved_documents)
from reelsync.session import new_run_folder, prepare, shared_root
from reelsync.sources.tables import load_catalog, load_cursors


@dataclass
class SyncTarget:
    """Where a sync writes: collections, rejects and cursor versions."""

    spark: SparkSession
    root: str

    @property
    def store(self) -> CollectionStore:
        return CollectionStore(self.spark, f"{self.root}/collections")

    @property
    def tables(self) -> TableVersions:
        return TableVersions(self.spark, f"{self.root}/state")

    def ensure_collections(self) -> dict[str, bool]:
        return {name: self.store.ensure(name, schema)
                for name, schema in schemas.DOCUMENT_SCHEMAS.items()}

    def saved_cursors(self, fallback: DataFrame | None = None) -> DataFrame | None:
        """The cursors saved here, and those of ``fallback`` for feeds that have none here."""
        if self.tables.version("cursors") is None:
            return fallback
        saved = self.tables.read("cursors")
        return saved if fallback is None else saved.unionByName(fallback.select("feed", "cursor").join(saved, "feed", "left_anti"))

    def write_rejects(self, rejects: DataFrame, tag: str | None = None) -> int:
        return self.tables.write("rejects", rejects.select(
            [F.col(f.name) for f in schemas.REJECT.fields]), partitions=None, tag=tag)

    def rejects(self) -> DataFrame:
        return self.tables.read_all("rejects", schemas.REJECT)

    def write_cursors(self, cursors: DataFrame) -> int:
        """Save the cursors of some feeds; those of all others stay."""
        cursors = cursors.select("feed", "cursor")
        if self.tables.version("cursors") is not None:
            cursors = cursors.unionByName(self.tables.read("cursors").join(cursors, "feed", "left_anti"))
        return self.tables.write("cursors", cursors)


def _target(spark: SparkSession, target: str | None, name: str) -> SyncTarget:
    return SyncTarget(spark, target or new_run_folder(spark, name))


def _start(spark: SparkSession, source_dir: str):
    prepare(spark)
    shared_root(spark)  # selections are saved there
    kv = Keyed.of(load_catalog(spark, source_dir))
    saved = load_cursors(spark, source_dir)
    return kv, saved


def new_cursor_rows(spark: SparkSession, old: dict[str, str],
                    selections: dict[str, DataFrame]) -> DataFrame:
    """Cursor table after a cycle: greatest(old cursor, max change time selected).

    ``selections`` maps a feed to its ``(key, change_time)`` selection. All
    feeds are folded into one aggregation job; a feed that selected nothing
    (or only null times) keeps its cursor, and no cursor moves backwards.
    """
    parts = [sel.select(F.lit(feed).alias("feed"), F.col("change_time"))
             for feed, sel in selections.items()]
    seen = parts[0]
    for p in parts[1:]:
        seen = seen.unionByName(p)
    latest = seen.groupBy("feed").agg(F.max("change_time").alias("latest"))
    olds = spark.createDataFrame(list(old.items()), "feed string, old_text string") \
        .withColumn("old", F.col("old_text").cast("timestamp"))
    return (olds.join(F.broadcast(latest), "feed", "left")
            .select("feed", F.greatest("old", "latest").alias("cursor"), "old"))


def publish_feed(target: SyncTarget, kv: Keyed, out: FeedOutput, old: dict[str, str], mode: str = "complete") -> DataFrame:
    """Write one feed's documents, then rejects, then its cursor; return the delta.

    The selection is saved first. Documents, rejects and the cursor all come from
    it: the source is filtered once, and a row that changes while the documents
    are built is picked up by the next run.
    """
    target.ensure_collections()
    selection = out.selection.select("key", "change_time").checkpoint()
    buckets = kv.buckets_in(target.store, out.collection)
    docs, rejects = saved_documents(kv, out.feed, selection, old[out.feed], mode, buckets)
    version = target.store.upsert(out.collection, docs, placed=buckets)
    target.write_rejects(rejects)
    cursors = new_cursor_rows(target.spark, old, {out.feed: selection})
    target.write_cursors(cursors.select("feed", "cursor"))
    return target.store.read_written(out.collection, version)


def _feed_job(spark, source_dir, feed, mode="complete", target=None) -> DataFrame:
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, feed)
    old = cursor_texts(t.saved_cursors(saved))
    return publish_feed(t, kv, run_feed(kv, feed, old[feed], mode), old, mode)


def sync_movies_by_film(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Documents for films changed since the ``filmwork_fw`` cursor, from all their links."""
    return _feed_job(spark, source_dir, "filmwork_fw", target=target)


def sync_movies_by_person(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Complete documents for films crediting a person changed since ``filmwork_p``."""
    return _feed_job(spark, source_dir, "filmwork_p", target=target)


def sync_movies_by_person_changed_only(spark: SparkSession, source_dir: str,
                                       target: str | None = None) -> DataFrame:
    """Person feed in changed-only mode: cast arrays hold only the changed persons."""
    return _feed_job(spark, source_dir, "filmwork_p", "changed_only", target)


def sync_movies_by_genre(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Complete documents for films linked to a genre changed since ``filmwork_g``."""
    return _feed_job(spark, source_dir, "filmwork_g", target=target)


def sync_movies_by_genre_changed_only(spark: SparkSession, source_dir: str,
                                      target: str | None = None) -> DataFrame:
    """Genre feed in changed-only mode: the genre array holds only changed genres."""
    return _feed_job(spark, source_dir, "filmwork_g", "changed_only", target)


def sync_genres(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Genre documents for genres changed since the ``genre`` cursor."""
    return _feed_job(spark, source_dir, "genre", target=target)


def sync_persons(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Person documents for persons changed, or newly credited, since the ``person`` cursor."""
    return _feed_job(spark, source_dir, "person", target=target)


# ------------------------------------------------------------------ cycles

FILM_FEEDS = ("filmwork_fw", "filmwork_g", "filmwork_p")


@dataclass
class CycleResult:
    cursors: DataFrame        # feed, old_cursor, new_cursor, selected
    versions: dict[str, int]  # collection -> version written


def feed_selections(kv: Keyed, old: dict[str, str]) -> dict[str, FeedOutput]:
    return {feed: run_feed(kv, feed, old[feed]) for feed in schemas.FEEDS}


def saved_selection(spark: SparkSession, outs: dict[str, FeedOutput], old: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """What the feeds select now, saved before anything is built: ``feed, key, latest`` for each key, and
    ``feed, old_cursor, new_cursor, selected`` for each feed."""
    # Keys are UUIDs, which move as bytes; only a genre's may be any text.
    parts = [out.selection.select(F.lit(feed).alias("feed"), (F.col("key").cast("binary") if feed == "genre" else uuid_bytes("key")).alias("key"),
                                  "change_time") for feed, out in outs.items()]
    picked = parts[0]
    for part in parts[1:]:
        picked = picked.unionByName(part)
    text = F.when(F.col("feed") == "genre", F.col("key").cast("string")).otherwise(uuid_text("key"))
    keys = picked.groupBy("feed", "key").agg(F.max("change_time").alias("latest")).withColumn("key", text).checkpoint()
    seen = keys.groupBy("feed").agg(F.max("latest").alias("latest"), F.count("key").alias("selected"))
    olds = spark.createDataFrame(list(old.items()), "feed string, old_text string").select(
        "feed", F.col("old_text").cast("timestamp").alias("old"))
    return keys, (olds.join(seen, "feed", "left").select(
        "feed", F.col("old").alias("old_cursor"), F.greatest("old", "latest").alias("new_cursor"),
        F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected")).checkpoint())


def film_keys(keys: DataFrame) -> DataFrame:
    """The films that any feed of a saved selection picked, each once, and saved since they are used several times."""
    return keys.where(F.col("feed").isin(*FILM_FEEDS)).select(uuid_bytes("key").alias("key")).distinct().select(uuid_text("key").alias("key")).checkpoint()


def run_cycle(spark: SparkSession, kv: Keyed, target: SyncTarget, old: dict[str, str],
              mode: str = "complete") -> CycleResult:
    """One pass of all five feeds into all three collections.

    ``complete`` mode builds every selected film once, from all its links.
    ``changed_only`` applies the three film feeds' partial documents with the
    last feed winning. Writes collections, then rejects, then cursors.
    """
    target.ensure_collections()
    outs = feed_selections(kv, old)
    keys, table = saved_selection(spark, outs, old)
    if not table.where("selected > 0").take(1):
        return CycleResult(table, {name: target.store.version(name) for name in schemas.COLLECTIONS})
    buckets = {name: kv.buckets_in(target.store, name) for name in schemas.COLLECTIONS}
    persons, person_rejects = documents_of(kv, "persons", keys.where("feed = 'person'"), buckets=buckets["persons"])
    genres, genre_rejects = documents_of(kv, "genres", keys.where("feed = 'genre'"))
    if mode == "complete":
        movies, movie_rejects = documents_of(kv, "movies", film_keys(keys), buckets=buckets["movies"])
    else:
        movies, movie_rejects = merge_film_feeds_changed_only(kv, old, keys, buckets["movies"])
    # The three collections are independent: their upserts run as concurrent
    # Spark jobs, and the cycle moves on only when all of them are published.
    deltas = {"movies": movies, "genres": genres, "persons": persons}
    with ThreadPoolExecutor(max_workers=len(deltas)) as pool:
        futures = {name: pool.submit(target.store.upsert, name, d, placed=buckets[name]) for name, d in deltas.items()}
        versions = {name: f.result() for name, f in futures.items()}
    rejects = movie_rejects.unionByName(genre_rejects).unionByName(person_rejects)
    # Rejects and the cycle report (old and new cursors, counts) are written
    # together; the cursor table itself is written last.
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(target.write_rejects, rejects),
                pool.submit(target.tables.write, "cycle_report", table)]
        for f in done:
            f.result()
    report = target.tables.read("cycle_report")
    target.write_cursors(report.select("feed", F.col("new_cursor").alias("cursor")))
    return CycleResult(report, versions)


def sync_cycle(spark: SparkSession, source_dir: str, target: str | None = None,
               mode: str = "complete") -> DataFrame:
    """One sync cycle; returns ``feed, old_cursor, new_cursor, selected``."""
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "cycle")
    old = cursor_texts(t.saved_cursors(saved))
    return run_cycle(spark, kv, t, old, mode).cursors


def advance_feed_cursors(spark: SparkSession, source_dir: str,
                         target: str | None = None) -> DataFrame:
    """The five cursors after one cycle, persisted as a new cursor version."""
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "cursors")
    old = cursor_texts(t.saved_cursors(saved))
    cursors = run_cycle(spark, kv, t, old).cursors
    return cursors.select("feed", F.col("new_cursor").alias("cursor"))


def initial_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """First cycle from empty state: every feed from the default cursor.

    Returns per collection the documents written and the selected records
    refused.
    """
    kv, _ = _start(spark, source_dir)
    t = _target(spark, target, "initial-load")
    old = {f: schemas.DEFAULT_CURSOR_TEXT for f in schemas.FEEDS}
    res = run_cycle(spark, kv, t, old)
    docs = None
    for name, version in res.versions.items():
        c = t.store.read(name, version).select(F.lit(name).alias("collection"))
        docs = c if docs is None else docs.unionByName(c)
    doc_counts = docs.groupBy("collection").agg(F.count(F.lit(1)).alias("documents"))
    rej_counts = (t.rejects().groupBy("collection")
                  .agg(F.countDistinct("id").alias("rejects")))
    names = spark.createDataFrame([(c,) for c in schemas.COLLECTIONS], "collection string")
    return (names.join(doc_counts, "collection", "left").join(rej_counts, "collection", "left")
            .select("collection",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects")))


def sync_service(spark: SparkSession, source_dir: str, target: str | None = None,
                 pause_seconds: float = 5.0, max_cycles: int | None = None) -> DataFrame:
    """Run cycles with a pause between them until one selects nothing.

    Each cycle starts from the cursors the previous one saved. Returns
    ``feed, cursor, cycles``. ``max_cycles`` bounds the loop when the source
    keeps changing.
    """
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "service")
    cycles = 0
    while True:
        old = cursor_texts(t.saved_cursors(saved))
        res = run_cycle(spark, kv, t, old)
        cycles += 1
        picked = res.cursors.agg(F.sum("selected")).first()[0] or 0
        if picked == 0 or (max_cycles is not None and cycles >= max_cycles):
            break
        time.sleep(pause_seconds)
    return res.cursors.select(
        "feed", F.col("new_cursor").alias("cursor"), F.lit(cycles).cast("int").alias("cycles"))


def merge_film_feeds_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """One cycle's movies: films of the three film feeds, each built once and complete."""
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "merge")
    old = cursor_texts(t.saved_cursors(saved))
    t.ensure_collections()
    keys, picked = saved_selection(spark, {f: run_feed(kv, f, old[f]) for f in FILM_FEEDS}, old)
    buckets = kv.buckets_in(t.store, "movies")
    docs, rejects = documents_of(kv, "movies", film_keys(keys), buckets=buckets)
    version = t.store.upsert("movies", docs, placed=buckets)
    t.write_rejects(rejects)
    t.write_cursors(picked.select("feed", F.col("new_cursor").alias("cursor")))
    return t.store.read_written("movies", version)


def merge_film_feeds_changed_only_job(spark: SparkSession, source_dir: str,
                                      target: str | None = None) -> DataFrame:
    """One cycle's movies as per-feed documents applied film, genre, person."""
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "merge-changed-only")
    old = cursor_texts(t.saved_cursors(saved))
    t.ensure_collections()
    outs = {f: run_feed(kv, f, old[f], "changed_only") for f in FILM_FEEDS}
    keys, picked = saved_selection(spark, outs, old)
    buckets = kv.buckets_in(t.store, "movies")
    docs, rejects = merge_film_feeds_changed_only(kv, old, keys, buckets)
    version = t.store.upsert("movies", docs, placed=buckets)
    t.write_rejects(rejects)
    t.write_cursors(picked.select("feed", F.col("new_cursor").alias("cursor")))
    return t.store.read_written("movies", version)


def cycle_rejects(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The rejects table written by one cycle."""
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "rejects")
    old = cursor_texts(t.saved_cursors(saved))
    before = t.tables.version("rejects")
    run_cycle(spark, kv, t, old)
    after = t.tables.version("rejects")
    return t.tables.read("rejects", after) if after != before else t.rejects().limit(0)


def sync_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: cursor, entities pending now, and their change-time range."""
    kv, saved = _start(spark, source_dir)
    old = cursor_texts(saved)
    parts = None
    for feed in schemas.FEEDS:
        sel = run_feed(kv, feed, old[feed]).selection
        first = F.col("oldest") if "oldest" in sel.columns else F.col("change_time")
        p = sel.select(F.lit(feed).alias("feed"), "key", "change_time", first.alias("first"))
        parts = p if parts is None else parts.unionByName(p)
    # Counted in two steps, which spreads the keys of one large feed.
    keys = parts.groupBy("feed", "key").agg(F.min("first").alias("first"), F.max("change_time").alias("last"))
    stats = keys.groupBy("feed").agg(F.count("key").alias("pending"), F.min("first").alias("oldest"),
                                     F.max("last").alias("newest"))
    olds = spark.createDataFrame(list(old.items()), "feed string, t string") \
        .select("feed", F.col("t").cast("timestamp").alias("cursor"))
    return (olds.join(F.broadcast(stats), "feed", "left")
            .select("feed", "cursor", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
                    "oldest", "newest"))


__all__ = [
    "SyncTarget", "advance_feed_cursors", "cycle_rejects", "initial_load",
    "merge_film_feeds_job", "merge_film_feeds_changed_only_job", "new_cursor_rows",
    "publish_feed", "run_cycle", "sync_cycle", "sync_genres", "sync_lag_report",
    "sync_movies_by_film", "sync_movies_by_genre", "sync_movies_by_genre_changed_only",
    "sync_movies_by_person", "sync_movies_by_person_changed_only", "sync_persons",
    "sync_service", "cursor_literal",
]
