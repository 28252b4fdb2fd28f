"""Export jobs: ordered feeds, delivery batches, bulk-load text, JSON documents,
and upsert of serialized documents into a stored collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.cursors import cursor_texts
from reelsync.functions.documents_json import bulk_action, document_json
from reelsync.operators import batches, changes
from reelsync.operators.delivery import deliver
from reelsync.operators.store import CollectionStore
from reelsync.plans.catalog import (rebuild_genres_documents, rebuild_movies_documents,
                                    rebuild_persons_documents)
from reelsync.plans.feeds import movies_by_film
from reelsync.plans.sync import _start, _target
from reelsync.session import new_run_folder, prepare
from reelsync.sources.tables import load_cursors, read_table

BATCH_SIZE = 100


def _film_feed_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    films = read_table(spark, source_dir, "film_work")
    cur = cursor_texts(load_cursors(spark, source_dir))["filmwork_fw"]
    changed = changes.changed_since(films, cur).select("id", "modified")
    return batches.global_rank(changed, ["modified", "id"])


def order_by_change_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed films in delivery order: 1-based position by modified, then id."""
    return _film_feed_ranked(spark, source_dir).select("id", "modified", "position")


def assign_batches(spark: SparkSession, source_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """The film feed cut into batches of at most ``size`` rows, in change order."""
    ranked = _film_feed_ranked(spark, source_dir)
    return batches.assign_batches(ranked, size).select("id", "modified", "batch")


def batch_high_water_mark(spark: SparkSession, source_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Per delivery batch of the film feed: rows, saved cursor, first and last id."""
    ranked = batches.assign_batches(_film_feed_ranked(spark, source_dir), size)
    return batches.batch_high_water_marks(ranked).select(
        "batch", "rows", "high_water", "first_id", "last_id")


def bulk_lines(docs: DataFrame, collection: str) -> DataFrame:
    """``id, action, body`` per document of a collection."""
    schema = schemas.DOCUMENT_SCHEMAS[collection]
    return docs.select("id", bulk_action(collection).alias("action"),
                       document_json(schema).alias("body"))


def write_bulk_text(lines: DataFrame, folder: str) -> None:
    """Newline-delimited bulk text: each row is its action line and body line,
    so the two lines of a pair always land in the same file."""
    lines.select(F.concat_ws("\n", "action", "body").alias("value")).write.text(folder)


def bulk_action_lines(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bulk-load export of the changed-film documents, written as NDJSON text."""
    kv, saved = _start(spark, source_dir)
    out = movies_by_film(kv, cursor_texts(saved)["filmwork_fw"])
    lines = bulk_lines(out.documents, "movies").checkpoint(eager=True)
    folder = target or new_run_folder(spark, "bulk")
    write_bulk_text(lines, f"{folder}/movies")
    return lines


def bulk_delivery_report(spark: SparkSession, source_dir: str, transport_factory, target: str | None = None,
                         size: int = BATCH_SIZE) -> DataFrame:
    """Deliver the changed-film export in parallel batches; return refused items.

    ``transport_factory`` makes the transport of each task, for example
    ``lambda: HttpBulkTransport("http://search:9200")``.

    The report is written once and read back, since every evaluation of the
    delivery plan would send the documents again.
    """
    kv, saved = _start(spark, source_dir)
    out = movies_by_film(kv, cursor_texts(saved)["filmwork_fw"])
    lines = bulk_lines(out.documents, "movies").withColumn("collection", F.lit("movies"))
    folder = target or new_run_folder(spark, "delivery")
    deliver(lines, transport_factory, size).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def serialize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the three rebuilt collections as JSON text, nulls kept."""
    kv, _ = _start(spark, source_dir)
    movies, _ = rebuild_movies_documents(kv)
    persons, _ = rebuild_persons_documents(kv)
    genres = rebuild_genres_documents(kv)
    parts = [(movies, "movies"), (genres, "genres"), (persons, "persons")]
    out = None
    for docs, name in parts:
        j = docs.select(F.lit(name).alias("collection"), "id",
                        document_json(schemas.DOCUMENT_SCHEMAS[name]).alias("json"))
        out = j if out is None else out.unionByName(j)
    return out


def upsert_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Upsert changed-film documents into the stored movies collection by id.

    The stored collection (``indexed_doc`` rows of ``movies``) is loaded as a
    version of a body store; the delta replaces whole bodies by id, untouched
    documents keep their body even when unreadable, and nothing is deleted.
    """
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "upsert")
    store = CollectionStore(spark, f"{t.root}/collections")
    stored = (read_table(spark, source_dir, "indexed_doc")
              .where(F.col("collection") == "movies").select("doc_id", "body"))
    store.replace("movie_bodies", stored, key="doc_id")
    delta = movies_by_film(kv, cursor_texts(saved)["filmwork_fw"]).documents.select(
        F.col("id").alias("doc_id"), document_json(schemas.MOVIE_DOCUMENT).alias("body"))
    version = store.upsert("movie_bodies", delta, key="doc_id")
    written = store.read_written("movie_bodies", version).select("doc_id").withColumn("replaced", F.lit(True))
    return (store.read("movie_bodies", version).join(written, "doc_id", "left")
            .select("doc_id", "body", F.coalesce("replaced", F.lit(False)).alias("replaced")))
