"""Repair of stored collections, deletions included.

Incremental feeds never delete, and miss what changes without a change time. A
repair compares every stored document with the one that the source gives today
and writes only those that differ.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.documents_json import JSON_OPTIONS
from reelsync.functions.ids import canonical_uuid, uuid_bytes, uuid_text
from reelsync.functions.stored_json import comparable_document, read_document
from reelsync.operators.validation import GENRE_DOCUMENT_RULES, split_valid
from reelsync.plans.catalog import rebuild_genres_documents, rebuild_movies_documents, rebuild_persons_documents
from reelsync.plans.feeds import GENRE_COLUMNS, Keyed
from reelsync.plans.sync import _start, _target
from reelsync.sources.tables import read_table


def expected_collections(kv: Keyed) -> tuple[dict[str, DataFrame], DataFrame]:
    """The documents of each collection as the source gives them today, and the records that it refuses."""
    movies, movie_rejects = rebuild_movies_documents(kv, keyed=True)
    persons, person_rejects = rebuild_persons_documents(kv, keyed=True)
    genre_rejects = split_valid(kv.genres, GENRE_DOCUMENT_RULES, "genres", GENRE_COLUMNS)[1]
    return ({"movies": movies, "persons": persons, "genres": rebuild_genres_documents(kv)},
            movie_rejects.unionByName(person_rejects).unionByName(genre_rejects))


def differences(stored: DataFrame, expected: DataFrame, collection: str) -> DataFrame:
    """``collection, id, action, doc_id, document`` for each document to write.

    ``stored`` has ``doc_id`` and ``body``; ids match as UUIDs. ``action`` is
    ``index`` where a document is absent, unreadable or different, and ``delete``
    where the source gives none. ``doc_id`` is the stored spelling, null if
    absent, and ``document`` the JSON text to write. Equal documents give no row.
    ``expected`` may bring its ids as bytes in ``key``; then it does not move.
    """
    schema = schemas.DOCUMENT_SCHEMAS[collection]
    built = expected.select("key" if "key" in expected.columns else uuid_bytes(canonical_uuid("id")).alias("key"), F.struct(*schema.names).alias("expected")).where("key is not null")
    found = stored.select(uuid_bytes(canonical_uuid("doc_id")).alias("key"), "doc_id", read_document(schema).alias("found"))
    same = F.coalesce(F.col("found") == comparable_document("expected", schema), F.lit(False))
    return (found.join(built, "key", "full_outer").where(F.col("expected").isNull() | ~same)
            .select(F.lit(collection).alias("collection"), F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(uuid_text("key")).alias("id"),
                    F.when(F.col("expected").isNull(), "delete").otherwise("index").alias("action"), "doc_id",
                    F.when(F.col("expected").isNotNull(), F.to_json("expected", JSON_OPTIONS)).alias("document")))


def repair_collections(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bring the three stored collections in line with the source; returns ``collection, id, action``.

    A target that has no stored collections yet starts from ``indexed_doc``. Only
    documents that differ are written, each collection as a new version, and one
    without differences gets none. Invalid source records go to rejects, and their
    stored documents are deleted. If a run stops half way, the next one finds what
    is left to do.
    """
    kv, _ = _start(spark, source_dir)
    t = _target(spark, target, "repair")
    expected, rejects = expected_collections(kv)
    indexed = read_table(spark, source_dir, "indexed_doc")
    for name in schemas.COLLECTIONS:
        if not t.store.exists(f"stored_{name}"):
            t.store.replace(f"stored_{name}", indexed.where(F.col("collection") == name).select("doc_id", "body"), key="doc_id")
    found = reduce(DataFrame.unionByName, (differences(t.store.read(f"stored_{name}"), docs, name)
                                           for name, docs in expected.items()))
    version = t.tables.write("repairs", found, partitions=None)
    repairs = t.tables.read("repairs", version)

    def write(name: str) -> None:
        changed = repairs.where(F.col("collection") == name)
        t.store.upsert(f"stored_{name}", changed.where("action = 'index'").select(
            F.col("id").alias("doc_id"), F.col("document").alias("body")).dropDuplicates(["doc_id"]), key="doc_id",
            removed_keys=changed.where("doc_id is not null").select("doc_id"))

    touched = [row.collection for row in repairs.select("collection").distinct().collect()]
    with ThreadPoolExecutor(max_workers=len(schemas.COLLECTIONS)) as pool:
        list(pool.map(write, touched))
    t.write_rejects(rejects)
    return repairs.select("collection", "id", "action").distinct()
