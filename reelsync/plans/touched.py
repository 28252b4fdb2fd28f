"""Documents of given keys, whatever picked them: an event, a changed link, an old reject.

``outcomes`` says for each key what its document is today; ``publish`` writes
that into the collections. Keys and outcomes are saved in between, so selection
and writes see the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.documents_json import JSON_OPTIONS
from reelsync.functions.ids import is_uuid, uuid_bytes, uuid_text
from reelsync.plans.feeds import Keyed, documents_of
from reelsync.plans.sync import SyncTarget


def _gone(kv: Keyed, keys: DataFrame) -> DataFrame:
    """``collection, id`` of the keys that no source row has, or that are no UUIDs. Only ids move."""
    known = reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("collection"), uuid_bytes(key).alias("key"))
                                           for name, rows, key in (("movies", kv.films, "fid"), ("persons", kv.persons, "pid"),
                                                                   ("genres", kv.genres, "gid"))))
    usable = F.coalesce(is_uuid("id"), F.lit(False))
    missing = keys.where(usable).select("collection", uuid_bytes("id").alias("key")).join(known, ["collection", "key"], "left_anti")
    return missing.select("collection", uuid_text("key").alias("id")).unionByName(keys.where(~usable).select("collection", "id"))


def outcomes(kv: Keyed, keys: DataFrame, buckets: dict[str, int | None] | None = None) -> DataFrame:
    """``collection, id, outcome, reasons, record, document`` for distinct keys (``collection, id``).

    ``keys`` is saved. ``outcome`` is ``gone`` if the source has no such row, or the
    id is no UUID; ``rejected`` if the row is invalid; else ``written``. ``document``
    is the JSON text. ``buckets`` of collections bring documents together by their
    bucket, so that ``publish`` writes them where they are.
    """
    none, no_text = F.array().cast("array<string>"), F.lit(None).cast("string")
    found = [_gone(kv, keys).select("collection", "id", F.lit("gone").alias("outcome"), none.alias("reasons"),
                                    no_text.alias("record"), no_text.alias("document"))]
    for name, schema in schemas.DOCUMENT_SCHEMAS.items():
        docs, rejects = documents_of(kv, name, keys.where((F.col("collection") == name) & is_uuid("id")).select(F.col("id").alias("key")),
                                     buckets=(buckets or {}).get(name))
        found.append(docs.select(F.lit(name).alias("collection"), "id", F.lit("written").alias("outcome"), none.alias("reasons"),
                                 no_text.alias("record"), F.to_json(F.struct(*schema.names), JSON_OPTIONS).alias("document")))
        found.append(rejects.select("collection", "id", F.lit("rejected").alias("outcome"), "reasons", "record",
                                    no_text.alias("document")))
    return reduce(DataFrame.unionByName, found)


def publish(target: SyncTarget, found: DataFrame, delete: bool = False, tag: str | None = None, before_write=None,
            buckets: dict[str, int | None] | None = None) -> None:
    """Upsert the written documents of saved outcomes, and log the rejected records.

    With ``delete``, documents whose source row is gone are removed; those of
    rejected records stay. A ``tag`` names the work: a collection, or the rejects,
    that hold it already are passed over, so that it can be repeated after a stop.
    ``before_write`` is called with the name of each table before it is written,
    one after the other; without it, the collections are written at the same time.
    ``buckets`` are those that ``outcomes`` got.
    """
    target.ensure_collections()
    # A few rows: how many keys each collection has to write.
    touched = {row.collection for row in found.where("outcome != 'rejected'").groupBy("collection").count().collect()}

    def write(name: str) -> None:
        if before_write:
            before_write(name)
        mine, schema = found.where(F.col("collection") == name), schemas.DOCUMENT_SCHEMAS[name]
        docs = mine.where("outcome = 'written'").select(
            F.from_json("document", schema, {"dateFormat": "yyyy-MM-dd"}).alias("d")).select("d.*")
        target.store.upsert(name, docs, removed_keys=mine.where("outcome = 'gone'").select("id") if delete else None, tag=tag,
                            placed=(buckets or {}).get(name))

    names = [name for name in schemas.COLLECTIONS if name in touched]
    if before_write:
        for name in names:
            write(name)
        before_write("rejects")
    else:
        with ThreadPoolExecutor(max_workers=len(schemas.COLLECTIONS)) as pool:
            list(pool.map(write, names))
    target.write_rejects(found.where("outcome = 'rejected'"), tag)
