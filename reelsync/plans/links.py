"""Sync of films and persons whose links changed.

A credit or genre link that is removed, or added without a time, changes documents
but no change time. So each cycle saves a fingerprint of what the links put into
every document, and the next one compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.operators import documents
from reelsync.operators.validation import FILM_DOCUMENT_RULES, split_valid
from reelsync.plans.catalog import rebuild_persons_documents
from reelsync.plans.feeds import FILM_COLUMNS, Keyed
from reelsync.plans.sync import SyncTarget
from reelsync.plans.touched import outcomes, publish
from reelsync.session import prepare
from reelsync.sources.tables import Catalog

LINKED_FIELDS = {"movies": ("actors", "actors_names", "director", "genre", "writers", "writers_names"),
                 "persons": ("film_ids", "role")}
STATE = "link_state"


def link_state(kv: Keyed) -> DataFrame:
    """``collection, id, prints``: a hash of each linked field of every document, without the empty ones.

    Arrays of documents are distinct and sorted, so neither the order of links nor
    repeated ones matter, nor those to missing films, persons or genres.
    """
    def prints(docs: DataFrame, name: str) -> DataFrame:
        hashes = [F.when(F.size(field) > 0, F.struct(F.lit(field).alias("field"), F.xxhash64(F.to_json(field)).alias("print")))
                  for field in LINKED_FIELDS[name]]
        return docs.select(F.lit(name).alias("collection"), "id", F.array_compact(F.array(*hashes)).alias("prints"))

    # The films' own texts are no part of the state, so they need not move.
    films = split_valid(kv.films, FILM_DOCUMENT_RULES, "movies", FILM_COLUMNS)[0]
    bare = documents.film_payload(films).select("fid", *[F.lit(None).cast(kind).alias(name)
                                                         for name, kind in documents.film_payload(films).dtypes if name != "fid"])
    movies = documents.build_movies(bare, kv.credits, kv.persons, kv.links, kv.genres, restrict=False)
    return prints(movies, "movies").unionByName(prints(rebuild_persons_documents(kv)[0], "persons"))


def changed_fields(before: DataFrame, now: DataFrame) -> DataFrame:
    """``collection, id, fields`` for documents of ``now`` with a linked field that ``before`` has not, or has otherwise.

    A document that is new counts as one that had no links.
    """
    old, new = F.coalesce("old", F.array()), F.col("prints")
    differ = F.concat(F.array_except(old, new), F.array_except(new, old))
    fields = F.array_sort(F.array_distinct(F.transform(differ, lambda one: one["field"])))
    return (now.join(before.withColumnRenamed("prints", "old"), ["collection", "id"], "left")
            .select("collection", "id", fields.alias("fields")).where(F.size("fields") > 0))


def sync_changed_links(spark: SparkSession, catalog: Catalog, target: str) -> DataFrame:
    """Write the films and persons whose links changed since the last run on ``target``.

    Returns ``collection, id, fields, document``: the fields that differ, and the
    whole document as JSON. All other documents, and the feed cursors, stay. The
    state of the links is saved last, so a run that stops is simply repeated. The
    first run writes every document that has links.
    """
    prepare(spark)
    kv, t = Keyed.of(catalog), SyncTarget(spark, target)
    now = link_state(kv).checkpoint()
    before = t.tables.read(STATE) if t.tables.version(STATE) else now.limit(0)
    changed = changed_fields(before, now).checkpoint()
    found = outcomes(kv, changed.select("collection", "id")).checkpoint()
    publish(t, found)
    t.tables.write(STATE, now, partitions=None)
    return changed.join(found, ["collection", "id"]).select("collection", "id", "fields", "document")
