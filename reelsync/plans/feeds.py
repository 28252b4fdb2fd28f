"""The five change feeds as DataFrame plans.

Each feed returns a ``FeedOutput``: the entities it selected with their
change times (the cursor moves to their maximum), the valid documents it
builds, and the selected records that validation refused.

Film feeds come in two modes. ``complete`` (the default) rebuilds every
affected film from all of its links. ``changed_only`` reproduces the
document a naive per-feed query gives: the person feed's cast arrays hold
only the changed persons and the genre feed's genre array only the changed
genres. That mode exists to compare against, not to publish, since writing
such a document erases the rest of a film's cast or genres.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.cursors import cursor_literal
from reelsync.functions.ids import uuid_bytes
from reelsync.operators import changes, documents, keys
from reelsync.operators.store import CollectionStore
from reelsync.operators.validation import (FILM_DOCUMENT_RULES, GENRE_DOCUMENT_RULES,
                                           PERSON_DOCUMENT_RULES, split_valid)
from reelsync.sources.tables import Catalog

FILM_COLUMNS = [f.name for f in schemas.FILM_WORK.fields]
PERSON_COLUMNS = [f.name for f in schemas.PERSON.fields]
GENRE_COLUMNS = [f.name for f in schemas.GENRE.fields]

MODES = ("complete", "changed_only")

#: Keys that are sent to all tasks at most, about 50 MB. They are counted first.
MOST_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class Keyed:
    """Keyed views of one catalog snapshot (see ``operators.keys``)."""

    films: DataFrame
    persons: DataFrame
    genres: DataFrame
    credits: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, catalog: Catalog) -> "Keyed":
        return cls(keys.films(catalog), keys.persons(catalog), keys.genres(catalog),
                   keys.credits(catalog), keys.genre_links(catalog))

    def buckets_in(self, store: CollectionStore, collection: str) -> int | None:
        """The buckets that documents of films or persons go to; genres are few and have none."""
        sources = {"movies": [self.films, self.persons, self.genres, self.credits, self.links], "persons": [self.persons, self.credits]}
        return store.bucket_count(collection, sources[collection]) if collection in sources else None


@dataclass(frozen=True)
class FeedOutput:
    feed: str
    collection: str
    selection: DataFrame   # key, change_time: one row per selected entity
    documents: DataFrame   # valid documents, collection schema
    rejects: DataFrame     # REJECT schema


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def build_movies_for(kv: Keyed, films: DataFrame, *, cast_persons=None,
                     link_genres=None) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) for the given film rows (keyed, unique by ``fid``)."""
    valid, rejects = split_valid(films, FILM_DOCUMENT_RULES, "movies", FILM_COLUMNS)
    docs = documents.build_movies(documents.film_payload(valid), kv.credits, kv.persons,
                                  kv.links, kv.genres, cast_persons=cast_persons,
                                  link_genres=link_genres)
    return docs, rejects


def documents_of(kv: Keyed, collection: str, keys: DataFrame, *, cast_persons=None,
                 link_genres=None, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of the entities with the given distinct ``key`` values.

    ``keys`` is saved, so that counting it is cheap. Where the keys are few they
    go to all tasks, and no link moves unless it belongs to one of them. Many keys
    are matched where each film is put together. For films, a column ``only`` of
    ``keys`` can ask for partial documents (see ``assemble_movies``). ``buckets`` brings
    films and persons together by their bucket (``Keyed.buckets_in``).
    """
    few = keys.count() <= MOST_BROADCAST_KEYS

    def wanted(name: str) -> DataFrame:
        renamed = keys.withColumnRenamed("key", name).select(name, *[c for c in keys.columns if c == "only"])
        return F.broadcast(renamed) if few else renamed

    if collection == "movies":
        # Many keys move as bytes to meet the refused films.
        picked = (kv.films.join(wanted("fid"), "fid", "left_semi") if few else
                  documents.restrict_to_keys(kv.films.withColumn("fid", uuid_bytes("fid")), wanted("fid")))
        films, rejects = split_valid(picked, FILM_DOCUMENT_RULES, "movies", FILM_COLUMNS)
        if not few:
            films = split_valid(kv.films, FILM_DOCUMENT_RULES, "movies", FILM_COLUMNS)[0]
        return documents.build_movies(documents.film_payload(films), kv.credits, kv.persons, kv.links, kv.genres,
                                      cast_persons=cast_persons, link_genres=link_genres, restrict=wanted("fid") if few else False,
                                      wanted=None if few else wanted("fid"), buckets=buckets), rejects
    if collection == "persons":
        persons, rejects = split_valid(kv.persons.join(wanted("pid"), "pid", "left_semi"), PERSON_DOCUMENT_RULES, "persons",
                                       PERSON_COLUMNS)
        # Many keys are joined to the sums, since joining them to the credits would gather those of each person.
        credits = kv.credits.join(wanted("pid"), "pid", "left_semi") if few else kv.credits
        return documents.build_persons(persons, credits, buckets), rejects
    keyed = kv.genres.withColumn("key", F.coalesce("gid", F.lower("id")))
    genres, rejects = split_valid(keyed.join(wanted("key"), "key", "left_semi"), GENRE_DOCUMENT_RULES, "genres", GENRE_COLUMNS)
    return documents.build_genres(genres), rejects


def saved_documents(kv: Keyed, feed: str, keys: DataFrame, cursor_text: str, mode: str = "complete",
                    buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of a feed for the keys that it selected before."""
    changed_only = mode == "changed_only"
    return documents_of(
        kv, {"genre": "genres", "person": "persons"}.get(feed, "movies"), keys,
        cast_persons=changes.changed_since(kv.persons, cursor_text) if changed_only and feed == "filmwork_p" else None,
        link_genres=changes.changed_since(kv.genres, cursor_text) if changed_only and feed == "filmwork_g" else None, buckets=buckets)


def movies_by_film(kv: Keyed, cursor_text: str) -> FeedOutput:
    """Feed ``filmwork_fw``: films changed since the cursor, built from all links."""
    selected = changes.changed_since(kv.films, cursor_text).where(F.col("fid").isNotNull())
    docs, rejects = build_movies_for(kv, selected)
    selection = selected.select(F.col("fid").alias("key"), F.col("modified").alias("change_time"))
    return FeedOutput("filmwork_fw", "movies", selection, docs, rejects)


def _films_reached(kv: Keyed, reached: DataFrame) -> DataFrame:
    return kv.films.join(reached.select("fid"), "fid", "left_semi")


def movies_by_person(kv: Keyed, cursor_text: str, mode: str = "complete") -> FeedOutput:
    """Feed ``filmwork_p``: existing films crediting a person changed since the cursor."""
    _check_mode(mode)
    reached = changes.films_of_changed_persons(kv.films, kv.credits, kv.persons, cursor_text)
    cast_persons = (changes.changed_since(kv.persons, cursor_text)
                    if mode == "changed_only" else None)
    docs, rejects = build_movies_for(kv, _films_reached(kv, reached), cast_persons=cast_persons)
    selection = reached.select(F.col("fid").alias("key"), F.col("modified").alias("change_time"), "oldest")
    return FeedOutput("filmwork_p", "movies", selection, docs, rejects)


def movies_by_genre(kv: Keyed, cursor_text: str, mode: str = "complete") -> FeedOutput:
    """Feed ``filmwork_g``: existing films linked to a genre changed since the cursor."""
    _check_mode(mode)
    reached = changes.films_of_changed_genres(kv.films, kv.links, kv.genres, cursor_text)
    link_genres = (changes.changed_since(kv.genres, cursor_text)
                   if mode == "changed_only" else None)
    docs, rejects = build_movies_for(kv, _films_reached(kv, reached), link_genres=link_genres)
    selection = reached.select(F.col("fid").alias("key"), F.col("modified").alias("change_time"), "oldest")
    return FeedOutput("filmwork_g", "movies", selection, docs, rejects)


def genres_changed(kv: Keyed, cursor_text: str) -> FeedOutput:
    """Feed ``genre``: genres changed since the cursor, used by a film or not."""
    selected = changes.changed_since(kv.genres, cursor_text)
    valid, rejects = split_valid(selected, GENRE_DOCUMENT_RULES, "genres", GENRE_COLUMNS)
    docs = documents.build_genres(valid.where(F.col("id").isNotNull()))
    selection = selected.select(F.coalesce("gid", F.lower("id")).alias("key"),
                                F.col("modified").alias("change_time"))
    return FeedOutput("genre", "genres", selection, docs, rejects)


def persons_selected(kv: Keyed, cursor_text: str) -> DataFrame:
    """Persons the person feed picks, with ``last_link`` and ``by_credit_only``."""
    with_links = changes.latest_link_time(kv.persons, kv.credits)
    return changes.persons_changed_or_linked(with_links, cursor_text)


def persons_changed_or_credited(kv: Keyed, cursor_text: str) -> FeedOutput:
    """Feed ``person``: persons changed, or credited, since the cursor."""
    selected = persons_selected(kv, cursor_text).where(F.col("pid").isNotNull())
    valid, rejects = split_valid(selected, PERSON_DOCUMENT_RULES, "persons", PERSON_COLUMNS)
    docs = documents.build_persons(valid, kv.credits)
    selection = selected.select(F.col("pid").alias("key"),
                                changes.person_change_time().alias("change_time"))
    return FeedOutput("person", "persons", selection, docs, rejects)


def run_feed(kv: Keyed, feed: str, cursor_text: str, mode: str = "complete") -> FeedOutput:
    if feed == "filmwork_fw":
        return movies_by_film(kv, cursor_text)
    if feed == "filmwork_g":
        return movies_by_genre(kv, cursor_text, mode)
    if feed == "filmwork_p":
        return movies_by_person(kv, cursor_text, mode)
    if feed == "genre":
        return genres_changed(kv, cursor_text)
    if feed == "person":
        return persons_changed_or_credited(kv, cursor_text)
    raise ValueError(f"unknown feed {feed!r}")


def merge_film_feeds_changed_only(kv: Keyed, cursors: dict[str, str], picked: DataFrame, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of the film feeds applied in the order film, genre, person; the last feed wins.

    ``picked`` holds ``feed, key``, what the feeds selected. Each film is built once,
    as the last feed that selected it gives it.
    """
    only = F.expr("case feed when 'filmwork_p' then 'persons' when 'filmwork_g' then 'genres' else '' end")
    films = (picked.where(F.col("feed").isin("filmwork_fw", "filmwork_g", "filmwork_p"))
             .groupBy("key").agg(F.max(only).alias("only")).checkpoint())  # "persons" is the greatest

    def marked(rows: DataFrame, feed: str) -> DataFrame:
        return rows.withColumn("changed", F.coalesce(F.col("modified") > cursor_literal(cursors[feed]), F.lit(False)))

    docs, rejects = documents_of(kv, "movies", films, cast_persons=marked(kv.persons, "filmwork_p"),
                                 link_genres=marked(kv.genres, "filmwork_g"), buckets=buckets)
    return docs, rejects.dropDuplicates(["collection", "id"])
