"""Declared schemas of the catalog tables, the document collections and the
bookkeeping tables (cursors, rejects).

Schemas are fixed: nothing is inferred and an existing collection is never
migrated. Each document field carries its index kind in ``StructField.metadata``
(``keyword``, ``text``, ``nested``, ``float``, ``date``) so the text and
keyword index jobs can be driven from the schema.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Default cursor for a feed that has never run: rows must be changed strictly
# after this instant to be picked up.
DEFAULT_CURSOR = _dt.datetime(2020, 1, 1, 0, 0, 0)
DEFAULT_CURSOR_TEXT = "2020-01-01 00:00:00"

# The five change feeds, in the order a cycle runs them.
FEEDS = ("filmwork_fw", "filmwork_g", "filmwork_p", "genre", "person")

COLLECTIONS = ("movies", "genres", "persons")


def _f(name, dtype, nullable=True, **meta):
    return T.StructField(name, dtype, nullable, metadata=meta)


# ---------------------------------------------------------------- sources

FILM_WORK = T.StructType([
    _f("id", T.StringType(), False),
    _f("title", T.StringType()),
    _f("description", T.StringType()),
    _f("rating", T.DoubleType()),
    _f("type", T.StringType()),
    _f("created", T.TimestampType()),
    _f("modified", T.TimestampType()),
    _f("creation_date", T.DateType()),
    _f("tag", T.StringType()),
    _f("price", T.DoubleType()),
])

PERSON = T.StructType([
    _f("id", T.StringType(), False),
    _f("full_name", T.StringType()),
    _f("created", T.TimestampType()),
    _f("modified", T.TimestampType()),
])

GENRE = T.StructType([
    _f("id", T.StringType(), False),
    _f("name", T.StringType()),
    _f("description", T.StringType()),
    _f("created", T.TimestampType()),
    _f("modified", T.TimestampType()),
])

PERSON_FILM_WORK = T.StructType([
    _f("film_work_id", T.StringType()),
    _f("person_id", T.StringType()),
    _f("role", T.StringType()),
    _f("created", T.TimestampType()),
])

GENRE_FILM_WORK = T.StructType([
    _f("film_work_id", T.StringType()),
    _f("genre_id", T.StringType()),
])

FEED_CURSOR = T.StructType([
    _f("feed", T.StringType(), False),
    _f("cursor", T.TimestampType(), False),
])

CHANGE_EVENT = T.StructType([
    _f("event_id", T.LongType()),
    _f("entity", T.StringType()),
    _f("entity_id", T.StringType()),
    _f("op", T.StringType()),
    _f("modified", T.TimestampType()),
    _f("arrived", T.TimestampType()),
])

INDEXED_DOC = T.StructType([
    _f("doc_id", T.StringType()),
    _f("collection", T.StringType()),
    _f("body", T.StringType()),
    _f("indexed_at", T.TimestampType()),
])

REJECT_LOG = T.StructType([
    _f("cycle_at", T.TimestampType()),
    _f("collection", T.StringType()),
    _f("id", T.StringType()),
    _f("reasons", T.ArrayType(T.StringType())),
])

SOURCE_TABLES = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
}

OTHER_TABLES = {
    "feed_cursor": FEED_CURSOR,
    "change_event": CHANGE_EVENT,
    "indexed_doc": INDEXED_DOC,
    "reject_log": REJECT_LOG,
}

# ------------------------------------------------------------- documents

REF = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
])
REF_ARRAY = T.ArrayType(REF, False)
STRING_ARRAY = T.ArrayType(T.StringType(), True)

MOVIE_DOCUMENT = T.StructType([
    _f("id", T.StringType(), False, index="keyword"),
    _f("title", T.StringType(), index="text", raw=True),
    _f("description", T.StringType(), index="text"),
    _f("imdb_rating", T.DoubleType(), index="float"),
    _f("creation_date", T.DateType(), index="date"),
    _f("actors", REF_ARRAY, False, index="nested"),
    _f("actors_names", STRING_ARRAY, False, index="text"),
    _f("director", STRING_ARRAY, False, index="text"),
    _f("genre", REF_ARRAY, False, index="nested"),
    _f("writers", REF_ARRAY, False, index="nested"),
    _f("writers_names", STRING_ARRAY, False, index="text"),
    _f("tag", T.StringType(), index="text"),
    _f("price", T.DoubleType(), index="float"),
])

GENRE_DOCUMENT = T.StructType([
    _f("id", T.StringType(), False, index="keyword"),
    _f("name", T.StringType(), index="text", raw=True),
    _f("description", T.StringType(), index="text"),
])

PERSON_DOCUMENT = T.StructType([
    _f("id", T.StringType(), False, index="keyword"),
    _f("name", T.StringType(), index="text", raw=True),
    _f("role", STRING_ARRAY, False, index="keyword"),
    _f("film_ids", STRING_ARRAY, False, index="keyword"),
])

DOCUMENT_SCHEMAS = {
    "movies": MOVIE_DOCUMENT,
    "genres": GENRE_DOCUMENT,
    "persons": PERSON_DOCUMENT,
}

# Fields allowed inside each element of the nested ref arrays.
NESTED_FIELDS = {"genre": ("id", "name"), "actors": ("id", "name"), "writers": ("id", "name")}

MOVIE_FIELDS = tuple(f.name for f in MOVIE_DOCUMENT.fields)
GENRE_FIELDS = tuple(f.name for f in GENRE_DOCUMENT.fields)
PERSON_FIELDS = tuple(f.name for f in PERSON_DOCUMENT.fields)

# ------------------------------------------------------------ bookkeeping

REJECT = T.StructType([
    _f("collection", T.StringType(), False),
    _f("id", T.StringType()),
    _f("reasons", T.ArrayType(T.StringType(), False), False),
    _f("record", T.StringType()),
])
