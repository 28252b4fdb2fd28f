"""Document builders: fold the relational catalog into nested documents.

Plan shape for movies, chosen for scale:

* Cast credits are filtered to the exact roles ``actor``, ``writer`` and
  ``director`` and joined to persons; genre links are joined to the (small,
  size-checked) genre table. Both child sets become ``(fid, kind, ref)`` rows.
* Film rows and child rows are unioned and grouped by film id **once**: the
  children are aggregated before they ever meet the film (no credits x genres
  fan-out), and there is a single shuffle on the film key instead of one per
  bridge plus a join.
* For a feed (a subset of films), credits and links are first semi-joined
  to the film keys. Adaptive execution broadcasts the keys when they turn out
  small, so an incremental cycle does not shuffle the whole bridge tables.

* Ids travel as 16 bytes and become text again in the finished document.

The persons builder aggregates credits per person with map-side partial
aggregation, so the placeholder person credited on a tenth of all credits
arrives at its reducer as per-partition sets, not as raw credits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.ids import uuid_bytes, uuid_text
from reelsync.functions.nesting import collect_refs, names_of, or_empty_refs
from reelsync.operators.store import bucket_of
from reelsync.operators.validation import output_id

# Credit roles that reach a movie document; matched exactly (case and spaces count).
CAST_ROLES = ("actor", "writer", "director")

# Tasks that put the films of one bucket together, at most; each writes a file.
BUCKET_PARTS = 4

_FILM_PAYLOAD = ("title", "description", "rating", "creation_date", "tag", "price")


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str = "fid") -> DataFrame:
    """Semi-join ``df``, whose ``key`` holds bytes, to ``keys`` with the same column as text.

    No hint: a small key set (an incremental cycle) is broadcast by adaptive
    execution once its size is known; a large one is joined by shuffle.
    """
    return df.join(keys.select(uuid_bytes(key).alias(key)), key, "left_semi")


def cast_refs(credits: DataFrame, persons: DataFrame) -> DataFrame:
    """``(fid, kind, ref)`` rows for cast credits of existing persons.

    ``credits`` has ``fid, pid, role``, its ids as bytes; ``persons`` has ``pid, full_name``.
    Only the exact roles of ``CAST_ROLES`` are kept. No hint: adaptive
    execution broadcasts a person side that turns out small, and splits the
    skewed partitions of a shuffle join (a person on a large share of credits).
    """
    cast = credits.where(F.col("role").isin(*CAST_ROLES) & F.col("fid").isNotNull()
                         & F.col("pid").isNotNull()).select("fid", "pid", "role")
    marks = [c for c in persons.columns if c == "changed"]
    people = persons.where(F.col("pid").isNotNull()).select(uuid_bytes("pid").alias("pid"), "full_name", *marks)
    return cast.join(people, "pid", "inner").select(
        "fid", F.col("role").alias("kind"), F.struct(F.col("pid").alias("id"), F.col("full_name").alias("name"), *marks).alias("ref"))


def genre_refs(links: DataFrame, genres: DataFrame) -> DataFrame:
    """``(fid, 'genre', ref)`` rows for links (ids as bytes) to existing genres."""
    marks = [c for c in genres.columns if c == "changed"]
    g = genres.where(F.col("gid").isNotNull()).select(uuid_bytes("gid").alias("gid"), "name", *marks)
    return (links.where(F.col("fid").isNotNull() & F.col("gid").isNotNull())
            .select("fid", "gid")
            .join(g, "gid", "inner")
            .select("fid", F.lit("genre").alias("kind"), F.struct(F.col("gid").alias("id"), "name", *marks).alias("ref")))


def _with_text_ids(refs: str):
    """A collected array of refs with their ids as text."""
    return or_empty_refs(F.transform(refs, lambda r: F.struct(uuid_text(r["id"]).alias("id"), r["name"].alias("name"))))


def _changed_where(refs: str, part: str):
    """The refs, or only the changed ones in films whose column ``only`` names their ``part``."""
    kept = F.filter(refs, lambda r: r["changed"] | ~F.col("only").eqNullSafe(part))
    return F.array_distinct(F.transform(kept, lambda r: F.struct(r["id"].alias("id"), r["name"].alias("name"))))


def assemble_movies(films: DataFrame, children: DataFrame, wanted: DataFrame | None = None, buckets: int | None = None,
                    keyed: bool = False) -> DataFrame:
    """Group film rows and their child refs by film id into movie documents.

    ``films`` has ``fid`` and the film payload columns, one row per film;
    ``children`` has ``fid, kind, ref``, its ids as bytes. Films without children get empty
    arrays. With ``wanted`` (column ``fid``), only films named there are kept: the
    keys join the same grouping, so that neither films nor links move once more
    to be filtered. If ``wanted`` also has a column ``only``, the cast (``persons``) or the
    genres (``genres``) of a film are reduced to the refs marked ``changed``.
    With ``buckets``, films are put together where their bucket of the collection is
    written, so that finished documents do not move.
    The output has the ``MOVIE_DOCUMENT`` columns in order. ``keyed`` puts ``key`` before
    them, the id as bytes: a join by it finds the documents where they are.
    """
    film_rows = films.select(
        uuid_bytes("fid").alias("fid"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast(children.schema["ref"].dataType).alias("ref"),
        F.struct(*_FILM_PAYLOAD).alias("film"))
    child_rows = children.select(
        "fid", "kind", "ref",
        F.lit(None).cast(film_rows.schema["film"].dataType).alias("film"))
    kind = F.col("kind")
    rows, partial = film_rows.unionByName(child_rows), wanted is not None and "only" in wanted.columns
    if wanted is not None:
        keys = wanted.select(uuid_bytes("fid").alias("fid"), F.lit("wanted").alias("kind"), *(["only"] if partial else []))
        rows = rows.unionByName(keys, allowMissingColumns=True)
    if buckets:
        part = F.pmod(F.hash("fid"), F.lit(BUCKET_PARTS))
        rows = rows.withColumn("place", bucket_of(uuid_text("fid"), buckets) * BUCKET_PARTS + part).repartition("place")
    grouped = (rows.groupBy(*(["place"] if buckets else []), "fid")
               .agg(F.first("film", ignorenulls=True).alias("film"), F.max(kind == "wanted").alias("wanted"),
                    *([F.max("only").alias("only")] if partial else []),
                    collect_refs(F.col("ref"), kind == "actor").alias("actors"),
                    collect_refs(F.col("ref"), kind == "director").alias("directors"),
                    collect_refs(F.col("ref"), kind == "genre").alias("genre"),
                    collect_refs(F.col("ref"), kind == "writer").alias("writers"))
               .where(F.col("film").isNotNull() & (F.lit(True) if wanted is None else F.col("wanted"))))
    if partial:
        grouped = grouped.withColumns({name: _changed_where(name, "genres" if name == "genre" else "persons")
                                       for name in ("actors", "directors", "genre", "writers")})
    grouped = grouped.withColumns({name: _with_text_ids(name) for name in ("actors", "directors", "genre", "writers")})
    return grouped.select(
        *([F.col("fid").alias("key")] if keyed else []),
        uuid_text("fid").alias("id"),
        F.col("film.title").alias("title"),
        F.col("film.description").alias("description"),
        F.col("film.rating").alias("imdb_rating"),
        F.col("film.creation_date").alias("creation_date"),
        "actors",
        names_of("actors").alias("actors_names"),
        names_of("directors").alias("director"),
        "genre",
        "writers",
        names_of("writers").alias("writers_names"),
        F.col("film.tag").alias("tag"),
        F.col("film.price").alias("price"),
    )


def build_movies(films: DataFrame, credits: DataFrame, persons: DataFrame,
                 links: DataFrame, genres: DataFrame, *,
                 cast_persons: DataFrame | None = None,
                 link_genres: DataFrame | None = None,
                 restrict: bool | DataFrame = True, wanted: DataFrame | None = None, buckets: int | None = None,
                 keyed: bool = False) -> DataFrame:
    """Movie documents for ``films`` (keyed views with ``fid``).

    ``cast_persons`` replaces ``persons`` for the cast arrays and
    ``link_genres`` replaces ``genres`` for the genre array; passing the
    changed entities only gives the partial documents of the changed-only
    feeds. Films must already be valid and unique by ``fid``. ``restrict``
    semi-joins the bridges to the films first, which pays off when the films
    are a subset (a feed); a full rebuild passes ``False``. Where the films' keys
    (``fid``) are at hand already, they can be passed instead. Many keys are better
    passed as ``wanted``, with ``restrict=False`` (see ``assemble_movies``, also for ``buckets`` and ``keyed``).
    """
    films = films.where(F.col("fid").isNotNull())
    credits = credits.select(uuid_bytes("fid").alias("fid"), uuid_bytes("pid").alias("pid"), "role")
    links = links.select(uuid_bytes("fid").alias("fid"), uuid_bytes("gid").alias("gid"))
    if restrict is not False:
        wanted = films if restrict is True else restrict
        credits = restrict_to_keys(credits, wanted)
        links = restrict_to_keys(links, wanted)
    children = cast_refs(credits, cast_persons if cast_persons is not None else persons) \
        .unionByName(genre_refs(links, link_genres if link_genres is not None else genres))
    return assemble_movies(films, children, wanted, buckets, keyed)


def build_genres(genres: DataFrame) -> DataFrame:
    """Genre documents: id (canonical), name and description as stored."""
    return genres.select(output_id("id").alias("id"), "name", "description")


# Parts that one person's credits are summed in.
PERSON_PARTS = 64


def person_credit_parts(credits: DataFrame) -> DataFrame:
    """Credits summed by person and a hash of the film, ids as bytes.

    This spreads a person credited on a large share of all films over many tasks; only
    those few parts meet in one. Restrict the sums, not the credits, to the persons
    wanted: a join by person beforehand would gather each one's credits.
    """
    part = F.pmod(F.xxhash64("fid"), F.lit(PERSON_PARTS))
    return (credits.where(F.col("pid").isNotNull())
            .select(uuid_bytes("pid").alias("pid"), uuid_bytes("fid").alias("fid"), "role", "created")
            .groupBy("pid", part.alias("part"))
            .agg(F.collect_set("role").alias("roles"), F.collect_set("fid").alias("fids"),
                 F.max("created").alias("last_link"), F.count(F.lit(1)).alias("credits")))


def _roles_and_films() -> list[Column]:
    """Aggregates: the roles and film ids of a person's ``person_credit_parts``."""
    return [F.array_sort(F.array_distinct(F.flatten(F.collect_list("roles")))).alias("role"),
            F.array_sort(F.flatten(F.collect_list("fids"))).alias("film_ids")]


def person_credit_summary(credits: DataFrame) -> DataFrame:
    """Per person: roles, film ids, newest credit time, credit count; ``pid`` and ``film_ids`` as bytes."""
    return person_credit_parts(credits).groupBy("pid").agg(
        *_roles_and_films(), F.max("last_link").alias("last_link"), F.sum("credits").alias("credits"))


def _persons_in_buckets(persons: DataFrame, parts: DataFrame, buckets: int) -> DataFrame:
    """``pid, full_name, role, film_ids``, put together where each person's bucket of the collection is written."""
    rows = (persons.select(uuid_bytes("pid").alias("pid"), F.struct("full_name").alias("person"))
            .unionByName(parts.select("pid", "roles", "fids"), allowMissingColumns=True))
    part = F.pmod(F.hash("pid"), F.lit(BUCKET_PARTS))
    return (rows.withColumn("place", bucket_of(uuid_text("pid"), buckets) * BUCKET_PARTS + part).repartition("place")
            .groupBy("place", "pid").agg(F.collect_list("person").alias("persons"), *_roles_and_films())
            .select("pid", F.explode("persons").alias("person"), "role", "film_ids")
            .select("pid", "person.full_name", "role", "film_ids"))


def build_persons(persons: DataFrame, credits: DataFrame, buckets: int | None = None, keyed: bool = False) -> DataFrame:
    """Person documents from persons (with ``pid``) and their credits.

    With ``buckets``, the parts of each person's credits meet where their bucket of the collection is
    written, so that neither sums nor finished documents move. ``keyed`` is as in ``assemble_movies``.
    """
    empty = F.array().cast(schemas.STRING_ARRAY)
    if buckets:
        found = _persons_in_buckets(persons, person_credit_parts(credits), buckets)
    else:
        found = (persons.select(uuid_bytes("pid").alias("pid"), "full_name")
                 .join(person_credit_summary(credits).select("pid", "role", "film_ids"), "pid", "left"))
    return (found.select(*([F.col("pid").alias("key")] if keyed else []), uuid_text("pid").alias("id"),
                    F.col("full_name").alias("name"),
                    F.coalesce("role", empty).alias("role"),
                    F.coalesce(F.transform("film_ids", uuid_text), empty).alias("film_ids")))


def film_payload(films: DataFrame) -> DataFrame:
    """Keyed film rows reduced to the columns a movie document needs."""
    return films.select("fid", *_FILM_PAYLOAD)

