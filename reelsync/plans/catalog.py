"""Full rebuilds and catalog reports.

Rebuilds produce whole collections from all rows, whatever their change
times; they repair documents an incremental sync left stale (deleted links,
missed late rows) and are published as a new version in one step. Reports
read the source tables and describe them: selections of the feeds, data
quality of ids and links, and fan-out of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.cursors import complete_cursors, cursor_texts, format_cursor
from reelsync.functions.ids import canonical_uuid, is_uuid
from reelsync.operators import changes, documents
from reelsync.operators.validation import (FILM_DOCUMENT_RULES, FILM_RECORD_RULES,
                                           GENRE_RECORD_RULES, PERSON_DOCUMENT_RULES,
                                           PERSON_RECORD_RULES, split_valid,
                                           validation_report)
from reelsync.plans.feeds import (FILM_COLUMNS, GENRE_COLUMNS, PERSON_COLUMNS, Keyed,
                                  persons_selected)
from reelsync.plans.sync import SyncTarget, _start, _target
from reelsync.session import prepare
from reelsync.sources.tables import load_catalog, load_cursors, read_table

# ---------------------------------------------------------------- rebuilds


def rebuild_movies_documents(kv: Keyed, keyed: bool = False) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) for every film, from all films and all links; ``keyed`` as in ``assemble_movies``."""
    valid, rejects = split_valid(kv.films, FILM_DOCUMENT_RULES, "movies", FILM_COLUMNS)
    docs = documents.build_movies(documents.film_payload(valid), kv.credits, kv.persons,
                                  kv.links, kv.genres, restrict=False, keyed=keyed)
    return docs, rejects


def rebuild_persons_documents(kv: Keyed, keyed: bool = False) -> tuple[DataFrame, DataFrame]:
    valid, rejects = split_valid(kv.persons.where(F.col("pid").isNotNull()),
                                 PERSON_DOCUMENT_RULES, "persons", PERSON_COLUMNS)
    return documents.build_persons(valid, kv.credits, keyed=keyed), rejects


def rebuild_genres_documents(kv: Keyed) -> DataFrame:
    return documents.build_genres(
        kv.genres.where(F.col("id").isNotNull() & F.col("name").isNotNull()))


def _replace(t: SyncTarget, name: str, docs: DataFrame, rejects: DataFrame | None) -> DataFrame:
    version = t.store.replace(name, docs)
    if rejects is not None:
        t.write_rejects(rejects)
    return t.store.read(name, version)


def rebuild_movies(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Replace the movies collection with documents built from all films and links."""
    kv, _ = _start(spark, source_dir)
    docs, rejects = rebuild_movies_documents(kv)
    return _replace(_target(spark, target, "rebuild-movies"), "movies", docs, rejects)


def rebuild_persons(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Replace the persons collection with documents from all persons and credits."""
    kv, _ = _start(spark, source_dir)
    docs, rejects = rebuild_persons_documents(kv)
    return _replace(_target(spark, target, "rebuild-persons"), "persons", docs, rejects)


def rebuild_genres(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Replace the genres collection with documents from the genre table."""
    kv, _ = _start(spark, source_dir)
    return _replace(_target(spark, target, "rebuild-genres"), "genres",
                    rebuild_genres_documents(kv), None)


# ------------------------------------------------------- feed selections


def filter_changed_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film rows changed since the ``filmwork_fw`` cursor, as stored (unvalidated)."""
    prepare(spark)
    films = read_table(spark, source_dir, "film_work")
    cur = cursor_texts(load_cursors(spark, source_dir))["filmwork_fw"]
    return changes.changed_since(films, cur)


def filter_changed_or_linked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons the person feed picks, with last credit time and why they were picked."""
    kv, saved = _start(spark, source_dir)
    sel = persons_selected(kv, cursor_texts(saved)["person"])
    return sel.select(F.col("pid").alias("id"), "modified", "last_link", "by_credit_only")


def films_of_changed_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films a person change reaches, with the changed persons' time bounds."""
    kv, saved = _start(spark, source_dir)
    r = changes.films_of_changed_persons(kv.films, kv.credits, kv.persons,
                                         cursor_texts(saved)["filmwork_p"])
    return r.select(F.col("fid").alias("id"), "created", "modified")


def films_of_changed_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films a genre change reaches, with the changed genres' time bounds."""
    kv, saved = _start(spark, source_dir)
    r = changes.films_of_changed_genres(kv.films, kv.links, kv.genres,
                                        cursor_texts(saved)["filmwork_g"])
    return r.select(F.col("fid").alias("id"), "created", "modified")


def latest_link_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: when the newest credit was created, and how many credits."""
    kv, _ = _start(spark, source_dir)
    return changes.latest_link_time(kv.persons, kv.credits) \
        .select(F.col("pid").alias("id"), "last_link", "credits")


def format_cursor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed cursor with its state text (``yyyy-MM-dd HH:mm:ss.ffffff``)."""
    prepare(spark)
    cur = complete_cursors(load_cursors(spark, source_dir))
    return cur.select("feed", "cursor", format_cursor("cursor").alias("text"))


# --------------------------------------------------------- data quality


def _link_values(catalog) -> DataFrame:
    pfw, gfw = catalog.person_film_work, catalog.genre_film_work
    return (pfw.select(F.col("film_work_id").alias("raw"))
            .unionByName(pfw.select(F.col("person_id").alias("raw")))
            .unionByName(gfw.select(F.col("film_work_id").alias("raw")))
            .unionByName(gfw.select(F.col("genre_id").alias("raw"))))


def normalize_uuid_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw id of the link tables, its canonical UUID and a status."""
    prepare(spark)
    catalog = load_catalog(spark, source_dir)
    raw = _link_values(catalog).where(F.col("raw").isNotNull()).distinct()
    u = canonical_uuid("raw")
    return raw.select("raw", u.alias("uuid"),
                      F.when(u.isNull(), "invalid").when(u == F.col("raw"), "canonical")
                      .otherwise("normalized").alias("status"))


def _bridges(kv: Keyed) -> DataFrame:
    """Both bridges as ``bridge, film_work_id, linked_id, role, fid, lid`` rows."""
    c = kv.credits.select(F.lit("person_film_work").alias("bridge"),
                          F.col("raw_film_work_id").alias("film_work_id"),
                          F.col("raw_person_id").alias("linked_id"), "role", "fid",
                          F.col("pid").alias("lid"))
    g = kv.links.select(F.lit("genre_film_work").alias("bridge"),
                        F.col("raw_film_work_id").alias("film_work_id"),
                        F.col("raw_genre_id").alias("linked_id"),
                        F.lit(None).cast("string").alias("role"), "fid",
                        F.col("gid").alias("lid"))
    return c.unionByName(g)


def dangling_link_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw links that name a malformed or missing film, person or genre."""
    kv, _ = _start(spark, source_dir)
    grouped = (_bridges(kv).groupBy("bridge", "film_work_id", "linked_id")
               .agg(F.first("fid").alias("fid"), F.first("lid").alias("lid"),
                    F.count(F.lit(1)).alias("rows")))
    film_ids = kv.films.select(F.col("fid").alias("fid_hit")).where(F.col("fid_hit").isNotNull()).distinct()
    entity_ids = (kv.persons.select(F.lit("person_film_work").alias("bridge"), F.col("pid").alias("lid_hit"))
                  .unionByName(kv.genres.select(F.lit("genre_film_work").alias("bridge"),
                                                F.col("gid").alias("lid_hit")))
                  .where(F.col("lid_hit").isNotNull()).distinct())
    j = (grouped.join(film_ids, grouped.fid == film_ids.fid_hit, "left")
         .join(entity_ids.withColumnRenamed("bridge", "b2"),
               (F.col("bridge") == F.col("b2")) & (F.col("lid") == F.col("lid_hit")), "left"))
    problems = F.array_compact(F.array(
        F.when(F.col("fid").isNull(), "film_invalid"),
        F.when(F.col("fid").isNotNull() & F.col("fid_hit").isNull(), "film_missing"),
        F.when(F.col("lid").isNull(), "linked_invalid"),
        F.when(F.col("lid").isNotNull() & F.col("lid_hit").isNull(), "linked_missing")))
    return (j.select("bridge", "film_work_id", "linked_id", F.array_sort(problems).alias("problems"),
                     "rows")
            .where(F.size("problems") > 0))


def duplicate_link_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits and genre links recorded more than once (ids compared as UUIDs)."""
    kv, _ = _start(spark, source_dir)
    b = _bridges(kv).where(F.col("fid").isNotNull() & F.col("lid").isNotNull())
    return (b.groupBy("bridge", F.col("fid").alias("film_work_id"), F.col("lid").alias("linked_id"), "role")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def link_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct existing films each genre and each person reaches."""
    kv, _ = _start(spark, source_dir)
    existing = kv.films.select("fid").where(F.col("fid").isNotNull()).distinct()
    g = (kv.links.select("gid", "fid").where(F.col("gid").isNotNull()).distinct()
         .join(existing, "fid", "left_semi").groupBy("gid").agg(F.count(F.lit(1)).alias("films")))
    p = (kv.credits.select("pid", "fid").where(F.col("pid").isNotNull()).distinct()
         .join(existing, "fid", "left_semi").groupBy("pid").agg(F.count(F.lit(1)).alias("films")))
    genres = kv.genres.join(g, "gid", "left").select(
        F.lit("genre").alias("entity"), F.coalesce("gid", F.lower("id")).alias("id"),
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films"))
    persons = kv.persons.join(p, "pid", "left").select(
        F.lit("person").alias("entity"), F.coalesce("pid", F.lower("id")).alias("id"),
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films"))
    return genres.unionByName(persons)


def load_source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per source table and rows with an id that is not a UUID.

    All five counts come from one job: each table contributes a partial count
    that is unioned and summed.
    """
    prepare(spark)
    catalog = load_catalog(spark, source_dir)
    id_columns = {
        "film_work": ["id"], "person": ["id"], "genre": ["id"],
        "person_film_work": ["film_work_id", "person_id"],
        "genre_film_work": ["film_work_id", "genre_id"],
    }
    parts = None
    for name, df in catalog.tables().items():
        bad = F.lit(False)
        for c in id_columns[name]:
            bad = bad | ~F.coalesce(is_uuid(c), F.lit(False))
        part = df.agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.when(bad, 1).otherwise(0)).alias("bad_ids")) \
            .select(F.lit(name).alias("table"), "rows",
                    F.coalesce("bad_ids", F.lit(0)).cast("bigint").alias("bad_ids"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def validate_film_records(spark: SparkSession, source_dir: str, on_invalid: str = "quarantine") -> DataFrame:
    """Every film row: valid, and every reason it fails the film record.

    Invalid rows go to rejects; with ``on_invalid="fail"`` the first one raises an error instead."""
    return _validate(spark, source_dir, "film_work", FILM_RECORD_RULES, "movies", FILM_COLUMNS, on_invalid)


def validate_person_records(spark: SparkSession, source_dir: str, on_invalid: str = "quarantine") -> DataFrame:
    """Every person row: valid, and every reason it fails the person record."""
    return _validate(spark, source_dir, "person", PERSON_RECORD_RULES, "persons", PERSON_COLUMNS, on_invalid)


def validate_genre_records(spark: SparkSession, source_dir: str, on_invalid: str = "quarantine") -> DataFrame:
    """Every genre row: valid, and every reason it fails the genre record."""
    return _validate(spark, source_dir, "genre", GENRE_RECORD_RULES, "genres", GENRE_COLUMNS, on_invalid)


def _validate(spark, source_dir, table, rules, collection, columns, on_invalid,
              target: str | None = None) -> DataFrame:
    prepare(spark)
    df = read_table(spark, source_dir, table)
    t = _target(spark, target, f"validate-{table}")
    _, rejects = split_valid(df, rules, collection, columns, on_invalid)
    t.write_rejects(rejects)
    return validation_report(df, rules)


def project_typed_values(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Sortable values of each valid film: 32-bit rating and price, release date.

    A film whose value would overflow a 32-bit float is refused: it goes to
    rejects, and is listed by ``typed_value_overflows``.
    """
    prepare(spark)
    films = read_table(spark, source_dir, "film_work")
    valid, _ = split_valid(films, FILM_DOCUMENT_RULES, "movies", FILM_COLUMNS)
    fitting, rejects = split_valid(valid, FLOAT32_RULES, "movies", FILM_COLUMNS)
    _target(spark, target, "typed-values").write_rejects(rejects)
    return fitting.select("id", F.col("rating").cast("float").alias("imdb_rating"),
                          F.col("price").cast("float").alias("price"), "creation_date")


_FLOAT32_MAX = 3.4028234663852886e38

FLOAT32_RULES = tuple((f"{name}_overflow", lambda name=name: F.abs(name) > F.lit(_FLOAT32_MAX))
                      for name in ("rating", "price"))


def typed_value_overflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid films whose rating or price does not fit a 32-bit float.

    These are the films that ``project_typed_values`` refuses.
    """
    prepare(spark)
    films = read_table(spark, source_dir, "film_work")
    valid, _ = split_valid(films, FILM_DOCUMENT_RULES, "movies", FILM_COLUMNS)
    big = F.lit(_FLOAT32_MAX)
    return valid.where((F.abs("rating") > big) | (F.abs("price") > big)).select("id", "rating", "price")


# ----------------------------------------------------- stored documents


def _indexed(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "indexed_doc")


def detect_deleted_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored documents whose source entity no longer exists."""
    kv, _ = _start(spark, source_dir)
    docs = _indexed(spark, source_dir).withColumn("key", canonical_uuid("doc_id"))
    existing = (kv.films.select(F.lit("movies").alias("collection"), F.col("fid").alias("key"))
                .unionByName(kv.persons.select(F.lit("persons").alias("collection"), F.col("pid").alias("key")))
                .unionByName(kv.genres.select(F.lit("genres").alias("collection"), F.col("gid").alias("key")))
                .where(F.col("key").isNotNull()))
    return docs.join(existing, ["collection", "key"], "left_anti").select("doc_id", "collection")


def ensure_collections(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Create absent collections with their declared schemas; leave existing ones.

    A collection exists when the stored documents hold at least one of it;
    those are left untouched. The others are created empty.
    """
    prepare(spark)
    present = {r["collection"] for r in _indexed(spark, source_dir)
               .select("collection").distinct().collect()}
    t = _target(spark, target, "ensure")
    rows = []
    for name, schema in schemas.DOCUMENT_SCHEMAS.items():
        existed = name in present
        if not existed:
            t.store.ensure(name, schema)
        rows.append((name, existed, len(schema.fields)))
    return spark.createDataFrame(rows, "collection string, existed boolean, fields int")
