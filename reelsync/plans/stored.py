"""Jobs over the documents already stored in the search collections
(``indexed_doc``: ``doc_id, collection, body, indexed_at``) and over change
events: strict-mapping conformance, reconciliation with the source, links
between documents, and late-arrival labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.cursors import complete_cursors
from reelsync.functions.ids import canonical_uuid
from reelsync.functions.stored_json import comparable_document, is_json, read_document
from reelsync.operators.validation import FILM_DOCUMENT_RULES, PERSON_DOCUMENT_RULES, reasons
from reelsync.plans.catalog import rebuild_movies_documents, rebuild_persons_documents
from reelsync.plans.sync import _start, _target
from reelsync.session import prepare
from reelsync.sources.tables import load_cursors, read_table
from reelsync.streaming.sync import late_labels


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _prefixed(names: Column, prefix: str) -> Column:
    return F.transform(names, lambda k: F.concat(F.lit(prefix), k))


def undeclared_fields(collection: Column, body: Column) -> Column:
    """Ascending distinct paths of undeclared fields of a JSON document.

    Top-level keys are checked against the collection's fields; inside each
    element of ``genre``, ``actors`` and ``writers`` only ``id`` and ``name``
    are declared (reported as ``parent.field``).
    """
    keys = F.coalesce(F.json_object_keys(body), F.array().cast("array<string>"))
    allowed = (F.when(collection == "movies", _lit_array(schemas.MOVIE_FIELDS))
               .when(collection == "genres", _lit_array(schemas.GENRE_FIELDS))
               .when(collection == "persons", _lit_array(schemas.PERSON_FIELDS))
               .otherwise(F.array().cast("array<string>")))
    top = F.array_except(keys, allowed)
    # Nested values as raw text: unlike a variant, this also reads bodies that repeat a key.
    inner_values = F.from_json(body, ", ".join(f"{parent} array<string>" for parent in schemas.NESTED_FIELDS))
    nested = []
    for parent, inner in schemas.NESTED_FIELDS.items():
        elems = F.coalesce(inner_values[parent], F.array().cast("array<string>"))
        per_elem = F.transform(elems, lambda e: F.coalesce(
            F.json_object_keys(e), F.array().cast("array<string>")))
        extra = F.array_except(F.flatten(per_elem), _lit_array(inner))
        nested.append(F.when(collection == "movies", _prefixed(extra, parent + "."))
                      .otherwise(F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.concat(top, *nested)))


def strict_mapping_report(docs: DataFrame) -> DataFrame:
    """``doc_id, collection, status, undeclared`` for stored documents."""
    readable = is_json()
    und = F.when(readable, undeclared_fields(F.col("collection"), F.col("body"))) \
        .otherwise(F.array().cast("array<string>"))
    return docs.select(
        "doc_id", "collection",
        F.when(~readable, "unreadable")
        .when(F.size(und) > 0, "refused").otherwise("ok").alias("status"),
        und.alias("undeclared"))


def enforce_strict_mapping(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Classify stored documents against the declared mappings; refused ones go to rejects."""
    prepare(spark)
    t = _target(spark, target, "strict")
    report = strict_mapping_report(read_table(spark, source_dir, "indexed_doc"))
    t.tables.write("mapping_report", report, partitions=None)
    report = t.tables.read("mapping_report")
    stored = read_table(spark, source_dir, "indexed_doc").select("doc_id", "body")
    refused = (report.where(F.col("status") == "refused").join(stored, "doc_id")
               .select("collection", F.col("doc_id").alias("id"),
                       F.transform("undeclared", lambda k: F.concat(F.lit("undeclared:"), k)).alias("reasons"),
                       F.col("body").alias("record")))
    t.write_rejects(refused)
    return report


# --------------------------------------------------------------- reconcile

def classify(entities: DataFrame, expected: DataFrame, stored: DataFrame, collection: str) -> DataFrame:
    """``id, status`` for every source entity and stored document of a collection.

    ``entities`` has ``key`` and ``invalid``, ``expected`` the documents built
    from the source, ``stored`` has ``doc_id`` and ``body``. Ids match as UUIDs.
    The first status that applies counts: missing (a valid entity without a
    document), orphan (a document without an entity), invalid_source, unreadable
    (not JSON), current, stale.
    """
    schema = schemas.DOCUMENT_SCHEMAS[collection]
    built = expected.select(F.col("id").alias("key"), F.struct(*schema.names).alias("document")) \
        .select("key", comparable_document("document", schema).alias("expected"))
    docs = stored.select(canonical_uuid("doc_id").alias("key"), "doc_id", is_json().alias("readable"),
                         read_document(schema).alias("found"))
    status = (F.when(F.col("doc_id").isNull(), F.when(~F.col("invalid"), "missing"))
              .when(F.col("invalid").isNull(), "orphan")
              .when(F.col("invalid"), "invalid_source")
              .when(~F.col("readable"), "unreadable")
              .when(F.col("found") == F.col("expected"), "current")
              .otherwise("stale"))
    return (entities.join(docs, "key", "full_outer").join(built, "key", "left")
            .select(F.coalesce("key", "doc_id").alias("id"), status.alias("status"))
            .where(F.col("status").isNotNull()))


def _stored(spark: SparkSession, source_dir: str, collection: str) -> DataFrame:
    return read_table(spark, source_dir, "indexed_doc").where(F.col("collection") == collection).select("doc_id", "body")


def _entities(rows: DataFrame, key: str, rules) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), (F.size(reasons(rules)) > 0).alias("invalid"))


def reconcile_index_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every film and stored movie document: missing, orphan,
    invalid_source, unreadable, current or stale."""
    kv, _ = _start(spark, source_dir)
    return classify(_entities(kv.films, "fid", FILM_DOCUMENT_RULES), rebuild_movies_documents(kv)[0],
                    _stored(spark, source_dir, "movies"), "movies")


def reconcile_persons_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every person and stored person document, as ``reconcile_index_with_source`` does for films."""
    kv, _ = _start(spark, source_dir)
    return classify(_entities(kv.persons, "pid", PERSON_DOCUMENT_RULES), rebuild_persons_documents(kv)[0],
                    _stored(spark, source_dir, "persons"), "persons")


# ------------------------------------------------------------------- links

#: Fields that refer to documents: collection, field, the ids in it, and the collection that they lead to.
LINKS = (("movies", "genre", "$.id", "genres"), ("movies", "actors", "$.id", "persons"),
         ("movies", "writers", "$.id", "persons"), ("persons", "film_ids", "$", "movies"))


def document_links(docs: DataFrame) -> DataFrame:
    """``collection, doc_id, field, target, raw`` for each id that a stored document refers to.

    ``raw`` is the id as stored. What is not JSON, not an array or not a string
    refers to nothing.
    """
    fields = ", ".join(f"""case when collection = '{collection}' then named_struct('field', '{field}', 'target', '{target}', 'ids',
        transform(try_variant_get(document, '$.{field}', 'array<variant>'), e -> case
            when schema_of_variant(try_variant_get(e, '{path}', 'variant')) = 'STRING' then try_variant_get(e, '{path}', 'string') end)) end"""
                       for collection, field, path, target in LINKS)
    return (docs.select("collection", "doc_id", F.when(is_json(), F.try_parse_json("body")).alias("document"))
            .select("collection", "doc_id", F.explode(F.expr(f"array_compact(array({fields}))")).alias("link"))
            .select("collection", "doc_id", "link.field", "link.target", F.explode(F.array_distinct("link.ids")).alias("raw"))
            .where(F.col("raw").isNotNull()))


def check_document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """References inside stored documents that lead to no stored document.

    Returns ``collection, doc_id, field, ref_id``. A document that is there but
    unreadable still counts as a target.
    """
    prepare(spark)
    docs = read_table(spark, source_dir, "indexed_doc")
    present = docs.select(F.col("collection").alias("target"), canonical_uuid("doc_id").alias("key"))
    return (document_links(docs).withColumn("key", canonical_uuid("raw")).join(present, ["target", "key"], "left_anti")
            .select("collection", "doc_id", "field", F.coalesce("key", "raw").alias("ref_id")).distinct())


# ---------------------------------------------------------- late arrivals

def late_change_handling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each distinct change event late when polling would never pick it up."""
    prepare(spark)
    events = read_table(spark, source_dir, "change_event").dropDuplicates(["event_id"])
    cursors = complete_cursors(load_cursors(spark, source_dir))
    return late_labels(events, cursors)
