"""Feeds for entities of one's own, compiled from a declaration.

An ``Entity`` names a root table, its key and change time, the fields of the
documents, and references to rows of other tables that link tables connect. The
same plan serves every declaration: select what changed, refuse incomplete
records, fold references into the documents, upsert them, and move the feed's
cursor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.cursors import cursor_texts
from reelsync.functions.ids import canonical_uuid
from reelsync.operators.validation import InvalidRecordsError, reasons, record_json
from reelsync.plans.sync import _target
from reelsync.session import prepare


#: Links that one task folds into documents, about. It bounds the memory of a task, however large the tables are.
LINKS_PER_TASK = 500_000


@dataclass(frozen=True)
class Reference:
    """An array field of ``{name: column}`` structs from the rows of ``table`` that a link table leads to."""

    name: str
    table: str
    key: str                 # the column of ``table`` that links name
    fields: dict[str, str]   # field of each struct -> column of ``table``
    link_table: str
    link_root: str           # the link table's column with the key of the root table
    link_key: str            # and the one with ``key``


@dataclass(frozen=True)
class Entity:
    """A document collection: one document for each row of ``table``, with the references of that row."""

    collection: str
    table: str
    key: str
    changed: str             # the column with the change time
    fields: dict[str, str]   # field -> column of ``table``; ``id`` is added
    references: tuple[Reference, ...] = ()
    required: tuple[str, ...] = ()  # columns of ``table`` without which a record is refused
    start: str = schemas.DEFAULT_CURSOR_TEXT
    uuid_keys: bool = False  # keys match as UUIDs, however they are spelled

    def __post_init__(self):
        names = ["id", *self.fields, *(reference.name for reference in self.references)]
        if len(set(names)) < len(names):
            raise ValueError(f"{self.collection}: a field is declared twice: {sorted(names)}")


def changed_records(entity: Entity, root: DataFrame, cursor: str) -> DataFrame:
    """``id, change_time, reasons, record`` for the root rows changed strictly after the cursor.

    ``record`` holds the declared columns. The cursor is compared in the column's
    own type, so that the source can filter by it. Rows without a key are left out.
    """
    key = canonical_uuid(entity.key) if entity.uuid_keys else F.col(entity.key)
    columns = dict.fromkeys([entity.key, entity.changed, *entity.fields.values(), *entity.required])
    rules = [(f"{column}_null", lambda column=column: F.col(column).isNull()) for column in entity.required]
    failed = reasons(rules) if rules else F.array().cast("array<string>")
    return (root.where(F.col(entity.changed) > F.lit(cursor).cast(root.schema[entity.changed].dataType))
            .select(key.alias("id"), F.col(entity.changed).cast("timestamp").alias("change_time"), failed.alias("reasons"),
                    F.struct(*columns).alias("record")).where(F.col("id").isNotNull()))


def entity_documents(entity: Entity, records: DataFrame, tables: Callable[[str], DataFrame]) -> DataFrame:
    """The documents of valid records, with all of their references.

    References that share a link table are found in one pass over it. Only links
    of the given records are joined to references. They are then dealt by document to as many tasks as
    their number asks for, and folded there. Arrays are distinct and sorted by their
    first field; a null key, or one that names no row, matches nothing.
    """
    def keyed(column: str) -> Column:
        return canonical_uuid(column) if entity.uuid_keys else F.col(column)

    documents = records.select("id", *[F.col(f"record.{column}").alias(name) for name, column in entity.fields.items()])
    together: dict[tuple[str, str], list[Reference]] = {}
    for reference in entity.references:
        together.setdefault((reference.link_table, reference.link_root), []).append(reference)
    for (link_table, link_root), references in together.items():
        wanted = [keyed(reference.link_key).alias(f"key{i}") for i, reference in enumerate(references)]
        tasks = 1 + tables(link_table).count() // LINKS_PER_TASK
        links = (tables(link_table).select(keyed(link_root).alias("id"), *wanted)
                 .join(records.select("id"), "id", "left_semi"))
        for i, reference in enumerate(references):
            row = F.struct(*[F.col(column).alias(name) for name, column in reference.fields.items()])
            if entity.uuid_keys:  # shown as they are matched
                row = F.struct(*[(keyed(column) if column == reference.key else F.col(column)).alias(name)
                                 for name, column in reference.fields.items()])
            rows = tables(reference.table).select(keyed(reference.key).alias(f"key{i}"), row.alias(reference.name))
            links = links.join(rows.where(F.col(f"key{i}").isNotNull()), f"key{i}", "left")
        folded = links.repartition(tasks, "id").groupBy("id").agg(*[F.sort_array(F.collect_set(r.name)).alias(r.name) for r in references])
        documents = documents.join(folded, "id", "left")
    return documents.select("id", *entity.fields, *[F.coalesce(r.name, F.array()).alias(r.name) for r in entity.references])


def sync_declared_entity(spark: SparkSession, entity: Entity, tables: Callable[[str], DataFrame], target: str | None = None,
                         on_invalid: str = "quarantine") -> DataFrame:
    """Run the feed of a declared entity once; returns the documents that it wrote.

    ``tables`` gives the DataFrame of a table name, from wherever it lies. What
    changed since the cursor that ``target`` holds for the collection (at first,
    the declared start) is saved once, and documents, rejects and the new cursor
    all come from it. Documents are upserted by id, then incomplete records go to
    rejects, and the cursor is saved last; those of other feeds stay. With
    ``on_invalid="fail"`` an incomplete record stops the run before it writes.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    prepare(spark)
    t, feed = _target(spark, target, entity.collection), entity.collection
    saved, cursor = t.saved_cursors(), entity.start
    if saved is not None:
        cursor = cursor_texts(saved, [feed], entity.start)[feed]
    records = changed_records(entity, tables(entity.table), cursor).checkpoint()
    refused = records.where(F.size("reasons") > 0)
    first = refused.take(1) if on_invalid == "fail" else None
    if first:
        raise InvalidRecordsError(f"{feed}: record {first[0].id} fails {first[0].reasons}")
    documents = entity_documents(entity, records.where(F.size("reasons") == 0), tables)
    t.store.ensure(feed, documents.schema)
    version = t.store.upsert(feed, documents)
    t.write_rejects(refused.select(F.lit(feed).alias("collection"), F.col("id").cast("string").alias("id"), "reasons",
                                   record_json(["record.*"]).alias("record")))
    t.write_cursors(records.agg(F.max("change_time").alias("latest")).select(
        F.lit(feed).alias("feed"), F.greatest(F.lit(cursor).cast("timestamp"), "latest").alias("cursor")))
    return t.store.read_written(feed, version)


#: Orders of a shop with the parts and suppliers on their lines.
ORDERS = Entity(
    collection="orders", table="orders", key="o_orderkey", changed="o_orderdate", start="1995-01-01 00:00:00",
    fields={"status": "o_orderstatus", "total": "o_totalprice"}, required=("o_totalprice",),
    references=(
        Reference("parts", "part", "p_partkey", {"id": "p_partkey", "name": "p_name"}, "lineitem", "l_orderkey", "l_partkey"),
        Reference("suppliers", "supplier", "s_suppkey", {"id": "s_suppkey", "name": "s_name"}, "lineitem", "l_orderkey",
                  "l_suppkey")))


def sync_orders(spark: SparkSession, source_dir: str, target: str | None = None, on_invalid: str = "quarantine") -> DataFrame:
    """The feed of ``ORDERS`` over a folder of parquet tables."""
    return sync_declared_entity(spark, ORDERS, lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet"), target, on_invalid)
