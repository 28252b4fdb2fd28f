"""Phrase search over a term index with positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.operators import text
from reelsync.operators.store import CollectionStore
from reelsync.plans.text_index import all_text_values
from reelsync.session import new_run_folder, prepare
from reelsync.sources.tables import read_table

INDEX = "term_positions"


def build_position_index(spark: SparkSession, source_dir: str, target: str) -> CollectionStore:
    """Index every analyzed term of the three collections with its places.

    One row for each place: ``collection, field, id, element, position, term``.
    ``element`` numbers the values of an array field. Rows are stored by term.
    """
    store = CollectionStore(spark, f"{target}/indexes")
    places = text.full_chain(all_text_values(spark, source_dir))
    store.replace(INDEX, places.select("collection", "field", "id", "element", "position", "term"), key="term")
    return store


def phrase_terms(phrases: DataFrame) -> DataFrame:
    """``phrase, term, offset, terms`` for distinct phrases, analyzed as texts are.

    ``offset`` counts places from the phrase's first term. A stop word leaves a
    place between terms, and none at the ends. A phrase without terms gives no row.
    """
    analyzed = text.full_chain(phrases.select("phrase", F.col("phrase").alias("value")).where("phrase is not null").distinct())
    return (analyzed.groupBy("phrase").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("terms"),
                                           F.collect_list(F.struct("term", "position")).alias("places"))
            .select("phrase", "terms", "first", F.explode("places").alias("place"))
            .select("phrase", "place.term", (F.col("place.position") - F.col("first")).alias("offset"), "terms"))


def find_phrases(places: DataFrame, terms: DataFrame) -> DataFrame:
    """``phrase, collection, field, id, occurrences`` for the phrases of ``phrase_terms`` in an index.

    Every place of a term says where a phrase would have to start; it occurs where
    all of its terms agree. Starts are counted by place, so a very common term
    burdens no single task.
    """
    value = ["phrase", "collection", "field", "id"]
    starts = places.join(terms, "term").withColumn("start", F.col("position") - F.col("offset"))
    return (starts.groupBy(*value, "element", "start", "terms").agg(F.count(F.lit(1)).alias("found")).where("found = terms")
            .groupBy(*value).agg(F.count(F.lit(1)).alias("occurrences")))


def search_phrases(spark: SparkSession, source_dir: str, phrases: DataFrame, target: str | None = None) -> DataFrame:
    """Find the documents in which phrases (column ``phrase``) occur, and how often in each field.

    The index is built if ``target`` has none, and used again by later searches,
    which read only the parts that hold the phrases' terms. An occurrence lies
    within one value, never across two elements of an array.
    """
    prepare(spark)
    folder = target or new_run_folder(spark, "phrases")
    store = CollectionStore(spark, f"{folder}/indexes")
    if not store.exists(INDEX):
        store = build_position_index(spark, source_dir, folder)
    terms = phrase_terms(phrases).checkpoint()
    return find_phrases(store.read_for(INDEX, terms.select("term"), key="term"), terms)


def search_genre_names(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Where the names of genres occur in the texts of all documents."""
    names = read_table(spark, source_dir, "genre").select(F.col("name").alias("phrase"))
    return search_phrases(spark, source_dir, names, target)
