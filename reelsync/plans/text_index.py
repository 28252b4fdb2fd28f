"""Text jobs: token tables of film text, and the term and keyword indexes of the
three collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.cursors import cursor_texts
from reelsync.operators import text
from reelsync.operators.store import CollectionStore
from reelsync.plans.catalog import (rebuild_genres_documents, rebuild_movies_documents,
                                    rebuild_persons_documents)
from reelsync.plans.feeds import movies_by_film
from reelsync.plans.sync import _start, _target
from reelsync.session import new_run_folder, prepare
from reelsync.sources.tables import read_table


def film_text_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, field, value`` for the title and description of every film row."""
    prepare(spark)
    films = read_table(spark, source_dir, "film_work")
    pairs = F.array(F.struct(F.lit("title").alias("field"), F.col("title").alias("value")),
                    F.struct(F.lit("description").alias("field"), F.col("description").alias("value")))
    return (films.select("id", F.explode(pairs).alias("p"))
            .select("id", "p.field", "p.value"))


def _film_tokens(spark, source_dir) -> DataFrame:
    return text.tokenize(film_text_values(spark, source_dir))


def _out(df: DataFrame) -> DataFrame:
    return df.select("id", "field", "position", "term")


def tokenize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowercase word tokens of film titles and descriptions, with positions."""
    return _out(_film_tokens(spark, source_dir))


def drop_english_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film tokens without English stop words; positions keep their gaps."""
    return _out(text.drop_english_stopwords(_film_tokens(spark, source_dir)))


def _film_chain(spark, source_dir, upto) -> DataFrame:
    return _out(text.analyze(text.drop_english_stopwords(_film_tokens(spark, source_dir)), upto))


def stem_english(spark: SparkSession, source_dir: str) -> DataFrame:
    """Porter stems of film tokens after stop-word removal."""
    return _film_chain(spark, source_dir, "stem_english")


def strip_possessives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film terms with possessive endings removed, after stemming."""
    return _film_chain(spark, source_dir, "strip_possessives")


def drop_russian_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film terms without Russian stop words."""
    return _film_chain(spark, source_dir, "drop_russian_stopwords")


def stem_russian(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final terms of the Russian-English analyzer for film text."""
    return _film_chain(spark, source_dir, "stem_russian")


def _all_documents(spark, source_dir):
    kv, _ = _start(spark, source_dir)
    movies, _ = rebuild_movies_documents(kv)
    persons, _ = rebuild_persons_documents(kv)
    genres = rebuild_genres_documents(kv)
    return {"movies": movies, "genres": genres, "persons": persons}


def _text_values_of(docs: dict) -> DataFrame:
    out = None
    for name, d in docs.items():
        v = text.text_values(d, name)
        out = v if out is None else out.unionByName(v)
    return out


def all_text_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, field, element, value, collection`` for every text value of the three rebuilt collections."""
    return _text_values_of(_all_documents(spark, source_dir))


def build_term_index(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Inverted term index of all analyzed text fields, written by collection and field."""
    terms = text.term_rows(_text_values_of(_all_documents(spark, source_dir)))
    folder = target or new_run_folder(spark, "terms")
    # Each task writes one file for each of the few fields, so that terms need not move again.
    terms.write.partitionBy("collection", "field").parquet(f"{folder}/terms")
    return spark.read.parquet(f"{folder}/terms").select("collection", "field", "term", "id", "tf")


def term_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document and total frequency of every term per collection and field."""
    terms = text.term_rows(_text_values_of(_all_documents(spark, source_dir)))
    return text.term_statistics(terms)


def build_keyword_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact values of the keyword fields of the three collections."""
    out = None
    for name, d in _all_documents(spark, source_dir).items():
        k = text.keyword_values(d, name)
        out = k if out is None else out.unionByName(k)
    return out


def flatten_nested_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each nested genre, actor and writer ref of every movie, id and name paired."""
    kv, _ = _start(spark, source_dir)
    movies, _ = rebuild_movies_documents(kv)
    return text.flatten_nested_refs(movies)


def update_term_index(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Maintain the movies term index incrementally.

    If ``target`` has no index yet, one is built from the stored movie bodies. A
    cycle's changed-film documents then replace the term rows of exactly the
    documents they rewrite (all rows of a rewritten id go, its new rows come
    in). Only the buckets of touched ids are rewritten.
    """
    kv, saved = _start(spark, source_dir)
    t = _target(spark, target, "term-update")
    store = CollectionStore(spark, f"{t.root}/indexes")
    if not store.exists("movie_terms"):
        stored = (read_table(spark, source_dir, "indexed_doc")
                  .where(F.col("collection") == "movies")
                  .select(F.col("doc_id").alias("id"), "body"))
        store.replace("movie_terms", text.term_rows(text.movie_text_from_json(stored)))
    delta_docs = movies_by_film(kv, cursor_texts(saved)["filmwork_fw"]).documents \
        .checkpoint(eager=True)
    new_terms = text.term_rows(text.text_values(delta_docs, "movies"))
    store.upsert("movie_terms", new_terms, removed_keys=delta_docs.select("id"))
    return store.read("movie_terms").select("collection", "field", "term", "id", "tf")
