"""Rows of the term, keyword and nested-ref indexes on the hand-made catalog."""

import json

from catalog_fixture import C, uid, write_catalog
from reelsync.plans import text_index


def _stored_movies(spark, folder, titles):
    """Write made-up stored documents, each with only a title."""
    rows = [(i, "movies", json.dumps({"id": i, "title": title}), C) for i, title in titles.items()]
    spark.createDataFrame(rows, "doc_id string, collection string, body string, indexed_at timestamp").coalesce(1) \
        .write.parquet(f"{folder}/indexed_doc.parquet")


def test_term_index_rows(spark, tmp_path):
    src = write_catalog(spark, str(tmp_path / "src"))
    made = text_index.build_term_index(spark, src, str(tmp_path / "out"))
    rows = {(r.collection, r.field, r.term, r.id, r.tf) for r in made.collect()}
    assert {row[1:] for row in rows if row[0] == "genres"} == {
        ("name", "action", uid("g", 1), 1), ("description", "fast", uid("g", 1), 1),
        ("description", "film", uid("g", 1), 1), ("name", "drama", uid("g", 2), 1), ("name", "unus", uid("g", 3), 1)}
    assert {row[2:] for row in rows if row[:2] == ("movies", "actors_names")} == {
        ("ann", uid("f", 1), 2), ("lee", uid("f", 1), 2), ("bob", uid("f", 2), 1), ("rai", uid("f", 2), 1)}


def test_keyword_index_rows(spark, tmp_path):
    src = write_catalog(spark, str(tmp_path / "src"))
    rows = {(r.collection, r.field, r.value) for r in text_index.build_keyword_index(spark, src).collect()
            if r.id == uid("p", 4)}
    assert rows == {("persons", "id", uid("p", 4)), ("persons", "name.raw", "Иван Петров"),
                    ("persons", "role", "producer"), ("persons", "film_ids", uid("f", 2))}


def test_nested_refs_keep_id_and_name_together(spark, tmp_path):
    src = write_catalog(spark, str(tmp_path / "src"))
    rows = {tuple(r) for r in text_index.flatten_nested_refs(spark, src).collect()}
    assert rows == {
        (uid("f", 1), "genre", 0, uid("g", 1), "Action"), (uid("f", 1), "genre", 1, uid("g", 2), "Drama"),
        (uid("f", 1), "actors", 0, uid("p", 1), "Ann Lee"), (uid("f", 1), "actors", 1, uid("p", 3), "Ann Lee"),
        (uid("f", 1), "writers", 0, uid("p", 1), "Ann Lee"),
        (uid("f", 2), "genre", 0, uid("g", 2), "Drama"), (uid("f", 2), "actors", 0, uid("p", 2), "Bob Ray")}


def test_term_index_update_replaces_changed_films_and_keeps_an_index(spark, tmp_path):
    target = str(tmp_path / "out")

    def titles(name, stored):
        src = write_catalog(spark, str(tmp_path / name))
        _stored_movies(spark, src, stored)
        rows = text_index.update_term_index(spark, src, target).where("field = 'title'").collect()
        return {(r.id, r.term) for r in rows if r.id in (uid("f", 1), uid("f", 8))}

    want = {(uid("f", 1), "star"), (uid("f", 1), "war"), (uid("f", 8), "kept")}
    assert titles("first", {uid("f", 1): "Stale", uid("f", 8): "Kept"}) == want
    assert titles("second", {uid("f", 8): "Other"}) == want  # the index exists, so stored documents are not read again
