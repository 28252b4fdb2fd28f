"""Stored documents against the source and each other, links, and old rejects. All rows are made up for the tests."""

import datetime as dt
import json

from catalog_fixture import C, CREDITS, FILMS, GENRES, LINKS, PERSONS, uid, write_catalog
from reelsync import schemas
from reelsync.plans import catalog, links, rejects, repair, stored, sync
from reelsync.sources.tables import load_catalog

P1 = {"id": uid("p", 1), "name": "Ann Lee", "role": ["writer", "actor", "actor"], "film_ids": [uid("f", 1)]}


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _stored(spark, folder, docs):
    rows = [(i, name, body if body is None or isinstance(body, str) else json.dumps(body), C) for i, name, body in docs]
    _write(spark, folder, "indexed_doc", rows, schemas.INDEXED_DOC)


def test_persons_are_classified(spark, tmp_path):
    people = [*PERSONS, (uid("p", 5), None, C, C), (uid("p", 6), "Six", C, C), (uid("p", 7), "Seven", C, C)]
    src = write_catalog(spark, str(tmp_path / "src"), persons=people)
    _stored(spark, src, [
        (uid("p", 1).upper(), "persons", P1), (uid("p", 2), "persons", {**P1, "id": uid("p", 2)}),
        (uid("p", 5), "persons", "{"), (uid("p", 6), "persons", '{"id":"a"} tail'), (uid("p", 7), "persons", "[1]"),
        (uid("p", 8), "persons", None), ("N/A", "persons", P1), (uid("p", 3), "movies", P1)])
    found = {r.id: r.status for r in stored.reconcile_persons_with_source(spark, src).collect()}
    assert found == {uid("p", 1): "current", uid("p", 2): "stale", uid("p", 3): "missing", uid("p", 4): "missing",
                     uid("p", 5): "invalid_source", uid("p", 6): "unreadable", uid("p", 7): "stale",
                     uid("p", 8): "orphan", "N/A": "orphan"}


def test_repair_writes_only_what_differs_and_deletes(spark, tmp_path):
    src, target = write_catalog(spark, str(tmp_path / "src"), films=[*FILMS, (uid("f", 7), None, *FILMS[0][2:])]), str(tmp_path / "t")
    right = {r.id: r.asDict(True) for r in catalog.rebuild_movies(spark, src, str(tmp_path / "m")).collect()}
    for doc in right.values():
        doc["creation_date"] = doc["creation_date"] and doc["creation_date"].isoformat()
    f1, f2, f3, f4 = (right[uid("f", i)] for i in (1, 2, 3, 4))
    _stored(spark, src, [
        (uid("f", 1), "movies", {**f1, "actors": f1["actors"][::-1] * 2, "actors_names": f1["actors_names"][::-1], "price": 0}),
        (uid("f", 2), "movies", {**f2, "price": "9.99"}),                                    # a number as text
        (uid("f", 3), "movies", {**f3, "genre": [{"id": "x", "name": "y", "age": 1}]}),
        (uid("f", 4), "movies", json.dumps(f4) + "] tail"),
        (uid("f", 7), "movies", f1), ("no uuid", "movies", f1), (uid("p", 1), "persons", P1),
        (uid("g", 1), "genres", {"id": uid("g", 1), "name": "Action", "description": "Fast films"})])
    made = {tuple(r) for r in repair.repair_collections(spark, src, target).collect()}
    assert made == {("movies", uid("f", 2), "index"), ("movies", uid("f", 3), "index"), ("movies", uid("f", 4), "index"),
                    ("movies", uid("f", 7), "delete"), ("movies", "no uuid", "delete"),
                    *(("persons", uid("p", i), "index") for i in (2, 3, 4)), *(("genres", uid("g", i), "index") for i in (2, 3))}
    place = sync.SyncTarget(spark, target)
    bodies = {r.doc_id: json.loads(r.body) for r in place.store.read("stored_movies").collect()}
    assert set(bodies) == set(right) and bodies[uid("f", 2)] == f2 and len(bodies[uid("f", 1)]["actors"]) == 4
    assert [(r.id, r.reasons) for r in place.rejects().collect()] == [(uid("f", 7), ["title_null"])]
    assert repair.repair_collections(spark, src, target).count() == 0
    assert place.store.version("stored_movies") == 2


def test_links_between_stored_documents(spark, tmp_path):
    g1 = "{" + uid("g", 1).replace("-", "").upper() + "}"
    _stored(spark, str(tmp_path), [
        ("m1", "movies", {"genre": [{"id": g1}, {"id": uid("g", 2)}, {"id": uid("g", 2).upper()}, {"id": None}, {}, 3],
                          "actors": [{"id": "n/a"}, {"id": 5}], "writers": "none", "film_ids": [uid("f", 9)]}),
        ("m2", "movies", json.dumps({"genre": [{"id": uid("g", 3)}]}) + " tail"), ("m3", "movies", None),
        ("p1", "persons", {"film_ids": [uid("f", 1), uid("f", 2), 7, None]}),
        (uid("g", 1), "genres", None), (uid("f", 1), "movies", "{"), (uid("f", 2), "genres", {})])
    assert sorted(map(tuple, stored.check_document_links(spark, str(tmp_path)).collect())) == [
        ("movies", "m1", "actors", "n/a"), ("movies", "m1", "genre", uid("g", 2)), ("persons", "p1", "film_ids", uid("f", 2))]


def test_a_removed_credit_selects_its_film_and_person_only(spark, tmp_path):
    def run(name, **tables):
        source = load_catalog(spark, write_catalog(spark, str(tmp_path / name), **tables))
        return {(r.collection, r.id): (r.fields, json.loads(r.document)) for r in
                links.sync_changed_links(spark, source, str(tmp_path / "t")).collect()}

    assert set(run("first")) == {("movies", uid("f", 1)), ("movies", uid("f", 2)), *(("persons", uid("p", i)) for i in (1, 2, 3, 4))}
    assert run("same", credits=CREDITS[::-1] + CREDITS[:1], links=[*LINKS, (uid("f", 1), uid("g", 9))]) == {}
    fewer = run("fewer", credits=[c for c in CREDITS if c[1:3] != (uid("p", 2), "director")])
    assert {key: fields for key, (fields, _) in fewer.items()} == {
        ("movies", uid("f", 1)): ["director"], ("persons", uid("p", 2)): ["film_ids", "role"]}
    assert fewer["movies", uid("f", 1)][1]["director"] == [] and fewer["persons", uid("p", 2)][1]["role"] == ["actor"]
    more = run("more", credits=[c for c in CREDITS if c[1:3] != (uid("p", 2), "director")], links=[*LINKS, (uid("f", 4), uid("g", 1))])
    assert {key: fields for key, (fields, _) in more.items()} == {("movies", uid("f", 4)): ["genre"]}


def test_rejects_are_counted_and_tried_again(spark, tmp_path):
    src = write_catalog(spark, str(tmp_path / "src"), genres=[*GENRES, (uid("g", 4), None, None, C, C)])
    one, two = C, C + dt.timedelta(days=1)
    _write(spark, src, "reject_log", [
        (one, "movies", uid("f", 1), ["price_null", "price_null", "title_null"]), (one, "movies", f" {uid('f', 1).upper()}", ["price_null"]),
        (one, "movies", uid("f", 1), ["price_null"]), (two, "movies", uid("f", 1), ["price_null"]), (one, "movies", "n/a", [None]),
        (one, "genres", uid("g", 4), []), (one, "persons", uid("p", 9), ["name_null"]), (two, "other", uid("f", 1), ["x"])], schemas.REJECT_LOG)
    assert sorted(map(tuple, rejects.rejects_summary(spark, src).collect())) == [
        (one, "movies", "price_null", 1), (one, "movies", "title_null", 1), (one, "persons", "name_null", 1),
        (two, "movies", "price_null", 1), (two, "other", "x", 1)]
    made = {(r.collection, r.id): (r.cycles, r.outcome, r.reasons, r.document) for r in
            rejects.replay_rejects(spark, src, str(tmp_path / "t")).collect()}
    document = made["movies", uid("f", 1)][3]
    assert made == {("movies", uid("f", 1)): (2, "written", [], document), ("movies", "n/a"): (1, "gone", [], None),
                    ("genres", uid("g", 4)): (1, "rejected", ["name_null"], None), ("persons", uid("p", 9)): (1, "gone", [], None)}
    assert json.loads(document)["creation_date"] == "1977-05-25" and json.loads(document)["director"] == ["Bob Ray"]
    place = sync.SyncTarget(spark, str(tmp_path / "t"))
    row = place.store.read("movies").first()
    assert (row.id, row.creation_date, row.price) == (uid("f", 1), dt.date(1977, 5, 25), 0.0)
    assert place.tables.version("cursors") is None and place.rejects().count() == 1
