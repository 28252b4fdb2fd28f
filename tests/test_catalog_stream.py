"""The stream of all collections, on events made up for the test."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from catalog_fixture import FILMS, PERSONS, ts, uid, write_catalog
from reelsync import schemas
from reelsync.plans import sync
from reelsync.streaming.catalog import stream_sync_catalog


def test_a_stop_between_two_writes_repeats_nothing(spark, tmp_path):
    src = write_catalog(spark, str(tmp_path / "src"), films=[*FILMS, (uid("f", 7), None, *FILMS[0][2:])])
    t0, target = ts("2021-03-01 00:00:00"), str(tmp_path / "t")
    place = sync.SyncTarget(spark, target)
    place.ensure_collections()
    stored = [(uid("f", i), "stored before") for i in (7, 8)]  # one is invalid today, one is gone
    rows = spark.createDataFrame(stored, "id string, title string").selectExpr(
        *[name if name in ("id", "title") else f"cast(null as {kind}) {name}" if "array" not in kind else f"cast(array() as {kind}) {name}"
          for name, kind in ((f.name, f.dataType.simpleString()) for f in schemas.MOVIE_DOCUMENT)])
    place.store.upsert("movies", rows)

    def arrive(part, *events):
        spark.createDataFrame([(i, entity, key, op, None, t0) for i, (entity, key, op) in enumerate(events)], schemas.CHANGE_EVENT) \
            .coalesce(1).write.parquet(str(tmp_path / f"events/part{part}"))

    arrive(0, ("person", uid("p", 9), "delete"), ("genre", uid("g", 1).upper(), "delete"), ("film_work", uid("f", 7), "update"),
           ("film_work", uid("f", 8), "update"), ("film_work", "n/a", "insert"), ("person", uid("p", 9), "delete"))
    events, seen = str(tmp_path / "events/part*"), []

    def stop(name):
        seen.append(name)
        if name == "genres":
            raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException):
        stream_sync_catalog(spark, src, events, target, before_write=stop)
    before = {name: place.store.version(name) for name in schemas.COLLECTIONS}
    assert seen == ["movies", "genres"] and before == {"movies": 2, "genres": 0, "persons": 0}
    made = {(r.collection, r.id): (r.outcome, r.document) for r in stream_sync_catalog(spark, src, events, target).collect()}
    assert {key: outcome for key, (outcome, _) in made.items()} == {
        ("movies", uid("f", 1)): "written", ("movies", uid("f", 2)): "written", ("movies", uid("f", 7)): "rejected",
        ("movies", uid("f", 8)): "deleted", ("persons", uid("p", 9)): "deleted", ("genres", uid("g", 1)): "written"}
    assert json.loads(made["genres", uid("g", 1)][1])["name"] == "Action" and made["movies", uid("f", 7)][1] is None
    assert {name: place.store.version(name) for name in schemas.COLLECTIONS} == {"movies": 2, "genres": 1, "persons": 1}
    assert {r.id for r in place.store.read("movies").collect()} == {uid("f", 1), uid("f", 2), uid("f", 7)}
    assert [(r.id, r.reasons) for r in place.rejects().collect()] == [(uid("f", 7), ["title_null"])]
    arrive(1, ("person", PERSONS[1][0], "update"))
    stream_sync_catalog(spark, src, events, target)
    assert place.rejects().count() == 1 and place.store.read("persons").count() == 1
