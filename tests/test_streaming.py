"""Streams over change files the test writes itself equal the batch result."""

from pyspark.sql import functions as F

from catalog_fixture import write_catalog, uid, ts
from reelsync import schemas
from reelsync.plans import catalog
from reelsync.streaming import sync as streaming


def _events(spark, folder, rows, part):
    spark.createDataFrame(rows, schemas.CHANGE_EVENT).coalesce(1).write.parquet(f"{folder}/part{part}")


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    src = write_catalog(spark, str(tmp_path / "src"))
    ev = str(tmp_path / "events")
    t0 = ts("2021-03-01 00:00:00")
    # Made-up change notifications; one is delivered twice and one is a delete.
    _events(spark, ev, [(1, "film_work", uid("f", 3), "update", t0, t0),
                        (1, "film_work", uid("f", 3), "update", t0, t0)], 0)
    _events(spark, ev, [(2, "person", uid("p", 2).upper(), "update", t0, t0),
                        (3, "genre", uid("g", 1), "delete", t0, t0)], 1)
    _events(spark, ev, [(4, "genre", uid("g", 2), "update", None, t0)], 2)
    pattern = f"{ev}/part*"
    resumed = streaming.resume_sync_movies(spark, src, pattern, str(tmp_path / "r"))
    straight = streaming.stream_sync_movies(spark, src, pattern, str(tmp_path / "s"))
    want = catalog.rebuild_movies(spark, src, str(tmp_path / "b")) \
        .where(F.col("id").isin(uid("f", 1), uid("f", 2), uid("f", 3)))
    rows = lambda df: sorted(map(str, df.orderBy("id").collect()))
    assert rows(resumed) == rows(want) == rows(straight)
    keys = {r["id"]: r["last_change"] for r in
            streaming.stream_affected_film_keys(spark, src, pattern, str(tmp_path / "k")).collect()}
    assert keys == {uid("f", 1): t0, uid("f", 2): t0, uid("f", 3): t0}


def test_many_events_of_one_person_reach_its_films_once(spark, tmp_path, monkeypatch):
    src = write_catalog(spark, str(tmp_path / "src"))
    # Made-up change notifications of one person, in two files.
    for part in range(2):
        _events(spark, str(tmp_path / "events"), [(part * 30 + i, "person", uid("p", 2), "update", ts(f"2021-03-{i + 1:02} 00:00:00"),
                                                   ts("2021-04-01 00:00:00")) for i in range(20 - part)], part)
    joined, films = [], streaming.affected_films
    monkeypatch.setattr(streaming, "affected_films",
                        lambda kv, events: (joined.append(None if events.isStreaming else events.count()), films(kv, events))[1])
    for pattern in ("part0", "part*"):  # the second run repeats nothing and finds only older changes
        got = streaming.stream_affected_film_keys(spark, src, str(tmp_path / "events" / pattern), str(tmp_path / pattern[:5]))
        assert {r.last_change for r in got.collect()} == {ts("2021-03-20 00:00:00")}
    assert joined == [1, 1]
