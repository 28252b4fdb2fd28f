"""Jobs over large tables move ids and texts once, with the right results."""

import pytest
from pyspark.sql import functions as F

from catalog_fixture import C, PERSONS, ts, uid, write_catalog
from reelsync import schemas
from reelsync.operators import changes, documents
from reelsync.operators import store as stores
from reelsync.plans import touched
from reelsync.plans.feeds import FeedOutput, Keyed, documents_of, merge_film_feeds_changed_only
from reelsync.plans.repair import differences, expected_collections
from reelsync.plans.sync import SyncTarget, film_keys, saved_selection
from reelsync.session import prepare
from reelsync.sources.tables import load_catalog
from reelsync.streaming.sync import affected_films


@pytest.fixture(scope="module")
def kv(spark, tmp_path_factory):
    return Keyed.of(load_catalog(prepare(spark), write_catalog(spark, str(tmp_path_factory.mktemp("catalog")))))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_changed_only_films_are_built_once_by_the_last_feed(spark, kv):
    cursors = dict.fromkeys(schemas.FEEDS, "2021-01-01 12:00:00")  # since then, Ann Lee (p1) and Action (g1) did not change
    picked = spark.createDataFrame([("filmwork_fw", uid("f", 1)), ("filmwork_p", uid("f", 1)), ("filmwork_fw", uid("f", 2)),
                                    ("filmwork_g", uid("f", 2)), ("filmwork_fw", uid("f", 3))], "feed string, key string")
    docs, _ = merge_film_feeds_changed_only(kv, cursors, picked)
    found = {r.id: (r.actors_names, r.writers_names, r.director, [g.name for g in r.genre]) for r in docs.collect()}
    assert found == {uid("f", 1): (["Ann Lee"], [], ["Bob Ray"], ["Action", "Drama"]),
                     uid("f", 2): (["Bob Ray"], [], [], ["Drama"]), uid("f", 3): ([], [], [], [])}
    assert _plan(docs).count("Aggregate") == 1


def test_outcomes_do_not_move_documents(spark, kv):
    keys = spark.createDataFrame([("movies", uid("f", 1)), ("persons", uid("p", 9)), ("genres", "n/a")], "collection string, id string")
    found = touched.outcomes(kv, keys)
    assert {(r.collection, r.id): r.outcome for r in found.collect()} == {
        ("movies", uid("f", 1)): "written", ("persons", uid("p", 9)): "gone", ("genres", "n/a"): "gone"}
    assert _plan(found).startswith("Union")


def test_a_large_collection_is_written_once(spark, tmp_path, monkeypatch):
    rows = [(f"{i * 7919:08x}", f"{i * 104729 % 99991:x}") for i in range(2_000)]
    spark.createDataFrame(rows, "id string, v string").coalesce(1).write.parquet(str(tmp_path / "source rows"))
    monkeypatch.setattr(stores, "BUCKET_BYTES", 2_000)
    store, writes = stores.CollectionStore(spark, str(tmp_path / "c"), buckets=4), []
    write = store._write_buckets
    monkeypatch.setattr(store, "_write_buckets", lambda *args, **more: (writes.append(args[2]), write(*args, **more))[1])
    store.replace("c", spark.read.parquet(str(tmp_path / "source rows")))
    assert len(writes) == 1 and store.manifest("c")["count"] > 4 and sorted(map(tuple, store.read("c").collect())) == sorted(rows)


def test_films_reached_by_several_events_come_once(spark, kv):
    events = [(i, kind, key, "update", ts(f"2021-02-0{i} 00:00:00"), C) for i, (kind, key) in enumerate(
        [("film_work", uid("f", 1)), ("person", PERSONS[0][0]), ("genre", uid("g", 2))], 1)]
    found = affected_films(kv, spark.createDataFrame(events, schemas.CHANGE_EVENT))
    assert sorted((r.fid, r.modified) for r in found.collect()) == [
        (uid("f", 1), ts("2021-02-03 00:00:00")), (uid("f", 2), ts("2021-02-03 00:00:00"))]


def test_films_of_changed_persons_are_found_by_bytes(kv):
    found = changes.films_of_changed_persons(kv.films, kv.credits, kv.persons, "2021-01-03 12:00:00")
    assert [(r.fid, r.modified) for r in found.collect()] == [(uid("f", 2), ts("2021-01-04 00:00:00"))]
    assert "unhex" in _plan(found)


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_films_are_put_together_where_their_bucket_is_written(spark, kv, tmp_path, monkeypatch):
    store, moved = stores.CollectionStore(spark, str(tmp_path / "c")), []
    write = store._write_buckets
    monkeypatch.setattr(store, "_write_buckets", lambda *args, **more: (moved.append(not more.get("together")), write(*args, **more))[1])
    keys = kv.films.select(F.col("fid").alias("key"))
    for name, wanted in (("movies", keys), ("persons", kv.persons.select(F.col("pid").alias("key")))):
        store.ensure(name, schemas.DOCUMENT_SCHEMAS[name])
        for _ in range(2):  # the first fill, and an upsert into a filled collection
            buckets = kv.buckets_in(store, name)
            docs = documents_of(kv, name, wanted, buckets=buckets)[0]
            version = store.upsert(name, docs, placed=buckets)
            plain = documents_of(kv, name, wanted)[0]
            assert sorted(map(str, store.read(name).collect())) == sorted(map(str, plain.collect()))
            for folder in [p for paths in store.manifest(name, version)["buckets"].values() for p in paths]:
                assert len(spark.read.parquet(f"{store.root}/{folder}").inputFiles()) <= documents.BUCKET_PARTS
    assert moved and not any(moved)


def test_outcomes_are_written_where_they_are(spark, kv, tmp_path, monkeypatch):
    target, moved = SyncTarget(spark, str(tmp_path)), []
    target.ensure_collections()
    write = stores.CollectionStore._write_buckets
    monkeypatch.setattr(stores.CollectionStore, "_write_buckets", lambda *args, **more: (
        moved.append((args[3].rsplit("/collections/")[1].split("/")[0], not more.get("together"))), write(*args, **more))[1])
    buckets = {name: kv.buckets_in(target.store, name) for name in schemas.COLLECTIONS}
    keys = spark.createDataFrame([("movies", uid("f", 1)), ("movies", uid("f", 2)), ("persons", uid("p", 1))], "collection string, id string")
    touched.publish(target, touched.outcomes(kv, keys, buckets).checkpoint(), buckets=buckets)
    assert sorted(moved) == [("movies", False), ("persons", False)]
    assert {r.id for r in target.store.read("movies").collect()} == {uid("f", 1), uid("f", 2)}


def test_built_documents_stay_where_they_are_compared(spark, kv):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = spark.createDataFrame([(uid("f", 1).upper(), "{}"), ("n/a", "{}")], "doc_id string, body string")
        built = expected_collections(kv)[0]["movies"]
        found = differences(stored, built, "movies")
        assert _exchanges(found) == _exchanges(built) + 1  # only stored documents move
        assert {(r.id, r.action) for r in found.collect()} == {
            (uid("f", 1), "index"), (uid("f", 2), "index"), (uid("f", 3), "index"), (uid("f", 4), "index"), ("n/a", "delete")}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_credits_of_persons_meet_where_their_bucket_is_written(kv):
    keys = kv.persons.select(F.col("pid").alias("key"))
    docs, plain = (documents_of(kv, "persons", keys, buckets=buckets)[0] for buckets in (16, None))
    assert docs._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 2  # sums, then buckets
    assert sorted(map(str, docs.collect())) == sorted(map(str, plain.collect()))


def test_selected_keys_move_as_bytes(spark, kv, monkeypatch):
    plans = []
    monkeypatch.setattr(type(kv.films), "checkpoint", lambda df: (plans.append(_plan(df)), df)[1])
    picked = kv.films.select(F.lit("filmwork_fw").alias("feed"), F.col("fid").alias("key"))
    assert {r.key for r in film_keys(picked.union(picked)).collect()} == {uid("f", n) for n in range(1, 5)}
    assert "unhex" in plans[0]
    genres = spark.createDataFrame([("n/a", C), ("n/a", C), (uid("g", 1), C)], "key string, change_time timestamp")
    films = picked.select("key", F.lit(C).alias("change_time"))
    outs = {feed: FeedOutput(feed, "", rows, None, None) for feed, rows in (("genre", genres), ("filmwork_fw", films))}
    keys, table = saved_selection(spark, outs, dict.fromkeys(outs, "2019-01-01 00:00:00"))
    assert {r.key for r in keys.where("feed = 'genre'").collect()} == {"n/a", uid("g", 1)}
    assert {r.feed: r.selected for r in table.collect()} == {"genre": 2, "filmwork_fw": 4}


def test_collections_take_little_room(spark, tmp_path):
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    store = stores.CollectionStore(spark, str(tmp_path / "c"), buckets=1)
    store.replace("c", rows)
    assert store._fs.size(f"{store.root}/c") < 20_000 * 24  # ids of 32 random digits
