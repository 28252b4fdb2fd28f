"""Interrupted writes, reopened stores, idle cycles, cursors and late events."""

from pyspark.sql import functions as F

from catalog_fixture import ts, uid, write_catalog
from reelsync import schemas
from reelsync.functions.cursors import cursor_texts
from reelsync.operators.store import CollectionStore, TableVersions
from reelsync.plans import catalog, stored, sync
from reelsync.streaming import sync as streaming

SCHEMA = "id string, v string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_leftover_folders_of_a_crashed_write_do_no_harm(spark, tmp_path):
    store, rows = CollectionStore(spark, str(tmp_path / "c"), buckets=4), spark.createDataFrame([("a", "1")], SCHEMA)
    store.replace("t", rows)
    # Made up: what a writer leaves behind that dies before it publishes.
    rows.write.parquet(str(tmp_path / "c/t/v=000002/delta/bucket=0"))
    store.upsert("t", spark.createDataFrame([("b", "2")], SCHEMA))
    assert _rows(store.read("t")) == [("a", "1"), ("b", "2")]
    tables = TableVersions(spark, str(tmp_path / "s"))
    (tmp_path / "s/t/v=000001-dead").mkdir(parents=True)
    assert tables.write("t", rows) == 1 and _rows(tables.read("t")) == [("a", "1")]


def test_a_store_keeps_its_bucket_count(spark, tmp_path):
    rows = spark.range(200).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("v"))
    CollectionStore(spark, str(tmp_path), buckets=16).replace("t", rows)
    reopened = CollectionStore(spark, str(tmp_path), buckets=64)
    for i in range(3):
        reopened.upsert("t", spark.createDataFrame([(str(i), "new")], SCHEMA))
    found = dict(_rows(reopened.read("t")))
    assert len(found) == 200 == reopened.read("t").count() and found["1"] == "new" and found["7"] == "old"


def test_idle_cycles_write_nothing_and_merges_keep_all_cursors(spark, tmp_path):
    src, target = write_catalog(spark, str(tmp_path / "src")), str(tmp_path / "t")
    sync.sync_cycle(spark, src, target)
    place = sync.SyncTarget(spark, target)
    saved = cursor_texts(place.tables.read("cursors"))
    before = {name: place.store.version(name) for name in schemas.COLLECTIONS}, place.tables.version("cursors")
    assert {r.selected for r in sync.sync_cycle(spark, src, target).collect()} == {0}
    assert before == ({name: place.store.version(name) for name in schemas.COLLECTIONS}, place.tables.version("cursors"))
    for job in (sync.merge_film_feeds_job, sync.merge_film_feeds_changed_only_job):
        job(spark, src, target)
        assert cursor_texts(place.tables.read("cursors")) == saved


def test_events_are_labelled_however_late_they_arrive(spark, tmp_path):
    src = write_catalog(spark, str(tmp_path / "src"))

    def arrive(part, rows):  # made-up change notifications
        events = [(i, "film_work", uid("f", 1), "update", ts(at), ts(at)) for i, at in rows]
        spark.createDataFrame(events, schemas.CHANGE_EVENT).coalesce(1).write.parquet(str(tmp_path / f"events/part{part}"))

    def labelled():
        made = streaming.stream_late_change_labels(spark, src, str(tmp_path / "events/part*"), str(tmp_path / "out"))
        return sorted(r.event_id for r in made.collect())

    arrive(0, [(1, "2021-06-01 00:00:00")])
    assert labelled() == [1]
    arrive(1, [(2, "2021-01-01 00:00:00"), (3, "2021-12-01 00:00:00"), (1, "2021-06-01 00:00:00")])
    assert labelled() == [1, 2, 3]


def test_mapping_report_on_malformed_bodies(spark):
    # Made-up bodies: text behind the value, a repeated key, a list, and a cut-off object.
    bodies = ['{"id":"a"} trailing', '{"id":"a","id":"b","actors":[{"age":1}]}', "[1]", '{"id":', None, '{"id":"a"}']
    docs = spark.createDataFrame([(str(i), "movies", body) for i, body in enumerate(bodies)],
                                 "doc_id string, collection string, body string")
    found = {r.doc_id: (r.status, r.undeclared) for r in stored.strict_mapping_report(docs).collect()}
    assert found == {"0": ("unreadable", []), "1": ("refused", ["actors.age"]), "2": ("ok", []),
                     "3": ("unreadable", []), "4": ("unreadable", []), "5": ("ok", [])}


def test_ids_with_a_line_break_and_values_beyond_32_bits(spark, tmp_path):
    from catalog_fixture import FILMS
    from reelsync.functions.ids import canonical_uuid
    row = spark.createDataFrame([(uid("f", 1) + "\n",)], "id string").select(canonical_uuid("id")).first()
    assert row[0] == uid("f", 1)
    big = (uid("f", 8), "Too Dear", None, 1.0, "movie", *FILMS[0][5:9], 1e300)
    src = write_catalog(spark, str(tmp_path / "src"), films=[*FILMS, big])
    out = catalog.project_typed_values(spark, src, str(tmp_path / "t"))
    assert uid("f", 8) not in {r.id for r in out.collect()} and out.count() == len(FILMS)
    rejects = sync.SyncTarget(spark, str(tmp_path / "t")).rejects().collect()
    assert [(r.id, r.reasons) for r in rejects] == [(uid("f", 8), ["price_overflow"])]


def test_invalid_records_can_stop_a_job(spark, tmp_path):
    import pytest

    from catalog_fixture import FILMS
    from reelsync.operators.validation import InvalidRecordsError
    src = write_catalog(spark, str(tmp_path / "src"), films=[*FILMS, (uid("f", 9), None, *FILMS[0][2:])])
    with pytest.raises(InvalidRecordsError):
        catalog.validate_film_records(spark, src, on_invalid="fail")
