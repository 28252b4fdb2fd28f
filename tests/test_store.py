"""Versioned collections: upserts replace whole rows by id and are idempotent."""

from reelsync.operators.store import CollectionStore

SCHEMA = "id string, v string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_and_never_deletes(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path), buckets=4)
    assert store.ensure("c", spark.createDataFrame([], SCHEMA).schema) is False
    assert store.ensure("c", spark.createDataFrame([], SCHEMA).schema) is True
    store.upsert("c", spark.createDataFrame([(str(i), "old") for i in range(20)], SCHEMA))
    delta = spark.createDataFrame([("3", "new"), ("30", "new")], SCHEMA)
    v = store.upsert("c", delta)
    got = dict(_rows(store.read("c")))
    assert len(got) == 21 and got["3"] == "new" and got["30"] == "new" and got["4"] == "old"
    assert _rows(store.read_written("c", v)) == [("3", "new"), ("30", "new")]
    store.upsert("c", delta)
    assert dict(_rows(store.read("c"))) == got
    # Earlier versions stay readable.
    assert dict(_rows(store.read("c", 1)))["3"] == "old"


def test_removed_keys_drop_all_rows_of_a_key(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path), buckets=4)
    store.replace("t", spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1")], SCHEMA))
    store.upsert("t", spark.createDataFrame([("b", "9")], SCHEMA),
                 removed_keys=spark.createDataFrame([("a",), ("b",)], "id string"))
    assert _rows(store.read("t")) == [("b", "9")]


def test_sharded_batches_are_bounded_and_ordered(spark):
    from pyspark.sql import functions as F
    from reelsync.operators.batches import assign_sharded_batches
    df = spark.range(0, 1050).select(F.format_string("id%04d", "id").alias("id"),
                                     (F.col("id") % 7).cast("timestamp").alias("modified"))
    out = assign_sharded_batches(df, 100, 3).collect()
    assert len(out) == 1050
    by_batch = {}
    for r in out:
        by_batch.setdefault((r["shard"], r["batch"]), []).append(r)
    assert max(len(v) for v in by_batch.values()) <= 100
    for shard in {r["shard"] for r in out}:
        rows = sorted((r for r in out if r["shard"] == shard), key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (r["modified"], r["id"]))


def test_a_large_first_fill_is_split_without_moving_rows_again(spark, tmp_path, monkeypatch):
    from reelsync.operators import store as module
    monkeypatch.setattr(module, "BUCKET_BYTES", 2_000)
    store, moved = CollectionStore(spark, str(tmp_path), buckets=4), []
    write = store._write_buckets
    monkeypatch.setattr(store, "_write_buckets", lambda *args, together=False: (moved.append(not together),
                                                                                write(*args, together=together))[1])
    rows = [(f"{i * 7919:08x}", f"{i * 104729 % 99991:x}") for i in range(2_000)]
    store.ensure("c", spark.createDataFrame([], SCHEMA).schema)
    store.upsert("c", spark.createDataFrame(rows, SCHEMA))
    assert moved == [True, False] and store.manifest("c")["count"] % 4 == 0
    store.upsert("c", spark.createDataFrame([(rows[5][0], "new")], SCHEMA))
    assert dict(_rows(store.read("c"))) == {**dict(rows), rows[5][0]: "new"}


def test_kept_rows_do_not_move_and_files_stay_few(spark, tmp_path, monkeypatch):
    from reelsync.operators import store as module
    monkeypatch.setattr(module, "MOST_BROADCAST_KEYS", 30)
    monkeypatch.setattr(module, "MOST_FILES", 3)
    store, moved = CollectionStore(spark, str(tmp_path), buckets=4), []
    write = store._write_buckets
    monkeypatch.setattr(store, "_write_buckets", lambda rows, key, folder, count, together=False: (
        moved.append(not together) if "/kept" in folder else None, write(rows, key, folder, count, together))[1])
    want = {str(i): "old" for i in range(200)}
    store.replace("c", spark.createDataFrame(list(want.items()), SCHEMA))
    for turn in range(6):
        new = {str(i): f"turn {turn}" for i in range(turn, 200, 4)}
        want |= new
        store.upsert("c", spark.createDataFrame(list(new.items()), SCHEMA))
        assert dict(_rows(store.read("c"))) == want and store.read("c").count() == 200
    assert moved[0] is False and len(moved) > 6
    assert len(store.read("c").inputFiles()) <= 4 * 8
