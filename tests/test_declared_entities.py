"""Feeds of declared entities, on tables made up for the tests."""

import pytest

from catalog_fixture import GENRES, ts, uid, write_catalog
from reelsync.functions.cursors import cursor_texts
from reelsync.operators.validation import InvalidRecordsError
from reelsync.plans import declared, sync


def _shop(spark, orders):
    tables = {
        "orders": (orders, "o_orderkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"),
        "lineitem": ([(1, 7, 1), (1, 7, 1), (1, 5, 1), (1, None, 9), (2, 8, None), (None, 5, 1)],
                     "l_orderkey long, l_partkey long, l_suppkey long"),
        "part": ([(5, " Nut "), (7, None)], "p_partkey long, p_name string"),
        "supplier": ([(1, "Ann")], "s_suppkey long, s_name string")}
    return lambda name: spark.createDataFrame(*tables[name])


def test_orders_hold_their_parts_and_suppliers(spark, tmp_path):
    target, place = str(tmp_path), sync.SyncTarget(spark, str(tmp_path))
    place.write_cursors(spark.createDataFrame([("genre", ts("2021-05-05 00:00:00"))], "feed string, cursor timestamp"))
    orders = [(1, "O", 10.0, ts("1995-01-02 00:00:00")), (2, None, 5.0, ts("1996-01-01 00:00:00")),
              (3, "F", None, ts("1997-01-01 00:00:00")), (4, "F", 1.0, ts("1995-01-01 00:00:00")), (5, "F", 1.0, None)]
    with pytest.raises(InvalidRecordsError):
        declared.sync_declared_entity(spark, declared.ORDERS, _shop(spark, orders), target, on_invalid="fail")
    assert not place.store.exists("orders")
    made = declared.sync_declared_entity(spark, declared.ORDERS, _shop(spark, orders), target)
    assert sorted(map(tuple, made.collect())) == [(1, "O", 10.0, [(5, " Nut "), (7, None)], [(1, "Ann")]), (2, None, 5.0, [], [])]
    assert [(r.collection, r.id, r.reasons) for r in place.rejects().collect()] == [("orders", "3", ["o_totalprice_null"])]
    cursors = cursor_texts(place.saved_cursors(), ["orders", "genre"])
    assert cursors == {"orders": "1997-01-01 00:00:00.000000", "genre": "2021-05-05 00:00:00.000000"}
    # Later, one order changes and one is new: the others are left as they are.
    later = [(1, "P", 11.0, ts("1998-01-01 00:00:00")), (2, "never read", 0.0, ts("1996-01-01 00:00:00"))]
    declared.sync_declared_entity(spark, declared.ORDERS, _shop(spark, later), target)
    assert {r.id: r.status for r in place.store.read("orders").collect()} == {1: "P", 2: None}


def test_any_tables_can_be_declared(spark, tmp_path):
    films = declared.Entity(
        "genre_films", "genre", "id", "modified", {"name": "name"}, uuid_keys=True, references=(
            declared.Reference("films", "film_work", "id", {"id": "id", "title": "title"}, "genre_film_work", "genre_id",
                               "film_work_id"),))
    links = [(uid("f", 1).upper(), f" {uid('g', 1)}"), (uid("f", 1), uid("g", 1)), (uid("f", 8), uid("g", 1)), ("n/a", uid("g", 2))]
    src = write_catalog(spark, str(tmp_path / "src"), links=links,
                        genres=[(uid("g", 1).upper(), *GENRES[0][1:]), *GENRES[1:]])
    made = declared.sync_declared_entity(spark, films, lambda name: spark.read.parquet(f"{src}/{name}.parquet"), str(tmp_path / "t"))
    assert sorted(map(tuple, made.collect())) == [
        (uid("g", 1), "Action", [(uid("f", 1), "Star Wars")]), (uid("g", 2), "Drama", []), (uid("g", 3), "Unused", [])]
    # The catalog's own feeds share the target and keep this feed's cursor.
    sync.sync_genres(spark, src, str(tmp_path / "t"))
    saved = cursor_texts(sync.SyncTarget(spark, str(tmp_path / "t")).saved_cursors(), ["genre_films", "genre"])
    assert set(saved.values()) == {"2021-01-03 00:00:00.000000"}


def test_a_field_cannot_be_declared_twice():
    with pytest.raises(ValueError):
        declared.Entity("c", "t", "k", "m", {"id": "k"})


def test_only_changed_records_reach_the_scan(spark, small_dir):
    root = spark.read.parquet(f"{small_dir}/orders.parquet")
    plan = declared.changed_records(declared.ORDERS, root, "1996-01-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(o_orderdate" in plan


def test_links_are_folded_by_as_many_tasks_as_they_need(spark, monkeypatch):
    from reelsync.plans import declared
    monkeypatch.setattr(declared, "LINKS_PER_TASK", 10)
    tables = {"lineitem": spark.range(60).selectExpr("id % 7 l_orderkey", "id % 5 l_partkey", "id % 3 l_suppkey"),
              "part": spark.range(5).selectExpr("id p_partkey", "concat('part ', id) p_name"),
              "supplier": spark.range(3).selectExpr("id s_suppkey", "concat('supplier ', id) s_name")}
    records = spark.range(7).selectExpr("id", "named_struct('o_orderstatus', 'O', 'o_totalprice', 1.0D) record")
    found = declared.entity_documents(declared.ORDERS, records, tables.__getitem__)
    assert "hashpartitioning(id" in (plan := found._jdf.queryExecution().toString()) and ", 7), REPARTITION_BY_NUM" in plan
    assert {(len(row.parts), len(row.suppliers)) for row in found.collect()} == {(5, 3)}
