"""Plan checks: cursor filters reach the scan, no cartesian products, and
Python runs only in the stemming and delivery stages."""

import os

from reelsync.functions.cursors import cursor_texts
from reelsync.plans import catalog, feeds
from reelsync.session import prepare
from reelsync.sources.tables import load_catalog, load_cursors


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_down(spark, small_dir):
    plan = _plan(catalog.filter_changed_since(spark, small_dir))
    assert "PushedFilters: [IsNotNull(modified), GreaterThan(modified," in plan


def test_feed_plans_have_no_cartesian_product_or_python(spark, small_dir):
    prepare(spark)
    kv = feeds.Keyed.of(load_catalog(spark, small_dir))
    cur = cursor_texts(load_cursors(spark, small_dir))
    outs = [feeds.movies_by_film(kv, cur["filmwork_fw"]),
            feeds.movies_by_person(kv, cur["filmwork_p"]),
            feeds.movies_by_genre(kv, cur["filmwork_g"]),
            feeds.persons_changed_or_credited(kv, cur["person"])]
    for out in outs:
        plan = _plan(out.documents)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Film feeds filter a table column by the cursor, which reaches the scan;
    # the person feed filters greatest(modified, last credit) after aggregating.
    for out in outs[:3]:
        assert "GreaterThan(modified" in _plan(out.documents)


def test_data_dir_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_films_of_many_keys_are_filtered_where_they_are_put_together(spark, tmp_path, monkeypatch):
    from catalog_fixture import uid, write_catalog
    from reelsync.plans import feeds
    from reelsync.session import prepare
    from reelsync.sources.tables import load_catalog
    kv = feeds.Keyed.of(load_catalog(prepare(spark), write_catalog(spark, str(tmp_path / "src"))))
    keys = spark.createDataFrame([(uid("f", 1),), (uid("f", 2),), (uid("f", 99),)], "key string")
    few, few_rejects = feeds.documents_of(kv, "movies", keys)
    monkeypatch.setattr(feeds, "MOST_BROADCAST_KEYS", 0)
    many, many_rejects = feeds.documents_of(kv, "movies", keys)
    assert "LeftSemi" not in many._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) and {r.id for r in many.collect()} <= {uid("f", 1), uid("f", 2)}
    assert sorted(map(str, many_rejects.collect())) == sorted(map(str, few_rejects.collect()))
    assert many.schema.simpleString() == few.schema.simpleString() and many.count() > 0
