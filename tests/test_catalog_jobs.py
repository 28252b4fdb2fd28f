"""Jobs on a hand-made catalog: golden documents, both feed modes, cycles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalog_fixture import write_catalog, uid, ts, FILMS, PERSONS, CREDITS
from reelsync.plans import catalog, sync


def _docs(df):
    return {r["id"]: r for r in df.collect()}


def _ids(refs):
    return [r["id"] for r in refs]


@pytest.fixture()
def cat(spark, tmp_path):
    return write_catalog(spark, str(tmp_path / "src"))


def test_first_cycle_documents(spark, cat, tmp_path):
    target = str(tmp_path / "out")
    t = sync.SyncTarget(spark, target)
    rep = {r["feed"]: r for r in sync.sync_cycle(spark, cat, target).collect()}
    movies = _docs(t.store.read("movies"))
    assert set(movies) == {uid("f", 1), uid("f", 2), uid("f", 3)}   # f4 sits on the cursor
    f1 = movies[uid("f", 1)]
    assert _ids(f1["actors"]) == [uid("p", 1), uid("p", 3)]
    assert f1["actors_names"] == ["Ann Lee", "Ann Lee"]
    assert _ids(f1["writers"]) == [uid("p", 1)] and f1["director"] == ["Bob Ray"]
    assert _ids(f1["genre"]) == [uid("g", 1), uid("g", 2)]
    f2 = movies[uid("f", 2)]
    assert _ids(f2["actors"]) == [uid("p", 2)] and f2["writers"] == [] and f2["director"] == []
    f3 = movies[uid("f", 3)]
    assert f3["actors"] == [] and f3["genre"] == [] and f3["writers_names"] == []
    persons = _docs(t.store.read("persons"))
    assert persons[uid("p", 1)]["role"] == ["actor", "writer"]
    assert persons[uid("p", 2)]["film_ids"] == [uid("f", 1), uid("f", 2)]
    assert persons[uid("p", 4)]["role"] == ["producer"]
    assert len(_docs(t.store.read("genres"))) == 3
    want = {"filmwork_fw": "2021-01-03", "filmwork_g": "2021-01-02", "filmwork_p": "2021-01-04",
            "genre": "2021-01-03", "person": "2021-01-04"}
    for feed, day in want.items():
        assert rep[feed]["new_cursor"] == dt.datetime.fromisoformat(day)
    # A second cycle over unchanged tables selects nothing and keeps the cursors.
    rep2 = {r["feed"]: r for r in sync.sync_cycle(spark, cat, target).collect()}
    assert all(r["selected"] == 0 for r in rep2.values())
    assert all(rep2[f]["new_cursor"] == rep[f]["new_cursor"] for f in want)


def test_person_change_keeps_full_cast_or_changed_only(spark, tmp_path):
    persons = [p if p[0] != uid("p", 1) else (p[0], "Ann Leigh", p[2], ts("2021-02-01 00:00:00"))
               for p in PERSONS]
    cur = [(f, ts("2021-01-05 00:00:00")) for f in ("filmwork_fw", "filmwork_g", "filmwork_p",
                                                     "genre", "person")]
    src = write_catalog(spark, str(tmp_path / "src"), persons=persons, cursors=cur)
    full = _docs(sync.sync_movies_by_person(spark, src, str(tmp_path / "a")))
    assert set(full) == {uid("f", 1)}
    assert _ids(full[uid("f", 1)]["actors"]) == [uid("p", 1), uid("p", 3)]
    assert full[uid("f", 1)]["director"] == ["Bob Ray"]
    partial = _docs(sync.sync_movies_by_person_changed_only(spark, src, str(tmp_path / "b")))
    assert _ids(partial[uid("f", 1)]["actors"]) == [uid("p", 1)]
    assert partial[uid("f", 1)]["director"] == []
    assert partial[uid("f", 1)]["actors_names"] == ["Ann Leigh"]


def test_invalid_film_is_rejected_not_written(spark, tmp_path):
    films = [f if f[0] != uid("f", 1) else f[:9] + (None,) for f in FILMS]
    src = write_catalog(spark, str(tmp_path / "src"), films=films)
    target = str(tmp_path / "out")
    docs = _docs(sync.sync_movies_by_film(spark, src, target))
    assert uid("f", 1) not in docs and uid("f", 2) in docs
    rejects = sync.SyncTarget(spark, target).rejects().collect()
    assert [(r["id"], list(r["reasons"])) for r in rejects] == [(uid("f", 1), ["price_null"])]


def test_uncredited_person_gets_empty_arrays(spark, tmp_path):
    persons = PERSONS + [(uid("p", 5), "New Face", ts("2020-01-01 00:00:00"), ts("2021-02-01 00:00:00"))]
    src = write_catalog(spark, str(tmp_path / "src"), persons=persons)
    docs = _docs(catalog.rebuild_persons(spark, src, str(tmp_path / "out")))
    assert docs[uid("p", 5)]["role"] == [] and docs[uid("p", 5)]["film_ids"] == []


def test_new_credit_selects_person_and_cursor_rests(spark, tmp_path):
    credits = CREDITS + [(uid("f", 3), uid("p", 1), "actor", ts("2021-02-01 00:00:00"))]
    cur = [("person", ts("2021-01-04 00:00:00"))]
    src = write_catalog(spark, str(tmp_path / "src"), credits=credits, cursors=cur)
    sel = catalog.filter_changed_or_linked(spark, src).collect()
    assert [(r["id"], r["by_credit_only"]) for r in sel] == [(uid("p", 1), True)]
    out = str(tmp_path / "out")
    cursors = {r["feed"]: r["cursor"] for r in sync.advance_feed_cursors(spark, src, out).collect()}
    assert cursors["person"] == ts("2021-02-01 00:00:00")


def test_dirty_link_ids_match_as_uuids(spark, tmp_path):
    credits = [(" " + uid("f", 1).upper() + " ", "{" + uid("p", 2) + "}", "director",
                ts("2020-01-01 00:00:00")),
               (uid("f", 1).replace("-", ""), "n/a", "actor", ts("2020-01-01 00:00:00"))]
    src = write_catalog(spark, str(tmp_path / "src"), credits=credits)
    docs = _docs(catalog.rebuild_movies(spark, src, str(tmp_path / "out")))
    assert docs[uid("f", 1)]["director"] == ["Bob Ray"] and docs[uid("f", 1)]["actors"] == []
    bad = {(r["film_work_id"], r["linked_id"]): list(r["problems"])
           for r in catalog.dangling_link_report(spark, src).collect()}
    assert bad == {(uid("f", 1).replace("-", ""), "n/a"): ["linked_invalid"]}
