"""Results of reports, exports and text jobs on the hand-made catalog, row by row."""

import json

import pytest

from catalog_fixture import FILMS, GENRES, PERSONS, ts, uid, write_catalog
from reelsync.plans import catalog, export, sync, text_index


@pytest.fixture(scope="module")
def cat(spark, tmp_path_factory):
    return write_catalog(spark, str(tmp_path_factory.mktemp("catalog")))


def test_lag_of_each_feed(spark, cat):
    found = {r.feed: (r.pending, r.oldest, r.newest) for r in sync.sync_lag_report(spark, cat).collect()}
    days = [None, *(ts(f"2021-01-0{day} 00:00:00") for day in range(1, 5))]
    assert found == {"filmwork_fw": (3, days[1], days[3]), "filmwork_g": (2, days[1], days[2]),
                     "filmwork_p": (2, days[1], days[4]), "genre": (3, days[1], days[3]), "person": (4, days[1], days[4])}


def test_batches_follow_the_change_time(spark, cat):
    found = {r.id: r.batch for r in export.assign_batches(spark, cat, size=2).collect()}
    first = found[uid("f", 1)]
    assert found == {uid("f", 1): first, uid("f", 2): first, uid("f", 3): first + 1}


def test_records_without_names_are_refused(spark, tmp_path):
    persons = PERSONS + [(uid("p", 5), None, ts("2020-01-01 00:00:00"), ts("2021-01-01 00:00:00"))]
    src = write_catalog(spark, str(tmp_path), persons=persons)
    found = {r.id: (r.valid, list(r.reasons)) for r in catalog.validate_person_records(spark, src).collect()}
    assert found == {uid("p", n): (True, []) for n in range(1, 5)} | {uid("p", 5): (False, ["name_null"])}
    assert all(r.valid and not r.reasons for r in catalog.validate_genre_records(spark, src).collect())


def test_values_too_large_for_a_float_are_listed(spark, tmp_path):
    films = [film if film[0] != uid("f", 3) else (*film[:9], 1e39) for film in FILMS]
    src = write_catalog(spark, str(tmp_path), films=films)
    assert [tuple(r) for r in catalog.typed_value_overflows(spark, src).collect()] == [(uid("f", 3), 5.0, 1e39)]
    assert {r.id for r in catalog.project_typed_values(spark, src).collect()} == {uid("f", n) for n in (1, 2, 4)}


def test_documents_as_text(spark, cat):
    made = {(r.collection, r.id): json.loads(r.json) for r in export.serialize_documents(spark, cat).collect()}
    assert len(made) == len(FILMS) + len(PERSONS) + len(GENRES)
    assert made["genres", uid("g", 2)] == {"id": uid("g", 2), "name": "Drama", "description": None}
    assert made["persons", uid("p", 4)] == {"id": uid("p", 4), "name": "Иван Петров", "role": ["producer"],
                                            "film_ids": [uid("f", 2)]}
    assert made["movies", uid("f", 2)]["genre"] == [{"id": uid("g", 2), "name": "Drama"}]
    lines = {r.id: (json.loads(r.action), json.loads(r.body)) for r in export.bulk_action_lines(spark, cat).collect()}
    assert lines == {uid("f", n): ({"index": {"_index": "movies", "_id": uid("f", n)}}, made["movies", uid("f", n)])
                     for n in (1, 2, 3)}


def test_genre_documents(spark, cat):
    assert sorted(map(tuple, catalog.rebuild_genres(spark, cat).select("id", "name", "description").collect())) == [
        (id_, name, description) for id_, name, description, *_ in GENRES]


def test_terms_after_each_step_of_the_analysis(spark, cat):
    def terms(job):
        rows = [r for r in job(spark, cat).collect() if r.id == uid("f", 1) and r.field == "description"]
        return [r.term for r in sorted(rows, key=lambda r: r.position)]

    assert terms(text_index.tokenize_text) == ["the", "director's", "running", "stories"]
    assert terms(text_index.drop_english_stopwords) == ["director's", "running", "stories"]
    assert terms(text_index.stem_english)[1:] == ["run", "stori"]
    assert terms(text_index.stem_russian)[1:] == ["run", "stori"]
