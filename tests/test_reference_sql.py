"""Jobs compared with their reference SQL (DuckDB) on the smallest snapshot."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from reelsync.plans import catalog, declared, export, reference_sql, rejects, stored, sync

CASES = [
    (catalog.filter_changed_since, reference_sql.FILMS_CHANGED_SINCE_CURSOR),
    (sync.sync_movies_by_film, reference_sql.CHANGED_FILM_DOCUMENTS),
    (sync.sync_movies_by_person, reference_sql.PERSON_FEED_DOCUMENTS),
    (sync.sync_movies_by_genre, reference_sql.GENRE_FEED_DOCUMENTS),
    (catalog.rebuild_movies, reference_sql.ALL_MOVIE_DOCUMENTS),
    (sync.sync_persons, reference_sql.CHANGED_PERSON_DOCUMENTS),
    (catalog.rebuild_persons, reference_sql.ALL_PERSON_DOCUMENTS),
    (sync.sync_genres, reference_sql.CHANGED_GENRE_DOCUMENTS),
    (catalog.films_of_changed_persons, reference_sql.FILMS_OF_CHANGED_PERSONS),
    (catalog.films_of_changed_genres, reference_sql.FILMS_OF_CHANGED_GENRES),
    (catalog.latest_link_time, reference_sql.LATEST_LINK_TIME),
    (catalog.filter_changed_or_linked, reference_sql.PERSONS_CHANGED_OR_LINKED),
    (export.order_by_change_time, reference_sql.FILM_FEED_ORDER),
    (export.batch_high_water_mark, reference_sql.FILM_FEED_BATCH_MARKS),
    (catalog.normalize_uuid_report, reference_sql.LINK_ID_NORMALIZATION),
    (catalog.link_fanout_report, reference_sql.LINK_FANOUT),
    (catalog.duplicate_link_report, reference_sql.DUPLICATE_LINKS),
    (stored.late_change_handling, reference_sql.LATE_EVENT_LABELS),
    (catalog.validate_film_records, reference_sql.FILM_RECORD_CHECKS),
    (catalog.format_cursor_report, reference_sql.CURSOR_TEXT),
    (declared.sync_orders, reference_sql.ORDERS_WITH_REFERENCES),
    (rejects.rejects_summary, reference_sql.REJECTS_BY_CYCLE),
    (stored.check_document_links, reference_sql.BROKEN_DOCUMENT_LINKS),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, snapshot):
    folder = f"{os.environ['TEST_DATA_DIR']}/{snapshot}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {snapshot} snapshot")
    rel = _duck(folder).sql(sql)
    cols = rel.columns
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, folder).collect()), key=repr)
    assert got == want
