"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant reads the source tables registered as views under their own
names and computes the same rows as the matching job, written the plain
relational way (joins, DISTINCT, GROUP BY). Tests run both and compare.
"""

from __future__ import annotations


def _uuid(c: str) -> str:
    """Canonical UUID of a raw id column, or NULL when it is not a UUID."""
    body = "(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"
    return (f"(CASE WHEN regexp_matches({c}, '^\\s*(?:{body}|\\{{{body}\\}})\\s*$') THEN "
            f"regexp_replace(lower(regexp_replace({c}, '[^0-9a-fA-F]', '', 'g')), "
            f"'^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\\1-\\2-\\3-\\4-\\5') END)")


def _cursor(feed: str) -> str:
    return (f"coalesce((SELECT max(cursor) FROM feed_cursor WHERE feed = '{feed}'), "
            "TIMESTAMPTZ '2020-01-01 00:00:00+00')")


_KEYED = f"""
f AS (SELECT {_uuid('id')} AS fid, * FROM film_work),
p AS (SELECT {_uuid('id')} AS pid, * FROM person),
g AS (SELECT {_uuid('id')} AS gid, * FROM genre),
pfw AS (SELECT {_uuid('film_work_id')} AS fid, {_uuid('person_id')} AS pid, role, created
        FROM person_film_work),
gfw AS (SELECT {_uuid('film_work_id')} AS fid, {_uuid('genre_id')} AS gid FROM genre_film_work)
"""


def _movie_documents(selected_films: str, cast_persons: str = "p", link_genres: str = "g") -> str:
    """Movie documents for the films of CTE ``sel`` (a subset of ``f``)."""
    return f"""
WITH {_KEYED},
sel AS ({selected_films}),
valid AS (SELECT * FROM f WHERE fid IN (SELECT fid FROM sel)
          AND title IS NOT NULL AND type IS NOT NULL AND price IS NOT NULL),
cast_refs AS (SELECT DISTINCT pfw.fid, pfw.role, cp.pid AS id, cp.full_name AS name
              FROM pfw JOIN {cast_persons} cp ON cp.pid = pfw.pid
              WHERE pfw.role IN ('actor', 'writer', 'director')),
genre_refs AS (SELECT DISTINCT gfw.fid, lg.gid AS id, lg.name
               FROM gfw JOIN {link_genres} lg ON lg.gid = gfw.gid),
ca AS (SELECT fid,
          list({{'id': id, 'name': name}} ORDER BY id, name) FILTER (WHERE role = 'actor') AS actors,
          list({{'id': id, 'name': name}} ORDER BY id, name) FILTER (WHERE role = 'writer') AS writers,
          list({{'id': id, 'name': name}} ORDER BY id, name) FILTER (WHERE role = 'director') AS directors
       FROM cast_refs GROUP BY fid),
ga AS (SELECT fid, list({{'id': id, 'name': name}} ORDER BY id, name) AS genre
       FROM genre_refs GROUP BY fid),
docs AS (
  SELECT valid.fid AS id, title, description, rating AS imdb_rating, creation_date,
         coalesce(ca.actors, []) AS actors, coalesce(ca.directors, []) AS directors,
         coalesce(ga.genre, []) AS genre, coalesce(ca.writers, []) AS writers, tag, price
  FROM valid LEFT JOIN ca ON ca.fid = valid.fid LEFT JOIN ga ON ga.fid = valid.fid)
SELECT id, title, description, imdb_rating, creation_date, actors,
       list_transform(actors, lambda x: x.name) AS actors_names,
       list_transform(directors, lambda x: x.name) AS director,
       genre, writers, list_transform(writers, lambda x: x.name) AS writers_names, tag, price
FROM docs
"""


FILMS_CHANGED_SINCE_CURSOR = f"""
SELECT id, title, description, rating, type, created, modified, creation_date, tag, price
FROM film_work WHERE modified > {_cursor('filmwork_fw')}
"""

CHANGED_FILM_DOCUMENTS = _movie_documents(
    f"SELECT fid FROM f WHERE modified > {_cursor('filmwork_fw')}")

ALL_MOVIE_DOCUMENTS = _movie_documents("SELECT fid FROM f")

_FILMS_OF_CHANGED_PERSONS = f"""
SELECT pfw.fid, min(p.created) AS created, max(p.modified) AS modified
FROM pfw JOIN p ON p.pid = pfw.pid
WHERE p.modified > {_cursor('filmwork_p')} AND pfw.fid IN (SELECT fid FROM f)
GROUP BY pfw.fid
"""

_FILMS_OF_CHANGED_GENRES = f"""
SELECT gfw.fid, min(g.created) AS created, max(g.modified) AS modified
FROM gfw JOIN g ON g.gid = gfw.gid
WHERE g.modified > {_cursor('filmwork_g')} AND gfw.fid IN (SELECT fid FROM f)
GROUP BY gfw.fid
"""

PERSON_FEED_DOCUMENTS = _movie_documents(
    f"SELECT fid FROM ({_FILMS_OF_CHANGED_PERSONS})")

GENRE_FEED_DOCUMENTS = _movie_documents(
    f"SELECT fid FROM ({_FILMS_OF_CHANGED_GENRES})")

FILMS_OF_CHANGED_PERSONS = f"""
WITH {_KEYED}
SELECT fid AS id, created, modified FROM ({_FILMS_OF_CHANGED_PERSONS})
"""

FILMS_OF_CHANGED_GENRES = f"""
WITH {_KEYED}
SELECT fid AS id, created, modified FROM ({_FILMS_OF_CHANGED_GENRES})
"""

CHANGED_GENRE_DOCUMENTS = f"""
WITH {_KEYED}
SELECT gid AS id, name, description FROM g
WHERE modified > {_cursor('genre')} AND id IS NOT NULL AND name IS NOT NULL
"""

ALL_GENRE_DOCUMENTS = f"""
WITH {_KEYED}
SELECT gid AS id, name, description FROM g WHERE id IS NOT NULL AND name IS NOT NULL
"""

_PERSON_DOCS = """
SELECT p.pid AS id, p.full_name AS name,
       coalesce((SELECT list(DISTINCT role ORDER BY role) FILTER (WHERE role IS NOT NULL)
                 FROM pfw WHERE pfw.pid = p.pid), []) AS role,
       coalesce((SELECT list(DISTINCT fid ORDER BY fid) FILTER (WHERE fid IS NOT NULL)
                 FROM pfw WHERE pfw.pid = p.pid), []) AS film_ids
FROM p
WHERE p.pid IS NOT NULL AND p.full_name IS NOT NULL AND p.created IS NOT NULL
  AND p.modified IS NOT NULL
"""

ALL_PERSON_DOCUMENTS = f"WITH {_KEYED} {_PERSON_DOCS}"

_LAST_LINK = """
SELECT p.pid, p.modified, (SELECT max(created) FROM pfw WHERE pfw.pid = p.pid) AS last_link,
       (SELECT count(*) FROM pfw WHERE pfw.pid = p.pid) AS credits
FROM p
"""

CHANGED_PERSON_DOCUMENTS = f"""
WITH {_KEYED}, ll AS ({_LAST_LINK}), docs AS ({_PERSON_DOCS})
SELECT docs.* FROM docs JOIN ll ON ll.pid = docs.id
WHERE ll.modified > {_cursor('person')} OR ll.last_link > {_cursor('person')}
"""

LATEST_LINK_TIME = f"""
WITH {_KEYED}
SELECT pid AS id, last_link, credits FROM ({_LAST_LINK})
"""

PERSONS_CHANGED_OR_LINKED = f"""
WITH {_KEYED}, ll AS ({_LAST_LINK})
SELECT pid AS id, modified, last_link,
       coalesce(NOT (modified > {_cursor('person')}), true) AS by_credit_only
FROM ll
WHERE modified > {_cursor('person')} OR last_link > {_cursor('person')}
"""

FILM_FEED_ORDER = f"""
SELECT id, modified, row_number() OVER (ORDER BY modified, id) AS position
FROM film_work WHERE modified > {_cursor('filmwork_fw')}
"""

FILM_FEED_BATCHES = f"""
SELECT id, modified, (position - 1) // 100 AS batch FROM ({FILM_FEED_ORDER})
"""

FILM_FEED_BATCH_MARKS = f"""
SELECT (position - 1) // 100 AS batch, count(*) AS rows, max(modified) AS high_water,
       arg_min(id, position) AS first_id, arg_max(id, position) AS last_id
FROM ({FILM_FEED_ORDER}) GROUP BY 1
"""

LINK_ID_NORMALIZATION = f"""
WITH raw AS (
  SELECT film_work_id AS raw FROM person_film_work UNION
  SELECT person_id FROM person_film_work UNION
  SELECT film_work_id FROM genre_film_work UNION
  SELECT genre_id FROM genre_film_work)
SELECT raw, {_uuid('raw')} AS uuid,
       CASE WHEN {_uuid('raw')} IS NULL THEN 'invalid'
            WHEN {_uuid('raw')} = raw THEN 'canonical' ELSE 'normalized' END AS status
FROM raw WHERE raw IS NOT NULL
"""

LINK_FANOUT = f"""
WITH {_KEYED}
SELECT 'genre' AS entity, coalesce(g.gid, lower(g.id)) AS id,
       (SELECT count(DISTINCT gfw.fid) FROM gfw WHERE gfw.gid = g.gid
          AND gfw.fid IN (SELECT fid FROM f)) AS films
FROM g
UNION ALL
SELECT 'person', coalesce(p.pid, lower(p.id)),
       (SELECT count(DISTINCT pfw.fid) FROM pfw WHERE pfw.pid = p.pid
          AND pfw.fid IN (SELECT fid FROM f))
FROM p
"""

DUPLICATE_LINKS = f"""
WITH {_KEYED}
SELECT 'person_film_work' AS bridge, fid AS film_work_id, pid AS linked_id, role,
       count(*) AS copies
FROM pfw WHERE fid IS NOT NULL AND pid IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'genre_film_work', fid, gid, NULL, count(*)
FROM gfw WHERE fid IS NOT NULL AND gid IS NOT NULL GROUP BY fid, gid HAVING count(*) > 1
"""

LATE_EVENT_LABELS = f"""
WITH ev AS (SELECT DISTINCT event_id, entity, entity_id, modified, arrived FROM change_event),
cur AS (
  SELECT ev.*, CASE entity WHEN 'film_work' THEN {_cursor('filmwork_fw')}
                           WHEN 'person' THEN {_cursor('person')}
                           WHEN 'genre' THEN {_cursor('genre')} END AS c
  FROM ev)
SELECT event_id, entity, entity_id,
       CASE WHEN modified IS NULL THEN NULL
            ELSE coalesce(modified <= c AND arrived > c, false) END AS is_late
FROM cur
"""

FILM_RECORD_CHECKS = f"""
WITH r AS (
  SELECT id, list_sort(list_filter([
      CASE WHEN id IS NULL OR {_uuid('id')} IS NULL THEN 'bad_id' END,
      CASE WHEN created IS NULL THEN 'created_null' END,
      CASE WHEN modified IS NULL THEN 'modified_null' END,
      CASE WHEN price IS NULL THEN 'price_null' END,
      CASE WHEN title IS NULL THEN 'title_null' END,
      CASE WHEN type IS NULL THEN 'type_null' END], lambda x: x IS NOT NULL)) AS reasons
  FROM film_work)
SELECT id, len(reasons) = 0 AS valid, reasons FROM r
"""

DELETED_ENTITY_DOCUMENTS = f"""
WITH {_KEYED}
SELECT doc_id, collection FROM indexed_doc d
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT 'movies' AS c, fid AS k FROM f UNION ALL
                 SELECT 'persons', pid FROM p UNION ALL
                 SELECT 'genres', gid FROM g) e
  WHERE e.c = d.collection AND e.k = {_uuid('d.doc_id')})
"""

CURSOR_TEXT = """
WITH feeds(feed) AS (VALUES ('filmwork_fw'), ('filmwork_g'), ('filmwork_p'), ('genre'), ('person'))
SELECT feeds.feed,
       coalesce(c.cursor, TIMESTAMPTZ '2020-01-01 00:00:00+00') AS cursor,
       strftime(timezone('UTC', coalesce(c.cursor, TIMESTAMPTZ '2020-01-01 00:00:00+00')),
                '%Y-%m-%d %H:%M:%S.%f') AS text
FROM feeds LEFT JOIN feed_cursor c USING (feed)
"""

ORDERS_WITH_REFERENCES = """
SELECT o_orderkey AS id, o_orderstatus AS status, o_totalprice AS total,
       coalesce((SELECT list(p ORDER BY p.id, p.name) FROM (
           SELECT DISTINCT {'id': p_partkey, 'name': p_name} AS p
           FROM lineitem JOIN part ON p_partkey = l_partkey WHERE l_orderkey = o_orderkey)), []) AS parts,
       coalesce((SELECT list(s ORDER BY s.id, s.name) FROM (
           SELECT DISTINCT {'id': s_suppkey, 'name': s_name} AS s
           FROM lineitem JOIN supplier ON s_suppkey = l_suppkey WHERE l_orderkey = o_orderkey)), []) AS suppliers
FROM orders WHERE o_orderdate > TIMESTAMP '1995-01-01 00:00:00' AND o_totalprice IS NOT NULL
"""

REJECTS_BY_CYCLE = f"""
SELECT cycle_at, collection, reason, count(DISTINCT coalesce({_uuid('id')}, id)) AS rejects
FROM (SELECT cycle_at, collection, id, unnest(reasons) AS reason FROM reject_log)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def _references(collection: str, field: str, path: str, target: str) -> str:
    return f"""
SELECT collection, doc_id, '{field}' AS field, '{target}' AS target, json_extract_string(e, '{path}') AS ref
FROM (SELECT collection, doc_id, unnest(CASE WHEN json_type(body, '$.{field}') = 'ARRAY'
                                        THEN CAST(json_extract(body, '$.{field}') AS JSON[]) ELSE [] END) AS e
      FROM (SELECT * FROM indexed_doc WHERE collection = '{collection}' AND json_valid(body)))
WHERE json_type(e, '{path}') = 'VARCHAR'"""


BROKEN_DOCUMENT_LINKS = f"""
WITH refs AS ({_references('movies', 'genre', '$.id', 'genres')} UNION ALL {_references('movies', 'actors', '$.id', 'persons')}
              UNION ALL {_references('movies', 'writers', '$.id', 'persons')}
              UNION ALL {_references('persons', 'film_ids', '$', 'movies')})
SELECT DISTINCT collection, doc_id, field, coalesce({_uuid('ref')}, ref) AS ref_id FROM refs
WHERE NOT EXISTS (SELECT 1 FROM indexed_doc d WHERE d.collection = refs.target AND {_uuid('d.doc_id')} = {_uuid('refs.ref')})
"""
