"""A hand-made film catalog written as parquet tables (all rows made up for the tests).

Short names stand for UUIDs: f1 is 00000000-0000-4000-8001-000000000001 and
so on; p9 is credited but does not exist. Every ``created`` is 2020-01-01.
"""

import datetime as dt

from reelsync import schemas


def uid(kind: str, n: int) -> str:
    code = {"f": "8001", "p": "8002", "g": "8003"}[kind]
    return f"00000000-0000-4000-{code}-{n:012d}"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


C = ts("2020-01-01 00:00:00")

FILMS = [
    (uid("f", 1), "Star Wars", "The director's running stories", 8.6, "movie", C,
     ts("2021-01-01 00:00:00"), dt.date(1977, 5, 25), "free", 0.0),
    (uid("f", 2), "Красивые войны и мир", None, None, "tv_show", C,
     ts("2021-01-02 00:00:00"), None, None, 9.99),
    (uid("f", 3), "Empty Stage", None, 5.0, "movie", C, ts("2021-01-03 00:00:00"), None, None, 1.5),
    (uid("f", 4), "Old Reel", None, None, "movie", C, ts("2020-01-01 00:00:00"), None, None, 2.0),
]
PERSONS = [
    (uid("p", 1), "Ann Lee", C, ts("2021-01-01 00:00:00")),
    (uid("p", 2), "Bob Ray", C, ts("2021-01-02 00:00:00")),
    (uid("p", 3), "Ann Lee", C, ts("2021-01-03 00:00:00")),
    (uid("p", 4), "Иван Петров", C, ts("2021-01-04 00:00:00")),
]
GENRES = [
    (uid("g", 1), "Action", "Fast films", C, ts("2021-01-01 00:00:00")),
    (uid("g", 2), "Drama", None, C, ts("2021-01-02 00:00:00")),
    (uid("g", 3), "Unused", None, C, ts("2021-01-03 00:00:00")),
]
CREDITS = [
    (uid("f", 1), uid("p", 1), "actor", C),
    (uid("f", 1), uid("p", 1), "actor", C),
    (uid("f", 1), uid("p", 1), "writer", C),
    (uid("f", 1), uid("p", 2), "director", C),
    (uid("f", 1), uid("p", 3), "actor", C),
    (uid("f", 2), uid("p", 2), "actor", C),
    (uid("f", 2), uid("p", 4), "producer", C),
    (uid("f", 2), uid("p", 9), "actor", C),
]
LINKS = [(uid("f", 1), uid("g", 1)), (uid("f", 1), uid("g", 2)), (uid("f", 2), uid("g", 2))]


def write_catalog(spark, folder: str, films=FILMS, persons=PERSONS, genres=GENRES,
                  credits=CREDITS, links=LINKS, cursors=()) -> str:
    tables = {
        "film_work": (films, schemas.FILM_WORK),
        "person": (persons, schemas.PERSON),
        "genre": (genres, schemas.GENRE),
        "person_film_work": (credits, schemas.PERSON_FILM_WORK),
        "genre_film_work": (links, schemas.GENRE_FILM_WORK),
        "feed_cursor": (list(cursors), schemas.FEED_CURSOR),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
