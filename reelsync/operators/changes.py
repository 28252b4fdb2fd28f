"""Change detection: what each feed selects since its cursor, and where the
cursor moves next.

Feeds and their change times:

===============  =================================  ==============================
feed             selects                            change time
===============  =================================  ==============================
``filmwork_fw``  films changed                      film ``modified``
``filmwork_g``   existing films linked to a         ``modified`` of the changed
                 changed genre                      genres reaching the film
``filmwork_p``   existing films credited (any       ``modified`` of the changed
                 role) to a changed person          persons reaching the film
``genre``        genres changed                     genre ``modified``
``person``       persons changed, or credited       greatest of ``modified`` and
                 since the cursor                   newest credit time
===============  =================================  ==============================

"Changed" is strictly after the cursor; a null time never passes. A cursor
never moves backwards and a feed that selects nothing keeps its cursor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.cursors import cursor_literal
from reelsync.functions.ids import uuid_bytes, uuid_text


def changed_since(df: DataFrame, cursor_text: str, column: str = "modified") -> DataFrame:
    """Rows with ``column`` strictly after the cursor; null never passes.

    A plain comparison with a literal, so it is pushed into the scan.
    """
    return df.where(F.col(column) > cursor_literal(cursor_text))


def _films_of(films: DataFrame, links: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``(fid, created, modified, oldest)``: existing films with a link to a ``changed`` row, and the rows' time bounds.

    Ids move as bytes.
    """
    changed = changed.where(F.col(key).isNotNull()).select(uuid_bytes(key).alias(key), "created", "modified")
    reached = (links.where(F.col("fid").isNotNull()).select(uuid_bytes("fid").alias("fid"), uuid_bytes(key).alias(key))
               .join(changed, key, "inner")
               .groupBy("fid")
               .agg(F.min("created").alias("created"), F.max("modified").alias("modified"),
                    F.min("modified").alias("oldest")))
    existing = films.where(F.col("fid").isNotNull()).select(uuid_bytes("fid").alias("fid"))
    return reached.join(existing, "fid", "left_semi").withColumn("fid", uuid_text("fid"))


def films_of_changed_genres(films: DataFrame, links: DataFrame, genres: DataFrame,
                            cursor_text: str) -> DataFrame:
    """``(fid, created, modified, oldest)``: existing films linked to a changed genre.

    ``created``/``modified`` are the earliest created and latest modified of
    the changed genres linked to the film, ``oldest`` their earliest modified. One popular genre may
    reach a large share of films, which the partial aggregation by film absorbs.
    """
    return _films_of(films, links, changed_since(genres, cursor_text), "gid")


def films_of_changed_persons(films: DataFrame, credits: DataFrame, persons: DataFrame,
                             cursor_text: str) -> DataFrame:
    """``(fid, created, modified, oldest)``: existing films crediting a changed person.

    Any role counts, including odd or null roles; repeated credits do not matter.
    """
    return _films_of(films, credits, changed_since(persons, cursor_text), "pid")


def latest_link_time(persons: DataFrame, credits: DataFrame) -> DataFrame:
    """``(pid, last_link, credits)`` for every person row.

    ``last_link`` is the newest non-null credit time, null without credits;
    ``credits`` counts credit rows, repeats included. Both are algebraic
    aggregates combined map-side, so a heavily credited person costs one
    partial row per map task.
    """
    per_person = (credits.where(F.col("pid").isNotNull())
                  .groupBy("pid")
                  .agg(F.max("created").alias("last_link"), F.count(F.lit(1)).alias("credits")))
    return (persons.join(per_person, "pid", "left")
            .withColumn("credits", F.coalesce("credits", F.lit(0)).cast("bigint")))


def person_change_time() -> Column:
    """Change time of a person for the person feed: greatest(modified, last_link)."""
    return F.greatest(F.col("modified"), F.col("last_link"))


def persons_changed_or_linked(persons_with_links: DataFrame, cursor_text: str) -> DataFrame:
    """Persons whose own row changed or who got a credit after the cursor.

    The filter runs after ``last_link`` is known, so the aggregates stay
    complete. ``by_credit_only`` tells the ones picked only for a credit.
    """
    c = cursor_literal(cursor_text)
    return (persons_with_links
            .where(person_change_time() > c)
            .withColumn("by_credit_only", F.coalesce(~(F.col("modified") > c), F.lit(True))))
