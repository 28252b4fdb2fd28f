"""Keyed views of the catalog: every id column gets its canonical UUID form.

Join keys are the canonical columns (``fid``, ``pid``, ``gid``); a value that
is not a UUID becomes null and so joins to nothing. Raw columns stay
available for reports that must show ids as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import canonical_uuid
from reelsync.sources.tables import Catalog


def films(catalog: Catalog) -> DataFrame:
    """``film_work`` plus ``fid``."""
    return catalog.film_work.withColumn("fid", canonical_uuid("id"))


def persons(catalog: Catalog) -> DataFrame:
    """``person`` plus ``pid``."""
    return catalog.person.withColumn("pid", canonical_uuid("id"))


def genres(catalog: Catalog) -> DataFrame:
    """``genre`` plus ``gid``."""
    return catalog.genre.withColumn("gid", canonical_uuid("id"))


def credits(catalog: Catalog) -> DataFrame:
    """``person_film_work`` as ``fid, pid, role, created`` plus raw ids."""
    pfw = catalog.person_film_work
    return pfw.select(
        canonical_uuid("film_work_id").alias("fid"),
        canonical_uuid("person_id").alias("pid"),
        "role", "created",
        F.col("film_work_id").alias("raw_film_work_id"),
        F.col("person_id").alias("raw_person_id"),
    )


def genre_links(catalog: Catalog) -> DataFrame:
    """``genre_film_work`` as ``fid, gid`` plus raw ids."""
    gfw = catalog.genre_film_work
    return gfw.select(
        canonical_uuid("film_work_id").alias("fid"),
        canonical_uuid("genre_id").alias("gid"),
        F.col("film_work_id").alias("raw_film_work_id"),
        F.col("genre_id").alias("raw_genre_id"),
    )
