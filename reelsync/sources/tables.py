"""Readers for the catalog tables.

Tables are read with their declared schemas (never inferred), so a column that
drifts in type fails at read time instead of deep inside a job. Parquet
snapshots and JDBC sources are both supported; the cursor filter of a feed is
a plain column predicate, so Catalyst pushes it into the parquet scan or into
the JDBC query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelsync import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one parquet table of a snapshot folder with its declared schema."""
    if schema is None:
        schema = {**schemas.SOURCE_TABLES, **schemas.OTHER_TABLES}[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, *,
                    schema: T.StructType, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound=None,
                    upper_bound=None, num_partitions: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read a source table over JDBC, in parallel when a partition column is given.

    Only the declared columns are selected, cast to their declared types.
    A cursor filter applied to the result is pushed down into the database.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Catalog:
    """The five source tables, read once and reused for a whole cycle.

    Parquet files are immutable, so every job of a cycle that uses the same
    ``Catalog`` sees one consistent snapshot.
    """

    film_work: DataFrame
    person: DataFrame
    genre: DataFrame
    person_film_work: DataFrame
    genre_film_work: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "film_work": self.film_work,
            "person": self.person,
            "genre": self.genre,
            "person_film_work": self.person_film_work,
            "genre_film_work": self.genre_film_work,
        }


def load_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """Read the five source tables of a snapshot folder."""
    return Catalog(**{name: read_table(spark, source_dir, name, schema)
                      for name, schema in schemas.SOURCE_TABLES.items()})


def load_cursors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved feed cursors (``feed``, ``cursor``) of a snapshot folder."""
    return read_table(spark, source_dir, "feed_cursor")
