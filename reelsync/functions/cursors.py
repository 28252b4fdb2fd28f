"""Feed cursors: high-water timestamps kept per feed.

A cursor is a stored timestamp, not an event-time watermark. Rows are picked
up when their change time is strictly after it; a null change time never is.
Cursors are read from a tiny table (one row per feed) and turned into
timestamp literals, so the filter reaches the parquet scan as a pushed
predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync import schemas

# Text form of a cursor: microseconds and no zone, always rendered in UTC.
CURSOR_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def format_cursor(c) -> Column:
    """Render a timestamp as cursor text, e.g. ``2025-09-01 00:00:00.000000``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), CURSOR_TEXT_FORMAT)


def cursor_literal(text: str) -> Column:
    """A timestamp literal for cursor text (read in the session zone, UTC)."""
    return F.lit(text).cast("timestamp")


def complete_cursors(saved: DataFrame, feeds=schemas.FEEDS,
                     default: str = schemas.DEFAULT_CURSOR_TEXT) -> DataFrame:
    """One row per feed: the saved cursor, or the default for a feed never run."""
    spark = saved.sparkSession
    all_feeds = spark.createDataFrame([(f,) for f in feeds], "feed string")
    return (all_feeds.join(saved.select("feed", "cursor"), "feed", "left")
            .select("feed", F.coalesce("cursor", F.lit(default).cast("timestamp")).alias("cursor")))


def cursor_texts(saved: DataFrame, feeds=schemas.FEEDS,
                 default: str = schemas.DEFAULT_CURSOR_TEXT) -> dict[str, str]:
    """Driver-side map feed -> cursor text; the cursor table has one row per feed."""
    rows = (saved.where(F.col("feed").isin(list(feeds)))
            .select("feed", F.date_format("cursor", CURSOR_TEXT_FORMAT).alias("t"))
            .collect())
    found = {r["feed"]: r["t"] for r in rows}
    return {f: found.get(f, default) for f in feeds}
