"""Small helpers that the corpus operators share, most of them for Arrow batches inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelsync.session import shared_root

#: Rows and bytes of one Arrow batch. Texts may be very long, so rows alone do not bound a batch.
BATCH_ROWS = 2_000
BATCH_BYTES = 16 * 1024 * 1024


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches that Spark sends to Python workers within a few megabytes."""
    shared_root(spark)  # intermediate results are saved there
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def texts_of(column: pa.Array) -> list[str]:
    """The batch's texts, null as empty."""
    return [text or "" for text in column.to_pylist()]


def int_lists(parts: list[bytes]) -> pa.ListArray:
    """A list column from one packed int32 buffer for each row."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or with as many underscores behind it as it takes to be no column of the table."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
