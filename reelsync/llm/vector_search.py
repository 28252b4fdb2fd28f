"""Nearest vectors by randomly rotated one-bit codes.

A vector is turned by a random rotation, and of each coordinate only the sign
is kept. With one correction number for each vector, the signs give an unbiased
estimate of its inner product with any query, and a bound for the error. The
best estimates are measured on the original vectors; after that, only vectors
whose estimate plus bound still reaches the last place found need measuring.

Queries and vectors are cut into blocks of bounded size, and each pair of
blocks is one group. No group grows with the table.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers held by a block of vectors or queries: 8,192 vectors of 64 dimensions.
BLOCK_NUMBERS = 1 << 19
#: Standard deviations that an estimate is trusted within.
ERROR_DEVIATIONS = 4.0
#: Vectors measured for each wanted neighbour before the bounds are used.
FIRST_LOOKS = 8


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Packed signs of rotated unit vectors with their corrections and error bounds."""

    def __init__(self, units: np.ndarray):
        turned = units @ rotation(units.shape[1])
        self.dimensions = units.shape[1]
        self.bits = np.packbits(turned > 0, axis=1)
        #: The inner product of a vector with its own code, which scales estimates back.
        self.own = np.abs(turned).sum(axis=1) / np.sqrt(self.dimensions)
        spread = np.sqrt(np.clip(1 - self.own**2, 0, None)) / self.own
        self.error = ERROR_DEVIATIONS * spread / np.sqrt(max(self.dimensions - 1, 1))

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Estimated inner products, a row for each query (unit vectors)."""
        turned = (queries @ rotation(self.dimensions) / np.sqrt(self.dimensions)).astype(np.float32)
        bits = np.unpackbits(self.bits, axis=1, count=self.dimensions)
        # A sign is twice its bit less one, so the bits' sum is all that is needed.
        sums = 2 * (turned @ bits.T.astype(np.float32)) - turned.sum(axis=1, keepdims=True)
        return sums / self.own.astype(np.float32)


def _cosines(query: np.ndarray, length: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    # Summed row by row, so equal vectors get equal cosines wherever they stand.
    return (vectors * query).sum(axis=1) / (lengths * length)


def in_range(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, so that squares neither vanish nor overflow. Cosines stay the same to the last bit."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0.0))[1][:, None])


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> list[tuple[int, int, float]]:
    """``(query id, vector id, cosine)`` of the ``k`` nearest vectors of a block for each query, ties to the smaller id."""
    vectors, queries = in_range(vectors), in_range(queries)
    lengths, query_lengths = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    codes, found = OneBitCodes(vectors / lengths[:, None]), []
    for start in range(0, len(queries), 256):
        estimates = codes.estimate(queries[start:start + 256] / query_lengths[start:start + 256, None])
        for row, estimate in enumerate(estimates, start):
            estimate = np.where(ids == query_ids[row], -np.inf, estimate)
            looks = min(FIRST_LOOKS * k, len(ids))
            first = np.argpartition(-estimate, looks - 1)[:looks]
            first = first[np.isfinite(estimate[first])]
            exact = _cosines(queries[row], query_lengths[row], vectors[first], lengths[first])
            least = np.sort(exact)[-k] if len(first) >= k else -np.inf
            seen = np.zeros(len(ids), bool)
            seen[first] = True
            more = np.flatnonzero((estimate + codes.error >= least) & ~seen & np.isfinite(estimate))
            exact = np.r_[exact, _cosines(queries[row], query_lengths[row], vectors[more], lengths[more])]
            near = np.r_[first, more]
            best = np.lexsort((ids[near], -exact))[:k]
            found += [(int(query_ids[row]), int(ids[near[i]]), float(exact[i])) for i in best]
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no component null or not finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, vector_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest cosine for each query: ``query_id, rank, vec_id, score``.

    Both tables have the columns ``vector_id`` and ``vector``. A query never
    finds its own id. Rows without an id or a direction take no part, nor do
    vectors of another length than most. Rows that share an id count as one
    vector, the nearest of them. Ties go to the smaller id.
    """
    def rows(df: DataFrame) -> DataFrame:
        own = df.select(F.col(f"`{vector_id}`").cast("long").alias("id"),
                        F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        return own.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()

    vectors, queries = rows(vectors), rows(queries)
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size, count = sizes.orderBy(F.desc("n"), "size").first() or (1, 0)
    queries = queries.where(F.size("vector") == size)
    block = max(1, BLOCK_NUMBERS // size)
    parts, query_parts = (-(-max(n, 1) // block) for n in (count, queries.count()))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        place = F.pmod(F.xxhash64("id", "vector"), F.lit(own_parts)).cast("int")
        return df.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sides = []
            for table in (left, right):
                numbers = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
                sides += [table.column("id").to_numpy(), numbers.reshape(table.num_rows, size)]
            found = nearest_in_block(*sides, k=k)
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    grid = ["query_part", "part"]
    left = dealt(queries, "query_part", query_parts, "part", parts).groupBy(*grid)
    right = dealt(vectors.where(F.size("vector") == size), "part", parts, "query_part", query_parts).groupBy(*grid)
    near = left.cogroup(right).applyInArrow(nearest, "query_id long, vec_id long, score double")
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
