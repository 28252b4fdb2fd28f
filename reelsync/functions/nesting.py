"""Column expressions for nested document fields.

A *ref* is ``struct<id:string, name:string>``. Ref arrays are distinct and
sorted by id then name, name arrays follow their refs in order (repeats kept),
and "no children" is an empty array, never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsync import schemas


def ref(id_col, name_col) -> Column:
    """Build a ``{id, name}`` struct."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    n = F.col(name_col) if isinstance(name_col, str) else name_col
    return F.struct(i.cast("string").alias("id"), n.cast("string").alias("name"))


def collect_refs(ref_col: Column, keep: Column | None = None) -> Column:
    """Aggregate: distinct refs sorted by (id, name), optionally filtered.

    A ref whose id is null never enters the set: ``struct(null, null)`` is not
    itself null and would otherwise survive ``collect_set``.
    """
    guard = ref_col["id"].isNotNull()
    if keep is not None:
        guard = guard & keep
    return F.sort_array(F.collect_set(F.when(guard, ref_col)))


def or_empty_refs(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.array().cast(schemas.REF_ARRAY))


def names_of(refs) -> Column:
    """Names of a ref array in order; two refs with one name give it twice."""
    refs = F.col(refs) if isinstance(refs, str) else refs
    return F.transform(refs, lambda r: r["name"])
