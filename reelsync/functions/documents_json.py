"""JSON text for documents, built with ``to_json`` on executors.

Null fields are kept (``ignoreNullFields=false``; the default would drop
them), fields stay in declared order, dates render as ``yyyy-MM-dd`` and
Unicode text is written as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def document_json(schema: T.StructType) -> Column:
    """JSON object of the schema's fields, in order, nulls kept."""
    return F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]), JSON_OPTIONS)


def bulk_action(collection: str, id_col: str = "id") -> Column:
    """The bulk ``index`` action line: ``{"index":{"_index":…,"_id":…}}``, no spaces."""
    return F.to_json(F.struct(F.struct(F.lit(collection).alias("_index"),
                                       F.col(id_col).alias("_id")).alias("index")))
