"""Record validation: split a table into valid rows and rejects with reasons.

A rule is ``(code, failing_condition)``, the condition being a function
that builds the Column (rules are declared before any session exists). Every failing rule of a row is
reported, as an ascending distinct array of codes, so one pass over the data
gives the full picture instead of stopping at the first bad row. Rejects keep
the raw record as JSON with nulls present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync import schemas
from reelsync.functions.ids import canonical_uuid, is_uuid


def _null(c: str):
    return lambda: F.col(c).isNull()


def _bad_id(c: str = "id"):
    return lambda: F.col(c).isNull() | ~F.coalesce(is_uuid(c), F.lit(False))


# Rules a record must pass to become a document.
FILM_DOCUMENT_RULES = (("price_null", _null("price")), ("title_null", _null("title")),
                       ("type_null", _null("type")))
PERSON_DOCUMENT_RULES = (("created_null", _null("created")), ("modified_null", _null("modified")),
                         ("name_null", _null("full_name")))
GENRE_DOCUMENT_RULES = (("name_null", _null("name")),)

# Full record checks: the document rules plus key and audit columns.
FILM_RECORD_RULES = (("bad_id", _bad_id()), ("created_null", _null("created")),
                     ("modified_null", _null("modified"))) + FILM_DOCUMENT_RULES
PERSON_RECORD_RULES = (("bad_id", _bad_id()),) + PERSON_DOCUMENT_RULES
GENRE_RECORD_RULES = (("bad_id", _bad_id()), ("created_null", _null("created")),
                      ("modified_null", _null("modified"))) + GENRE_DOCUMENT_RULES


class InvalidRecordsError(ValueError):
    """Raised by ``on_invalid='fail'`` when a table holds invalid records."""


def reasons(rules) -> Column:
    """Ascending distinct codes of the rules a row fails; empty when valid."""
    flagged = F.array(*[F.when(cond(), F.lit(code)) for code, cond in rules])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def record_json(columns) -> Column:
    """The raw record as a JSON object, null fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def output_id(c: str = "id") -> Column:
    """Id as written to documents and rejects: canonical UUID, else lowercase text."""
    return F.coalesce(canonical_uuid(c), F.lower(F.trim(F.col(c))))


def split_valid(df: DataFrame, rules, collection: str, record_columns=None,
                on_invalid: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid rows, rejects).

    Rejects have the ``REJECT`` schema: collection, id, reasons, record.
    ``on_invalid='fail'`` raises ``InvalidRecordsError`` when any row fails,
    which costs one bounded check (the first failing row stops the scan).
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    record_columns = list(record_columns or [c for c in df.columns])
    tagged = df.withColumn("_reasons", reasons(rules))
    valid = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    rejects = tagged.where(F.size("_reasons") > 0).select(
        F.lit(collection).alias("collection"),
        output_id("id").alias("id"),
        F.col("_reasons").alias("reasons"),
        record_json(record_columns).alias("record"),
    )
    if on_invalid == "fail":
        first = rejects.limit(1).collect()
        if first:
            raise InvalidRecordsError(
                f"{collection}: record {first[0]['id']} fails {list(first[0]['reasons'])}")
    return valid, rejects


def validation_report(df: DataFrame, rules) -> DataFrame:
    """One row per input row: id as stored, valid, reasons."""
    return df.select(
        F.col("id"),
        (F.size(reasons(rules)) == 0).alias("valid"),
        reasons(rules).alias("reasons"),
    )
