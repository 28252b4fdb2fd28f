"""Documents as they are stored: JSON text that may be cut off, mistyped or not JSON at all.

Everything is a built-in expression, written as SQL text: long expressions take
seconds to put together function by function. A key that an object repeats counts
with its last value, which ``session.prepare`` asks of the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync import schemas

_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_TEXT = "in ('STRING', 'VOID')"  # VOID is a JSON null


def is_json_sql(body: str) -> str:
    """Whether a text is exactly one JSON value; false for null.

    The parser stops behind the first value that it finds. So the text is read
    once as the only element of a list, and once as a field with another field
    behind it: what closes the one early breaks the other.
    """
    return f"""coalesce(size(from_json(concat('[', {body}, ']'), 'array<string>', {_STRICT})) = 1
        and from_json(concat('{{"value":', {body}, ',"end":1}}'), 'end int', {_STRICT}).end = 1, false)"""


def is_json(body: str = "body") -> Column:
    return F.expr(is_json_sql(body))


def _comparable(value: str, field: T.StructField) -> str:
    """Dates as texts, arrays of refs and of keywords as sets, arrays of names as multisets."""
    if isinstance(field.dataType, T.DateType):
        return f"date_format({value}, 'yyyy-MM-dd')"
    if isinstance(field.dataType, T.ArrayType):
        return f"array_sort({value})" if field.metadata["index"] == "text" else f"array_sort(array_distinct({value}))"
    return value


def comparable_document(document: str, schema: T.StructType) -> Column:
    """A struct of a collection's fields in the form in which documents are compared."""
    fields = ", ".join(f"'{field.name}', {_comparable(f'{document}.{field.name}', field)}" for field in schema)
    return F.expr(f"named_struct({fields})")


def _read(field: T.StructField) -> tuple[str, str]:
    """A field of the variant ``d`` in comparable form, and whether it has the declared type. Null is of any scalar type."""
    def get(kind: str) -> str:
        return f"try_variant_get(d, '$.{field.name}', '{kind}')"

    if field.dataType == schemas.REF_ARRAY:
        return (_comparable(get("array<struct<id: string, name: string>>"), field),
                f"forall({get('array<map<string, variant>>')}, e -> size(e) = 2 and schema_of_variant(e['id']) {_TEXT}"
                f" and schema_of_variant(e['name']) {_TEXT})")
    if isinstance(field.dataType, T.ArrayType):
        return (_comparable(get("array<string>"), field),
                f"forall({get('array<variant>')}, e -> schema_of_variant(e) {_TEXT})")
    if isinstance(field.dataType, T.DoubleType):
        return get("double"), f"schema_of_variant({get('variant')}) rlike '^(.*INT|DOUBLE|FLOAT|DECIMAL.*|VOID)$'"
    return get("string"), f"schema_of_variant({get('variant')}) {_TEXT}"


def read_document(schema: T.StructType, body: str = "body") -> Column:
    """A stored body in the form in which documents are compared: two are equal if these structs are.

    Null unless the body has exactly the collection's fields, each of its type:
    numbers match by value and are never strings. The body is parsed once.
    """
    read = {field.name: _read(field) for field in schema}
    names = ", ".join(f"'{name}'" for name in read)
    values = ", ".join(f"'{name}', {value}" for name, (value, _) in read.items())
    right = " and ".join(f"coalesce({known}, false)" for _, known in read.values())
    return F.expr(f"""case when {is_json_sql(body)} and size(json_object_keys({body})) = {len(read)}
        and size(array_except(json_object_keys({body}), array({names}))) = 0
        then transform(array(try_parse_json({body})), d -> case when {right} then named_struct({values}) end)[0] end""")
