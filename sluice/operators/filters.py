"""Document filters as configs state them: small JSON texts, turned into column predicates.

``{"field": {"$ne": value}}`` keeps documents whose field is missing, null or another value;
``{"field": {"$gte": value}}`` keeps those whose field is at least the value, never null. A dotted
name reaches into a nested field. Values of another kind than the field are unequal and not
comparable, as in a document store. Any other text is reported rather than guessed at.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnknownFilter(ValueError):
    """A configured filter that has no translation."""


def _field(schema: T.StructType, path: str) -> tuple[Column | None, T.DataType | None]:
    column, kind = None, schema
    for name in path.split("."):
        if not isinstance(kind, T.StructType) or name not in kind.names:
            return None, None
        column, kind = F.col(f"`{name}`") if column is None else column[name], kind[name].dataType
    return column, kind


def _literal(value: object, kind: T.DataType | None) -> Column | None:
    """`value` for a comparison with a field of type `kind`, or None if the two don't compare."""
    if isinstance(value, dict):
        is_time = isinstance(kind, (T.TimestampType, T.TimestampNTZType))
        return F.to_timestamp_ntz(F.lit(value["$date"].rstrip("Z"))) if is_time else None
    if isinstance(value, bool):
        return F.lit(value) if isinstance(kind, T.BooleanType) else None
    if isinstance(value, (int, float)):
        return F.lit(value) if isinstance(kind, T.NumericType) else None
    return F.lit(value) if isinstance(kind, T.StringType) else None


def document_filter(text: str, schema: T.StructType) -> Column:
    """The predicate that the JSON text of one filter states for documents of `schema`."""
    try:
        ((path, test),) = json.loads(text).items()
        ((operator, value),) = test.items()
    except (ValueError, AttributeError) as e:
        raise UnknownFilter(text) from e
    is_date = isinstance(value, dict) and list(value) == ["$date"] and isinstance(value["$date"], str)
    if operator not in ("$ne", "$gte") or not (is_date or isinstance(value, (str, int, float))):
        raise UnknownFilter(text)
    column, kind = _field(schema, path)
    literal = _literal(value, kind)
    if column is None or literal is None:
        return F.lit(operator == "$ne")
    return ~column.eqNullSafe(literal) if operator == "$ne" else F.coalesce(column >= literal, F.lit(False))
