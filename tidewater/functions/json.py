"""JSON tests and readers built from Spark's own JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from tidewater.schemas import JSON_OPTIONS, PROFILE

_OBJECT = T.MapType(T.StringType(), T.StringType())


def _only(text: Column, kind: T.DataType) -> Column:
    """An array that starts with the value of ``text`` if it holds exactly one, else
    NULL. The text is read as the first of two elements, so that a truncated value, a
    second one or trailing text, even a bracket, gives another number of elements."""
    found = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(kind), JSON_OPTIONS)
    return F.when(F.size(found) == 2, found)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object, False otherwise (never NULL)."""
    return F.coalesce(F.element_at(_only(text, _OBJECT), 1).isNotNull(), F.lit(False))


def is_valid_json(text: Column) -> Column:
    """True when ``text`` holds one JSON value of any kind, False otherwise."""
    return _only(text, T.StringType()).isNotNull()


def parse(text: Column, schema: T.StructType = PROFILE) -> Column:
    """Parse JSON ``text`` by ``schema`` into a struct.

    A mistyped leaf becomes NULL and the rest of the record survives. Text
    that is not exactly one JSON object gives a NULL struct.
    """
    return F.element_at(_only(text, schema), 1)


def member_text(text: Column, *path: str) -> Column:
    """A member on ``path`` as text: a string as it is, other values as JSON."""
    st: T.DataType = T.StringType()
    for name in reversed(path):
        st = T.StructType([T.StructField(name, st)])
    col = F.from_json(text, st, JSON_OPTIONS)
    for name in path:
        col = col.getField(name)
    return col
