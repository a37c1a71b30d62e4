"""Declared schemas: the topic envelope, the user profile and the summary.

Schemas are plain ``StructType`` values so that jobs can take any of them as
an argument; the profile schema is only the default.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import types as T

# Layout of a record as the topic source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POSITION = ("topic", "partition", "offset")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_S, _I, _D = T.StringType(), T.IntegerType(), T.DoubleType()

# The declared user profile: nine top-level fields, 17 leaves, all nullable.
PROFILE = _struct(
    ("gender", _S),
    ("name", _struct(("title", _S), ("first", _S), ("last", _S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", _I), ("name", _S))),
            ("city", _S),
            ("country", _S),
        ),
    ),
    ("dob", _struct(("age", _I))),
    ("email", _S),
    ("login", _struct(("username", _S), ("password", _S))),
    ("phone", _I),
    ("registered", _struct(("date", _S), ("age", _I))),
    ("coordinates", _struct(("latitude", _D), ("longitude", _D))),
)

# The per-country summary as declared for its sink table.
SUMMARY_CONTRACT = _struct(("country", _S), ("user_count", _I), ("avg_age", _D))

# JSON reader options. Single-quoted text is not JSON, so it must not parse.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNumLen": str(2**31 - 1), "mode": "PERMISSIVE"}


def leaves(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """All leaf paths of ``schema`` in declaration order, with their types."""
    out: list[tuple[tuple[str, ...], T.DataType]] = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(leaves(f.dataType, path))
        else:
            out.append((path, f.dataType))
    return out


def struct_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of every field (leaf or struct) of ``schema``."""
    out: list[tuple[str, ...]] = []
    for f in schema.fields:
        path = prefix + (f.name,)
        out.append(path)
        if isinstance(f.dataType, T.StructType):
            out.extend(struct_paths(f.dataType, path))
    return out


def prune(schema: T.StructType, paths: Iterable[Sequence[str]]) -> T.StructType:
    """Cut ``schema`` down to the given dotted or tuple paths.

    A job that reads two leaves parses only those two, which keeps the JSON
    parser from materialising the whole record.
    """
    wanted = [tuple(p.split(".")) if isinstance(p, str) else tuple(p) for p in paths]

    def walk(st: T.StructType, depth: int, ps: list[tuple[str, ...]]) -> T.StructType:
        fields = []
        for f in st.fields:
            hits = [p for p in ps if p[depth] == f.name]
            if not hits:
                continue
            if any(len(p) == depth + 1 for p in hits) or not isinstance(f.dataType, T.StructType):
                fields.append(f)
            else:
                fields.append(T.StructField(f.name, walk(f.dataType, depth + 1, hits), f.nullable))
        return T.StructType(fields)

    for p in wanted:
        node: T.DataType = schema
        for name in p:
            if not isinstance(node, T.StructType) or name not in node.names:
                raise ValueError(f"path {'.'.join(p)} is not in the schema")
            node = node[name].dataType
    return walk(schema, 0, wanted)


def as_text_leaves(schema: T.StructType) -> T.StructType:
    """The same shape with every leaf read as text.

    A text leaf takes any non-null JSON value, so parsing with this schema
    tells which leaves are present whatever their JSON type.
    """
    fields = []
    for f in schema.fields:
        dt = as_text_leaves(f.dataType) if isinstance(f.dataType, T.StructType) else T.StringType()
        fields.append(T.StructField(f.name, dt, f.nullable))
    return T.StructType(fields)


def without(schema: T.StructType, paths: Iterable[str]) -> T.StructType:
    """``schema`` minus the given dotted paths (used to drop the password)."""
    drop = {tuple(p.split(".")) for p in paths}

    def walk(st: T.StructType, prefix: tuple[str, ...]) -> T.StructType:
        out = []
        for f in st.fields:
            path = prefix + (f.name,)
            if path in drop:
                continue
            if isinstance(f.dataType, T.StructType):
                out.append(T.StructField(f.name, walk(f.dataType, path), f.nullable))
            else:
                out.append(f)
        return T.StructType(out)

    return walk(schema, ())
