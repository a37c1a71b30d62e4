"""Decode, parse, flatten and conform message records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidewater.functions import json as J
from tidewater.functions.ids import position_id, random_id
from tidewater.schemas import PROFILE, leaves, prune


def utf8(col: Column | str) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode(df: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Key and value as text beside the kept envelope columns."""
    return df.select(*keep, utf8("key").alias("key_text"), utf8("value").alias("value_text"))


def compute_once(df: DataFrame, keep: Sequence[str], *columns: Column) -> DataFrame:
    """``keep`` and the new columns, each computed once per row.

    Spark moves a filter on a computed column below its computation, which then
    runs again for every condition. It moves none below a generator.
    """
    return df.select(*keep, F.array(F.struct(*columns)).alias("_once")).select(*keep, F.inline_outer("_once"))


def parse(
    df: DataFrame,
    schema: T.StructType = PROFILE,
    keep: Sequence[str] = (),
    paths: Iterable[str] | None = None,
    only_objects: bool = False,
) -> DataFrame:
    """Parse ``value`` by ``schema`` and expand the record into columns.

    One row out per row in, or per JSON object with ``only_objects``. ``keep`` names envelope columns to carry along;
    ``paths`` cuts the schema down to the fields a job needs, so the parser
    skips the rest of each document.
    """
    sch = prune(schema, paths) if paths is not None else schema
    parsed = compute_once(df, keep, J.parse(utf8("value"), sch).alias("_profile"))
    if only_objects:
        parsed = parsed.where(F.col("_profile").isNotNull())
    return parsed.select(*keep, *[F.col(f"_profile.`{n}`").alias(n) for n in sch.names])


def leaf_name(path: Sequence[str]) -> str:
    return "_".join(path)


def flatten_columns(schema: T.StructType = PROFILE, drop: Iterable[str] = ()) -> list[Column]:
    """One column per leaf, in schema order, named by its path joined with _."""
    skip = set(drop)
    out = []
    for path, _ in leaves(schema):
        name = leaf_name(path)
        if name in skip or ".".join(path) in skip:
            continue
        out.append(F.col(".".join(f"`{p}`" for p in path)).alias(name))
    return out


def flatten(df: DataFrame, schema: T.StructType = PROFILE, keep: Sequence[str] = (), drop: Iterable[str] = ()) -> DataFrame:
    """Flatten parsed columns to leaves; a NULL parent gives NULL leaves."""
    return df.select(*keep, *flatten_columns(schema, drop))


def with_row_id(df: DataFrame, mode: str = "position", name: str = "id") -> DataFrame:
    """Append a row id: ``position`` (MD5 of topic:partition:offset, replay-safe)
    or ``random`` (version-4 UUID, new on every run)."""
    if mode == "position":
        return df.withColumn(name, position_id())
    if mode == "random":
        return df.withColumn(name, random_id())
    raise ValueError(f"unknown row id mode {mode}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a declared contract. Narrowing is checked: a value that does
    not fit raises instead of wrapping (ANSI cast semantics)."""
    cols = []
    for f in schema.fields:
        src = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            checked = F.when(
                src.isNull() | src.between(-(2**31), 2**31 - 1), src
            ).otherwise(F.raise_error(F.concat(F.lit(f"{f.name} does not fit a 32-bit integer: "), src.cast("string"))))
            cols.append(checked.cast("int").alias(f.name))
        else:
            cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def dedup_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing a position are landed copies of one record, so any of them
    may stand for it. Partial aggregation on the map side folds copies before
    the shuffle.
    """
    return df.dropDuplicates(["topic", "partition", "offset"])


def _pair(kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("latitude", kind), T.StructField("longitude", kind)])


def _with_pairs(kind: T.DataType) -> T.StructType:
    """Coordinates at the top level and in the location, read as ``kind``."""
    return T.StructType([T.StructField("coordinates", _pair(kind)), T.StructField("location", T.StructType([T.StructField("coordinates", _pair(kind))]))])


#: What the declared schema loses of a profile, as text: the uuid, phone numbers and coordinates.
_TEXTS = T.StructType([T.StructField("login", T.StructType([T.StructField("uuid", T.StringType())])), T.StructField("phone", T.StringType()),
                       *_with_pairs(T.StringType()).fields])
_PHONE = T.StructType([T.StructField("phone", T.VariantType())])


def _valid_pair(numbers: Column, texts: Column) -> Column:
    """A pair within its bounds. Each member is a JSON number or text in plain decimal form."""
    def degrees(name: str) -> Column:
        text = texts.getField(name)
        return F.coalesce(numbers.getField(name), F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double")))

    lat, lon = degrees("latitude"), degrees("longitude")
    return F.when(lat.between(-90, 90) & lon.between(-180, 180), F.struct(lat.alias("latitude"), lon.alias("longitude")))


def unify(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One clean profile per record, whichever shape its JSON has.

    Phone numbers become digits; coordinates come from the top level or, without a
    valid pair there, from the location. Values that aren't JSON objects are left out.
    ``keep`` names more columns to carry along.
    """
    position, text = ["topic", "partition", "offset", *keep], utf8("value")
    both = compute_once(df, [*position, "value"], J.parse(text).alias("p"), J.parse(text, _TEXTS).alias("more"),
                        J.parse(text, _with_pairs(T.DoubleType())).alias("number")).where("p is not null")
    # A text may look like an array or object. Only such rows are read once more.
    written = F.schema_of_variant(J.parse(text, _PHONE).getField("phone")) == "STRING"
    phone = F.when(~F.col("more.phone").rlike(r"^[\[{]") | written, F.regexp_replace("more.phone", "[^0-9]", ""))
    at = F.coalesce(*[_valid_pair(F.col(f"number.{path}"), F.col(f"more.{path}")) for path in ("coordinates", "location.coordinates")])
    both = both.withColumn("at", at).withColumn("digits", phone)
    own = {"phone": F.when(F.col("digits") != "", F.col("digits")), "coordinates_latitude": F.col("at.latitude"), "coordinates_longitude": F.col("at.longitude")}
    fields = []
    for path, _ in leaves(PROFILE):
        name = leaf_name(path)
        if name != "login_password":
            fields.append(own.get(name, F.col(".".join(("p", *path)))).alias(name.removeprefix("coordinates_")))
    return dedup_positions(both.select(*position, F.col("more.login.uuid").alias("login_uuid"), *fields))
