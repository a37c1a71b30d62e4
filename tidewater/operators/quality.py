"""Data-quality checks on message values: what cannot be parsed, what is
lost in parsing, and what arrives outside the declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidewater.functions import json as J
from tidewater.operators.records import compute_once, utf8
from tidewater.schemas import PROFILE, as_text_leaves, leaves, struct_paths


def quarantine_reason(value: Column) -> Column:
    """Why a value is not a JSON object (first that applies), else NULL."""
    text = utf8(value)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.regexp_replace(text, r"^\s+|\s+$", "") == "", F.lit("empty"))
        .when(J.is_json_object(text), F.lit(None).cast("string"))
        .when(~J.is_valid_json(text), F.lit("invalid_json"))
        .otherwise(F.lit("not_object"))
    )


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined): JSON objects pass unchanged; the rest carry a
    reason and their text. The reason is computed once per row."""
    tagged = compute_once(df, df.columns, quarantine_reason(F.col("value")).alias("reason"))
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    held = tagged.where(F.col("reason").isNotNull()).withColumn("value_text", utf8("value"))
    return passed, held


def leaf_type_counts(df: DataFrame, schema: T.StructType = PROFILE, record: Sequence[str] = ()) -> DataFrame:
    """Per declared leaf: values present in the JSON, and those of them the
    typed reader drops because their JSON type does not fit.

    Every leaf is listed, at zero if no record holds it: the counts are one
    aggregate over all records, turned into a row per leaf. A record's leaves are packed
    into the bits of two numbers (up to 31 leaves). Rows that are equal in
    the columns of ``record`` are copies and count once.
    """
    text = utf8("value")
    both = df.select(*record, J.parse(text, schema).alias("t"), J.parse(text, as_text_leaves(schema)).alias("r"))
    present, lost = [], []
    for path, _ in leaves(schema):
        typed, raw = F.col("t"), F.col("r")
        for name in path:
            typed, raw = typed.getField(name), raw.getField(name)
        present.append(raw.isNotNull())
        lost.append(raw.isNotNull() & typed.isNull())
    bits = lambda flags: reduce(add, (F.when(f, 1 << i).otherwise(0) for i, f in enumerate(flags)))
    flags = both.select(*record, bits(present).alias("present"), bits(lost).alias("lost"))
    if record:
        flags = flags.dropDuplicates([*record])
    held = lambda column, i: F.count_if(F.col(column).bitwiseAND(1 << i) != 0)
    counts = [F.struct(F.lit(".".join(path)).alias("leaf"), held("present", i).alias("present"), held("lost", i).alias("mistyped"))
              for i, (path, _) in enumerate(leaves(schema))]
    return flags.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _walk(obj: dict, prefix: str, declared: set[str], leaf_paths: set[str], out: set[str]) -> None:
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        if path in leaf_paths:
            continue
        if path not in declared:
            out.add(path)
        if isinstance(v, dict):
            _walk(v, path, declared, leaf_paths, out)


def undeclared_paths(df: DataFrame, schema: T.StructType = PROFILE) -> DataFrame:
    """(path, messages): member paths that arrive but are not declared.

    Paths go through objects only; nothing below a declared leaf is listed.
    Tasks walk their records in Arrow batches. Landed copies are folded by their
    position afterwards, so the shuffle carries paths and not texts.
    """
    declared = {".".join(p) for p in struct_paths(schema)}
    leaf_paths = {".".join(p) for p, _ in leaves(schema)}

    def paths_of(text: str) -> list[str]:
        found: set[str] = set()
        try:
            obj = json.loads(text, parse_int=str, parse_float=str)  # numbers of any length
        except ValueError:
            return []
        if isinstance(obj, dict):
            _walk(obj, "", declared, leaf_paths, found)
        return sorted(found)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(paths=pdf["value_text"].map(paths_of)).drop(columns="value_text")

    position = ["topic", "partition", "offset"]
    objects = df.select(*position, utf8("value").alias("value_text")).where(J.is_json_object(F.col("value_text")))
    found = objects.mapInPandas(per_batch, "topic string, partition int, offset bigint, paths array<string>").dropDuplicates(position)
    return found.select(F.explode("paths").alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("messages"))
