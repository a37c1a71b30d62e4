"""Identity checks over profile keys: shared e-mail addresses and the
components of uuids linked by e-mail or username."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidewater import paths
from tidewater.functions import json as J
from tidewater.functions.text import strip_unicode_space
from tidewater.operators.components import connected_components
from tidewater.operators.records import utf8

IDENTITY_FIELDS = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("login", T.StructType([T.StructField("uuid", T.StringType()), T.StructField("username", T.StringType())])),
    ]
)


def norm_email(email: Column) -> Column:
    """Trimmed of surrounding white space, then lower-cased."""
    return F.lower(strip_unicode_space(email))


def identity_rows(messages: DataFrame) -> DataFrame:
    """(uuid, email, username) of every message whose value is a JSON object.

    ``login.uuid`` lies outside the declared profile schema, so it is read
    with its own small schema.
    """
    p = messages.select(J.parse(utf8("value"), IDENTITY_FIELDS).alias("p"))
    return p.select(F.col("p.login.uuid").alias("uuid"), F.col("p.email").alias("email"),
                    F.col("p.login.username").alias("username")).where(F.col("p").isNotNull())


def email_conflicts(rows: DataFrame) -> DataFrame:
    """E-mail addresses (normalised) held by two or more distinct uuids."""
    r = rows.where(F.col("uuid").isNotNull() & F.col("email").isNotNull()).withColumn("email_norm", norm_email(F.col("email")))
    g = r.groupBy("email_norm").agg(
        F.count_distinct("uuid").alias("uuids"), F.count(F.lit(1)).alias("messages"), F.count_distinct("email").alias("spellings"))
    return g.where(F.col("uuids") >= 2)


def components(rows: DataFrame) -> DataFrame:
    """Connected components of uuids linked by a shared normalised e-mail or
    an identical username: (uuid, component, size).

    Each address and username is a node of its own, so an address that many
    uuids share is a star, not all its pairs. Rows are reduced to distinct
    edges first: a profile sent a million times is one edge.
    """
    r = rows.where(F.col("uuid").isNotNull())
    email = norm_email(F.col("email"))
    attrs = r.select("uuid", F.explode(F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(F.col("username") != "", F.concat(F.lit("u:"), F.col("username"))))).alias("attr"))
    run = paths.new_run_dir(rows.sparkSession, "identities")
    edges = paths.materialise(attrs.distinct(), run, "edges")
    found = connected_components(edges.where(F.col("attr").isNotNull()).select(F.concat(F.lit("id:"), "uuid").alias("a"), F.col("attr").alias("b")))
    nodes = edges.select("uuid", F.concat(F.lit("id:"), "uuid").alias("node")).distinct()
    labels = nodes.join(found, "node", "left").select("uuid", F.coalesce("component", "node").alias("label"))
    # A component's smallest node may be an address; it is named by its smallest uuid.
    named = labels.groupBy("label").agg(F.min("uuid").alias("component"), F.count(F.lit(1)).alias("size"))
    return labels.join(named, "label").select("uuid", "component", "size")
