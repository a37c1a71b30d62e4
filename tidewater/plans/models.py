"""Models over the parsed profiles of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import learn, records
from tidewater.plans.tables import messages


def geo_kmeans_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """k geographic groups of the valid top-level profile coordinates."""
    p = records.parse(messages(spark, tables_dir), paths=["coordinates"])
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    pts = p.where(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)).select(lat.alias("latitude"), lon.alias("longitude"))
    return learn.kmeans_centres(pts, k=k)


def gender_from_first_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted gender per distinct first name, from a model trained on the
    messages whose parsed gender is male or female."""
    p = records.parse(messages(spark, tables_dir), paths=["gender", "name.first"])
    rows = p.where(F.col("gender").isin("male", "female") & F.col("name.first").isNotNull()).select(
        F.col("name.first").alias("first"), "gender")
    return learn.score_first_names(rows)
