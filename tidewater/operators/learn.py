"""Models trained on parsed profiles with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F


def kmeans_centres(points: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Cluster (latitude, longitude) points into ``k`` groups minimising the
    squared distance to the group centres (k-means|| start, Lloyd rounds).

    Returns one row per cluster: centre, members and the within-cluster sum
    of squared distances.
    """
    feats = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(feats)
    assigned = model.transform(feats)
    centres = model.clusterCenters()
    centre_lat = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("cluster") + 1)
    centre_lon = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("cluster") + 1)
    sq = (F.col("latitude") - centre_lat) ** 2 + (F.col("longitude") - centre_lon) ** 2
    return assigned.groupBy("cluster").agg(
        F.first(centre_lat).alias("centre_latitude"), F.first(centre_lon).alias("centre_longitude"),
        F.count(F.lit(1)).alias("members"), F.sum(sq).alias("sse"))


def name_features(names: DataFrame, col: str = "first") -> DataFrame:
    """Character bigrams and trigrams of a lower-cased, padded name."""
    chars = F.split(F.concat(F.lit("^"), F.lower(F.col(col)), F.lit("$")), "")
    return names.withColumn("_chars", chars)


def gender_model(labelled: DataFrame) -> Pipeline:
    """Logistic regression on hashed character n-grams of the first name."""
    stages = [
        NGram(n=2, inputCol="_chars", outputCol="_bi"),
        NGram(n=3, inputCol="_chars", outputCol="_tri"),
        HashingTF(inputCol="_bi", outputCol="_fbi", numFeatures=1 << 14),
        HashingTF(inputCol="_tri", outputCol="_ftri", numFeatures=1 << 16),
        VectorAssembler(inputCols=["_fbi", "_ftri"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def score_first_names(rows: DataFrame, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on labelled names and score every distinct first name.

    Rows are (first, gender) with gender 'male' or 'female'. Names are
    aggregated first (one row per name and label), and the hold-out split
    is by a hash of the name, so no test name is seen in training.
    """
    per_name = rows.groupBy("first").agg(
        F.count(F.lit(1)).alias("messages"), F.avg((F.col("gender") == "female").cast("double")).alias("female_share"))
    split = F.when(F.pmod(F.xxhash64(F.lit(seed), "first"), F.lit(1000)) < int(holdout * 1000), "test").otherwise("train")
    per_name = per_name.withColumn("split", split).withColumn("label", (F.col("female_share") >= 0.5).cast("double"))
    feats = name_features(per_name)
    model = gender_model(feats).fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats)
    p_female = vector_to_array("probability")[1]
    return scored.select(
        F.col("first").alias("first_name"), "messages", "female_share", "split",
        F.when(p_female >= 0.5, "female").otherwise("male").alias("predicted_gender"), p_female.alias("p_female"))
