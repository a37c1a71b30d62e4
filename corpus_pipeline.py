"""Prepares a corpus for training: junk goes, then near duplicates, passages that
repeat, and documents with benchmark passages; the rest is packed into sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import paths
from tidewater.llm import decontamination, packing, quality, repeats, simhash
from tidewater.llm.queries import held_out, table, tokenizer_json


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier gives 0.3 or more."""
    model = quality.fit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(~held_out()))
    return quality.score(docs, model, output="__quality").where("__quality >= 0.3").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of SimHash neighbours."""
    return simhash.deduplicate(docs, words=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages of 50 bytes or more that an earlier one has."""
    cut = repeats.remove_repeats(docs, width=50)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark passages."""
    found = decontamination.contamination(docs, table(spark, tables_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    return packing.pack(packing.pieces(docs, tokenizer_json()))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each result is a table under the
    shared checkpoint folder, from which the next stage reads."""
    folder = paths.new_run_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = paths.materialise(stage(spark, docs, tables_dir), folder, name)
    return docs
