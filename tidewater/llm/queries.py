"""The operators applied to whole tables of a folder: ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels``, each a Parquet table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import paths
from tidewater.llm import decontamination, html, packing, quality, repeats, sharding, simhash, tokens, urls, vectors, warc
from tidewater.plans.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's JSON text, read once where the job starts; ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def held_out() -> "F.Column":
    """Documents kept for measuring the classifier: a fifth, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= 0.3) for every document.
    Only labels outside the held-out fifth are learned from."""
    docs = table(spark, tables_dir, "documents")
    model = quality.fit(docs, table(spark, tables_dir, "labels").where(~held_out()))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the bytes in strings of 50 that an earlier document has, and
    the digest of what is left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, width=50).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint and component_id for every document: three-word
    shingles, links at two differing bits or fewer."""
    return simhash.components(table(spark, tables_dir, "documents"), words=3, max_bits=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words inside 13-word passages of benchmark items, a
    digest of the items found, and whether a twentieth of its words is hit."""
    found = decontamination.contamination(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    return packing.pack(packing.pieces(table(spark, tables_dir, "documents"), tokenizer_json()))


def token_counts(spark: SparkSession, tables_dir: str, budget: int = 512) -> DataFrame:
    """Bytes and tokens of every document, whether it has more than ``budget`` tokens,
    and how many of its characters fit them."""
    counted = tokens.prefix_counts(table(spark, tables_dir, "documents"), tokenizer_json(name="byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"),
                          tokens.longest_within("token_steps", budget).alias("fitting_chars"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, the article of every page, and its length in code points."""
    found = table(spark, tables_dir, "pages").select("page_id", "url", html.main_text_column("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vec_id, n_links, component_id and kept for every embedding, at a cosine of 0.95 or more."""
    return vectors.near_duplicates(table(spark, tables_dir, "embeddings"), least=0.95)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 24 shards, and its shard if there were one more."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select("doc_id", (F.octet_length("text") + F.lit(8)).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                       F.lit("key").alias("law"), sharding.shard("doc_id", sharding.tree(24)).alias("shard"))
    placed = sharding.number_rows(rows, "shard")
    return placed.withColumn("grown_shard", sharding.shard("doc_id", sharding.tree(25)))


#: Hosts and paths that are let in or kept out.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, host, path, the rule that decides and its verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to web archives and returns what is read back from them."""
    folder = paths.new_run_dir(spark, "warc")
    warc.write(table(spark, tables_dir, "pages"), folder)
    return warc.read(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
