"""The corpus jobs on empty tables, and the whole pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int"}

JOBS = [queries.document_quality, queries.repeated_passages, queries.simhash_components, queries.benchmark_contamination, queries.packed_sequences, queries.main_texts,
        queries.vector_components, queries.document_shards, queries.url_verdicts, queries.archived_pages, queries.token_counts, corpus_pipeline.run]


def write_tables(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write_tables(spark, folder)
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__}.{job.__name__}")
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_documents_keep_their_sizes_and_slots(spark, tmp_path):
    texts = [None, "", "same", "same", "é" * 5000, "x"]
    write_tables(spark, str(tmp_path), documents=[(i, t, None, "all", 0) for i, t in enumerate(texts)])
    rows = queries.document_shards(spark, str(tmp_path)).collect()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data)) and r.grown_shard in (r.shard, 24)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(900)]
    prose = lambda n: " ".join(" ".join(rng.choice(words) for _ in range(9)).capitalize() + "." for _ in range(n))
    junk = lambda: " ".join(rng.choice(["$$$", "###", "CLICK", "1234", "!!!", "http"]) for _ in range(60))
    # Made-up texts: clean ones, junk, copies, one with another's passage, one with a benchmark item.
    texts = {i: prose(12) for i in range(60)} | {i: junk() for i in range(100, 140)}
    item = prose(4)
    texts |= {60: texts[3], 61: texts[3], 62: prose(10) + " " + texts[5][:300], 63: prose(3) + " " + item}
    labels = [(i, int(i < 100), 0) for i in texts]
    write_tables(spark, str(tmp_path), documents=[(i, t, "en", "web", len(t)) for i, t in texts.items()], labels=labels, benchmark=[(1, item), (2, None)])
    folder, docs = str(tmp_path), spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMAS["documents"])
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality"]) == set(range(64))
    assert set(kept["near_duplicates"]) >= set(range(60)) - {3} and len({3, 60, 61} & set(kept["near_duplicates"])) == 1
    assert texts[5][20:280] not in kept["repeated_passages"][62] and kept["repeated_passages"][5] == texts[5]
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {63}
    places = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in places.collect()} == set(kept["decontamination"])
    assert places.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
