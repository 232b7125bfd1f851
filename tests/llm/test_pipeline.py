"""The corpus pipeline stage by stage, the columns of every job, and columns whose names might clash."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedflow.llm import exact_dedup, jobs, mixing, near_dedup, secrets, toxicity
from feedflow.sources.tables import read_table

JOBS = {
    jobs.credential_spans: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    jobs.exact_copies: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    jobs.toxicity_scores: ["doc_id", "held_out", "score", "predicted", "toxic_spans"],
    jobs.quality_scores: ["doc_id", "quality", "kept"],
    jobs.near_copies: ["doc_id", "class_id", "class_size"],
    jobs.token_ids: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    jobs.web_archive: ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    jobs.url_verdicts: ["page_id", "host", "path", "rule", "verdict"],
}
NAMES = ["_key", "key", "row", "_digest", "copy_", "_source", "_rate", "_count", "_draw", "_place", "draw", "count", "place", "_found", "_judged"]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_return_one_row_per_input_row(spark, tables, job):
    result = job(spark, tables)
    assert result.columns == JOBS[job]
    table = "pages" if "page_id" in result.columns else "documents"
    assert result.count() == read_table(spark, tables, table).count()


def test_stages_keep_what_they_should(spark, sf0001, tmp_path):
    docs = read_table(spark, sf0001, "documents")
    columns, seen = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        seen[name] = (before.collect(), docs.collect())
        assert docs.columns == columns or number == 4

    good = {r.doc_id for r in read_table(spark, sf0001, "labels").where("quality = 1").collect()}
    before, after = ({r.doc_id for r in rows} for rows in seen["quality"])
    assert after < before and len(good & after) >= 0.97 * len(good & before)

    before, after = (["".join((r.text or "").split()) for r in rows] for rows in seen["exact duplicates"])
    assert sorted(set(before)) == sorted(after)

    groups = {r.doc_id: r.class_id for r in near_dedup.near_groups(spark.createDataFrame(seen["near duplicates"][0])).collect()}
    assert {r.doc_id for r in seen["near duplicates"][1]} == set(groups.values())

    sizes = Counter()
    for r in seen["source mixture"][1]:
        sizes[r.source] += len(r.text or "")
    assert {r.doc_id for r in seen["source mixture"][1]} <= {r.doc_id for r in seen["source mixture"][0]} and len(sizes) > 1

    assert Counter(r.doc_id for r in seen["tokens"][0]) == Counter(r.doc_id for r in seen["tokens"][1])
    assert all(r.exact and r.n_tokens == len(r.token_ids) for r in seen["tokens"][1])


def test_columns_keep_their_values_whatever_their_names(spark):
    texts = ["a b c", "a b c", "some other text", None]
    docs = spark.createDataFrame([(i, t, "s", *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)], ["doc_id", "text", "source", *NAMES])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(0, 1), (2, 0)], "doc_id long, toxic int"))
    for result in (
        exact_dedup.drop_copies(docs), near_dedup.drop_near_copies(docs), mixing.mix_sources(docs), secrets.scan_secrets(docs), toxicity.score_toxicity(docs, model),
    ):
        rows = result.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in NAMES)


def test_copies_of_one_text_are_compared_in_parts(spark):
    docs = spark.range(6000, numPartitions=40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.count() == 3001 and kept.where("text = 'same text'").first().doc_id == 0
