"""The documents below are made up for these tests; "zork" and "blat" stand for insults."""

import random

import pytest

import corpus_pipeline
from loanwise.session import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark):
    rng = random.Random(8)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(26)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(300)}
    texts |= {i: texts[i] + " zork blat zork" for i in range(0, 300, 10)}
    texts |= {301: texts[5], 302: texts[5] + " more", 303: None, 304: "", 305: "write to jo@example.org now"}
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, 1) for i, t in texts.items()] + [(None, None, None, None, None)]
    folder = new_workspace(spark, "pipeline-test")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 10 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "pipeline-test-stage")
        kept.append(docs)
    return kept, folder


def test_each_stage_does_its_part_and_keeps_the_columns(stages):
    toxic, copies, masked, mixed, packed = stages[0]
    assert all(s.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") for s in (toxic, copies, masked, mixed))
    ids = [{r["doc_id"] for r in s.select("doc_id").collect()} for s in (toxic, copies, masked)]
    everyone = {*range(300), *range(301, 306), None}
    assert ids[0] == everyone - set(range(0, 300, 10))
    assert ids[1] == ids[2] == ids[0] - {301, 302}
    assert masked.where("doc_id = 305").first()["text"] == "write to [EMAIL] now"
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in mixed.collect()}


def test_run_applies_all_stages(spark, stages):
    assert corpus_pipeline.run(spark, stages[1]).count() == stages[0][-1].count()
