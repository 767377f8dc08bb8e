"""Prepares a document table for language-model training, one stage after the other.

Every stage reads the whole table that the stage before it wrote. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.llm import mixing, ngram_join, packing, pii, tokens, toxicity
from loanwise.llm.staging import BATCH_BYTES, BATCH_SETTING, broadcast_if_small, staged


def _take_small_batches(spark: SparkSession) -> None:
    """Let Python workers hold fewer texts at a time from now on, also while the caller writes the result."""
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold."""
    _take_small_batches(spark)
    machine = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, machine, name="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most of its text; documents without an id stay."""
    groups = ngram_join.similar_documents(docs.select("doc_id", "text"))
    copies = staged(groups.where("component_id != doc_id").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources weigh 3, 1 and 2 in turn; some are taken twice, some not at all."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    _take_small_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(docs, tokenizer, length=2048, remember=False, with_tokens=False)
    return packing.pack_pieces(pieces, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
