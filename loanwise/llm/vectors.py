"""Comparing every query vector with every candidate, a block of each at a time."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that a task answers at a time.
GROUP_QUERIES = 4096


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have a key and whose vector has only finite numbers."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(key).alias("id"), F.col(vector).alias("vector"))


def best_of_blocks(candidates: DataFrame, blocks: int, queries: DataFrame, k: int, score_type: str,
                   answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Let ``answer`` find the best of each ``block`` of candidates for each group of queries, then the best of all.

    Both sides are copied to the pairs of block and group in which they take
    part, so no task holds more than one block and one group. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id.
    """
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    spread = candidates.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = (queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    id_type = queries.schema["id"].dataType.simpleString()
    found = spread.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(
        answer, f"query_id {id_type}, vec_id {id_type}, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
