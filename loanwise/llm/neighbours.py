"""Approximate nearest neighbours from a graph built by NN-descent.

Vectors are dealt to blocks, and each block gets a graph in which every vector
knows some near ones. It starts at random. Each round joins the graph with
itself, so that every vector meets the neighbours of its neighbours, and keeps
the nearest. A query then walks the graph of each block greedily: it looks at
the neighbours of the best vectors found so far until those bring nothing new.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.llm.staging import staged
from loanwise.llm.vectors import best_of_blocks, usable

BLOCK_ROWS = 8192
#: Neighbours that a vector keeps, and as many that keep it may lead back.
DEGREE = 24
ROUNDS = 3
#: Best vectors whose neighbours a query looks at, how many of them at a time, and where it starts.
BEAM, STEP, STARTS = 110, 32, 64
#: Parts in which equal vectors are ranked first, so that a very common one is spread.
PARTS = 64


def _distinct(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors, the k + 1 smallest ids: no other can be among a query's k nearest."""
    ranked = vectors.withColumn("equal", F.xxhash64("vector")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    for keys in (["equal", "part"], ["equal"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        ranked = ranked.withColumn("place", place).where(F.col("place") <= k + 1)
    return ranked.select("id", "vector")


def _undirected(graph: DataFrame) -> DataFrame:
    """Per vector: its own neighbours and up to ``DEGREE`` of those that have it as theirs."""
    back = (graph.select("block", F.col("slot").alias("other"), F.explode("near").alias("slot"))
            .groupBy("block", "slot").agg(F.slice(F.array_sort(F.collect_list(F.struct(
                F.xxhash64("slot", "other").alias("order"), "other"))), 1, DEGREE).alias("back")))
    led_back = F.coalesce(F.transform("back", lambda x: x["other"]), F.array().cast("array<int>"))
    return graph.join(back, ["block", "slot"], "left").select(
        "block", "slot", F.array_union("near", led_back).alias("near"))


def _nearest(known: pd.DataFrame, met: pd.DataFrame) -> pd.DataFrame:
    """For a block's vectors and those that each of them met: the ``DEGREE`` nearest of these."""
    known = known.sort_values("slot")
    rows, near = np.stack(known["vector"]).astype(np.float32), []
    for slot, others in zip(met["slot"], met["met"]):
        others = others[others != slot]
        if len(others) > DEGREE:
            scores = rows[others] @ rows[slot]
            others = others[np.argpartition(-scores, DEGREE)[:DEGREE]]
        near.append(others)
    return pd.DataFrame({"block": met["block"], "slot": met["slot"], "near": near})


def build_graph(vectors: DataFrame) -> DataFrame:
    """The graph of ``block``, ``slot`` and ``vector``: per vector, the slots of near ones in its block."""
    size = F.count("*").over(Window.partitionBy("block"))
    start = F.transform(F.sequence(F.lit(1), F.lit(DEGREE)),
                        lambda i: F.pmod(F.xxhash64("slot", i), F.col("size")).cast("int"))
    graph = staged(vectors.select("block", "slot").withColumn("size", size)
                   .select("block", "slot", F.array_distinct(start).alias("near")), "neighbour-graph")
    for _ in range(ROUNDS):
        around = staged(_undirected(graph), "neighbour-lists")
        through = around.select("block", F.col("slot").alias("from"), F.explode("near").alias("slot"))
        met = (through.join(around, ["block", "slot"]).groupBy("block", F.col("from").alias("slot"))
               .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("met")))
        graph = staged(vectors.groupBy("block").cogroup(met.groupBy("block")).applyInPandas(
            _nearest, "block int, slot int, near array<int>"), "neighbour-graph")
    return graph


def _walk(rows: np.ndarray, near: list[np.ndarray], query: np.ndarray, own: int, k: int) -> np.ndarray:
    """Slots of the best vectors that a greedy walk from evenly spread starts finds; ``own`` is left out."""
    n = len(rows)
    score, looked = np.full(n, -np.inf, np.float32), np.zeros(n, bool)
    found = np.unique(np.linspace(0, n - 1, STARTS).astype(int))
    if own >= 0:
        found = np.union1d(found, near[own])
    beam = max(BEAM, 2 * k)
    score[found] = rows[found] @ query
    while True:
        ids = np.flatnonzero(score > -np.inf)
        ids = ids[ids != own]
        best = ids[np.argpartition(-score[ids], beam)[:beam]] if len(ids) > beam else ids
        fresh = best[~looked[best]]
        if not len(fresh):
            return best
        fresh = fresh[np.argsort(-score[fresh])[:STEP]]
        looked[fresh] = True
        more = np.unique(np.concatenate([near[i] for i in fresh]))
        more = more[score[more] == -np.inf]
        score[more] = rows[more] @ query


def approximate_neighbours(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product, as far as the graph leads to them.

    Made for vectors of about equal length. Both tables have the key and the
    vector; a query never finds its own key. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the exact inner product in doubles, ties
    to the smaller key. Vectors that are null, empty, zero or hold a null or a
    number that is not finite take no part. All others must have the same
    number of components. Other columns are ignored.
    """
    def directed(rows: DataFrame) -> DataFrame:
        return usable(rows, key, vector).where(F.exists("vector", lambda x: x != 0))

    distinct = staged(_distinct(directed(vectors), k), "neighbour-vectors")
    blocks = max(1, -(-distinct.count() // BLOCK_ROWS))
    slot = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    placed = staged(distinct.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                    .withColumn("slot", slot), "neighbour-blocks")
    index = staged(placed.join(_undirected(build_graph(placed)), ["block", "slot"]), "neighbour-index")

    def answer(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": asked["id"][:0], "vec_id": block["id"][:0], "score": np.empty(0)})]
        if len(block):
            block = block.sort_values("slot")
            ids, exact, near = block["id"].to_numpy(), np.stack(block["vector"]).astype(np.float64), block["near"].tolist()
            rows, slots = exact.astype(np.float32), {i: s for s, i in enumerate(ids.tolist())}
            for own, query in zip(asked["id"], asked["vector"]):
                query = query.astype(np.float64)
                best = _walk(rows, near, query.astype(np.float32), slots.get(own, -1), k)
                scores = (exact[best] * query).sum(1)
                order = np.lexsort((ids[best], -scores))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[best[order]], "score": scores[order]}))
        return pd.concat(found)

    return best_of_blocks(index, blocks, directed(queries), k, "double", answer)
