"""Exact nearest neighbours by integer inner product, with the threshold algorithm.

Within a block of candidates, one list per dimension has them in order of that
component. A query reads its lists from the end that suits its sign. What a
candidate that no list has shown yet could score at best follows from the
places reached in all lists; when that is less than the k-th best score found
so far, the search is over.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.llm.staging import staged
from loanwise.llm.vectors import best_of_blocks, usable

BLOCK_ROWS = 16_384
#: Depths of the lists at which a block knows its bounds.
DEPTHS = 48


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def threshold_search(ids: np.ndarray, rows: np.ndarray, k: int) -> Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Index a block; the returned function gives a query's best ids and scores, leaving out its own id."""
    n = len(ids)
    order = np.argsort(rows, axis=0, kind="stable")
    depths = np.unique(np.geomspace(1, n, DEPTHS).astype(int))
    low = np.take_along_axis(rows, order[depths - 1], axis=0)
    high = np.take_along_axis(rows, order[n - depths], axis=0)

    def search(own: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = high @ np.maximum(query, 0) + low @ np.minimum(query, 0)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        reached, depth, step = np.empty(0, int), 0, 0
        while True:
            step = min(len(depths) - 1, max(step, int(np.searchsorted(depths, 2 * k))))
            depth = int(depths[step])
            if depth * (len(up) + len(down)) >= n or not len(up) + len(down):
                reached = np.arange(n)
            else:
                reached = np.unique(np.concatenate((order[n - depth:, up].ravel(), order[:depth, down].ravel())))
            reached = reached[ids[reached] != own]
            scores = rows[reached] @ query if len(reached) < n - 1 else (rows @ query)[reached]
            best = _top(ids[reached], scores, k)
            if len(reached) >= n - 1 or (len(best) == k and bounds[step] < scores[best[-1]]):
                return ids[reached[best]], scores[best]
            # Go straight to the depth at which today's k-th score would end the search.
            enough = np.flatnonzero(bounds < scores[best[-1]]) if len(best) == k else []
            step = max(step + 1, int(enough[0]) if len(enough) else len(depths) - 1)

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` best candidates by the inner product of ``floor(scale * x)`` over all components x.

    Both tables have the key and the vector; a query never finds its own key.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the long ``score``,
    ties to the smaller key. Vectors that are null, empty or hold a null or a
    number that is not finite take no part, and vectors of different lengths
    never meet. Scores must stay below 2**53. Other columns are ignored.
    """
    def scaled(rows: DataFrame) -> DataFrame:
        return usable(rows, key, vector).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")))

    candidates = staged(scaled(vectors), "top-k-vectors")
    blocks = max(1, -(-candidates.count() // BLOCK_ROWS))
    candidates = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def answer(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, same in block.groupby(block["vector"].str.len()):
            search = threshold_search(same["id"].to_numpy(), np.stack(same["vector"]), k)
            for own, query in zip(asked["id"], asked["vector"]):
                if len(query) == length:
                    ids, scores = search(own, query)
                    found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores.astype(np.int64)}))
        empty = pd.DataFrame({"query_id": asked["id"][:0], "vec_id": block["id"][:0], "score": np.empty(0, np.int64)})
        return pd.concat([empty, *found])

    return best_of_blocks(candidates, blocks, scaled(queries), k, "long", answer)
