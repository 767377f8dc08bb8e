"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges ``a``-``b``: one row per ``node`` that is not the smallest of its component, with that ``component``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours. A node's
    smallest neighbour comes from an aggregation that combines before the
    shuffle, so a node with very many neighbours is no burden to one task.
    """
    linked = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    before = None
    while True:
        state = linked.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return linked.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = linked.union(linked.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.join(smallest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smallest, "a").where("b != least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        linked = staged(small.union(smallest).distinct(), "components")
