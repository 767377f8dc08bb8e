"""A prefix trie of conversations: which of them begin with the same turns.

A digest stands for all turns up to a place. Conversations are first grouped by
their digests at the ends of blocks of several turns. Where all of a group go on
with the same block, its turns are nodes as they are. Only where the next
blocks differ are the single turns compared.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.llm.running import with_running
from loanwise.llm.staging import staged

BLOCK_TURNS = 8
ROOT = "0:0"


class Trie(NamedTuple):
    """``nodes`` has a row for each distinct beginning, ``ends`` the node at which each conversation ends."""
    nodes: DataFrame
    ends: DataFrame


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``role``, ``text`` and the ``place`` of each turn from 1, by turn number.

    Turns without a number come first, and those with the same number go by role
    and text. A null role or text becomes empty. Rows without a ``conv_id`` are
    left out; repeated rows are turns of their own.
    """
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return with_running(said, "conv_id", [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], place=(F.sum, F.lit(1))).drop("turn")


def _merged(blocks: DataFrame, **totals: Callable[[str], Column]) -> DataFrame:
    """The nodes of blocks, each with totals over the conversations that pass through it."""
    groups = staged(blocks.groupBy("end").agg(F.any_value("turns").alias("turns"), *(total(name).alias(name) for name, total in totals.items()))
                    .withColumn("start", F.col("turns")[0]["parent"]), "trie-blocks")
    forks = groups.groupBy("start").agg((F.count("*") > 1).alias("fork")).where("fork")
    turns = groups.join(forks, "start", "left").select("fork", F.inline("turns"), *totals)
    node = ["prefix", "parent", "depth", "characters"]
    alone, forked = turns.where("fork IS NULL").drop("fork"), turns.where("fork").groupBy(*node).agg(
        *(total(name).alias(name) for name, total in totals.items()))
    return alone.unionByName(forked)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones by ``conv_id`` that have no turns.
    See :func:`ordered_turns` for the order of turns and for nulls. Other
    columns are ignored, and without any conversation there is no node.

    A node has ``prefix`` and ``parent`` (digests of its turns and of all but the
    last; the root has no parent), ``depth``, ``conv_id`` and ``parent_conv_id``
    (the smallest conversation through it and through its parent), ``n_convs``,
    ``n_children``, and over the node and all below it ``n_leaves`` and
    ``saved_characters``: what storing each last turn once instead of once for
    each conversation saves. ``ends`` has ``conv_id`` and ``prefix``.
    """
    said = ordered_turns(turns)
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    hashed = said.select("conv_id", "place", F.length("text").alias("characters"),
                         F.xxhash64("place", content).alias("high"), F.xxhash64(content, "place").alias("low"))
    chained = with_running(hashed, "conv_id", [F.asc("place")], to_high=(F.bit_xor, F.col("high")), to_low=(F.bit_xor, F.col("low")))
    steps = staged(chained.select(
        "conv_id", F.concat_ws(":", "to_high", "to_low").alias("prefix"),
        F.concat_ws(":", F.col("to_high").bitwiseXOR(F.col("high")), F.col("to_low").bitwiseXOR(F.col("low"))).alias("parent"),
        F.col("place").alias("depth"), "characters"), "trie-turns")
    blocks = staged(steps.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "prefix", "parent", "characters"))).alias("turns")).select(
        "conv_id", "turns", F.element_at("turns", -1)["prefix"].alias("end")), "trie-conversations")

    ends = steps.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(ROOT).alias("prefix"))
        ends = ends.unionByName(silent).groupBy("conv_id").agg(F.max_by("prefix", F.col("prefix") != ROOT).alias("prefix"))
    ends = staged(ends, "trie-ends")

    found = _merged(blocks.withColumn("n_convs", F.lit(1)), n_convs=F.sum, conv_id=F.min)
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("prefix"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).alias("characters"), "n_convs", "conv_id")
    found = staged(found.unionByName(root), "trie-nodes")
    children = found.where("depth > 0").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # What lies below a node: each node counts for its smallest conversation, and a node sums up the conversations
    # through it. Only of the smallest one may nodes lie above; these are taken off again.
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"),
           "saved_characters": (F.col("n_convs") - 1) * F.col("characters")}
    counted = staged(with_running(nodes.select("*", *(value.alias(f"own_{name}") for name, value in own.items())), "conv_id", [F.asc("depth")],
                                  **{f"to_{name}": (F.sum, F.col(f"own_{name}")) for name in own}), "trie-totals")
    by_conversation = staged(counted.groupBy("conv_id").agg(*(F.sum(f"own_{name}").alias(name) for name in own)), "trie-conversation-totals")
    sums = _merged(blocks.join(by_conversation, "conv_id"), **dict.fromkeys(own, F.sum)).select("prefix", *own).unionByName(
        by_conversation.agg(*(F.sum(name).alias(name) for name in own)).select(F.lit(ROOT).alias("prefix"), *own))
    above = found.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(counted.join(sums, "prefix").join(above, "parent", "left").select(
        "prefix", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
        *((F.col(name) - F.col(f"to_{name}") + F.col(f"own_{name}")).alias(name) for name in own)), ends)
