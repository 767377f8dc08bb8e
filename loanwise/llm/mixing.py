"""Mixing sources to target weights by balanced sampling with the cube method.

Each source's target is a share of all words; the target over the source's
size says how often each of its documents is taken on average. The whole part
is certain, and the fraction is an inclusion probability. The cube method
turns these probabilities into 0 or 1 by random steps that leave the totals
of words and of documents unchanged: three documents at a time have one
direction in which both totals stand still, and a step along it settles at
least one of them. At most two documents of a block stay open. They meet
those of other blocks in the next pass, until each source has a single block,
whose last two documents are rounded. What that leaves of the difference in
words, exchanges of a taken for an untaken document close, or a document more
or less where no exchange comes as near.
"""

from __future__ import annotations

import bisect
import random

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.llm.staging import broadcast_if_small, staged

#: Documents that one task balances at a time; a larger source has more blocks.
BLOCK_ROWS = 2048
#: Equal rows that are numbered at a time.
EQUAL_ROWS = 4096
SETTLED = 1e-9
EXCHANGES = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share ``share`` times all sizes by weight. No target exceeds
    ``most`` times its source's size; what is cut off goes to the others by
    weight. With the sources in order of limit over weight, the level that is
    left per unit of weight rises while sources fill up and falls after that,
    so its peak is the level of all that never fill. The window holds one row
    per source, not per document.
    """
    rising = Window.orderBy("full_at", "source_no")
    before, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most))
    level = (F.sum("source_size").over(everyone) * F.lit(float(share))
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sources.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everyone))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .drop("limit", "full_at", "level"))


def _step(chance: list[float], size: list[float], trio: list[int], rng: random.Random) -> None:
    """Move the chances of up to three documents until one of them is 0 or 1, keeping the balanced totals."""
    if len(trio) == 3:
        a, b, c = (size[i] for i in trio)
        direction = (b - c, c - a, a - b) if (a, b) != (b, c) else (1.0, -1.0, 0.0)
    elif len(trio) == 2:
        a, b = (size[i] for i in trio)
        direction = (b, -a) if a or b else (1.0, -1.0)
    else:
        direction = (1.0,)
    up = down = float("inf")
    for i, d in zip(trio, direction):
        if d > 0:
            up, down = min(up, (1 - chance[i]) / d), min(down, chance[i] / d)
        elif d < 0:
            up, down = min(up, chance[i] / -d), min(down, (1 - chance[i]) / -d)
    move = up if rng.random() * (up + down) < down else -down
    for i, d in zip(trio, direction):
        moved = chance[i] + move * d
        chance[i] = 0.0 if moved < SETTLED else 1.0 if moved > 1 - SETTLED else moved


def settle(chance: list[float], size: list[float], seed: str, land: bool) -> list[float]:
    """The flight phase over one block, large documents first, so that small ones stay open.

    With ``land``, the last documents are settled too: two keep the total of
    words between them, and the very last falls by its own probability. Up to
    ``EXCHANGES`` changes then bring the words back to the target.
    """
    rng = random.Random(seed)
    wanted = sum(c * s for c, s in zip(chance, size))
    chance, open_now = list(chance), []
    for i in range(len(chance)):
        if SETTLED < chance[i] < 1 - SETTLED:
            open_now.append(i)
        if len(open_now) == 3:
            _step(chance, size, open_now, rng)
            open_now = [j for j in open_now if 0 < chance[j] < 1]
    while land and open_now:
        _step(chance, size, open_now, rng)
        open_now = [j for j in open_now if 0 < chance[j] < 1]
    for _ in range(EXCHANGES if land else 0):
        if not _exchange(chance, size, sum(c * s for c, s in zip(chance, size)) - wanted):
            break
    return chance


def _exchange(taken: list[float], size: list[float], excess: float) -> bool:
    """Swap a taken and an untaken document, or drop or add one, whichever leaves least of ``excess``, if that helps."""
    best, changed = abs(excess), ()
    free = sorted((size[i], i) for i, t in enumerate(taken) if t == 0)
    for i, t in enumerate(taken):
        if t == 1:
            at = bisect.bisect_left(free, (size[i] - excess,))
            for other, j in free[max(0, at - 1):at + 1]:
                if abs(excess - size[i] + other) < best - SETTLED:
                    best, changed = abs(excess - size[i] + other), (i, j)
    for i, t in enumerate(taken):
        left = abs(excess - size[i] if t == 1 else excess + size[i])
        if left < best - SETTLED:
            best, changed = left, (i,)
    for i in changed:
        taken[i] = 1 - taken[i]
    return bool(changed)


def _numbered(sized: DataFrame) -> DataFrame:
    """Add ``order``, a hash that tells equal rows apart and is the same in every run."""
    counted = sized.groupBy(*sized.columns).agg(F.count("*").alias("rows"))
    some = counted.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / EQUAL_ROWS).cast("int"))))
    here = F.least(F.lit(EQUAL_ROWS), F.col("rows") - F.col("part") * EQUAL_ROWS).cast("int")
    return (some.withColumn("nth", F.explode(F.sequence(F.lit(1), here)))
            .select(*sized.columns, F.xxhash64("key", "size", "part", "nth").alias("order")))


def _balanced(rows: DataFrame, level: int) -> DataFrame:
    """One pass over rows whose ``chance`` is open; blocks are dealt by hash, so a large source has many."""
    counts = rows.groupBy("source_no").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "order"], ascending=[False, True], kind="stable")
        first = block.iloc[0]
        seed = f"{level}:{first['source_no']}:{first['block']}"
        return block.assign(chance=settle(block["chance"].tolist(), block["size"].astype(float).tolist(),
                                          seed, land=bool(first["blocks"] == 1)))

    dealt = (rows.join(counts, "source_no")
             .withColumn("block", F.pmod(F.xxhash64("order", F.lit(level)), F.col("blocks")).cast("int")))
    return dealt.groupBy("source_no", "block").applyInPandas(run, dealt.schema).select(*rows.columns)


def mix_sources(documents: DataFrame, weights: tuple[float, ...], share: float = 1.5, most: int = 2,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often to take each document, so that the sources' words meet their targets.

    ``weights`` go to the sources in code point order, a null source last, and
    start again when they run out. Returns one row per document: the key,
    ``size`` in words, ``source_size``, ``target`` of its source, and
    ``copies`` from 0 to ``most``.

    The same rows always give the same mix. A null text has no words. Rows
    with a null key take part like others; of repeated rows, some may be taken
    more often. No rows give no rows. Other columns are ignored.
    """
    sized = staged(documents.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") - 1) % len(weights) + 1)
    targets = source_targets(sources.withColumn("weight", weight), share, most).drop("weight")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = F.col("source").eqNullSafe(F.col("named"))
    rated = (_numbered(sized).join(targets.withColumnRenamed("source", "named"), known)
             .withColumn("certain", F.floor(rate + F.lit(SETTLED)).cast("int"))
             .withColumn("chance", F.greatest(rate - F.col("certain"), F.lit(0.0)))
             .select("key", "size", "source_no", "source_size", "target", "certain", "chance", "order"))
    is_open = F.col("chance").between(SETTLED, 1 - SETTLED)
    done, left, level = [rated.where(~is_open)], rated.where(is_open), 0
    while True:
        balanced = staged(_balanced(left, level), "mix-balanced")
        done.append(balanced.where(~is_open))
        left, level = balanced.where(is_open), level + 1
        if left.isEmpty():
            break
    settled = done[0]
    for part in done[1:]:
        settled = settled.unionByName(part)
    return settled.select(F.col("key").alias(key), "size", "source_size", "target",
                          (F.col("certain") + F.round("chance").cast("int")).alias("copies"))


def apply_mix(documents: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents with each row as often as the mix takes it; columns stay as they are."""
    copies = mix.groupBy(F.col(key).alias("_mixed")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = documents.join(broadcast_if_small(staged(copies, "mix-copies")), F.col(key).eqNullSafe(F.col("_mixed")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)
