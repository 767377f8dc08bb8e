"""Balanced sharding through fixed virtual slots.

Records hash into a fixed number of slots, many more than there are shards.
Only the slots are balanced: their bytes are summed in one aggregation, and a
small map says which shard holds which slot. The map is kept in versions, and
a rebalance edits the newest one, so that most records stay where they are
when data or shard counts change. Its size is the number of slots, whatever
the number of records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwise.llm.staging import staged
from loanwise.session import new_workspace
from loanwise.sources.versioned import VersionedTable

SLOTS = 8192
#: Bytes that each record takes besides its text.
RECORD_OVERHEAD = 16

MAP_SCHEMA = "slot int, shard int"


@dataclass
class SlotLoad:
    """Bytes and records of each virtual slot, by slot number."""

    size: list[int]
    rows: list[int]


def virtual_slot(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slots: int = SLOTS) -> SlotLoad:
    """Sum ``size`` and count rows per ``virtual_slot``: at most ``slots`` rows reach the driver."""
    load = SlotLoad([0] * slots, [0] * slots)
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    for row in sums.collect():
        load.size[row["virtual_slot"]], load.rows[row["virtual_slot"]] = row["size"], row["rows"]
    return load


def rebalance(shard_of: list[int], size: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until the shards' bytes are near equal.

    Shards above the mean give up their smallest slots; those go, largest
    first, to the lightest shards. Slots of shards that no longer exist move
    too. Single moves from the heaviest to the lightest shard finish the job.
    """
    held: list[set[int]] = [set() for _ in range(shards)]
    loose = [slot for slot, shard in enumerate(shard_of) if shard >= shards]
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            held[shard].add(slot)
    total = [sum(size[s] for s in own) for own in held]
    mean = sum(size) / shards
    for shard, own in enumerate(held):
        for slot in sorted(own, key=lambda s: (size[s], s)):
            if total[shard] <= mean:
                break
            if size[slot]:
                own.remove(slot)
                total[shard] -= size[slot]
                loose.append(slot)
    for slot in sorted(loose, key=lambda s: (-size[s], s)):
        shard = min(range(shards), key=lambda i: (total[i], len(held[i]), i))
        held[shard].add(slot)
        total[shard] += size[slot]
    while shards > 1:
        heavy, light = total.index(max(total)), total.index(min(total))
        gap = total[heavy] - total[light]
        movable = [s for s in held[heavy] if 0 < size[s] < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap - 2 * size[s]), s))
        held[heavy].remove(slot)
        held[light].add(slot)
        total[heavy] -= size[slot]
        total[light] += size[slot]
    edited = list(shard_of)
    for shard, own in enumerate(held):
        for slot in own:
            edited[slot] = shard
    return edited


class SlotMap:
    """The versioned slot-to-shard map under ``root``."""

    def __init__(self, spark: SparkSession, root: str, slots: int = SLOTS):
        self.spark, self.slots = spark, slots
        self.table = VersionedTable(spark, root)

    def publish(self, shard_of: list[int], note: str) -> int:
        rows = self.spark.createDataFrame(list(enumerate(shard_of)), MAP_SCHEMA).coalesce(1)
        return self.table.publish(rows, rows=len(shard_of), note=note)

    def latest(self) -> list[int] | None:
        stored = self.table.read()
        return None if stored is None else [r["shard"] for r in stored.orderBy("slot").collect()]

    def rebalanced(self, load: SlotLoad, shards: int) -> list[int]:
        """The newest map edited for these loads, published if anything moved.

        Without an earlier version, slots start out dealt in turn.
        """
        before = self.latest()
        after = rebalance(before or [s % shards for s in range(self.slots)], load.size, shards)
        if after != before:
            self.publish(after, f"{shards} shards")
        return after


def shard_records(records: DataFrame, shards: int, map_root: str | None = None, slots: int = SLOTS,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every record to a shard so that the shards' bytes are near equal.

    Returns one row per record: the key, ``size`` (UTF-8 bytes of the text
    plus 16), ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``,
    which numbers a shard's records from 0 without gaps. ``map_root`` is the
    folder of an existing slot map to edit; without it a new one is started.

    A null text counts as empty. Records with a null key are spread by their
    text. Repeated rows are placed one by one. No rows give no rows. Columns
    other than the key and the text are ignored, whatever their names.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    narrow = staged(records.select(
        F.col(key),
        (F.octet_length(body) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
    ).withColumn("virtual_slot", virtual_slot(F.col(key), F.when(F.col(key).isNull(), F.col("text_crc32")),
                                              slots=slots)), "shard-records")
    load = slot_loads(narrow, slots)
    spark = records.sparkSession
    shard_of = SlotMap(spark, map_root or new_workspace(spark, "slot-map"), slots).rebalanced(load, shards)
    filled, first = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        first.append(filled[shard])
        filled[shard] += load.rows[slot]
    places = spark.createDataFrame(
        list(zip(range(slots), shard_of, first)), "virtual_slot int, shard int, first_position long")
    in_slot = Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size")
    return (narrow.withColumn("in_slot", F.row_number().over(in_slot))
            .join(F.broadcast(places), "virtual_slot")
            .select(key, "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("first_position") + F.col("in_slot") - 1).alias("position")))

