"""Best-fit packing into sequences of fixed length, certified by lower bounds.

Pieces are dealt at random to groups that one task can pack. Each group packs
by best fit, longest first, and compares its sequences with a lower bound that
dual feasible functions give. Where there is a gap, or where a group's last
sequences are poorly filled, the documents of those sequences go on to the next round,
meet those of other groups and are packed again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.llm.staging import staged

#: Pieces that a task packs at a time.
GROUP_PIECES = 16_384
#: Rounds of exchange after the first packing.
EXCHANGES = 4
#: A sequence with more than this share of room left gives its pieces to the next round.
LOOSE = 1 / 64


@dataclass
class Packed:
    """Per piece, its sequence and its offset there; per sequence, the room left."""

    sequence: np.ndarray
    offset: np.ndarray
    room: np.ndarray


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> Packed:
    """Put each piece, longest first, where it leaves the least room.

    Sequences are kept by the room they have left, and a bit set says which
    rooms exist, so that a search is one shift whatever the number of sequences.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room = 0, []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            own = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            left, own = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = own, capacity - left
        room[own] = left = left - length
        if left:
            by_room[left].append(own)
            rooms |= 1 << left
    return Packed(sequence, offset, np.array(room, np.int64))


def least_sequences(count: np.ndarray) -> int:
    """A lower bound on the sequences for ``count[n]`` pieces of each length n up to the capacity.

    Two families of dual feasible functions: one rounds long pieces up to a
    whole sequence and short ones down to nothing, the other rounds to
    multiples of a k-th of a sequence. No packing can beat their sums.
    """
    capacity = len(count) - 1
    n = np.arange(capacity + 1)
    pieces, tokens = np.cumsum(count), np.cumsum(count * n)
    short = np.arange(1, capacity // 2 + 1)
    long = pieces[-1] - pieces[capacity - short]
    between = tokens[capacity - short] - tokens[short - 1]
    best = max(-(-int(tokens[-1]) // capacity), int((long + -(-between // capacity)).max(initial=0)))
    for k in range(1, 17):
        parts = (k + 1) * n
        whole = parts % capacity == 0
        share = np.where(whole, n * k, parts // capacity * capacity)
        best = max(best, -(-int((count * share).sum()) // (capacity * k)))
    return best


def _packer(capacity: int, exchange: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one group; ``_loose`` marks the pieces that go on to the next round."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        packed = best_fit_decreasing(lengths, capacity)
        gap = len(packed.room) - least_sequences(np.bincount(lengths, minlength=capacity + 1))
        loose = packed.room > capacity * LOOSE if gap else packed.room == packed.room.max()
        first = (exchange << 56) + (int(group["_group"].iloc[0]) << 24)
        return group.assign(sequence_id=first + packed.sequence, offset=packed.offset,
                            _loose=loose[packed.sequence] & (not last))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece, by its ``length``, in a sequence of at most ``capacity``.

    Adds ``sequence_id`` and ``offset``, which counts from 0 without gaps. All
    other columns are kept, so leave large ones out. Lengths must be from 1 to
    ``capacity``. No pieces give no rows.
    """
    names = pieces.columns
    left, done = staged(pieces, "pack-pieces"), []
    for exchange in range(EXCHANGES + 1):
        rows = left.count()
        groups = max(1, -(-rows // group_pieces))
        last = exchange == EXCHANGES or groups == 1

        dealt = left.withColumn("_group", F.pmod(F.xxhash64(*names, F.lit(exchange)), F.lit(groups)))
        schema = dealt.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"),
                                    "_loose": F.lit(False)}).schema
        packed = staged(dealt.groupBy("_group").applyInPandas(_packer(capacity, exchange, last), schema), "pack-round")
        done.append(packed.where("not _loose"))
        if last:
            break
        left = packed.where("_loose").select(*names)
    placed = done[0]
    for part in done[1:]:
        placed = placed.unionByName(part)
    return placed.select(*names, "sequence_id", "offset")


def sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``length`` and the ``tokens`` of its pieces in place."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), inside.alias("inside")).select(
        "sequence_id", "length",
        F.aggregate("inside", F.lit(b""), lambda all_, x: F.concat(all_, x["tokens"])).alias("tokens"))
