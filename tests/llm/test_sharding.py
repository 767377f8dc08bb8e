import zlib
from collections import defaultdict

from loanwise.llm import sharding
from loanwise.session import new_workspace

SCHEMA = "doc_id long, text string, shard string"


def records(spark, rows):
    return spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA)


def test_shards_are_near_equal_and_positions_have_no_gaps(spark):
    rows = [(i, "é" * (i % 97)) for i in range(3000)] + [(5000, None), (None, "no id"), (None, None), (7, "again")]
    out = sharding.shard_records(records(spark, rows), shards=7).collect()
    assert len(out) == len(rows)
    total, places = defaultdict(int), defaultdict(list)
    for r in out:
        total[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert max(total.values()) - min(total.values()) <= 2 * 97 + 16
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    texts = {i: t or "" for i, t in rows if i is not None and i != 7}
    for r in out:
        if r["doc_id"] in texts:
            body = texts[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(body) + 16, zlib.crc32(body))


def test_no_records_give_no_rows(spark):
    assert sharding.shard_records(records(spark, []), shards=3).count() == 0


def test_rebalance_moves_few_slots_when_a_shard_is_added():
    size = [100 + s % 7 for s in range(4000)]
    before = sharding.rebalance([s % 10 for s in range(4000)], size, 10)
    after = sharding.rebalance(before, size, 11)
    moved = sum(a != b for a, b in zip(before, after))
    assert moved <= 4000 / 11 * 1.2
    total = [sum(z for z, s in zip(size, after) if s == shard) for shard in range(11)]
    assert max(total) - min(total) <= 106


def test_a_slot_map_is_edited_in_versions(spark):
    root = new_workspace(spark, "slot-map-test")
    slots = sharding.SlotMap(spark, root, slots=16)
    load = sharding.SlotLoad([5] * 16, [1] * 16)
    first = slots.rebalanced(load, 4)
    load.size[0] = 50
    second = slots.rebalanced(load, 4)
    assert slots.latest() == second != first
    assert slots.table.latest()[0] == 2
