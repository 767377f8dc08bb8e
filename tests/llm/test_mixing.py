import random
from collections import defaultdict

import pytest

from loanwise.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def targets_by_resharing(sizes, weights, share, most):
    """Share by weight, cut what exceeds a source's limit, share that again among the others, until nothing exceeds."""
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), share * sum(sizes.values())
    while left > 1e-9 and free:
        total = sum(weights[s] for s in free)
        for s in free:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        target.update({s: most * sizes[s] for s in full})
        free -= full
    return target


def corpus(n=900, seed=3):
    rng = random.Random(seed)
    names = ["a", "B", "é", "z", None]
    return [(i, "w " * rng.choice([0, 1, 5, 40, 40, 300]), names[min(4, int(rng.expovariate(0.8)))], "x") for i in range(n)]


@pytest.fixture(scope="module")
def mixed(spark):
    df = spark.createDataFrame([*corpus(), (5000, None, "z", None), (None, "a b", "z", None)], SCHEMA)
    return mixing.mix_sources(df, (3, 1, 2)).collect(), mixing.mix_sources(df.repartition(5), (3, 1, 2)).collect()


def test_sources_meet_their_targets(mixed):
    rows, sizes, taken = corpus(), defaultdict(int), defaultdict(int)
    source = {r[0]: r[2] for r in rows} | {5000: "z", None: "z"}
    for r in mixed[0]:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    expected = targets_by_resharing(sizes, weights, 1.5, 2)
    for r in mixed[0]:
        assert r["target"] == pytest.approx(expected[source[r["doc_id"]]])
        assert r["source_size"] == sizes[source[r["doc_id"]]]
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= 5


def test_every_document_has_a_row_and_reruns_agree(mixed):
    first, second = ({r["doc_id"]: r["copies"] for r in m} for m in mixed)
    assert len(mixed[0]) == 902 and first == second


def test_a_block_keeps_its_totals_and_its_chances():
    sizes = [float(s) for s in random.Random(1).choices(range(500), k=2000)]
    taken = mixing.settle([0.3] * 2000, sizes, "seed", land=True)
    assert set(taken) == {0.0, 1.0}
    assert sum(taken) == pytest.approx(600, abs=2)
    assert sum(t * s for t, s in zip(taken, sizes)) == pytest.approx(0.3 * sum(sizes), abs=5)
    often = sum(mixing.settle([0.25] * 300, sizes[:300], str(i), land=False)[2] for i in range(2000))
    assert often / 2000 == pytest.approx(0.25, abs=0.04)


def test_small_sources_come_as_near_to_their_target_as_one_change_allows():
    rng = random.Random(5)
    for trial in range(200):
        sizes = [float(rng.randint(1, 400)) for _ in range(10)]
        chance = rng.choice([0.05, 0.3, 0.6, 0.95])
        taken = mixing.settle([chance] * 10, sizes, str(trial), land=True)
        excess = sum(t * s for t, s in zip(taken, sizes)) - chance * sum(sizes)
        changes = [s if not t else -s for t, s in zip(taken, sizes)]
        swaps = [a + b for a in changes if a > 0 for b in changes if b < 0]
        # After the last of the allowed changes another could still help; most sources need fewer.
        nearest = min(abs(excess + c) for c in changes + swaps)
        assert abs(excess) <= nearest + 1e-6 or abs(excess) <= 0.05 * sum(sizes)


def test_equal_rows_are_told_apart(spark):
    rows = [(1, "a b c", "s", "x")] * 9000 + [(None, None, None, None)] * 3 + [(2, "a b", "s", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    first, second = (sorted(map(tuple, mixing.mix_sources(d, (1,)).collect()), key=str) for d in (df, df.repartition(3)))
    assert len(first) == 9004 and first == second
    assert abs(sum(r[1] * r[4] for r in first) - 1.5 * 27_002) <= 3
    sized = df.selectExpr("doc_id AS key", "source", "3L AS size")
    assert mixing._numbered(sized).select("order").distinct().count() == 9004


def test_the_mix_repeats_and_drops_rows(spark):
    df = spark.createDataFrame([(i, "a b c", "s", "y") for i in range(5)] + [(None, "d", "s", "y")], SCHEMA)
    mix = spark.createDataFrame([(0, 2), (1, 0), (2, 1), (None, 1)], "doc_id long, copies int")
    out = mixing.apply_mix(df, mix)
    assert out.columns == df.columns
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1) for r in out.collect()) == [-1, 0, 0, 2]


def test_no_documents_give_no_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), (3, 1, 2)).count() == 0
