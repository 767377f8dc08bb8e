import random

import numpy as np
import pytest

from loanwise.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def brute_force(rows, queries, k, scale):
    good = {i: np.floor(np.float32(v).astype(float) * scale) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for q in queries:
        if q in good:
            scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            found += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("block", [50, 10_000])
def test_results_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) * (j < 3 or rng.random() < 0.2) for j in range(12)]) for i in range(400)]
    rows += [(i, [0.5] * 12) for i in range(400, 430)] + [(430, [0.0] * 12), (431, None), (432, []), (433, [None] * 12)]
    rows += [(434, [float("nan")] * 12), (435, [float("inf")] + [0.0] * 11), (None, [1.0] * 12), (436, [1.0, 2.0]), (440, [2.0, 1.0])]
    df = spark.createDataFrame([(i, v, "s", 1) for i, v in rows], SCHEMA)
    asked = [i for i in range(0, 441, 10)] + [436]
    out = top_k.exact_top_k(df, df.where(df.vec_id.isin(asked)), k=7, scale=256).collect()
    assert sorted(map(tuple, out)) == sorted(brute_force(rows, asked, 7, 256))


def test_the_search_stops_before_it_has_seen_all():
    rows = np.zeros((5000, 4))
    rows[:, 0] = np.arange(5000)
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            seen.append(len(at) if isinstance(at, np.ndarray) else 0)
            return super().__getitem__(at)

    ids, scores = top_k.threshold_search(np.arange(5000), rows.view(Watched), 3)(4999, np.array([1.0, 0, 0, 0]))
    assert ids.tolist() == [4998, 4997, 4996] and scores.tolist() == [4998, 4997, 4996]
    assert 0 < max(seen) < 200


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_k.exact_top_k(none, none, k=3, scale=1).count() == 0
