import numpy as np
import pytest

from loanwise.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


@pytest.mark.parametrize("block", [600, 8192])
def test_most_true_neighbours_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(1500, 24)).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[700:760] = rows[40]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [None] * 24), (2004, [float("nan")] * 24), (None, [1.0] * 24)]
    df = spark.createDataFrame([(i, v.tolist(), "s", 1) for i, v in enumerate(rows)] + [(i, v, "s", 1) for i, v in odd], SCHEMA)
    out = neighbours.approximate_neighbours(df, df.where("vec_id % 20 = 0"), k=10).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert sorted(found) == list(range(0, 1500, 20))
    exact, hits = rows.astype(float), 0
    for q, near in found.items():
        scores = exact @ exact[q]
        scores[q] = -9
        assert near == sorted(near) and len(near) == 10
        assert all(-s == pytest.approx(scores[i], abs=1e-12) for s, i in near)
        hits += len({i for _, i in near} & set(np.lexsort((np.arange(1500), -scores.round(12)))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)], "s", 1) for i in range(4)], SCHEMA)
    out = neighbours.approximate_neighbours(df, df.where("vec_id = 0"), k=10).collect()
    assert [r["vec_id"] for r in sorted(out, key=lambda r: r["rank"])] == [1, 2, 3]


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.approximate_neighbours(none, none, k=3).count() == 0
