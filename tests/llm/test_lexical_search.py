import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loanwise.llm import lexical_search, queries

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(documents, items, k):
    texts = [(i, Counter(WORD.findall(lowered(t)))) for i, t in documents if i is not None]
    sizes = [sum(c.values()) for _, c in texts]
    total, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(w for _, c in texts for w in c)
    found = []
    for item, text in items:
        scores = []
        for (i, counts), n in zip(texts, sizes):
            score = 0
            for w in WORD.findall(lowered(text)):
                if tf := counts[w]:
                    m = 100 - 75 + 75 * n * total // length
                    score += math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def made_up_documents():
    rng = random.Random(13)
    vocabulary = [f"w{n}" for n in range(300)] + ["Äpfel", "été", "42", "日本"]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    rows = [(i, rng.choice([" ", ", ", "_", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))) for i in range(600)]
    rows += [(600 + i, rows[7][1]) for i in range(40)]
    return rows + [(700, None), (701, ""), (702, " ,;\t"), (703, "W250 " * 3000), (703, "w251"), (703, "w251"), (None, "w1")]


@pytest.mark.parametrize("batch", [64, 10_000])
def test_results_are_those_of_all_documents(spark, batch):
    rows = made_up_documents()
    items = [(i, t) for i, (_, t) in enumerate(rows[:25])] + [(90, None), (91, ""), (92, "nowhere"), (93, "w251"), (94, "ÄPFEL Äpfel w0 w0 w0")]
    documents = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        out = lexical_search.ranked_search(documents, asked, k=7).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, out)) == sorted(brute_force(rows, items, 7))


def test_several_passes_give_the_same(spark, monkeypatch):
    rows = made_up_documents()
    monkeypatch.setattr(lexical_search, "PASS_CHARACTERS", 500)
    out = lexical_search.ranked_search(
        spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA), spark.createDataFrame(rows[:9], "item_id long, text string"), k=3)
    assert sorted(map(tuple, out.collect())) == sorted(brute_force(rows, rows[:9], 3))


def test_common_words_add_no_documents():
    rare, common = np.arange(20), np.arange(1000)
    block = lexical_search.index_block(
        np.concatenate((rare, common)), np.repeat([0, 1], [20, 1000]), np.repeat([900, 5], [20, 1000]), 2, 1000)
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            scored.append(len(at) if isinstance(at, np.ndarray) else 0)
            return super().__getitem__(at)

    places, scores = lexical_search.best_documents(block._replace(gains=block.gains.view(Watched)), [(1, 1), (0, 1)], common, 10)
    assert places.tolist() == list(range(10)) and set(scores.tolist()) == {905}
    assert max(scored) == 20


def test_empty_tables_give_no_rows(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    item = some.selectExpr("doc_id item_id", "text")
    assert lexical_search.ranked_search(some.limit(0), item, k=3).count() == 0
    assert lexical_search.ranked_search(some, item.limit(0), k=3).count() == 0


def test_the_job_ranks_whole_tables(spark, odd):
    read = lambda name: list(map(tuple, spark.read.parquet(f"{odd}/{name}.parquet").select(
        {"documents": "doc_id", "benchmark": "item_id"}[name], "text").collect()))
    out = queries.rank_documents(spark, odd).collect()
    assert sorted(map(tuple, out)) == sorted(brute_force(read("documents"), read("benchmark"), 10))
