import random

import numpy as np
import pytest

from loanwise.llm import ngram_join
from loanwise.llm.components import connected_components
from loanwise.llm.shingles import shingle_hashes

SCHEMA = "doc_id long, text string, component string, n string"


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, percent=75):
    sets = {i: plain_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if b < a and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def corpus():
    """Copies, near copies of varying distance, a passage that many share, and odd texts."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    base = [rng.choices(vocabulary, k=rng.choice([4, 5, 6, 30, 150])) for _ in range(60)]
    texts = []
    for i in range(420):
        words = list(base[min(int(rng.expovariate(0.1)), 59)])
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words += passage
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "One", "one", "ONE two", "É a b c d", "é a b c d", "x " * 40_000, "a b c"]
    return dict(enumerate(texts))


def test_components_are_those_of_all_pairs(spark):
    texts = corpus()
    df = spark.createDataFrame([(i, t, "c", None) for i, t in texts.items()], SCHEMA).repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(df).collect()}
    assert found == brute_force(texts)


def test_partners_may_lack_exactly_what_the_threshold_allows(spark):
    texts = {}
    for i in range(0, 60, 2):
        words = [f"w{i}x{j}" for j in range(9)]
        texts |= {i: " ".join(words), i + 1: " ".join(words[:-1])}
    df = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(df, percent=80).collect()}
    assert found == brute_force(texts, percent=80)


def test_rows_without_a_key_and_repeated_keys(spark):
    rng = random.Random(3)
    one, two = (" ".join(rng.choices("abcdefghijklmnop", k=50)) for _ in range(2))
    rows = [(9, one), (9, two), (4, one), (6, two), (7, "alone"), (None, one), (None, None)]
    df = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    out = [(r["doc_id"], r["component_id"]) for r in ngram_join.similar_documents(df).collect()]
    assert sorted(out, key=str) == sorted([(9, 4), (4, 4), (6, 4), (7, 7), (None, None), (None, None)], key=str)


def test_no_documents_give_no_rows(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text", ["a b c d e f a b c d e", "Ab  c\nd E", "", "x y z " * 9000])
def test_hashes_count_distinct_shingles(text):
    hashes = shingle_hashes(text)
    assert len(hashes) == len(plain_set(text)) and (np.diff(hashes.astype(object)) > 0).all()
    assert set(shingle_hashes("q " + text).tolist()) >= set(hashes.tolist()) or len(text.split()) < 5


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(200, 260)] + [(7, 7), (250, 300), (300, 1)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(101, 141), 100), **dict.fromkeys([*range(200, 260), 300], 1)}
