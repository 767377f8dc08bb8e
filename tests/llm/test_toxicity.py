"""The documents below are made up for these tests; "zork" and "blat" stand for insults."""

import random
import tracemalloc

import pytest

from loanwise.llm import toxicity

SCHEMA = "doc_id long, text string, toxicity string"


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(4)
    plain = [f"word{chr(97 + i)}" for i in range(26)]
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        words = rng.choices(plain, k=rng.randint(1, 80)) + (rng.choices(["zork", "Blat!", "blatting"], k=2) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    rows += [(5000, None, None), (5001, "", None), (None, "zork", None), (5002, "worda " * 50_000 + "zork blat", None)]
    labels += [(5000, 0), (None, 1), (5001, None), (9999, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    learned = docs.where("doc_id is null or doc_id % 2 = 0 or doc_id >= 5000")
    machine = toxicity.train(learned, spark.createDataFrame(labels, "doc_id long, toxic int"))
    return {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, machine).collect()}


def test_held_out_documents_are_told_apart(trained):
    held_out = [i for i in range(1200) if i % 2]
    right = sum((trained[i] >= toxicity.TOXIC) == (i % 6 == 0) for i in held_out)
    assert right == len(held_out)


def test_empty_and_very_long_texts_have_scores(trained):
    assert trained[5000] == trained[5001] < toxicity.TOXIC <= trained[5002] <= 1
    assert trained[None] >= toxicity.TOXIC


def test_a_pair_can_be_toxic_where_neither_word_is():
    patterns = [([], 0, 50), ([1], 0, 50), ([2], 0, 50), ([1, 2], 1, 20)]
    machine = toxicity.fit_machine([1, 2], patterns)
    assert machine.score({1, 2}) > 0.9
    assert max(machine.score(set()), machine.score({1}), machine.score({2, 77})) < 0.3


def test_a_fit_takes_memory_for_the_terms_that_patterns_have():
    patterns = [([i % 4000, (i * 7 + 1) % 4000], i % 2, 1) for i in range(20_000)]
    tracemalloc.start()
    toxicity.fit_machine(list(range(4000)), patterns, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6  # a place for every term in every pattern would take 80 MB at least


def test_features_are_found_in_any_script_and_words_without_one_are_remembered(monkeypatch):
    looked_up = []
    terms_of = toxicity.piece_terms
    monkeypatch.setattr(toxicity, "piece_terms", lambda piece: looked_up.append(piece) or terms_of(piece))
    features = toxicity.term_ids("zork größe слово")
    finder = toxicity.FeatureFinder(features)
    for text in ("Well,well: ZORK!zork", "Größe—слово 12 well", "well", "", None):
        assert finder.find(text) == toxicity.term_ids(text, terms_of) & features
    assert looked_up.count(b"well") == 1


def test_training_finds_a_toxic_pair_of_harmless_words(spark):
    rng = random.Random(5)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(26)]
    extra = ["zork"] * 280 + ["left right"] * 20 + ["left"] * 100 + ["right"] * 100 + [""] * 2100
    rows = [(i, " ".join([*rng.choices(plain, k=30), words]), None) for i, words in enumerate(extra)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(len(extra))], "doc_id long, toxic int")
    machine = toxicity.train(spark.createDataFrame(rows, SCHEMA), labels)
    scores = {text: machine.score(toxicity.term_ids(text)) for text in ("left right", "left", "right", "zork", "")}
    assert {text for text, score in scores.items() if score >= toxicity.TOXIC} == {"left right", "zork"}


def test_one_class_only_gives_that_class():
    assert toxicity.fit_machine([], [([], 0, 5)]).score({3}) < 0.01


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    machine = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(none, machine).count() == 0
