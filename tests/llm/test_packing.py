import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from loanwise.llm import packing, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "  \n", "Hello, hello WORLD's end\x1cx ", "é ́a 𝄞 <|endoftext|> ﬁ İ ΑΣ", "word " * 3000, "x" * 5000, "one two",
         "a<|endoftext|>b", "<|ENDOFTEXT|>", "ñandú. Éa, é́ 한국어 ᄒ", "x ªº ʰ ⅷ ١٢", "ᡠ ढᳯᕉ", "été É"]


@pytest.fixture(scope="module")
def pieces(spark):
    df = spark.createDataFrame([(i, t, "z") for i, t in enumerate(TEXTS)] + [(None, "again", "z")], "doc_id long, text string, length string")
    return tokens.token_pieces(df, TOKENIZER, length=100)


def test_pieces_hold_the_ids_of_whole_texts(pieces):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = defaultdict(dict)
    for r in pieces.collect():
        found[r["doc_id"]][r["piece"]] = r
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = [found[i][k] for k in range(len(found[i]))]
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == ids
        assert [(r["start"], r["length"]) for r in own] == [(s, min(100, len(ids) - s)) for s in range(0, len(ids), 100)]
    assert len(found) == len(TEXTS) + 1


def test_forgotten_words_get_the_same_ids_again():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    first = list(encoder.encode(TEXTS))
    encoder.forget()
    assert not encoder.known and list(encoder.encode(TEXTS)) == first


def test_workers_keep_no_tokenizer_when_they_are_not_to_remember(spark, monkeypatch):
    df = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, task, schema: task)
    for remember, kept in ((True, 1), (False, 0)):
        tokens.word_encoder.cache_clear()
        task = tokens.token_pieces(df, TOKENIZER, length=100, remember=remember)
        [found] = task(df.toArrow().to_batches())
        assert found.column("length").to_pylist() == [3]
        assert tokens.word_encoder.cache_info().currsize == kept


def test_pieces_can_do_without_tokens(spark, pieces):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    places = tokens.token_pieces(df, TOKENIZER, length=100, remember=False, with_tokens=False)
    assert places.columns == ["doc_id", "piece", "start", "length"]
    assert sorted(places.collect()) == sorted(pieces.drop("tokens").where("doc_id is not null").collect())


def test_sequences_hold_every_piece_once(spark, pieces):
    placed = packing.pack_pieces(pieces, capacity=100, group_pieces=20)
    whole = {r["sequence_id"]: r for r in packing.sequences(placed).collect()}
    rows = placed.collect()
    assert len(rows) == pieces.count()
    for r in rows:
        at = r["offset"] * 4
        assert whole[r["sequence_id"]]["tokens"][at:at + len(r["tokens"])] == r["tokens"]
    assert sum(r["length"] for r in whole.values()) == sum(r["length"] for r in rows)
    assert max(r["length"] for r in whole.values()) <= 100


def test_exchange_reaches_the_bound(spark):
    lengths = random.Random(2).choices(range(1, 400), k=5000)
    placed = packing.pack_pieces(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long"),
                                 capacity=1000, group_pieces=500)
    used = placed.select("sequence_id").distinct().count()
    assert placed.count() == 5000
    assert used <= packing.least_sequences(np.bincount(lengths, minlength=1001)) + 1


def fewest(lengths, capacity):
    for n in range(1, len(lengths) + 1):
        for choice in itertools.product(range(n), repeat=len(lengths)):
            if all(sum(x for x, c in zip(lengths, choice) if c == b) <= capacity for b in range(n)):
                return n
    return 0


def test_the_bound_never_exceeds_the_best_packing():
    rng = random.Random(5)
    for _ in range(60):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 6))]
        best = fewest(lengths, 12)
        bound = packing.least_sequences(np.bincount(lengths, minlength=13))
        assert bound <= best <= len(packing.best_fit_decreasing(np.array(lengths), 12).room)
    assert packing.least_sequences(np.bincount([7, 7, 7], minlength=13)) == 3


def test_no_pieces_give_no_rows(spark):
    assert packing.pack_pieces(spark.createDataFrame([], "id long, length long"), capacity=10).count() == 0
