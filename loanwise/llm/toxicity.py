"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and, for longer words, their first
letters, which inflected forms share. Each term hashes to a number. The
machine gives each feature a weight and a short vector; the product of two
vectors adds to the score when both terms occur, so that a pair can be toxic
where neither word is.

Features are found in rounds. The first takes the terms that labels tie most
clearly to toxicity. Every later one compares all terms with what the machine
still gets wrong, where rare insults and the words of toxic pairs stand out,
and ends the search when no term explains any of it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.staging import staged

#: Labelled documents to learn from at most, chosen by hash; more hardly move the weights.
TRAINING_ROWS = 200_000
TERM_SPACE = 1 << 20
STEMS = (4, 5)
#: Features that a round adds at most; what it leaves is looked at again in the next.
ROUND_FEATURES = 512
#: How many standard errors a term's part in the machine's errors must be from what chance gives it.
CLEAR = 5.0
#: And how many documents that the machine gets quite wrong it must exceed that by, once there is a machine.
DOCUMENTS = 4
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Pieces of text whose terms a task remembers.
KNOWN_PIECES = 1 << 16
#: Texts whose terms a task holds at a time.
BATCH_TEXTS = 512
WORD = re.compile(r"[^\W\d_]+")
#: Turns the bytes of ASCII characters that no word has into spaces.
APART = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def word_terms(word: bytes) -> list[int]:
    """The hashed terms of a lower-case word of ASCII letters."""
    terms = [zlib.crc32(word) % TERM_SPACE]
    for n in STEMS:
        if len(word) > n:
            terms.append(zlib.crc32(word[:n] + b"*") % TERM_SPACE)
    return terms


def text_pieces(text: str | None) -> set[bytes]:
    """The distinct pieces of a text in lower case, each most often one word; no word lies across two of them."""
    return set((text or "").lower().encode().translate(APART).split())


def piece_terms(piece: bytes) -> list[int]:
    """The hashed terms of all words in a piece of text."""
    if piece.isascii():
        return word_terms(piece)
    words = WORD.findall(piece.decode())
    return [zlib.crc32(term.encode()) % TERM_SPACE for word in words
            for term in (word, *(word[:n] + "*" for n in STEMS if len(word) > n))]


def term_ids(text: str | None, terms_of: Callable[[bytes], list[int]] = piece_terms) -> set[int]:
    """The hashed terms of a whole text; none for a null or empty one."""
    return set(chain.from_iterable(map(terms_of, text_pieces(text))))


@dataclass
class FactorizationMachine:
    """Binary features; ``terms`` maps a hashed term to its row in ``weight`` and ``factors``."""

    terms: dict[int, int]
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def score(self, ids: set[int]) -> float:
        found = sorted(self.terms[i] for i in ids if i in self.terms)
        own = self.factors[found]
        pairs = 0.5 * float((own.sum(0) ** 2 - (own ** 2).sum(0)).sum())
        margin = self.bias + float(self.weight[found].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_machine(terms: list[int], patterns: list[tuple[list[int], int, int]], factors: int = 4,
                steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by Adam on distinct patterns of terms, given as (hashed terms, label, documents).

    Both classes weigh the same in total. With one class only, every score is
    that class's share.
    """
    at = {term: i for i, term in enumerate(terms)}
    # One entry for each term of a pattern; all other products with a pattern's terms are 0.
    column = np.array([at[t] for found, _, _ in patterns for t in found], np.int64)
    row = np.repeat(np.arange(len(patterns)), [len(found) for found, _, _ in patterns])
    y = np.array([label for _, label, _ in patterns], np.float32)
    n = np.array([count for _, _, count in patterns], np.float32)
    rng = np.random.default_rng(0)
    state = [np.zeros(1, np.float32), np.zeros(len(terms), np.float32),
             rng.normal(0, 0.01, (len(terms), factors)).astype(np.float32)]
    totals = [float(n[y == label].sum()) for label in (0, 1)]
    if not all(totals):
        state[0][:] = 30 if totals[1] else -30
        return FactorizationMachine(at, float(state[0][0]), state[1], state[2])
    share = n / np.where(y == 1, totals[1], totals[0]) / 2
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    for step in range(1, steps + 1):
        bias, weight, vectors = state
        sums = np.stack([np.bincount(row, v[column], len(patterns)) for v in vectors.T], 1)
        alone = weight - 0.5 * (vectors ** 2).sum(1)
        margin = bias + np.bincount(row, alone[column], len(patterns)) + 0.5 * (sums ** 2).sum(1)
        error = share * (1 / (1 + np.exp(-margin)) - y)
        own = np.bincount(column, error[row], len(terms))
        paired = np.stack([np.bincount(column, e[row], len(terms)) for e in (error[:, None] * sums).T], 1)
        gradients = [error.sum(), decay * weight + own, decay * vectors + paired - own[:, None] * vectors]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            state[i] = state[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(at, float(state[0][0]), state[1], state[2])


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> FactorizationMachine:
    """Learn from the labelled documents.

    Rows with a null key or label are left out. At most ``TRAINING_ROWS``
    labels take part, so they can be broadcast; every round counts all terms
    of all of those.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(known), "_key")

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_terms = lru_cache(KNOWN_PIECES)(piece_terms)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[at:at + BATCH_TEXTS]
                found = [np.fromiter(sorted(term_ids(t, known_terms)), np.int32) for t in part["text"]]
                yield pd.DataFrame({"label": part["label"].to_numpy(), "terms": found})

    rows = staged(texts.select("label", "text").mapInPandas(terms, "label int, terms array<int>"), "toxicity-terms")
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = {1: 1 / max(1, size.get(1, 0)), 0: -1 / max(1, size.get(0, 0))}
    documents_in_all = max(1, sum(size.values()))
    errors = [(share[label], count) for label, count in size.items()]
    chosen: list[int] = []
    machine = None
    while True:
        total = sum(e * n for e, n in errors)
        spread = sum(e * e * n for e, n in errors) ** 0.5
        least = DOCUMENTS * max((abs(e) for e, _ in errors), default=0.0) if machine else 0.0
        rate = F.col("documents") / documents_in_all
        apart = ((F.abs(F.col("error") - rate * total) - least)
                 / F.greatest(F.sqrt(rate * (1 - rate)) * spread, F.lit(1e-12)))
        clear = _errors_by_term(rows, machine, share, chosen).withColumn("apart", apart).where(F.col("apart") >= CLEAR)
        new = [r["term"] for r in clear.orderBy(F.desc("apart"), "term").limit(ROUND_FEATURES).collect()]
        if machine and not new:
            return machine
        chosen += new
        features = F.array(*(F.lit(t) for t in chosen)).cast("array<int>")
        found = rows.groupBy("label", F.array_intersect("terms", features).alias("terms")).count().collect()
        patterns = sorted((list(r["terms"]), r["label"], r["count"]) for r in found)
        machine = fit_machine(chosen, patterns)
        errors = [(share[label] * abs(label - machine.score(set(terms))), count) for terms, label, count in patterns]


def _errors_by_term(rows: DataFrame, machine: FactorizationMachine | None, share: dict[int, float],
                    known: list[int]) -> DataFrame:
    """Per term that is no feature yet: its ``documents`` and the sum of their ``error``, positive for toxic ones."""
    known = np.array(known, np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents, error = np.zeros(TERM_SPACE, np.int64), np.zeros(TERM_SPACE)
        for batch in batches:
            for label, terms in zip(batch["label"], batch["terms"]):
                documents[terms] += 1
                error[terms] += share[label] * (abs(label - machine.score(set(terms.tolist()))) if machine else 1)
        documents[known] = 0
        term = np.flatnonzero(documents)
        yield pd.DataFrame({"term": term.astype(np.int32), "documents": documents[term], "error": error[term]})

    counted = rows.mapInPandas(count, "term int, documents long, error double")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("error").alias("error"))


class FeatureFinder:
    """Finds the terms of texts that a machine has as features.

    Hardly any piece of text has one, so those without are remembered and left out together.
    """

    def __init__(self, features: Iterable[int]):
        self.features = frozenset(features)
        self.without: set[bytes] = set()

    def find(self, text: str | None) -> set[int]:
        found, without = set(), []
        for piece in text_pieces(text) - self.without:
            terms = piece_terms(piece)
            if self.features.isdisjoint(terms):
                without.append(piece)
            else:
                found.update(terms)
        if len(self.without) > KNOWN_PIECES:
            self.without.clear()
        self.without.update(without)
        return found & self.features


def score_toxicity(documents: DataFrame, machine: FactorizationMachine, text: str = "text",
                   name: str = "toxicity") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1, as column ``name``.

    An existing column of that name is replaced. A null text scores as an
    empty one does. Repeated rows score alike, and no rows give no rows.
    """
    kept = [c for c in documents.columns if c != name]
    schema = StructType([documents.schema[c] for c in kept]).add(name, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = FeatureFinder(machine.terms)
        for batch in batches:
            scores = [machine.score(finder.find(t.as_py())) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return documents.select(*kept).mapInArrow(score, schema)
