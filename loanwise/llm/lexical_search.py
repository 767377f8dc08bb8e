"""Ranked search for the words of queries, exact over all documents.

A pass over the texts counts the words of the queries in each document. The
documents are then searched in blocks. A query goes through its words from the
rarest to the most common and keeps a running score for each document it meets.
Once the words to come could not lift a new document to the k-th best score so
far, no document is added any more; those at hand are still scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from loanwise.llm.staging import staged

#: Characters of query text that one pass over the documents takes.
PASS_CHARACTERS = 20_000_000
#: ASCII letters in lower case, digits and all bytes of other characters; the rest parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Unit of a weight, of a word's gain in a document, and of a document's length.
WEIGHT, GAIN, LENGTH = 1000, 1_000_000_000, 100


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters beyond ASCII; A-Z become lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Block(NamedTuple):
    """The documents of a block in which each word occurs, and what it adds to their scores."""
    starts: np.ndarray
    documents: np.ndarray
    gains: np.ndarray
    most: np.ndarray
    size: int

    def of(self, word: int) -> slice:
        return slice(self.starts[word], self.starts[word + 1])


def index_block(document: np.ndarray, word: np.ndarray, gains: np.ndarray, vocabulary: int, size: int) -> Block:
    """Turn the words of documents into the documents of words, in order of the document."""
    order = np.argsort(word, kind="stable")
    starts = np.searchsorted(word[order], np.arange(vocabulary + 1))
    most = np.zeros(vocabulary, np.int64)
    np.maximum.at(most, word, gains)
    return Block(starts, document[order], gains[order], most, size)


def best_documents(block: Block, query: list[tuple[int, int]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents of a block with a score above 0, ties to the smaller id.

    ``query`` holds words and how often each counts.
    """
    query = sorted((q for q in query if block.most[q[0]]), key=lambda q: block.starts[q[0] + 1] - block.starts[q[0]])
    left = np.cumsum([0] + [times * block.most[word] for word, times in reversed(query)])[::-1]
    scores, at = np.zeros(block.size, np.int64), 0
    while at < len(query) and not _decided(scores, left[0] - left[at], left[at], k):
        word, times = query[at]
        scores[block.documents[block.of(word)]] += times * block.gains[block.of(word)]
        at += 1
    kept = np.flatnonzero(scores)
    for word, times in query[at:]:
        found = block.documents[block.of(word)]
        place = np.minimum(np.searchsorted(found, kept), len(found) - 1)
        here = found[place] == kept
        scores[kept[here]] += times * block.gains[block.of(word)][place[here]]
    if len(kept) > k:
        kept = kept[scores[kept] >= np.partition(scores[kept], -k)[-k]]
    kept = kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return kept, scores[kept]


def _decided(scores: np.ndarray, so_far: int, to_come: int, k: int) -> bool:
    """Whether a document that has no score yet can no longer come among the ``k`` best."""
    return len(scores) >= k and to_come < so_far and to_come < np.partition(scores, -k)[-k]


def count_words(documents: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document with an id ``size`` (its words), and the numbers of those in the vocabulary with how often each occurs."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)
    keyed = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = StructType(keyed.schema.fields[:1]).add("size", "long").add("words", ArrayType(IntegerType())).add(
        "times", ArrayType(IntegerType()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for entry in batch.column(1):
                line = words(entry.as_py())
                numbers = np.fromiter(map(known.value.get, line, repeat(-1)), np.int32, len(line))
                number, occurs = np.unique(numbers[numbers >= 0], return_counts=True)
                sizes.append(len(line))
                found.append(number)
                times.append(occurs)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            none = [np.empty(0, np.int32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(none + x), pa.int32())) for x in (found, times))],
                names=schema.names)

    return keyed.mapInArrow(count, schema)


def ranked_search(documents: DataFrame, queries: DataFrame, k: int, flat_length: int = 25, key: str = "doc_id",
                  text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query by the words they share.

    A word weighs ``1000 * ln((2 * N + 2) / (2 * df + 1))``, rounded down, where
    N counts the documents with words and df those that hold the word. It adds
    to a score by how often it occurs, less so in documents longer than the
    average; ``flat_length`` percent of that length counts for every document
    alike. A word that a query repeats counts as often.

    Returns the query's key, ``rank`` from 1, the document's key and the long
    ``score``, which is above 0; equal scores by ascending document key. A null
    or empty text has no words. Documents without a key are left out and not
    counted. Repeated rows of documents are ranked one by one, and repeated rows
    of queries are one query. Other columns are ignored.
    """
    asked = queries.select(F.col(query_key).alias("query"), F.col(query_text).alias("text")).distinct()
    characters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + characters // PASS_CHARACTERS
    found = [_search(documents, asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(passes)) == part), k, flat_length, key, text)
             for part in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")


def _search(documents: DataFrame, asked: DataFrame, k: int, flat_length: int, key: str, text: str) -> DataFrame:
    """One pass for queries that fit into memory."""
    queries = asked.toArrow()
    lines = [Counter(words(entry)) for entry in queries.column("text").to_pylist()]
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*lines)))}
    counted = staged(count_words(documents, vocabulary, key, text), "word-counts")
    total, length = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for word, times in counted.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        held[word] = times
    weights = np.array([math.floor(WEIGHT * math.log((2 * total + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    terms = [[(vocabulary[word], times) for word, times in line.items()] for line in lines]
    shared = documents.sparkSession.sparkContext.broadcast((queries.column("query").combine_chunks(), weights, terms))
    schema = StructType(asked.schema.fields[:1]).add("line", "integer").add(counted.schema["id"]).add("score", "long")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weight, wanted = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column("size").to_numpy()
            word, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
            document = np.repeat(np.arange(batch.num_rows), batch.column("words").value_lengths().to_numpy())
            relative = flat_length + (LENGTH - flat_length) * sizes * total // max(length, 1)
            gains = weight[word] * (GAIN * times // (1000 * times + 8 * relative[document]))
            block = index_block(document, word, gains, len(weight), batch.num_rows)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            best = [best_documents(block, query, ids, k) for query in wanted]
            line = np.repeat(np.arange(len(wanted), dtype=np.int32), [len(places) for places, _ in best])
            none = np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(line)), pa.array(line), batch.column("id").take(pa.array(np.concatenate([none, *(p for p, _ in best)]))),
                 pa.array(np.concatenate([none, *(s for _, s in best)]))], names=schema.names)

    order = Window.partitionBy("line").orderBy(F.desc("score"), "id")
    return counted.mapInArrow(rank, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
