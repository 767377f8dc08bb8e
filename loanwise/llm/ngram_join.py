"""Similarity join on word shingles: which documents share most of their text.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The result is exact and comes in steps that each leave less work:

1. Screen. Of every set, only shingles in a fixed part of the hash range are
   compared. A document that shares too few of them has no partner.
2. Collapse. Documents with equal sets become one.
3. Prefixes. With rare shingles first, linked sets share one near the front.
   Sets with the same prefix and size form a group.
4. Merge. Small random batches of sets that share a prefix shingle are compared
   within a task. This joins large families of near copies without all pairs.
5. Complete. Only groups in different components can still add something;
   their pairs are filtered by size and position, expanded and verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwise.llm.components import connected_components
from loanwise.llm.shingles import shingle_hashes
from loanwise.llm.staging import broadcast_if_small, staged

#: Part of the hash range that the screen compares; it must exceed the part of a set that a partner may lack.
SCREENED = 0.35
#: Texts whose shingles a task holds at a time.
BATCH_TEXTS = 2048
#: Sets that the merge compares at a time.
BATCH_SETS = 256
#: Shingles of each prefix by which sets meet there: so many of the rarest and of the most frequent.
RAREST, COMMONEST = 2, 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_TEXTS``, which bounds the shingles held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(at, BATCH_TEXTS)


def _screen(documents: DataFrame, percent: int) -> DataFrame:
    """Per key: the size ``n`` of its set and whether it may have a partner (``is_open``).

    A partner may lack what ``percent`` hundredths of a set leave. Shingles that
    repeat within a batch of rows are counted there and leave it once.
    """
    limit = np.uint64(int(SCREENED * 2.0 ** 64))
    schema = StructType([documents.schema[0]]).add("shingle", "long").add("needed", "integer").add("n", "integer")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, sampled = [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py())
                sizes.append(len(hashes))
                sampled.append(hashes[:np.searchsorted(hashes, limit)])
            size, taken = np.array(sizes), np.array([len(s) for s in sampled])
            row = np.repeat(np.arange(len(size)), taken)
            shingle, which, count = np.unique(np.concatenate(sampled), return_inverse=True, return_counts=True)
            again = count[which] > 1
            needed = taken - size * (100 - percent) // 100 - np.bincount(row[again], minlength=len(size))
            once, repeated = np.flatnonzero(~again), shingle[count > 1]
            spread = np.arange(len(size), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size.sum())
            n_once, n_repeated = len(once), len(repeated)
            rows = pa.concat_arrays([pa.array(row[once], pa.int64()), pa.nulls(n_repeated, pa.int64()),
                                     pa.array(np.arange(len(size)), pa.int64())])
            blank = pa.nulls(n_once + n_repeated, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows),
                pa.array(np.concatenate((shingle[which[once]], repeated, spread)).view(np.int64)),
                pa.concat_arrays([blank, pa.array(needed, pa.int32())]),
                pa.concat_arrays([blank, pa.array(size, pa.int32())])], names=schema.names)

    key = documents.columns[0]
    seen = F.count("*").over(Window.partitionBy("shingle"))
    found = documents.mapInArrow(sample, schema).withColumn("seen", seen)
    shared = F.count(F.when(F.col("n").isNull(), 1))
    return (found.where(F.col(key).isNotNull() & (F.col("n").isNotNull() | (F.col("seen") > 1)))
            .groupBy(key).agg(F.max("n").alias("n"), F.min("needed").alias("needed"), shared.alias("shared"))
            .select(key, "n", ((F.col("n") > 0) & (F.col("shared") >= F.col("needed"))).alias("is_open")))


def _sets(documents: DataFrame) -> DataFrame:
    """The key and the shingle set of each document."""
    schema = StructType([documents.schema[0]]).add("n", "integer").add("shingles", "binary")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [shingle_hashes(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=schema.names)

    return documents.mapInArrow(build, schema)


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _merge(percent: int):
    """Within a batch of sets, find links until all that are linked hang together."""

    def merge(batch: pd.DataFrame) -> pd.DataFrame:
        ids, sets = batch["id"].tolist(), [np.frombuffer(s, np.uint64) for s in batch["shingles"]]
        root, links = list(range(len(ids))), []
        for i in range(len(ids)):
            for j in range(i):
                small, large = sorted((len(sets[i]), len(sets[j])))
                if root[i] != root[j] and 100 * small >= percent * large and _linked(sets[i], sets[j], percent):
                    links.append((ids[i], ids[j]))
                    old, new = root[i], root[j]
                    root = [new if r == old else r for r in root]
        return pd.DataFrame({"a": [a for a, _ in links], "b": [b for _, b in links]}, dtype=batch["id"].dtype)

    return merge


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Per set with a possible partner: the shingles of its prefix that others have too, with their places.

    Shingles come in order of how many sets have them. Those of one set alone
    come first and take up places, but need no comparison.
    """
    words = _shingles(sets)
    frequent = words.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = words.join(frequent, "shingle").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    prefix = F.slice("shared", F.lit(1), F.greatest(length, F.lit(0)).cast("int"))
    return (shared.select("id", "n", alone.alias("alone"), F.transform(prefix, lambda s: s["shingle"]).alias("prefix"))
            .where(F.size("prefix") > 0))


def _shingles(sets: DataFrame) -> DataFrame:
    """``id``, ``n`` and ``shingle`` for every shingle of every set."""
    schema = StructType([sets.schema["id"], sets.schema["n"]]).add("shingle", "long")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pa.array(np.repeat(np.arange(batch.num_rows), batch.column(1).to_numpy()))
            shingles = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(shingles)], names=schema.names)

    return sets.select("id", "n", "shingles").mapInArrow(spread, schema)


def _cross_pairs(units: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups in different components that share a prefix shingle and could be similar enough.

    Of the components that meet at a shingle, the largest is only paired with
    the others, never within itself. Two groups often share many shingles of
    their prefixes; they are paired at the first one alone.
    """
    entries = units.select("unit", "component", "n", F.posexplode("prefix").alias("at", "shingle"), "alone")
    counts = entries.groupBy("shingle", "component").agg(F.count("*").alias("count"))
    largest = counts.groupBy("shingle").agg(
        F.count("*").alias("meeting"), F.max(F.struct("count", "component")).alias("most"))
    mixed = largest.where("meeting > 1").select("shingle", F.col("most.component").alias("main"))
    met = entries.join(mixed, "shingle").groupBy("unit", "component", "n").agg(F.array_sort(F.collect_list(F.struct(
        "at", "shingle", "main", (F.col("n") - F.col("alone") - F.col("at")).alias("rest")))).alias("met"))
    entries = met.select("unit", "component", "n", F.col("met.shingle").alias("shingles"),
                         F.posexplode("met").alias("place", "here")).select(
        "unit", "component", "n", "here.shingle", "here.main", "here.rest", F.slice("shingles", F.lit(1), F.col("place")).alias("earlier"))
    x, y = entries.where("component != main").alias("x"), entries.alias("y")
    total = F.col("x.n") + F.col("y.n")
    close = ((F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
             & (F.least("x.rest", "y.rest") * (100 + percent) >= total * percent))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.component") < F.col("y.component"))
    first = ~F.arrays_overlap("x.earlier", "y.earlier")
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & once & close & first)
            .select(F.col("x.unit").alias("unit"), F.col("y.unit").alias("other")))


def similar_documents(documents: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The components that links between similar documents form.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. Returns one row per key:
    ``n_shingles`` (the size of its set) and ``component_id``, the smallest key
    that links reach, which is its own for a document without links.

    A null or empty text has no shingles and no links. Rows that share a key
    are one document, which has the links of all of them. Rows with a null key
    are kept, one each, with a null component. Other columns are ignored.
    """
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    keyed = texts.where("id is not null")
    screened = staged(_screen(keyed, percent), "join-screen")
    ids = broadcast_if_small(screened.where("is_open").select("id"))
    whole = staged(_sets(keyed.join(ids, "id", "left_semi")).where("n > 0")
                   .withColumn("set", F.sha2("shingles", 256)).withColumn("row", F.monotonically_increasing_id()), "join-sets")
    # Of equal sets one row is the owner. Neither the sets nor the copies of one text are shuffled for this.
    owners = staged(whole.groupBy("set").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("rows"))
                    .select("set", F.col("first.id").alias("owner"), "first.row", "rows"), "join-owners")
    copied = broadcast_if_small(owners.where("rows > 1").select("set", "owner"))
    members = staged(whole.select("id", "set").join(copied, "set", "left").select("id", F.coalesce("owner", "id").alias("owner"))
                     .distinct(), "join-members")
    sets = staged(whole.join(broadcast_if_small(owners.select("row")), "row", "left_semi").select("id", "n", "shingles"), "join-distinct")

    near = staged(_prefixes(sets, percent), "join-prefixes")
    meeting = F.array_union(F.slice("prefix", 1, RAREST), F.slice(F.reverse("prefix"), 1, COMMONEST))
    tried = near.select("id", F.explode(meeting).alias("shingle"))
    batches = tried.groupBy("shingle").agg(F.ceil(F.count("*") / BATCH_SETS).alias("batches"), F.count("*").alias("sets"))
    dealt = (tried.join(batches.where("sets > 1"), "shingle")
             .withColumn("batch", F.pmod(F.xxhash64("id", "shingle"), F.col("batches")))
             .join(sets.select("id", "shingles"), "id").select("shingle", "batch", "id", "shingles"))
    id_type = sets.schema["id"].dataType.simpleString()
    links = staged(dealt.groupBy("shingle", "batch").applyInPandas(_merge(percent), f"a {id_type}, b {id_type}"),
                   "join-merged")
    same_key = (members.groupBy("id").agg(F.min("owner").alias("a"), F.collect_set("owner").alias("owners"))
                .where(F.size("owners") > 1).select("a", F.explode("owners").alias("b")))
    links = links.union(same_key)
    merged = connected_components(links)

    groups = near.groupBy("n", "prefix").agg(F.min("id").alias("group"))
    placed = staged(near.join(groups, ["n", "prefix"]).join(merged.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id"))
                    .withColumn("unit", F.struct("group", "component")), "join-groups")
    units = placed.groupBy("unit", "component", "n").agg(F.first("prefix").alias("prefix"), F.first("alone").alias("alone"))
    pairs = _cross_pairs(units, percent)
    inside = placed.select("unit", "id").join(sets, "id").select("unit", "id", "n", "shingles")
    x = inside.select("unit", F.col("id").alias("a"), F.col("shingles").alias("one"))
    y = inside.select(F.col("unit").alias("other"), F.col("id").alias("b"), F.col("shingles").alias("two"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = batch.column(2), batch.column(3)
            keep = [_linked(np.frombuffer(s.as_py(), np.uint64), np.frombuffer(t.as_py(), np.uint64), percent)
                    for s, t in zip(one, two)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    more = staged(pairs.join(x, "unit").join(y, "other").select("a", "b", "one", "two")
                  .mapInArrow(verify, f"a {id_type}, b {id_type}"), "join-verified")
    if not more.isEmpty():
        merged = connected_components(more.union(merged.select("node", "component")))

    classes = (members.groupBy("id").agg(F.min("owner").alias("node")).join(merged, "node", "left")
               .select("id", F.coalesce("component", "node").alias("component")))
    found = screened.join(classes, "id", "left").select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))
    unkeyed = _sets(texts.where("id is null")).select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), F.col("id").alias("component_id"))
    return found.union(unkeyed)
