import random

import numpy as np

from loanwise.llm import fingerprints
from loanwise.llm.fingerprints import fingerprint, likeness, text_fingerprint


def made_up_text(rng, length):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(length))


def shingles(text):
    line = fingerprints._BEFORE + text.encode()
    return {line[i:i + fingerprints.SHINGLE] for i in range(len(line) - fingerprints.SHINGLE + 1)}


def test_likeness_estimates_the_share_of_common_shingles(spark):
    rng, rows = random.Random(11), []
    for length in (2, 5, 30, 400):
        for kept in (0, 0.3, 0.5, 0.8, 1):
            for _ in range(40):
                text = made_up_text(rng, length)
                cut = int(len(text) * kept)
                other = text[:cut] + made_up_text(rng, length)[:len(text) - cut]
                a, b = shingles(text), shingles(other)
                rows.append((text, other, len(a & b) / len(a | b)))
    found = spark.createDataFrame(rows, "a string, b string, share double").select(
        "share", likeness(fingerprint("a"), fingerprint("b")).alias("found")).toPandas()
    errors = found.found - found.share
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05 and errors.abs().max() < 0.25
    assert (found.found[found.share == 1] == 1).all()


def test_nulls_blanks_and_repeated_rows(spark):
    rows = [(None, 1), ("", 2), (" \n\t", 3), ("One  Text", 4), ("one text", 5), ("one text", 5), ("é", 6), ("x" * 3_000_000, 7)]
    out = spark.createDataFrame(rows, "text string, fingerprint int").withColumn("found", fingerprint("text")).collect()
    found = {r.fingerprint: r.found for r in out}
    assert len(out) == 8 and found[1] == found[2] == found[3] and found[4] == found[5]
    assert len({found[k] for k in (1, 4, 6, 7)}) == 4 and {len(f) for f in found.values()} == {fingerprints.BINS}
    pairs = spark.createDataFrame([(found[1], found[6]), (found[1], None), (found[1], found[2])], "a string, b string")
    other, null, same = (r[0] for r in pairs.select(likeness("a", "b")).collect())
    assert other < 0.1 and null is None and same == 1


def test_empty_table(spark):
    none = spark.createDataFrame([], "text string").select(fingerprint("text").alias("a"))
    assert none.select(likeness("a", "a")).count() == 0


def test_every_empty_bin_takes_the_hash_of_a_full_one():
    lowest = np.full(fingerprints.BINS, fingerprints._EMPTY)
    lowest[77] = 5
    assert set(fingerprints._fill(lowest)) == {5}
    assert text_fingerprint("a") != text_fingerprint("b")
