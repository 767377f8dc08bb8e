"""Newton's method for a logistic regression with any number of one-hot indicators.

Each step takes one pass over the rows and lands where the quadratic through
the present point has its minimum. Some ten passes reach the exact minimiser,
however differently the features are scaled or correlated.

The matrix of second derivatives is sparse: two indicators share an entry only
where a row has both. Texts that hardly any row has add few entries, so their
number can grow with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, SparkSession

#: Terms with the most curvature, whose equations are solved directly; the others follow by conjugate gradients.
#: NumPy spreads the work on larger blocks over all cores, and where these are busy its threads wait for each other for seconds.
CORE_TERMS = 90
#: A step this small, relative to the coefficients, is the last; the error left is about its square.
LAST_STEP = 1e-8
#: What may remain of the gradient where the quadratic has its minimum.
RESIDUAL = 1e-10


class Derivatives(NamedTuple):
    """The loss with its gradient after it, and the second derivatives from the diagonal up, by ``row * terms + column``."""

    first: np.ndarray
    places: np.ndarray
    second: np.ndarray

    def plus(self, other: Derivatives) -> Derivatives:
        places, at = np.unique(np.concatenate([self.places, other.places]), return_inverse=True)
        return Derivatives(self.first + other.first, places, np.bincount(at, np.concatenate([self.second, other.second])))


def derivatives(numbers: np.ndarray, levels: np.ndarray, label: np.ndarray, weight: np.ndarray, at: np.ndarray) -> Derivatives:
    """The weighted loss of some rows at the coefficients ``at``, with its derivatives.

    ``numbers`` holds a row's dense values, which have the first coefficients, and ``levels`` the places of
    the coefficients of its indicators, one column for each feature, ascending.
    """
    dense, terms = numbers.shape[1], len(at)
    margin = numbers @ at[:dense] + at[levels].sum(1)
    loss = weight @ np.logaddexp(0, np.where(label == 1, -margin, margin))
    p = np.exp(-np.logaddexp(0, -margin))
    error, curve = weight * (p - label), weight * p * np.exp(-np.logaddexp(0, margin))
    curved = numbers * curve[:, None]
    gradient = np.zeros(terms)
    gradient[:dense] = error @ numbers
    one, other = np.triu_indices(dense)
    places, second = [one * terms + other], [(numbers.T @ curved)[one, other]]
    found = []  # for each feature, the levels that these rows have, and which of them each row has
    for column in levels.T:
        gradient += np.bincount(column, error, terms)
        present = np.flatnonzero(np.bincount(column))
        which = np.searchsorted(present, column)
        for i in range(dense):
            places.append(i * terms + present)
            second.append(np.bincount(which, curved[:, i], len(present)))
        found.append((present, which))
        for before, its in found:
            sums = np.bincount(its * len(present) + which, curve, len(before) * len(present))
            pairs = np.flatnonzero(sums)
            places.append(before[pairs // len(present)] * terms + present[pairs % len(present)])
            second.append(sums[pairs])
    return Derivatives(np.append(loss, gradient), np.concatenate(places), np.concatenate(second))


def solve(places: np.ndarray, second: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The vector that the symmetric matrix with these second derivatives turns into ``wanted``."""
    terms = len(wanted)
    row, column = places // terms, places % terms
    above = row != column
    diagonal = np.bincount(row[~above], second[~above], terms)
    row, column, second = row[above], column[above], second[above]

    def times(v: np.ndarray) -> np.ndarray:
        return diagonal * v + np.bincount(row, second * v[column], terms) + np.bincount(column, second * v[row], terms)

    core = np.sort(np.argsort(-diagonal, kind="stable")[:CORE_TERMS])
    rank = np.full(terms, -1)
    rank[core] = np.arange(len(core))
    inside = (rank[row] >= 0) & (rank[column] >= 0)
    block = np.diag(diagonal[core])
    block[rank[row[inside]], rank[column[inside]]] = second[inside]
    block[rank[column[inside]], rank[row[inside]]] = second[inside]
    inverse = np.linalg.inv(block)

    def nearly_solved(v: np.ndarray) -> np.ndarray:
        near = v / diagonal
        near[core] = inverse @ v[core]
        return near

    found, rest = np.zeros(terms), wanted
    near = nearly_solved(rest)
    towards, size = near, rest @ near
    for _ in range(terms):
        if np.linalg.norm(rest) <= RESIDUAL * np.linalg.norm(wanted):
            break
        image = times(towards)
        length = size / (towards @ image)
        found, rest = found + length * towards, rest - length * image
        near = nearly_solved(rest)
        size, before = rest @ near, size
        towards = near + size / before * towards
    return found


def minimise(rows: DataFrame, numbers: list[str], levels: list[str], label: str, weight: str, terms: int, max_passes: int) -> np.ndarray:
    """The intercept and coefficients that minimise the weighted loss plus half the sum of the squared coefficients.

    ``rows`` are read once a pass and should be persisted; a task holds the numbers of one partition.
    ``levels`` name columns with places among all ``terms``, of which the intercept has the first and
    ``numbers`` have the next ones.
    """
    diagonal = np.arange(1, terms) * (terms + 1)

    def total(at: np.ndarray) -> Derivatives:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = [batch for batch in batches if batch.num_rows]
            if not filled:
                return
            held = pa.Table.from_batches(filled)

            def matrix(names: list[str]) -> np.ndarray:
                return np.column_stack([held.column(name).to_numpy() for name in names])

            dense = np.hstack([np.ones((held.num_rows, 1)), matrix(numbers)])
            found = derivatives(dense, matrix(levels), *matrix([label, weight]).T, at)
            yield pa.RecordBatch.from_pydict({name: [values.tobytes()] for name, values in found._asdict().items()})

        found = rows.mapInArrow(part, "first binary, places binary, second binary").rdd.map(lambda r: Derivatives(
            np.frombuffer(r["first"]), np.frombuffer(r["places"], np.int64), np.frombuffer(r["second"]))).treeReduce(Derivatives.plus)
        penalty = np.concatenate([[at[1:] @ at[1:] / 2, 0.0], at[1:]])
        return found.plus(Derivatives(penalty, diagonal, np.ones(terms - 1)))

    at = np.zeros(terms)
    now = total(at)
    if not np.isfinite(now.first[0]):
        raise ValueError("a numeric feature is missing or infinite in some training row")
    step = solve(now.places, now.second, -now.first[1:])
    for _ in range(max_passes):
        if np.max(np.abs(step) / np.maximum(1, np.abs(at))) < LAST_STEP:
            break
        tried = total(at + step)
        if not tried.first[0] <= now.first[0] + 1e-12 * abs(now.first[0]):
            step = step / 2  # too far for the quadratic to hold
            continue
        at, now = at + step, tried
        step = solve(now.places, now.second, -now.first[1:])
    return at + step


def as_model(spark: SparkSession, regression: LogisticRegression, coefficients: np.ndarray) -> LogisticRegressionModel:
    """A fitted ``regression`` with this intercept and these coefficients.

    It is fitted to two rows within bounds that leave it no other choice.
    """
    size = len(coefficients) - 1
    only = DenseMatrix(1, size, coefficients[1:].tolist())
    intercept = Vectors.dense(coefficients[:1].tolist())
    bounded = regression.copy({
        regression.lowerBoundsOnCoefficients: only, regression.upperBoundsOnCoefficients: only,
        regression.lowerBoundsOnIntercepts: intercept, regression.upperBoundsOnIntercepts: intercept, regression.maxIter: 0})
    rows = [(Vectors.dense([float(y)] * size), float(y), 1.0) for y in (0, 1)]
    return bounded.fit(spark.createDataFrame(rows, [regression.getFeaturesCol(), regression.getLabelCol(), regression.getWeightCol()]))
