"""Clusters of vectors around centroids, in exact whole numbers.

Components are scaled and rounded down to whole numbers, and a Walsh-Hadamard
transform turns them into 64 coefficients, coarse ones first.  It keeps distances but
for the factor 64 and takes sums and differences only, so that every distance, mean
and tie is exact and a run gives the same result on any number of machines.

The search for a vector's nearest centroid adds up squared differences of
coefficients from coarse to fine.  The centroid that leads after the coarse ones is
measured in full; others drop out as soon as their sum is strictly greater, and those
that stay go through all 64.

Vectors with missing or non-finite components, another length, or a component beyond
``LARGEST`` in size, for which sums would not fit 64 bits, are left out.  Repeated
rows count as often as they occur.  With fewer vectors than clusters each vector
starts one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.store import stored

SIZE = 64
SCALE = 1024
LARGEST = 2**24 // SCALE
#: Coefficients up to which each step of the search adds.
STEPS = (8, 24, SIZE)


def _butterflies(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, in its natural order."""
    half = 1
    while half < SIZE:
        x = x.reshape(-1, SIZE // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(-1, SIZE)


#: Natural places of the coefficients, by how often their pattern changes its sign.
_COARSE_FIRST = np.argsort((np.diff(_butterflies(np.eye(SIZE, dtype=np.int64)), axis=1) != 0).sum(axis=1))


def spectrum(x: np.ndarray) -> np.ndarray:
    """The coefficients of each row of whole numbers, coarse ones first."""
    return _butterflies(x)[:, _COARSE_FIRST]


def components(coefficients: np.ndarray) -> np.ndarray:
    """The rows that have these coefficients, times 64."""
    natural = np.empty_like(coefficients)
    natural[:, _COARSE_FIRST] = coefficients
    return _butterflies(natural)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients its nearest centroid, the first of equals, and the squared distance."""
    every = np.arange(len(x))
    total = np.zeros((len(x), len(centroids)), dtype=np.int64)
    for c, centroid in enumerate(centroids):
        total[:, c] = ((x[:, :STEPS[0]] - centroid[:STEPS[0]]) ** 2).sum(axis=1)
    lead = total.argmin(axis=1)
    bound = total[every, lead] + ((x[:, STEPS[0]:] - centroids[lead, STEPS[0]:]) ** 2).sum(axis=1)
    row, c = np.nonzero(total <= bound[:, None])
    for low, high in zip(STEPS, STEPS[1:]):
        total[row, c] += ((x[row, low:high] - centroids[c, low:high]) ** 2).sum(axis=1)
        stays = total[row, c] <= bound[row]
        row, c = row[stays], c[stays]
    left = np.full_like(total, np.iinfo(np.int64).max)
    left[row, c] = total[row, c]
    best = left.argmin(axis=1)
    return best, left[every, best] // SIZE


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, SIZE)


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = np.floor(SCALE * _matrix(batch.column(1), np.float64)).astype(np.int64)
        flat = pa.array(spectrum(whole).astype(np.int32).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, SIZE, dtype=np.int32)), flat)
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["vec_id", "coefficients"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Of each cluster the number of vectors and the sum of each coefficient, over one task's rows."""
    total = np.zeros((len(centroids), SIZE + 1), dtype=np.int64)
    for batch in batches:
        x = _matrix(batch.column(0), np.int64)
        cluster, _ = nearest(x, centroids)
        for c in np.unique(cluster):
            own = x[cluster == c]
            total[c] += np.append(own.sum(axis=0), len(own))
    cluster, place = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = nearest(_matrix(batch.column(1), np.int64), centroids)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                         ["vec_id", "cluster", "distance"])


@dataclass
class Clusters:
    """``rows`` has ``vec_id, cluster, distance``; ``centroids`` the whole components of each cluster's centre."""

    rows: DataFrame
    centroids: list[list[int]]


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, vec_id: str = "vec_id",
            embedding: str = "embedding") -> Clusters:
    """Lloyd's method from ``k`` vectors drawn by the hash of their ids.

    Only sums go to the driver, k times 65 numbers a round.
    """
    whole = F.col(embedding)
    usable = (F.size(whole) == SIZE) & F.forall(whole, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), whole.alias("embedding")).where(usable)
    kind = rows.schema["vec_id"].dataType.simpleString()
    x = stored(rows.mapInArrow(_spectra, f"vec_id {kind}, coefficients array<int>"), "spectra")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = x.orderBy(drawn, "coefficients").limit(k).collect()
    centroids = np.array([r["coefficients"] for r in start], dtype=np.int64).reshape(-1, SIZE)
    for _ in range(rounds if start else 0):
        sums = (x.select("coefficients").mapInArrow(partial(_sums, centroids=centroids), "cluster long, place long, total long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
        total = np.zeros((len(centroids), SIZE + 1), dtype=np.int64)
        for r in sums:
            total[r["cluster"], r["place"]] = r["total"]
        filled = total[:, SIZE] > 0
        mean = components(total[filled, :SIZE]) // SIZE // total[filled, SIZE:]
        after = centroids.copy()
        after[filled] = spectrum(mean)
        if (after == centroids).all():  # later rounds would change nothing
            break
        centroids = after
    found = x.mapInArrow(partial(_assigned, centroids=centroids), f"vec_id {kind}, cluster int, distance long")
    return Clusters(found, (components(centroids) // SIZE).tolist())
