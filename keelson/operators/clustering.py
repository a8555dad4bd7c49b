"""K-means with several starts, and several numbers of clusters, in one aggregation per round."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points from which the starting centres are drawn.
SAMPLE_POINTS = 5000


@dataclass(frozen=True)
class Clusters:
    """Fitted centres with the number of points nearest to each, and the sum of squared distances."""

    centres: np.ndarray
    sizes: tuple[int, ...]
    cost: float


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """``struct(distance, cluster)`` of the nearest centre; the squared distance, ties by number."""
    options = [F.struct(sum(((F.col(c) - float(x)) * (F.col(c) - float(x)) for c, x in zip(columns, centre)), F.lit(0.0))
                        .alias("distance"), F.lit(i).alias("cluster")) for i, centre in enumerate(centres)]
    return F.least(*options) if len(options) > 1 else options[0]


def _sums_by_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each centre the number of points nearest to it, their cost and their coordinate sums."""
    distances = ((points[:, None, :] - centres)**2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    per_point = (np.ones(len(points)), distances.min(axis=1), *points.T)
    return np.column_stack([np.bincount(nearest, weights=column, minlength=len(centres)) for column in per_point])


def _starting_centres(sample: np.ndarray, k: int, rng: np.random.Generator, rounds: int) -> np.ndarray:
    """k-means++ on the sample, each centre drawn by its squared distance to those before it, then moved to its mean."""
    drawn = [sample[rng.integers(len(sample))]]
    while len(drawn) < k:
        distance = np.min([((sample - c)**2).sum(axis=1) for c in drawn], axis=0)
        total = distance.sum()
        drawn.append(sample[rng.choice(len(sample), p=distance / total if total else None)])
    centres = np.array(drawn)
    for _ in range(rounds):
        sums = _sums_by_centre(sample, centres)
        centres = np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), centres)
    return centres


def _summed(fits: list[np.ndarray]):
    """One task's share of a round: a row for each centre that has points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0.0] * len(fits)
        for batch in batches:
            points = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            totals = [total + _sums_by_centre(points, fit) for fit, total in zip(fits, totals)]
        rows = [{"fit": i, "cluster": cluster, "sums": sums.tolist()}
                for i, total in enumerate(totals) if not np.isscalar(total) for cluster, sums in enumerate(total) if sums[0]]
        yield pa.RecordBatch.from_pylist(rows, _SUMS)
    return run


_SUMS = pa.schema([("fit", pa.int32()), ("cluster", pa.int32()), ("sums", pa.list_(pa.float64()))])


def _round(points: DataFrame, fits: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(sizes, means, cost) of every fit, from one scan whose tasks send a row for each centre."""
    width = fits[0].shape[1] + 2
    totals = (points.mapInArrow(_summed(fits), "fit int, cluster int, sums array<double>").groupBy("fit", "cluster")
              .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect())
    out = [(np.zeros(len(fit), np.int64), fit.copy(), 0.0) for fit in fits]
    for fit, cluster, (n, cost, *sums) in totals:
        sizes, centres, total = out[fit]
        sizes[cluster], centres[cluster] = n, np.array(sums) / n
        out[fit] = sizes, centres, total + cost
    return out


def kmeans(points: DataFrame, columns: Sequence[str], ks: Sequence[int], starts: int = 5, max_rounds: int = 20,
           tolerance: float = 1e-4, seed: int = 7) -> dict[int, Clusters]:
    """The best of several k-means fits for each number of clusters in ``ks``.

    The starts are first refined on a sample. Every round then assigns all points to their nearest centre and moves the centres to the means, for all
    fits together, until no centre moves by ``tolerance`` or ``max_rounds`` have passed. The points are
    cached meanwhile. Rows with a missing coordinate take no part; a centre without points stays.
    """
    complete = points.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop().persist()
    try:
        drawn = complete.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(SAMPLE_POINTS).toPandas().to_numpy(float)
        if not len(drawn):
            raise ValueError("k-means needs at least one complete point")
        rng = np.random.default_rng(seed)
        fits = [(k, _starting_centres(drawn, k, rng, max_rounds)) for k in ks for _ in range(starts)]
        moving = list(range(len(fits)))
        for _ in range(max_rounds):
            still = []
            for i, (_, centres, _) in zip(moving, _round(complete, [fits[i][1] for i in moving])):
                k, before = fits[i]
                fits[i] = k, centres
                if np.sqrt(((centres - before)**2).sum(axis=1)).max() >= tolerance:
                    still.append(i)
            moving = still
            if not moving:
                break
        best: dict[int, Clusters] = {}
        for (k, centres), (sizes, _, cost) in zip(fits, _round(complete, [c for _, c in fits])):
            if k not in best or cost < best[k].cost:
                best[k] = Clusters(centres, tuple(int(n) for n in sizes), float(cost))
        return best
    finally:
        complete.unpersist()
