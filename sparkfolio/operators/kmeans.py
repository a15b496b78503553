"""K-means from many starts at once: every pass over the points serves all starts and all numbers of clusters.

Centres start at different points of a bounded sample of distinct points and settle on that sample first, which spares
passes over the whole table.  A cluster that loses all its points moves to the point farthest from its own centre, so that
repeated points never leave clusters unused.

Points have number columns and, if wanted, label columns.  A label column with ``n`` places holds 0 to ``n``: it stands for
``n`` columns of zeros with a one at that place, or without any one at ``n``.  Those columns are never built.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.ordering import seeded_hash

#: Distinct points from which centres are drawn.
POOL = 5_000


class Clusters(NamedTuple):
    centres: np.ndarray
    cost: float
    unused: int


def _draw(pool: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` different points, each drawn by its squared distance to those before it."""
    chosen = [int(rng.integers(len(pool)))]
    near = ((pool - pool[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        chosen.append(int(rng.choice(len(pool), p=near / near.sum())))
        near = np.minimum(near, ((pool - pool[chosen[-1]]) ** 2).sum(axis=1))
    return pool[chosen].copy()


def _split(batch: pd.DataFrame, features: list[str], labels: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows, and the places of their ones among the columns of all labels (the last place means none)."""
    places, before, total = np.empty((len(batch), len(labels)), dtype=int), 0, sum(labels.values())
    for i, (label, n) in enumerate(labels.items()):
        at = batch[label].to_numpy(dtype=int)
        places[:, i] = np.where(at == n, total, before + at)
        before += n
    return batch[features].to_numpy(dtype=float), places


def _wide(x: np.ndarray, places: np.ndarray, total: int) -> np.ndarray:
    """The rows with their zeros and ones written out."""
    ones = np.zeros((len(x), total + 1))
    ones[np.arange(len(x))[:, None], places] = 1
    return np.hstack([x, ones[:, :total]])


def _distances(x: np.ndarray, places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre."""
    near = np.stack([((x - c[:x.shape[1]]) ** 2).sum(axis=1) for c in centres], axis=1)
    if places.shape[1]:
        ones = centres[:, x.shape[1]:]
        gain = np.hstack([1 - 2 * ones, np.zeros((len(ones), 1))])  # what a one at each place adds to a row of zeros
        near = np.maximum(near + (ones ** 2).sum(axis=1) + gain[:, places].sum(axis=2).T, 0)
    return near


def _settle(pool: np.ndarray, centres: np.ndarray, passes: int) -> np.ndarray:
    """Centres moved until they rest on the sample; one that would lose all its points stops the search."""
    size = (pool ** 2).sum(axis=1)[:, None]
    for _ in range(passes):
        own = (size - 2 * pool @ centres.T + (centres ** 2).sum(axis=1)).argmin(axis=1)
        counts = np.bincount(own, minlength=len(centres))
        if not counts.all():
            return centres
        moved = np.stack([pool[own == c].mean(axis=0) for c in range(len(centres))])
        if np.abs(moved - centres).max() <= 1e-12:
            return moved
        centres = moved
    return centres


def _pass(points: DataFrame, features: list[str], labels: dict[str, int], centres: dict[int, np.ndarray]) -> pd.DataFrame:
    """Per start and cluster: number of points, their sums and squared distances, and the farthest point."""
    places_in_all = sum(labels.values())

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, places = _split(batch, features, labels)
            out = []
            for start, middle in centres.items() if len(x) else ():
                near = _distances(x, places, middle)
                own = near.argmin(axis=1)
                away = near[np.arange(len(x)), own]
                for c in np.unique(own):
                    mine = own == c
                    far = np.flatnonzero(mine)[away[mine].argmax()]
                    ones = np.bincount(places[mine].ravel(), minlength=places_in_all + 1)[:places_in_all]
                    total = np.concatenate([x[mine].sum(axis=0), ones])
                    farthest = _wide(x[far:far + 1], places[far:far + 1], places_in_all)[0]
                    out.append((start, int(c), int(mine.sum()), float(away[mine].sum()), total.tolist(), float(away[far]), farthest.tolist()))
            yield pd.DataFrame(out, columns=["start", "cluster", "n", "cost", "total", "away", "far"])

    found = points.select(*features, *labels).mapInPandas(
        assign, "start int, cluster int, n long, cost double, total array<double>, away double, far array<double>")
    return found.groupBy("start", "cluster").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.array(*[F.sum(F.col("total")[i]) for i in range(len(features) + places_in_all)]).alias("total"),
        F.max("away").alias("away"), F.max_by("far", "away").alias("far")).toPandas()  # as many rows as there are centres


def kmeans_from_many_starts(points: DataFrame, features: list[str], sizes: list[int], seed: int = 0, passes: int = 300,
                            labels: dict[str, int] | None = None) -> list[Clusters]:
    """One result for each entry of ``sizes``, the number of clusters of a start, in that order.

    Passes go on until no centre moves.  ``sizes`` must not exceed the number of distinct points.  ``labels`` names the label
    columns with their numbers of places; centres have the columns of all labels after those of the numbers.
    """
    labels = labels or {}
    columns = [*features, *labels]
    sample = points.select(*columns).distinct().orderBy(seeded_hash(seed, columns), *columns).limit(POOL).toPandas()
    pool = _wide(*_split(sample, features, labels), sum(labels.values()))
    if max(sizes, default=0) > len(pool):
        raise ValueError("there are fewer distinct points than clusters")
    rng = np.random.default_rng(seed)
    centres = {i: _settle(pool, _draw(pool, k, rng), passes) for i, k in enumerate(sizes)}
    moving, result = dict(centres), {}
    for _ in range(passes):
        if not moving:
            break
        table = _pass(points, features, labels, moving)
        for start, rows in table.groupby("start"):
            old = moving[start]
            new = old.copy()
            for r in rows.itertuples():
                new[r.cluster] = np.array(r.total) / r.n
            unused = np.setdiff1d(np.arange(len(old)), rows["cluster"])
            spare = rows[rows["away"] > 0].sort_values("away", ascending=False)["far"].tolist()
            for c, far in zip(unused, spare):
                new[c] = far
            result[start] = Clusters(old, float(rows["cost"].sum()), len(unused))
            if np.abs(new - old).max() <= 1e-12:
                del moving[start]
            else:
                moving[start] = new
    return [result[i] for i in range(len(sizes))]


def nearest_centre(features: list[str], centres: np.ndarray, labels: dict[str, int] | None = None) -> Column:
    """Number of the nearest centre; the first of equally near ones."""

    def away(centre: np.ndarray) -> Column:
        total = sum(F.pow(F.col(f) - F.lit(float(v)), 2) for f, v in zip(features, centre))
        start = len(features)
        for label, n in (labels or {}).items():
            ones = centre[start:start + n]
            by_place = [*((ones ** 2).sum() + 1 - 2 * ones), (ones ** 2).sum()]
            total = total + F.element_at(F.lit([float(v) for v in by_place]), F.col(label) + 1)
            start += n
        return total

    return F.array_min(F.array(*[F.struct(away(c).alias("away"), F.lit(i).alias("i")) for i, c in enumerate(centres)]))["i"]
