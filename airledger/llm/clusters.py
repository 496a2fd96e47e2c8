"""K-means over integer vectors, with distances read from lookup tables.

Vectors are turned into small integers first, so a dimension takes few different
values. For each block of vectors and each dimension, the squared difference of
every occurring value to every centroid is computed once; a vector's distances are
then sums of table rows. All arithmetic is exact, so results don't depend on how
the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.session import new_run_dir

_ROWS_AT_ONCE = 10_000
_EXACT = 2**26      # squares of larger numbers might not add up within 64 bits
_LONGEST = 2**63 - 1


class Clustering(NamedTuple):
    """``members`` has vec_id, cluster and distance; ``centroids`` has a row for each cluster.

    Its columns are cluster, centroid, members, cluster_inertia and inertia (of all clusters).
    """

    members: DataFrame
    centroids: DataFrame


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, v) with v = floor(scale * component), of vectors with so many finite components.

    Integers beyond the range of a long count as its ends.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where((F.size("embedding") == dimensions) & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def nearest(vectors: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it; ties go to the smaller number."""
    large = max(abs(int(x)) for x in (vectors.min(), vectors.max(), *map(min, centroids), *map(max, centroids))) > _EXACT
    kind = object if large else np.int64  # Python's integers have no bound
    places = np.array(centroids, kind)
    total = np.zeros((len(vectors), len(places)), kind)
    for d in range(vectors.shape[1]):
        values, at = np.unique(vectors[:, d], return_inverse=True)
        table = (values.astype(kind)[:, None] - places[:, d]) ** 2
        total += table[at]
    best = total.argmin(1)
    return best, total[np.arange(len(best)), best]


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(lo, _ROWS_AT_ONCE) for lo in range(0, len(batch), _ROWS_AT_ONCE)):
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, dimensions)


def _totals(rows: DataFrame, centroids: list[list[int]], dimensions: int) -> dict[int, tuple[int, list[int], int]]:
    """Members, sums of components and inertia of every cluster that has members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, v in _blocks(batches, dimensions):
            cluster, distance = nearest(v, centroids)
            for c in np.unique(cluster).tolist():
                own = v[cluster == c]
                own = own.astype(object) if max(-int(own.min()), int(own.max())) > _EXACT else own
                sums = [int(x) for x in own.sum(0)] + [int(distance[cluster == c].sum()), len(own)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c] * len(sums)), pa.array(range(len(sums))),
                     pa.array(map(Decimal, sums), pa.decimal128(38, 0))], ["cluster", "place", "total"])

    found = (rows.mapInArrow(run, "cluster long, place long, total decimal(38,0)").groupBy("cluster", "place")
             .agg(F.sum("total").alias("total")).collect())  # one number for each cluster and dimension
    sums = {(r.cluster, r.place): int(r.total) for r in found}
    return {c: (sums[c, dimensions + 1], [sums[c, d] for d in range(dimensions)], sums[c, dimensions])
            for c, place in sums if place == 0}


def cluster_vectors(vectors: DataFrame, n_clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> Clustering:
    """Assign each usable vector (vec_id, embedding) to one of ``n_clusters`` centroids.

    Components are turned into floor(scale * component). The first centroids are
    the vectors whose ids have the smallest seeded hashes. Each round moves every
    centroid that has members to their floored mean; the last assignment follows.
    Null vectors, those of another length and those with a null or non-finite
    component take no part. Rows without an id are assigned, but found no cluster
    unless others run out; repeated rows count one by one. A table with fewer
    vectors has fewer clusters, an empty one none. A distance that is too large for
    a long is null.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "vectors")
    integer_vectors(vectors, dimensions, scale).write.parquet(path)  # each round reads these few bits a component
    rows = spark.read.schema("vec_id long, v array<long>").parquet(path)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r.v) for r in rows.orderBy(lot.asc_nulls_last(), "v").limit(n_clusters).collect()]
    for _ in range(rounds):
        for c, (n, sums, _) in _totals(rows, centroids, dimensions).items():
            centroids[c] = [x // n for x in sums]
    final = _totals(rows, centroids, dimensions)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, v in _blocks(batches, dimensions):
            cluster, distance = nearest(v, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)),
                 pa.array([x if x <= _LONGEST else None for x in distance.tolist()], pa.int64())],
                ["vec_id", "cluster", "distance"])

    inertia = {c: own for c, (_, _, own) in final.items()}
    groups = [(c, v, final[c][0] if c in final else 0, Decimal(inertia.get(c, 0)), Decimal(sum(inertia.values())))
              for c, v in enumerate(centroids)]
    return Clustering(
        rows.mapInArrow(assign, "vec_id long, cluster int, distance long"),
        spark.createDataFrame(groups, "cluster int, centroid array<long>, members long, cluster_inertia decimal(38,0), "
                                      "inertia decimal(38,0)"))
