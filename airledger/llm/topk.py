"""Exact nearest vectors by distributed histogram selection.

Blocks of queries meet blocks of vectors. A first pass counts all scores of a
query in wide bins, later passes split the bin that holds its k-th best score,
until that score is known. The last pass returns only what reaches it. Blocks and
the bounds of each pass are checkpointed, so that a pass doesn't repeat those before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BINS = 1024
_VECTORS = 4096     # in a block
_QUERIES = 512      # in a block
_SHARES = 256       # of the vectors; a task compares one of them
_ASKED = 65536      # queries it is compared with
_LARGEST = 2**62    # score


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v) with v = floor(scale * component) as integers.

    Rows without an id or a vector, or with a null or non-finite component, are
    left out; rows that repeat a vec_id count once, with the smallest vector.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def _blocks(rows: DataFrame, n: int, shares: int, width: int, kind: type, name: str,
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows (vec_id, v, extra...) gathered in n blocks of binary columns; ``kind`` holds every component."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = np.diff(table.column("v").combine_chunks().offsets.to_numpy())
        values = np.zeros((len(lengths), width), kind)  # shorter vectors end in zeros
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        values[np.arange(width) < lengths[:, None]] = flat
        columns = {f"{name}_ids": [table.column("vec_id").to_numpy().tobytes()], f"{name}_values": [values.tobytes()]}
        return pa.table(columns | {c: [table.column(c).to_numpy().tobytes()] for c in extra})

    schema = f"{name}_ids binary, {name}_values binary" + "".join(f", {c} binary" for c in extra)
    return (rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n))).repartition(shares, name)
            .groupBy(name).applyInArrow(pack, schema))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in slower integer arithmetic only where floats aren't exact."""
    exact = np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53
    return (a @ b.T).astype(np.int64) if exact else a.astype(np.int64) @ b.T.astype(np.int64)


def exact_top_k(vectors: DataFrame, k: int = 5, query_every: int = 50, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best vectors of each query.

    Queries are the vectors whose vec_id is divisible by ``query_every``, their
    candidates all others; the score is the inner product of the quantized
    vectors, and ties go to the smaller vec_id. A query with fewer than k
    candidates returns all of them. Integers so large that a score might exceed
    2^62 count as the largest that can't (268 million for 64 components).
    """
    rows = quantized(vectors, scale)
    is_query = F.col("vec_id") % query_every == 0
    n, n_queries, width, low, high = rows.agg(
        F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    width, top = max(width or 0, 1), max(-(low or 0), high or 0)
    most = math.isqrt(_LARGEST // width)
    if top > most:
        rows, top = rows.withColumn("v", F.transform("v", lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), x)))), most
    bound = top**2 * width
    n_blocks = math.ceil(max(n, 1) / _VECTORS)
    kind = np.int16 if top < 2**15 else np.int64
    candidates = _blocks(rows, n_blocks, min(n_blocks, _SHARES), width, kind, "c").checkpoint()

    def met(queries: DataFrame, use, schema: str) -> DataFrame:
        """``use(query ids, low, vector ids, scores)`` for every block of queries and vectors."""
        asked = _blocks(queries, math.ceil(max(n_queries, 1) / _QUERIES), math.ceil(max(n_queries, 1) / _ASKED), width,
                        kind, "q", ("low",)).checkpoint()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    cell = {c: np.frombuffer(batch.column(c)[row].as_py(), kind if "values" in c else np.int64)
                            for c in ("q_ids", "q_values", "low", "c_ids", "c_values")}
                    scores = _products(*[cell[c].reshape(-1, width).astype(np.float64) for c in ("q_values", "c_values")])
                    scores[cell["q_ids"][:, None] == cell["c_ids"]] = -bound - 1  # not its own neighbour
                    yield use(cell["q_ids"], cell["low"], cell["c_ids"], scores)

        return candidates.crossJoin(asked).select(
            "q_ids", "q_values", "low", "c_ids", "c_values").mapInArrow(run, schema)

    queries = rows.where(is_query).withColumn("low", F.lit(-bound).cast("long")).checkpoint()
    step = 2 * bound + 1
    while step > 1:
        step = math.ceil(step / _BINS)

        def count(ids, low, _, scores, step=step) -> pa.RecordBatch:
            bins = np.minimum((scores - low[:, None]) // step, _BINS)  # the last one: above what is in question
            keep = bins >= 0
            cells = (np.arange(len(ids))[:, None] * (_BINS + 1) + bins)[keep]
            counts = np.bincount(cells, minlength=len(ids) * (_BINS + 1)).reshape(len(ids), -1)
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            q, b = np.nonzero((counts > 0) & (above < k))  # a lower bin can't hold the k-th best
            return pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(b), pa.array(counts[q, b])],
                                              ["vec_id", "bin", "n"])

        bins = met(queries, count, "vec_id long, bin long, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        so_far = F.sum("n").over(Window.partitionBy("vec_id").orderBy(F.desc("bin")))
        kth = bins.withColumn("so_far", so_far).where(F.col("so_far") >= k).groupBy("vec_id").agg(
            F.max("bin").alias("bin"))
        queries = queries.join(kth, "vec_id", "left").select(
            "vec_id", "v", (F.col("low") + F.coalesce("bin", F.lit(0)) * step).alias("low")).checkpoint()

    def best(ids, low, others, scores) -> pa.RecordBatch:
        order = np.argsort(others)
        others, scores = others[order], scores[:, order]
        tied = scores == low[:, None]
        keep = (scores > low[:, None]) | tied & (tied.cumsum(1) <= k)
        q, c = np.nonzero(keep)
        return pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(others[c]), pa.array(scores[q, c])],
                                          ["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (met(queries, best, "query_id long, vec_id long, score long").withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
