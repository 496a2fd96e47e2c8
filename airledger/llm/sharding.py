"""Training shards that all show the same mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window of a ranking holds on average.
_WINDOW_ROWS = 20_000


def _share(*parts) -> Column:
    """A number in [0, 1) that looks random and depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def interleaved_shards(rows: DataFrame, n_shards: int, stratum: str = "source", key: str = "doc_id",
                       seed: int = 0) -> DataFrame:
    """``rows`` with shard (0 to n_shards - 1) and slot (0, 1, ... within the shard).

    The rows of each source are shuffled by ``seed`` and ranked; the rank's
    share of the source is the place in one common order, which is cut into
    shards whose sizes differ by one row at most. Each stretch of that order,
    and so each shard, holds every source in proportion. Null is a source like
    any other, repeated rows and ids stay apart, and an empty table gives no
    rows. Existing columns named shard or slot are replaced.

    No ranking gathers a source: rows are ranked within narrow ranges of the
    shuffled order, and the sizes of the ranges before are added.
    """
    total = rows.count()
    ranges = 2 ** math.ceil(math.log2(max(total / _WINDOW_ROWS, 1) * 4))
    rows = rows.drop("shard", "slot")
    tie = F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in rows.columns])
    drawn = rows.select("*", F.col(stratum).alias("_stratum"), _share(F.lit(seed), F.col(key)).alias("_draw"),
                        tie.alias("_tie")).withColumn("_range", F.floor(F.col("_draw") * ranges))

    sizes = drawn.groupBy("_stratum", "_range").agg(F.count(F.lit(1)).alias("_n"))
    of_source = Window.partitionBy("_stratum")
    before = sizes.select(
        F.col("_stratum").alias("_s"), F.col("_range").alias("_r"), F.sum("_n").over(of_source).alias("_size"),
        (F.sum("_n").over(of_source.orderBy("_range")) - F.col("_n")).alias("_before"))
    in_range = Window.partitionBy("_stratum", "_range").orderBy("_draw", "_tie")
    ranked = (drawn.withColumn("_rank", F.row_number().over(in_range) - 1)
              .join(before, F.col("_stratum").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
              .withColumn("_place", (F.col("_before") + F.col("_rank") + _share(F.lit(seed), F.col("_stratum")))
                          / F.col("_size"))
              .withColumn("_range", F.floor(F.col("_place") * ranges)))

    # One row for each range: few enough for a single window.
    offsets = ranked.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_range").alias("_r2"), (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    in_order = Window.partitionBy("_range").orderBy("_place", "_stratum", "_draw", "_tie")
    index = F.col("_offset") + F.row_number().over(in_order) - 1
    shard = F.expr(f"(_index * {n_shards}) div {max(total, 1)}")
    placed = (ranked.join(offsets, F.col("_range") == F.col("_r2")).withColumn("_index", index)
              .withColumn("shard", shard.cast("int")))
    slot = F.expr(f"_index - (shard * {total}L + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("slot", slot.cast("long")).select(*rows.columns, "shard", "slot")
