"""Next-day PM2.5 per station: a blend of yesterday, the last week and the last four weeks.

The daily series is one row per station and date, so per-station windows hold
at most one row per day. The blend weights are picked on the days before the
test window, from a small grid that includes pure persistence, by one
aggregation that scores every candidate at once; only the scores reach the
driver.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_DAYS = 30
GRID_STEPS = 4


def daily_pm25(facts: DataFrame) -> DataFrame:
    """Mean PM2.5 per station and date (the actual value)."""
    return (facts.where(F.col("pollutant") == "pm25")
            .groupBy("location_id", "measurement_date").agg(F.avg("value").alias("actual")))


def _features(series: DataFrame) -> DataFrame:
    day = F.datediff(F.col("measurement_date"), F.lit("1970-01-01"))
    w = Window.partitionBy("location_id").orderBy(day)
    prev = F.lag("actual").over(w)
    prev_day = F.lag(day).over(w)
    return series.withColumn("_day", day).select(
        "location_id", "measurement_date", "actual", "_day",
        F.when(prev_day == F.col("_day") - 1, prev).alias("prev"),
        F.avg("actual").over(w.rangeBetween(-7, -1)).alias("m7"),
        F.avg("actual").over(w.rangeBetween(-28, -1)).alias("m28"),
    )


def _candidates() -> list[tuple[float, float, float]]:
    steps = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    return [(a, b, round(1 - a - b, 6)) for a, b in product(steps, steps) if a + b <= 1 + 1e-9]


def _blend(a: float, b: float, c: float) -> F.Column:
    m7 = F.coalesce(F.col("m7"), F.col("prev"))
    m28 = F.coalesce(F.col("m28"), m7)
    return F.lit(a) * F.col("prev") + F.lit(b) * m7 + F.lit(c) * m28


def forecast_next_day_pm25(facts: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predicted and actual next-day PM2.5 for every station and test date with a previous-day value."""
    series = daily_pm25(facts)
    latest = series.agg(F.max("measurement_date")).first()[0]
    feats = _features(series).where(F.col("prev").isNotNull())
    if latest is None:
        return feats.select("location_id", "measurement_date", "actual", F.col("prev").alias("predicted"))
    first_test = F.date_sub(F.lit(latest), test_days - 1)
    train = feats.where(F.col("measurement_date") < first_test)
    grid = _candidates()
    scores = train.agg(*[F.avg(F.abs(_blend(*g) - F.col("actual"))).alias(f"g{i}") for i, g in enumerate(grid)]).first()
    best, best_score = (1.0, 0.0, 0.0), None  # yesterday's value, where there are no earlier days to learn from
    for i, g in enumerate(grid):
        s = scores[f"g{i}"] if scores is not None else None
        if s is not None and (best_score is None or s < best_score):
            best, best_score = g, s
    test = feats.where(F.col("measurement_date").between(first_test, F.lit(latest)))
    return test.select("location_id", "measurement_date", "actual", _blend(*best).alias("predicted"))
