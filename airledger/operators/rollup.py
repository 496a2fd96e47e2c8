"""The daily fact table and the station dimension of the star schema.

A fact is one station, sensor, local date and pollutant. The rollup is a
single hash aggregate: partial aggregation runs before the shuffle, so a
sensor that reports every few seconds still sends one partial row per day
and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import pollutant_code, pollutant_display
from airledger.functions.scalars import day_name, month_name
from airledger.functions.scalars import sql_strip
from airledger.operators.cleaning import transform_cte

FACT_KEY = ["location_id", "sensor_id", "measurement_date", "pollutant"]

FACT_COLUMNS = [
    "id", "location_id", "sensor_id", "pollutant", "pollutant_display", "value", "units",
    "min_value", "max_value", "coverage_percent", "measurement_date", "year", "month",
    "month_name", "day", "weekday",
]

DIMENSION_COLUMNS = ["location_id", "location_name", "city", "state", "country", "latitude", "longitude"]

EXPECTED_READINGS_PER_DAY = 24


def fact_id(*key: str) -> F.Column:
    """Surrogate id from the natural key alone: the same key gets the same id in every run."""
    cols = key or tuple(FACT_KEY)
    return F.xxhash64(*[F.col(c) for c in cols])


def keyed_readings(transformed: DataFrame, *keep: str) -> DataFrame:
    """Readings with the key of their fact, and the columns ``keep``.

    Rows without a station, sensor, parameter or local time cannot form a
    key and are left out (the audit counts them).
    """
    return (transformed
             .where(F.col("location_id").isNotNull() & F.col("sensor_id").isNotNull()
                    & F.col("parameter").isNotNull() & F.col("datetime_local").isNotNull())
             .select("location_id", "sensor_id", "value", "units", *keep,
                     pollutant_code("parameter").alias("pollutant"),
                     F.to_date("datetime_local").alias("measurement_date")))


def daily_measurements(transformed: DataFrame,
                       expected_per_day: int = EXPECTED_READINGS_PER_DAY) -> DataFrame:
    """Roll the enriched reading set up to daily facts; rows that can't form a key are left out."""
    daily = keyed_readings(transformed).groupBy(*FACT_KEY).agg(
        F.avg("value").alias("value"),
        F.min("units").alias("units"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return _as_facts(daily, expected_per_day)


PARTIAL_FACT_SCHEMA = ("location_id bigint, sensor_id bigint, measurement_date date, pollutant string, total double, "
                       "units string, min_value double, max_value double, n_readings bigint")


def partial_facts(transformed: DataFrame) -> DataFrame:
    """What some of a day's readings add to its facts; see ``merge_partial_facts``."""
    return keyed_readings(transformed).groupBy(*FACT_KEY).agg(
        F.sum("value").alias("total"), F.min("units").alias("units"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n_readings"))


def merge_partial_facts(partials: DataFrame, expected_per_day: int = EXPECTED_READINGS_PER_DAY) -> DataFrame:
    """The daily facts of all readings behind ``partials``, whatever parts they came in."""
    daily = partials.groupBy(*FACT_KEY).agg(
        (F.sum("total") / F.sum("n_readings")).alias("value"), F.min("units").alias("units"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("n_readings").alias("_rows"))
    return _as_facts(daily, expected_per_day)


def _as_facts(daily: DataFrame, expected_per_day: int) -> DataFrame:
    d = F.col("measurement_date")
    return daily.select(
        fact_id().alias("id"),
        "location_id", "sensor_id", "pollutant",
        pollutant_display("pollutant").alias("pollutant_display"),
        "value", "units", "min_value", "max_value",
        F.least(F.lit(100.0), F.col("_rows") * 100.0 / expected_per_day).alias("coverage_percent"),
        "measurement_date",
        F.year(d).alias("year"), F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("weekday"),
    )


def location_dimension(cleaned_stations: DataFrame) -> DataFrame:
    """One row per cleaned station, with its locality as city and country name as country."""
    return cleaned_stations.select(
        "location_id", "location_name", F.col("locality").alias("city"), "state",
        F.col("country_name").alias("country"), "latitude", "longitude")


def assign_fact_ids(facts: DataFrame) -> DataFrame:
    """Natural key and the stable surrogate id of each fact."""
    return facts.select(*FACT_KEY, fact_id().alias("id"))


def flat_view(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every fact with its station's attributes; facts without a dimension row are dropped."""
    fact_cols = [c for c in FACT_COLUMNS if c not in ("id", "location_id")]
    return (facts.join(dimension, "location_id", "inner")
            .select("id", *DIMENSION_COLUMNS, *fact_cols))


# --- DuckDB twins for oracle tests. ------------------------------------------

def facts_cte(source: str = "readings") -> str:
    """DuckDB CTEs for the daily facts, the dimension and the flat view, over landed rows from ``source``."""
    return f"""{transform_cte(source)},
daily_measurements AS (
  SELECT location_id, sensor_id, pollutant,
    CASE WHEN pollutant = 'pm25' THEN 'PM2.5' ELSE upper(pollutant) END AS pollutant_display,
    avg(value) AS value, min(units) AS units, min(value) AS min_value, max(value) AS max_value,
    least(100.0, count(*) * 100.0 / 24) AS coverage_percent, measurement_date,
    year(measurement_date)::INTEGER AS year, month(measurement_date)::INTEGER AS month,
    strftime(measurement_date, '%B') AS month_name, day(measurement_date)::INTEGER AS day,
    strftime(measurement_date, '%A') AS weekday
  FROM (SELECT location_id, sensor_id, value, units, lower({sql_strip('parameter')}) AS pollutant,
          CAST(datetime_local AS DATE) AS measurement_date
        FROM transform_readings
        WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL AND parameter IS NOT NULL
          AND datetime_local IS NOT NULL)
  GROUP BY location_id, sensor_id, measurement_date, pollutant
),
location_dimension AS (
  SELECT location_id, location_name, locality AS city, state, country_name AS country, latitude, longitude
  FROM clean_stations
),
flat AS (
  SELECT f.location_id, d.location_name, d.city, d.state, d.country, d.latitude, d.longitude,
    f.sensor_id, f.pollutant, f.pollutant_display, f.value, f.units, f.min_value, f.max_value,
    f.coverage_percent, f.measurement_date, f.year, f.month, f.month_name, f.day, f.weekday
  FROM daily_measurements f JOIN location_dimension d ON f.location_id = d.location_id
)"""


FACTS_CTE = facts_cte()

LOCATION_DIMENSION_SQL = f"WITH {FACTS_CTE}\nSELECT * FROM location_dimension"
