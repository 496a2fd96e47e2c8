"""What was known when: versions of the daily facts, and what is still to be fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import parse_local, parse_utc, to_number
from airledger.functions.scalars import sql_local, sql_number, sql_strip, sql_utc
from airledger.operators.cleaning import (
    CLEAN_STATIONS_CTE,
    SENSOR_MAP_CTE,
    clean_stations,
    dedupe_readings,
    readings_with_station,
    sensor_map,
)
from airledger.operators.pages import EXTRACT_READINGS_SQL, EXTRACT_SENSORS_SQL
from airledger.operators.rollup import FACT_KEY, keyed_readings


def _utc_date(instant: str) -> Column:
    """The date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def fact_history(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Every version of each daily fact: its mean and number of readings as known from one date to the next.

    A fact gets a version on each UTC date on which one of its readings first landed.
    Readings are summed up by fact and landing date before anything is ordered, so the
    running totals go over a few rows per fact, however many readings it has.
    """
    landed = dedupe_readings(readings).select(
        "sensor_id", "parameter", "units", to_number("value").alias("value"),
        parse_local("datetime_local").alias("datetime_local"), _utc_date("first_landed_at").alias("known_from"),
    ).where(F.col("value").isNotNull())
    placed = readings_with_station(landed, sensor_map(clean_stations(stations)))
    by_date = keyed_readings(placed, "known_from").groupBy(*FACT_KEY, "known_from").agg(
        F.sum("value").alias("_total"), F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy(*FACT_KEY).orderBy("known_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_date.select(
        *FACT_KEY, "known_from", F.lead("known_from").over(in_order).alias("known_until"),
        (F.sum("_total").over(so_far) / F.sum("_n").over(so_far)).alias("value"), F.sum("_n").over(so_far).alias("readings"))


def facts_as_of(history: DataFrame, date: str) -> DataFrame:
    """The facts as they were reported at the end of ``date`` (such as '2024-03-31')."""
    day = F.lit(date).cast("date")
    return history.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day)))


def plan_next_fetch(sensors: DataFrame, fetched: DataFrame, date_from: str = "2024-01-01T00:00:00Z",
                    date_to: str = "2024-12-31T23:59:59Z") -> DataFrame:
    """Sensors with readings at the API that were never fetched, and the time span to ask for.

    ``sensors`` says from when to when each sensor has readings; ``fetched`` holds
    sensor_id and datetime_utc of all readings at hand, usable or not.
    """
    low, high = parse_utc(F.lit(date_from)), parse_utc(F.lit(date_to))
    latest = (fetched.select("sensor_id", parse_utc("datetime_utc").alias("_time")).where(F.col("_time").between(low, high))
              .groupBy("sensor_id").agg(F.max("_time").alias("have_until")))
    return (sensors.where(F.col("sensor_id").isNotNull()).join(latest, "sensor_id", "left")
            .select("sensor_id", "location_id", "have_until",
                    F.greatest(low, parse_utc("datetime_first"), "have_until").alias("fetch_from"),
                    F.least(high, parse_utc("datetime_last")).alias("fetch_to"))
            .where(F.col("fetch_from") < F.col("fetch_to")))


# --- DuckDB twins for oracle tests. --------------------------------------------------

FACT_HISTORY_SQL = f"""
WITH {CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE},
landed AS (
  SELECT sensor_id, parameter, value, datetime_local, min(landed_at)::DATE AS seen
  FROM readings GROUP BY sensor_id, parameter, units, value, datetime_utc, datetime_local, coverage),
used AS (
  SELECT m.location_id, l.sensor_id, {sql_local('datetime_local')}::DATE AS measurement_date,
    lower({sql_strip('parameter')}) AS pollutant, {sql_number('value')} AS v, seen
  FROM landed l JOIN sensor_map m ON l.sensor_id = m.sensor_id
  WHERE {sql_number('value')} IS NOT NULL AND parameter IS NOT NULL AND {sql_local('datetime_local')} IS NOT NULL),
versions AS (SELECT DISTINCT location_id, sensor_id, measurement_date, pollutant, seen AS known_from FROM used)
SELECT location_id, sensor_id, measurement_date, pollutant, known_from,
  (SELECT min(n.known_from) FROM versions n WHERE n.location_id = o.location_id AND n.sensor_id = o.sensor_id
     AND n.measurement_date = o.measurement_date AND n.pollutant = o.pollutant AND n.known_from > o.known_from) AS known_until,
  avg(v) AS value, count(*) AS readings
FROM versions o JOIN used u USING (location_id, sensor_id, measurement_date, pollutant)
WHERE u.seen <= o.known_from
GROUP BY location_id, sensor_id, measurement_date, pollutant, known_from"""

PLAN_NEXT_FETCH_SQL = f"""
WITH sensors AS ({EXTRACT_SENSORS_SQL}),
fetched AS (SELECT sensor_id, datetime_utc FROM readings
            UNION ALL SELECT sensor_id, datetime_utc FROM ({EXTRACT_READINGS_SQL})),
bounds AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' AS low, TIMESTAMPTZ '2024-12-31 23:59:59+00' AS high),
latest AS (SELECT sensor_id, max(t) AS have_until FROM (SELECT sensor_id, {sql_utc('datetime_utc')} AS t FROM fetched), bounds
           WHERE t BETWEEN low AND high GROUP BY sensor_id)
SELECT s.sensor_id, s.location_id, have_until,
  greatest(low, {sql_utc('s.datetime_first')}, have_until) AS fetch_from, least(high, {sql_utc('s.datetime_last')}) AS fetch_to
FROM sensors s LEFT JOIN latest l ON s.sensor_id = l.sensor_id, bounds
WHERE s.sensor_id IS NOT NULL
  AND greatest(low, {sql_utc('s.datetime_first')}, have_until) < least(high, {sql_utc('s.datetime_last')})"""
