"""Public-health datasets: advisories for long episodes, the hourly index, comparable facts, station drift."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import pollutant_code, r2, rank_key, ustrip
from airledger.functions.scalars import sql_r2, sql_strip
from airledger.operators.rollup import FACT_KEY, FACTS_CTE
from airledger.plans.dashboard import sub_indices

#: Pollutants rated by their last 8 hours; all others by their last 24.
SHORT_AVERAGES = ("o3", "co")
#: Hours of a trailing average and how many of them must have a mean.
SHORT_WINDOW, LONG_WINDOW = (8, 6), (24, 18)

#: Grams per mole of the gases that are also reported in ppm.
MOLAR_MASS = {"co": 28.01, "no2": 46.01, "so2": 64.07, "o3": 48.00, "nh3": 17.03}
#: Litres per mole of a gas at 25 degrees Celsius and 1 atm.
MOLAR_VOLUME = 24.45

EARTH_RADIUS_KM = 6371.0


def station_days(facts: DataFrame) -> DataFrame:
    """Mean PM2.5 of each station and date over its sensors."""
    return (facts.where(F.col("pollutant") == "pm25").groupBy("location_id", "measurement_date")
            .agg(F.avg("value").alias("value")))


def exceedance_streaks(facts: DataFrame, limit: float = 60.0) -> DataFrame:
    """Runs of consecutive dates on which a station's mean PM2.5 is above ``limit``.

    The window holds one row for each exceeding date of a station, so the
    calendar bounds its size.
    """
    over = station_days(facts).where(rank_key("value") > F.lit(limit))
    nth = F.row_number().over(Window.partitionBy("location_id").orderBy("measurement_date"))
    return (over.withColumn("_run", F.date_sub("measurement_date", nth)).groupBy("location_id", "_run")
            .agg(F.min("measurement_date").alias("start_date"), F.max("measurement_date").alias("end_date"),
                 F.count(F.lit(1)).alias("days"), r2(F.max("value")).alias("peak_value"))
            .drop("_run"))


def station_aqi_hourly(transformed: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Air-quality index of every station and hour from trailing averages, with its main pollutant.

    All pollutants of a station-hour lie side by side in one row, so an hour is
    rated for every pollutant even if only one of them was measured in it.
    """
    # The bands are a fixed lookup with a handful of pollutants.
    pollutants = sorted(r[0] for r in breakpoints.select("pollutant").distinct().collect())
    rows = (transformed.where(F.col("location_id").isNotNull() & F.col("datetime_utc").isNotNull())
            .select("location_id", "value", pollutant_code("parameter").alias("pollutant"),
                    F.floor(F.unix_seconds("datetime_utc") / 3600).alias("_hour"))
            .where(F.col("pollutant").isin(pollutants)))
    hours = rows.groupBy("location_id", "_hour").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.when(F.col("pollutant") == p, F.col("value"))).alias(f"_mean{i}") for i, p in enumerate(pollutants)])
    by_hour = Window.partitionBy("location_id").orderBy("_hour")

    def level(i: int, pollutant: str) -> Column:
        span, least = SHORT_WINDOW if pollutant in SHORT_AVERAGES else LONG_WINDOW
        trailing, mean = by_hour.rangeBetween(1 - span, 0), F.col(f"_mean{i}")
        value = F.when(F.count(mean).over(trailing) >= least, rank_key(F.avg(mean).over(trailing)).cast("double"))
        return F.struct(F.lit(pollutant).alias("pollutant"), value.alias("value"))

    levels = (hours.select("location_id", "_hour", F.array(*[level(i, p) for i, p in enumerate(pollutants)]).alias("_l"))
              .select("location_id", "_hour", F.inline("_l")).where(F.col("value").isNotNull()))
    rated = sub_indices(levels, breakpoints, ("location_id", "_hour", "pollutant"))
    return (rated.groupBy("location_id", "_hour")
            .agg(r2(F.max("sub_index")).alias("aqi"),
                 F.min_by("pollutant", F.struct(-rank_key("sub_index"), F.col("pollutant"))).alias("main_pollutant"))
            .select("location_id", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"), "aqi",
                    "main_pollutant"))


def unit_totals(transformed: DataFrame) -> DataFrame:
    """Readings of each daily fact by unit, summed up in µg/m³.

    ``total``, ``lowest`` and ``highest`` are NULL where the unit can't be
    converted. This small table serves both the facts and the report on what
    they leave out, so the readings are read once.
    """
    units = F.translate(F.lower(ustrip("units")), "µμ³", "uu3")
    factors = F.create_map(*[F.lit(x) for p, mass in MOLAR_MASS.items() for x in (p, 1000 * mass / MOLAR_VOLUME)])
    value = (F.when(F.col("units") == "ug/m3", F.col("value"))
             .when(F.col("units") == "ppm", F.col("value") * factors[F.col("pollutant")]))
    return (transformed.where(F.col("location_id").isNotNull() & F.col("sensor_id").isNotNull()
                              & F.col("parameter").isNotNull() & F.col("datetime_local").isNotNull())
            .select("location_id", "sensor_id", F.to_date("datetime_local").alias("measurement_date"),
                    pollutant_code("parameter").alias("pollutant"), units.alias("units"), "value")
            .withColumn("value", value).groupBy(*FACT_KEY, "units")
            .agg(F.sum("value").alias("total"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
                 F.count("value").alias("readings"), F.count_if(F.col("value").isNull()).alias("left_out")))


def harmonized_facts(totals: DataFrame) -> DataFrame:
    """Daily facts in µg/m³ from ``unit_totals``; facts without a convertible reading have no row."""
    return (totals.groupBy(*FACT_KEY)
            .agg((F.sum("total") / F.sum("readings")).alias("value"), F.min("lowest").alias("min_value"),
                 F.max("highest").alias("max_value"), F.sum("readings").alias("readings"),
                 F.sum("left_out").alias("left_out"))
            .where(F.col("readings") > 0))


def left_out_readings(totals: DataFrame) -> DataFrame:
    """Readings that can't be converted, counted per pollutant and unit."""
    return (totals.where(F.col("left_out") > 0).groupBy("pollutant", "units")
            .agg(F.sum("left_out").alias("left_out")))


def fixed_stations(cleaned_stations: DataFrame) -> DataFrame:
    """Stations that stay in one place and say where."""
    return cleaned_stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                                  & ~F.coalesce("is_mobile", F.lit(False)))


def near_pairs(stations: DataFrame, radius_km: float) -> DataFrame:
    """(location_id, other_id) of all pairs of different stations within ``radius_km``, in both orders.

    Stations are filed in cubes whose edge is the radius, so partners lie in
    the same or an adjoining cube: an equi-join, right at the poles and across
    the date line, too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    edge = F.lit(EARTH_RADIUS_KM / radius_km)
    placed = stations.select("location_id", lat.alias("lat"), lon.alias("lon"),
                             F.floor(F.cos(lat) * F.cos(lon) * edge).alias("x"),
                             F.floor(F.cos(lat) * F.sin(lon) * edge).alias("y"), F.floor(F.sin(lat) * edge).alias("z"))
    around = placed.select(F.col("location_id").alias("other_id"), F.col("lat").alias("lat2"),
                           F.col("lon").alias("lon2"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    half = (F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2)
            + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2))
    near = half <= math.sin(min(radius_km / EARTH_RADIUS_KM / 2, math.pi / 2)) ** 2
    return (placed.join(around, ["x", "y", "z"]).where(near & (F.col("location_id") != F.col("other_id")))
            .select("location_id", "other_id"))


def neighbour_disagreement(cleaned_stations: DataFrame, facts: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """By station and month, how far its daily PM2.5 lies above the mean of the stations nearby."""
    fixed, days = fixed_stations(cleaned_stations), station_days(facts)
    others = days.select(F.col("location_id").alias("other_id"), "measurement_date", F.col("value").alias("_other"))
    shared = (near_pairs(fixed, radius_km).join(others, "other_id")
              .groupBy("location_id", "measurement_date")
              .agg(F.avg("_other").alias("_mean"), F.collect_list("other_id").alias("_others"))
              .join(days, ["location_id", "measurement_date"]))
    date = F.col("measurement_date")
    return (shared.groupBy("location_id", F.year(date).alias("year"), F.month(date).alias("month"))
            .agg(F.count(F.lit(1)).alias("shared_days"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_others")))).cast("long").alias("neighbours"),
                 r2(F.avg(F.col("value") - F.col("_mean"))).alias("avg_difference")))


# --- The same results in SQL for DuckDB, used by the tests. --------------------------------------

STATION_DAYS_CTE = """
, station_days AS (SELECT location_id, measurement_date, avg(value) AS value
  FROM daily_measurements WHERE pollutant = 'pm25' GROUP BY ALL)"""

EXCEEDANCE_STREAKS_SQL = f"""WITH {FACTS_CTE}{STATION_DAYS_CTE},
exceeding AS (SELECT *, measurement_date - (row_number() OVER (
    PARTITION BY location_id ORDER BY measurement_date))::INTEGER AS run
  FROM station_days WHERE TRY_CAST(value AS DECIMAL(38,9)) > 60)
SELECT location_id, min(measurement_date) AS start_date, max(measurement_date) AS end_date, count(*) AS days,
  {sql_r2('max(value)')} AS peak_value
FROM exceeding GROUP BY location_id, run"""

STATION_AQI_HOURLY_SQL = f"""WITH {FACTS_CTE},
hourly AS (
  SELECT location_id, lower({sql_strip('parameter')}) AS pollutant,
    floor(epoch(datetime_utc) / 3600)::BIGINT AS hour_no, avg(value) AS mean
  FROM transform_readings
  WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL
    AND lower({sql_strip('parameter')}) IN (SELECT pollutant FROM aqi_breakpoints)
  GROUP BY ALL),
levels AS (
  SELECT r.location_id, r.hour_no, h.pollutant, TRY_CAST(avg(h.mean) AS DECIMAL(38,9))::DOUBLE AS level
  FROM (SELECT DISTINCT location_id, hour_no FROM hourly) r JOIN hourly h
    ON h.location_id = r.location_id AND h.hour_no <= r.hour_no
    AND h.hour_no > r.hour_no - CASE WHEN h.pollutant IN ('o3', 'co') THEN 8 ELSE 24 END
  GROUP BY ALL HAVING count(*) >= CASE WHEN h.pollutant IN ('o3', 'co') THEN 6 ELSE 18 END),
indexed AS (
  SELECT l.location_id, l.hour_no, l.pollutant, CASE WHEN b.c_hi IS NULL THEN b.i_lo
    ELSE b.i_lo + (l.level - b.c_lo) * (b.i_hi - b.i_lo) / (b.c_hi - b.c_lo) END AS sub_index
  FROM levels l JOIN (SELECT DISTINCT ON (pollutant, c_lo) * FROM aqi_breakpoints) b
    ON l.pollutant = b.pollutant AND l.level >= b.c_lo AND (b.c_hi IS NULL OR l.level < b.c_hi))
SELECT location_id, to_timestamp(hour_no * 3600) AS hour_start, {sql_r2('max(sub_index)')} AS aqi,
  first(pollutant ORDER BY TRY_CAST(sub_index AS DECIMAL(38,9)) DESC, pollutant) AS main_pollutant
FROM indexed GROUP BY location_id, hour_no"""

_FACTOR = " ".join(f"WHEN '{p}' THEN 1000 * {mass} / {MOLAR_VOLUME}" for p, mass in MOLAR_MASS.items())

HARMONIZED_FACTS_SQL = f"""WITH {FACTS_CTE},
keyed AS (
  SELECT location_id, sensor_id, CAST(datetime_local AS DATE) AS measurement_date,
    lower({sql_strip('parameter')}) AS pollutant, value,
    translate(lower({sql_strip('units')}), 'µμ³', 'uu3') AS unit
  FROM transform_readings
  WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL AND parameter IS NOT NULL AND datetime_local IS NOT NULL),
converted AS (
  SELECT *, CASE unit WHEN 'ug/m3' THEN value WHEN 'ppm' THEN value * CASE pollutant {_FACTOR} END END AS mass
  FROM keyed)
SELECT location_id, sensor_id, measurement_date, pollutant, avg(mass) AS value, min(mass) AS min_value,
  max(mass) AS max_value, count(mass) AS readings, count(*) - count(mass) AS left_out
FROM converted GROUP BY ALL HAVING count(mass) > 0"""

NEIGHBOURS_CTE = f"""{FACTS_CTE}{STATION_DAYS_CTE},
fixed AS (SELECT location_id, is_monitor, radians(latitude) AS lat, radians(longitude) AS lon FROM clean_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND is_mobile IS DISTINCT FROM true),
pairs AS (
  SELECT a.location_id, b.location_id AS other_id FROM fixed a JOIN fixed b ON a.location_id <> b.location_id
  WHERE 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
    + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 25)"""

NEIGHBOUR_DISAGREEMENT_SQL = f"""WITH {NEIGHBOURS_CTE},
shared AS (
  SELECT d.location_id, d.measurement_date, o.location_id AS other_id, d.value, o.value AS other_value
  FROM pairs p JOIN station_days d ON d.location_id = p.location_id
    JOIN station_days o ON o.location_id = p.other_id AND o.measurement_date = d.measurement_date),
differences AS (
  SELECT location_id, measurement_date, min(value) - avg(other_value) AS difference FROM shared GROUP BY ALL),
months AS (
  SELECT location_id, year(measurement_date) AS y, month(measurement_date) AS m, count(DISTINCT other_id) AS neighbours
  FROM shared GROUP BY ALL)
SELECT d.location_id, m.y::INTEGER AS year, m.m::INTEGER AS month, count(*) AS shared_days,
  min(neighbours) AS neighbours, {sql_r2('avg(difference)')} AS avg_difference
FROM differences d JOIN months m ON m.location_id = d.location_id AND m.y = year(d.measurement_date)
  AND m.m = month(d.measurement_date)
GROUP BY ALL"""
