"""What stations say together: corrections from monitors nearby, smog episodes, and a map between stations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import rank_key
from airledger.operators.graph import connected_components
from airledger.plans.health import EARTH_RADIUS_KM, NEIGHBOURS_CTE, near_pairs

# --- Correcting low-cost stations ---------------------------------------------------------------


def monitor_pairs(stations: DataFrame, days: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Daily values x of low-cost stations beside the mean y of the monitors around them.

    ``stations`` are fixed ones, ``days`` holds a value for each station and date.
    """
    low_cost = stations.where(~F.col("is_monitor")).select("location_id")
    monitors = stations.where("is_monitor").select(F.col("location_id").alias("other_id"))
    near = (near_pairs(stations, radius_km).join(low_cost, "location_id", "left_semi")
            .join(monitors, "other_id", "left_semi"))
    others = days.select(F.col("location_id").alias("other_id"), "measurement_date", F.col("value").alias("_other"))
    means = near.join(others, "other_id").groupBy("location_id", "measurement_date").agg(F.avg("_other").alias("y"))
    return means.join(days.withColumnRenamed("value", "x"), ["location_id", "measurement_date"])


def calibrate_stations(pairs: DataFrame, min_days: int = 10) -> DataFrame:
    """The straight line that brings each low-cost station closest to its monitors, and how much it helps.

    Stations with fewer than ``min_days`` pairs, or always the same x, get none.
    """
    lines = (pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("days"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"), F.min(rank_key("x")).alias("_low"), F.max(rank_key("x")).alias("_high"))
        .where((F.col("days") >= min_days) & (F.col("_low") < F.col("_high"))).drop("_low", "_high"))

    def error(estimate: Column) -> Column:
        return F.sqrt(F.avg(F.pow(estimate - F.col("y"), 2)))

    # Errors are taken from the differences themselves: sums of squares would cancel out for a good fit.
    errors = pairs.join(lines, "location_id").groupBy("location_id").agg(
        error(F.col("x")).alias("raw_error"), error(corrected_value("x")).alias("_corrected"))
    return lines.join(errors, "location_id").select(
        "location_id", "days", "intercept", "slope", "raw_error",
        F.least("_corrected", "raw_error").alias("corrected_error"))


def corrected_value(value: str) -> Column:
    return F.col("intercept") + F.col("slope") * F.col(value)


def corrected_days(days: DataFrame, corrections: DataFrame) -> DataFrame:
    """All daily values of the stations that have a correction, as measured and corrected."""
    return days.join(corrections, "location_id").select(
        "location_id", "measurement_date", "value", corrected_value("value").alias("corrected_value"))


# --- Smog episodes ------------------------------------------------------------------------------


def high_days(days: DataFrame, limit: float) -> DataFrame:
    """Dates on which a station's value is above ``limit``, with the first date of their unbroken run."""
    nth = F.row_number().over(Window.partitionBy("location_id").orderBy("measurement_date"))
    run = Window.partitionBy("location_id", "_run")
    return (days.where(rank_key("value") > F.lit(limit)).withColumn("_run", F.date_sub("measurement_date", nth))
            .select("location_id", "measurement_date", "value",
                    F.min("measurement_date").over(run).alias("start_date")))


def smog_episodes(stations: DataFrame, days: DataFrame, limit: float = 120.0, radius_km: float = 25.0) -> DataFrame:
    """Episodes of smog: runs of high days that touch runs of stations nearby, followed to the end.

    ``stations`` are fixed ones, ``days`` holds a value for each station and date. Whole
    runs are linked, not their days, so the graph stays small.
    """
    high = high_days(days.join(stations.select("location_id"), "location_id", "left_semi"), limit)

    def node(station: str, start: str) -> Column:
        return F.struct(F.col(start).alias("start_date"), F.col(station).alias("location_id"))

    others = high.select(F.col("location_id").alias("other_id"), "measurement_date",
                         F.col("start_date").alias("other_start"))
    links = (near_pairs(stations, radius_km).where("location_id < other_id").join(high, "location_id")
             .join(others, ["other_id", "measurement_date"])
             .select(node("location_id", "start_date").alias("a"), node("other_id", "other_start").alias("b"))
             .distinct())
    # A component is named by its smallest node: the first date, and the smallest station that began on it.
    groups = connected_components(links)
    runs = high.groupBy("location_id", "start_date").agg(
        F.max("measurement_date").alias("end_date"), F.count(F.lit(1)).alias("days"), F.max("value").alias("peak_value"))
    return (runs.withColumn("node", node("location_id", "start_date")).join(groups, "node", "left")
            .groupBy(F.coalesce("component", "node").alias("_episode"))
            .agg(F.max("end_date").alias("end_date"), F.count_distinct("location_id").alias("stations"),
                 F.sum("days").alias("station_days"), F.max("peak_value").alias("peak_value"))
            .select("_episode.start_date", "_episode.location_id", "end_date", "stations", "station_days",
                    "peak_value"))


# --- A map between the stations -----------------------------------------------------------------


def cells_in_reach(stations: DataFrame, radius_km: float) -> DataFrame:
    """(location_id, cell_lat, cell_lon, km) of the grid points within ``radius_km`` of each station.

    Grid points lie at whole tenths of a degree. Only those in a box around the
    station are tried; near a pole the box goes all the way round.
    """
    reach = math.degrees(radius_km / EARTH_RADIUS_KM)
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = F.sequence(F.greatest(F.floor((lat - reach) * 10), F.lit(-900)),
                      F.least(F.ceil((lat + reach) * 10), F.lit(900)))
    width = F.when(F.abs(lat) + reach < 89.9, F.degrees(F.asin(F.least(
        F.lit(1.0), F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians(lat))))))
    around = F.when(width < 179, F.sequence(F.floor((lon - width) * 10), F.ceil((lon + width) * 10))).otherwise(
        F.sequence(F.lit(-1800).cast("long"), F.lit(1799).cast("long")))
    on_map = stations.where(lat.between(-90, 90) & lon.between(-180, 180))
    cells = (on_map.select("location_id", "latitude", "longitude", F.explode(rows).alias("_row"), around.alias("_around"))
             .select("*", F.explode("_around").alias("_column"))
             .select("location_id", F.col("_row").cast("int").alias("cell_lat"),
                     (F.pmod(F.col("_column") + 1800, F.lit(3600)) - 1800).cast("int").alias("cell_lon"),
                     F.radians("latitude").alias("_lat"), F.radians("longitude").alias("_lon")))
    cell_lat, cell_lon = F.radians(F.col("cell_lat") / 10), F.radians(F.col("cell_lon") / 10)
    half = (F.pow(F.sin((cell_lat - F.col("_lat")) / 2), 2)
            + F.cos(cell_lat) * F.cos("_lat") * F.pow(F.sin((cell_lon - F.col("_lon")) / 2), 2))
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return cells.select("location_id", "cell_lat", "cell_lon", km.alias("km")).where(F.col("km") <= radius_km)


def pollution_map(stations: DataFrame, days: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Daily values at grid points, from the stations in reach; near ones count more.

    Weights fall with the square of the distance. Values are added up before the
    shuffle, so a dense network sends one partial row for each grid point and date.
    """
    weight = 1 / F.pow(F.greatest(F.col("km"), F.lit(1.0)), 2)
    mean = F.sum(F.col("value") * F.col("_weight")) / F.sum("_weight")
    return (days.join(cells_in_reach(stations, radius_km).withColumn("_weight", weight), "location_id")
            .groupBy("cell_lat", "cell_lon", "measurement_date")
            .agg(F.greatest(F.least(mean, F.max("value")), F.min("value")).alias("value"),
                 F.count(F.lit(1)).alias("stations")))


# --- The same results in SQL for DuckDB, used by the tests. --------------------------------------

CALIBRATE_STATIONS_SQL = f"""WITH {NEIGHBOURS_CTE},
paired AS (
  SELECT d.location_id, d.measurement_date, min(d.value) AS x, avg(o.value) AS y
  FROM pairs p JOIN fixed s ON s.location_id = p.location_id AND s.is_monitor = false
    JOIN fixed m ON m.location_id = p.other_id AND m.is_monitor
    JOIN station_days d ON d.location_id = p.location_id
    JOIN station_days o ON o.location_id = p.other_id AND o.measurement_date = d.measurement_date
  GROUP BY ALL),
lines AS (
  SELECT location_id, count(*) AS days, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
  FROM paired GROUP BY location_id
  HAVING count(*) >= 10 AND min(x::DECIMAL(38,9)) < max(x::DECIMAL(38,9)))
SELECT location_id, min(days) AS days, min(intercept) AS intercept, min(slope) AS slope,
  sqrt(avg((x - y) ** 2)) AS raw_error, sqrt(avg((intercept + slope * x - y) ** 2)) AS corrected_error
FROM paired JOIN lines USING (location_id) GROUP BY location_id"""

SMOG_EPISODES_SQL = f"""WITH RECURSIVE {NEIGHBOURS_CTE},
high AS (
  SELECT location_id, measurement_date AS day, value FROM station_days SEMI JOIN fixed USING (location_id)
  WHERE TRY_CAST(value AS DECIMAL(38,9)) > 120),
links AS (
  SELECT a.location_id, a.day, b.location_id AS other_id, b.day AS other_day FROM high a JOIN high b
    ON a.location_id = b.location_id AND abs(a.day - b.day) <= 1
  UNION ALL
  SELECT a.location_id, a.day, b.location_id, b.day FROM high a JOIN pairs p ON p.location_id = a.location_id
    JOIN high b ON b.location_id = p.other_id AND b.day = a.day),
reach AS (
  SELECT location_id, day, other_id, other_day FROM links
  UNION SELECT r.location_id, r.day, l.other_id, l.other_day FROM reach r JOIN links l
    ON l.location_id = r.other_id AND l.day = r.other_day),
episodes AS (
  SELECT location_id, day, min({{'day': other_day, 'id': other_id}}) AS first FROM reach GROUP BY ALL)
SELECT first.day AS start_date, first.id AS location_id, max(day) AS end_date,
  count(DISTINCT location_id) AS stations, count(*) AS station_days, max(value) AS peak_value
FROM episodes JOIN high USING (location_id, day) GROUP BY first"""

POLLUTION_MAP_SQL = f"""WITH {NEIGHBOURS_CTE},
cells AS (
  SELECT location_id, cell_lat::INTEGER AS cell_lat, cell_lon::INTEGER AS cell_lon,
    2 * 6371 * asin(sqrt(least(1, sin((radians(cell_lat / 10) - lat) / 2) ** 2
      + cos(radians(cell_lat / 10)) * cos(lat) * sin((radians(cell_lon / 10) - lon) / 2) ** 2))) AS km
  FROM fixed JOIN range(-900, 901) y(cell_lat) ON abs(radians(cell_lat / 10) - lat) < 0.01
    CROSS JOIN range(-1800, 1800) x(cell_lon)
  WHERE abs(lat) <= radians(90) AND abs(lon) <= radians(180))
SELECT cell_lat, cell_lon, measurement_date, sum(value / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS value,
  count(*) AS stations
FROM cells JOIN station_days USING (location_id) WHERE km <= 50 GROUP BY ALL"""
