"""Pollution questions over the daily star schema: rankings, trends and headline figures.

Every function takes the daily facts (and, where it reports station
attributes, the station dimension) and returns a small aggregated DataFrame.
Averages are unweighted means of daily means; ``r2`` rounds half away from
zero. Top-k results break ties on the group keys so they are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import r2, rank_key
from airledger.operators.rollup import FACTS_CTE, flat_view

UNKNOWN = "Unknown"


def star_join(facts: DataFrame, dimension: DataFrame, *dim_cols: str) -> DataFrame:
    """Inner join of facts to the station dimension.

    The dimension holds one row per station; Spark broadcasts it when its
    estimated or measured size is under the broadcast threshold and falls
    back to a sort-merge join otherwise.
    """
    dim = dimension.select("location_id", *dim_cols)
    return facts.join(dim, "location_id", "inner")


def _known_state(c: str = "state") -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != UNKNOWN)


def top_polluted_cities(facts: DataFrame, dimension: DataFrame, n: int = 20,
                        min_facts: int = 5, pollutant: str = "pm25") -> DataFrame:
    """Cities ranked by average daily PM2.5 among those with at least ``min_facts`` facts."""
    grouped = (star_join(facts.where(F.col("pollutant") == pollutant), dimension, "city", "state")
               .groupBy("city", "state")
               .agg(r2(F.avg("value")).alias("avg_pm25"),
                    F.count_distinct("location_id").alias("station_count"),
                    F.count(F.lit(1)).alias("reading_count"))
               .where(F.col("reading_count") >= min_facts))
    return (grouped.orderBy(F.desc("avg_pm25"), F.asc_nulls_last("city"), F.asc_nulls_last("state"))
            .limit(n))


def most_polluted_city(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """The first row of the city ranking, if any city qualifies."""
    return top_polluted_cities(facts, dimension, n=1).select("city", "state", "avg_pm25")


def pm25_by_state(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Average, minimum and maximum daily PM2.5 per known state."""
    return (star_join(facts.where(F.col("pollutant") == "pm25"), dimension, "state")
            .where(_known_state())
            .groupBy("state")
            .agg(r2(F.avg("value")).alias("avg_pm25"), r2(F.min("value")).alias("min_pm25"),
                 r2(F.max("value")).alias("max_pm25"),
                 F.count_distinct("location_id").alias("station_count"))
            .orderBy(F.desc("avg_pm25"), F.asc_nulls_last("state")))


def pollutant_trends(facts: DataFrame) -> DataFrame:
    """Monthly mean of each pollutant's daily values with the number of facts."""
    keys = ["pollutant_display", "year", "month", "month_name"]
    return (facts.groupBy(*keys)
            .agg(r2(F.avg("value")).alias("avg_value"), F.count(F.lit(1)).alias("reading_count"))
            .orderBy(*[F.asc_nulls_last(k) for k in keys]))


def daily_averages(facts: DataFrame) -> DataFrame:
    """Daily mean of each pollutant across stations with the reporting-station count."""
    return (facts.groupBy("measurement_date", "pollutant_display")
            .agg(r2(F.avg("value")).alias("daily_avg_value"),
                 F.count_distinct("location_id").alias("reporting_stations"))
            .orderBy(F.desc_nulls_first("measurement_date"), F.asc_nulls_last("pollutant_display")))


def monthly_averages(facts: DataFrame) -> DataFrame:
    """Monthly mean of each pollutant with the reporting-station count."""
    keys = ["year", "month", "month_name", "pollutant_display"]
    return (facts.groupBy(*keys)
            .agg(r2(F.avg("value")).alias("monthly_avg_value"),
                 F.count_distinct("location_id").alias("reporting_stations"))
            .orderBy(*[F.asc_nulls_last(k) for k in ["year", "month", "pollutant_display", "month_name"]]))


def top_polluted_locations(facts: DataFrame, dimension: DataFrame, n: int = 25,
                           min_facts: int = 5) -> DataFrame:
    """Station-name and pollutant groups by average daily value, all pollutants together."""
    keys = ["location_name", "city", "state", "pollutant_display"]
    grouped = (star_join(facts, dimension, "location_name", "city", "state")
               .groupBy(*keys)
               .agg(r2(F.avg("value")).alias("avg_value"), r2(F.max("value")).alias("peak_value"),
                    F.count(F.lit(1)).alias("reading_count"))
               .where(F.col("reading_count") >= min_facts))
    return grouped.orderBy(F.desc("avg_value"), *[F.asc_nulls_last(k) for k in keys]).limit(n)


def national_average(facts: DataFrame, pollutant: str, name: str) -> DataFrame:
    """One row: the rounded mean of all facts of one pollutant (NULL without any)."""
    return facts.where(F.col("pollutant") == pollutant).agg(r2(F.avg("value")).alias(name))


def national_avg_pm25(facts: DataFrame) -> DataFrame:
    return national_average(facts, "pm25", "national_avg_pm25")


def national_avg_pm10(facts: DataFrame) -> DataFrame:
    return national_average(facts, "pm10", "national_avg_pm10")


def total_stations(dimension: DataFrame) -> DataFrame:
    """One row: the number of stations in the dimension."""
    return dimension.agg(F.count_distinct("location_id").alias("total_stations"))


def date_range(facts: DataFrame) -> DataFrame:
    """One row: earliest and latest measurement date (NULLs without facts)."""
    return facts.agg(F.min("measurement_date").alias("earliest_date"),
                     F.max("measurement_date").alias("latest_date"))


def air_quality_flat(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """The flat fact view with station attributes: the dashboard's base dataset."""
    return flat_view(facts, dimension)


def city_monthly_summary(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Mean and peak of daily values and fact counts per city, pollutant and month."""
    return (star_join(facts, dimension, "city", "state")
            .groupBy("city", "state", "pollutant_display", "year", "month", "month_name")
            .agg(r2(F.avg("value")).alias("avg_value"), r2(F.max("value")).alias("max_value"),
                 F.count(F.lit(1)).alias("reading_count")))


def state_ranking(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Known states ranked within each pollutant by mean daily value (ties share a rank)."""
    grouped = (star_join(facts, dimension, "state").where(_known_state())
               .groupBy("state", "pollutant_display").agg(F.avg("value").alias("_avg")))
    w = Window.partitionBy("pollutant_display").orderBy(F.desc(rank_key("_avg")))
    return grouped.select("state", "pollutant_display", r2("_avg").alias("avg_value"),
                          F.rank().over(w).cast("bigint").alias("pollution_rank"))


def city_ranking(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cities ranked within each pollutant by mean daily value (ties share a rank)."""
    grouped = (star_join(facts, dimension, "city", "state")
               .groupBy("city", "state", "pollutant_display")
               .agg(F.avg("value").alias("_avg"), F.count(F.lit(1)).alias("reading_count")))
    w = Window.partitionBy("pollutant_display").orderBy(F.desc(rank_key("_avg")))
    return grouped.select("city", "state", "pollutant_display", r2("_avg").alias("avg_value"),
                          F.rank().over(w).cast("bigint").alias("city_rank"), "reading_count")


# --- SQL twins for DuckDB (oracle tests). ---------------------------------

def _with(body: str) -> str:
    return f"WITH {FACTS_CTE}\n{body}"


R2 = "round(TRY_CAST({} AS DECIMAL(38,9)), 2)::DOUBLE".format

TOP_POLLUTED_CITIES_SQL = _with(f"""
SELECT city, state, {R2('avg(value)')} AS avg_pm25, count(DISTINCT location_id) AS station_count,
  count(*) AS reading_count
FROM daily_measurements f JOIN location_dimension d USING (location_id)
WHERE pollutant = 'pm25' GROUP BY city, state HAVING count(*) >= 5
ORDER BY avg_pm25 DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 20""")

MOST_POLLUTED_CITY_SQL = _with(f"""
SELECT city, state, {R2('avg(value)')} AS avg_pm25
FROM daily_measurements f JOIN location_dimension d USING (location_id)
WHERE pollutant = 'pm25' GROUP BY city, state HAVING count(*) >= 5
ORDER BY avg_pm25 DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 1""")

PM25_BY_STATE_SQL = _with(f"""
SELECT state, {R2('avg(value)')} AS avg_pm25, {R2('min(value)')} AS min_pm25, {R2('max(value)')} AS max_pm25,
  count(DISTINCT location_id) AS station_count
FROM daily_measurements f JOIN location_dimension d USING (location_id)
WHERE pollutant = 'pm25' AND state IS NOT NULL AND state <> 'Unknown'
GROUP BY state ORDER BY avg_pm25 DESC""")

POLLUTANT_TRENDS_SQL = _with(f"""
SELECT pollutant_display, year, month, month_name, {R2('avg(value)')} AS avg_value, count(*) AS reading_count
FROM daily_measurements GROUP BY ALL ORDER BY pollutant_display, year, month""")

DAILY_AVERAGES_SQL = _with(f"""
SELECT measurement_date, pollutant_display, {R2('avg(value)')} AS daily_avg_value,
  count(DISTINCT location_id) AS reporting_stations
FROM daily_measurements GROUP BY ALL ORDER BY measurement_date DESC, pollutant_display""")

MONTHLY_AVERAGES_SQL = _with(f"""
SELECT year, month, month_name, pollutant_display, {R2('avg(value)')} AS monthly_avg_value,
  count(DISTINCT location_id) AS reporting_stations
FROM daily_measurements GROUP BY ALL ORDER BY year, month, pollutant_display""")

TOP_POLLUTED_LOCATIONS_SQL = _with(f"""
SELECT location_name, city, state, pollutant_display, {R2('avg(value)')} AS avg_value,
  {R2('max(value)')} AS peak_value, count(*) AS reading_count
FROM daily_measurements f JOIN location_dimension d USING (location_id)
GROUP BY location_name, city, state, pollutant_display HAVING count(*) >= 5
ORDER BY avg_value DESC, location_name ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
  pollutant_display ASC NULLS LAST LIMIT 25""")

NATIONAL_AVG_PM25_SQL = _with(
    f"SELECT {R2('avg(value)')} AS national_avg_pm25 FROM daily_measurements WHERE pollutant = 'pm25'")
NATIONAL_AVG_PM10_SQL = _with(
    f"SELECT {R2('avg(value)')} AS national_avg_pm10 FROM daily_measurements WHERE pollutant = 'pm10'")
TOTAL_STATIONS_SQL = _with("SELECT count(DISTINCT location_id) AS total_stations FROM location_dimension")
DATE_RANGE_SQL = _with(
    "SELECT min(measurement_date) AS earliest_date, max(measurement_date) AS latest_date FROM daily_measurements")

CITY_MONTHLY_SUMMARY_SQL = _with(f"""
SELECT city, state, pollutant_display, year, month, month_name, {R2('avg(value)')} AS avg_value,
  {R2('max(value)')} AS max_value, count(*) AS reading_count
FROM daily_measurements f JOIN location_dimension d USING (location_id) GROUP BY ALL""")

STATE_RANKING_SQL = _with(f"""
SELECT state, pollutant_display, {R2('avg(value)')} AS avg_value,
  rank() OVER (PARTITION BY pollutant_display ORDER BY TRY_CAST(avg(value) AS DECIMAL(38,9)) DESC) AS pollution_rank
FROM daily_measurements f JOIN location_dimension d USING (location_id)
WHERE state IS NOT NULL AND state <> 'Unknown' GROUP BY state, pollutant_display""")

CITY_RANKING_SQL = _with(f"""
SELECT city, state, pollutant_display, {R2('avg(value)')} AS avg_value,
  rank() OVER (PARTITION BY pollutant_display ORDER BY TRY_CAST(avg(value) AS DECIMAL(38,9)) DESC) AS city_rank,
  count(*) AS reading_count
FROM daily_measurements f JOIN location_dimension d USING (location_id) GROUP BY city, state, pollutant_display""")
