"""Datasets behind the pollution dashboard: header cards, AQI trends, slicers, drill-downs.

All of them run on the daily facts, the station dimension or the enriched
reading set and end in small aggregates. Lookup tables (AQI bands, season
map) are tiny and broadcast or inlined as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import pollutant_code, r2, round_half_away
from airledger.functions.scalars import sql_strip
from airledger.plans.analytics import (
    FACTS_CTE,
    R2,
    star_join,
    air_quality_flat,
)
from airledger.session import broadcast_if_small

DEFAULT_SEASONS: Mapping[int, str] = {
    12: "winter", 1: "winter", 2: "winter",
    3: "summer", 4: "summer", 5: "summer",
    6: "monsoon", 7: "monsoon", 8: "monsoon", 9: "monsoon",
    10: "post_monsoon", 11: "post_monsoon",
}

MATRIX_POLLUTANTS = ("pm25", "pm10", "no2", "so2", "o3", "co")


def kpi_cards(facts: DataFrame, dimension: DataFrame, min_facts: int = 5) -> DataFrame:
    """One always-present row with the headline figures.

    The facts are scanned once: sums by station are joined to the dimension, summed
    up by city, and those make all the figures. A city needs ``min_facts`` PM2.5 facts
    to be the most polluted one.
    """
    names = ("pm25", "pm10")
    value = {p: F.when(F.col("pollutant") == p, F.col("value")) for p in names}
    by_station = facts.where(F.col("pollutant").isin(*names)).groupBy("location_id").agg(
        *[F.sum(value[p]).alias(f"{p}_sum") for p in names], *[F.count(value[p]).alias(f"{p}_n") for p in names])
    sums = [f"{p}_{part}" for p in names for part in ("sum", "n")]
    known = dimension.select("location_id", "city", "state", F.lit(True).alias("known"))
    by_city = by_station.join(known, "location_id", "full").groupBy("known", "city", "state").agg(
        F.count(F.when(F.col("known"), F.col("location_id"))).alias("stations"), *[F.sum(c).alias(c) for c in sums])

    average = r2(F.col("pm25_sum") / F.col("pm25_n"))
    order = F.when(F.col("known") & (F.col("pm25_n") >= min_facts), F.struct(
        -average, F.col("city").isNull(), "city", F.col("state").isNull(), "state"))
    return by_city.agg(
        *[r2(F.try_divide(F.sum(f"{p}_sum"), F.sum(f"{p}_n"))).alias(f"avg_{p}") for p in names],
        F.coalesce(F.sum("stations"), F.lit(0)).alias("total_stations"),
        F.min_by(F.struct("city", "state", average.alias("pm25")), order).alias("worst"),
    ).select("avg_pm25", "avg_pm10", "total_stations", F.col("worst.city").alias("worst_city"),
             F.col("worst.state").alias("worst_state"), F.col("worst.pm25").alias("worst_city_pm25"))


def sub_indices(facts: DataFrame, breakpoints: DataFrame,
                keep: Sequence[str] = ("location_id", "measurement_date")) -> DataFrame:
    """The columns ``keep`` and the pollutant sub-index from the band that ``value`` falls in.

    The band table is a small fixed lookup: it is deduplicated and broadcast,
    and the band test is a range condition on the broadcast hash join.
    """
    bands = broadcast_if_small(breakpoints.dropDuplicates(["pollutant", "c_lo"]).select(
        F.col("pollutant").alias("_bp"), "c_lo", "c_hi", "i_lo", "i_hi"))
    v = F.col("value")
    cond = ((facts["pollutant"] == bands["_bp"]) & (v >= F.col("c_lo"))
            & (F.col("c_hi").isNull() | (v < F.col("c_hi"))))
    index = F.when(F.col("c_hi").isNull(), F.col("i_lo")).otherwise(
        F.col("i_lo") + (v - F.col("c_lo")) * (F.col("i_hi") - F.col("i_lo")) / (F.col("c_hi") - F.col("c_lo")))
    return facts.join(bands, cond, "inner").select(*[facts[c] for c in keep], index.alias("sub_index"))


def station_day_index(facts: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Air-quality index of each station-day: the largest sub-index of its facts."""
    return (sub_indices(facts, breakpoints).groupBy("location_id", "measurement_date")
            .agg(F.max("sub_index").alias("aqi")))


def aqi_trend_daily(facts: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Mean station-day index per date."""
    return (station_day_index(facts, breakpoints).groupBy("measurement_date")
            .agg(r2(F.avg("aqi")).alias("aqi"), F.count(F.lit(1)).alias("stations")))


def aqi_trend_monthly(facts: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Mean station-day index per calendar month."""
    d = F.col("measurement_date")
    return (station_day_index(facts, breakpoints)
            .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(r2(F.avg("aqi")).alias("aqi"), F.count(F.lit(1)).alias("station_days"))
            .select("year", "month",
                    F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
                    "aqi", "station_days"))


def pm_deep_dive(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """PM2.5 and PM10 means, peaks and ratio per city and month."""
    pm = star_join(facts.where(F.col("pollutant").isin("pm25", "pm10")), dimension, "city", "state")
    is25, is10 = F.col("pollutant") == "pm25", F.col("pollutant") == "pm10"
    v = F.col("value")
    grouped = pm.groupBy("city", "state", "year", "month").agg(
        F.avg(F.when(is25, v)).alias("_a25"), F.max(F.when(is25, v)).alias("_m25"),
        F.avg(F.when(is10, v)).alias("_a10"), F.max(F.when(is10, v)).alias("_m10"))
    return grouped.select(
        "city", "state", "year", "month",
        r2("_a25").alias("avg_pm25"), r2("_m25").alias("max_pm25"),
        r2("_a10").alias("avg_pm10"), r2("_m10").alias("max_pm10"),
        r2(F.when(F.col("_a10") != 0, F.col("_a25") / F.col("_a10"))).alias("pm_ratio"))


def pollutant_distribution(facts: DataFrame) -> DataFrame:
    """Fact counts, share, mean, minimum and maximum per pollutant and unit.

    The share needs the grand total; it is summed over the already-aggregated
    rows (one per pollutant and unit), never over the facts themselves.
    """
    grouped = facts.groupBy("pollutant_display", "units").agg(
        F.count(F.lit(1)).alias("facts"), F.avg("value").alias("_avg"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    total = F.sum("facts").over(Window.partitionBy())
    return grouped.select(
        "pollutant_display", "units", "facts",
        r2(F.col("facts") * 100.0 / total).alias("share_pct"),
        r2("_avg").alias("avg_value"), r2("_min").alias("min_value"), r2("_max").alias("max_value"))


def state_pollutant_matrix(facts: DataFrame, dimension: DataFrame,
                           pollutants: Sequence[str] = MATRIX_POLLUTANTS) -> DataFrame:
    """State by pollutant means; the pivot values are given, so no extra pass finds them."""
    pivoted = (star_join(facts, dimension, "state").groupBy("state")
               .pivot("pollutant", list(pollutants)).agg(F.avg("value")))
    return pivoted.select("state", *[r2(F.col(f"`{p}`")).alias(p) for p in pollutants])


def slice_readings(flat: DataFrame, date_from: date | str | None = None, date_to: date | str | None = None,
                   states: Sequence[str] | None = None, cities: Sequence[str] | None = None,
                   pollutant_displays: Sequence[str] | None = None) -> DataFrame:
    """The flat view filtered as the dashboard slicers do; unset slicers do not filter.

    Date bounds also constrain ``year``/``month`` so that a table partitioned
    by them is pruned at the scan.
    """
    out = flat
    if date_from is not None:
        lo = F.to_date(F.lit(str(date_from)))
        out = out.where((F.col("measurement_date") >= lo)
                        & ((F.col("year") > F.year(lo))
                           | ((F.col("year") == F.year(lo)) & (F.col("month") >= F.month(lo)))))
    if date_to is not None:
        hi = F.to_date(F.lit(str(date_to)))
        out = out.where((F.col("measurement_date") <= hi)
                        & ((F.col("year") < F.year(hi))
                           | ((F.col("year") == F.year(hi)) & (F.col("month") <= F.month(hi)))))
    for column, values in (("state", states), ("city", cities), ("pollutant_display", pollutant_displays)):
        if values is not None:
            out = out.where(F.col(column).isin(list(values)) if values else F.lit(False))
    return out


def drill_through(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """State, city and station levels per pollutant, with a pollutant total (level 3)."""
    keys = ["pollutant_display", "state", "city", "location_id"]
    sets = [keys, keys[:3], keys[:2], keys[:1]]
    level = F.grouping("location_id") + F.grouping("city") + F.grouping("state")
    return (star_join(facts, dimension, "state", "city")
            .groupingSets(sets, *keys)
            .agg(level.cast("int").alias("level"), r2(F.avg("value")).alias("avg_value"),
                 F.count(F.lit(1)).alias("reading_count"),
                 F.count_distinct("location_id").alias("stations"))
            .select(*keys, "level", "avg_value", "reading_count", "stations"))


def seasonal_trend(facts: DataFrame, seasons: Mapping[int, str] = DEFAULT_SEASONS) -> DataFrame:
    """Seasonal mean of daily values per pollutant and calendar year."""
    season_map = F.create_map(*[x for m, s in sorted(seasons.items()) for x in (F.lit(m), F.lit(s))])
    return (facts.withColumn("season", season_map[F.col("month")])
            .groupBy("year", "season", "pollutant_display")
            .agg(r2(F.avg("value")).alias("avg_value"), F.count(F.lit(1)).alias("reading_count"),
                 F.count_distinct("month").alias("months")))


def _timed_readings(transformed: DataFrame) -> DataFrame:
    return (transformed.where(F.col("datetime_local").isNotNull() & F.col("parameter").isNotNull())
            .withColumn("pollutant", pollutant_code("parameter")))


def hourly_profile(transformed: DataFrame) -> DataFrame:
    """Mean reading per pollutant and local hour of day."""
    return (_timed_readings(transformed).groupBy("pollutant", "hour")
            .agg(r2(F.avg("value")).alias("avg_value"), F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("location_id").alias("stations")))


def weekday_weekend_contrast(transformed: DataFrame) -> DataFrame:
    """Weekday and weekend mean readings per pollutant and their difference."""
    wk = F.col("is_weekend") == 1
    v = F.col("value")
    g = _timed_readings(transformed).groupBy("pollutant").agg(
        F.avg(F.when(~wk, v)).alias("_wd"), F.avg(F.when(wk, v)).alias("_we"),
        F.count(F.when(~wk, F.lit(1))).alias("weekday_readings"),
        F.count(F.when(wk, F.lit(1))).alias("weekend_readings"))
    return g.select("pollutant", r2("_wd").alias("weekday_avg"), r2("_we").alias("weekend_avg"),
                    r2(F.col("_we") - F.col("_wd")).alias("weekend_minus_weekday"),
                    "weekday_readings", "weekend_readings")


def station_completeness(facts: DataFrame) -> DataFrame:
    """Days reported, month length, completeness and mean coverage per station, pollutant and month."""
    g = facts.groupBy("location_id", "pollutant", "year", "month").agg(
        F.count_distinct("measurement_date").alias("days_reported"),
        F.avg("coverage_percent").alias("_cov"),
        F.count_distinct("sensor_id").alias("sensors"))
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return g.select(
        "location_id", "pollutant", "year", "month", "days_reported",
        days_in_month.alias("days_in_month"),
        r2(F.col("days_reported") * 100.0 / days_in_month).alias("completeness_pct"),
        r2("_cov").alias("avg_coverage"), "sensors")


def exceedance_days(facts: DataFrame, dimension: DataFrame, limit: float = 60.0) -> DataFrame:
    """Station-days and dates above a daily PM2.5 limit, per city."""
    over = F.col("value") > F.lit(limit)
    g = (star_join(facts.where(F.col("pollutant") == "pm25"), dimension, "city", "state")
         .groupBy("city", "state")
         .agg(F.count(F.lit(1)).alias("station_days"),
              F.count(F.when(over, F.lit(1))).alias("exceed_station_days"),
              F.count_distinct(F.when(over, F.col("measurement_date"))).alias("exceed_dates")))
    return g.withColumn("exceed_pct", r2(F.col("exceed_station_days") * 100.0 / F.col("station_days")))


def active_stations(facts: DataFrame, window_days: int = 30) -> DataFrame:
    """Last fact date and recent reporting days per station, relative to the latest fact date.

    The as-of date is one scalar aggregate; it is fetched once and used as
    a literal, so the per-station work stays a single partial aggregate.
    """
    as_of = facts.agg(F.max("measurement_date")).first()[0]
    d = F.col("measurement_date")
    if as_of is None:
        recent = F.lit(None).cast("date")
    else:
        lo = F.date_sub(F.lit(as_of), window_days)
        recent = F.when((d > lo) & (d <= F.lit(as_of)), d)
    return (facts.groupBy("location_id")
            .agg(F.max(d).alias("last_date"), F.count_distinct(recent).alias("recent_days"))
            .withColumn("active", F.col("recent_days") > 0))


def approx_daily_reporting_stations(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily means with an approximate (HyperLogLog++) distinct station count."""
    return (facts.groupBy("measurement_date", "pollutant_display")
            .agg(r2(F.avg("value")).alias("daily_avg_value"),
                 F.approx_count_distinct("location_id", rsd).cast("double").alias("approx_stations")))


def approx_pm25_percentiles(facts: DataFrame, dimension: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 98th percentile of daily PM2.5 per city.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a city with a huge share of facts is not sorted in one task.
    """
    q = F.percentile_approx("value", [0.5, 0.9, 0.98], accuracy)
    g = (star_join(facts.where(F.col("pollutant") == "pm25"), dimension, "city", "state")
         .groupBy("city", "state").agg(F.count(F.lit(1)).alias("facts"), q.alias("_q")))
    return g.select("city", "state", "facts", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p98"))


# --- SQL twins for DuckDB (oracle tests). ---------------------------------

def _with(body: str) -> str:
    return f"WITH {FACTS_CTE}\n{body}"


AIR_QUALITY_FLAT_COLUMNS = ("location_id, location_name, city, state, country, latitude, longitude, sensor_id, "
                            "pollutant, pollutant_display, value, units, min_value, max_value, coverage_percent, "
                            "measurement_date, year, month, month_name, day, weekday")

KPI_CARDS_SQL = _with(f"""
, worst AS (
  SELECT city, state, {R2('avg(value)')} AS avg_pm25
  FROM daily_measurements f JOIN location_dimension d USING (location_id)
  WHERE pollutant = 'pm25' GROUP BY city, state HAVING count(*) >= 5
  ORDER BY avg_pm25 DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 1)
SELECT (SELECT {R2('avg(value)')} FROM daily_measurements WHERE pollutant = 'pm25') AS avg_pm25,
  (SELECT {R2('avg(value)')} FROM daily_measurements WHERE pollutant = 'pm10') AS avg_pm10,
  (SELECT count(DISTINCT location_id) FROM location_dimension) AS total_stations,
  (SELECT city FROM worst) AS worst_city, (SELECT state FROM worst) AS worst_state,
  (SELECT avg_pm25 FROM worst) AS worst_city_pm25""")

_AQI_CTE = f"""
, bands AS (SELECT DISTINCT ON (pollutant, c_lo) * FROM aqi_breakpoints),
sub AS (
  SELECT f.location_id, f.measurement_date,
    CASE WHEN b.c_hi IS NULL THEN b.i_lo
         ELSE b.i_lo + (f.value - b.c_lo) * (b.i_hi - b.i_lo) / (b.c_hi - b.c_lo) END AS sub_index
  FROM daily_measurements f JOIN bands b ON f.pollutant = b.pollutant AND f.value >= b.c_lo
    AND (b.c_hi IS NULL OR f.value < b.c_hi)),
station_day AS (SELECT location_id, measurement_date, max(sub_index) AS aqi FROM sub GROUP BY ALL)"""

AQI_TREND_DAILY_SQL = f"WITH {FACTS_CTE}{_AQI_CTE}\n" + (
    f"SELECT measurement_date, {R2('avg(aqi)')} AS aqi, count(*) AS stations FROM station_day GROUP BY ALL")
AQI_TREND_MONTHLY_SQL = f"WITH {FACTS_CTE}{_AQI_CTE}\n" + (
    f"SELECT year(measurement_date)::INTEGER AS year, month(measurement_date)::INTEGER AS month, "
    f"strftime(min(measurement_date), '%B') AS month_name, {R2('avg(aqi)')} AS aqi, count(*) AS station_days "
    f"FROM station_day GROUP BY 1, 2")

PM_DEEP_DIVE_SQL = _with(f"""
SELECT city, state, year, month,
  {R2("avg(value) FILTER (WHERE pollutant = 'pm25')")} AS avg_pm25, {R2("max(value) FILTER (WHERE pollutant = 'pm25')")} AS max_pm25,
  {R2("avg(value) FILTER (WHERE pollutant = 'pm10')")} AS avg_pm10, {R2("max(value) FILTER (WHERE pollutant = 'pm10')")} AS max_pm10,
  {R2("avg(value) FILTER (WHERE pollutant = 'pm25') / NULLIF(avg(value) FILTER (WHERE pollutant = 'pm10'), 0)")} AS pm_ratio
FROM daily_measurements f JOIN location_dimension d USING (location_id)
WHERE pollutant IN ('pm25', 'pm10') GROUP BY city, state, year, month""")

POLLUTANT_DISTRIBUTION_SQL = _with(f"""
SELECT pollutant_display, units, count(*) AS facts,
  {R2('count(*) * 100.0 / sum(count(*)) OVER ()')} AS share_pct,
  {R2('avg(value)')} AS avg_value, {R2('min(value)')} AS min_value, {R2('max(value)')} AS max_value
FROM daily_measurements GROUP BY pollutant_display, units""")

STATE_POLLUTANT_MATRIX_SQL = _with(
    "SELECT state, " + ", ".join(
        f"{R2(f'avg(value) FILTER (WHERE pollutant = {p!r})')} AS {p}" for p in MATRIX_POLLUTANTS)
    + " FROM daily_measurements f JOIN location_dimension d USING (location_id) GROUP BY state")

DRILL_THROUGH_SQL = _with(f"""
SELECT pollutant_display, state, city, location_id,
  (grouping(location_id) + grouping(city) + grouping(state))::INTEGER AS level,
  {R2('avg(value)')} AS avg_value, count(*) AS reading_count, count(DISTINCT location_id) AS stations
FROM daily_measurements f JOIN location_dimension d USING (location_id)
GROUP BY GROUPING SETS ((pollutant_display, state, city, location_id), (pollutant_display, state, city),
  (pollutant_display, state), (pollutant_display))""")

SEASONAL_TREND_SQL = _with(f"""
SELECT year, CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'summer'
  WHEN month IN (6, 7, 8, 9) THEN 'monsoon' WHEN month IN (10, 11) THEN 'post_monsoon' END AS season,
  pollutant_display, {R2('avg(value)')} AS avg_value, count(*) AS reading_count, count(DISTINCT month) AS months
FROM daily_measurements GROUP BY ALL""")

_TIMED = f"""timed AS (SELECT *, lower({sql_strip('parameter')}) AS pollutant
  FROM transform_readings WHERE datetime_local IS NOT NULL AND parameter IS NOT NULL)"""

HOURLY_PROFILE_SQL = _with(f""", {_TIMED}
SELECT pollutant, hour, {R2('avg(value)')} AS avg_value, count(*) AS readings,
  count(DISTINCT location_id) AS stations FROM timed GROUP BY pollutant, hour""")

WEEKDAY_WEEKEND_CONTRAST_SQL = _with(f""", {_TIMED}
SELECT pollutant, {R2('avg(value) FILTER (WHERE is_weekend = 0)')} AS weekday_avg,
  {R2('avg(value) FILTER (WHERE is_weekend = 1)')} AS weekend_avg,
  {R2('avg(value) FILTER (WHERE is_weekend = 1) - avg(value) FILTER (WHERE is_weekend = 0)')} AS weekend_minus_weekday,
  count(*) FILTER (WHERE is_weekend = 0) AS weekday_readings, count(*) FILTER (WHERE is_weekend = 1) AS weekend_readings
FROM timed GROUP BY pollutant""")

STATION_COMPLETENESS_SQL = _with(f"""
SELECT location_id, pollutant, year, month, count(DISTINCT measurement_date) AS days_reported,
  day(last_day(make_date(year, month, 1)))::INTEGER AS days_in_month,
  {R2('count(DISTINCT measurement_date) * 100.0 / day(last_day(make_date(year, month, 1)))')} AS completeness_pct,
  {R2('avg(coverage_percent)')} AS avg_coverage, count(DISTINCT sensor_id) AS sensors
FROM daily_measurements GROUP BY location_id, pollutant, year, month""")

EXCEEDANCE_DAYS_SQL = _with(f"""
SELECT city, state, count(*) AS station_days, count(*) FILTER (WHERE value > 60) AS exceed_station_days,
  count(DISTINCT measurement_date) FILTER (WHERE value > 60) AS exceed_dates,
  {R2('count(*) FILTER (WHERE value > 60) * 100.0 / count(*)')} AS exceed_pct
FROM daily_measurements f JOIN location_dimension d USING (location_id)
WHERE pollutant = 'pm25' GROUP BY city, state""")

ACTIVE_STATIONS_SQL = _with("""
, ref_date AS (SELECT max(measurement_date) AS d FROM daily_measurements)
SELECT location_id, max(measurement_date) AS last_date,
  count(DISTINCT measurement_date) FILTER (WHERE measurement_date > (SELECT d FROM ref_date) - INTERVAL 30 DAY
    AND measurement_date <= (SELECT d FROM ref_date)) AS recent_days,
  count(DISTINCT measurement_date) FILTER (WHERE measurement_date > (SELECT d FROM ref_date) - INTERVAL 30 DAY
    AND measurement_date <= (SELECT d FROM ref_date)) > 0 AS active
FROM daily_measurements GROUP BY location_id""")

AIR_QUALITY_FLAT_NO_ID_SQL = _with(f"SELECT {AIR_QUALITY_FLAT_COLUMNS} FROM flat")


def reporting_gaps(facts: DataFrame, min_days: int = 1) -> DataFrame:
    """Runs of missing days between consecutive reported dates, per station and pollutant.

    One row per gap of at least ``min_days`` missing days: the last date
    before it, the next reported date and the number of days missing. The
    window holds one row per station, pollutant and date, so its size is
    bounded by the calendar, not by the reading volume.
    """
    days = facts.select("location_id", "pollutant", "measurement_date").distinct()
    w = Window.partitionBy("location_id", "pollutant").orderBy("measurement_date")
    prev = F.lag("measurement_date").over(w)
    gaps = days.select("location_id", "pollutant", prev.alias("last_reported"),
                       F.col("measurement_date").alias("next_reported"))
    missing = F.datediff("next_reported", "last_reported") - 1
    return (gaps.where(F.col("last_reported").isNotNull())
            .withColumn("missing_days", missing.cast("int"))
            .where(F.col("missing_days") >= min_days))


REPORTING_GAPS_SQL = _with("""
, days AS (SELECT DISTINCT location_id, pollutant, measurement_date FROM daily_measurements),
gaps AS (SELECT location_id, pollutant,
           lag(measurement_date) OVER (PARTITION BY location_id, pollutant ORDER BY measurement_date) AS last_reported,
           measurement_date AS next_reported FROM days)
SELECT location_id, pollutant, last_reported, next_reported,
  (datediff('day', last_reported, next_reported) - 1)::INTEGER AS missing_days
FROM gaps WHERE last_reported IS NOT NULL AND datediff('day', last_reported, next_reported) - 1 >= 1""")


def pollutant_correlation(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per city and month, how daily PM2.5 moves with PM10 (dust) and with NO2 (traffic).

    Facts are first averaged per station, date and pollutant and laid side by
    side per station-day (a pivot with given values, so no extra pass), then
    Pearson correlations are aggregated per city and month; ``pairs_*`` count
    the station-days that had both pollutants.
    """
    wanted = ["pm25", "pm10", "no2"]
    station_day = (facts.where(F.col("pollutant").isin(*wanted))
                   .groupBy("location_id", "measurement_date", "year", "month")
                   .pivot("pollutant", wanted).agg(F.avg("value")))
    both10 = F.col("pm25").isNotNull() & F.col("pm10").isNotNull()
    both2 = F.col("pm25").isNotNull() & F.col("no2").isNotNull()
    return (star_join(station_day, dimension, "city", "state")
            .groupBy("city", "state", "year", "month")
            .agg(round_half_away(F.corr("pm25", "pm10"), 4).alias("corr_pm25_pm10"),
                 F.count(F.when(both10, F.lit(1))).alias("pairs_pm10"),
                 round_half_away(F.corr("pm25", "no2"), 4).alias("corr_pm25_no2"),
                 F.count(F.when(both2, F.lit(1))).alias("pairs_no2")))


POLLUTANT_CORRELATION_SQL = _with("""
, sd AS (SELECT location_id, measurement_date, year, month,
           avg(value) FILTER (WHERE pollutant = 'pm25') AS pm25, avg(value) FILTER (WHERE pollutant = 'pm10') AS pm10,
           avg(value) FILTER (WHERE pollutant = 'no2') AS no2
         FROM daily_measurements WHERE pollutant IN ('pm25', 'pm10', 'no2')
         GROUP BY location_id, measurement_date, year, month)
SELECT city, state, year, month, round(TRY_CAST(corr(pm25, pm10) AS DECIMAL(38,9)), 4)::DOUBLE AS corr_pm25_pm10,
  count(*) FILTER (WHERE pm25 IS NOT NULL AND pm10 IS NOT NULL) AS pairs_pm10,
  round(TRY_CAST(corr(pm25, no2) AS DECIMAL(38,9)), 4)::DOUBLE AS corr_pm25_no2,
  count(*) FILTER (WHERE pm25 IS NOT NULL AND no2 IS NOT NULL) AS pairs_no2
FROM sd JOIN location_dimension d USING (location_id) GROUP BY city, state, year, month""")
