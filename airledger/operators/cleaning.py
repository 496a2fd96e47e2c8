"""Cleaning of landed stations and readings, the sensor map and the enriched reading set.

Readings are the big, skewed table (one sensor may carry a large share of
all rows). Every step here is either narrow, a hash aggregate (deduplication by whole
readings, first line per station), or a join whose small side is broadcast
after a size check, so no step gathers a hot sensor into one task.
"""

from __future__ import annotations

import threading
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airledger.functions import (
    calendar_columns,
    digit_tokens,
    parse_local,
    parse_utc,
    pollutant_code,
    to_number,
    ustrip,
)
from airledger.functions.scalars import sql_local, sql_number, sql_strip, sql_utc
from airledger.sources.tables import READING_COLUMNS

STATION_TEXT_FIELDS = ["location_name", "locality", "country_name", "provider_name", "timezone"]

CLEAN_STATION_COLUMNS = [
    "location_id", "location_name", "locality", "country_name", "provider_name", "timezone",
    "latitude", "longitude", "state", "sensor_ids", "is_mobile", "is_monitor",
]

TRANSFORM_COLUMNS = [
    "location_id", "location_name", "locality", "state", "country_name", "latitude", "longitude",
    "sensor_id", "parameter", "units", "value", "coverage", "datetime_utc", "datetime_local",
    "year", "month", "month_name", "day", "day_name", "hour", "is_weekend",
]


# --- Stations ---------------------------------------------------------------

def first_line_per_station(stations: DataFrame) -> DataFrame:
    """The landed line with the smallest ``line_no`` for each ``location_id``.

    ``min_by`` over a struct is a partial aggregate, so duplicates collapse
    map-side before the shuffle.
    """
    others = [c for c in stations.columns if c != "location_id"]
    return (stations.groupBy("location_id")
            .agg(F.min_by(F.struct(*others), F.col("line_no")).alias("_first"))
            .select("location_id", "_first.*"))


def clean_stations(stations: DataFrame) -> DataFrame:
    """One cleaned row per station: first line, filled and stripped text, parsed coordinates."""
    first = first_line_per_station(stations)
    return first.select(
        "location_id",
        *[ustrip(F.coalesce(F.col(c), F.lit("Unknown"))).alias(c) for c in STATION_TEXT_FIELDS],
        to_number("latitude").alias("latitude"),
        to_number("longitude").alias("longitude"),
        "state", "sensor_ids", "is_mobile", "is_monitor",
    ).select(*CLEAN_STATION_COLUMNS)


def sensor_map(cleaned_stations: DataFrame) -> DataFrame:
    """(sensor_id, location_id) for every valid id token listed by a cleaned station.

    Not deduplicated: an id listed twice gives two rows, as the joins expect.
    """
    return (cleaned_stations.where(F.col("sensor_ids").isNotNull())
            .select(F.explode(digit_tokens("sensor_ids")).alias("sensor_id"), "location_id"))


def sensor_map_stats(smap: DataFrame) -> DataFrame:
    """Rows, distinct stations and distinct sensors of the sensor map."""
    return smap.agg(
        F.count(F.lit(1)).alias("map_rows"),
        F.count_distinct("location_id").alias("stations"),
        F.count_distinct("sensor_id").alias("sensors"),
    )


def shared_sensors(smap: DataFrame) -> DataFrame:
    """Sensors listed under two or more distinct stations."""
    return (smap.groupBy("sensor_id")
            .agg(F.count_distinct("location_id").alias("stations"),
                 F.array_sort(F.collect_set("location_id")).alias("location_ids"),
                 F.count(F.lit(1)).alias("map_rows"))
            .where(F.col("stations") >= 2))


def station_ids_to_fetch(stations: DataFrame) -> DataFrame:
    """Distinct non-null station ids, to request sensors for."""
    return stations.select("location_id").where(F.col("location_id").isNotNull()).distinct()


def sensor_ids_to_fetch(stations: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct valid sensor ids named by any station line, smallest first.

    With ``n`` only the n smallest are kept (a top-k, planned as
    TakeOrderedAndProject).
    """
    ids = (stations.where(F.col("sensor_ids").isNotNull())
           .select(F.explode(digit_tokens("sensor_ids")).alias("sensor_id"))
           .distinct())
    ordered = ids.orderBy("sensor_id")
    return ordered.limit(n) if n is not None else ordered


# --- Readings ---------------------------------------------------------------

# With the share, copies of a reading are in one partition.
_COPY_KEY = ["_share", *READING_COLUMNS]

# Looking for copies holds about half a kilobyte for each reading of a partition.
_READINGS_PER_PARTITION = 500_000


def copies_together(readings: DataFrame) -> DataFrame:
    """Landed readings with those of one sensor and day in the same partition, named by ``_share``.

    Grouping by ``_share`` and whole readings then needs no other shuffle. Most readings
    are landed once, so looking for copies before the shuffle would only hold nearly all
    rows of a task in memory, and a task can read millions of them from a compressed file.
    Daily sums taken later find most of their readings in one place. The number of
    partitions is given, since Spark would otherwise join them to larger ones, and grows
    with the readings, so that the memory of a task does not.
    """
    day = F.substring(F.coalesce("datetime_local", "datetime_utc"), 1, 10)
    n = max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            readings.count() // _READINGS_PER_PARTITION + 1)
    return readings.withColumn("_share", F.xxhash64("sensor_id", day)).repartition(n, "_share")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct landed reading (seven text columns, nulls equal)."""
    return (copies_together(readings).groupBy(*_COPY_KEY)
            .agg(F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("copies")).drop("_share"))


def parse_readings(distinct_readings: DataFrame) -> DataFrame:
    """Parse numbers and times of landed reading text; the row count is unchanged."""
    return distinct_readings.select(
        "sensor_id", "parameter", "units",
        to_number("value").alias("value"),
        parse_utc("datetime_utc").alias("datetime_utc"),
        parse_local("datetime_local").alias("datetime_local"),
        to_number("coverage").alias("coverage"),
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop exact repeats, parse, and drop readings without a numeric value.

    Only the landed columns are shuffled. Whether a row has a number depends only on
    its text, so Spark drops valueless rows before the shuffle.
    """
    distinct = copies_together(readings.select(*READING_COLUMNS)).distinct()
    return parse_readings(distinct.where(to_number("value").isNotNull()))


def readings_in_window(cleaned: DataFrame, lo: str = "2024-01-01T00:00:00Z",
                       hi: str = "2024-12-31T23:59:59Z") -> DataFrame:
    """Cleaned readings whose UTC time lies in [lo, hi] (both inclusive)."""
    return cleaned.where(F.col("datetime_utc").between(parse_utc(F.lit(lo)), parse_utc(F.lit(hi))))


def readings_with_station(cleaned: DataFrame, smap: DataFrame) -> DataFrame:
    """Left join of cleaned readings to the sensor map; orphans keep a NULL station.

    The map is per station and small next to the readings. Spark broadcasts it
    when its size estimate, or at run time its measured size, is under the
    broadcast threshold, which also keeps a hot sensor out of any shuffle;
    beyond that it plans a sort-merge join whose skewed partitions adaptive
    execution splits.
    """
    return cleaned.join(smap, "sensor_id", "left")


def reading_calendar(cleaned: DataFrame) -> DataFrame:
    """Local calendar features of each cleaned reading."""
    cal = calendar_columns("datetime_local")
    return cleaned.select(
        "sensor_id", "datetime_local", "value",
        *[cal[c].alias(c) for c in ["year", "month", "day", "hour", "month_name", "day_name", "is_weekend"]],
    )


def enrich_readings(joined: DataFrame, cleaned_st: DataFrame) -> DataFrame:
    """Attach station attributes and calendar features: the 21-column reading set."""
    station_attrs = cleaned_st.select(
        "location_id", "location_name", "locality", "state", "country_name", "latitude", "longitude")
    cal = calendar_columns("datetime_local")
    return (joined.join(station_attrs, "location_id", "left")
            .select(*[cal[c].alias(c) if c in cal else F.col(c) for c in TRANSFORM_COLUMNS]))


def transform_readings(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Stations and readings to the cleaned, enriched reading set."""
    cst = clean_stations(stations)
    joined = readings_with_station(clean_readings(readings), sensor_map(cst))
    return enrich_readings(joined, cst)


def _stages(totals: DataFrame) -> DataFrame:
    """One row per column of a one-row table of counts."""
    return totals.unpivot([], totals.columns, "stage", "row_count")


def stage_counts(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Row counts after each cleaning and joining stage, as one small table.

    The readings are scanned once and summed up by sensor. What the joins make of
    them follows from how often the sensor map lists each sensor, since a station
    has one cleaned row.
    """
    cleaned = clean_stations(stations)
    listed = sensor_map(cleaned).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("location_id").alias("_stations"))
    per_sensor = (copies_together(readings).groupBy(*_COPY_KEY).agg(F.count(F.lit(1)).alias("_copies"))
                  .groupBy("sensor_id").agg(F.sum("_copies").alias("_landed"), F.count(F.lit(1)).alias("_distinct"),
                                            F.count(to_number("value")).alias("_valued")))
    joined = F.col("_valued") * F.coalesce("_rows", F.lit(1))

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0))

    counts = [
        stations.agg(F.count(F.lit(1)).alias("stations_landed")),
        cleaned.agg(F.count(F.lit(1)).alias("stations_clean"),
                    total(F.size(F.coalesce(digit_tokens("sensor_ids"), F.array()))).alias("sensor_map")),
        per_sensor.join(listed, "sensor_id", "left").agg(
            total(F.col("_landed")).alias("readings_landed"), total(F.col("_distinct")).alias("readings_distinct"),
            total(F.col("_valued")).alias("readings_valued"), total(joined).alias("readings_joined"),
            total(joined - F.col("_valued") * F.coalesce("_stations", F.lit(0))).alias("readings_orphan"),
            total(joined).alias("readings_final")),
    ]
    return reduce(DataFrame.unionByName, map(_stages, counts))


class ObservedTransform:
    """The enriched reading set with row counts collected while it is written.

    ``result`` carries ``observe`` metrics at each stage; after one action on
    it (for example the extract write), ``audit()`` returns the same table as
    ``stage_counts`` without a second pass over the readings. Only the count
    of distinct readings without a number needs a small extra job, because
    those rows are dropped before repeats are removed. If a metric did not
    arrive, the audit falls back to ``stage_counts``.
    """

    STAGES = ["stations_landed", "stations_clean", "sensor_map", "readings_landed", "readings_valued",
              "readings_final"]

    def __init__(self, stations: DataFrame, readings: DataFrame):
        self._stations, self._readings = stations, readings
        tag = uuid.uuid4().hex[:8]
        self._obs = {stage: Observation(f"{stage}_{tag}") for stage in self.STAGES}
        self._joined_obs = Observation(f"readings_joined_{tag}")

        def watch(df: DataFrame, stage: str) -> DataFrame:
            return df.observe(self._obs[stage], F.count(F.lit(1)).alias("n"))

        cst = watch(clean_stations(watch(stations, "stations_landed")), "stations_clean")
        smap = watch(sensor_map(cst), "sensor_map")
        valued = watch(clean_readings(watch(readings, "readings_landed")), "readings_valued")
        joined = readings_with_station(valued, smap).observe(
            self._joined_obs, F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("location_id").isNull(), F.lit(1))).alias("orphans"))
        self.result = watch(enrich_readings(joined, cst), "readings_final")

    def _metrics(self, timeout: float) -> dict | None:
        found: dict = {}

        def collect() -> None:
            for stage, o in self._obs.items():
                found[stage] = o.get["n"]
            found["_joined"] = self._joined_obs.get

        worker = threading.Thread(target=collect, daemon=True)
        worker.start()
        worker.join(timeout)
        return None if worker.is_alive() else found

    def audit(self, timeout: float = 60.0) -> DataFrame:
        spark = self._readings.sparkSession
        m = self._metrics(timeout)
        if m is None:
            return stage_counts(self._stations, self._readings)
        valueless = (self._readings.where(to_number("value").isNull())
                     .select(*READING_COLUMNS).distinct().count())
        rows = [
            ("stations_landed", m["stations_landed"]), ("stations_clean", m["stations_clean"]),
            ("sensor_map", m["sensor_map"]), ("readings_landed", m["readings_landed"]),
            ("readings_distinct", m["readings_valued"] + valueless), ("readings_valued", m["readings_valued"]),
            ("readings_joined", m["_joined"]["n"]), ("readings_orphan", m["_joined"]["orphans"]),
            ("readings_final", m["readings_final"]),
        ]
        return spark.createDataFrame([(k, int(v)) for k, v in rows], "stage string, row_count bigint")


def orphan_readings(cleaned: DataFrame, smap: DataFrame) -> DataFrame:
    """Sensors of cleaned readings that no station lists, with volume and time span."""
    known = smap.select("sensor_id").distinct()
    return (cleaned.join(known, "sensor_id", "left_anti")
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("datetime_utc").alias("first_utc"),
                 F.max("datetime_utc").alias("last_utc")))


def units_conflicts(cleaned: DataFrame) -> DataFrame:
    """Pollutants reported in two or more units, with the volume of each unit."""
    per_unit = (cleaned.where(F.col("parameter").isNotNull() & F.col("units").isNotNull())
                .select(pollutant_code("parameter").alias("pollutant"), "units", "sensor_id")
                .groupBy("pollutant", "units")
                .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("sensor_id").alias("sensors")))
    multi = (per_unit.groupBy("pollutant").agg(F.count(F.lit(1)).alias("_n_units"))
             .where(F.col("_n_units") >= 2).select("pollutant"))
    return per_unit.join(multi, "pollutant", "left_semi")


def latest_reading_per_sensor(cleaned: DataFrame) -> DataFrame:
    """Each sensor's first and latest reading time, the largest value at the latest time, and volume.

    ``max(struct(time, value))`` picks the latest time and, among readings at
    that time, the largest value in one partial aggregate.
    """
    timed = cleaned.where(F.col("datetime_utc").isNotNull())
    return (timed.groupBy("sensor_id")
            .agg(F.min("datetime_utc").alias("first_utc"),
                 F.max(F.struct("datetime_utc", "value")).alias("_last"),
                 F.count(F.lit(1)).alias("readings"))
            .select("sensor_id", "first_utc",
                    F.col("_last.datetime_utc").alias("last_utc"),
                    F.col("_last.value").alias("last_value"), "readings"))


def late_readings(readings: DataFrame, lateness_hours: float = 48.0) -> DataFrame:
    """Distinct readings that land more than ``lateness_hours`` after their time, or have no time."""
    distinct = dedupe_readings(readings)
    utc = parse_utc("datetime_utc")
    delay = (F.unix_micros("first_landed_at") - F.unix_micros(utc)) / F.lit(3_600_000_000.0)
    flagged = distinct.select(
        "sensor_id", "value", "datetime_utc", F.col("first_landed_at").alias("landed_at"),
        F.when(utc.isNull(), F.lit("no_time")).otherwise(F.lit("late")).alias("reason"),
        F.when(utc.isNotNull(), delay).alias("delay_hours"),
    )
    return flagged.where((F.col("reason") == "no_time") | (F.col("delay_hours") > F.lit(lateness_hours)))


# --- The same chain in DuckDB SQL, for oracle tests. ------------------------

def _sql_text_fields() -> str:
    return ",\n    ".join(
        f"{sql_strip(f'coalesce({c}, ' + repr('Unknown') + ')')} AS {c}" for c in STATION_TEXT_FIELDS)


CLEAN_STATIONS_CTE = f"""
clean_stations AS (
  SELECT location_id,
    {_sql_text_fields()},
    {sql_number('latitude')} AS latitude,
    {sql_number('longitude')} AS longitude,
    state, sensor_ids, is_mobile, is_monitor
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY line_no) AS rn__ FROM stations)
  WHERE rn__ = 1
)"""

SENSOR_MAP_CTE = f"""
sensor_tokens AS (
  SELECT location_id, {sql_strip('tok')} AS tok
  FROM (SELECT location_id, unnest(string_split(sensor_ids, ';')) AS tok
        FROM clean_stations WHERE sensor_ids IS NOT NULL)
),
sensor_map AS (
  SELECT TRY_CAST(tok AS BIGINT) AS sensor_id, location_id FROM sensor_tokens
  WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
)"""

def clean_readings_cte(source: str = "readings") -> str:
    """DuckDB CTEs ending in ``clean_readings``, reading landed rows from ``source``."""
    return f"""
distinct_readings AS (
  SELECT DISTINCT sensor_id, parameter, units, value, datetime_utc, datetime_local, coverage FROM {source}
),
parsed_readings AS (
  SELECT sensor_id, parameter, units, {sql_number('value')} AS value,
    {sql_utc('datetime_utc')} AS datetime_utc, {sql_local('datetime_local')} AS datetime_local,
    {sql_number('coverage')} AS coverage
  FROM distinct_readings
),
clean_readings AS (SELECT * FROM parsed_readings WHERE value IS NOT NULL)"""


CLEAN_READINGS_CTE = clean_readings_cte()

def transform_cte(source: str = "readings") -> str:
    """DuckDB CTEs ending in ``transform_readings`` over landed rows from ``source``."""
    return f"""{CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE},{clean_readings_cte(source)},
readings_with_station AS (
  SELECT r.*, m.location_id FROM clean_readings r LEFT JOIN sensor_map m ON r.sensor_id = m.sensor_id
),
transform_readings AS (
  SELECT w.location_id, s.location_name, s.locality, s.state, s.country_name, s.latitude, s.longitude,
    w.sensor_id, w.parameter, w.units, w.value, w.coverage, w.datetime_utc, w.datetime_local,
    year(w.datetime_local)::INTEGER AS year, month(w.datetime_local)::INTEGER AS month,
    strftime(w.datetime_local, '%B') AS month_name, day(w.datetime_local)::INTEGER AS day,
    strftime(w.datetime_local, '%A') AS day_name, hour(w.datetime_local)::INTEGER AS hour,
    CASE WHEN dayofweek(w.datetime_local) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM readings_with_station w LEFT JOIN clean_stations s ON w.location_id = s.location_id
)"""


TRANSFORM_CTE = transform_cte()

CLEAN_STATIONS_SQL = f"WITH {CLEAN_STATIONS_CTE}\nSELECT * FROM clean_stations"
SENSOR_MAP_SQL = f"WITH {CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE}\nSELECT sensor_id, location_id FROM sensor_map"
SENSOR_MAP_STATS_SQL = (f"WITH {CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE}\nSELECT count(*) AS map_rows, "
                        "count(DISTINCT location_id) AS stations, count(DISTINCT sensor_id) AS sensors FROM sensor_map")
SHARED_SENSORS_SQL = (f"WITH {CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE}\nSELECT sensor_id, count(DISTINCT location_id) AS stations, "
                      "list_sort(list_distinct(list(location_id))) AS location_ids, count(*) AS map_rows "
                      "FROM sensor_map GROUP BY sensor_id HAVING count(DISTINCT location_id) >= 2")
STATION_IDS_TO_FETCH_SQL = "SELECT DISTINCT location_id FROM stations WHERE location_id IS NOT NULL"
SENSOR_IDS_TO_FETCH_SQL = f"""
WITH toks AS (SELECT {sql_strip('tok')} AS tok
              FROM (SELECT unnest(string_split(sensor_ids, ';')) AS tok FROM stations WHERE sensor_ids IS NOT NULL))
SELECT DISTINCT TRY_CAST(tok AS BIGINT) AS sensor_id FROM toks
WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL ORDER BY sensor_id"""
CLEAN_READINGS_SQL = f"WITH {CLEAN_READINGS_CTE}\nSELECT * FROM clean_readings"
DEDUPE_READINGS_SQL = """
SELECT sensor_id, parameter, units, value, datetime_utc, datetime_local, coverage,
  min(landed_at) AS first_landed_at, count(*) AS copies
FROM readings GROUP BY ALL"""
READINGS_IN_WINDOW_SQL = (f"WITH {CLEAN_READINGS_CTE}\nSELECT * FROM clean_readings WHERE datetime_utc "
                          "BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 23:59:59+00'")
READINGS_WITH_STATION_SQL = (f"WITH {CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE},{CLEAN_READINGS_CTE}\n"
                             "SELECT r.*, m.location_id FROM clean_readings r LEFT JOIN sensor_map m ON r.sensor_id = m.sensor_id")
READING_CALENDAR_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT sensor_id, datetime_local, value, year(datetime_local)::INTEGER AS year, month(datetime_local)::INTEGER AS month,
  day(datetime_local)::INTEGER AS day, hour(datetime_local)::INTEGER AS hour, strftime(datetime_local, '%B') AS month_name,
  strftime(datetime_local, '%A') AS day_name, CASE WHEN dayofweek(datetime_local) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM clean_readings"""
TRANSFORM_READINGS_SQL = f"WITH {TRANSFORM_CTE}\nSELECT * FROM transform_readings"
STAGE_COUNTS_SQL = f"""WITH {TRANSFORM_CTE}
SELECT 'stations_landed' AS stage, (SELECT count(*) FROM stations) AS row_count
UNION ALL SELECT 'stations_clean', (SELECT count(*) FROM clean_stations)
UNION ALL SELECT 'sensor_map', (SELECT count(*) FROM sensor_map)
UNION ALL SELECT 'readings_landed', (SELECT count(*) FROM readings)
UNION ALL SELECT 'readings_distinct', (SELECT count(*) FROM distinct_readings)
UNION ALL SELECT 'readings_valued', (SELECT count(*) FROM clean_readings)
UNION ALL SELECT 'readings_joined', (SELECT count(*) FROM readings_with_station)
UNION ALL SELECT 'readings_orphan', (SELECT count(*) FROM readings_with_station WHERE location_id IS NULL)
UNION ALL SELECT 'readings_final', (SELECT count(*) FROM transform_readings)"""
ORPHAN_READINGS_SQL = f"""WITH {CLEAN_STATIONS_CTE},{SENSOR_MAP_CTE},{CLEAN_READINGS_CTE}
SELECT sensor_id, count(*) AS readings, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc
FROM clean_readings WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_map) GROUP BY sensor_id"""
UNITS_CONFLICTS_SQL = f"""WITH {CLEAN_READINGS_CTE},
per_unit AS (
  SELECT lower({sql_strip('parameter')}) AS pollutant, units, count(*) AS readings, count(DISTINCT sensor_id) AS sensors
  FROM clean_readings WHERE parameter IS NOT NULL AND units IS NOT NULL GROUP BY 1, 2)
SELECT * FROM per_unit WHERE pollutant IN (SELECT pollutant FROM per_unit GROUP BY pollutant HAVING count(*) >= 2)"""
LATEST_READING_PER_SENSOR_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT sensor_id, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc,
  max(value) FILTER (WHERE datetime_utc = last_t) AS last_value, count(*) AS readings
FROM (SELECT *, max(datetime_utc) OVER (PARTITION BY sensor_id) AS last_t FROM clean_readings WHERE datetime_utc IS NOT NULL)
GROUP BY sensor_id"""
LATE_READINGS_SQL = f"""
WITH d AS (
  SELECT sensor_id, value, datetime_utc, min(landed_at) AS landed_at, {sql_utc('datetime_utc')} AS t
  FROM readings GROUP BY sensor_id, parameter, units, value, datetime_utc, datetime_local, coverage)
SELECT sensor_id, value, datetime_utc, landed_at,
  CASE WHEN t IS NULL THEN 'no_time' ELSE 'late' END AS reason,
  CASE WHEN t IS NOT NULL THEN (epoch_us(landed_at) - epoch_us(t)) / 3600000000.0 END AS delay_hours
FROM d WHERE t IS NULL OR (epoch_us(landed_at) - epoch_us(t)) / 3600000000.0 > 48"""
