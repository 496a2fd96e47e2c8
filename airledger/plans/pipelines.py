"""Multi-step jobs with side outputs, and the restartable nightly refresh.

Each job lands what it reads, writes its extracts, and returns its main
result. Outputs go below a folder the caller names (on a cluster, a folder
below the shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import cleaning, pages, states
from airledger.operators.cleaning import TRANSFORM_COLUMNS
from airledger.plans import warehouse
from airledger.sources import fs
from airledger.sources.tables import read_table, write_csv, write_json_lines

ANSWER_COLUMNS = ["lat_key", "lon_key", "state", "resolved_at"]


def extract_stations(spark: SparkSession, station_pages: DataFrame, out_dir: str) -> DataFrame:
    """Land raw station payloads, write the flat CSV extract (nothing when empty), return the rows."""
    write_json_lines(pages.successful(station_pages).select("page_id", "request_key", "page", "body"),
                     f"{out_dir}/raw_station_pages")
    rows = pages.station_rows(station_pages)
    if not rows.isEmpty():
        write_csv(rows, f"{out_dir}/stations_csv")
    return rows


def extract_sensors(spark: SparkSession, sensor_pages: DataFrame, out_dir: str,
                    skip: Sequence[int] = ()) -> DataFrame:
    """Write the failed-stations list, land raw sensor payloads with their station, write the sensor CSV."""
    pages.failed_stations(sensor_pages, skip).write.mode("overwrite").parquet(f"{out_dir}/failed_stations")
    write_json_lines(pages.successful(sensor_pages).select("page_id", "request_key", "page", "body"),
                     f"{out_dir}/raw_sensor_pages")
    rows = pages.sensor_rows(sensor_pages, skip)
    write_csv(rows, f"{out_dir}/sensors_csv")
    return rows


def extract_readings(spark: SparkSession, reading_pages: DataFrame, out_dir: str,
                     max_pages: int | None = None) -> DataFrame:
    """Land raw reading rows before deduplication, then write the deduplicated extract as CSV."""
    raw_path = f"{out_dir}/raw_readings"
    write_json_lines(pages.reading_rows(reading_pages, max_pages), raw_path)
    landed = spark.read.schema(
        "sensor_id bigint, parameter string, units string, value double, datetime_utc string, "
        "datetime_local string, coverage double").json(raw_path)
    rows = landed.dropDuplicates(pages.READING_COLUMNS)
    write_csv(rows.orderBy(F.asc_nulls_last("datetime_utc")), f"{out_dir}/readings_csv")
    return rows


def assign_states(spark: SparkSession, stations: DataFrame, rules: DataFrame, cache: DataFrame,
                  boundaries: DataFrame, out_dir: str, answers_path: str | None = None) -> DataFrame:
    """Assign states, write the stations-with-state CSV and the per-state station counts.

    ``answers_path`` names a table that outlives the run: points found there need no
    boundary lookup, and what this run looks up is added. Begin a new one when the
    boundaries change.
    """
    if answers_path and fs.exists(spark, answers_path):
        cache = cache.select(*ANSWER_COLUMNS).unionByName(spark.read.parquet(answers_path))
    assigned = states.assign_states(stations, rules, cache, boundaries)
    path = f"{out_dir}/stations_with_state"
    assigned.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    write_csv(written.orderBy("line_no"), f"{out_dir}/stations_with_state_csv")
    states.state_counts(written).write.mode("overwrite").parquet(f"{out_dir}/state_counts")
    if answers_path:
        states.new_answers(written).write.mode("append").parquet(answers_path)
    return written


def transform(spark: SparkSession, stations: DataFrame, readings: DataFrame, out_dir: str) -> DataFrame:
    """Write the 21-column cleaned set as Parquet and compressed CSV, and the stage audit; return the written set.

    The readings are cleaned once: the audit counts are collected during the first
    write, and the CSV is exported from it.
    """
    observed = cleaning.ObservedTransform(stations, readings)
    observed.result.select(*TRANSFORM_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    write_csv(cleaned, f"{out_dir}/cleaned_csv", compression="gzip")
    observed.audit().write.mode("overwrite").parquet(f"{out_dir}/stage_counts")
    return cleaned


# --- Nightly refresh -------------------------------------------------------------------------

class StageRunner:
    """Runs named stages once: a stage whose marker exists is skipped on restart.

    A stage writes all its outputs (each a committed Spark write that a rerun
    overwrites) and only then its marker, so a stop at any point leaves either
    a finished stage or one that is redone from scratch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ran: list[str] = []

    def marker(self, name: str) -> str:
        return f"{self.root}/_stages/{name}.done"

    def run(self, name: str, body: Callable[[], None]) -> None:
        if fs.exists(self.spark, self.marker(name)):
            return
        body()
        fs.write_text(self.spark, self.marker(name), name)
        self.ran.append(name)


def nightly_refresh(spark: SparkSession, tables_dir: str, root: str,
                    stop_after: str | None = None, answers_path: str | None = None) -> DataFrame:
    """Pages and landed extracts through state assignment, cleaning, the star load and the fresh merge.

    Restarting with the same ``root`` skips finished stages. ``stop_after``
    ends the run after the named stage (used to exercise restarts). With
    ``answers_path``, boundary lookups are remembered from night to night.
    """
    run = StageRunner(spark, root)

    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    order = ["extract_stations", "extract_sensors", "extract_readings", "assign_states",
             "stage_counts", "star", "merge_fresh"]
    out = {name: f"{root}/{name}" for name in order}

    def extract_stations_stage() -> None:
        extract_stations(spark, t("station_pages"), out["extract_stations"])

    def extract_sensors_stage() -> None:
        extract_sensors(spark, t("sensor_pages"), out["extract_sensors"])

    def extract_readings_stage() -> None:
        rows = extract_readings(spark, t("reading_pages"), out["extract_readings"])
        rows.write.mode("overwrite").parquet(f"{out['extract_readings']}/fresh_readings")

    def assign_stage() -> None:
        assign_states(spark, t("stations"), t("keyword_rules"), t("geocode_cache"), t("boundaries"),
                      out["assign_states"], answers_path)

    def stations_with_state() -> DataFrame:
        return spark.read.parquet(f"{out['assign_states']}/stations_with_state")

    def counts_stage() -> None:
        cleaning.stage_counts(stations_with_state(), t("readings")).write.mode("overwrite").parquet(
            out["stage_counts"])

    def star_stage() -> None:
        warehouse.build_star_schema(spark, stations_with_state(), t("readings"), out["star"])

    def merge_stage() -> None:
        fresh = spark.read.parquet(f"{out['extract_readings']}/fresh_readings")
        incoming = warehouse.facts_from_fetched(fresh, stations_with_state())
        warehouse.upsert_daily_facts(spark, f"{out['star']}/measurements", incoming)

    bodies = {"extract_stations": extract_stations_stage, "extract_sensors": extract_sensors_stage,
              "extract_readings": extract_readings_stage, "assign_states": assign_stage,
              "stage_counts": counts_stage, "star": star_stage, "merge_fresh": merge_stage}
    for name in order:
        run.run(name, bodies[name])
        if stop_after == name:
            break
    if not fs.exists(spark, run.marker("star")):
        return spark.createDataFrame([], warehouse.FACT_SCHEMA)
    return warehouse.read_facts(spark, f"{out['star']}/measurements")
