"""Looking into landed files before they are loaded: CSV extracts and raw JSON dumps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import to_number
from airledger.operators import pages
from airledger.sources.raw import LANDED_READING_SCHEMA, read_dumped_items, read_dumped_lists
from airledger.sources.tables import read_landed_csv, write_csv


def profile_columns(extract: DataFrame) -> DataFrame:
    """Per text column: rows, missing, numeric and distinct values, and the longest text.

    Equal cells are counted before the shuffle, so a value that fills a column
    is a single row from then on. An extract without rows has zeros.
    """
    cells = extract.unpivot([], extract.columns, "column_name", "cell").groupBy("column_name", "cell").agg(
        F.count(F.lit(1)).alias("n"))
    none = extract.sparkSession.createDataFrame([(c, None, 0) for c in extract.columns],
                                                "column_name string, cell string, n long")
    present = F.col("cell").isNotNull()
    return cells.unionByName(none).groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing"),
        F.sum(F.when(to_number("cell").isNotNull(), F.col("n")).otherwise(0)).alias("numeric"),
        F.count("cell").alias("distinct_values"),
        F.max(F.length("cell")).alias("max_length"))


def profile_csv_extracts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Profile of every column of the landed CSV extracts, given as name and path."""
    return reduce(DataFrame.unionByName, [
        profile_columns(read_landed_csv(spark, path)).select(F.lit(name).alias("extract_name"), "*")
        for name, path in paths.items()])


def reconcile_raw_dumps(spark: SparkSession, stations: str, sensors: str, readings: str, out_dir: str) -> DataFrame:
    """Rebuild the CSV extracts from three raw dumps, and compare the dumps sensor by sensor.

    ``stations`` is a dumped array of stations, ``sensors`` maps station ids to
    arrays of sensors, and ``readings`` is an array of flat reading rows. Returns for
    each sensor id in any of them by how many stations it is listed, under how many
    keys it is described, and its readings with their first and last time.
    """
    station_rows = pages.flatten_stations(read_dumped_items(spark, stations, pages.STATION_ITEM).select(F.col("item").alias("s")))
    described = read_dumped_lists(spark, sensors, pages.SENSOR_ITEM).select(
        "key", F.col("key").try_cast("bigint").alias("_station"), "pos", F.col("item").alias("s"))
    reading_rows = read_dumped_items(spark, readings, f"struct<{LANDED_READING_SCHEMA}>").select("item.*")

    write_csv(station_rows, f"{out_dir}/stations_csv")
    write_csv(pages.first_per_sensor(described, "_station", "key", "pos"), f"{out_dir}/sensors_csv")
    write_csv(reading_rows.dropDuplicates(pages.READING_COLUMNS), f"{out_dir}/readings_csv")

    counts = [
        station_rows.select("location_id", F.explode("sensor_ids").alias("sensor_id"))
        .groupBy("sensor_id").agg(F.count_distinct("location_id").alias("listed_by")),
        described.groupBy(F.col("s.id").alias("sensor_id")).agg(F.count_distinct("key").alias("described_by")),
        reading_rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), F.min("datetime_utc").alias("first_utc"),
                                              F.max("datetime_utc").alias("last_utc")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return together.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("listed_by", "described_by", "readings")],
        F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"))
