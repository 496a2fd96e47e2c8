"""Loading the star schema and the wide reading table, and keeping them correct over reloads.

Tables are Parquet folders. The fact table is partitioned by ``year`` and
``month``, so date slices prune directories. Each file of a month holds a range of
stations, sorted by pollutant, station and date, so that Parquet statistics rule out
most files for one station and most pages for one pollutant.
Changes rewrite only the partitions they touch. What changes, stations included, is
written next to the tables first. Then a small manifest is replaced in a single
step: from there on ``read_facts`` and ``read_dimension`` give the new state, while
the tables themselves are still being brought up to it. A change that was stopped
before that step has no effect; one stopped later is finished by the next.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger.functions import parse_local, parse_utc
from airledger.operators.cleaning import (
    TRANSFORM_COLUMNS,
    clean_readings,
    clean_stations,
    enrich_readings,
    readings_with_station,
    sensor_map,
)
from airledger.operators.rollup import (
    DIMENSION_COLUMNS,
    FACTS_CTE,
    FACT_COLUMNS,
    FACT_KEY,
    daily_measurements,
    location_dimension,
)
from airledger.session import broadcast_if_small
from airledger.sources import fs
from airledger.sources.tables import read_landed_csv, write_csv

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("location_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()), T.StructField("pollutant", T.StringType()),
    T.StructField("pollutant_display", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("units", T.StringType()), T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()), T.StructField("coverage_percent", T.DoubleType()),
    T.StructField("measurement_date", T.DateType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("day", T.IntegerType()), T.StructField("weekday", T.StringType()),
])

DIMENSION_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("location_name", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WIDE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()), T.StructField("locality", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("country_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("sensor_id", T.LongType()), T.StructField("parameter", T.StringType()),
    T.StructField("units", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("coverage", T.DoubleType()), T.StructField("datetime_utc", T.TimestampType()),
    T.StructField("datetime_local", T.TimestampNTZType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("day", T.IntegerType()), T.StructField("day_name", T.StringType()),
    T.StructField("hour", T.IntegerType()), T.StructField("is_weekend", T.BooleanType()),
])

#: Each load of the wide table has 2^49 ids: room for 65,536 tasks, and for 16,384 loads.
LOAD_ID_BITS = 49

PARTITION_COLUMNS = ["year", "month"]

# Declared maximum text lengths of the star schema.
LENGTH_LIMITS = {
    "locations": {"location_name": 255, "city": 150, "state": 100, "country": 100},
    "measurements": {"pollutant": 50, "pollutant_display": 50, "units": 30, "month_name": 20, "weekday": 20},
}


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else None


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           partition_by: list[str] | None = None) -> None:
    """Write an empty table with ``schema`` at ``path`` unless something is already there."""
    if fs.exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The facts as of the last change, whole, also while it is being put in place."""
    facts, change = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS), _open_change(spark, path)
    if not change:
        return facts
    changed = spark.read.schema(FACT_SCHEMA).parquet(_staged(path, change, "measurements")).select(*FACT_COLUMNS)
    if change["months"] is None:
        return changed
    return facts.where(~_month().isin(change["months"])).unionByName(changed)


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The stations as of the last change to the star schema below ``root``."""
    paths = star_paths(root)
    change = _open_change(spark, paths["measurements"])
    path = _staged(paths["measurements"], change, "locations") if change and change["stations"] else paths["locations"]
    return spark.read.schema(DIMENSION_SCHEMA).parquet(path)


def _write_facts(facts: DataFrame, path: str, overwrite_mode: str) -> None:
    # Each month goes to a few tasks, by its size, and so to a few files of neighbouring stations.
    (facts.select(*FACT_COLUMNS).repartitionByRange(*PARTITION_COLUMNS, "location_id")
     .sortWithinPartitions(*PARTITION_COLUMNS, "pollutant", "location_id", "measurement_date")
     .write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def _month() -> F.Column:
    return F.col("year") * 100 + F.col("month")


def _manifest(facts_path: str) -> str:
    return f"{facts_path}_changed/manifest.json"


def _staged(facts_path: str, change: dict, table: str) -> str:
    return f"{facts_path}_changed/{change['slot']}/{table}"


def _last_change(spark: SparkSession, facts_path: str) -> dict:
    return json.loads(fs.read_text(spark, _manifest(facts_path)) or '{"slot": 1, "open": false}')


def _open_change(spark: SparkSession, facts_path: str) -> dict | None:
    """The change that counts already, but isn't wholly in place."""
    change = _last_change(spark, facts_path)
    return change if change["open"] else None


def _months_of(facts: DataFrame) -> list[int]:
    """At most one number for each calendar month; null is none."""
    return sorted(r.m for r in facts.select(_month().alias("m")).distinct().collect() if r.m is not None)


def change_star(spark: SparkSession, facts_path: str, facts: DataFrame, months: list[int] | None,
                stations: DataFrame | None = None) -> None:
    """Replace ``months`` (year * 100 + month; None: all) by ``facts``, and the dimension by ``stations``, if given.

    Both count from the same moment. The files of the change before stay, so that
    queries which began in between can end.
    """
    change = {"slot": 1 - _last_change(spark, facts_path)["slot"], "open": True, "months": months,
              "stations": stations is not None}
    _write_facts(facts, _staged(facts_path, change, "measurements"), "static")
    if stations is not None:
        stations.select(*DIMENSION_COLUMNS).write.mode("overwrite").parquet(_staged(facts_path, change, "locations"))
    fs.replace_text(spark, _manifest(facts_path), json.dumps(change))
    finish_stopped_change(spark, facts_path)


def finish_stopped_change(spark: SparkSession, facts_path: str) -> None:
    """Bring the tables up to a change that counts already; doing it twice changes nothing."""
    change = _open_change(spark, facts_path)
    if not change:
        return
    facts = spark.read.schema(FACT_SCHEMA).parquet(_staged(facts_path, change, "measurements"))
    _write_facts(facts, facts_path, "static" if change["months"] is None else "dynamic")
    emptied = set(change["months"] or ()) - set(_months_of(facts))
    if emptied:
        _drop_months(spark, facts_path, sorted(emptied))
    if change["stations"]:
        (spark.read.schema(DIMENSION_SCHEMA).parquet(_staged(facts_path, change, "locations"))
         .write.mode("overwrite").parquet(f"{facts_path.rpartition('/')[0]}/locations"))
    fs.replace_text(spark, _manifest(facts_path), json.dumps(change | {"open": False}))


def _drop_months(spark: SparkSession, facts_path: str, months: list[int]) -> None:
    """Remove partitions: overwritten with nothing through the catalog, Spark deletes them."""
    table = f"facts_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (year, month) LOCATION '{facts_path}'")
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                          for f in FACT_SCHEMA.fields if f.name not in PARTITION_COLUMNS)
        for month in months:
            spec = f"year={month // 100}, month={month % 100}"
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec})")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def refresh_facts(spark: SparkSession, facts_path: str) -> None:
    """Let SQL users of the named table ``measurements`` see the present files, if it stands for this folder."""
    if spark.catalog.tableExists("measurements"):
        location = spark.sql("DESCRIBE TABLE EXTENDED measurements").where("col_name = 'Location'").first()
        if location and location["data_type"].split(":")[-1].lstrip("/") == facts_path.split(":")[-1].lstrip("/"):
            spark.sql("MSCK REPAIR TABLE measurements SYNC PARTITIONS")
            spark.catalog.refreshTable("measurements")
            spark.catalog.refreshTable("locations")


# --- Constraint checks ---------------------------------------------------------------------

def _key_columns(fact_row: bool) -> list[F.Column]:
    if fact_row:
        return [F.col("location_id").cast("bigint").alias("location_id"), F.col("sensor_id"),
                F.col("measurement_date"), F.col("pollutant")]
    return [F.col("location_id").cast("bigint").alias("location_id"), F.lit(None).cast("bigint").alias("sensor_id"),
            F.lit(None).cast("date").alias("measurement_date"), F.lit(None).cast("string").alias("pollutant")]


def _row_rules(frame: DataFrame, table: str, not_null: list[str], fact_row: bool) -> DataFrame:
    """Not-null and length rules of one table in a single pass: failed rules are exploded per row."""
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
              for c in not_null]
    checks += [F.when(F.length(c) > limit, F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column_name")))
               for c, limit in LENGTH_LIMITS[table].items()]
    failed = frame.select(*_key_columns(fact_row), F.explode(F.array_compact(F.array(*checks))).alias("_v"))
    return failed.select(F.col("_v.rule"), F.lit(table).alias("table_name"), F.col("_v.column_name"),
                         "location_id", "sensor_id", "measurement_date", "pollutant")


def _violation(df: DataFrame, rule: str, table: str, column: str, fact_row: bool) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.lit(column).alias("column_name"), *_key_columns(fact_row))


def _duplicates(df: DataFrame, key: list[str]) -> DataFrame:
    """Every copy of a row whose key occurs more than once (a partial aggregate, then a semi join).

    The repeated keys are normally few; adaptive execution sees their measured
    size and broadcasts them, or keeps a sort-merge join if there are many.
    """
    dup_keys = df.groupBy(*key).count().where(F.col("count") > 1).drop("count")
    return df.join(dup_keys, key, "left_semi")


def constraint_violations(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per broken rule per offending row of the star schema."""
    dim_ids = dimension.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    parts = [
        _violation(_duplicates(dimension, ["location_id"]), "duplicate_key", "locations", "location_id", False),
        _violation(_duplicates(facts, ["id"]), "duplicate_key", "measurements", "id", True),
        _violation(_duplicates(facts, FACT_KEY), "duplicate_key", "measurements", ",".join(FACT_KEY), True),
        _violation(facts.where(F.col("location_id").isNotNull()).join(dim_ids, "location_id", "left_anti"),
                   "foreign_key", "measurements", "location_id", True),
        _row_rules(dimension, "locations", ["location_id"], False),
        _row_rules(facts, "measurements",
                   ["id", "location_id", "sensor_id", "pollutant", "value", "measurement_date"], True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Star schema load ----------------------------------------------------------------------

def star_paths(root: str) -> dict[str, str]:
    return {"locations": f"{root}/locations", "measurements": f"{root}/measurements",
            "violations": f"{root}/violations"}


def build_star_schema(spark: SparkSession, stations: DataFrame, readings: DataFrame, root: str) -> DataFrame:
    """Load the dimension and the daily facts below ``root``; a rerun replaces, never duplicates.

    Returns the fact table as written.
    """
    paths = star_paths(root)
    cst = clean_stations(stations)
    dim = location_dimension(cst)
    joined = readings_with_station(clean_readings(readings), sensor_map(cst))
    facts = daily_measurements(enrich_readings(joined, cst))
    if fs.exists(spark, paths["measurements"]):
        finish_stopped_change(spark, paths["measurements"])
        change_star(spark, paths["measurements"], facts, None, dim)
    else:  # there are no readers yet; the facts come last and show that the load is whole
        dim.select(*DIMENSION_COLUMNS).write.mode("overwrite").parquet(paths["locations"])
        _write_facts(facts, paths["measurements"], "static")
    written_dim, written_facts = read_dimension(spark, root), read_facts(spark, paths["measurements"])
    constraint_violations(written_dim, written_facts).write.mode("overwrite").parquet(paths["violations"])
    return written_facts


# --- Merging fresh facts ------------------------------------------------------------------------

def fetched_readings_clean(extracted: DataFrame) -> DataFrame:
    """Readings extracted from pages (numbers already numeric) in the cleaned-reading shape."""
    return extracted.select(
        "sensor_id", "parameter", "units", F.col("value").cast("double").alias("value"),
        parse_utc("datetime_utc").alias("datetime_utc"), parse_local("datetime_local").alias("datetime_local"),
        F.col("coverage").cast("double").alias("coverage"),
    ).where(F.col("value").isNotNull() & ~F.isnan("value"))


def facts_from_fetched(extracted: DataFrame, stations: DataFrame) -> DataFrame:
    cst = clean_stations(stations)
    joined = readings_with_station(fetched_readings_clean(extracted), sensor_map(cst))
    return daily_measurements(enrich_readings(joined, cst))


def upsert_daily_facts(spark: SparkSession, facts_path: str, incoming: DataFrame) -> DataFrame:
    """Merge incoming facts on the natural key; the incoming row wins.

    Only the (year, month) partitions the batch touches are read and rewritten.
    Readers see all changed months at once. A merge that is stopped at any point
    loses nothing: running it again gives the same facts.
    """
    finish_stopped_change(spark, facts_path)
    incoming = incoming.select(*FACT_COLUMNS)
    months = _months_of(incoming)
    kept = (read_facts(spark, facts_path).where(_month().isin(months))
            .join(incoming.select(*FACT_KEY), FACT_KEY, "left_anti"))
    change_star(spark, facts_path, kept.unionByName(incoming), months)
    refresh_facts(spark, facts_path)
    return read_facts(spark, facts_path)


# --- Deleting stations -------------------------------------------------------------------------

def retire_stations(spark: SparkSession, root: str, retired: DataFrame) -> DataFrame:
    """Remove retired stations from the dimension and cascade to their facts.

    Only months that hold facts of these stations are rewritten; those left without
    rows are removed. Readers see stations and facts go at the same moment. Returns
    the fact table after the delete.
    """
    facts_path = star_paths(root)["measurements"]
    finish_stopped_change(spark, facts_path)
    ids = broadcast_if_small(retired.select("location_id").where(F.col("location_id").isNotNull()).distinct())
    facts = read_facts(spark, facts_path)
    months = _months_of(facts.join(ids, "location_id", "left_semi"))
    change_star(spark, facts_path, facts.where(_month().isin(months)).join(ids, "location_id", "left_anti"), months,
                read_dimension(spark, root).join(ids, "location_id", "left_anti"))
    refresh_facts(spark, facts_path)
    return read_facts(spark, facts_path)


# --- The wide reading table ----------------------------------------------------------------------

def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned reading set written as CSV, re-parsing both times and all numbers."""
    raw = read_landed_csv(spark, path, TRANSFORM_COLUMNS, missing=())
    doubles = {"latitude", "longitude", "value", "coverage"}
    ints = {"year", "month", "day", "hour", "is_weekend"}
    longs = {"location_id", "sensor_id"}
    out = []
    for c in TRANSFORM_COLUMNS:
        if c == "datetime_utc":
            out.append(raw[c].try_cast("timestamp").alias(c))
        elif c == "datetime_local":
            out.append(raw[c].try_cast("timestamp_ntz").alias(c))
        elif c in doubles:
            out.append(raw[c].try_cast("double").alias(c))
        elif c in ints:
            out.append(raw[c].try_cast("int").alias(c))
        elif c in longs:
            out.append(raw[c].try_cast("bigint").alias(c))
        else:
            out.append(raw[c])
    return raw.select(*out)


def prepare_for_load(cleaned: DataFrame) -> DataFrame:
    """NaN becomes NULL in double columns; is_weekend is cast to boolean with NULL as false."""
    cols = []
    for f in cleaned.schema.fields:
        c = F.col(f.name)
        if f.name == "is_weekend":
            cols.append(F.coalesce(c.cast("boolean"), F.lit(False)).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            cols.append(c)
    return cleaned.select(*cols)


def _reserve_load(spark: SparkSession, table_path: str) -> int:
    """A number that no other load of the table has, nor will have.

    Each load leaves an empty file named by its number beside the table. Only the first
    one looks at the ids, for rows from before there was such a record.
    """
    ledger = f"{table_path}_loads"
    taken = [int(name) for name in fs.names(spark, ledger) if name.isdigit()]
    if taken:
        load = max(taken) + 1
    else:
        last = spark.read.schema(WIDE_SCHEMA).parquet(table_path).agg(F.max("id")).first()[0]
        load = 0 if last is None else (last >> LOAD_ID_BITS) + 1
    while not fs.create_new(spark, f"{ledger}/{load}"):
        load += 1
    if load >> (63 - LOAD_ID_BITS):
        raise ValueError(f"{table_path} has had as many loads as there are ids for")
    return load


def load_wide_table(spark: SparkSession, cleaned: DataFrame, table_path: str) -> DataFrame:
    """Append a cleaned reading set to the wide table in one job commit, with new unique ids.

    Every load has a range of ids to itself, so loads may run at the same time. Ids leave
    gaps between tasks. A failed job commits no files.
    """
    create_table_if_absent(spark, table_path, WIDE_SCHEMA)
    load = _reserve_load(spark, table_path)
    # Spark numbers the rows of each task from a multiple of 2^33.
    rows = prepare_for_load(cleaned).coalesce(1 << (LOAD_ID_BITS - 33))
    ids = F.lit(load << LOAD_ID_BITS).cast("bigint") + F.monotonically_increasing_id()
    (rows.select(ids.alias("id"), *[f.name for f in WIDE_SCHEMA.fields if f.name != "id"]).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "1")
     # A folder for each load's unfinished files, which no other load clears away.
     .option("mapreduce.job.application.attempt.id", load)
     .option("mapreduce.fileoutputcommitter.cleanup.skipped", "true").option("compression", "zstd").parquet(table_path))
    return spark.read.schema(WIDE_SCHEMA).parquet(table_path)


def load_wide_from_csv(spark: SparkSession, transformed: DataFrame, work_dir: str) -> DataFrame:
    """Write the cleaned set as compressed CSV, read it back, and append its rows to the wide table."""
    write_csv(transformed.select(*TRANSFORM_COLUMNS), f"{work_dir}/cleaned_csv", compression="gzip")
    return load_wide_table(spark, read_cleaned_csv(spark, f"{work_dir}/cleaned_csv"), f"{work_dir}/wide")


def evolve_wide_schema(spark: SparkSession, table: str) -> DataFrame:
    """Add a missing boolean ``is_weekend`` column to the wide table named ``table`` (no file is rewritten)."""
    if "is_weekend" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (is_weekend BOOLEAN)")
    return spark.table(table)


# --- DuckDB twin for oracle tests. ---------------------------------------------------------------


def _duck_violation(frame: str, rule: str, table: str, column: str, where: str, fact_row: bool) -> str:
    keys = ("sensor_id, measurement_date, pollutant" if fact_row
            else "NULL::BIGINT AS sensor_id, NULL::DATE AS measurement_date, NULL::VARCHAR AS pollutant")
    return (f"SELECT '{rule}' AS rule, '{table}' AS table_name, '{column}' AS column_name, location_id, {keys} "
            f"FROM {frame} WHERE {where}")


def _duck_violations() -> str:
    parts = [
        _duck_violation("location_dimension", "duplicate_key", "locations", "location_id",
                        "location_id IN (SELECT location_id FROM location_dimension GROUP BY 1 HAVING count(*) > 1)",
                        False),
        _duck_violation("daily_measurements", "duplicate_key", "measurements", ",".join(FACT_KEY),
                        "(location_id, sensor_id, measurement_date, pollutant) IN (SELECT (location_id, sensor_id, "
                        "measurement_date, pollutant) FROM daily_measurements GROUP BY ALL HAVING count(*) > 1)", True),
        _duck_violation("location_dimension", "not_null", "locations", "location_id", "location_id IS NULL", False),
    ]
    for c in ["location_id", "sensor_id", "pollutant", "value", "measurement_date"]:
        parts.append(_duck_violation("daily_measurements", "not_null", "measurements", c, f"{c} IS NULL", True))
    parts.append(_duck_violation("daily_measurements", "foreign_key", "measurements", "location_id",
                                 "location_id IS NOT NULL AND location_id NOT IN "
                                 "(SELECT location_id FROM location_dimension WHERE location_id IS NOT NULL)", True))
    for table, frame, fact_row in (("locations", "location_dimension", False),
                                   ("measurements", "daily_measurements", True)):
        for c, limit in LENGTH_LIMITS[table].items():
            parts.append(_duck_violation(frame, "length", table, c, f"length({c}) > {limit}", fact_row))
    return "\nUNION ALL ".join(parts)


# Ids are 64-bit hashes with no DuckDB twin, so the id rules are left out here.
CONSTRAINT_VIOLATIONS_SQL = f"WITH {FACTS_CTE}\n{_duck_violations()}"
