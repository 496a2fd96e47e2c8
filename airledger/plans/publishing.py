"""Open-data packages of daily facts: one for each state and city, with a manifest of what each holds.

A package's files lie in a folder named by what is in them, and never change.
Publishing again writes only packages with new content. A new manifest then
takes the place of the old one in a single step, so readers see all packages as
of one publication. Folders that no manifest names any more are left to whoever
clears the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger.functions import rank_key
from airledger.operators.rollup import FACTS_CTE
from airledger.plans.warehouse import DIMENSION_SCHEMA, FACT_SCHEMA
from airledger.sources import fs

FLAT_SCHEMA = T.StructType([FACT_SCHEMA["id"], *DIMENSION_SCHEMA.fields,
                            *[f for f in FACT_SCHEMA.fields if f.name not in ("id", "location_id")]])

MANIFEST_COLUMNS = ["state", "city", "facts", "stations", "first_date", "last_date", "content_id"]


def package_id(state: Column, city: Column) -> Column:
    """Name of the package of a state and city, compared exactly: NULL, '' and ' ' are three names."""
    return F.sha2(F.to_json(F.struct(state.alias("state"), city.alias("city"))), 256)


def row_digest(rows: DataFrame) -> Column:
    """Hash of one row's values; floats count at 9 decimals, and NULL differs from every value."""
    values = [F.coalesce(rank_key(name).cast("string"), F.col(name).cast("string")) if kind == "double"
              else F.col(name).cast("string") for name, kind in rows.dtypes]
    return F.sha2(F.to_json(F.array(*values)), 256)


def manifest_of(flat: DataFrame) -> DataFrame:
    """One row for each package of ``flat``, the daily facts with the attributes of their station.

    content_id adds up the digests of the rows, so neither their order nor the way they
    are spread counts, repeated rows do, and the largest city is added up in many tasks.
    """
    digest = row_digest(flat.drop("id"))
    # Eight hex digits at a time: sums of 32-bit numbers stay exact for billions of rows.
    parts = [F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(8)]
    return (flat.withColumn("_digest", digest).groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("facts"), F.count_distinct("location_id").alias("stations"),
                 F.min("measurement_date").alias("first_date"), F.max("measurement_date").alias("last_date"),
                 F.array(F.count(F.lit(1)), *[F.sum(part) for part in parts]).alias("_sums"))
            .withColumn("content_id", F.sha2(F.to_json("_sums"), 256)).select(*MANIFEST_COLUMNS))


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The packages as last published below ``root``; None before the first time."""
    current = fs.read_text(spark, f"{root}/current")
    return spark.read.parquet(f"{root}/manifests/{current}") if current else None


def publish_open_data(spark: SparkSession, flat: DataFrame, root: str) -> DataFrame:
    """Publish ``flat`` below ``root`` and return the manifest.

    ``flat`` is read several times, so it should be a written table rather than a long plan.
    A run that stops early leaves the last publication as it was; the next run
    replaces what it had written.
    """
    package = package_id(F.col("state"), F.col("city"))
    name = uuid.uuid4().hex
    manifest_of(flat).withColumn("package", package).write.parquet(f"{root}/manifests/{name}")
    manifest, published = spark.read.parquet(f"{root}/manifests/{name}"), read_manifest(spark, root)
    named = manifest.select("package", "content_id")
    changed = named if published is None else named.join(published, ["package", "content_id"], "left_anti")
    # Large packages are split by size, into files that each hold few stations.
    (flat.withColumn("package", package).join(changed, "package")
     .repartitionByRange("package", "location_id", "measurement_date")
     .sortWithinPartitions("package", "content_id", "location_id", "measurement_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("package", "content_id").parquet(f"{root}/packages"))
    station = flat.select("location_id", package.alias("package")).distinct()
    station.join(named, "package").sort("location_id").write.parquet(f"{root}/manifests/{name}_stations")
    fs.replace_text(spark, f"{root}/current", name)
    return manifest.select(*MANIFEST_COLUMNS)


def _read_packages(spark: SparkSession, root: str, packages: DataFrame) -> DataFrame:
    """Rows of a few packages; no other folder is opened."""
    folders = [f"{root}/packages/package={r.package}/content_id={r.content_id}" for r in packages.collect()]
    return (spark.read.schema(FLAT_SCHEMA).parquet(*folders) if folders
            else spark.createDataFrame([], FLAT_SCHEMA))


def read_city(spark: SparkSession, root: str, state: str | None, city: str | None) -> DataFrame:
    """The published facts of one state and city."""
    name = package_id(F.lit(state).cast("string"), F.lit(city).cast("string"))
    return _read_packages(spark, root, read_manifest(spark, root).where(F.col("package") == name))


def read_station(spark: SparkSession, root: str, location_id: int) -> DataFrame:
    """The published facts of one station: from its package, and there from the row groups that hold it."""
    stations = spark.read.parquet(f"{root}/manifests/{fs.read_text(spark, f'{root}/current')}_stations")
    mine = F.col("location_id") == location_id
    return _read_packages(spark, root, stations.where(mine)).where(mine)


# content_id is a hash without a DuckDB twin.
PACKAGE_MANIFEST_SQL = f"""WITH {FACTS_CTE}
SELECT state, city, count(*) AS facts, count(DISTINCT location_id) AS stations,
  min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM flat GROUP BY state, city"""
