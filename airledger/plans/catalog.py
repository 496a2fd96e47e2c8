"""The star schema by name: two tables and three reporting views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airledger.operators.rollup import DIMENSION_COLUMNS, FACT_COLUMNS
from airledger.plans.warehouse import DIMENSION_SCHEMA, FACT_SCHEMA, PARTITION_COLUMNS, refresh_facts, star_paths

#: At two decimals, half away from zero, without the noise of summation order.
_R2 = "CAST(round(try_cast({} AS DECIMAL(38, 9)), 2) AS DOUBLE)".format

VIEWS = {
    "vw_air_quality_flat": f"""
SELECT {', '.join(['id', *DIMENSION_COLUMNS, *(c for c in FACT_COLUMNS if c not in ('id', 'location_id'))])}
FROM measurements JOIN locations USING (location_id)""",
    "vw_city_monthly_summary": f"""
SELECT city, state, pollutant_display, year, month, month_name, {_R2('avg(value)')} AS avg_value,
  {_R2('max(value)')} AS max_value, count(*) AS reading_count
FROM measurements JOIN locations USING (location_id)
GROUP BY city, state, pollutant_display, year, month, month_name""",
    "vw_state_ranking": f"""
SELECT state, pollutant_display, {_R2('mean')} AS avg_value,
  CAST(rank() OVER (PARTITION BY pollutant_display ORDER BY try_cast(mean AS DECIMAL(38, 9)) DESC) AS BIGINT)
    AS pollution_rank
FROM (SELECT state, pollutant_display, avg(value) AS mean FROM measurements JOIN locations USING (location_id)
      WHERE state <> 'Unknown' GROUP BY state, pollutant_display)""",
}


def _name_folder(spark: SparkSession, table: str, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Make ``table`` stand for the files at ``path``; the files of an earlier folder stay."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} already names a table or view that isn't a published one")
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{path}'")


def publish_sql_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Register the star schema below ``root`` in the current database.

    The tables ``locations`` and ``measurements`` and three views over them then
    answer SQL by name; merges and deletes of facts show at once. Publishing
    again replaces the five. Returns one row per relation with its size.
    """
    paths = star_paths(root)
    _name_folder(spark, "locations", paths["locations"], DIMENSION_SCHEMA, [])
    _name_folder(spark, "measurements", paths["measurements"], FACT_SCHEMA, PARTITION_COLUMNS)
    refresh_facts(spark, paths["measurements"])
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    kinds = {"locations": "table", "measurements": "table"} | dict.fromkeys(VIEWS, "view")
    return spark.sql("\nUNION ALL ".join(
        f"SELECT '{name}' AS relation_name, '{kind}' AS relation_type, {len(spark.table(name).columns)} AS column_count, "
        f"count(*) AS row_count FROM {name}" for name, kind in kinds.items()))
