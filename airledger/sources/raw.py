"""Reading landed raw payloads back for re-processing.

The extract jobs land what they received before flattening: page rows with
their JSON bodies, and flat reading rows before deduplication. These readers
give them back with fixed schemas, so a re-run can start from the landing
zone instead of the API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_PAGE_SCHEMA = "page_id bigint, request_key string, page int, body string"
LANDED_READING_SCHEMA = ("sensor_id bigint, parameter string, units string, value double, datetime_utc string, "
                         "datetime_local string, coverage double")


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed page rows (JSON Lines) as page rows with status 200, ready for the flatteners."""
    return (spark.read.schema(LANDED_PAGE_SCHEMA).json(path)
            .withColumn("http_status", F.lit(200)))


def read_landed_readings(spark: SparkSession, path: str) -> DataFrame:
    """Landed flat reading rows (JSON Lines), before deduplication."""
    return spark.read.schema(LANDED_READING_SCHEMA).json(path)


def _dump_blocks(spark: SparkSession, path: str, indent: int, outer: str, inner: str) -> DataFrame:
    """Rows of text that hold whole elements of one indented JSON document.

    An element ends where its closing bracket stands at the first level of
    indentation, and JSON texts hold no raw line breaks, so Spark can split the
    document there and read it with many tasks.
    """
    opening, closing = outer
    end = "\n" + " " * indent + inner
    blocks = spark.read.option("lineSep", f"{end},").text(path)
    last = rf"(^|\n)\{closing}\s*$"
    inside = F.regexp_replace(F.regexp_replace("value", rf"^\{opening}", ""), last, "")
    whole = F.regexp_replace(inside, r"\s+$", "").endswith(end) | F.regexp_replace("value", rf"^\{opening}", "").rlike(last)
    return (blocks.select(inside.alias("inside"), whole.alias("whole")).where(F.col("inside").rlike(r"\S"))
            .select(F.concat(F.lit(opening), "inside", F.when(F.col("whole"), "").otherwise(end), F.lit(closing)).alias("json")))


def read_dumped_items(spark: SparkSession, path: str, item: str, indent: int = 2) -> DataFrame:
    """Elements of a dump that is one indented JSON array, as the column ``item`` of that type.

    ``indent`` is the number of spaces that the dump was written with. The dump may
    be a file, or a folder of files that continue each other.
    """
    blocks = _dump_blocks(spark, path, indent, "[]", "}")
    return blocks.select(F.explode(F.from_json("json", f"array<{' '.join(item.split())}>")).alias("item"))


def read_dumped_lists(spark: SparkSession, path: str, item: str, indent: int = 2) -> DataFrame:
    """Elements of a dump that maps keys to arrays: ``key``, ``pos`` in its array, and ``item``.

    Each key's array is read as a whole; otherwise as ``read_dumped_items``.
    """
    blocks = _dump_blocks(spark, path, indent, "{}", "]")
    lists = blocks.select(F.explode(F.from_json("json", f"map<string, array<{' '.join(item.split())}>>")).alias("key", "items"))
    return lists.select("key", F.posexplode("items").alias("pos", "item"))
