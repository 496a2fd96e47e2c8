"""Reading the input tables of a data folder and the landed extracts.

A data folder holds one Parquet file per table (``<dir>/<name>.parquet``).
Landed CSV extracts are read as text, then cast by the cleaning operators, so a stray value never changes a column's type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING_COLUMNS = ["sensor_id", "parameter", "units", "value", "datetime_utc", "datetime_local", "coverage"]

# Whole cells that mean "no value" in a landed CSV extract.
MISSING_TEXTS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]

# What the CSV reader gives for a quoted empty cell; no character of any text.
_BLANK = "\uffff"

# A CSV file with line breaks in its cells is read by one task, so files are kept small.
_CSV_ROWS_PER_FILE = 1_000_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Columns a table must have to be usable; the rest of its known columns are optional.
REQUIRED_COLUMNS = {
    "stations": ("location_id", "line_no"),
    "readings": ("sensor_id",),
}

KNOWN_SCHEMAS = {
    "stations": ("location_id bigint, location_name string, locality string, timezone string, country_code string, "
                 "country_name string, latitude string, longitude string, provider_id bigint, provider_name string, "
                 "is_mobile boolean, is_monitor boolean, datetime_first string, datetime_last string, "
                 "sensor_ids string, parameters string, state string, line_no bigint"),
    "readings": ("sensor_id bigint, parameter string, units string, value string, datetime_utc string, "
                 "datetime_local string, coverage string, landed_at timestamp"),
}


def conform(df: DataFrame, ddl: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Select the columns of ``ddl`` in order, adding absent optional ones as typed NULLs."""
    schema = df.sparkSession.createDataFrame([], ddl).schema
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table of a data folder; known tables are conformed to their columns."""
    df = spark.read.parquet(table_path(base, name))
    if name in KNOWN_SCHEMAS:
        df = conform(df, KNOWN_SCHEMAS[name], REQUIRED_COLUMNS.get(name, ()))
    return df


def read_landed_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                    missing: Sequence[str] = MISSING_TEXTS) -> DataFrame:
    """A landed CSV extract with a header, all columns as text.

    Cells whose whole text is one of ``missing`` are NULL, as are cells without
    any text; all others come back unchanged. With no ``missing`` texts a quoted
    empty cell is a blank text, so that ``write_csv`` loses nothing. Of the
    ``columns`` asked for, those absent from the file are NULL.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("emptyValue", _BLANK).csv(path))
    present = set(raw.columns)

    def cell(name: str) -> F.Column:
        if name not in present:
            return F.lit(None).cast("string")
        text = F.col(f"`{name}`")
        text = F.when(text == _BLANK, "").otherwise(text)
        return F.when(~text.isin(list(missing)), text) if missing else text

    return raw.select(*[cell(c).alias(c) for c in columns or raw.columns])


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with a CSV extract with a header.

    Text is written as given, outer white space included; NULL is an empty cell and
    blank text a quoted one. Array columns are joined by ';' at this boundary only.
    """
    out = df.select(*[
        F.array_join(F.col(f.name).cast("array<string>"), ";").alias(f.name)
        if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("compression", compression).option("maxRecordsPerFile", _CSV_ROWS_PER_FILE)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines (UTF-8), one object per row."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
