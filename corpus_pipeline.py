"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
returns the documents it keeps, with the columns it was given; the last one
returns the packed sequences. ``run`` applies them to the ``documents`` table and
writes every step's result to the shared folder before the next one reads it, so
a lost executor never repeats more than one step.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airledger.llm import language, packing, quality, simhash, suffixes
from airledger.llm.jobs import tokenizer_file
from airledger.session import new_run_dir
from airledger.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts whose language can't be told; the labels in ``lang`` train the model.

    A missing label is filled with the prediction.
    """
    model = language.fit_language_model(docs)
    found = language.predict_languages(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def clean_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are too short, repeat themselves or lose too much."""
    cleaned = quality.clean_lines(docs).where("kept").withColumns(
        {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")})
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: that with the smallest doc_id, null ids last.

    Different texts stay, also if they share a doc_id or have none.
    """
    path = new_run_dir(spark, "keyed")  # written once, so that a row has the same key in every pass
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = simhash.simhash_components(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")
    first = (groups.select(F.col("doc_id").alias("row_key"), "component_id")
             .join(keyed.select("row_key", F.col("doc_id").alias("id")), "row_key")
             .groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key")))
    return keyed.join(first, "row_key", "left_semi").select(*docs.columns)


@F.pandas_udf(StringType())
def _text(data: pd.Series) -> pd.Series:
    """Texts of UTF-8 bytes, without characters that aren't whole."""
    return data.map(lambda own: own.decode(errors="ignore"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of 50 bytes or more that an earlier document holds.

    A character that loses some of its bytes goes as a whole.
    """
    kept = suffixes.remove_earlier_passages(docs).withColumn("text", _text("kept"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of related documents side by side in sequences of 2048.

    Executors have run four other steps by now, so the word table and the blocks of text are kept small.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), known_words=300_000, block_chars=2_000_000)


STAGES = [
    ("language", identify_language),
    ("quality", clean_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
