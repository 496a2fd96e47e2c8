"""Jobs of this subpackage: each reads a data folder and returns one result.

They take ``(spark, tables_dir)`` like the jobs of ``airledger.plans``. Those
that need a tokenizer file look for it in the folder that the environment
variable TOKENIZER_DIR names, unless ``tokenizers`` gives another one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (chat, clusters, language, markov, packing, quality, reuse, sharding, simhash, spelling,
                           suffixes, tokenfiles, topk)
from airledger.session import new_run_dir
from airledger.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def chat_digests(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format every conversation and report what can be read back from the output."""
    formatted = chat.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return chat.conversation_digests(formatted)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near-copies."""
    return simhash.simhash_components(_documents(spark, tables_dir), shingle_words=4, max_bits=4)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every text and whether line-first cleaning keeps it."""
    return quality.clean_lines(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def shard_plan(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with every source in proportion in each shard."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.interleaved_shards(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    return suffixes.remove_earlier_passages(_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True)))
    model = language.fit_language_model(docs.where("NOT held_out"))
    return language.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best vectors by inner product for every fiftieth vector."""
    return topk.exact_top_k(read_table(spark, tables_dir, "embeddings"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files and report what they hold when read again."""
    path = new_run_dir(spark, "tokens")
    tokenfiles.write_token_files(_documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return tokenfiles.read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                           F.crc32("ids").alias("ids_crc32"))


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document and report digests of ids and text."""
    encoded = reuse.encode_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizers),
                                     decoded=True)
    return encoded.select(
        "doc_id", F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("input_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector, with the inertia of its cluster and of all, and a digest of its centroid."""
    members, centroids = clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    sums = [F.expr(f"try_cast({c} AS BIGINT)").alias(c) for c in ("cluster_inertia", "inertia")]
    own = centroids.select("cluster", *sums, F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
                           .alias("centroid_sha256"))
    return members.join(F.broadcast(own), "cluster").select(  # own: one row for each cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is to a language model; a seventh of them is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(True))
    return markov.score_texts(_documents(spark, tables_dir).withColumn("held_out", held_out))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of a table of texts, each with the more frequent word it may be a misspelling of."""
    return spelling.group_variants(docs)
