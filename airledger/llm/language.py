"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from airledger.llm.tokens import release_memory

UNDETERMINED = "und"
_BLOCK_CHARS = 250_000


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probs: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter or without a language."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for buckets in trigrams(text, len(self.log_probs)):
            total += self.log_probs[buckets].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def trigrams(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Bucket numbers of all character trigrams of the lower-cased text, in blocks."""
    for lo in range(0, len(text), _BLOCK_CHARS):
        part = f" {text[max(lo - 2, 0):lo + _BLOCK_CHARS].lower()} "
        c = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        mixed = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA6B) ^ c[2:] * np.uint32(0xC2B2AE35)
        yield (mixed ^ (mixed >> np.uint32(15))) % np.uint32(buckets)


def fit_language_model(labelled: DataFrame, buckets: int = 2**15, max_rows_per_language: int = 20_000,
                       max_languages: int = 2000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); null texts and labels are left out.

    Languages with more than ``max_rows_per_language`` rows are fitted on a
    sample of about that size, chosen by a hash of doc_id. Only the
    ``max_languages`` most frequent labels are learned. The model, which every task
    reads, holds 2^23 numbers at most: with more than 256 languages it has fewer
    than ``buckets`` buckets. Without labels it tells no language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "lang").limit(max_languages).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1, 0), np.float32))
    buckets = min(buckets, 2**23 // len(sizes))
    languages = sorted(sizes)
    place = {lang: i for i, lang in enumerate(languages)}
    rates = rows.sparkSession.createDataFrame([(x, max_rows_per_language / n) for x, n in sizes.items()], "lang string, rate double")
    sample = rows.join(F.broadcast(rates), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < F.col("rate"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                sums = found.setdefault(lang, np.zeros(buckets, np.int64))
                for part in trigrams(text.as_py(), buckets):
                    sums += np.bincount(part, minlength=buckets)
        for lang, sums in found.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages.index(lang)] * len(used), pa.int32()), pa.array(used, pa.int32()),
                 pa.array(sums[used])], ["language", "bucket", "n"])

    totals = (sample.mapInArrow(count, "language int, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((buckets, len(languages)), 0.5)  # the share of trigrams never seen
    counts[totals.column("bucket").to_numpy(), totals.column("language").to_numpy()] += totals.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) of every row; only text decides.

    Null texts and texts without a letter get ``und`` and score 0. Texts of any
    length are read whole, in blocks. Existing columns named lang_pred or score
    are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])
        release_memory()

    return docs.mapInArrow(run, schema)
