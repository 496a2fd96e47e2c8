"""Groups of spelling variants: frequent words and the rare ones that are one edit away.

Comparing all pairs of a large vocabulary is out of the question, and so is
shuffling every possible edit of every word. Instead each task makes the edits of
its words and looks them up in Bloom filters of the whole vocabulary, kept by word
length. Only edits that seem to exist are shuffled, to a join with the vocabulary
that drops the few that don't.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.session import new_run_dir, shared_root

LETTERS = "A-Za-zÀ-ÿ"
_WORDS_IN_BLOCK = 3            # a 64-bit block of a filter
_BLOCKS_AT_ONCE = 4_000_000    # sent to the tasks, 32 MB
_DISTINCT_AT_ONCE = 500_000
_WORDS_IN_TASK = 40_000
_CELLS = 2_000_000             # letters of words compared at once


def _mixed(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A 64-bit number for a letter at a place; a word's hash is the sum over its letters."""
    x = (place.astype(np.uint64) << np.uint64(21)) + letter.astype(np.uint64) + np.uint64(1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Four of 64 bits."""
    one, low = np.uint64(1), np.uint64(63)
    out = one << (hashes & low)
    for shift in (6, 12, 18):
        out |= one << ((hashes >> np.uint64(shift)) & low)
    return out


@dataclass(frozen=True)
class Filters:
    """Blocks of the filters of all word lengths, laid end to end; ``blocks`` holds those from ``lo`` on."""

    lengths: np.ndarray    # ascending
    begin: np.ndarray      # first block of each length, and the end
    lo: int = 0
    blocks: np.ndarray | None = None

    def place(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The block of each word of this length."""
        at = int(np.searchsorted(self.lengths, length))
        n = np.uint64(self.begin[at + 1] - self.begin[at])
        return ((hashes >> np.uint64(32)) * n >> np.uint64(32)).astype(np.int64) + self.begin[at]

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """False where no word of this length has the hash, as far as these blocks tell."""
        at = int(np.searchsorted(self.lengths, length))
        if at == len(self.lengths) or self.lengths[at] != length or (
                self.begin[at] >= self.lo + len(self.blocks) or self.begin[at + 1] <= self.lo):
            return np.zeros(hashes.shape, bool)
        place = self.place(hashes, length) - self.lo
        inside = (place >= 0) & (place < len(self.blocks))
        bits = _bits(hashes)
        return inside & (self.blocks[np.where(inside, place, 0)] & bits == bits)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, letters) of words of one length each, in blocks of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        for part in np.array_split(own, math.ceil(len(own) * length / _CELLS)):
            text = "".join([words[i] for i in part.tolist()])
            yield part, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, length)


def likely_neighbours(words: list[str], filters: Filters, alphabet: list[int]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(positions, edited words) of edits that the filters may hold.

    An edit leaves out a letter or puts a later one of the alphabet in its place.
    The other two kinds are the same steps taken from the other word.
    """
    for own, letters in _by_length(words):
        length = letters.shape[1]
        place = np.arange(length)
        parts = _mixed(place, letters)
        whole = parts.sum(1, dtype=np.uint64)
        moved = np.zeros_like(parts)  # letters after the gap stand one place earlier
        moved[:, 1:] = _mixed(place[:-1], letters[:, 1:])
        before = np.cumsum(parts, 1, dtype=np.uint64) - parts
        after = moved.sum(1, dtype=np.uint64)[:, None] - np.cumsum(moved, 1, dtype=np.uint64)
        found = filters.may_hold(before + after, length - 1)
        found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # of equal letters in a row, only the first
        row, at = np.nonzero(found)
        if len(row):
            yield own[row], [words[i][:a] + words[i][a + 1:] for i, a in zip(own[row].tolist(), at.tolist())]
        rest = whole[:, None] - parts
        for letter in alphabet:
            row, at = np.nonzero(letters < letter)
            if len(row):
                hit = filters.may_hold(rest[row, at] + _mixed(place, np.full(length, letter))[at], length)
                row, at = row[hit], at[hit]
            if len(row):
                yield own[row], [words[i][:a] + chr(letter) + words[i][a + 1:]
                                 for i, a in zip(own[row].tolist(), at.tolist())]


def long_words(docs: DataFrame, min_length: int) -> DataFrame:
    """(word, n) of all runs of letters in ``docs.text`` with so many letters, A-Z lower-cased."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) >= _DISTINCT_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(found.values())], ["word", "n"])
                    found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) of all pairs of a vocabulary (word, n) that are one edit apart, both ways round."""
    spark = vocabulary.sparkSession
    sizes = sorted((r.length, r.n) for r in vocabulary.groupBy(F.length("word").alias("length"))
                   .agg(F.count(F.lit(1)).alias("n")).collect())
    blocks = [math.ceil(n / _WORDS_IN_BLOCK) for _, n in sizes]
    filters = Filters(np.array([length for length, _ in sizes], np.int64), np.cumsum([0, *blocks]))
    dealt = vocabulary.repartition(max(1, math.ceil(sum(n for _, n in sizes) / _WORDS_IN_TASK)), "word")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                hashes = _mixed(np.arange(letters.shape[1]), letters).sum(1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filters.place(hashes, letters.shape[1])), pa.array(_bits(hashes).view(np.int64))],
                    ["block", "bits"])

    path, found = new_run_dir(spark, "filters"), new_run_dir(spark, "neighbours")
    (vocabulary.select("word").mapInArrow(place, "block long, bits long").groupBy("block")
     .agg(F.bit_or("bits").alias("bits")).write.parquet(path))
    alphabet = sorted(ord(r.letter) for r in vocabulary.select(F.explode(F.split("word", "")).alias("letter"))
                      .where("letter <> ''").distinct().collect())  # the letters that runs are made of
    schema = "word string, n long, near string"
    for lo in range(0, int(filters.begin[-1]), _BLOCKS_AT_ONCE):
        part = spark.read.parquet(path).where(F.col("block").between(lo, lo + _BLOCKS_AT_ONCE - 1)).toArrow()
        bits = np.zeros(min(_BLOCKS_AT_ONCE, int(filters.begin[-1]) - lo), np.uint64)
        bits[part.column("block").to_numpy() - lo] = part.column("bits").to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(Filters(filters.lengths, filters.begin, lo, bits))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own, near in likely_neighbours(batch.column(0).to_pylist(), shared.value, alphabet):
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(own)).columns, pa.array(near, pa.string())],
                                                     ["word", "n", "near"])

        dealt.select("word", "n").mapInArrow(probe, schema).write.mode("append").parquet(found)
        shared.destroy()
    if not sizes:
        return spark.createDataFrame([], "word string, near string, near_n long")
    pairs = spark.read.schema(schema).parquet(found).join(
        vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root) for forms (word, form) that lead to the last one in at most ``steps`` steps."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(max(steps, 1)))):  # each time, twice as many steps are behind a word
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the column ``text``.

    Words are runs of letters, A-Z lower-cased, with ``min_length`` letters or more
    that occur ``min_count`` times or more. Near words differ by one letter that is
    inserted, left out or replaced; ``n_near`` counts them. A word's form is its most
    frequent near word (ties: the first in code-point order) if that occurs
    ``dominance`` times as often or more. The root is where forms lead to in the end.
    Null texts have no words; repeated rows count one by one; other columns are
    ignored. Without such words the result is empty.
    """
    spark = docs.sparkSession
    shared_root(spark)
    path = new_run_dir(spark, "vocabulary")
    long_words(docs, min_length).where(F.col("n") >= min_count).write.parquet(path)
    vocabulary = spark.read.schema("word string, n long").parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    taken = -F.col("best.order") >= dominance * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, -F.col("best.order")).alias("form_n")).checkpoint()
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(words.where("form IS NOT NULL"), int(math.log(max(most / min_count, 1), dominance) + 1e-9))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
