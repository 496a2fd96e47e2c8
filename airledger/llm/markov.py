"""Likelihood of texts under a hidden Markov model of words, trained on the whole corpus.

A text is a chain of hidden states that ends with a closing token. Each state
prefers other words. Baum-Welch training adds up expected counts over all
partitions, once a round; the forward recursion then gives the exact probability
of each text. Frequent words have their own probability in every state. All others
share one symbol there, times the word's frequency among them, so the model covers
a vocabulary of any size while only a bounded part is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.session import new_run_dir

_OTHER, _END, _WORDS = 0, 1, 2     # symbols: any other word, the closing token, the first frequent word
_PIECE = 64                        # tokens; in training, longer texts are cut into such pieces
_PIECES_AT_ONCE = 2048
_TEXT_BYTES = 32_000_000           # split into words at once
_WEIGHT = 10.0                     # expected words by which a state's preferences are drawn to the average


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state of a text, of a later piece, of each next state, and of symbols by state."""

    start: np.ndarray
    later: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 of the probability of each symbol sequence, by the scaled forward recursion."""
        order = np.argsort(-lengths, kind="stable")
        begin, total = (np.cumsum(lengths) - lengths)[order], np.zeros(len(lengths))
        active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
        state = np.broadcast_to(self.start, (len(lengths), len(self.start)))
        for t, n in enumerate(active.tolist()):
            state = (state[:n] @ self.step if t else state[:n]) * self.emit[symbols[begin[:n] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts by state (columns): of symbols, of next states, of first states, of later pieces."""
        k, n_symbols = len(self.start), len(self.emit)
        counts = np.zeros((n_symbols + k + 2, k))
        n = -(-lengths // _PIECE)
        text = np.repeat(np.arange(len(lengths)), n)
        at = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * _PIECE  # of the piece in its text
        begin, length = (np.cumsum(lengths) - lengths)[text] + at, np.minimum(lengths[text] - at, _PIECE)
        order = np.argsort(-length, kind="stable")
        emit, step = self.emit.astype("f4"), self.step.astype("f4")
        for piece in (order[lo:lo + _PIECES_AT_ONCE] for lo in range(0, len(order), _PIECES_AT_ONCE)):
            active = np.searchsorted(-length[piece], -np.arange(length[piece[0]]), "left").tolist()
            first, own = at[piece] == 0, [symbols[begin[piece[:n]] + t] for t, n in enumerate(active)]
            forward, ahead = [], np.where(first[:, None], self.start, self.later).astype("f4")
            seen = []  # probability of the symbol in each state, scaled
            for t, n in enumerate(active):
                now = emit[own[t]]
                state = (ahead[:n] @ step if t else ahead) * now
                scale = state.sum(1, keepdims=True)
                ahead = state / scale
                forward.append(ahead)
                seen.append(now / scale)
            back = np.ones((len(piece), k), "f4")
            for t in range(len(active) - 1, -1, -1):
                n, before = active[t], forward[t]
                forward[t] = before * back[:n]
                if t:
                    ahead = seen[t] * back[:n]
                    counts[n_symbols:n_symbols + k] += forward[t - 1][:n].T @ ahead
                    back[:n] = ahead @ step.T
            counts[-2] += forward[0][first].sum(0)
            counts[-1] += forward[0][~first].sum(0)
            flat, weights = np.concatenate(own), np.concatenate(forward)
            for s in range(k):
                counts[:n_symbols, s] += np.bincount(flat, weights[:, s], n_symbols)
        counts[n_symbols:n_symbols + k] *= self.step
        return counts


def first_model(frequencies: np.ndarray, states: int, seed: int) -> HiddenMarkovModel:
    """States that tend to stay, each with the average preferences shaken at random."""
    emit = frequencies[:, None] * np.exp(np.random.default_rng(seed).normal(0, 0.5, (len(frequencies), states)))
    even = np.full(states, 1 / states)
    return HiddenMarkovModel(even, even, 0.7 * np.eye(states) + 0.3 / states, emit / emit.sum(0))


def fitted_model(counts: np.ndarray, frequencies: np.ndarray) -> HiddenMarkovModel:
    """The likeliest model for expected counts, drawn a little to the average."""
    words, step, edges = np.split(counts, [len(frequencies), len(counts) - 2])
    edges = (edges + 1) / (edges + 1).sum(1, keepdims=True)
    return HiddenMarkovModel(edges[0], edges[1], (step + 1) / (step + 1).sum(1, keepdims=True),
                             (words + _WEIGHT * frequencies[:, None]) / (words.sum(0) + _WEIGHT))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words of all texts, number of words of each): A-Z lower-cased, parted by ASCII white space."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    return words.filter(filled), np.bincount(text.filter(filled).to_numpy(), minlength=len(texts))


def _parts(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Batches of a bounded text size each, or of one long text."""
    for batch in batches:
        ends, lo = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64), 0
        while lo < len(batch):
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + _TEXT_BYTES, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of the column ``text``; counted in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, 0):
            found = split_words(batch.column(0))[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> pa.Table:
    """The words above the lowest count that ``most`` words or fewer reach, by falling count."""
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toArrow().sort_by([("n", "descending")])
    reached = np.searchsorted(np.cumsum(levels.column("words").to_numpy()), most, "right")
    if not reached:
        return counts.limit(0).toArrow()
    least = levels.column("n")[int(reached) - 1].as_py()
    return counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def _encode(docs: DataFrame, known: pa.Table, own_words: int, end_count: int) -> DataFrame:
    """Write symbols and count sums of every text once, and read them back.

    ``rare`` holds the words that aren't in ``known``, which is sorted by falling count.
    """
    spark = docs.sparkSession
    path, shared = new_run_dir(spark, "symbols"), spark.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        vocabulary = shared.value.column("word").combine_chunks()
        logs = np.append(np.log10(shared.value.column("n").to_numpy() + 1.0), 0)  # the last: not known here
        for batch in _parts(batches, 2):
            words, n = split_words(batch.column(2))
            place = pc.fill_null(pc.index_in(words, vocabulary), len(vocabulary)).to_numpy()
            text, ends = np.repeat(np.arange(len(n)), n), np.cumsum(n)
            other, rare = place >= own_words, place == len(vocabulary)
            symbols = np.insert(np.where(other, _OTHER, place + _WORDS), ends, _END).astype("<u2")
            cuts = np.concatenate([[0], ends + np.arange(1, len(n) + 1)]).tolist()
            sums = [np.bincount(text, x, len(n)).astype(float) for x in (logs[place], logs[place] * other)]
            rare_ends = np.cumsum(np.bincount(text[rare], minlength=len(n)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(n))), batch.column(0), batch.column(1), pa.array(n + 1),
                 pa.array(np.bincount(text, ~rare, len(n)).astype(np.int64) + (end_count > 0)),
                 pa.array(np.bincount(text, other, len(n)).astype(np.int64)),
                 pa.array(sums[0] + np.log10(end_count + 1)), pa.array(sums[1]),
                 pa.array([symbols[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, rare_ends), pa.int32()), words.filter(pa.array(rare)))],
                names)
            row += len(n)

    schema = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_other long, all_logs double, "
              "other_logs double, symbols binary, rare array<string>")
    names = [column.split()[0] for column in schema.split(", ")]
    docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(run, schema).write.option(
        "compression", "zstd").parquet(path)
    shared.unpersist()
    return spark.read.schema(schema).parquet(path)


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2"), pc.binary_length(column).to_numpy() // 2


def _train(encoded: DataFrame, frequencies: np.ndarray, states: int, rounds: int, seed: int) -> HiddenMarkovModel:
    """``rounds`` passes over all texts that aren't held out."""
    columns = [f"s{s}" for s in range(states)]
    model = first_model(frequencies, states, seed)
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counts = sum(shared.value.expected_counts(*_sequences(batch.column(0))) for batch in batches if len(batch))
            used = np.flatnonzero(np.any(counts, axis=1)) if np.ndim(counts) else np.zeros(0, np.int64)
            if len(used):
                yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[used].T)], ["place", *columns])

        found = (encoded.where("NOT held_out").select("symbols")
                 .mapInArrow(run, "place long, " + ", ".join(f"{c} double" for c in columns))
                 .groupBy("place").agg(*[F.sum(c).alias(c) for c in columns])
                 .toArrow())  # a row for each frequent word and state
        counts = np.zeros((len(frequencies) + states + 2, states))
        counts[found.column("place").to_numpy()] = np.column_stack([found.column(c).to_numpy() for c in columns])
        model = fitted_model(counts, frequencies)
        shared.destroy()
    return model


def score_texts(docs: DataFrame, states: int = 8, rounds: int = 5, own_words: int = 32_000, known_words: int = 500_000,
                seed: int = 1) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, held_out, text), learned from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training texts hold),
    train_tokens, base_score (word frequencies alone, one added to each) and score
    (the hidden Markov model). A text's tokens are its words and one closing
    token; a null text has only that. A null ``held_out`` counts as true. Each row
    gets its own score, also where ids repeat or are null. Without training texts
    every word counts as new. ``own_words`` (65,000 at most) are told apart by the
    states; counts of up to ``known_words`` are sent to the tasks, and those of all
    rarer words are joined, so neither changes which words count.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(True)).alias("held_out"), "text")
    path, training = new_run_dir(spark, "words"), docs.where("NOT held_out")
    word_counts(training).write.parquet(path)
    counts = spark.read.schema("word string, n long").parquet(path)
    n_texts = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    known = _frequent(counts, known_words)
    own = known.column("n").to_numpy()[:own_words]
    n_other, distinct_other = n_words - int(own.sum()), n_distinct - len(own)

    encoded = _encode(docs, known, len(own), n_texts)
    frequencies = np.concatenate([[n_other, n_texts], own]) + 1.0
    model = _train(encoded, frequencies / frequencies.sum(), states, rounds, seed)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.log10_likelihoods(*_sequences(batch.column(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*batch.schema.names[:-1], "chain"])

    schema = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_other long, all_logs double, "
              "other_logs double, chain double")
    scored = encoded.drop("rare").select(*[c.split()[0] for c in schema.split(", ")[:-1]], "symbols").mapInArrow(run, schema)
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count(F.lit(1)).alias("n_rare")))
    logs, n_rare = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + n_rare).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("all_logs") + logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("chain") + F.col("other_logs") + logs
         - F.col("n_other") * float(np.log10(n_other + distinct_other + 1))).alias("score"))
