"""Packing of documents into training sequences of related texts.

Documents are sorted by lexical keys, which texts that share much of their wording
are likely to have in common, and cut into shards of bounded size. Each shard gets a
BM25 index. A seed document asks it for the neighbours that are still unused; they
fill the seed's sequence, best first, and the last one is cut where the sequence
ends. What is left of it is the next seed. Work grows in line with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tokens import TextEncoder, kept_for_next_task
from airledger.session import new_run_dir

_SHARD_DOCS, _SHARD_TOKENS = 1000, 2_000_000
_TASK_TOKENS = 8_000_000
_COMMON = 16        # terms in more documents of a shard are multiplied as a matrix
_K1, _B = 1.2, 0.75
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_PIECE_NAMES = [column.split()[0] for column in _PIECES.split(", ")]
_PIECE_TYPES = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3


class LexicalIndex:
    """BM25 scores within a shard; ``docs`` are arrays of token ids."""

    def __init__(self, docs: list[np.ndarray]):
        n, lengths = len(docs), np.array([len(d) for d in docs])
        terms, times = zip(*(np.unique(d, return_counts=True) for d in docs))
        doc = np.repeat(np.arange(n), [len(t) for t in terms])
        term, times = np.concatenate(terms).astype(np.int64), np.concatenate(times)
        found = np.bincount(term)
        idf = np.log(1 + (n - found + 0.5) / (found + 0.5))
        weight = (idf[term] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * lengths[doc] / lengths.mean()))).astype("f4")

        column = np.where(found > _COMMON, np.cumsum(found > _COMMON) - 1, -1)[term]
        common, matrix = column >= 0, np.zeros((n, int(column.max()) + 1), "f4")
        matrix[doc[common], column[common]] = weight[common]
        self.scores = (matrix > 0).astype("f4") @ matrix.T
        order = np.argsort(term[~common], kind="stable")
        doc, term, weight = (x[~common][order] for x in (doc, term, weight))
        times = found[term]  # each seed that has a rare term meets all documents that have it
        first = np.searchsorted(term, term)
        at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        self.scores += np.bincount(np.repeat(doc, times) * n + doc[at], weight[at], n * n).reshape(n, n)
        self.unused = np.ones(n, bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share a term with the seed, best first; ties by position."""
        found = np.flatnonzero((self.scores[seed] > 0) & self.unused)
        return found[np.argsort(-self.scores[seed, found], kind="stable")]


def fill_sequences(index: LexicalIndex, lengths: list[int], size: int, offset: int = 0) -> Iterator[tuple[int, int, int]]:
    """(document, start, length) of every piece in packing order; the first one begins at ``offset``."""
    waiting, seed, start = 0, None, 0
    while True:
        if seed is None:
            while waiting < len(lengths) and not index.unused[waiting]:
                waiting += 1
            if waiting == len(lengths):
                return
            seed, start = waiting, 0
            index.unused[seed] = False
        row, rest = iter(()), seed
        if lengths[seed] - start < size - offset:
            row = iter(index.neighbours(seed).tolist())
        while rest is not None:
            piece = min(lengths[rest] - start, size - offset)
            yield rest, start, piece
            start, offset = start + piece, offset + piece
            if offset == size:
                offset = 0
                break
            rest, start = next(row, None), 0
            if rest is not None:
                index.unused[rest] = False
        seed = rest if rest is not None and start < lengths[rest] else None


def lexical_keys(ids: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    """For each document, the smallest hash of two neighbouring ids.

    Two documents have the same key as often as such pairs of theirs are shared.
    """
    pairs = (ids[:-1].astype(np.uint32) * np.uint32(0x9E3779B1) ^ ids[1:].astype(np.uint32)) * np.uint32(factor)
    pairs = np.append(pairs ^ (pairs >> np.uint32(15)), np.uint32(0))
    pairs[ends - 1] = 2**32 - 1  # a document's last id has no neighbour
    return np.minimum.reduceat(pairs, np.append(0, ends[:-1])).astype(np.int64)


def text_blocks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts with about ``size`` bytes of text in the second column; none is empty."""
    block = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(block)]):
        yield batch.slice(start, end - start)


def encode_table(docs: DataFrame, tokenizer_path: str, end_id: int, known_words: int,
                 block_chars: int = 8_000_000) -> DataFrame:
    """Write (row, doc_id, n_tokens, key, next_key, ids) of all texts to the shared folder once, and read it back."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "packing")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        with kept_for_next_task(TextEncoder, tokenizer_path, False, known_words, block_chars) as encoder:
            for batch in (part for whole in batches for part in text_blocks(whole, block_chars)):
                ids, counts = encoder.encode(batch.column(1).to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.cumsum(counts + 1)
                keys = [lexical_keys(ids, ends, factor) for factor in (0x85EBCA6B, 0xC2B2AE35)]
                ids, ends = ids.astype("<u2" if encoder.small_ids else "<u4"), ends.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(ends))), batch.column(0), pa.array(counts + 1),
                     *(pa.array(k, pa.int64()) for k in keys),
                     pa.array([ids[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())], names)
                row += len(ends)

    schema = "row long, doc_id long, n_tokens long, key long, next_key long, ids binary"
    names = [column.split()[0] for column in schema.split(", ")]
    docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _ids(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """(doc_id, ids) of the documents of each shard, in order."""
    shard, tokens = [], 0
    for batch in batches:
        for doc_id, n, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if shard and (len(shard) == _SHARD_DOCS or tokens + n > _SHARD_TOKENS):
                yield shard
                shard, tokens = [], 0
            shard.append((doc_id, _ids(data.as_py(), n)))
            tokens += n
    if shard:
        yield shard


def _powers(n: int) -> Iterator[int]:
    """The powers of two that add up to n, largest first."""
    return (1 << bit for bit in range(n.bit_length() - 1, -1, -1) if n >> bit & 1)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   known_words: int = 1_200_000, block_chars: int = 8_000_000) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``size`` tokens.

    Returns doc_id, start, length, ids (little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset. Each id of each row of ``docs``, its
    closing ``end_id`` included, lies in exactly one piece. Sequences are full; what
    a task has left at its end goes to shorter ones whose lengths are powers of two.
    A null or empty text is just the closing id; repeated rows and ids are packed
    one by one; an empty table gives no pieces. The tokenizer must drop white space.
    A task remembers the ids of about ``known_words`` words, and encodes about
    ``block_chars`` characters at once; fewer take less memory and more time.
    """
    encoded = encode_table(docs, tokenizer_path, end_id, known_words, block_chars)
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    dealt = (encoded.repartitionByRange(max(1, round(total / _TASK_TOKENS)), "key", "next_key", "row")
             .sortWithinPartitions("key", "next_key", "row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset, last = TaskContext.get().partitionId() << 40, 0, []
        for shard in _shards(batches):
            pieces, lengths = [], [len(ids) for _, ids in shard]
            for d, start, n in fill_sequences(LexicalIndex([ids for _, ids in shard]), lengths, size, offset):
                last.append((shard[d][0], start, n, shard[d][1][start:start + n].astype("<u4").tobytes(), lengths[d],
                             sequence, offset))
                offset += n
                if offset == size:
                    pieces += last
                    sequence, offset, last = sequence + 1, 0, []
            if pieces:
                yield _batch(pieces)
        if last:
            yield _batch(_cut(last, [*_powers(offset)]))

    return dealt.select("doc_id", "n_tokens", "ids").mapInArrow(run, _PIECES)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), _PIECE_TYPES)], _PIECE_NAMES)


def _cut(pieces: list[tuple], sizes: list[int]) -> list[tuple]:
    """The pieces of one sequence dealt to sequences of the given sizes."""
    out, sequence, offset = [], pieces[0][5], 0
    for doc_id, start, n, data, doc_tokens, _, _ in pieces:
        while n:
            own = min(n, sizes[0] - offset)
            out.append((doc_id, start, own, data[:4 * own], doc_tokens, sequence, offset))
            start, n, data, offset = start + own, n - own, data[4 * own:], offset + own
            if offset == sizes[0]:
                sizes, sequence, offset = sizes[1:], sequence + 1, 0
    return out
