"""Token files: ids of all documents in order, packed by patched frame of reference.

A file is a Parquet part; each of its rows is a segment of whole documents. The
segment's bytes are a header, the number of ids of each document, the place where
each block starts, and the blocks. A block of 2048 ids holds its minimum, the
differences to it in as many bits as nine in ten of them need, and the rest of
the larger ones in an exception list. Spark writes the parts and commits them
together, so a lost executor leaves nothing half-written.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.tokens import TextEncoder, kept_for_next_task

_BLOCK = 2048
_FITTING = 0.9            # share of a block's ids that need no exception
_SEGMENT_CHARS = 8_000_000
_HEADER = struct.Struct("<4sIQ")     # mark, documents, ids
_BLOCK_HEADER = struct.Struct("<IBH")  # minimum, bits, exceptions


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """The segment of documents whose ids, one after another, are ``ids``."""
    n = -(-len(ids) // _BLOCK)
    blocks = np.concatenate([ids, np.repeat(ids[-1:], n * _BLOCK - len(ids))]).astype(np.uint32).reshape(n, _BLOCK)
    low = blocks.min(1) if n else np.zeros(0, np.uint32)
    rest = blocks - low[:, None]
    fitting = np.partition(rest, int(_BLOCK * _FITTING), 1)[:, int(_BLOCK * _FITTING)]
    bits = np.ceil(np.log2(fitting + 1.0)).astype(np.int64)
    packed: list[bytes] = [b""] * n
    for width in np.unique(bits).tolist():
        own = np.flatnonzero(bits == width)
        for part in np.array_split(own, -(-len(own) // 256)):
            cells = np.unpackbits(rest[part].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
            data = np.packbits(cells.reshape(len(part), -1), axis=1)
            for i, row in zip(part.tolist(), data):
                packed[i] = row.tobytes()
    over = rest >> bits[:, None].astype(np.uint32)
    row, place = np.nonzero(over)
    cuts = np.searchsorted(row, np.arange(n + 1)).tolist()
    place, over = place.astype("<u2"), over[row, place].astype("<u4")
    body = [b"".join((_BLOCK_HEADER.pack(m, w, b - a), data, place[a:b].tobytes(), over[a:b].tobytes()))
            for m, w, data, a, b in zip(low.tolist(), bits.tolist(), packed, cuts, cuts[1:])]
    starts = np.cumsum([0, *map(len, body)]).astype("<u4")
    return b"".join([_HEADER.pack(b"PFOR", len(lengths), len(ids)), lengths.astype("<u8").tobytes(), starts.tobytes(),
                     *body])


def unpack_ids(data: bytes, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(ids first to last - 1, ids of each document); only the blocks in question are read."""
    mark, documents, total = _HEADER.unpack_from(data)
    if mark != b"PFOR":
        raise ValueError("not a segment of token ids")
    lengths = np.frombuffer(data, "<u8", documents, _HEADER.size).astype(np.int64)
    n, at = -(-total // _BLOCK), _HEADER.size + 8 * documents
    starts = (np.frombuffer(data, "<u4", n + 1, at).astype(np.int64) + at + 4 * (n + 1)).tolist()
    last = total if last is None else min(last, total)
    out = [np.zeros(0, np.uint32)]
    for i in range(first // _BLOCK, -(-last // _BLOCK)):
        low, bits, n_over = _BLOCK_HEADER.unpack_from(data, starts[i])
        begin, size = starts[i] + _BLOCK_HEADER.size, _BLOCK * bits // 8
        cells = np.zeros((_BLOCK, 32), np.uint8)
        cells[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8, size, begin)).reshape(_BLOCK, bits)
        rest = np.packbits(cells, axis=1).view(">u4").ravel().astype(np.uint32)
        place = np.frombuffer(data, "<u2", n_over, begin + size)
        rest[place] |= np.frombuffer(data, "<u4", n_over, begin + size + 2 * n_over) << np.uint32(bits)
        out.append(rest + np.uint32(low))
    skipped = first // _BLOCK * _BLOCK
    return np.concatenate(out)[first - skipped:last - skipped], lengths


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of doc_id.

    ``end_id`` closes each document. A null text is empty, documents without an
    id come first, and rows that share an id stay apart, in the order of their
    texts. The tokenizer must be byte-level.
    """
    schema = pa.schema([("part", pa.int64()), ("segment", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("data", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, start = TaskContext.get().partitionId(), 0, 0

        def close(encoder, doc_ids, texts):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            row = [part, segment, start, len(ids), doc_ids, pack_ids(ids, counts + 1)]
            return len(ids), pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        doc_ids, texts, chars = [], [], 0
        with kept_for_next_task(TextEncoder, tokenizer_path, True) as encoder:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    doc_ids.append(doc_id)
                    texts.append(text.as_py())
                    chars += len(texts[-1]) + 1
                    if chars >= _SEGMENT_CHARS:
                        n, row = close(encoder, doc_ids, texts)
                        yield row
                        segment, start, doc_ids, texts, chars = segment + 1, start + n, [], [], 0
            if doc_ids:
                yield close(encoder, doc_ids, texts)[1]

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "part long, segment long, start long, n_tokens long, doc_ids array<long>, data binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    files = spark.read.schema("part long, segment long, start long, n_tokens long, doc_ids array<long>, data binary"
                              ).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, data = (column[row] for column in batch.columns)
                ids, lengths = unpack_ids(data.as_py())
                ends = np.cumsum(lengths)
                ids = ids.astype("<u4").tobytes()
                own = [ids[4 * a:4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(own), pa.int64()), doc_ids.values, pa.array(start.as_py() + ends - lengths),
                     pa.array(lengths), pa.array(own, pa.binary())], ["part", "doc_id", "start", "n_tokens", "ids"])

    # One row for each file, so it can go to every task.
    before = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (files.select("part", "start", "doc_ids", "data")
            .mapInArrow(run, "part long, doc_id long, start long, n_tokens long, ids binary")
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
