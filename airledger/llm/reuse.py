"""Byte-level BPE of whole texts that encodes shared passages once.

Texts are cut where a rolling hash of the last bytes hits a fixed value, so equal
passages are cut alike wherever they stand. Texts with the same smallest chunk hash,
as copies and many near copies have, come to the same task, which encodes each distinct
chunk once. A chunk's outer
words depend on what stands next to it: the text around every join is encoded
anew, from the last place before it to the first one after it at which the ids
are the same with or without the other side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tokens import TextEncoder, kept_for_next_task, load_tokenizer

_WINDOW = 8
_EVERY = 512          # bytes between cuts, on average
_SHORTEST = 64        # bytes of a chunk, but for the last of a text
_BATCH_CHARS = 2_000_000
_KNOWN_CHARS = 8_000_000
_SAFE = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> list[str]:
    """The text in pieces that depend on nearby bytes alone."""
    data = text.encode()
    n = len(data) - _WINDOW
    if n <= 0:
        return [text] if text else []
    rolling = np.ndarray((n,), "<u8", data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    follows = np.frombuffer(data, np.uint8)[_WINDOW:]
    ends = (np.flatnonzero((rolling % np.uint64(_EVERY) == 0) & (follows & 0xC0 != 0x80)) + _WINDOW).tolist()
    out, start, i = [], 0, 0
    while (i := bisect_left(ends, start + _SHORTEST, i)) < len(ends):
        out.append(data[start:ends[i]].decode())
        start = ends[i]
    return [*out, data[start:].decode()]


def _parts(chunk: str) -> tuple[str, str, str]:
    """What comes before the first, between, and after the last safe place to cut a chunk."""
    first = _SAFE.search(chunk)
    if not first:
        return chunk, "", ""
    last = chunk.rfind(" ", 0, len(chunk) - 1)
    while not (chunk[last - 1:last].strip() and chunk[last + 1:last + 2].strip()):
        last = chunk.rfind(" ", 0, last)
    return chunk[:first.start()], chunk[first.start():last], chunk[last:]


class ChunkEncoder:
    """Ids of texts, with the ids of known chunks and joins copied."""

    def __init__(self, path: str):
        self.encoder = TextEncoder(path, True, max_words=700_000)  # chunks need room as well
        self.parts: dict[str, tuple[str, str, str]] = {}
        self.ids: dict[str, np.ndarray] = {}
        self.chars = 0

    def _sections(self, text: str) -> Iterator[str]:
        """The insides of the chunks and the text around each join, in order."""
        pending: list[str] = []
        for chunk in chunks(text):
            if chunk not in self.parts:
                self.parts[chunk] = _parts(chunk)
                self.chars += len(chunk)
            head, inside, tail = self.parts[chunk]
            pending.append(head)
            if tail:
                yield "".join(pending)
                if inside:
                    yield inside
                pending = [tail]
        yield "".join(pending)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.chars > _KNOWN_CHARS:  # bounds memory, changes no result
            self.parts, self.ids, self.chars = {}, {}, 0
        sections = [list(self._sections(text)) for text in texts]
        new = list({s: None for own in sections for s in own if s not in self.ids})
        ids, counts = self.encoder.encode(new)
        self.ids.update(zip(new, np.split(ids, np.cumsum(counts)[:-1])))
        return [np.concatenate([self.ids[s] for s in own]) for own in sections]


def _batches(batches: Iterator[pa.RecordBatch], size) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``size(row)`` adds up to ``_BATCH_CHARS`` at most, or of one row."""
    for batch in batches:
        start = total = 0
        for i in range(batch.num_rows):
            own = size(batch, i)
            if total and total + own > _BATCH_CHARS:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += own
        if batch.num_rows > start:
            yield batch.slice(start)


def encode_documents(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """(doc_id, input_ids) of every row, as the tokenizer encodes the whole text.

    With ``decoded``, the text that the ids give when decoded comes as a third
    column of that name, as from ``decode_documents``.

    No special tokens are added, and nothing is truncated or padded. A null text
    is empty and has no ids; repeated rows and ids stay. The file must be a
    byte-level BPE whose pre-tokenizer keeps a blank with the word after it.
    """

    def smallest_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            keys = [min((xxh3_64_intdigest(c) for c in chunks(t)), default=0) >> 1 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["doc_id", "text", "chunk"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with kept_for_next_task(ChunkEncoder, tokenizer_path) as encoder:
            for batch in _batches(batches, lambda b, i: len(b.column(1)[i].as_buffer() or b"")):
                ids = encoder.encode(batch.column(1).to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = {"doc_id": batch.column(0),
                           "input_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))}
                if decoded:
                    columns["decoded"] = pa.array([_decode(own, tokenizer_path) for own in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Rebalancing brings texts with one key together, but splits a group that is too large for a task.
    return (texts.mapInArrow(smallest_hash, "doc_id long, text string, chunk long").hint("rebalance", "chunk")
            .select("doc_id", "text").mapInArrow(
                run, "doc_id long, input_ids array<int>" + ", decoded string" * decoded))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its input_ids, special tokens included.

    Bytes that don't form a character become the replacement character.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, lambda b, i: len(b.column(1)[i]) * 4):
            texts = [_decode(ids.values.to_numpy(), tokenizer_path) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "input_ids", "decoded"])

    return encoded.select("doc_id", "input_ids").mapInArrow(
        run, "doc_id long, input_ids array<int>, decoded string")


def _decode(ids: np.ndarray, path: str) -> str:
    return b"".join(map(_pieces(path).__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _pieces(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level file, which shows bytes as printable characters."""
    tokenizer = load_tokenizer(path)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    return [special[i] if i in special else bytes(byte_of[c] for c in tokenizer.id_to_token(i))
            for i in range(tokenizer.get_vocab_size())]
