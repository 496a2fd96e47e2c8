"""Removal of text that an earlier document already holds, to the byte.

A byte goes if it lies in a stretch of ``length`` bytes that also occurs in a
document with a smaller id. The suffixes of all documents are too many to sort,
so each suffix is filed under the smallest hash of the short strings within its
first ``length`` bytes: equal suffixes have equal keys, and neighbours mostly
share one. Only suffixes whose key occurs more than once travel on. They are
dealt out by key, and each share keeps a logarithmic family of sorted indexes:
batches of documents are sorted, scanned against the existing levels, and levels
of like size are merged.

Documents are handled in blocks of about ``_BLOCK_BYTES``; block and share sizes
don't depend on the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from airledger.llm.tokens import release_memory

_BLOCK_BYTES = 12_000_000
_SEED_BYTES = 16            # of the short strings whose hashes serve as keys
_SLICE = 250_000            # suffixes worked on at once, with about 100 bytes each
_LAST = np.iinfo(np.int64).max
_MIX = [np.uint64(m) for m in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _eights(data: bytes, n: int, at: int = 0) -> np.ndarray:
    """The eight bytes from each of the positions at, at + 1, ... as n numbers."""
    return np.ndarray((n,), "<u8", data, at, (1,))


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * _MIX[2]
    return h ^ (h >> np.uint64(31))


def suffix_runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, starts, ends): runs of neighbouring suffixes with one key; ends are exclusive."""
    suffixes = len(data) - length + 1
    width = length - _SEED_BYTES + 1  # short strings in a suffix's first bytes
    for lo in range(0, suffixes, _SLICE):
        n = min(_SLICE, suffixes - lo)
        low = _mix(_eights(data, n + width - 1, lo) * _MIX[0] ^ _eights(data, n + width - 1, lo + 8) * _MIX[1])
        span = 1
        while span * 2 <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:n], low[width - span:width - span + n])
        starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        yield _mix(low[starts]), lo + starts, lo + np.append(starts[1:], n)


def prefix_hashes(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of the first ``length`` bytes of every suffix that has as many."""
    n = len(data) - length + 1
    h = np.full(n, length, np.uint64)
    for at in [*range(0, length - 7, 8), length - 8]:
        h = _mix(h ^ _eights(data, n, at) * _MIX[0])
    return h


class SuffixLevels:
    """Sorted indexes (hash -> smallest document) of geometrically growing size."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index a batch; True where a document with a smaller id has the same hash.

        Batches must come in the order of their documents.
        """
        order = np.lexsort((docs, hashes))
        first = np.concatenate([[True], np.diff(hashes[order]) != 0])
        batch = hashes[order][first], docs[order][first]
        found = np.zeros(len(hashes), bool)
        found[order] = batch[1][np.cumsum(first) - 1] < docs[order]
        for known, owner in self.levels:
            at = np.minimum(np.searchsorted(known, batch[0]), len(known) - 1)
            earlier = np.where(known[at] == batch[0], owner[at], _LAST)
            found[order] |= earlier[np.cumsum(first) - 1] < docs[order]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(batch[0]):
            batch = self._merge(self.levels.pop(), batch)
        self.levels.append(batch)
        return found

    @staticmethod
    def _merge(a: tuple, b: tuple) -> tuple:
        hashes, docs = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
        order = np.argsort(hashes, kind="stable")  # a holds the smaller documents and comes first
        first = np.concatenate([[True], np.diff(hashes[order]) != 0])
        return hashes[order][first], docs[order][first]


def _documents(block: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(rows, ids, texts) of a block in a fixed order; a missing id counts as the largest."""
    ids = block.column("doc_id").fill_null(_LAST).to_pylist()
    texts = block.column("_data").to_pylist()
    rows = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    return np.array(rows, np.int64), np.array([ids[i] for i in rows], np.int64), [texts[i] for i in rows]


def _pack(**columns) -> dict:
    return {k: [v.tobytes() if isinstance(v, np.ndarray) else v] for k, v in columns.items()}


def _tables(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables([schema.empty_table(), *(pa.table(r, schema=schema) for r in rows)])


def _by_share(keys: np.ndarray, n_shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """(share, positions of its keys) of all shares that have some."""
    share = (keys >> np.uint64(32)) % np.uint64(n_shares)
    order = np.argsort(share, kind="stable")
    cuts = np.flatnonzero(np.diff(share[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(share[part[0]]), part


_KEYS = pa.schema([("share", pa.int64()), ("block", pa.int64()), ("keys", pa.binary())])
_RUNS = pa.schema([("share", pa.int64()), ("block", pa.int64()), ("doc_ids", pa.binary()), ("docs", pa.binary()),
                   ("starts", pa.binary()), ("sizes", pa.binary()), ("data", pa.binary()), ("found", pa.binary())])
_FOUND = pa.schema([("block", pa.int64()), ("found", pa.binary())])


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def _key_sets(block: pa.Table, length: int, n_shares: int) -> pa.Table:
    """The distinct keys of a block's suffixes, by share."""
    found = [keys for data in block.column("_data").to_pylist() for keys, _, _ in suffix_runs(data, length)]
    keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    number = block.column("_block")[0].as_py()
    return _tables([_pack(share=share, block=number, keys=keys[at].astype(np.uint32))
                    for share, at in _by_share(keys, n_shares)], _KEYS)


def _shared_keys(share: pa.Table) -> pa.Table:
    """Of each block's keys, those that another block has, too."""
    sets = [np.frombuffer(k, np.uint32) for k in share.column("keys").to_pylist()]
    every = np.sort(np.concatenate(sets))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    number = share.column("share")[0].as_py()
    return _tables([_pack(share=number, block=block, keys=both) for block, own in
                    zip(share.column("block").to_pylist(), sets) if len(both := np.intersect1d(own, twice, True))], _KEYS)


def _candidates(block: pa.Table, shared: pa.Table, length: int, n_shares: int) -> pa.Table:
    """The runs of a block whose suffixes may occur elsewhere, by share.

    Of equal runs only the document with the smallest id goes on; in the others
    every suffix is found already.
    """
    from xxhash import xxh3_64_intdigest

    if not block.num_rows:
        return _RUNS.empty_table()
    _, doc_ids, data = _documents(block)
    runs = [(keys, np.full(len(keys), i), starts, ends) for i, text in enumerate(data)
            for keys, starts, ends in suffix_runs(text, length)]
    if not runs:
        return _RUNS.empty_table()
    keys, docs, starts, ends = (np.concatenate(c) for c in zip(*runs))
    del runs
    elsewhere = {n: np.frombuffer(k, np.uint32) for n, k in zip(*(shared.column(c).to_pylist() for c in ("share", "keys")))}
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    same = np.diff(keys[order]) == 0
    again[order[1:]] |= same
    again[order[:-1]] |= same
    for share, at in _by_share(keys, n_shares):
        if share in elsewhere:
            again[at] |= np.isin(keys[at].astype(np.uint32), elsewhere[share])
    keys, docs, starts, ends = (c[again] for c in (keys, docs, starts, ends))
    texts = [data[d][a:b + length - 1] for d, a, b in zip(docs.tolist(), starts.tolist(), ends.tolist())]
    ids = doc_ids[docs]
    _, equal = np.unique(np.array([xxh3_64_intdigest(t) for t in texts], np.uint64), return_inverse=True)
    smallest = np.full(len(texts), _LAST)
    np.minimum.at(smallest, equal, ids)
    later = ids > smallest[equal]
    number = block.column("_block")[0].as_py()
    rows = []
    for share, at in _by_share(keys, n_shares):
        go, done = at[~later[at]], at[later[at]]
        rows.append(_pack(share=share, block=number, doc_ids=ids[go], docs=docs[go].astype(np.int64), starts=starts[go],
                          sizes=np.array([len(texts[i]) for i in go.tolist()], np.int64),
                          data=b"".join(texts[i] for i in go.tolist()),
                          found=np.stack([docs[done], starts[done], ends[done]], 1).astype(np.int64)))
    return _tables(rows, _RUNS)


def _earlier(share: pa.Table, length: int) -> pa.Table:
    """(document, first, last + 1) of the suffixes in a share that an earlier document has."""
    rows = share.to_pylist()
    found = [_pack(block=r["block"], found=r["found"]) for r in rows if r["found"]]
    ids, docs, starts, sizes = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows])
                                for c in ("doc_ids", "docs", "starts", "sizes"))
    blocks = np.repeat([r["block"] for r in rows], [len(r["sizes"]) // 8 for r in rows])
    data = b"".join(r["data"] for r in rows)
    del rows
    at = np.cumsum(sizes) - sizes
    order = np.argsort(ids, kind="stable")
    levels, hits = SuffixLevels(), []
    batch_of = np.cumsum(sizes[order]) // _SLICE
    for batch in np.split(order, np.flatnonzero(np.diff(batch_of)) + 1):
        if not len(batch):
            continue
        counts = sizes[batch] - length + 1
        text = b"".join(data[a:a + n] for a, n in zip(at[batch].tolist(), sizes[batch].tolist()))
        begins = np.cumsum(sizes[batch]) - sizes[batch]
        run = np.repeat(np.arange(len(batch)), counts)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        earlier = levels.add(prefix_hashes(text, length)[begins[run] + offset], ids[batch][run])
        turn = np.diff(run) != 0  # a span ends with its run
        first = np.flatnonzero(earlier & np.concatenate([[True], turn | ~earlier[:-1]]))
        last = np.flatnonzero(earlier & np.concatenate([turn | ~earlier[1:], [True]]))
        own = batch[run[first]]
        hits.append(np.stack([blocks[own], docs[own], starts[own] + offset[first], starts[own] + offset[last] + 1], 1))
    hits = np.concatenate([np.zeros((0, 4), np.int64), *hits])
    hits = hits[np.argsort(hits[:, 0], kind="stable")]
    for part in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1):
        if len(part):
            found.append(_pack(block=int(part[0, 0]), found=np.ascontiguousarray(part[:, 1:])))
    return _tables(found, _FOUND)


def _remove(block: pa.Table, found: pa.Table, length: int) -> pa.Table:
    """The texts of a block without the bytes that the found suffixes begin with."""
    spans = np.frombuffer(b"".join(found.column("found").to_pylist()), np.int64).reshape(-1, 3)
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    cuts = np.searchsorted(spans[:, 0], np.arange(block.num_rows + 1))
    rows, _, texts = _documents(block)
    out = []
    for i, data in enumerate(texts):
        _, first, last = spans[cuts[i]:cuts[i + 1]].T
        last = np.maximum.accumulate(last + length - 1)
        new = np.concatenate([[True], first[1:] > last[:-1]])[:len(first)]
        begins, ends = first[new], last[np.append(new[1:], True)[:len(first)]]
        kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(data)]))
        out.append((len(data), len(data) - len(kept), len(begins), kept))
    result = block.take(rows).drop_columns(["_block", "_data"])
    for name, column in zip(("n_bytes", "n_removed", "n_spans", "kept"), zip(*out)):
        result = result.append_column(name, pa.array(column, pa.binary() if name == "kept" else pa.int64()))
    return result


def _released(result: pa.Table) -> pa.Table:
    """``result``, after the memory that making it took has gone back to the system."""
    release_memory()
    return result


def remove_earlier_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without text, but with n_bytes, n_removed, n_spans and kept for every row.

    ``kept`` holds the UTF-8 bytes of the text that don't lie in any ``length``
    bytes which also start in a document with a smaller doc_id; n_spans counts
    the unbroken stretches removed. Texts are compared as given, not after
    removal, and matches never reach over two documents. A null text is empty, a
    null doc_id counts as the largest, and rows with equal doc_ids don't remove
    from each other. ``length`` is 24 at least. Existing columns with the names
    of new ones are replaced.
    """
    if length < _SEED_BYTES + 8:
        raise ValueError(f"length must be at least {_SEED_BYTES + 8}")
    other = [c for c in docs.columns if c not in ("doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept")]
    rows = docs.select(F.col("doc_id").cast("long"), *other, F.coalesce("text", F.lit("")).cast("binary").alias("_data"))
    schema = StructType([*rows.schema[:-1], *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / _BLOCK_BYTES))
    partitions = min(n, 10_000)
    # The texts are shuffled once; the three uses below read the same shuffle files.
    blocks = rows.withColumn("_block", F.pmod(F.xxhash64("doc_id", "_data"), F.lit(n))).repartition(partitions, "_block")
    keys = blocks.groupBy("_block").applyInArrow(lambda b: _released(_key_sets(b, length, n)), _sql(_KEYS))
    shared = keys.repartition(partitions, "share").groupBy("share").applyInArrow(lambda s: _released(_shared_keys(s)), _sql(_KEYS))
    runs = (blocks.groupBy("_block").cogroup(shared.repartition(partitions, "block").groupBy("block"))
            .applyInArrow(lambda b, s: _released(_candidates(b, s, length, n)), _sql(_RUNS)))
    found = runs.repartition(partitions, "share").groupBy("share").applyInArrow(
        lambda s: _released(_earlier(s, length)), _sql(_FOUND))
    return (blocks.groupBy("_block").cogroup(found.repartition(partitions, "block").groupBy("block"))
            .applyInArrow(lambda b, f: _released(_remove(b, f, length)), schema))
