"""SimHash near-copies by ball hashing that meets in the middle.

Two fingerprints within ``max_bits`` of each other share a variant that is at
most half as far from both. Every distinct fingerprint therefore goes to each
bucket (leading bits of a variant) that one of its variants falls into; there
its variants are expanded, and fingerprints that collide on one are linked.
Shipping buckets instead of the variants keeps the shuffle small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tokens import release_memory
from airledger.operators.graph import connected_components
from airledger.session import shared_root

_BLOCK = 16_384          # shingles whose bits are counted at once
_LEAF = 1_000_000        # variants compared at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed integer.

    A-Z are lower-cased and words are parted by ASCII white space. A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    starts, ends = starts[:n].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, _BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[lo:lo + _BLOCK], ends[lo:lo + _BLOCK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _masks(bits: int, most: int) -> np.ndarray:
    """All numbers below 2^bits with at most ``most`` ones."""
    return np.array([sum(1 << b for b in flips) for r in range(most + 1) for flips in combinations(range(bits), r)],
                    np.uint64)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node linked with it."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _collisions(values: np.ndarray, left: np.ndarray, owner: np.ndarray, bits: int, max_bits: int,
                originals: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked owners: ``values`` may still flip ``left`` of their lowest ``bits`` bits to meet."""
    sizes = {r: sum(math.comb(bits, i) for i in range(r + 1)) for r in np.unique(left).tolist()}
    if len(values) < 2:
        return
    if bits > 8 and sum(int((left == r).sum()) * size for r, size in sizes.items()) > _LEAF:
        top = (values >> np.uint64(bits - 1)) & np.uint64(1)  # take the next bit as given: both of its values
        for bit in (0, 1):
            room = left - (top != bit)
            keep = room >= 0
            yield from _collisions(values[keep], room[keep], owner[keep], bits - 1, max_bits, originals)
        return
    low = values & np.uint64((1 << bits) - 1)
    variants, owners = [], []
    for r in sizes:
        own = left == r
        masks = _masks(bits, r)
        variants.append((low[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(owner[own], len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.sort(variants)
    shared = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    hit = shared[at] == variants
    at, owners = at[hit], owners[hit]
    first = np.full(len(shared), np.iinfo(np.int64).max)
    np.minimum.at(first, at, owners)
    a, b = first[at], owners
    near = (a != b) & (np.bitwise_count(originals[a] ^ originals[b]) <= max_bits)
    yield a[near], b[near]


def _prefix_bits(n: int, radius: int) -> int:
    """Leading bits that spread the variants of n fingerprints over buckets of about eight million."""
    variants = n * sum(math.comb(64, r) for r in range(radius + 1))
    return min(24, max(4, math.ceil(math.log2(max(variants, 1) / 2**23))))


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that join all within ``max_bits`` of each other.

    Within a bucket, linked fingerprints are tied to the smallest of their
    group instead of pair by pair, so a group of any size adds one link for each
    member and bucket, and two fingerprints are connected exactly if a chain of
    steps of at most ``max_bits`` joins them.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the distance to the meeting point")
    radius = max_bits // 2
    bits = _prefix_bits(prints.count(), radius)
    masks = F.array(*[F.lit(int(m)) for m in _masks(bits, radius)])
    top = F.shiftrightunsigned("fp", 64 - bits)
    spread = prints.select("fp", F.explode(masks).alias("mask")).select(
        top.bitwiseXOR(F.col("mask")).alias("bucket"), "fp",
        (F.lit(radius) - F.bit_count("mask")).alias("room"))

    def run(table: pa.Table) -> pa.Table:
        prints = table.column("fp").to_numpy().view(np.uint64)
        found = [*_collisions(prints, table.column("room").to_numpy(), np.arange(len(prints)), 64 - bits, max_bits,
                              prints)]
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
        root = _roots(len(prints), a, b)
        own = root != np.arange(len(prints))
        return pa.table({"a": prints[root[own]].view(np.int64), "b": prints[own].view(np.int64)})

    # Little data, much work: a fixed number of partitions keeps Spark from merging them.
    return spread.repartition(2 ** min(bits, 12), "bucket").groupBy("bucket").applyInArrow(run, "a long, b long")


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that links lead to. Null and
    blank texts have fingerprint 0 and are linked like all others. Equal
    fingerprints are handled as one, so a group of copies costs no more than one
    text. Rows keep their number, also with repeated or null doc_ids.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()  # one pass over the texts
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    groups = connected_components(near_fingerprints(distinct.select("fp"), max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "doc_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(classes, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
