"""Near copies by SimHash: fingerprints meet at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import LOWER, SPACE, flat_bytes, per_value, read_table, runs, settled, text_slices
from sparkfolio.llm.components import connected_components

SEED = 42
#: Groups at one anchor up to this size are compared pair by pair in whole arrays, larger ones by growing clusters.
SMALL_GROUP = 8


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of every text over the XXH64 of its word shingles; zero for a text without words."""
    data, bounds = flat_bytes(column)
    data = LOWER[data]
    starts, ends = runs(~SPACE[data], bounds)
    borders = per_value(starts, bounds)
    solid = ~SPACE[data]
    # words of the slice with one space after each, so that a shingle is a plain byte range
    size = ends - starts
    to = np.cumsum(size + 1) - (size + 1)
    joined = np.full(int(size.sum()) + len(size), 32, np.uint8)
    joined[np.flatnonzero(solid) + np.repeat(to - starts, size)] = data[solid]
    blob, begin, end = joined.tobytes(), to.tolist(), (to + size).tolist()
    out = np.zeros(len(bounds) - 1, np.uint64)
    digest = xxhash.xxh64_intdigest
    for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
        if a == b:
            continue
        last = [end[b - 1]] if b - a < shingle else end[a + shingle - 1:b]
        h = np.fromiter((digest(blob[x:y], SEED) for x, y in zip(begin[a:b], last)), np.uint64, len(last))
        ones = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(h), bitorder="little").view(np.uint64)[0]
    return out


class HammingAnchors:
    """Anchors that every pair of fingerprints within ``bits`` differing bits shares.

    The fingerprint is cut into ``bits // 2 + 1`` blocks, so that one block of a linked pair differs in one bit at
    most.  The anchors of a block are the words of a Hamming code, whose covering radius is one: the anchor next to
    either fingerprint is then within two bits of the other.  A fingerprint goes to all anchors within two bits.
    """

    def __init__(self, bits: int):
        if not 0 <= bits < 64:
            raise ValueError("bits must be from 0 to 63")
        self.blocks = bits // 2 + 1
        self.width = 64 // self.blocks
        self.checks = (self.width + 1).bit_length() - 1
        n = (1 << self.checks) - 1
        self.mask = np.uint64((1 << n) - 1)
        self.parity = [np.uint64(sum(1 << (p - 1) for p in range(1, n + 1) if p >> j & 1)) for j in range(self.checks)]
        flips = [[0]] + [[1 << (s - 1), *((1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, n + 1) if i < i ^ s)]
                         for s in range(1, n + 1)]
        self.counts = np.array([len(x) for x in flips])
        self.first = np.cumsum(self.counts) - self.counts
        self.flips = np.array([y for x in flips for y in x], np.uint64)

    def of(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the fingerprint and anchor, for every anchor that it goes to."""
        rows, anchors = [], []
        for k in range(self.blocks):
            x = (prints >> np.uint64(k * self.width)) & self.mask
            syndrome = np.zeros(len(x), np.int64)
            for j, parity in enumerate(self.parity):
                syndrome |= (np.bitwise_count(x & parity).astype(np.int64) & 1) << j
            n = self.counts[syndrome]
            row = np.repeat(np.arange(len(x)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            word = x[row] ^ self.flips[self.first[syndrome][row] + step]
            rows.append(row)
            anchors.append(word * np.uint64(self.blocks) + np.uint64(k) if self.blocks > 1 else word)
        return np.concatenate(rows), np.concatenate(anchors).view(np.int64)


def cluster_links(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is reachable within one group: a tree for each cluster, not all pairs."""
    left, queue, a, b = np.arange(len(prints)), [], [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        i = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[i]) <= bits
        found, left = left[near], left[~near]
        queue.extend(found)
        a.append(np.full(len(found), i))
        b.append(found)
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64),) * 2


def _compare(bits: int):
    """Compare the fingerprints of each anchor; rows come sorted by anchor."""

    def links(anchor: np.ndarray, prints: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        cut = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1], [True])))
        size = np.diff(cut)
        small = np.repeat(size <= SMALL_GROUP, size)
        a, b = [], []
        for step in range(1, SMALL_GROUP):
            i = np.flatnonzero((anchor[step:] == anchor[:-step]) & small[step:])
            if not len(i):
                break
            i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= bits]
            a.append(node[i])
            b.append(node[i + step])
        for k in np.flatnonzero(size > SMALL_GROUP):
            own = slice(cut[k], cut[k + 1])
            i, j = cluster_links(prints[own], bits)
            a.append(node[own][i])
            b.append(node[own][j])
        flat = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in flat], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []  # rows of an anchor that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            now = tuple(batch.column(k).to_numpy() for k in range(3))
            if now[0][0] == now[0][-1] and (not held or held[0][0][0] == now[0][0]):
                held.append(now)
                continue
            whole = [np.concatenate(x) for x in zip(*held, now)]
            cut = np.searchsorted(whole[0], whole[0][-1])
            yield links(whole[0][:cut], whole[1][:cut].view(np.uint64), whole[2][:cut])
            held = [tuple(x[cut:] for x in whole)]
        if held:
            anchor, prints, node = (np.concatenate(x) for x in zip(*held))
            yield links(anchor, prints.view(np.uint64), node)

    return run


def near_copies(docs: DataFrame, shingle: int = 3, bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and component of every document: (key, fingerprint, component_id).

    Documents whose fingerprints differ in ``bits`` bits or fewer are linked, and ``component_id`` is the smallest
    key reachable.  Texts without words, null ones included, have fingerprint zero and are linked like any other.
    Only distinct fingerprints are compared, so copies cost nothing.  ``key`` is a non-null long; repeated keys keep
    a row each.
    """
    anchors = HammingAnchors(bits)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fingerprints(part.column("text"), shingle).view(np.int64))],
                                             names=["id", "print"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, node = batch.column("print").to_numpy(), batch.column("node").to_numpy()
            for k in range(0, len(value), 20_000):
                row, anchor = anchors.of(value[k:k + 20_000].view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(value[k:][row]), pa.array(node[k:][row])],
                                                 names=["anchor", "print", "node"])

    own = settled(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
                  .mapInArrow(prints, "id long, print long"), "fingerprints")
    distinct = own.groupBy("print").agg(F.min("id").alias("node"))
    met = (distinct.mapInArrow(spread, "anchor long, print long, node long")
           .repartition("anchor").sortWithinPartitions("anchor"))
    roots = connected_components(met.mapInArrow(_compare(bits), "a long, b long"))
    # written first, as the join can split a fingerprint that very many documents share only if both sides are dealt for it
    labels = settled(distinct.join(roots, "node", "left")
                     .select("print", F.coalesce("root", "node").alias("component_id")), "labels")
    return own.join(labels, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return near_copies(read_table(spark, base_dir, "documents"), shingle=3, bits=3)
