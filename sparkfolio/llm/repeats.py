"""Removes byte strings of 200 bytes or more that occur more than once in a corpus.

A full suffix array of a corpus takes many times its size.  Here only suffixes at content-defined places are kept: of
every 200 bytes in a row, the place whose next 100 bytes hash lowest.  Equal strings choose equal places, so no match
is missed.  Batches of documents give sorted levels of such suffixes, levels of equal rank merge, and a scan over
neighbours in the merged order finds the matches.  Where surroundings agree only in part, the 200-byte strings around
the place are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import flat_bytes, read_table, settled, text_slices

LENGTH = 200
#: Bytes hashed at a place; longer than common lines, so that these alone make no match.
GRAM = 100
#: Bytes of text hashed at a time; the hashes take about fifty times as much memory.
HASH_BYTES = 1 << 20
SUFFIX = "gram long, around long, id long, first int, starts int, known boolean"


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    both = []
    for x in (base, pow(base, -1, 1 << 64)):
        line = np.full(n + 1, x, np.uint64)
        line[0] = 1
        both.append(np.multiply.accumulate(line))
    return both[0], both[1]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hash of any substring of a byte array."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(1 << max(20, int(len(data)).bit_length()))
        table = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * self.up[:len(data)], out=self.total[1:])

    def all(self, size: int) -> np.ndarray:
        return _mix((self.total[size:] - self.total[:-size]) * self.down[:len(self.total) - size])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))


def choose_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, hash of the place's next bytes, hash of its surroundings, first string start and number of starts, for
    each chosen place.  The surroundings are all ``LENGTH``-byte strings that chose the place."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    hashes = Hashes(data)
    gram = hashes.all(GRAM)
    bits = np.uint64(int(len(data)).bit_length())
    low = (gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64)  # among equal hashes, the first place
    span, width = 1, LENGTH - GRAM + 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(data) - LENGTH + 1], low[width - span:][:len(data) - LENGTH + 1])
    place = (low & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(place)]
    valid = np.flatnonzero(np.arange(len(place)) + LENGTH <= bounds[1:][text])
    if not len(valid):
        return (np.zeros(0, np.int64),) * 5
    new = np.concatenate(([True], (place[valid[1:]] != place[valid[:-1]]) | (text[valid[1:]] != text[valid[:-1]])))
    first = valid[new]
    starts = np.diff(np.append(np.flatnonzero(new), len(valid)))
    at = place[first]
    around = hashes.of(first, first + starts - 1 + LENGTH) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return text[first], gram[at], _mix(around), first - bounds[text[first]], starts


def identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Texts with a 64-bit id made of key and text, so that equal keys with different texts stay apart."""
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).withColumn("id", F.xxhash64("key", "text"))


def sampled_suffixes(texts: DataFrame) -> DataFrame:
    """One row for each chosen place of ``texts`` (id, text).

    Surroundings that a slice of texts holds twice are ``known`` repeats.  One row of them stands for all in the scan;
    the others get a ``gram`` of their own, so that a very common passage doesn't meet in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=HASH_BYTES):
            text, gram, around, first, starts = choose_places(*flat_bytes(part.column("text")))
            _, one, which, copies = np.unique(gram.astype(np.uint64) ^ _mix(around.astype(np.uint64)), return_index=True,
                                              return_inverse=True, return_counts=True)
            known = copies[which] > 1
            ids = part.column("id").take(pa.array(text))
            spare = known & (one[which] != np.arange(len(which)))
            own = _mix(ids.to_numpy().view(np.uint64) + first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            gram = np.where(spare, own, gram.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), ids, pa.array(first.astype(np.int32)),
                 pa.array(starts.astype(np.int32)), pa.array(known)], names=[x.split()[0] for x in SUFFIX.split(", ")])

    return texts.select("id", "text").mapInArrow(run, SUFFIX)


class SuffixLevels:
    """Levels of sorted suffixes; two levels of equal rank merge into one of the next, so there are few of them."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, texts: DataFrame) -> None:
        """Add a batch (id, text); batches should be of like size."""
        rank, level = 0, sampled_suffixes(texts)
        while self.levels and self.levels[-1][0] == rank:
            level, rank = self.levels.pop()[1].union(level), rank + 1
        self.levels.append((rank, settled(level.repartition("gram").sortWithinPartitions("gram", "around"), "suffixes")))

    def table(self) -> DataFrame:
        """All suffixes, for a scan over every level."""
        tables = [level for _, level in self.levels]
        whole = tables[0]
        for level in tables[1:]:
            whole = whole.union(level)
        return whole


def _neighbours(names: list[str], judge):
    """Stream sorted rows and let ``judge`` see each with the rows before and after it, over batch borders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last two rows: one as context, one still to be judged
        lead = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now)]
            if len(now[0]) > lead + 1:
                yield judge(now, slice(lead, len(now[0]) - 1))
            keep = min(2, len(now[0]))
            held, lead = [x[-keep:].copy() for x in now], keep - 1
        if held is not None:
            yield judge(held, slice(lead, len(held[0])))

    return run


def _near_equal(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row equals the one before it, and the one after it."""
    same = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return np.concatenate(([False], same)), np.concatenate((same, [False]))


def _judge_suffixes(rows: list[np.ndarray], own: slice) -> pa.RecordBatch:
    """Whole surroundings found twice are repeats; those that only share the place's bytes are to be compared."""
    gram, around, ids, first, starts, known = rows
    before, after = _near_equal(gram, around)
    gram_before, gram_after = _near_equal(gram)
    repeat = (before | after | known)[own]
    open_ = ((gram_before & ~before) | (gram_after & ~after))[own]
    pick = [np.flatnonzero(repeat), np.flatnonzero(open_)]
    at = np.concatenate(pick)
    return pa.RecordBatch.from_arrays([pa.array(x[own][at]) for x in (ids, first, starts)]
                                      + [pa.array(np.repeat([False, True], [len(x) for x in pick]))], names=["id", "first", "starts", "open"])


def _judge_strings(rows: list[np.ndarray], own: slice) -> pa.RecordBatch:
    before, after = _near_equal(rows[0])
    at = np.flatnonzero((before | after)[own])
    return pa.RecordBatch.from_arrays([pa.array(rows[1][own][at]), pa.array(rows[2][own][at])], names=["id", "first"])


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every string that chose an open place."""
    for part in text_slices(batches, limit=HASH_BYTES):
        data, bounds = flat_bytes(part.column("text"))
        spots = part.column("spots")
        text = np.repeat(np.arange(part.num_rows), spots.value_lengths().to_numpy())
        first, starts = (spots.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
        row = np.repeat(np.arange(len(first)), starts)
        begin = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        whole = begin + bounds[text[row]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(Hashes(data).of(whole, whole + LENGTH).view(np.int64)), part.column("id").take(pa.array(text[row])), pa.array(begin.astype(np.int32))],
            names=["string", "id", "first"])


def find_repeats(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Ranges of bytes covered by repeated strings: (id, ranges), for texts that have any."""
    found = settled(suffixes.repartition("gram").sortWithinPartitions("gram", "around")
                    .mapInArrow(_neighbours(["gram", "around", "id", "first", "starts", "known"], _judge_suffixes),
                                "id long, first int, starts int, open boolean"), "matches")
    spots = found.where("open").groupBy("id").agg(F.collect_set(F.struct("first", "starts")).alias("spots"))
    strings = (texts.join(spots, "id").select("id", "text", "spots").mapInArrow(_spell_out, "string long, id long, first int")
               .repartition("string").sortWithinPartitions("string")
               .mapInArrow(_neighbours(["string", "id", "first"], _judge_strings), "id long, first int"))
    ranges = found.where("not open").select("id", "first", "starts").union(strings.withColumn("starts", F.lit(1)))
    return ranges.groupBy("id").agg(F.collect_set(F.struct("first", "starts")).alias("ranges"))


def remove_repeats(docs: DataFrame, suffixes: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a repeated string of ``LENGTH`` bytes: (key, kept, n_bytes, n_removed, n_spans).

    All copies go, the first one too, and strings are judged on the texts as given.  ``kept`` holds the remaining
    bytes.  ``suffixes`` may come from ``SuffixLevels`` that hold all of ``docs``; else they are made here.  Null texts
    count as empty; texts below ``LENGTH`` bytes can't match.  A document whose key and text occur twice is a repeat
    of itself.
    """
    texts = identified(docs, key, text)
    ranges = find_repeats(texts, sampled_suffixes(texts) if suffixes is None else suffixes)
    kind = dict(docs.dtypes)[key]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, bounds = flat_bytes(part.column("text"))
            edge = np.zeros(len(data) + 1, np.int64)
            spots = part.column("ranges")
            if spots.null_count < len(spots):
                n = spots.value_lengths().fill_null(0).to_numpy()
                flat = spots.flatten()
                first, starts = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                first = first + np.repeat(bounds[:-1], n)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + starts - 1 + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            opens = gone & ~np.concatenate(([False], gone[:-1]))
            inner = bounds[:-1][np.diff(bounds) > 0]
            opens[inner] = gone[inner]
            total, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in (gone, opens))
            left, raw = np.concatenate(([0], np.cumsum(~gone)))[bounds].tolist(), data[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([raw[a:b] for a, b in zip(left, left[1:])], pa.binary()), pa.array(np.diff(bounds)), pa.array(total), pa.array(spans)],
                names=["key", "kept", "n_bytes", "n_removed", "n_spans"])

    return (texts.join(ranges, "id", "left").select("key", "text", "ranges")
            .mapInArrow(cut, f"key {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("key", key))


def repeated_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left."""
    found = remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
