"""Packs documents into training sequences with a grouping genetic algorithm spread over islands."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import read_table, settled, text_slices
from sparkfolio.llm.tokens import default_tokenizer, encoder

CAPACITY = 4096
#: Pieces that are packed together; every such block ends with one loosely filled sequence at most.
BLOCK_ITEMS = 8000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 12, 6
ITEM = np.dtype([("doc_id", "<i8"), ("piece", "<i8"), ("length", "<i4"), ("ids_crc32", "<u4")])


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, room: np.ndarray, capacity: int) -> None:
    """Put ``items``, in the order given, where the least room stays; opens new bins.  Changes ``bins``."""
    free = sorted((int(r), b) for b, r in enumerate(room) if r > 0)
    following = len(room)
    for i, size in zip(items.tolist(), lengths[items].tolist()):
        at = bisect_left(free, (size, -1))
        if at < len(free):
            left, b = free.pop(at)
        else:
            left, b, following = capacity, following, following + 1
        bins[i] = b
        if left > size:
            insort(free, (left - size, b))


def renumber(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1].astype(np.int32)


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, fuller full ones, which leave the emptiest bin easier to close."""
    fill = np.bincount(bins, lengths)
    return -len(fill), float(np.square(fill / capacity).sum())


def crossover(lengths: np.ndarray, taker: np.ndarray, giver: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of ``giver`` whole; bins of ``taker`` that share an item go, and what they held else
    is placed anew, also beside the injected items, together with the content of a few of the loosest bins."""
    fill = np.bincount(giver, lengths)
    best = np.argsort(-fill, kind="stable")[:max(1, len(fill) // 2)]
    chosen = rng.choice(best, max(1, len(best) // 10), replace=False)
    moved = np.isin(giver, chosen)
    gone = np.zeros(taker.max() + 1, bool)
    gone[taker[moved]] = True
    room = capacity - np.bincount(taker, lengths).astype(np.int64)
    loose = np.argsort(-room, kind="stable")[:3]
    gone[loose] = True
    displaced = np.flatnonzero(gone[taker] & ~moved)
    child = taker.astype(np.int64)
    child[moved] = giver[moved].astype(np.int64) + len(room)
    room[gone] = 0
    spare = np.zeros(len(fill), np.int64)
    spare[chosen] = capacity - fill[chosen]
    displaced = displaced[np.argsort(-lengths[displaced], kind="stable")]
    best_fit(lengths, displaced, child, np.concatenate((room, spare)), capacity)
    return renumber(child)


def evolve(lengths: np.ndarray, start: list[np.ndarray], capacity: int, seed: int | list[int]) -> np.ndarray:
    """Best packing after ``GENERATIONS``; stops early where the total length proves that none is smaller."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    people = list(start)
    while len(people) < POPULATION:  # varied parents: longest first after a little noise
        bins = np.zeros(len(lengths), np.int64)
        noisy = lengths + (rng.integers(0, 1 + capacity // 50, len(lengths)) if people else 0)
        best_fit(lengths, np.argsort(-noisy, kind="stable"), bins, np.zeros(0, np.int64), capacity)
        people.append(renumber(bins))
        if people[-1].max() + 1 == least:
            return people[-1]
    people.sort(key=lambda x: fitness(lengths, x, capacity), reverse=True)
    for _ in range(GENERATIONS):
        if people[0].max() + 1 == least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people[-1] = crossover(lengths, people[a], people[b], capacity, rng)
        people.sort(key=lambda x: fitness(lengths, x, capacity), reverse=True)
    return people[0]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode whole texts and cut only those of more than ``capacity`` ids: (doc_id, piece, length, ids_crc32)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, border = encoder(tokenizer).encode(part.column("text"))
            raw, n = memoryview(ids.astype("<u4").tobytes()), np.diff(border)
            count = -(-n // capacity)
            doc = np.repeat(np.arange(len(n)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = border[doc] + piece * capacity
            end = np.minimum(start + capacity, border[doc + 1])
            crc = np.fromiter((zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(start.tolist(), end.tolist())), np.int64, len(doc))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc)), *map(pa.array, (piece, end - start, crc))],
                                             names=["doc_id", "piece", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece long, length long, ids_crc32 long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; sequences hold ``capacity`` ids at most.

    ``pieces``: (doc_id, piece, length, ids_crc32), lengths from 1 to ``capacity``.  Full pieces are sequences by
    themselves.  The rest is dealt at random into blocks; on each block several islands evolve packings and pass
    their elite on to the next island between epochs.
    """
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    full = pieces.where(F.col("length") == capacity).select(
        "doc_id", "piece", "length", "ids_crc32", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    blocks = max(1, -(-rest.count() // BLOCK_ITEMS))
    state = "block long, island int, items binary, bins binary, used long"

    def gather(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        items = np.zeros(len(rows), ITEM)
        for name in ITEM.names:
            items[name] = rows[name]
        items.sort(order=["length", "doc_id", "piece"])
        return pd.DataFrame({"block": key[0], "island": range(ISLANDS), "items": items.tobytes(), "bins": b"", "used": 0})

    def epoch(number: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            items = np.frombuffer(rows["items"].iloc[0], ITEM)
            elites = [np.frombuffer(x, np.int32) for x in sorted(rows["bins"]) if x]
            bins = evolve(items["length"].astype(np.int64), elites, capacity, [int(key[0]), int(key[1]), number])
            return pd.DataFrame({"block": [key[0]], "island": [key[1]], "items": [items.tobytes()],
                                 "bins": [bins.astype(np.int32).tobytes()], "used": [int(bins.max()) + 1]})

        return run

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                items, bins = np.frombuffer(row.items, ITEM), np.frombuffer(row.bins, np.int32)
                order = np.argsort(bins, kind="stable")
                items, bins = items[order], bins[order]
                length = items["length"].astype(np.int64)
                before = np.cumsum(length) - length
                first = np.searchsorted(bins, bins)
                yield pd.DataFrame({"doc_id": items["doc_id"], "piece": items["piece"], "length": length,
                                    "ids_crc32": items["ids_crc32"].astype(np.int64),
                                    "sequence_id": row.block * (1 << 32) + bins.astype(np.int64), "offset": before - before[first]})

    islands = (rest.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).drop("row")
               .groupBy("block").applyInPandas(gather, state))
    for number in range(EPOCHS):
        if number:
            migrants = islands.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
            islands = islands.union(migrants)
        islands = settled(islands.groupBy("block", "island").applyInPandas(epoch(number), state), "islands")
    best = islands.groupBy("block").agg(F.min_by(F.struct("items", "bins"), F.struct("used", "island")).alias("best"))
    packed = best.select("block", "best.items", "best.bins").mapInPandas(
        unpack, "doc_id long, piece long, length long, ids_crc32 long, sequence_id long, offset long")
    return packed.union(full)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 ids at most; one row for each piece of a document."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and pack ``docs`` (doc_id, text); a null or empty text is a piece that holds the end id alone."""
    pieces = settled(token_pieces(docs, tokenizer or default_tokenizer()), "pieces")
    return pack(pieces).select("doc_id", F.col("piece").cast("int"), (F.col("piece") * CAPACITY).alias("start"),
                               "length", "ids_crc32", "sequence_id", "offset")
