"""Helpers shared by the text operators: Arrow slices of bounded size and words as flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import run_folder

#: Bytes of text that a task works on at a time; a longer text is worked on alone.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage with files that outlive executors, and keeps costly Python stages from running again for
    each use of their result.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def item_blocks(items: DataFrame, limit: int = 4 << 20) -> Iterator[pa.Table]:
    """Read a table of queries (item, text) in blocks of about ``limit`` bytes each, whatever its size."""
    size = items.agg(F.sum(F.coalesce(F.octet_length("item"), F.lit(0)) + F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
    blocks = -(-(size or 0) // limit)
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of ``column`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values as one byte array and the offsets of each; null counts as empty."""
    column = pc.cast(pc.fill_null(column, b"" if pa.types.is_binary(column.type) else ""), pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a value's border."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(len(mask) + 1, bool)
    first[bounds] = True
    start = mask & (first[:-1] | ~np.concatenate(([False], mask[:-1])))
    end = mask & (first[1:] | ~np.concatenate((mask[1:], [False])))
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The runs as an Arrow array; ``keep`` flags the bytes within runs."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts, dtype=np.int64)))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def per_value(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Border of each value in the sorted list of run starts."""
    return np.searchsorted(starts, bounds)


def segment_sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive borders."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[borders[1:]] - total[borders[:-1]]
