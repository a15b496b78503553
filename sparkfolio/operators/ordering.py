"""Global orderings without a single-task window.

A window with no partition key runs in one task, and one partitioned by a group runs in one task per group.  Here rows
are sorted in ranges over all tasks, and each range adds what the ranges before it hold.  Their sizes are all that is
gathered: one row per range, however large the table is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import ensure_checkpoint_dir

RANGE_BITS = 33  # monotonically_increasing_id keeps the place within a partition in the lower 33 bits


def seeded_hash(seed: int, cols: Sequence[str]) -> Column:
    """A 64-bit hash of the columns and a seed: the same everywhere, whatever the partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def with_running_totals(df: DataFrame, order: Sequence[str | Column], totals: Mapping[str, str]) -> DataFrame:
    """Add a column per entry of ``totals`` (name: summed column) with the sum over all rows earlier in ``order``.

    Rows equal in ``order`` are sorted in one task, so add a tie-breaking column where there may be many.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    placed = placed.checkpoint().withColumn("__range", F.shiftright("__at", RANGE_BITS))
    sizes = placed.groupBy("__range").agg(*[F.sum(c).alias(f"__{n}") for n, c in totals.items()])
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__{n}") for n in totals])
    inside = Window.partitionBy("__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(F.broadcast(offsets), "__range").select(*df.columns, *[
        (F.col(f"__{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(n) for n, c in totals.items()])


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach the columns of a table with one row per group; null keys match each other."""
    if not keys:
        return df.crossJoin(F.broadcast(groups))  # a single row
    right = groups.withColumnsRenamed({k: f"__g_{k}" for k in keys})
    same = reduce(Column.__and__, [df[k].eqNullSafe(right[f"__g_{k}"]) for k in keys])
    return df.join(right, same).drop(*[f"__g_{k}" for k in keys])


def positions_by_hash(df: DataFrame, key_cols: Sequence[str], seed: int, name: str = "position") -> DataFrame:
    """Number the rows 1..n in the order of a seeded hash of ``key_cols``: a permutation that depends on the seed and rows."""
    keyed = df.withColumns({"__h": seeded_hash(seed, key_cols), "__one": F.lit(1)})
    placed = with_running_totals(keyed, ["__h", *key_cols], {name: "__one"})
    return placed.withColumn(name, (F.col(name) + 1).cast("long")).drop("__h", "__one")


def ranks_by_value(df: DataFrame, keys: Sequence[str], value: str, ties: Sequence[str] = ()) -> DataFrame:
    """1-based ``rank`` of every non-null value within its group, in the order of the value, then of ``ties``."""
    rows = df.where(F.col(value).isNotNull()).withColumn("__one", F.lit(1))
    placed = with_running_totals(rows, [*keys, value, *ties], {"rank": "__one"}).drop("__one")
    first = placed.groupBy(*keys).agg(F.min("rank").alias("__first"))
    return join_groups(placed, first, keys).withColumn("rank", F.col("rank") - F.col("__first") + 1).drop("__first")
