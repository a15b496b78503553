"""Exact interpolated quantiles per group that stay parallel for hot groups.

``percentile`` keeps every distinct value of a group in one task.  Here equal values are counted first, so copies of one
value never meet in a task, and the counted values are ranked in ranges over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.ordering import join_groups, with_running_totals


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Per group of ``keys``: ``n`` and the quantile at each p in ``probs``.

    A quantile is linearly interpolated at 0-based position ``p * (n - 1)`` of the group's sorted non-null values (DuckDB
    ``quantile_cont``, NumPy ``linear``).  Groups with no value are absent.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    values = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    counted = values.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__copies"))
    placed = with_running_totals(counted, [*keys, "__v"], {"__before": "__copies"})
    groups = placed.groupBy(*keys).agg(F.sum("__copies").alias("n"), F.min("__before").alias("__first"))
    ranked = join_groups(placed, groups, keys).withColumn("__rank", F.col("__before") - F.col("__first"))

    def value_at(rank):
        here = (F.col("__rank") <= rank) & (rank < F.col("__rank") + F.col("__copies"))
        return F.max(F.when(here, F.col("__v")))

    ends = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("n") - 1)
        ends += [value_at(F.floor(at)).alias(f"__lo{i}"), value_at(F.ceil(at)).alias(f"__hi{i}")]
    found = ranked.groupBy(*keys).agg(F.first("n").alias("n"), *ends).where("n IS NOT NULL")
    shares = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    return found.select(*keys, "n", *[
        (F.col(f"__lo{i}") + (at - F.floor(at)) * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(name)
        for i, (at, name) in enumerate(zip(shares, names))])


def fences(q1: str, q3: str, k: float = 1.5):
    """Tukey fences (lower, upper) as column expressions."""
    iqr = F.col(q3) - F.col(q1)
    return F.col(q1) - F.lit(k) * iqr, F.col(q3) + F.lit(k) * iqr
