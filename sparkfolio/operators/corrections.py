"""Ordered overwrites of single values, with a count of the rows that each one changed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column that names the corrections which changed a row, in their order.
CORRECTED_BY = "corrected_by"


class Correction(NamedTuple):
    """Where ``condition`` holds, ``column`` becomes ``value``; a null condition leaves the row as it is."""

    name: str
    column: str
    condition: Column
    value: Column


def apply_corrections(df: DataFrame, corrections: Sequence[Correction]) -> DataFrame:
    """Apply corrections in order, each to the rows as the earlier ones left them.

    The rows get the column :data:`CORRECTED_BY`; rows that have it from earlier corrections keep its names.  A correction
    that finds its value already in place doesn't count as a change.  All of it is one projection, without a shuffle.
    """
    if CORRECTED_BY not in df.columns:
        df = df.withColumn(CORRECTED_BY, F.array().cast("array<string>"))
    for c in corrections:
        changes = F.coalesce(c.condition, F.lit(False)) & ~F.col(c.column).eqNullSafe(c.value)
        df = df.withColumns({
            c.column: F.when(changes, c.value).otherwise(F.col(c.column)),
            CORRECTED_BY: F.when(changes, F.array_append(CORRECTED_BY, F.lit(c.name))).otherwise(F.col(CORRECTED_BY))})
    return df


def change_counts(corrected: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows changed by each named correction, none included: (correction, changed_rows)."""
    counts = [F.struct(F.lit(n).alias("correction"), F.count_if(F.array_contains(CORRECTED_BY, n)).alias("changed_rows"))
              for n in names]
    return corrected.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
