"""Numeric helpers: rounding modes, safe ratios, half-open bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round halves away from zero (``F.round``); ``bround`` is half-to-even."""
    return F.round(_col(c), digits)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: str | Column, den: str | Column, digits: int | None = None) -> Column:
    """100 * num / den, null when den is 0; optionally rounded half up."""
    value = F.lit(100.0) * safe_ratio(num, den)
    return value if digits is None else F.round(value, digits)


def lift_pct(treated: str | Column, control: str | Column, digits: int = 2) -> Column:
    """100 * (treated - control) / control, rounded; null if either side is missing or control is 0."""
    t, c = _col(treated), _col(control)
    return F.round(F.lit(100.0) * F.try_divide(t - c, c), digits)


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str], below: str | None = None,
         above: str | None = None) -> Column:
    """Number -> class on half-open bands ``[edges[i], edges[i+1])``.

    ``labels`` has ``len(edges) - 1`` entries.  Values under the first edge
    get ``below`` and values at or over the last edge ``above`` (both null
    by default); null stays null.
    """
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(None))
    if below is not None:
        expr = expr.when(x < edges[0], F.lit(below))
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        expr = expr.when((x >= lo) & (x < hi), F.lit(label))
    if above is not None:
        expr = expr.when(x >= edges[-1], F.lit(above))
    return expr.otherwise(F.lit(None)).cast("string")


def equal_width_bin(x: str | Column, lo: str | Column, hi: str | Column, bins: int) -> Column:
    """Bin index 0..bins-1 of equal-width bins over [lo, hi], the last one closed.

    When lo == hi every value is in bin 0.
    """
    x, lo, hi = _col(x), _col(lo), _col(hi)
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
