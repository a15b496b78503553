"""Text cleaning and number parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, Unicode included: ASCII space and controls, next line, no-break
# space, ogham space, the en/em/thin spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WS_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_WS = WS_CLASS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (Unicode included) at both ends."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def clean_text(c: str | Column) -> Column:
    """Trim both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), rf"{_WS}+", " ")


def has_leading_ws(c: str | Column) -> Column:
    return _col(c).rlike(rf"^{_WS}")


def has_trailing_ws(c: str | Column) -> Column:
    return _col(c).rlike(rf"{_WS}$")


def has_doubled_ws(c: str | Column) -> Column:
    return _col(c).rlike(rf"{_WS}{{2}}")


def clean_label(c: str | Column) -> Column:
    """Trim, collapse runs of two or more white-space characters, and drop
    white space around hyphens (``"Rua  A - B "`` -> ``"Rua A-B"``)."""
    collapsed = F.regexp_replace(strip_ws(c), rf"{_WS}{{2,}}", " ")
    return F.regexp_replace(collapsed, rf"{_WS}*-{_WS}*", "-")


def parse_decimal_text(c: str | Column) -> Column:
    """Text like ``"1 234,50 €"`` -> 1234.5; unreadable gives null.

    Removes the euro sign and all white space, turns the decimal comma into
    a point and reads the rest as a double.
    """
    raw = F.regexp_replace(_col(c), rf"€|{_WS}", "")
    return _try_double(F.regexp_replace(raw, ",", "."))


def _try_double(c: Column) -> Column:
    """try_cast(c AS double), null when the text is not a number."""
    return c.try_cast("double")


def parse_plain_number(c: str | Column, default: int | None = 0) -> Column:
    """Trimmed text that is a plain decimal number -> that number truncated
    toward zero as a long; anything else (or null) -> ``default``."""
    text = strip_ws(c)
    plain = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    value = F.when(plain, text.try_cast("double")).cast("double")
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("long")
    return F.coalesce(truncated, F.lit(default).cast("long")) if default is not None else truncated
