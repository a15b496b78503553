"""Date and time expressions: day-first parsing, two-digit years, serial days,
calendar parts, ages and business days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkfolio.functions.text import strip_ws


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: str | Column) -> Column:
    """``dd-mm-yyyy`` or ``d/m/yyyy`` (one- or two-digit day and month,
    four-digit year, after trimming) -> date; impossible or other text -> null."""
    text = strip_ws(c)
    ok = text.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$") | text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    day = F.regexp_extract(text, r"^([0-9]{1,2})[-/]", 1).cast("int")
    month = F.regexp_extract(text, r"^[0-9]{1,2}[-/]([0-9]{1,2})[-/]", 1).cast("int")
    year = F.regexp_extract(text, r"([0-9]{4})$", 1).cast("int")
    return F.when(ok, _make_date_or_null(year, month, day))


def _make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_two_digit_year_date(c: str | Column, pivot: int = 69) -> Column:
    """``dd/MM/yy`` -> date, reading yy >= pivot as 19yy and below it as 20yy."""
    text = strip_ws(c)
    ok = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$")
    day = F.regexp_extract(text, r"^([0-9]{1,2})/", 1).cast("int")
    month = F.regexp_extract(text, r"^[0-9]{1,2}/([0-9]{1,2})/", 1).cast("int")
    yy = F.regexp_extract(text, r"/([0-9]{2})$", 1).cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    return F.when(ok, _make_date_or_null(year, month, day))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text -> date; anything else -> null."""
    return F.try_to_date(strip_ws(c), "yyyy-MM-dd")


def from_serial_day(c: str | Column, origin: str) -> Column:
    """Day number -> ``origin`` plus that many days (null stays null)."""
    return F.date_add(F.lit(origin).cast("date"), _col(c).cast("int"))


def time_of_day(c: str | Column, fmt: str = "HH:mm") -> Column:
    """Time-of-day label of a timestamp whose date part is meaningless."""
    return F.date_format(_col(c), fmt)


def minutes_of_day(c: str | Column) -> Column:
    """Minutes since midnight of a timestamp."""
    x = _col(c)
    return F.hour(x) * 60 + F.minute(x) + F.second(x) / 60.0


def whole_years_between(start: str | Column, end: str | Column) -> Column:
    """Whole years completed from ``start`` to ``end`` (a birthday on ``end`` counts)."""
    s, e = _col(start), _col(end)
    years = F.year(e) - F.year(s)
    before_birthday = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_in_years_365(start: str | Column, end: str | Column) -> Column:
    """floor(days between / 365.25)."""
    return F.floor(F.datediff(_col(end), _col(start)) / F.lit(365.25)).cast("int")


def iso_weekday(c: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def is_weekend(c: str | Column) -> Column:
    return F.weekday(_col(c)) >= 5


def week_monday(c: str | Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def week_sunday(c: str | Column) -> Column:
    """Sunday that ends the Monday-to-Sunday week of a date."""
    return F.date_add(week_monday(c), 6)


def add_business_days(start: str | Column, n: str | Column) -> Column:
    """The n-th weekday counting the start as day 1 (n >= 1).

    A start on Saturday or Sunday moves to the next Monday first.  Closed
    form: whole weeks plus the remainder, no per-row loop.
    """
    s, k = _col(start), _col(n).cast("long")
    wd = F.weekday(s)  # 0 Monday .. 6 Sunday
    day1 = F.when(wd == 5, F.date_add(s, 2)).when(wd == 6, F.date_add(s, 1)).otherwise(s)
    wd1 = F.weekday(day1)
    steps = k - 1
    weeks = F.floor(steps / 5)
    rest = steps - weeks * 5
    extra = F.when(wd1 + rest >= 5, rest + 2).otherwise(rest)
    return F.date_add(day1, (weeks * 7 + extra).cast("int"))
