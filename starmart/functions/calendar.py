"""Calendar parts of a date, as stored in the date dimension.

``week_of_year`` is the ISO week, stored beside the calendar year: the first
days of January can fall in ISO week 52 or 53 and the last days of December
in week 1. Month and day names are the full English names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import col_of


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The eight derived calendar columns of date ``d``."""
    day = col_of(d)
    return {
        "year": F.year(day).cast(T.IntegerType()),
        "quarter": F.quarter(day).cast(T.IntegerType()),
        "month": F.month(day).cast(T.IntegerType()),
        "month_name": F.date_format(day, "MMMM"),
        "week_of_year": F.weekofyear(day).cast(T.IntegerType()),
        "day_of_month": F.dayofmonth(day).cast(T.IntegerType()),
        "day_name": F.date_format(day, "EEEE"),
        "is_weekend": (F.weekday(day) >= 5).cast(T.IntegerType()),
    }


def month_start(d: Column | str) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(col_of(d), "month")


def whole_days(start_day: Column | str, end: Column | str) -> Column:
    """Whole days from midnight of date ``start_day`` to ``end``, rounded down.

    ``end`` may be a date or a zone-less timestamp. Since the start is a
    midnight, the floor of the elapsed days is the difference of the dates,
    negative when ``end`` comes first.
    """
    return F.datediff(F.to_date(col_of(end)), col_of(start_day)).cast(T.IntegerType())


def months_between_starts(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = col_of(start), col_of(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast(T.IntegerType())
