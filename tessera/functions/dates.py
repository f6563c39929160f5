"""Date functions: tolerant parsing of mixed formats, date keys and parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DMY = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_YMD = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_mixed_date(c: Column | str) -> Column:
    """Day/month/year when the text has '/', else year-month-day.

    Day and month take one or two digits and the year exactly four.  A date
    that does not exist, another separator, extra text or a missing value
    gives null instead of an error.
    """
    c = F.col(c) if isinstance(c, str) else c
    dmy = F.when(c.rlike(_DMY), F.try_to_date(c, "d/M/yyyy"))
    ymd = F.when(c.rlike(_YMD), F.try_to_date(c, "yyyy-M-d"))
    return F.when(F.contains(c, F.lit("/")), dmy).otherwise(ymd)


def date_key(c: Column | str) -> Column:
    """The date as the integer yyyymmdd (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c: Column | str) -> Column:
    """English month name with a capital first letter ('August')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "MMMM")


def year_month(c: Column | str) -> Column:
    """The month of a date as 'yyyy-MM'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")
