"""Calendar expressions over ``FlightDate``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_of_month_number(date: Column) -> Column:
    """Week of the month, 1..6; weeks start on Sunday and week 1 holds day 1.

    ``dayofweek`` counts Sunday as 1, so the first of the month falls in
    column ``dayofweek(first) - 1`` of a Sunday-first calendar grid.
    """
    first_column = F.dayofweek(F.trunc(date, "MM")) - 2
    return F.floor((F.dayofmonth(date) + first_column) / 7).cast("int") + 1


def week_of_month(date: Column) -> Column:
    """The weekly grouping label: the date in the same year and month whose
    day number is the week of the month (2013-03-31 gives 2013-03-06)."""
    return F.make_date(F.year(date), F.month(date), week_of_month_number(date))


def iso_weekday(date: Column) -> Column:
    """Weekday with Monday = 1 .. Sunday = 7, as the feed encodes it."""
    return (F.weekday(date) + 1).cast("int")
