"""Calendar attributes of a DATE column, as the calendar dimension defines them.

Reports that need a day's calendar attributes call :func:`calendar_columns`
directly instead of joining to a stored calendar, so no bid is lost for lying
outside a stored date range and no join is planned for a pure function of the date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output columns of the calendar dimension, in order.
CALENDAR_COLUMNS = [
    "date_int", "calendar_date", "calendar_year", "calendar_month", "month_of_year",
    "calendar_day", "day_of_week", "day_of_week_start_monday", "is_week_day",
    "day_of_month", "is_last_day_of_month", "day_of_year", "week_of_year_iso",
    "quarter_of_year",
]


def is_week_day(d: Column) -> Column:
    """'Y' Monday to Friday, else 'N'."""
    return F.when(F.weekday(d) < 5, F.lit("Y")).otherwise(F.lit("N"))


def calendar_columns(d: Column) -> list[Column]:
    """The fourteen date-derived calendar columns of date ``d``, named and typed as stored."""
    return [
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_int"),
        d.cast("date").alias("calendar_date"),
        F.year(d).alias("calendar_year"),
        F.date_format(d, "MMMM").alias("calendar_month"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "EEEE").alias("calendar_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_start_monday"),
        is_week_day(d).alias("is_week_day"),
        F.dayofmonth(d).alias("day_of_month"),
        F.when(d == F.last_day(d), F.lit("Y")).otherwise(F.lit("N")).alias("is_last_day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year_iso"),
        F.quarter(d).alias("quarter_of_year"),
    ]
