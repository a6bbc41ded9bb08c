"""The calendar dimension: one row per day with names, numbering and flags.

Days are generated with ``spark.range`` so any span is produced in parallel. The
calendar built for a run date ``as_of`` covers 1 January ``years_back`` years
earlier to 31 December ``years_ahead`` years later (four calendar years by
default). The ISO week sits beside the calendar year, so 2023-01-01 is week 52 of
calendar year 2023.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.calendar import calendar_columns


#: The calendar for the whole years of the bid dates in the view ``cleaned_bids``, as one SQL query.
CALENDAR_QUERY = """
SELECT year(day) * 10000 + month(day) * 100 + day(day) AS date_int,
       day AS calendar_date,
       year(day) AS calendar_year,
       date_format(day, 'MMMM') AS calendar_month,
       month(day) AS month_of_year,
       date_format(day, 'EEEE') AS calendar_day,
       dayofweek(day) AS day_of_week,
       weekday(day) + 1 AS day_of_week_start_monday,
       if(weekday(day) < 5, 'Y', 'N') AS is_week_day,
       day(day) AS day_of_month,
       if(day = last_day(day), 'Y', 'N') AS is_last_day_of_month,
       dayofyear(day) AS day_of_year,
       weekofyear(day) AS week_of_year_iso,
       quarter(day) AS quarter_of_year,
       current_timestamp() AS _timestamp
FROM (SELECT explode(sequence(trunc(min(date_transaction), 'YEAR'),
                              date_add(add_months(trunc(max(date_transaction), 'YEAR'), 12), -1))) AS day
      FROM cleaned_bids)
"""


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def calendar_days(spark: SparkSession, start: _dt.date, end: _dt.date, load_time: _dt.datetime) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end`` inclusive; ``_timestamp`` is ``load_time`` (UTC)."""
    n = max(0, (end - start).days + 1)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    stamp = F.to_timestamp(F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"),
                           "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return spark.range(n).select(*calendar_columns(day), stamp.alias("_timestamp"))


def dim_calendar(spark: SparkSession, as_of: _dt.date | None = None, years_back: int = 2, years_ahead: int = 1,
                 load_time: _dt.datetime | None = None) -> DataFrame:
    """The calendar for run date ``as_of`` (today in UTC by default), sorted by date."""
    as_of = as_of or _now().date()
    start = _dt.date(as_of.year - years_back, 1, 1)
    end = _dt.date(as_of.year + years_ahead, 12, 31)
    return calendar_days(spark, start, end, load_time or _now()).orderBy("calendar_date")


def calendar_for_range(silver_tx: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """Calendar rows for the whole years spanned by the bid dates; empty when no bid date parses."""
    years = silver_tx.agg(F.min(F.year("date_transaction")).alias("y0"),
                          F.max(F.year("date_transaction")).alias("y1")).first()
    spark = silver_tx.sparkSession
    if years["y0"] is None:
        return calendar_days(spark, _dt.date(2000, 1, 1), _dt.date(1999, 12, 31), load_time or _now())
    return calendar_days(spark, _dt.date(years["y0"], 1, 1), _dt.date(years["y1"], 12, 31), load_time or _now())
