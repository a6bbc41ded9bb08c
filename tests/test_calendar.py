"""The calendar dimension against Python's own calendar arithmetic."""

import datetime as dt

from gavel.functions.calendar import CALENDAR_COLUMNS
from gavel.plans.calendar import CALENDAR_QUERY, calendar_for_range, dim_calendar

LOAD = dt.datetime(2024, 3, 1, 12, 0, 0)


def test_span_and_every_day(spark):
    rows = dim_calendar(spark, as_of=dt.date(2024, 2, 29), load_time=LOAD).collect()
    assert len(rows) == 1461
    assert rows[0].calendar_date == dt.date(2022, 1, 1) and rows[-1].calendar_date == dt.date(2025, 12, 31)
    assert sum(r.is_last_day_of_month == "Y" for r in rows) == 48
    assert list(rows[0].asDict()) == CALENDAR_COLUMNS + ["_timestamp"]
    for r in rows:
        d = r.calendar_date
        iso = d.isocalendar()
        assert r.date_int == d.year * 10000 + d.month * 100 + d.day
        assert (r.calendar_year, r.month_of_year, r.day_of_month) == (d.year, d.month, d.day)
        assert r.calendar_month == d.strftime("%B") and r.calendar_day == d.strftime("%A")
        assert r.day_of_week == d.isoweekday() % 7 + 1
        assert r.day_of_week_start_monday == d.isoweekday()
        assert r.is_week_day == ("Y" if d.isoweekday() <= 5 else "N")
        assert r.is_last_day_of_month == ("Y" if (d + dt.timedelta(days=1)).day == 1 else "N")
        assert r.day_of_year == d.timetuple().tm_yday and r.week_of_year_iso == iso[1]
        assert r.quarter_of_year == (d.month - 1) // 3 + 1
        assert r._timestamp == LOAD


def test_new_year_and_leap_day(spark):
    rows = {r.calendar_date: r for r in dim_calendar(spark, as_of=dt.date(2024, 2, 29), load_time=LOAD).collect()}
    ny = rows[dt.date(2023, 1, 1)]
    assert (ny.date_int, ny.day_of_week, ny.day_of_week_start_monday, ny.is_week_day, ny.week_of_year_iso,
            ny.calendar_year) == (20230101, 1, 7, "N", 52, 2023)
    leap = rows[dt.date(2024, 2, 29)]
    assert (leap.calendar_month, leap.calendar_day, leap.is_last_day_of_month, leap.day_of_year,
            leap.quarter_of_year) == ("February", "Thursday", "Y", 60, 1)


def test_query_text_equals_the_calendar_functions(spark):
    dates = spark.createDataFrame([(dt.date(2023, 5, 1),), (None,), (dt.date(2024, 2, 29),)], "date_transaction date")
    dates.createOrReplaceTempView("cleaned_bids")
    got = spark.sql(CALENDAR_QUERY).drop("_timestamp")
    want = calendar_for_range(dates, LOAD).drop("_timestamp")
    assert got.dtypes == want.dtypes
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 731
