"""Calendar and holiday rules on hand-picked dates."""

from __future__ import annotations

import datetime as dt

from bookcurve.operators import journey_calendar as calendar


def _dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "doj date")


def test_only_holiday_has_flag_and_no_neighbours(spark):
    h = dt.date(2024, 8, 15)
    hd = spark.createDataFrame([(h,)], "holiday_date date")
    row = calendar.holiday_features(_dates(spark, h), hd).first()
    assert (row.is_holiday, row.days_to_next_holiday, row.days_to_prev_holiday,
            row.holidays_next_3_days, row.holidays_prev_3_days) == (1, 365, 365, 0, 0)


def test_distances_and_counts_around_holidays(spark):
    hd = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(2024, 1, 4),), (dt.date(2024, 12, 31),)],
                               "holiday_date date")
    got = {r.doj: r for r in calendar.holiday_features(
        _dates(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2025, 1, 2)), hd).collect()}
    a = got[dt.date(2024, 1, 1)]
    assert (a.is_holiday, a.days_to_next_holiday, a.holidays_next_3_days, a.days_to_prev_holiday) == (0, 1, 2, 365)
    b = got[dt.date(2024, 1, 3)]
    assert (b.days_to_next_holiday, b.days_to_prev_holiday, b.holidays_next_3_days, b.holidays_prev_3_days) == \
        (1, 1, 1, 1)
    c = got[dt.date(2025, 1, 2)]
    assert (c.days_to_prev_holiday, c.holidays_prev_3_days, c.days_to_next_holiday) == (2, 1, 365)


def test_year_end_iso_week_pairs_with_calendar_year(spark):
    parts = {r.doj: r for r in calendar.date_parts(
        _dates(spark, dt.date(2023, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 12, 30))).collect()}
    assert (parts[dt.date(2023, 1, 1)].year, parts[dt.date(2023, 1, 1)].week) == (2023, 52)
    assert (parts[dt.date(2023, 12, 31)].year, parts[dt.date(2023, 12, 31)].week) == (2023, 52)
    assert parts[dt.date(2024, 12, 30)].week == 1
    assert parts[dt.date(2023, 1, 1)].weekday == 7


def test_route_timeline_bounds(spark):
    spine = spark.createDataFrame([(1, 2, dt.date(2024, 1, 1)), (1, 2, dt.date(2024, 1, 11)),
                                   (3, 4, dt.date(2024, 5, 5))], "srcid long, destid long, doj date")
    got = {(r.srcid, r.doj): r for r in calendar.route_timeline(spine).collect()}
    first = got[(1, dt.date(2024, 1, 1))]
    assert (first.days_since_route_start, first.days_until_route_end) == (0, 10)
    assert first.route_timeline_position == 0.0
    single = got[(3, dt.date(2024, 5, 5))]
    assert (single.days_since_route_start, single.days_until_route_end) == (0, 0)
