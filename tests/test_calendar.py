"""The calendar dimension's attributes against Python's own."""

from __future__ import annotations

import datetime as dt

from creasework.operators.star import dim_date


def test_every_attribute_of_every_day(spark):
    rows = {r.date: r for r in dim_date(spark).collect()}
    day, last = dt.date(2000, 1, 1), dt.date(2030, 12, 31)
    assert len(rows) == (last - day).days + 1 == 11323 and len({r.date_id for r in rows.values()}) == len(rows)
    while day <= last:
        r = rows[day]
        assert (r.day_of_week, r.day_of_month, r.month, r.year, r.quarter) == (day.isoweekday() % 7 + 1, day.day, day.month, day.year, (day.month + 2) // 3)
        assert (r.day_name, r.month_name, r.is_weekend) == (day.strftime("%A"), day.strftime("%B"), day.isoweekday() > 5)
        day += dt.timedelta(1)
    assert (rows[dt.date(2024, 2, 29)].day_name, rows[dt.date(2000, 1, 1)].is_weekend) == ("Thursday", True)
