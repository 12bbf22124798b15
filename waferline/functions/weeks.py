"""Work-week labels.

A work week ``YYYY-WW`` is the ISO week-year and ISO week of the day three days later, so the
factory week turns over on Friday. Labels are zero-padded and therefore sort in time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def work_week(day: str | Column) -> Column:
    """``YYYY-WW`` of a date or timestamp column (null stays null)."""
    shifted = F.date_add(F.to_date(col_of(day)), 3)
    year = F.extract(F.lit("YEAROFWEEK"), shifted)
    week = F.weekofyear(shifted)
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


def work_week_of(day: dt.date) -> str:
    """The work-week label of one calendar date, for parameters such as an ``as_of`` date."""
    year, week, _ = (day + dt.timedelta(days=3)).isocalendar()
    return f"{year:04d}-{week:02d}"


def lookback_weeks(as_of: dt.date, n: int) -> list[str]:
    """Labels W1..Wn where Wk is the work week of ``as_of - 7k`` days (newest first)."""
    return [work_week_of(as_of - dt.timedelta(days=7 * k)) for k in range(1, n + 1)]


def week_label_from_end_time(end_time: str | Column, ww_no: str | Column) -> Column:
    """Label a test reading from its ``M/d/yyyy H:mm`` text and a supplied week number.

    The year comes from the text; week 1 stamped in December belongs to the next year.
    Null or unparsable text, or a null week number, gives null.
    """
    ts = F.try_to_timestamp(col_of(end_time), F.lit("M/d/yyyy H:mm"))
    wk = col_of(ww_no)
    year = F.year(ts) + F.when((wk == 1) & (F.month(ts) == 12), 1).otherwise(0)
    return F.when(ts.isNotNull() & wk.isNotNull(),
                  F.concat(year.cast("string"), F.lit("-"), F.lpad(wk.cast("string"), 2, "0")))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def first_day_of_week(label: str | Column) -> Column:
    """The first day (a Friday) of the work week with a ``YYYY-WW`` label."""
    label = col_of(label)
    # January 4th is always in week 1 of its ISO year.
    monday = F.trunc(F.make_date(F.substring(label, 1, 4).cast("int"), F.lit(1), F.lit(4)), "week")
    return F.date_add(monday, (F.substring(label, 6, 2).cast("int") - 1) * 7 - 3)
