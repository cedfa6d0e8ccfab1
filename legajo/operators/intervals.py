"""Periods of days that overlap or follow each other, merged into spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Day number of an end that is still open: after every day that a date can name.
OPEN_DAY = 10_000_000


def day_number(day: Column) -> Column:
    return F.unix_date(day)


def last_day(end: Column) -> Column:
    """The date of a span's last day number, null when the span is open."""
    return F.when(end < OPEN_DAY, F.date_from_unix_date(end))


def merge_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Spans ``(key, start, end)`` of whole days, both included, from periods in day numbers.

    Periods that overlap, or where one starts the day after another ends, form one span, so spans
    of a key never touch.  Periods that end before they start are left out.  Of the periods that
    start on one day only the longest matters: that maximum is combined before the shuffle, so a
    key with any number of rows brings at most one row per day to its window.
    """
    longest = periods.filter(F.col(end) >= F.col(start)).groupBy(key, start).agg(F.max(end).alias(end))
    ordered = Window.partitionBy(key).orderBy(start)
    before = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col(start) > before + 1), 1).otherwise(0)
    numbered = longest.withColumn("_opens", opens).withColumn("_span", F.sum("_opens").over(ordered))
    return numbered.groupBy(key, "_span").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_span")
