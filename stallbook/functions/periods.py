"""Daily, weekly and monthly date ranges for jobs, always relative to an explicit reference date."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_format, lit, trunc


class Period(NamedTuple):
    """An inclusive date range."""

    first_day: date
    last_day: date

    def holds(self, column: str = "date") -> Column:
        """Return a predicate for dates in this period that can be pushed down to the file scan."""
        return col(column).between(*(lit(day.isoformat()).cast("date") for day in self))

    def overridden(self, first_day: date | None, last_day: date | None) -> "Period":
        """Return a copy of this period, overriding any bounds that are provided."""
        return Period(first_day or self.first_day, last_day or self.last_day)


def trailing_days(as_of: date, days: int, until_days_ago: int = 1) -> Period:
    """Return the period from `days` days before `as_of` through `until_days_ago` days before it."""
    return Period(as_of - timedelta(days), as_of - timedelta(until_days_ago))


def trailing_weeks(as_of: date, weeks: int) -> Period:
    """Return a period of full Monday-to-Sunday weeks ending on the latest Sunday on or before `as_of`."""
    sunday = as_of - timedelta(as_of.isoweekday() % 7)
    return Period(sunday - timedelta(7 * weeks - 1), sunday)


def year_to_date(as_of: date) -> Period:
    """Return the period from 1 January through the day before `as_of`. It is empty on 1 January."""
    return Period(date(as_of.year, 1, 1), as_of - timedelta(1))


def day_periods(as_of: date, count: int) -> list[Period]:
    """Return one period for each of the `count` days before `as_of`, newest first."""
    return [
        trailing_days(as_of, days_ago, days_ago) for days_ago in range(1, count + 1)
    ]


def week_periods(as_of: date, count: int) -> list[Period]:
    """Return one period for each week in `trailing_weeks`, newest first."""
    return [
        trailing_weeks(as_of - timedelta(7 * weeks_ago), 1)
        for weeks_ago in range(count)
    ]


def month_periods(as_of: date, count: int) -> list[Period]:
    """Return calendar months, newest first. The current month ends the day before `as_of` and is omitted if empty."""
    periods = []
    first_day = as_of.replace(day=1)
    last_day = as_of - timedelta(1)
    for _ in range(count):
        if first_day <= last_day:
            periods.append(Period(first_day, last_day))
        last_day = first_day - timedelta(1)
        first_day = last_day.replace(day=1)
    return periods


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week").alias("week_start")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month").alias("month_start")


def month_label(day: Column | str) -> Column:
    """Format a date as a month label for reports, such as `01-2026`."""
    return date_format(day, "MM-yyyy")


def duration_minutes(duration: Column) -> Column:
    """Convert a struct of `days`, `hours` and `mins` to total minutes, treating null fields as 0."""
    days, hours, minutes = (
        coalesce(duration[unit], lit(0)) for unit in ("days", "hours", "mins")
    )
    return days * 1440 + hours * 60 + minutes
