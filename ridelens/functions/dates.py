"""Date bucketing and age expressions. Timestamps are used as stored, with no time zone conversion."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    months_between,
    trunc,
    when,
)

from ridelens.settings import DAY_PART_HOURS, OTHER_DAY_PART

DAY_PARTS = (*DAY_PART_HOURS, OTHER_DAY_PART)

# Ordered to match ``dayofweek``, which is 1-based.
WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def day_part(moment: str) -> Column:
    """Bucket a timestamp by time of day. Nulls and times before 06:00 fall in the midnight bucket."""
    hour = F.hour(moment)
    cases = [
        when(hour.between(start, end), part)
        for part, (start, end) in DAY_PART_HOURS.items()
    ]
    return coalesce(*cases, lit(OTHER_DAY_PART))


def day_of(moment: str) -> Column:
    """Cast a timestamp to a date."""
    return col(moment).cast("date")


def week_start(moment: str) -> Column:
    """Return the Sunday on or before the timestamp's date."""
    return date_sub(day_of(moment), dayofweek(moment) - 1)


def month_start(moment: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(moment), "month")


def is_before(moment: str, cutoff_date: date) -> Column:
    """Check whether a timestamp is before ``cutoff_date``, in a form that allows Parquet predicate pushdown."""
    return col(moment) < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def age_in_years(birth_date_col: str, as_of: date | None = None) -> Column:
    """Return the age in whole years on the ``as_of`` date, which defaults to today."""
    reference_date = (
        current_date() if as_of is None else lit(as_of.isoformat()).cast("date")
    )
    return floor(months_between(reference_date, birth_date_col, roundOff=False) / 12)
