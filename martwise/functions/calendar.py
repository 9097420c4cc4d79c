"""Calendar attributes stored on every fact row (there is no date dimension)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_weekend(day: Column | str) -> Column:
    """True for Saturday and Sunday."""
    day = F.col(day) if isinstance(day, str) else day
    return F.dayofweek(day).isin(1, 7)


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """day of month, month, quarter, year and weekend flag of a date column."""
    day = F.col(day) if isinstance(day, str) else day
    return {
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": is_weekend(day),
    }


def season(month: Column | str) -> Column:
    """Meteorological season of a month number: 3-5 Spring, 6-8 Summer,
    9-11 Fall, everything else Winter."""
    month = F.col(month) if isinstance(month, str) else month
    return (F.when(month.between(3, 5), F.lit("Spring"))
            .when(month.between(6, 8), F.lit("Summer"))
            .when(month.between(9, 11), F.lit("Fall"))
            .otherwise(F.lit("Winter")))


def quarter_label(month: Column | str) -> Column:
    """'Q1'..'Q4' for a month number."""
    month = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lit("Q"), (F.floor((month - 1) / 3) + 1).cast("int").cast("string"))


SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone
    (computed from the instant's epoch seconds)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp's UTC day."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_midnight_after(day: Column | str) -> Column:
    """The instant 00:00 UTC of the day after ``day``: the end of that day in UTC."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * SECONDS_PER_DAY)
