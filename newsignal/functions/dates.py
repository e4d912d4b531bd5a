"""Publication-date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted vendor date layouts (Spark datetime patterns), tried in order:
# ISO date, ISO UTC timestamp, US month/day/year, and full English month name.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss'Z'", "MM/dd/yyyy", "MMMM d, yyyy")


def parse_published_date(raw: Column | str) -> Column:
    """Calendar date of a vendor date string, or null when no layout fits.

    Strict parsing: impossible dates such as 2024-13-45 or 2024-02-30 give null.
    Month names match in any letter case.
    """
    d = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(d, F.lit(fmt))) for fmt in DATE_FORMATS])


def weekday_monday0(d: Column | str) -> Column:
    """Day of week with Monday 0 ... Sunday 6 (not Spark's Sunday-1 dayofweek)."""
    return F.weekday(F.col(d) if isinstance(d, str) else d)


def calendar_columns(d: Column | str, with_weekend: bool = True) -> list[Column]:
    c = F.col(d) if isinstance(d, str) else d
    cols = [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        weekday_monday0(c).alias("day_of_week"),
    ]
    if with_weekend:
        cols += [
            (weekday_monday0(c) >= 5).cast("int").alias("is_weekend"),
            F.quarter(c).alias("quarter"),
        ]
    return cols
