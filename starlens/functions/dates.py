"""Date parsing and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# Date dimension columns, as SQL expressions over calendar_date.
CALENDAR_ATTRIBUTES = {
    "calendar_date": "calendar_date",
    "calendar_year": "year(calendar_date)",
    "quarter_number": "quarter(calendar_date)",
    "quarter_name": "format_string('Q%d %d', quarter(calendar_date), year(calendar_date))",
    "month_number": "month(calendar_date)",
    "month_name": "date_format(calendar_date, 'MMMM')",
    "month_short": "date_format(calendar_date, 'MMM')",
    "year_month": "date_format(calendar_date, 'yyyy-MM')",
    "day_number": "day(calendar_date)",
    "day_name": "date_format(calendar_date, 'EEEE')",
    "weekday_number": "weekday(calendar_date) + 1",
    "is_weekend": "weekday(calendar_date) >= 5",
}

# Day-grain attributes, which vary within a month.
DAY_ATTRIBUTES = frozenset(
    {"calendar_date", "day_number", "day_name", "weekday_number", "is_weekend"}
)


def calendar_attribute(name: str) -> Column:
    """Derive one of ``CALENDAR_ATTRIBUTES`` from the ``calendar_date`` column."""
    return F.expr(f"{CALENDAR_ATTRIBUTES[name]} AS {name}")


def parse_month_day_year(text: Column) -> Column:
    """Parse a date such as ``3/7/2010`` or ``03/07/2010``; return null for anything else.

    The string is rearranged and cast, because datetime patterns accept different input depending
    on the session's time parser policy.
    """
    year = F.substring_index(text, "/", -1)
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.when(
        text.rlike(_MONTH_DAY_YEAR), F.concat_ws("-", year, month_day).try_cast("date")
    )


def date_key(name: str) -> Column:
    """Convert a date column to an integer key in yyyymmdd format."""
    return F.expr(f"bigint(year({name}) * 10000 + month({name}) * 100 + day({name}))")


def month_index(name: str) -> Column:
    """Convert a date column to a sequential month index for computing month differences."""
    return F.expr(f"year({name}) * 12 + month({name}) - 1")


def explode_periods(name: str) -> Column:
    """Explode a date into year, quarter and month rows of ``period_type`` and ``period_start``."""
    units = ("year", "quarter", "month")
    periods = ", ".join(f"'{unit}', trunc({name}, '{unit}')" for unit in units)
    return F.expr(f"stack(3, {periods}) AS (period_type, period_start)")


def truncate_to_utc_hour(name: str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = f"unix_micros({name})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, 3600000000))")
