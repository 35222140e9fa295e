"""Row-by-row cleaning steps. None of them shuffles, so a chain of them runs as one stage."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.dates import parse_month_day_year
from starlens.functions.money import is_positive, round_half_even
from starlens.functions.text import UNKNOWN, quoted, trim_whitespace


def columns_of_type(rows: DataFrame, *types: str) -> list[str]:
    """The names of the columns that have one of the SQL types."""
    return [name for name, data_type in rows.dtypes if data_type in types]


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Make null the only way a number is missing."""
    floats = columns_of_type(rows, "double", "float")
    return rows.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in floats}
    )


def trim_text(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip padding from both ends of the given columns, by default all text. Nulls stay null."""
    names = columns_of_type(rows, "string") if columns is None else columns
    return rows.withColumns({name: trim_whitespace(name) for name in names})


def parse_dates(rows: DataFrame, column: str) -> DataFrame:
    """Turn month/day/year text into a date, or into null where it isn't a real one."""
    # As a plain projection, the parse would be copied into every later filter on the date and
    # pushed down to rows that are still full of copies. A generator's output is computed once.
    return rows.withColumn(
        column, F.explode(F.array(parse_month_day_year(F.col(column))))
    )


def filter_positive(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which each of the columns is a finite number above 0."""
    for name in columns:
        rows = rows.where(is_positive(name))
    return rows


def flag_nonpositive(rows: DataFrame, column: str, flag: str) -> DataFrame:
    """Mark the rows at or below 0 without removing them. Null isn't marked."""
    return rows.withColumn(flag, F.expr(f"coalesce({quoted(column)} <= 0, false)"))


def fill_unknown(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with ``Unknown`` in those of the columns that exist. Empty text stays."""
    present = [name for name in columns if name in rows.columns]
    return rows.fillna(UNKNOWN, present) if present else rows


def standardize_types(
    rows: DataFrame, whole_numbers: Sequence[str], decimal_places: Mapping[str, int]
) -> DataFrame:
    """Truncate some columns to 64-bit integers and round others half to even."""
    truncated = {
        name: F.expr(f"try_cast({quoted(name)} AS bigint)") for name in whole_numbers
    }
    rounded = {
        name: round_half_even(name, places) for name, places in decimal_places.items()
    }
    return rows.withColumns(truncated | rounded)


class RedundancyCheck(NamedTuple):
    """The rows after a redundancy check, and what the check found."""

    rows: DataFrame
    rows_checked: int
    mismatches: int
    dropped: bool


def redundancy_counts(column: str, twin: str) -> dict[str, Column]:
    """The aggregates that tell whether ``column`` only repeats ``twin``."""
    return {"checked": F.count("*"), "equal": F.count_if(F.col(column) == F.col(twin))}


def drop_redundant_column(
    rows: DataFrame,
    column: str,
    twin: str,
    known_counts: Mapping[str, int] | None = None,
) -> RedundancyCheck:
    """Drop ``column`` only if it equals ``twin`` on every row; any null is a mismatch.

    Rows without the column pass unchanged. This runs a job, as the schema depends on the data,
    unless an earlier pass over the rows took their ``redundancy_counts``.
    """
    if column not in rows.columns:
        return RedundancyCheck(rows, rows.count(), 0, False)
    counts = redundancy_counts(column, twin)
    found = known_counts or dict(zip(counts, rows.agg(*counts.values()).first()))
    checked, equal = found["checked"], found["equal"]
    redundant = checked == equal
    kept = rows.drop(column) if redundant else rows
    return RedundancyCheck(kept, checked, checked - equal, redundant)
