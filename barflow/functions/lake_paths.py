"""Path layout of the CSV data lake: <symbol>/<year>/<month>/data_<day>.csv, without zero padding."""

from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.parsing import matches

_DAY_FILE_PATTERN = r"[^/]+/([1-9][0-9]{0,3})/([1-9][0-9]?)/data_([1-9][0-9]?)\.csv"
_DAY_PATH_FORMAT = "%d/%d/data_%d.csv"
_MAX_PUSHDOWN_DAYS = (
    8  # per month; above this, push down one month predicate instead of one per day
)


def day_part(day: date) -> str:
    """Return the part of a daily file's path that follows the symbol."""
    return _DAY_PATH_FORMAT % (day.year, day.month, day.day)


def lake_path(symbol: Column | str, day: Column | str) -> Column:
    return F.format_string(
        f"%s/{_DAY_PATH_FORMAT}", symbol, F.year(day), F.month(day), F.dayofmonth(day)
    )


def path_symbol(path: Column | str) -> Column:
    return F.substring_index(path, "/", 1)


def path_day(path: Column | str) -> Column:
    """Extract the date from a daily file's path, or return null for any other path."""
    year, month, day = (
        F.regexp_extract(path, rf"\A{_DAY_FILE_PATTERN}", group) for group in (1, 2, 3)
    )
    return F.when(
        matches(path, _DAY_FILE_PATTERN),
        F.concat_ws("-", F.lpad(year, 4, "0"), month, day).try_cast("date"),
    )


def path_matches_days(path: Column, days: list[date]) -> Column:
    """Check whether the path suffix matches one of `days`, using predicates that allow Parquet row group skipping."""
    predicates = []
    for (year, month), month_days in groupby(
        sorted(days), lambda day: (day.year, day.month)
    ):
        suffixes = list(map(day_part, month_days))
        if len(suffixes) <= _MAX_PUSHDOWN_DAYS:
            predicates.append(
                reduce(or_, (path.endswith(f"/{suffix}") for suffix in suffixes))
            )
        else:
            predicates.append(
                path.contains(f"/{year}/{month}/data_")
                & F.substring_index(path, "/", -3).isin(suffixes)
            )
    return reduce(or_, predicates, F.lit(False))
