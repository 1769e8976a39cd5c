"""Parsing and conversion of observation times.

Readings use local time with no time zone or daylight saving. Jobs work on the hour index ``hidx``,
the whole hours since 2006-01-01 00:00, so "six hours later" is ``hidx + 6`` and no result depends
on the session time zone. Hour 24 needs no special case: it is a 24-hour offset from its date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    datediff,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    substring,
    trim,
    when,
    year,
)

EPOCH = "2006-01-01"

# The three time formats in the raw tables, after prepending any missing year. Group 1 is the hour.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DAM_TIME_PATTERN = rf"\A{_DATE_PATTERN} ([01]?\d|2[0-4])시\z"
_STATION_TIME_PATTERN = rf"\A{_DATE_PATTERN} ([01]\d|2[0-4]):\d\d\z"
_DAY_PATTERN = rf"\A{_DATE_PATTERN}\z"


def _parse_hour(text: Column, pattern: str) -> Column:
    days = datediff(substring(text, 1, 10).try_cast("date"), lit(EPOCH))
    return days * 24 + regexp_extract(text, pattern, 1).try_cast("int")


def parse_dam_hour(text: Column, request_start: Column) -> Column:
    """Parse a dam time such as ``07-14 24시`` to ``hidx``, using the request's year."""
    with_year = concat(substring(request_start, 1, 4), lit("-"), trim(text))
    return _parse_hour(with_year, _DAM_TIME_PATTERN)


def parse_station_hour(text: Column) -> Column:
    """Parse a station time such as ``2023-07-14 24:00`` to ``hidx``. Minutes are ignored."""
    return _parse_hour(trim(text), _STATION_TIME_PATTERN)


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DAY_PATTERN), trimmed).try_cast("date")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def hidx_to_timestamp(hidx: Column | str = "hidx") -> Column:
    """Convert an hour index to a timestamp without time zone."""
    return lit(EPOCH).cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * _to_column(hidx)


def hidx_to_date(hidx: Column | str = "hidx") -> Column:
    """Return the date of an hour index."""
    return date_add(lit(EPOCH), floor(_to_column(hidx) / 24).cast("int"))


def hidx_to_year(hidx: Column | str = "hidx") -> Column:
    """Return the year of an hour index."""
    return year(hidx_to_date(hidx))


def format_hidx(hidx: Column | str = "hidx") -> Column:
    """Format an hour index as ``yyyy-MM-dd HH:00``."""
    return format_string(
        "%s %02d:00", hidx_to_date(hidx).cast("string"), pmod(_to_column(hidx), 24)
    )
