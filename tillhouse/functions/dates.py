"""Helpers for dates, integer date keys (yyyyMMdd and yyyyMM) and calendar attributes."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tillhouse.model import CALENDAR_END, CALENDAR_START

# Month names (January first) and day names (Monday first), by language.
MONTH_NAMES = {
    "en": "January February March April May June July August September October November December",
    "pt": "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro",
}
DAY_NAMES = {
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
    "pt": "segunda-feira terça-feira quarta-feira quinta-feira sexta-feira sábado domingo",
}


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal; ``lit`` would shift it by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def date_key(date_col: str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def is_date_key(
    key: str, start_date: date = CALENDAR_START, end_date: date = CALENDAR_END
) -> Column:
    """Check whether a yyyyMMdd integer is a valid date between ``start_date`` and ``end_date``, inclusive.

    Arithmetic is several times cheaper than string parsing, and the range predicate is pushed down to the Parquet scan.
    """
    year = f"({key} div 10000)"
    month = f"({key} div 100 % 100)"
    day = f"({key} % 100)"
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    last_day = f"CASE WHEN {month} = 2 THEN if({is_leap}, 29, 28) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return expr(
        f"{key} >= {start_date:%Y%m%d} AND {key} <= {end_date:%Y%m%d} "
        f"AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {last_day}"
    )


def date_from_key(key: str) -> Column:
    """Convert a date key to a date, or null if the key is invalid or outside the calendar range."""
    return when(
        is_date_key(key),
        expr(f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"),
    )


def month_from_key(key: str) -> Column:
    """Convert a date key to a yyyyMM month, or null if the key is invalid or outside the calendar range."""
    return when(is_date_key(key), expr(f"int({key} div 100)"))


def in_calendar(date_col: str) -> Column:
    """Check whether a date is within the calendar range."""
    return expr(
        f"{date_col} >= DATE '{CALENDAR_START}' AND {date_col} <= DATE '{CALENDAR_END}'"
    )


def month_to_ordinal(month: str) -> Column:
    """Convert a yyyyMM month to an ordinal, so that consecutive months differ by one."""
    return expr(f"int({month} div 100 * 12 + {month} % 100 - 1)")


def ordinal_to_month(ordinal: str) -> Column:
    """Convert an ordinal to a yyyyMM month; the inverse of :func:`month_to_ordinal`."""
    return expr(f"int({ordinal} div 12 * 100 + {ordinal} % 12 + 1)")


def is_weekend(date_col: str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return expr(f"weekday({date_col}) >= 5")


def calendar_attributes(date_col: str, language: str = "en") -> dict[str, Column]:
    """Return the date dimension attributes for a date; all are null for a null date."""

    def lookup_name(index: str, names: str) -> Column:
        return expr(f"elt({index}, {', '.join(map(repr, names.split()))})")

    return {
        "ano": expr(f"smallint(year({date_col}))"),
        "mes": expr(f"tinyint(month({date_col}))"),
        "trimestre": expr(f"tinyint(quarter({date_col}))"),
        "nome_mes": lookup_name(f"month({date_col})", MONTH_NAMES[language]),
        "dia": expr(f"tinyint(day({date_col}))"),
        "nome_dia": lookup_name(f"weekday({date_col}) + 1", DAY_NAMES[language]),
        "fim_de_semana": is_weekend(date_col),
    }


def count_minute_boundaries(start: str, end: str) -> Column:
    """Count the minute boundaries crossed between two TIMESTAMP_NTZ values: 02:00:59 to 02:01:00 gives 1."""

    def to_epoch_minutes(timestamp: str) -> str:
        return f"(unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"

    return expr(f"{to_epoch_minutes(end)} - {to_epoch_minutes(start)}")
