"""Injectable clocks and default run dates.

Jobs never read the system clock directly, so every run is reproducible. The CLI passes the current
time; when called from Python without a time, jobs default to the mid-2024 close dates below.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone

Clock = Callable[[], datetime]
"""A callable that returns a naive datetime in UTC."""

RUN_TIME = datetime(2024, 7, 1, 2, 0)
"""Default time for running loads and checking the run log."""

RUN_DATE = RUN_TIME.date()

EXTRACT_TIMES = (datetime(2024, 6, 10, 2, 0), datetime(2024, 6, 20, 2, 0), RUN_TIME)
"""Run times of the month's incremental extracts."""

SCORING_DATE = date(2024, 6, 1)
"""As-of date for scoring customers and stock: the day after the last loaded sale."""

HOLDOUT_QUARTER_START = date(2024, 3, 1)
"""Start of the three-month holdout period for customer models."""

HOLDOUT_WEEKS_START = date(2024, 5, 4)
"""Start of the four-week holdout period for the demand forecast."""


def system_clock() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def fixed_clock(timestamp: datetime) -> Clock:
    """Create a clock that always returns ``timestamp``."""
    return lambda: timestamp


RUN_CLOCK = fixed_clock(RUN_TIME)
