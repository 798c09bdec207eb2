"""Run checks with error isolation, so one failure does not stop the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import SparkSession

from tillhouse.session import map_concurrently

log = logging.getLogger(__name__)

Subject = TypeVar("Subject")
Finding = TypeVar("Finding")


def run_checks(
    spark: SparkSession,
    check: Callable[[Subject], Finding],
    subjects: Iterable[Subject],
) -> list[Finding | Exception]:
    """Run a check on all subjects concurrently. Exceptions are logged and returned in place of results."""

    def try_check(subject: Subject) -> Finding | Exception:
        try:
            return check(subject)
        except Exception as error:
            log.warning("could not check %s: %s", subject, error)
            return error

    return map_concurrently(spark, try_check, subjects)
