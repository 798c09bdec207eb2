"""Strict parsing of strings into typed values.

A plain cast accepts tabs, full-width digits and partial dates, so each string must first match a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.model import MONEY

INTEGER = r"[+-]?[0-9]+"
EXPONENT = r"([eE][+-]?[0-9]+)?"

# Required string format for each stored data type.
TYPE_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    MONEY: r"[+-]?[0-9]{1,16}(\.[0-9]{1,2})?",
}

# Numeric formats accepted by audits, with no limit on magnitude.
NUMBER_PATTERNS = {
    "int": INTEGER + EXPONENT,
    "numeric": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)" + EXPONENT,
}


def _matches(text: str, pattern: str) -> str:
    return rf"trim({text}) RLIKE r'\A{pattern}\z'"


def parse(text: str, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid. Surrounding spaces are ignored."""
    return expr(
        f"CASE WHEN {_matches(text, TYPE_PATTERNS[data_type])} THEN try_cast(trim({text}) AS {data_type}) END"
    )


def is_parsable_as(column: str, expected_type: str) -> Column:
    """Check whether a value of any type can be parsed as ``expected_type``: ``int``, ``numeric`` or ``date``."""
    text = f"string({column})"
    if expected_type == "date":
        return parse(text, "date").isNotNull()
    return expr(_matches(text, NUMBER_PATTERNS[expected_type]))
