"""Helpers for comparing, hashing and normalizing strings."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    expr,
    lit,
    lower,
    md5,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    trim,
    unhex,
    when,
)


def attribute_values(columns: Iterable[str]) -> Column:
    """Return the columns as a string array, with nulls as empty strings. Equal arrays mean the same SCD2 version."""
    return expr(
        "array({})".format(
            ", ".join(f"coalesce(string({name}), '')" for name in columns)
        )
    )


def attribute_text(columns: Iterable[str]) -> Column:
    """Concatenate the columns with a ``|`` delimiter, treating nulls as empty strings."""
    return array_join(attribute_values(columns), "|")


def attribute_hash(columns: Iterable[str]) -> Column:
    """Return the 16-byte MD5 hash of :func:`attribute_text`.

    The hash is stored for downstream consumers but never used for change detection: the delimiter is not
    escaped, so a ``|`` moving from one value to the next can produce the same hash.
    """
    return unhex(md5(attribute_text(columns)))


def text_length(text: str) -> Column:
    """Return the number of characters, excluding trailing spaces."""
    return expr(f"length(rtrim({text}))")


def digits_only(text: str) -> Column:
    """Keep only ASCII digits, e.g. to strip punctuation from a tax ID."""
    return expr(f"regexp_replace({text}, '[^0-9]+', '')")


def normalize_email(text: str) -> Column:
    """Trim an email address and lowercase A-Z; non-ASCII letters keep their case."""
    return expr(
        f"translate(trim({text}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


def pseudonymize(value: Column, secret: Column) -> Column:
    """Return a deterministic pseudonym for PII: the SHA-256 of ``secret:value``, or null for null or empty input."""
    return when(value != "", sha2(concat(secret, lit(":"), value), 256))


def normalize_nfc(text: str) -> Column:
    """Normalize a string to Unicode NFC, using a pandas UDF because Spark has no built-in equivalent."""
    return pandas_udf(lambda series: series.str.normalize("NFC"), "string")(expr(text))


def unicode_lower(text: str) -> Column:
    """Lowercase a string using Unicode rules. Spark's built-in ``lower`` depends on the JVM locale."""
    return pandas_udf(
        lambda series: series.map(str.lower, na_action="ignore"), "string"
    )(expr(text))


def normalize_text(text: str) -> Column:
    """Normalize a string to NFC, trim it and collapse repeated spaces."""
    return regexp_replace(trim(normalize_nfc(text)), " +", " ")


def word_set(text: str) -> Column:
    """Return the sorted, distinct alphanumeric tokens of a string after NFC normalization and lowercasing."""
    tokens = regexp_extract_all(lower(normalize_nfc(text)), lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(tokens))
