"""Declared constraints, which files do not enforce, as checks on rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, isnotnull, isnull, when

from tillhouse.functions.text import text_length
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import materialize

REQUIRED_IS_NULL = "NULO_OBRIGATORIO"
TOO_LONG = "TAMANHO_EXCEDIDO"
DUPLICATE_KEY = "CHAVE_REPETIDA"
INVALID_TYPE = "TIPO_INVALIDO"
UNKNOWN_KEY = "CHAVE_SEM_DIMENSAO"
TOTAL_MISMATCH = "TOTAL_DIVERGENTE"

Rule = tuple[str, str, Column]
"""A column, a reason, and the condition under which a row is at fault for it."""


def build_violations_array(rules: Iterable[Rule]) -> Column:
    """The column (``campo``) and reason (``motivo``) of every rule that a row breaks, as an array."""
    broken = [
        when(rule, expr(f"struct('{name}' AS campo, '{why}' AS motivo)"))
        for name, why, rule in rules
    ]
    return array_compact(array(*broken))


def with_violations(
    rows: DataFrame, primary_key: Sequence[str], length_limits: Mapping[str, int]
) -> DataFrame:
    """Add ``violacoes``: the :func:`violations` of a primary key and of length limits.

    All rows of a repeated key break that rule, since nothing tells which of them is right. The repeated keys
    are stored first: that shows their true size, which usually lets them be broadcast.
    """
    repeated = materialize(
        rows.groupBy(*primary_key)
        .agg(expr("count(*) AS _copies"))
        .filter("_copies > 1")
    )
    rules = [
        *((name, REQUIRED_IS_NULL, isnull(name)) for name in primary_key),
        (primary_key[0], DUPLICATE_KEY, isnotnull("_copies")),
        *(
            (name, TOO_LONG, text_length(name) > limit)
            for name, limit in length_limits.items()
            if name in rows.columns
        ),
    ]
    return (
        join_lookups(rows, (repeated, primary_key))
        .withColumn("violacoes", build_violations_array(rules))
        .drop("_copies")
    )
