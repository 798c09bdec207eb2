"""Labels used to classify sales and audit findings in reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from tillhouse.functions.dates import is_weekend

# Southern-hemisphere seasons by month; everything else is spring.
SEASONS = {"Verão": (12, 1, 2), "Outono": (3, 4, 5), "Inverno": (6, 7, 8)}
SPRING = "Primavera"

WEEKEND = "Fim de Semana"
WORKING_DAY = "Dia Útil"
NEW, RETURNING = "Novo", "Recorrente"

# Audit statuses.
OK = "OK"
WARNING = "ATENÇÃO"
CRITICAL = "CRÍTICO"
INCONSISTENT = "INCONSISTENTE"
COLUMN_MISSING = "COLUNA_NAO_ENCONTRADA"
TABLE_MISSING = "TABELA_NAO_ENCONTRADA"
ERROR = "ERRO"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first matching rule; a null condition is treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def bucketize(
    column: str, upper_bounds: Sequence[Decimal | float | None], labels: Sequence[str]
) -> Column:
    """Label a value by the first upper bound it does not exceed. Higher values and nulls get the last label."""
    return first_match(
        {label: col(column) <= bound for label, bound in zip(labels, upper_bounds)},
        labels[-1],
    )


def season(date_col: str) -> Column:
    """Return the season of a date. Null dates default to spring."""
    return first_match(
        {
            name: expr(f"month({date_col}) IN {months}")
            for name, months in SEASONS.items()
        },
        SPRING,
    )


def day_type(date_col: str) -> Column:
    """Label a date as a weekend or working day. Holidays are not special-cased; null dates count as working days."""
    return first_match({WEEKEND: is_weekend(date_col)}, WORKING_DAY)


def customer_type(sale_date: str, first_purchase_date: str) -> Column:
    """Label a customer as new on their first purchase date, and as returning otherwise or if either date is null."""
    return first_match({NEW: expr(f"{sale_date} = {first_purchase_date}")}, RETURNING)


def severity(failed: str, total: str, max_pct: int) -> Column:
    """Return OK for no failures, WARNING if their unrounded percentage is at most ``max_pct``, else CRITICAL."""
    return first_match(
        {
            OK: expr(f"{failed} = 0"),
            WARNING: expr(f"{failed} * 100 <= {total} * {max_pct}"),
        },
        CRITICAL,
    )
