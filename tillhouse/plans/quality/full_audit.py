"""Run all data quality checks on the fact table and persist the report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull

from tillhouse.functions.labels import ERROR, INCONSISTENT, OK, first_match
from tillhouse.model import FACT_SALES, FACT_SALES_COLUMNS, MEASURES
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.quality.checks import run_checks
from tillhouse.plans.quality.links import (
    MISSING_THRESHOLD_PCT,
    UNUSED_THRESHOLD_PCT,
    evaluate_foreign_keys,
    profile_foreign_keys,
)
from tillhouse.plans.quality.values import is_invalid_date_key
from tillhouse.session import run_concurrently
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

REPORT = "auditoria_qualidade"

Check = tuple[str, str]
"""A (check name, column name) pair."""


def _build_value_rules() -> dict[Check, Column]:
    return {
        **{("NULOS", name): expr(f"{name} IS NULL") for name in FACT_SALES_COLUMNS},
        **{("NEGATIVOS", name): expr(f"{name} < 0") for name in MEASURES},
        ("DATA_INVALIDA", "data_sk"): is_invalid_date_key("data_sk"),
    }


def _count_violations(
    facts: DataFrame, rules: Mapping[Check, Column]
) -> dict[Check, int]:
    """Count violations of all rules in one scan. On error, retry each rule separately and omit those that raise."""

    def count_batch(checks: list[Check]) -> dict[Check, int]:
        return dict(
            zip(
                checks, facts.agg(*(count_if(rules[check]) for check in checks)).first()
            )
        )

    results = run_checks(facts.sparkSession, count_batch, [list(rules)])
    if isinstance(results[0], Exception):
        results = run_checks(
            facts.sparkSession, count_batch, [[check] for check in rules]
        )
    return {
        check: count
        for result in results
        if isinstance(result, dict)
        for check, count in result.items()
    }


def _audit_columns(warehouse: Warehouse) -> DataFrame:
    rules = _build_value_rules()
    violation_counts = dict.fromkeys(
        [*(("ESQUEMA", name) for name in FACT_SALES_COLUMNS), *rules]
    )
    [facts] = run_checks(
        warehouse.spark,
        lambda name: warehouse.table(name).read_as_stored(),
        [FACT_SALES],
    )
    if not isinstance(facts, Exception):
        stored_types = {name.lower(): dtype for name, dtype in facts.dtypes}
        violation_counts |= {
            ("ESQUEMA", name): int(stored_types.get(name) != dtype)
            for name, dtype in FACT_SALES_COLUMNS.items()
        }
        violation_counts |= _count_violations(facts, rules)
    schema = {
        "verificacao": "string",
        "campo": "string",
        "ocorrencias": "bigint",
        "percentual": "decimal(5,2)",
    }
    findings = create_literal_df(
        warehouse.spark,
        schema,
        [(*check, count, None) for check, count in violation_counts.items()],
    )
    status = first_match(
        {ERROR: isnull("ocorrencias"), OK: expr("ocorrencias = 0")}, INCONSISTENT
    )
    return findings.withColumn("status", status)


def _audit_foreign_keys(warehouse: Warehouse) -> DataFrame:
    fk_profiles = profile_foreign_keys(warehouse)
    checks = [
        ("SEM_DIMENSAO", "unmatched", "facts", MISSING_THRESHOLD_PCT),
        ("SEM_VENDA", "unused", "members", UNUSED_THRESHOLD_PCT),
    ]
    return union_by_name(
        evaluate_foreign_keys(fk_profiles, count_col, total_col, threshold).selectExpr(
            f"'{name}' AS verificacao",
            "column AS campo",
            f"if(failure IS NULL, {count_col}, NULL) AS ocorrencias",
            "if(failure IS NULL, share, NULL) AS percentual",
            f"if(failure IS NULL, status, '{ERROR}') AS status",
        )
        for name, count_col, total_col, threshold in checks
    )


def filter_audit_issues(report: DataFrame) -> DataFrame:
    """Return the rows of any audit report whose status is not OK, including checks that could not run."""
    return report.filter(col("status") != OK)


def warehouse_quality_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Audit the fact table's schema, values and foreign keys, persist the full report, and return only the issues.

    An empty result means all checks passed.
    """
    warehouse = Warehouse(spark, source)
    findings = run_concurrently(
        spark, lambda: _audit_columns(warehouse), lambda: _audit_foreign_keys(warehouse)
    )
    return filter_audit_issues(
        Warehouse.for_output(spark, target)
        .table(REPORT)
        .replace(union_by_name(findings))
    )
