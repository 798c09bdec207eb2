"""Repair jobs for audit findings: fact constraint violations, invalid SCD2 history and inconsistent spellings.

Each repair logs its changes before applying them, so it is safe to rerun after a partial failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct

from tillhouse.functions.dates import is_date_key
from tillhouse.functions.labels import first_match
from tillhouse.functions.numbers import line_total
from tillhouse.functions.text import attribute_hash, unicode_lower, normalize_text
from tillhouse.model import (
    CALENDAR_START,
    DIMENSIONS,
    FACT_SALES,
    FACT_SALES_COLUMNS,
    DIM_PRODUCT,
    SALE_DIMENSIONS,
    DIM_SELLER,
    DIM_SUPPLIER,
    Dimension,
)
from tillhouse.operators.constraints import DUPLICATE_KEY
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.ordering import has_large_groups, with_lag_lead
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.loading.facts import (
    BAD_DATE,
    NO_PRICE,
    NO_QUANTITY,
    STAR_TABLES,
    get_last_fact_id,
)
from tillhouse.plans.quality.fact_rows import fact_violations
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

UNKNOWN_MEMBER = -1
FACT_QUARANTINE = "fato_vendas_quarentena"
HISTORY_REPAIR_LOG = "correcoes_historico"
DOMAIN_MAP = "mapa_dominios"
DOMAINS = {
    DIM_PRODUCT: ("categoria",),
    DIM_SELLER: ("regiao",),
    DIM_SUPPLIER: ("cidade", "uf"),
}


class RepairFailedError(RuntimeError):
    """Raised when the fact table still violates a constraint after repair."""


def _add_unknown_member(warehouse: Warehouse, dimension: Dimension) -> None:
    table = warehouse.table(dimension.name)
    if table.read().filter(col(dimension.sk) == UNKNOWN_MEMBER).isEmpty():
        defaults = dict.fromkeys((dimension.sk, dimension.key), UNKNOWN_MEMBER)
        defaults |= {"dt_inicio": CALENDAR_START, "ativo": True}
        member_df = create_literal_df(
            warehouse.spark,
            dimension.columns,
            [list(map(defaults.get, dimension.columns))],
        )
        table.append(
            member_df.withColumn("hash_attr", attribute_hash(dimension.attributes))
        )


def _plan_fact_repairs(warehouse: Warehouse) -> DataFrame:
    """Return each fact row with its quarantine reason (``motivo``), if any, and its repaired values (``mended``)."""
    quarantine_rules = {
        BAD_DATE: ~is_date_key("data_sk") | isnull("data_sk"),
        NO_QUANTITY: isnull("qtde"),
        NO_PRICE: isnull("valor_unitario"),
    }
    facts_df = warehouse.read(FACT_SALES).withColumn(
        "motivo", first_match(quarantine_rules)
    )
    grouped_sales = facts_df.filter("motivo IS NULL").groupBy("cod_venda_origem")
    duplicates_df = grouped_sales.agg(
        F.min("fato_id").alias("first_id"), count("*").alias("copies")
    ).filter("copies > 1")
    orphan_key_dfs = (
        facts_df.select(dim.sk)
        .distinct()
        .join(warehouse.read(dim.name), dim.sk, "left_anti")
        .withColumn(f"new_{dim.sk}", lit(UNKNOWN_MEMBER))
        for dim in SALE_DIMENSIONS
    )
    # Duplicate and orphan keys are usually few enough to broadcast, which avoids shuffling full fact rows.
    invalid_key_dfs = map_concurrently(
        warehouse.spark, materialize, [duplicates_df, *orphan_key_dfs]
    )
    repaired_columns = {
        **{name: col(name) for name in FACT_SALES_COLUMNS},
        **{
            dim.sk: coalesce(f"new_{dim.sk}", dim.sk, lit(UNKNOWN_MEMBER))
            for dim in SALE_DIMENSIONS
        },
        "vl_total": line_total(),
    }
    return join_lookups(
        facts_df, *((keys_df, keys_df.columns[:1]) for keys_df in invalid_key_dfs)
    ).withColumns(
        {
            "motivo": coalesce(
                "motivo", first_match({DUPLICATE_KEY: expr("fato_id > first_id")})
            ),
            "mended": struct(
                *(value.alias(name) for name, value in repaired_columns.items())
            ),
        }
    )


def repair_sales_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair constraint violations in the fact table and return it with changed rows flagged as ``corrigida``.

    Rows with a missing quantity or price or an invalid date key are moved unchanged to ``fato_vendas_quarentena``,
    as are duplicates after a sale's first valid load. Unmatched foreign keys are mapped to the unknown member (-1),
    which is added to any dimension that lacks it. Totals are recomputed, and the written table is validated before
    the job succeeds.
    """
    warehouse = Warehouse.for_load(spark, source, target, STAR_TABLES)
    fact_table = warehouse.table(FACT_SALES)
    map_concurrently(
        spark,
        lambda dimension: _add_unknown_member(warehouse, dimension),
        SALE_DIMENSIONS,
    )
    repair_plan_df = _plan_fact_repairs(warehouse)
    valid_df = repair_plan_df.filter("motivo IS NULL")
    quarantine_df = repair_plan_df.filter("motivo IS NOT NULL")
    changed_df = valid_df.filter(
        col("mended") != struct(*FACT_SALES_COLUMNS)
    ).selectExpr("fato_id", "true AS corrigida")
    repair_flags_df, last_id, _ = run_concurrently(
        spark,
        lambda: materialize(changed_df),
        lambda: get_last_fact_id(fact_table),
        lambda: warehouse.table(FACT_QUARANTINE).append_missing(
            quarantine_df.select(*FACT_SALES_COLUMNS, "motivo")
        ),
    )
    # Record the ID high-water mark so that IDs of quarantined rows are never reused.
    written_df = fact_table.replace(valid_df.select("mended.*"), last_id=last_id)
    if violation := fact_violations(spark, warehouse.location).first():
        raise RepairFailedError(
            f"fact {violation.fato_id}: {violation.motivo} in {violation.campo}"
        )
    return written_df.join(repair_flags_df, "fato_id", "left").fillna(
        {"corrigida": False}
    )


def repair_dimension_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """End each SCD2 version on the next version's start date, leaving only the latest per key open and active.

    No versions are added or removed, since facts may reference any of them. Old and new values are logged to
    ``correcoes_historico``. Returns all versions of the four dimensions, with changed rows flagged as ``corrigida``.
    """
    warehouse = Warehouse.for_load(
        spark, source, target, [dimension.name for dimension in DIMENSIONS]
    )

    def to_common_schema(
        dimension: Dimension, versions_df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        id_exprs = (
            f"'{dimension.label}' AS dimensao",
            f"{dimension.sk} AS sk",
            f"{dimension.key} AS codigo",
        )
        return versions_df.selectExpr(
            *id_exprs, "dt_inicio", "dt_fim", "ativo", *extra_columns
        )

    def rebuild_validity_ranges(dimension: Dimension) -> DataFrame:
        stored_df = warehouse.read(dimension.name)
        key = [dimension.key]
        old_df = stored_df.withColumnsRenamed(
            {"dt_fim": "dt_fim_anterior", "ativo": "ativo_anterior"}
        )
        with_next_df = with_lag_lead(
            old_df,
            key,
            ["dt_inicio", dimension.sk],
            "dt_inicio",
            has_large_groups(stored_df, key),
            next=1,
        )
        return materialize(
            with_next_df.selectExpr(
                "* EXCEPT (next)", "next.dt_inicio AS dt_fim", "next IS NULL AS ativo"
            )
        )

    repaired_dfs = dict(
        zip(
            DIMENSIONS,
            map_concurrently(spark, rebuild_validity_ranges, DIMENSIONS),
            strict=True,
        )
    )
    comparison_df = union_by_name(
        to_common_schema(*item, "dt_fim_anterior", "ativo_anterior")
        for item in repaired_dfs.items()
    )
    change_log_df = materialize(
        comparison_df.filter(
            "NOT (dt_fim <=> dt_fim_anterior AND ativo = ativo_anterior)"
        )
    )
    warehouse.table(HISTORY_REPAIR_LOG).append_missing(change_log_df)
    map_concurrently(
        spark,
        lambda dim: warehouse.table(dim.name).replace(repaired_dfs[dim]),
        DIMENSIONS,
    )
    written_dfs = (
        to_common_schema(dim, warehouse.read(dim.name)) for dim in DIMENSIONS
    )
    repair_flags_df = change_log_df.selectExpr("dimensao", "sk", "true AS corrigida")
    return (
        union_by_name(written_dfs)
        .join(repair_flags_df, ["dimensao", "sk"], "left")
        .fillna({"corrigida": False})
    )


def _unpivot_domain_values(
    dimension: Dimension, versions_df: DataFrame, value_column: str
) -> DataFrame:
    return versions_df.withColumnRenamed(dimension.sk, "sk").unpivot(
        "sk", list(DOMAINS[dimension]), "campo", value_column
    )


def get_canonical_spellings(values_df: DataFrame) -> DataFrame:
    """Map each distinct ``valor_original`` of a ``campo`` to its most frequent equivalent spelling (``valor``)."""
    counts_df = (
        values_df.filter("trim(valor_original) != ''")
        .groupBy("campo", "valor_original")
        .count()
    )
    normalized_df = materialize(
        counts_df.withColumn("valor", normalize_text("valor_original")).withColumn(
            "meaning", unicode_lower("valor")
        )
    )
    canonical_df = (
        normalized_df.groupBy("campo", "meaning", "valor")
        .agg(F.sum("count").alias("held"))
        .groupBy("campo", "meaning")
        .agg(expr("min_by(valor, struct(-held, valor)) AS valor"))
    )
    return join_lookups(
        normalized_df.drop("valor", "count"), (canonical_df, ["campo", "meaning"])
    ).drop("meaning")


def harmonize_domains(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Standardize categories, regions, cities and states that differ only in case, whitespace or Unicode form.

    The most frequent spelling is used, and blank values become null. Writes the mapping to ``mapa_dominios`` and
    reporting copies to ``<dimension>_harmonizada``. The source dimensions are not modified, because the next load
    would detect every harmonized value as a change. Returns the original and harmonized values for each version.
    """
    warehouse = Warehouse(spark, source)
    output = Warehouse.for_output(spark, target)
    values_df = union_by_name(
        _unpivot_domain_values(dim, warehouse.read(dim.name), "valor_original")
        for dim in DOMAINS
    )
    mapping_df = output.table(DOMAIN_MAP).replace(get_canonical_spellings(values_df))

    def write_harmonized_copy(dimension: Dimension) -> None:
        versions_df = warehouse.read(dimension.name)
        for name in DOMAINS[dimension]:
            lookup_df = mapping_df.filter(col("campo") == name).selectExpr(
                f"valor_original AS {name}", "valor"
            )
            versions_df = (
                join_lookups(versions_df, (lookup_df, [name]))
                .withColumn(name, col("valor"))
                .drop("valor")
            )
        output.table(f"{dimension.name}_harmonizada", dimension.columns).replace(
            versions_df
        )

    map_concurrently(spark, write_harmonized_copy, DOMAINS)
    return join_lookups(values_df, (mapping_df, ["campo", "valor_original"])).select(
        "campo", "sk", "valor_original", "valor"
    )
