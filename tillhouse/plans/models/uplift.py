"""Campaign uplift, measured against a control group of similar customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from tillhouse.functions.labels import first_match
from tillhouse.model import CAMPAIGN_AUDIENCE, DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.operators.joins import join_preaggregated, join_lookups
from tillhouse.plans import star
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

ALL_SEGMENTS = "Todos"
LOOKBACK_DAYS = 180
FREQUENT_BUYER_MIN_VISITS = 4
MARGIN = 0.3

# A line counts as discounted if priced below this fraction of the product's usual price. A week counts as a
# promotion if its share of discounted lines exceeds PROMOTION_FACTOR times the share across all weeks.
DISCOUNT_PRICE_RATIO_THRESHOLD = 0.95
PROMOTION_FACTOR = 1.5

# Outcome metrics measured per customer during a campaign.
OUTCOMES = {"compras": "visits", "compradores": "int(visits > 0)"}


def compute_campaign_outcomes(audience: DataFrame, spending: DataFrame) -> DataFrame:
    """Return in-campaign ``visits`` and amount ``spent``, plus the pre-campaign ``segmento``, per audience row."""
    in_campaign = "dt_venda >= dt_inicio AND dt_venda < dt_fim"
    in_lookback = (
        f"dt_venda < dt_inicio AND dt_venda >= date_sub(dt_inicio, {LOOKBACK_DAYS})"
    )
    segment = first_match(
        {
            "Inativo": expr("earlier = 0"),
            "Ocasional": expr(f"earlier < {FREQUENT_BUYER_MIN_VISITS}"),
        },
        "Frequente",
    )
    return (
        audience.join(spending, DIM_CUSTOMER.key, "left")
        .groupBy(DIM_CUSTOMER.key, "campanha", "tratado", "custo")
        .agg(
            expr(f"count_if({in_lookback}) AS earlier"),
            expr(f"count_if({in_campaign}) AS visits"),
            expr(f"sum(if({in_campaign}, double(valor), 0)) AS spent"),
        )
        .withColumn("segmento", segment)
    )


def estimate_uplift(
    audience: DataFrame, spending: DataFrame, margin: float = MARGIN
) -> DataFrame:
    """Estimate each campaign's incremental purchases per customer, ROI and acquisition cost, by segment and overall.

    ``audience`` has one row per ``campanha`` and ``cod_cliente``, with the period ``[dt_inicio, dt_fim)``, the
    treatment flag (``tratado``) and the cost (``custo``). ``spending`` has one row per ``cod_cliente`` and
    ``dt_venda`` with its ``valor``. The comparison of treatment and control groups is stratified by prior activity,
    which reduces the standard error and shows which segments respond. Segments missing either group cannot be
    measured and are excluded.

    Incremental purchases are valued at the average spend per purchase, weighting each buyer equally, because a
    direct revenue comparison would be dominated by whichever group contains the walk-in customer. ``roi`` treats
    the ``margin`` fraction of that revenue as profit.
    """

    def build_mean_difference(outcome: str) -> str:
        return f"avg({outcome}) FILTER (WHERE tratado) - avg({outcome}) FILTER (WHERE NOT tratado)"

    variance = " + ".join(
        f"try_divide(var_samp(visits) FILTER (WHERE {arm}), count_if({arm}))"
        for arm in ("tratado", "NOT tratado")
    )
    segments = (
        compute_campaign_outcomes(audience, spending)
        .groupBy("campanha", "segmento")
        .agg(
            expr("count_if(tratado) AS tratados"),
            expr("count_if(NOT tratado) AS controles"),
            expr("sum(custo) AS custo"),
            expr("coalesce(avg(try_divide(spent, visits)), 0) AS typical_purchase"),
            expr(f"({variance}) * pow(count_if(tratado), 2) AS variance"),
            *(
                expr(
                    f"({build_mean_difference(outcome)}) * count_if(tratado) AS {name}"
                )
                for name, outcome in OUTCOMES.items()
            ),
        )
        .filter("tratados > 0 AND controles > 0")
        .selectExpr(
            "* EXCEPT (typical_purchase)", "compras * typical_purchase AS receita"
        )
    )
    return (
        segments.withColumn("segmento", explode(array("segmento", lit(ALL_SEGMENTS))))
        .groupBy("campanha", "segmento")
        .agg(*(F.sum(name).alias(name) for name in segments.columns[2:]))
        .selectExpr(
            "campanha",
            "segmento",
            "tratados",
            "controles",
            "compras / tratados AS compras_extras_por_cliente",
            "sqrt(variance) / tratados AS erro_padrao",
            "receita AS receita_extra",
            "compradores AS compradores_extras",
            "custo",
            f"try_divide(receita * {margin} - custo, custo) AS roi",
            "if(compradores > 0, custo / compradores, NULL) AS custo_de_aquisicao",
        )
    )


def campaign_report(
    spark: SparkSession, source: str, margin: float = MARGIN
) -> DataFrame:
    """Estimate incremental purchases, ROI and acquisition cost for the campaigns in ``publico_campanhas``."""
    warehouse = Warehouse(spark, source)
    return estimate_uplift(
        warehouse.read(CAMPAIGN_AUDIENCE),
        star.aggregate_customer_spending(warehouse, "dt_venda"),
        margin,
    )


def compute_weekly_discounts(warehouse: Warehouse) -> DataFrame:
    """Aggregate purchase ``lines``, ``discounted`` lines and the total ``discount`` per customer and week.

    Weeks start on Monday (``dt_inicio``). A product version's usual price is the mode of its unit prices.
    """
    purchases = star.read_purchases(warehouse)
    price_counts = purchases.groupBy(DIM_PRODUCT.sk, "valor_unitario").count()
    usual_prices = price_counts.groupBy(DIM_PRODUCT.sk).agg(
        expr("max(struct(count, valor_unitario)).valor_unitario AS usual")
    )
    lines = join_lookups(
        purchases, (materialize(usual_prices), [DIM_PRODUCT.sk])
    ).selectExpr(
        DIM_CUSTOMER.sk,
        "trunc(dt_venda, 'week') AS dt_inicio",
        "1 AS lines",
        f"if(valor_unitario < usual * {DISCOUNT_PRICE_RATIO_THRESHOLD}, 1, 0) AS discounted",
        "discounted * qtde * (usual - valor_unitario) AS discount",
    )
    measures = ["lines", "discounted", "discount"]
    enriched = join_preaggregated(
        lines, star.attributes(warehouse, DIM_CUSTOMER, DIM_CUSTOMER.key), measures
    )
    return enriched.groupBy(DIM_CUSTOMER.key, "dt_inicio").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def detect_promotion_weeks(discounts: DataFrame) -> dict[date, date]:
    """Map each promotion week to the latest preceding non-promotion week, both identified by their Mondays.

    Collecting to the driver is safe because there is only one row per calendar week.
    """
    weeks = sorted(discounts.groupBy("dt_inicio").sum("lines", "discounted").collect())
    overall_discounted_share = sum(week[2] for week in weeks) / max(
        sum(week[1] for week in weeks), 1
    )
    promotions, control_week = {}, None
    for week_start, line_count, discounted_count in weeks:
        if discounted_count <= PROMOTION_FACTOR * overall_discounted_share * line_count:
            control_week = week_start
        elif control_week:
            promotions[week_start] = control_week
    return promotions


def campaign_uplift(
    spark: SparkSession, source: str, margin: float = MARGIN
) -> DataFrame:
    """Detect store-wide price promotions and estimate their incremental purchases, ROI and acquisition cost.

    These promotions have no control group, so customers in the promotion week are compared with customers of
    similar prior activity in the last non-promotion week. The cost is the discount given in excess of that control
    week's. Confounders such as holidays are attributed to the promotion; ``campaign_report`` avoids this bias but
    requires an audience with a randomised control group.
    """
    warehouse = Warehouse(spark, source)
    discounts = materialize(compute_weekly_discounts(warehouse))
    arms_sql = ", ".join(
        f"('promocao_{promotion_week}', DATE '{week_start}', {week_start == promotion_week})"
        for promotion_week, control_week in detect_promotion_weeks(discounts).items()
        for week_start in (promotion_week, control_week)
    )
    audience = (
        warehouse.read(DIM_CUSTOMER.name)
        .select(DIM_CUSTOMER.key)
        .distinct()
        .selectExpr(
            "*",
            f"inline(array({arms_sql})::array<struct<campanha string, dt_inicio date, tratado boolean>>)",
        )
        .join(discounts, [DIM_CUSTOMER.key, "dt_inicio"], "left")
        .selectExpr(
            "*",
            "date_add(dt_inicio, 7) AS dt_fim",
            "coalesce(if(tratado, discount, -discount), 0) AS custo",
        )
    )
    return estimate_uplift(
        audience, star.aggregate_customer_spending(warehouse, "dt_venda"), margin
    )
