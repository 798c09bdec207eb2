"""Test that models beat their baselines on independently computed holdout metrics, without data leakage."""

import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.awkward import EdgeCaseTables
from tests.support import (
    DATED_FACTS,
    assert_same_rows,
    connect,
    collect_rows,
    run_sql,
    write_tables,
)
from tillhouse import model
from tillhouse.clock import HOLDOUT_QUARTER_START, HOLDOUT_WEEKS_START
from tillhouse.plans.customers.profiles import rfm_scores
from tillhouse.plans.models import clusters, customer_outlook, recommendations
from tillhouse.plans.models.customer_outlook import (
    churn_propensity,
    customer_value_forecast,
)
from tillhouse.plans.models.demand import demand_forecast
from tillhouse.plans.models.recommendations import (
    POPULARITY_WEIGHT,
    product_recommendations,
)
from tillhouse.plans.models.uplift import (
    campaign_report,
    campaign_uplift,
    estimate_uplift,
)
from tillhouse.plans.products.stock import assess_stock, stock_report
from tillhouse.session import map_concurrently
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

PURCHASES = f"{DATED_FACTS} JOIN dim_cliente USING (cliente_sk)"
CUSTOMERS = f"""
SELECT cod_cliente, DATE '2024-03-01' - max(day) FILTER (day < '2024-03-01') AS recency,
       coalesce(sum(vl_total) FILTER (DATE '2024-03-01' - day BETWEEN 1 AND 92), 0),
       coalesce(sum(vl_total) FILTER (day BETWEEN '2024-03-01' AND '2024-05-31'), 0)
FROM {PURCHASES} WHERE vl_total > 0 GROUP BY cod_cliente HAVING recency NOTNULL ORDER BY cod_cliente
"""


def sum_squared_log_error(forecast, actual):
    return float(
        (
            (np.log1p(np.array(forecast, float)) - np.log1p(np.array(actual, float)))
            ** 2
        ).sum()
    )


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def read_quality_metrics(spark, target, name):
    return dict(collect_rows(Warehouse(spark, target).read(f"{name}_qualidade")))


def test_demand_forecast_beats_zero_and_last_week_baselines(spark, small, target):
    sql = f"""
        SELECT cod_produto, floor((day - DATE '{HOLDOUT_WEEKS_START}') / 7), sum(qtde)
        FROM {DATED_FACTS} JOIN dim_produto USING (produto_sk) WHERE qtde > 0 GROUP BY ALL
    """
    demand = Counter(
        {(product, week): units for product, week, units in run_sql(small, sql)}
    )
    product_weeks = sorted(
        {
            (product, horizon)
            for product, week in demand
            if week < 0
            for horizon in range(4)
        }
    )
    products, week_starts, forecast, actual = zip(
        *collect_rows(demand_forecast(spark, small, target))
    )

    assert list(zip(products, week_starts, actual)) == [
        (p, HOLDOUT_WEEKS_START + timedelta(weeks=w), demand[p, w])
        for p, w in product_weeks
    ]
    errors = [
        sum_squared_log_error(predicted, actual)
        for predicted in (forecast, 0, [demand[product, -1] for product in products])
    ]
    assert min(forecast) >= 0 and errors[0] <= 0.9 * min(errors[1:])
    metric_names = ("erro_modelo", "erro_zero", "erro_ultima_semana")
    assert read_quality_metrics(spark, target, "previsao_demanda") == pytest.approx(
        dict(zip(metric_names, errors))
    )


def test_churn_model_beats_recency_baseline_and_is_calibrated(spark, small, target):
    expected_codes, recency, _, holdout_spend = zip(*run_sql(small, CUSTOMERS))
    actual_codes, probability, churned = zip(
        *collect_rows(churn_propensity(spark, small, target))
    )

    assert actual_codes == expected_codes and list(churned) == [
        amount == 0 for amount in holdout_spend
    ]
    assert (
        0 <= min(probability)
        and max(probability) <= 1
        and abs(np.mean(probability) - np.mean(churned)) < 0.05
    )
    auc_scores = {
        "auc_modelo": area_under_roc(probability, churned),
        "auc_recencia": area_under_roc(recency, churned),
    }
    assert auc_scores["auc_modelo"] > auc_scores["auc_recencia"]
    metrics = read_quality_metrics(spark, target, customer_outlook.CHURN_SCORES)
    assert {name: metrics[name] for name in auc_scores} == pytest.approx(
        auc_scores, abs=1e-3
    )


def test_value_forecast_beats_constant_and_last_quarter_baselines(spark, small, target):
    expected_codes, _, last_quarter_spend, holdout_spend = zip(
        *run_sql(small, CUSTOMERS)
    )
    actual_codes, forecast, actual_spend = zip(
        *collect_rows(customer_value_forecast(spark, small, target))
    )

    assert (actual_codes, actual_spend) == (expected_codes, holdout_spend)
    constant = np.expm1(np.log1p(np.array(holdout_spend, float)).mean())
    errors = [
        sum_squared_log_error(predicted, holdout_spend)
        for predicted in (forecast, constant, last_quarter_spend)
    ]
    assert min(forecast) >= 0 and errors[0] < min(errors[1:])
    metric_names = ("erro_modelo", "erro_constante", "erro_ultimo_trimestre")
    assert read_quality_metrics(
        spark, target, customer_outlook.VALUE_FORECASTS
    ) == pytest.approx(dict(zip(metric_names, errors)))


@pytest.mark.parametrize(
    "job, name",
    [
        (churn_propensity, customer_outlook.CHURN_SCORES),
        (customer_value_forecast, customer_outlook.VALUE_FORECASTS),
    ],
)
def test_saved_model_reproduces_scores_without_retraining(
    spark, tiny, target, monkeypatch, job, name
):
    scores = collect_rows(job(spark, tiny, target))
    monkeypatch.delattr(customer_outlook.evaluation, "examples")
    assert_same_rows(
        collect_rows(
            job(
                spark,
                tiny,
                saved_model=Warehouse(spark, target).table(name).note("model"),
            )
        ),
        scores,
    )


def check_recommendations(spark, source, target):
    """Validate the recommendation lists and return counts of evaluated customers, model hits and baseline hits."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recs_by_customer = defaultdict(list)
    sql = f"SELECT cod_cliente, cod_produto, day FROM {PURCHASES} JOIN dim_produto USING (produto_sk)"
    for customer, product, day in run_sql(
        source, f"{sql} WHERE vl_total > 0 AND day < '2024-06-01'"
    ):
        (train_purchases if day < HOLDOUT_QUARTER_START else holdout_purchases)[
            customer
        ].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *rec in collect_rows(product_recommendations(spark, source, target)):
        recs_by_customer[customer].append(rec)

    assert recs_by_customer.keys() <= train_purchases.keys()
    outcomes = []
    for customer, products in train_purchases.items():
        candidates = [product for product in best_sellers if product not in products]
        ranks, recommended, scores = (
            map(list, zip(*recs_by_customer[customer])) if candidates else ([], [], [])
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(recommended) & set(candidates)) == len(
            recs_by_customer[customer]
        )
        outcomes.append(
            [
                bool(holdout_purchases[customer] & set(items))
                for items in (candidates, recommended, candidates[:10])
            ]
        )
    return np.sum(outcomes, axis=0)


def test_recommendations_beat_best_seller_baseline(spark, small, target):
    evaluated_count, hits, baseline_hits = check_recommendations(spark, small, target)
    assert hits > baseline_hits
    expected_metrics = {
        "clientes_avaliados": evaluated_count,
        "acerto_modelo": hits / evaluated_count,
        "acerto_mais_vendidos": baseline_hits / evaluated_count,
    }
    assert read_quality_metrics(spark, target, "recomendacoes") == pytest.approx(
        expected_metrics
    )


def test_recommendations_match_brute_force_regardless_of_product_codes(
    spark, tiny, tmp_path
):
    interactions_df = materialize(
        recommendations.build_customer_product_interactions(
            Warehouse(spark, tiny), HOLDOUT_QUARTER_START
        ).filter("times > 0")
    )
    buyer_counts_df = (
        interactions_df.groupBy("cod_produto").count().toDF("cod_produto", "buyers")
    )
    product_clusters = dict(
        collect_rows(recommendations.cluster_products(interactions_df, buyer_counts_df))
    )
    buyer_counts = dict(collect_rows(buyer_counts_df))
    cluster_totals = Counter()
    purchases = defaultdict(Counter)
    for customer, product, purchase_count in collect_rows(
        interactions_df, "cod_cliente", "cod_produto", "times"
    ):
        cluster_totals[product_clusters[product]] += 1
        purchases[customer][product] = purchase_count
    expected = []
    for customer, product_counts in purchases.items():
        cluster_counts = Counter(
            product_clusters[product] for product in product_counts.elements()
        )
        affinity = {
            cluster: cluster_counts[cluster] / product_counts.total() / total
            for cluster, total in cluster_totals.items()
        }
        popularity_prior = POPULARITY_WEIGHT / cluster_totals.total()
        scores = [
            count * (affinity[product_clusters[product]] + popularity_prior)
            for product, count in buyer_counts.items()
            if not product_counts[product]
        ]
        expected += [
            (customer, rank, score)
            for rank, score in enumerate(sorted(scores, reverse=True)[:10], 1)
        ]

    for name in (model.FACT_SALES, model.DIM_CUSTOMER.name):
        shutil.copy(f"{tiny}/{name}.parquet", tmp_path)
    negated_codes_sql = (
        "SELECT * REPLACE (-cod_produto AS cod_produto) FROM dim_produto"
    )
    connect(tiny).execute(
        f"COPY ({negated_codes_sql}) TO '{tmp_path}/dim_produto.parquet'"
    )
    assert_same_rows(
        collect_rows(product_recommendations(spark, str(tmp_path)).drop("cod_produto")),
        expected,
    )


def test_recommends_all_remaining_products_when_candidates_are_few(
    spark, tmp_path, target
):
    check_recommendations(
        spark, EdgeCaseTables(seed=4).write(tmp_path / "source"), target
    )


def test_edge_case_rows_get_finite_predictions_and_correct_labels(spark, tmp_path):
    source = EdgeCaseTables(seed=6).write(tmp_path)
    jobs = [
        churn_propensity,
        customer_value_forecast,
        demand_forecast,
        clusters.customer_clusters,
    ]
    churn_rows, value_rows, demand_rows, cluster_rows = map_concurrently(
        spark, lambda job: collect_rows(job(spark, source)), jobs
    )

    holdout_spend = [
        (code, amount) for code, _, _, amount in run_sql(source, CUSTOMERS)
    ]
    assert [(code, churned) for code, _, churned in churn_rows] == [
        (code, amount == 0) for code, amount in holdout_spend
    ]
    assert [(code, amount) for code, _, amount in value_rows] == holdout_spend
    assert demand_rows and all(
        0 <= row[-2] < np.inf for row in [*churn_rows, *value_rows, *demand_rows]
    )
    assert {row[-1] for row in cluster_rows} == {1, 2, 3, 4, 5}


def test_clusters_are_compact_and_centroids_are_saved(spark, small, target):
    rows = collect_rows(clusters.customer_clusters(spark, small, target))
    assert [row[:4] for row in rows] == [
        row[:4] for row in collect_rows(rfm_scores(spark, small))
    ]
    features, labels = np.log1p(np.array([row[1:4] for row in rows], float)), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    means = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(1, 6)]
    )

    assert (
        ((features[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1 == labels
    ).mean() >= 0.95
    assert ((features - means[labels - 1]) ** 2).sum() <= 0.35 * (features**2).sum()
    centroids = np.array(
        collect_rows(Warehouse(spark, target).read(clusters.CENTROIDS))
    )
    assert centroids[:, 1].tolist() == np.bincount(labels)[1:].tolist() and np.allclose(
        centroids[:, 2:], means, atol=0.05
    )


@pytest.mark.parametrize(
    "job, cutoff, outcome",
    [
        (demand_forecast, HOLDOUT_WEEKS_START, "unidades_reais"),
        (churn_propensity, HOLDOUT_QUARTER_START, "abandonou"),
        (customer_value_forecast, HOLDOUT_QUARTER_START, "receita_real"),
        (product_recommendations, HOLDOUT_QUARTER_START, ""),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, tiny, tmp_path, job, cutoff, outcome
):
    for dimension in model.SALE_DIMENSIONS:
        shutil.copy(f"{tiny}/{dimension.name}.parquet", tmp_path)
    connect(tiny).execute(
        f"COPY (FROM fato_vendas WHERE data_sk < {cutoff:%Y%m%d}) TO '{tmp_path}/fato_vendas.parquet'"
    )
    with_holdout, without_holdout = map_concurrently(
        spark,
        lambda source: collect_rows(job(spark, source).drop(outcome)),
        [tiny, str(tmp_path)],
    )
    assert [row[:-1] for row in with_holdout] == [row[:-1] for row in without_holdout]
    assert [row[-1] for row in with_holdout] == pytest.approx(
        [row[-1] for row in without_holdout], rel=1e-4
    )


@pytest.mark.parametrize("days", [[], [20240229]], ids=["no sales", "one sale"])
def test_models_handle_empty_or_minimal_history(spark, tmp_path, days):
    scd2_fields = {"dt_inicio": "2024-01-01", "ativo": True, "hash_attr": b""}
    source = write_tables(
        tmp_path,
        dim_cliente=[{"cliente_sk": 1, "cod_cliente": 1, **scd2_fields}],
        dim_produto=[{"produto_sk": 1, "cod_produto": 1, **scd2_fields}],
        fato_vendas=[
            {**dict.fromkeys(model.FACT_SALES_COLUMNS, 1), "data_sk": day}
            for day in days
        ],
    )
    rows_per_sale = {
        demand_forecast: 4,
        churn_propensity: 1,
        customer_value_forecast: 1,
        clusters.customer_clusters: 1,
        product_recommendations: 0,
        campaign_report: 0,
        campaign_uplift: 0,
        stock_report: 0,
    }
    counts = map_concurrently(
        spark, lambda job: job(spark, source).dropna().count(), rows_per_sale
    )
    assert counts == [row_count * len(days) for row_count in rows_per_sale.values()]


def test_uplift_is_measured_against_control_group(spark):
    audience = [
        ("c", code, "2024-03-01", "2024-03-08", code < 4, 2 if code < 4 else 0)
        for code in range(8)
    ]
    purchases = [
        (0, "2024-03-01"),
        (0, "2024-03-07"),
        (1, "2024-03-02"),
        (4, "2024-03-03"),
        (5, "2024-03-08"),
        (9, "2024-03-02"),
    ]
    result_df = estimate_uplift(
        create_literal_df(spark, model.CAMPAIGN_AUDIENCE_COLUMNS, audience),
        create_literal_df(
            spark, {"cod_cliente": "bigint", "dt_venda": "date"}, purchases
        ).selectExpr("*", "40.00 AS valor"),
        margin=0.25,
    )
    columns = (
        "segmento",
        "compras_extras_por_cliente",
        "receita_extra",
        "roi",
        "custo_de_aquisicao",
    )
    assert collect_rows(result_df, *columns) == [
        (segment, 0.5, 80, 1.5, 8) for segment in ("Inativo", "Todos")
    ]


def test_campaign_uplift_detects_promotion_and_recovers_known_effect(spark, tmp_path):
    # Half of the customers buy every Monday. On the third Monday, a 20% discount adds 30 buyers.
    buyer_counts = {20240101: 50, 20240108: 50, 20240115: 80, 20240122: 50}
    facts = [
        {
            "data_sk": day,
            "cliente_sk": code,
            "produto_sk": 1,
            "qtde": 1,
            "valor_unitario": price,
            "vl_total": price,
        }
        for day, count in buyer_counts.items()
        for price in ["10.00" if count == 50 else "8.00"]
        for code in range(count)
    ]
    customers = [{"cliente_sk": code, "cod_cliente": code} for code in range(100)]
    result_df = campaign_uplift(
        spark,
        write_tables(tmp_path, fato_vendas=facts, dim_cliente=customers),
        margin=0.5,
    )
    assert collect_rows(
        result_df,
        "campanha",
        "segmento",
        "compras_extras_por_cliente",
        "receita_extra",
        "custo",
        "roi",
    ) == [
        ("promocao_2024-01-15", "Inativo", 0.6, 240, 60, 1),
        ("promocao_2024-01-15", "Ocasional", 0, 0, 100, -1),
        ("promocao_2024-01-15", "Todos", 0.3, 240, 160, -0.25),
    ]


def test_stock_is_classified_by_days_of_cover_and_lead_time(spark):
    today = date(2024, 6, 1)
    stock_levels = [
        (1, today, 0, 5),
        (2, today, 6, 5),
        (3, today, 40, 5),
        (4, today, 400, 5),
        (5, today, 9, 5),
        (5, "2024-06-02", 0, 5),
    ]
    sales = [
        (product, today - timedelta(days=days_ago), 2)
        for product in range(1, 5)
        for days_ago in range(12)
    ]
    demand_df = create_literal_df(
        spark,
        {"cod_produto": "bigint", "dt_venda": "date", "unidades": "bigint"},
        sales,
    )
    result_df = assess_stock(
        create_literal_df(spark, model.STOCK_LEVEL_COLUMNS, stock_levels),
        demand_df,
        today,
        days=10,
    )
    assert collect_rows(
        result_df, "cod_produto", "cobertura_dias", "risco_ruptura", "situacao"
    ) == [
        (1, 0, 1, "RUPTURA"),
        (2, 3, 1, "RISCO"),
        (3, 20, 0, "NORMAL"),
        (4, 200, 0, "EXCESSO"),
        (5, None, 0, "PARADO"),
    ]
