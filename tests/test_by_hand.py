"""Test report boundary conditions on small synthetic datasets with hand-calculated expected values."""

from functools import partial

from pytest import approx

from tests.shop import fact, assign_fact_ids, sale, version
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_SUPPLIER
from tillhouse.plans.customers import funnel, profiles, retention
from tillhouse.plans.loading.returns_fact import load_returns_fact
from tillhouse.plans.operations import service_levels
from tillhouse.plans.products import abc_curve, margins, prices, replenishment, returns
from tillhouse.plans.quality import extracts, fact_rows, history
from tillhouse.plans.sales import dashboards, migration
from tillhouse.streaming.sessions import stream_customer_sessions

customer, product, seller = (
    partial(version, dimension) for dimension in (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)
)

# Customer 10 and product 20 each have two versions.
CUSTOMERS = [customer(1, 10, nome="Old"), customer(2, 10, nome="New"), customer(3, 11)]
PRODUCTS = [
    product(1, 20, categoria="A"),
    product(2, 20, categoria="A"),
    product(3, 21, categoria="B"),
    product(4, 22),
]
SELLERS = [seller(1, 30, regiao="SUL"), seller(2, 31, regiao="NORTE")]
STAR = {"dim_cliente": CUSTOMERS, "dim_produto": PRODUCTS, "dim_vendedor": SELLERS}


def test_cube_distinguishes_null_category_from_subtotal(run_on):
    facts = [
        fact(20240105, 10),
        fact(20240106, 30, (2, 4, 1), quantity=None),
        fact(20240230, 99),
    ]
    category_a = (1, "10.00", 1, 10, 1)
    null_category = (1, "30.00", 0, 30, 1)
    subtotal = (2, "40.00", 1, 20, 1)
    assert run_on(dashboards.sales_dashboard_cube, fato_vendas=facts, **STAR) == [
        (0, 202401, "SUL", None, *null_category),
        (0, 202401, "SUL", "A", *category_a),
        (1, 202401, "SUL", None, *subtotal),
        (2, 202401, None, None, *null_category),
        (2, 202401, None, "A", *category_a),
        (3, 202401, None, None, *subtotal),
        (4, None, "SUL", None, *null_category),
        (4, None, "SUL", "A", *category_a),
        (5, None, "SUL", None, *subtotal),
        (6, None, None, None, *null_category),
        (6, None, None, "A", *category_a),
        (7, None, None, None, *subtotal),
    ]


def test_list_price_uses_last_inserted_version_valid_on_sale_date(run_on):
    versions = [
        product(1, 20, "2024-01-01", "2024-02-10", preco_atual=10),
        product(2, 20, "2024-01-31", "2024-02-05", preco_atual=12),
    ]
    facts = assign_fact_ids(
        fact(day, 11) for day in (20231231, 20240130, 20240131, 20240205, 20240210)
    )
    assert [
        row[2:]
        for row in run_on(
            prices.list_price_at_sale, fato_vendas=facts, dim_produto=versions
        )
    ] == [
        ("2023-12-31", None, None, None),
        ("2024-01-30", 1, "10.00", "-1.00"),
        ("2024-01-31", 2, "12.00", "1.00"),
        ("2024-02-05", 1, "10.00", "-1.00"),
        ("2024-02-10", None, None, None),
    ]


def test_price_change_impact_uses_28_day_windows_before_and_after(run_on):
    versions = [
        product(sk, 20, f"2024-0{sk}-29", preco_atual=price)
        for sk, price in ((2, 10), (3, 12), (4, 12))
    ]
    units_by_day = {
        20240229: 1,
        20240301: 2,
        20240328: 4,
        20240329: 8,
        20240425: 16,
        20240426: 32,
    }
    facts = [
        fact(day, 10 * units, (1, 2, 1), units) for day, units in units_by_day.items()
    ]
    assert run_on(
        prices.price_change_impact, fato_vendas=facts, dim_produto=versions
    ) == [(3, 20, "2024-03-29", "10.00", "12.00", 6, 24, "60.00", "240.00")]


def test_elasticity_is_minus_two_for_inverse_square_demand(run_on):
    sales = [(20240101, 1, 16), (20240102, 2, 4), (20240103, 2, 4), (20240104, 4, 1)]
    facts = [
        fact(day, None, quantity=units, price=price) for day, price, units in sales
    ]
    facts += [fact(20240101, price, (1, 3, 1)) for price in (1, 2)]
    assert run_on(prices.price_elasticity, fato_vendas=facts, **STAR) == [
        (20, 3, 25, approx(-2))
    ]
    assert run_on(
        partial(prices.price_scenario, percents=[-50, 25]), fato_vendas=facts, **STAR
    ) == [
        (20, -50, approx(-2), 25, "36.00", approx(100), approx(72)),
        (20, 25, approx(-2), 25, "36.00", approx(16), approx(28.8)),
    ]
    clamped_scenario = partial(
        prices.price_scenario, percents=[25], lowest_elasticity=-1.0
    )
    assert run_on(clamped_scenario, fato_vendas=facts, **STAR) == [
        (20, 25, -1, 25, "36.00", 20, 36)
    ]


def test_anomaly_detection_requires_14_days_of_sales_in_28_day_window(run_on):
    # Mean 10, standard deviation 1. Category B has the same totals, but its first is 29 days back, outside the window.
    baseline_totals = ["12.50", "7.50", "10.50", "9.50", *[10] * 10]
    facts = [fact(20240102 + day, total) for day, total in enumerate(baseline_totals)]
    facts += [
        fact(20240101 + day, total, (1, 3, 1))
        for day, total in enumerate(baseline_totals)
    ]
    facts += [fact(20240130, 50), fact(20240130, 50, (1, 3, 1))]
    assert run_on(dashboards.daily_sales_anomalies, fato_vendas=facts, **STAR) == [
        ("A", "2024-01-30", "50.00", 10, approx(1), approx(40))
    ]


def test_growth_skips_empty_months_and_resets_running_total_each_year(run_on):
    facts = [
        fact(20230115, 10),
        fact(20231215, 0),
        fact(20240115, 15, (1, 2, 1)),
        fact(20240315, 5),
    ]
    assert run_on(dashboards.revenue_growth, fato_vendas=facts, **STAR) == [
        (20, 202301, "10.00", None, None, None, None, "10.00"),
        (20, 202312, "0.00", None, None, None, None, "10.00"),
        (20, 202401, "15.00", "0.00", "10.00", None, 0.5, "15.00"),
        (20, 202403, "5.00", None, None, None, None, "20.00"),
    ]


def test_regional_share_is_null_when_net_sales_are_zero(run_on):
    totals = {
        (1, 1, 1): 30,
        (1, 3, 1): 10,
        (1, 1, 2): 5,
        (1, 3, 2): -5,
        (1, 4, 1): 1000,
    }
    facts = [fact(20240101, total, keys) for keys, total in totals.items()]
    assert run_on(dashboards.sales_mix, fato_vendas=facts, **STAR) == [
        (202401, "NORTE", "A", "5.00", None, 0.875),
        (202401, "NORTE", "B", "-5.00", None, 0.125),
        (202401, "SUL", "A", "30.00", 0.75, 0.875),
        (202401, "SUL", "B", "10.00", 0.25, 0.125),
    ]


def test_customer_360_aggregates_all_versions_and_breaks_category_ties_by_name(run_on):
    facts = [fact(20240101, 5, (1, 3, 1)), fact(20240101, 5, (2, 2, 1))]
    facts += [fact(20240309, 50, (2, 4, 1)), fact(20240401, -5)]
    assert run_on(profiles.customer_360, fato_vendas=facts, **STAR) == [
        (10, "New", None, "2024-01-01", "2024-03-09", 2, "60.00", 3, "A"),
        (11, None, None, None, None, 0, "0.00", 0, None),
    ]


def test_cohorts_and_churn_handle_month_without_sales(run_on):
    purchases = [
        (20231231, 1, 10),
        (20231201, 3, 30),
        (20240101, 2, 8),
        (20240301, 3, 2),
    ]
    facts = [
        fact(day, total, (customer_sk, 1, 1)) for day, customer_sk, total in purchases
    ]
    assert run_on(retention.cohort_lifetime_value, fato_vendas=facts, **STAR) == [
        (202312, 0, 2, 2, 1, "40.00", 20),
        (202312, 1, 2, 1, 0.5, "8.00", 24),
        (202312, 3, 2, 1, 0.5, "2.00", 25),
    ]
    assert run_on(retention.monthly_customer_churn, fato_vendas=facts, **STAR) == [
        (202312, 2, 2, 0, 0, 0, None),
        (202401, 1, 0, 1, 0, 1, 0.5),
        (202402, 0, 0, 0, 0, 1, 1),
        (202403, 1, 0, 0, 1, 0, None),
    ]


def test_funnel_excludes_simultaneous_and_next_day_steps(run_on):
    journeys = [
        ("01 10", "01 10", "01 11"),
        ("01 10", "01 11", "01 11"),
        ("01 10", "01 11", "01 12"),
        ("01 22", "01 23", "02 00"),
    ]
    events = [
        {"user_id": user_id, "ts": f"2024-01-{event_time}:00", "event_type": event_type}
        for user_id, event_times in enumerate(journeys)
        for event_type, event_time in zip(("view", "click", "purchase"), event_times)
    ]
    assert run_on(funnel.conversion_funnel, events=events * 2) == [
        ("2024-01-01", 4, 3, 1, 0.25)
    ]


def test_sessions_merge_on_late_event_and_split_when_gap_exceeds_timeout(run_on):
    event_times = ["01 23:30:00", "02 00:30:00", "02 01:00:01", "02 00:00:00"]
    event_types = ["view", "purchase", "View", None]
    events = [
        {
            "event_id": n,
            "user_id": 1,
            "ts": f"2024-01-{event_times[n]}",
            "event_type": event_types[n],
        }
        for n in (0, 1, 2, 3, 3)
    ]
    assert run_on(stream_customer_sessions, events=events) == [
        (1, "2024-01-01 23:30:00", "2024-01-02 00:30:00", 3, 1, 1),
        (1, "2024-01-02 01:00:01", "2024-01-02 01:00:01", 1, 0, 0),
    ]


def test_reconciliation_uses_latest_staged_record_and_null_safe_equality(run_on):
    staged_sales = [
        sale(1, quantity=None),
        sale(2),
        sale(2, quantity=3, at="2024-06-02"),
        sale(3),
        sale(4),
    ]
    facts = [fact(20240601, None, quantity=None, price=10, cod_venda_origem=1)]
    facts += [fact(20240601, 10, cod_venda_origem=code) for code in (2, 3, 3, 9)]
    assert [
        row[1:]
        for row in run_on(
            extracts.sales_reconciliation, stg_vendas=staged_sales, fato_vendas=facts
        )
    ] == [
        ("AUSENTE", 1, "10.00", "0.00", "10.00"),
        ("CONFERE", 1, "0.00", "0.00", "0.00"),
        ("DIVERGENTE", 1, "30.00", "10.00", "20.00"),
        ("DUPLICADA", 1, "10.00", "20.00", "-10.00"),
    ]


def test_scd2_history_audit_accepts_zero_length_versions(run_on):
    jan_1 = "2024-01-01"
    jan_2 = "2024-01-02"
    jan_3 = "2024-01-03"
    versions = [
        *(seller(1, 1, jan_1, jan_1), seller(2, 1, jan_1)),
        *(seller(3, 2, jan_1, jan_2), seller(4, 2, jan_3)),
        *(seller(5, 3, jan_1), seller(6, 3, jan_2)),
        seller(7, 4, jan_2, jan_1),
    ]
    assert run_on(history.scd2_history_audit, dim_vendedor=versions) == [
        ("Vendedor", 2, 2, 1, 1, 0, 0),
        ("Vendedor", 3, 2, 2, 0, 1, 0),
        ("Vendedor", 4, 1, 0, 0, 0, 1),
    ]


def test_case_changes_are_cosmetic_and_null_to_empty_is_ignored(run_on):
    regions = ["Sul", " SUL", "Norte", None, ""]
    versions = [
        seller(day, 1, f"2024-01-0{day}", regiao=region)
        for day, region in enumerate(regions, 1)
    ]
    assert run_on(history.attribute_change_report, dim_vendedor=versions) == [
        ("Vendedor", "regiao", 202401, 3, 1, 1)
    ]


def test_durations_count_minute_boundaries_and_60_minutes_meets_sla(run_on):
    status_by_end_time = {
        "02:01:00": "SUCCESS",
        "03:00:59": "success",
        "03:01:00": "FAILED",
        "02:00:58": "SUCCESS",
    }
    runs = [
        {
            "package_name": "p",
            "start_time": "2024-06-01 02:00:59",
            "end_time": f"2024-06-01 {end}",
            "status": status,
        }
        for end, status in status_by_end_time.items()
    ]
    assert run_on(service_levels.load_sla_report, etl_log=runs) == [
        ("p", 202406, 4, 2, 1, 0.5, 1, 60, approx(60.9))
    ]


def test_latency_uses_earliest_staged_record_of_sales_not_yet_loaded(run_on):
    sale_dates = ["2024-06-11", "2024-06-09", "2024-06-08", "2020-01-01"]
    staged_sales = [
        sale(code, day=day, at="2024-06-10 23:59")
        for code, day in enumerate(sale_dates)
    ]
    staged_sales.append(sale(1, at="2024-06-20"))
    assert run_on(
        service_levels.data_latency_report,
        stg_vendas=staged_sales,
        fato_vendas=[{"cod_venda_origem": 3}],
    ) == [("2024-06-10", 3, 1, 1, 1, approx(1.9), 2)]


def test_reports_every_constraint_violation_per_fact_row(run_on):
    facts = assign_fact_ids(
        [
            fact(20240101, 5),
            fact(20240230, 5, (None, 9, 1), price=4, cod_venda_origem=1),
        ]
    )
    assert run_on(fact_rows.fact_violations, fato_vendas=facts, **STAR) == [
        (2, "cliente_sk", "NULO_OBRIGATORIO"),
        (2, "cod_venda_origem", "CHAVE_REPETIDA"),
        (2, "data_sk", "CHAVE_SEM_DIMENSAO"),
        (2, "produto_sk", "CHAVE_SEM_DIMENSAO"),
        (2, "vl_total", "TOTAL_DIVERGENTE"),
    ]


def test_return_rate_is_null_for_month_with_only_returns(run_on):
    facts = [
        fact(20240101, 40, quantity=4),
        fact(20240131, -10, (1, 2, 1), -1),
        fact(20240201, -20, quantity=-2),
    ]
    assert run_on(returns.product_returns, fato_vendas=facts, **STAR) == [
        (20, 202401, 4, 1, "40.00", "10.00", 0.25),
        (20, 202402, 0, 2, "0.00", "20.00", None),
    ]


def test_returns_match_latest_purchase_and_are_flagged_when_their_total_exceeds_it(
    run_on,
):
    line_items = [(1, -1), (2, 9), (2, 2), (2, -1), (10, -2), (11, 1), (12, -1)]
    duplicate_return = fact(20240112, -1, (2, 2, 1), -1, cod_venda_origem=7)
    facts = assign_fact_ids(
        [
            *(fact(20240100 + day, units, quantity=units) for day, units in line_items),
            duplicate_return,
        ]
    )
    assert [
        (row[0], *row[4:])
        for row in run_on(load_returns_fact, fato_vendas=facts, **STAR)
    ] == [
        (1, 1, "1.00", None, None, "SEM_COMPRA"),
        (4, 1, "1.00", 3, 0, "EXCEDENTE"),
        (5, 2, "2.00", 3, 8, "EXCEDENTE"),
        (7, 1, "1.00", 6, 1, "CONFERE"),
    ]


def test_abc_class_a_ends_at_exactly_80_percent_cumulative_share(run_on):
    facts = [
        fact(20230602, 80),
        fact(20240531, 15, (1, 3, 1)),
        fact(20240101, 5, (1, 4, 1)),
    ]
    facts += [fact(day, 999, (1, 4, 1)) for day in (20230601, 20240601)]
    assert run_on(abc_curve.product_abc_curve, fato_vendas=facts, **STAR) == [
        (20, 1, "80.00", 0.8, "A"),
        (21, 2, "15.00", 0.95, "B"),
        (22, 3, "5.00", 1, "C"),
    ]


def test_margin_excludes_revenue_with_unknown_cost(run_on):
    facts = [fact(None, 20, quantity=2), fact(None, 7, quantity=None)]
    facts += [fact(None, 100, (1, 2, 1)), fact(None, 1, (1, 4, 1))]
    costs = [{"produto_sk": 1, "custo_unitario": "7.50"}, {"produto_sk": 4}]
    with_cost = (3, "127.00", "20.00", "15.00", "5.00", 0.25)
    without_cost = (1, "1.00", "0.00", "0.00", "0.00", None)
    assert run_on(
        margins.product_margin, fato_vendas=facts, custo_produto=costs, **STAR
    ) == [
        ("CATEGORIA", None, None, *without_cost),
        ("CATEGORIA", "A", None, *with_cost),
        ("PRODUTO", None, 22, *without_cost),
        ("PRODUTO", "A", 20, *with_cost),
    ]


def test_sale_is_attributed_to_supplier_of_product_version_sold(run_on):
    facts = [
        fact(20240331, 20, quantity=2),
        fact(20240401, 10),
        fact(20240401, 10, (1, 2, 1)),
    ]
    facts += [fact(20240401, 3, (1, 3, 1)), fact(20240431, 99)]
    costs = [
        {"produto_sk": 1, "cod_fornecedor": 7, "custo_unitario": "7.50"},
        {"produto_sk": 2, "cod_fornecedor": 8, "custo_unitario": "15.00"},
    ]
    supplier = partial(version, DIM_SUPPLIER)
    suppliers = [
        supplier(1, 7, end="2024-04-01", nome_fornecedor="Old"),
        supplier(2, 7, nome_fornecedor="New"),
    ]
    assert run_on(
        margins.supplier_margin,
        fato_vendas=facts,
        custo_produto=costs,
        dim_fornecedor=suppliers,
    ) == [
        (None, None, 2024, 2, 1, "3.00", "0.00", "0.00", "0.00", None),
        (7, "New", 2024, 1, 1, "20.00", "20.00", "15.00", "5.00", 0.25),
        (7, "New", 2024, 2, 1, "10.00", "10.00", "7.50", "2.50", 0.25),
        (8, None, 2024, 2, 1, "10.00", "10.00", "15.00", "-5.00", -0.5),
    ]


def test_replenishment_has_one_week_lead_time_and_no_backorders(run_on):
    # Mondays are the 1st, 8th, 15th and 22nd. Ten units are ordered on the 8th, one on the 15th and four on the 22nd.
    demand = {20240101: 10, 20240108: 1, 20240117: 4, 20240123: 8}
    facts = [fact(day, None, quantity=units) for day, units in demand.items()]
    assert run_on(replenishment.replenishment_backtest, fato_vendas=facts, **STAR) == [
        (20, 23, 23, 11, 3, 3, approx((2 * 10 + 5 * 6 + 7) / 23), approx(11 / 23))
    ]


def test_tier_thresholds_are_computed_per_quarter(run_on):
    purchases = [(20231231, 1, 10), (20231001, 3, 20), (20240101, 2, 30)]
    purchases += [(20240331, 3, 20), (20240401, 3, 5), (20240701, 1, 5)]
    facts = [
        fact(day, total, (customer_sk, 1, None))
        for day, customer_sk, total in purchases
    ]
    assert [
        row[1:4] + row[5:]
        for row in run_on(migration.tier_migration, fato_vendas=facts, **STAR)
    ] == [
        (10, 2023, 4, "Bronze", None, "NOVO"),
        (10, 2024, 1, "Ouro", "Bronze", "SUBIU"),
        (10, 2024, 3, "Bronze", None, "REATIVADO"),
        (11, 2023, 4, "Ouro", None, "NOVO"),
        (11, 2024, 1, "Bronze", "Ouro", "DESCEU"),
        (11, 2024, 2, "Bronze", "Bronze", "MANTEVE"),
    ]
