"""Registry of the jobs that the CLI can run against a directory of tables."""

from tillhouse.plans.customers import erasure, funnel, identity, profiles, retention
from tillhouse.plans.loading import (
    calendar,
    catch_up,
    corrections,
    daily,
    database,
    dimensions,
    facts,
    incremental,
    marketplace,
    partitioning,
    returns_fact,
    staging,
    summary,
)
from tillhouse.plans.models import (
    clusters,
    customer_outlook,
    demand,
    recommendations,
    uplift,
)
from tillhouse.plans.operations import run_log, service_levels, storage
from tillhouse.plans.products import (
    abc_curve,
    baskets,
    duplicates,
    margins,
    prices,
    replenishment,
    returns,
    stock,
)
from tillhouse.plans.quality import (
    extracts,
    fact_rows,
    full_audit,
    history,
    links,
    repairs,
    tables,
    values,
)
from tillhouse.plans.sales import (
    ad_hoc,
    dashboards,
    enrichment,
    estimates,
    exports,
    migration,
    reports,
    segments,
    wide,
)
from tillhouse.streaming import loads, monitoring, sessions, totals

JOBS = (
    daily.warehouse_daily_load,
    daily.warehouse_first_load,
    daily.warehouse_load_restart,
    daily.load_counts,
    catch_up.warehouse_catch_up,
    staging.stage_refresh,
    marketplace.stage_sales_dump,
    calendar.calendar_dimension,
    dimensions.scd2_customer,
    dimensions.scd2_product,
    dimensions.scd2_seller,
    dimensions.scd2_supplier,
    dimensions.detect_changes,
    dimensions.current_versions,
    facts.load_sales_fact,
    facts.retry_rejected_sales,
    facts.sales_fact_rejects,
    facts.new_sales,
    facts.lookup_surrogate_keys,
    facts.assign_surrogate_keys,
    corrections.sales_corrections_upsert,
    returns_fact.load_returns_fact,
    incremental.incremental_extract,
    summary.monthly_summary_refresh,
    partitioning.fact_partition_by_month,
    database.query_database,
    database.copy_database_table,
    run_log.run_log_open_close,
    run_log.run_status,
    run_log.run_log_retention,
    service_levels.load_sla_report,
    service_levels.data_latency_report,
    storage.compact_table,
    storage.unused_folders,
    full_audit.warehouse_quality_audit,
    tables.table_profile,
    tables.primary_key_audit,
    history.scd2_history_audit,
    history.attribute_change_report,
    values.null_audit,
    values.type_audit,
    values.date_key_audit,
    values.negative_audit,
    links.foreign_key_audit,
    links.unused_dimension_audit,
    links.missing_dimension_audit,
    links.unused_dimension_sample,
    fact_rows.fact_violations,
    extracts.enforce_constraints,
    extracts.sales_reconciliation,
    repairs.repair_sales_fact,
    repairs.repair_dimension_history,
    repairs.harmonize_domains,
    ad_hoc.scan_table,
    ad_hoc.scan_query,
    ad_hoc.preview_sales,
    wide.sales_wide,
    segments.seller_tier,
    segments.customer_tier,
    segments.quantile_cuts,
    migration.tier_migration,
    enrichment.enrich_sales,
    enrichment.new_or_returning,
    enrichment.label_counts,
    reports.describe_measures,
    reports.sales_overview,
    reports.sales_by_band,
    reports.sales_by_season,
    reports.sales_by_seller_tier,
    reports.sales_by_customer_tier,
    reports.sales_by_month_product,
    reports.sales_by_region_category,
    exports.export_enriched_csv,
    exports.export_derived_csv,
    exports.export_month_product_csv,
    dashboards.sales_dashboard_cube,
    dashboards.sales_mix,
    dashboards.revenue_growth,
    dashboards.top_products_by_category,
    dashboards.daily_sales_anomalies,
    estimates.approx_quantile_cuts,
    estimates.approx_distinct_customers,
    estimates.approx_best_sellers,
    profiles.customer_360,
    profiles.rfm_scores,
    retention.cohort_lifetime_value,
    retention.monthly_customer_churn,
    funnel.conversion_funnel,
    identity.customer_identity_resolution,
    identity.mask_customer_data,
    erasure.erase_inactive_customers,
    prices.list_price_at_sale,
    prices.price_change_impact,
    prices.price_elasticity,
    prices.price_scenario,
    margins.product_margin,
    margins.supplier_margin,
    replenishment.replenishment_backtest,
    returns.product_returns,
    abc_curve.product_abc_curve,
    baskets.basket_pairs,
    baskets.frequent_itemsets,
    duplicates.product_duplicate_match,
    stock.stock_report,
    demand.demand_forecast,
    customer_outlook.churn_propensity,
    customer_outlook.customer_value_forecast,
    recommendations.product_recommendations,
    clusters.customer_clusters,
    uplift.campaign_report,
    uplift.campaign_uplift,
    loads.stream_fact_load,
    loads.stream_scd2_product,
    totals.stream_daily_revenue,
    totals.stream_customer_totals,
    monitoring.stream_dump_validation,
    monitoring.stream_run_health,
    sessions.stream_customer_sessions,
)
