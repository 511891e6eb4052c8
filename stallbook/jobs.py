"""Registry of jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.plans.ads.campaigns import (
    ad_stats_daily,
    campaign_registry,
    campaign_request_batches,
)
from stallbook.plans.ads.placements import ad_placement_load
from stallbook.plans.ads.spend import (
    ad_campaign_performance,
    ad_spend_split_by_campaign,
    ad_spend_split_by_day,
    product_ad_share,
)
from stallbook.plans.catalog.cards import card_attribute_values, vat_due_by_month
from stallbook.plans.catalog.families import product_family_groups
from stallbook.plans.catalog.unit_sheet import (
    unit_sheet_column_patch,
    unit_sheet_import,
    vat_enrichment,
)
from stallbook.plans.funnel.audits import (
    funnel_key_conflicts,
    funnel_month_reconciliation,
    funnel_order_reconciliation,
    funnel_revision_profile,
)
from stallbook.plans.funnel.loads import (
    funnel_daily_load,
    funnel_monthly_load,
    funnel_restate_trailing,
)
from stallbook.plans.funnel.reports import (
    funnel_conversion,
    funnel_family_rollup,
    funnel_year_to_date,
)
from stallbook.plans.funnel.stock import stock_cover, stockout_spells
from stallbook.plans.ledger.audits import (
    ledger_corrections,
    ledger_overflow_audit,
    ledger_schema_drift,
)
from stallbook.plans.ledger.claims import (
    commission_overcharge_audit,
    delivery_charge_outliers,
    ledger_max_cashback_lines,
)
from stallbook.plans.ledger.close import ledger_weekly_close
from stallbook.plans.ledger.estimates import (
    approx_delivery_time_quantiles,
    approx_heavy_return_products,
    approx_rolling_distinct_orders,
)
from stallbook.plans.ledger.load import ledger_backfill, ledger_weekly_load
from stallbook.plans.ledger.payout import (
    payout_by_account,
    payout_incomplete_reports,
    payout_running_balance,
    payout_total,
)
from stallbook.plans.ledger.quality import ledger_arrival_delay, ledger_repeated_lines
from stallbook.plans.ledger.reconciliation import (
    ledger_sales_reconciliation,
    ledger_weekly_daily_reconciliation,
)
from stallbook.plans.ledger.statements import (
    ledger_subtotals,
    overhead_allocation,
    product_settled_margin,
    top_products_by_account,
)
from stallbook.plans.ledger.summaries import (
    deductions_summary,
    ledger_summaries_refresh,
    penalties_summary,
    weekly_ledger_summary,
)
from stallbook.plans.models.ad_budget import ad_budget_reallocation
from stallbook.plans.models.buyout import buyout_probability
from stallbook.plans.models.categories import category_from_title
from stallbook.plans.models.day_factors import demand_day_factors
from stallbook.plans.models.elasticity import price_elasticity
from stallbook.plans.models.forecast import order_demand_forecast
from stallbook.plans.models.segments import product_abc_xyz, product_segments
from stallbook.plans.operations.accounts import account_spelling_audit
from stallbook.plans.operations.adhoc import adhoc_sql_report
from stallbook.plans.operations.landing import landed_page_audit, reload_coverage
from stallbook.plans.operations.nightly import nightly_run
from stallbook.plans.operations.totals import load_control_totals
from stallbook.plans.orders.evidence import (
    order_evidence_lookup,
    stored_sales_with_order_date,
)
from stallbook.plans.orders.reports import (
    buyout_cohorts,
    order_lifecycle,
    sales_cost_carried_forward,
    sales_with_order_date,
)
from stallbook.plans.orders.supplies import supply_lookup, supply_order_counts
from stallbook.plans.profit.category_rate import pnl_category_rate, pnl_effective_rate
from stallbook.plans.profit.comparison import pnl_model_reconciliation
from stallbook.plans.profit.costs import cost_price_periods, database_daily_cost
from stallbook.plans.profit.daily_close import pnl_daily_close
from stallbook.plans.profit.exports import (
    pnl_export,
    pnl_history_append,
    pnl_models_publish,
)
from stallbook.plans.profit.flat_rate import pnl_flat_rate
from stallbook.plans.profit.mart import pnl_from_mart
from stallbook.plans.profit.product_mart import product_mart_build
from stallbook.plans.profit.rate_workbooks import rate_workbook_import
from stallbook.plans.profit.rates import rate_card_load
from stallbook.plans.profit.unit_economics import (
    missing_master_data,
    product_unit_economics,
    unit_economics_effective_rate,
)
from stallbook.streaming.budgets import stream_ad_budget_alerts
from stallbook.streaming.orders import stream_daily_orders, stream_order_sale_match
from stallbook.streaming.payouts import stream_payout_totals
from stallbook.streaming.upserts import (
    stream_funnel_upsert,
    stream_ledger_ingest,
    stream_vat_rates,
)

_JOBS = (
    campaign_request_batches,
    ad_stats_daily,
    campaign_registry,
    ad_placement_load,
    ad_spend_split_by_day,
    ad_spend_split_by_campaign,
    product_ad_share,
    ad_campaign_performance,
    card_attribute_values,
    vat_due_by_month,
    product_family_groups,
    vat_enrichment,
    unit_sheet_column_patch,
    unit_sheet_import,
    funnel_key_conflicts,
    funnel_revision_profile,
    funnel_order_reconciliation,
    funnel_month_reconciliation,
    funnel_daily_load,
    funnel_monthly_load,
    funnel_restate_trailing,
    funnel_family_rollup,
    funnel_year_to_date,
    funnel_conversion,
    stock_cover,
    stockout_spells,
    ledger_overflow_audit,
    ledger_schema_drift,
    ledger_corrections,
    ledger_max_cashback_lines,
    commission_overcharge_audit,
    delivery_charge_outliers,
    approx_rolling_distinct_orders,
    approx_delivery_time_quantiles,
    approx_heavy_return_products,
    ledger_weekly_load,
    ledger_backfill,
    ledger_weekly_close,
    payout_by_account,
    payout_total,
    payout_running_balance,
    payout_incomplete_reports,
    ledger_arrival_delay,
    ledger_repeated_lines,
    ledger_sales_reconciliation,
    ledger_weekly_daily_reconciliation,
    ledger_subtotals,
    top_products_by_account,
    product_settled_margin,
    overhead_allocation,
    penalties_summary,
    deductions_summary,
    weekly_ledger_summary,
    ledger_summaries_refresh,
    ad_budget_reallocation,
    buyout_probability,
    category_from_title,
    demand_day_factors,
    price_elasticity,
    order_demand_forecast,
    product_abc_xyz,
    product_segments,
    account_spelling_audit,
    adhoc_sql_report,
    landed_page_audit,
    reload_coverage,
    nightly_run,
    load_control_totals,
    sales_with_order_date,
    sales_cost_carried_forward,
    order_lifecycle,
    buyout_cohorts,
    supply_order_counts,
    supply_lookup,
    order_evidence_lookup,
    stored_sales_with_order_date,
    pnl_category_rate,
    pnl_effective_rate,
    pnl_model_reconciliation,
    cost_price_periods,
    database_daily_cost,
    pnl_flat_rate,
    pnl_from_mart,
    pnl_export,
    pnl_history_append,
    pnl_models_publish,
    product_mart_build,
    pnl_daily_close,
    rate_card_load,
    rate_workbook_import,
    product_unit_economics,
    unit_economics_effective_rate,
    missing_master_data,
    stream_ad_budget_alerts,
    stream_daily_orders,
    stream_order_sale_match,
    stream_payout_totals,
    stream_funnel_upsert,
    stream_vat_rates,
    stream_ledger_ingest,
)
JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
