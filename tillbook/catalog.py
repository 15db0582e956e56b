"""Registry of jobs by name. A job takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.audits.anomalies import (
    below_cost_sales,
    missing_store_days,
    price_outliers,
    price_tolerance_sweep,
    price_zscore_outliers,
    sales_before_opening,
    stock_imbalances,
)
from tillbook.audits.assumptions import (
    currency_unit_evidence,
    day_first_evidence,
    inventory_coverage,
    stock_carryover_audit,
)
from tillbook.audits.injected_batches import injected_batch_detection
from tillbook.audits.raw_values import (
    column_profile,
    exact_copy_groups,
    normalise_missing_customers,
    parse_mixed_dates,
    type_failures,
    value_violations,
)
from tillbook.audits.rejections import (
    key_conflicts,
    quality_by_store,
    revenue_bridge,
    unknown_references,
)
from tillbook.audits.transaction_ids import (
    id_order_audit,
    repair_future_dates,
    repeated_id_diagnosis,
)
from tillbook.facts.cube import (
    fact_cube_build,
    facts_date_bounds,
    facts_inventory_weeks,
    facts_periods,
    facts_returns,
    facts_sales,
)
from tillbook.facts.encoding import facts_encoded
from tillbook.facts.estimates import (
    approx_customers_per_request,
    approx_fact_sizes,
    approx_line_quantiles,
)
from tillbook.facts.requery import (
    requery_breakdowns,
    requery_headlines,
    requery_rankings,
    requery_reconcile,
    requery_turnover,
)
from tillbook.facts.requests import check_report_requests
from tillbook.incremental.article_updates import (
    margin_at_historical_cost,
    upsert_article_master,
)
from tillbook.incremental.corrections import replay_corrections
from tillbook.incremental.late_files import (
    merge_late_sales,
    refresh_all_facts,
    refresh_facts_incrementally,
)
from tillbook.incremental.master_changes import revalidate_after_master_change
from tillbook.kpis.inventory import (
    inventory_turnover_by_store,
    sales_vs_inventory,
    turnover_weeks,
    turnover_whole_weeks,
    unsold_stock,
)
from tillbook.kpis.rankings import article_rankings, article_rankings_per_store
from tillbook.kpis.returns import possible_returns, returns_matched_to_sales
from tillbook.kpis.rollup import sales_rollup
from tillbook.kpis.sales import (
    enrich_sales,
    sales_by_article,
    sales_by_category,
    sales_by_period,
    sales_by_store,
    sales_summary,
    selected_sales,
    weekly_store_trend,
)
from tillbook.kpis.scorecard import store_scorecard
from tillbook.kpis.weather import weather_effect
from tillbook.models.categories import fill_missing_category
from tillbook.models.discounts import discount_response
from tillbook.models.forecast import daily_units_forecast
from tillbook.models.return_risk import return_likelihood
from tillbook.models.segments import store_segments
from tillbook.models.store_days import expected_store_days
from tillbook.plans.backfill import resumable_monthly_backfill
from tillbook.plans.closing import close_with_all_feeds
from tillbook.plans.comparison import compare_report_runs
from tillbook.plans.publishing import (
    published_page_facts,
    published_page_tables,
    stakeholder_report_page,
)
from tillbook.plans.report_run import (
    full_report_run,
    rerun_report_in_place,
    run_event_log,
    selected_report_run,
)
from tillbook.sources.fingerprints import input_fingerprints
from tillbook.sources.till_files import read_till_files, till_file_manifest
from tillbook.streaming.checks import stream_row_checks
from tillbook.streaming.file_intake import stream_file_intake
from tillbook.streaming.sales import (
    stream_daily_store_sales,
    stream_key_conflicts,
    stream_price_alerts,
)
from tillbook.streaming.stock import stream_latest_stock, stream_sales_vs_inventory
from tillbook.validation.accounts import (
    quality_findings,
    quality_summary,
    row_counts,
    rule_outcomes,
)
from tillbook.validation.clean_tables import (
    validate_articles,
    validate_inventory,
    validate_stores,
    validate_transactions,
)
from tillbook.validation.review import (
    quarantine_masters_and_stock,
    quarantine_review_sample,
    quarantine_transactions,
    repair_log,
    review_issues,
)

_JOBS = (
    resumable_monthly_backfill,
    full_report_run,
    selected_report_run,
    run_event_log,
    rerun_report_in_place,
    compare_report_runs,
    stakeholder_report_page,
    published_page_facts,
    published_page_tables,
    close_with_all_feeds,
    refresh_all_facts,
    revalidate_after_master_change,
    input_fingerprints,
    till_file_manifest,
    read_till_files,
    rule_outcomes,
    row_counts,
    quality_summary,
    quality_findings,
    validate_stores,
    validate_articles,
    validate_transactions,
    validate_inventory,
    quarantine_transactions,
    quarantine_masters_and_stock,
    review_issues,
    quarantine_review_sample,
    repair_log,
    price_outliers,
    stock_imbalances,
    below_cost_sales,
    sales_before_opening,
    missing_store_days,
    price_zscore_outliers,
    price_tolerance_sweep,
    day_first_evidence,
    currency_unit_evidence,
    stock_carryover_audit,
    inventory_coverage,
    injected_batch_detection,
    exact_copy_groups,
    normalise_missing_customers,
    type_failures,
    parse_mixed_dates,
    value_violations,
    column_profile,
    revenue_bridge,
    quality_by_store,
    unknown_references,
    key_conflicts,
    repair_future_dates,
    id_order_audit,
    repeated_id_diagnosis,
    inventory_turnover_by_store,
    turnover_whole_weeks,
    sales_vs_inventory,
    unsold_stock,
    turnover_weeks,
    article_rankings,
    article_rankings_per_store,
    possible_returns,
    returns_matched_to_sales,
    sales_rollup,
    enrich_sales,
    sales_summary,
    sales_by_store,
    sales_by_category,
    sales_by_period,
    sales_by_article,
    weekly_store_trend,
    selected_sales,
    store_scorecard,
    fact_cube_build,
    facts_sales,
    facts_inventory_weeks,
    facts_returns,
    facts_date_bounds,
    facts_periods,
    facts_encoded,
    approx_customers_per_request,
    approx_line_quantiles,
    approx_fact_sizes,
    requery_headlines,
    requery_breakdowns,
    requery_rankings,
    requery_turnover,
    requery_reconcile,
    check_report_requests,
    margin_at_historical_cost,
    upsert_article_master,
    replay_corrections,
    merge_late_sales,
    refresh_facts_incrementally,
    stream_row_checks,
    stream_file_intake,
    stream_key_conflicts,
    stream_daily_store_sales,
    stream_price_alerts,
    stream_latest_stock,
    stream_sales_vs_inventory,
    fill_missing_category,
    discount_response,
    daily_units_forecast,
    return_likelihood,
    store_segments,
    expected_store_days,
    weather_effect,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
