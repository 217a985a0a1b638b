"""DuckDB SQL stating what the jobs return, over the input tables registered as views.

Each entry is the SQL constant defined beside the job's own code. They are
independent statements of the same rules and serve as test oracles.
"""

from crmstar.operators import dimensions, facts, keys, quality
from crmstar.plans import dashboard, estimates, reports, trends, view

ORACLE_SQL: dict[str, str] = {
    "deal_view": view.DEAL_VIEW_SQL,
    "kpi_summary": reports.KPI_SUMMARY_SQL,
    "closed_by_product": reports.CLOSED_BY_PRODUCT_SQL,
    "actual_vs_expected_by_month": reports.ACTUAL_VS_EXPECTED_BY_MONTH_SQL,
    "probability_buckets": reports.PROBABILITY_BUCKETS_SQL,
    "closed_by_agent_product": reports.CLOSED_BY_AGENT_PRODUCT_SQL,
    "agent_scorecard": reports.AGENT_SCORECARD_SQL,
    "conversion_by_country": reports.CONVERSION_BY_COUNTRY_SQL,
    "lead_distribution": dashboard.LEAD_DISTRIBUTION_SQL,
    "measures_by_country_size": dashboard.MEASURES_BY_COUNTRY_SIZE_SQL,
    "outcome_rates_by_country": dashboard.OUTCOME_RATES_BY_COUNTRY_SQL,
    "offer_acceptance_rate": dashboard.OFFER_ACCEPTANCE_RATE_SQL,
    "closed_share_by_product": dashboard.CLOSED_SHARE_BY_PRODUCT_SQL,
    "industry_scorecard": dashboard.INDUSTRY_SCORECARD_SQL,
    "forecast_gap_by_close_month": dashboard.FORECAST_GAP_BY_CLOSE_MONTH_SQL,
    "monthly_close_trend": dashboard.MONTHLY_CLOSE_TREND_SQL,
    "bucket_vs_average": dashboard.BUCKET_VS_AVERAGE_SQL,
    "high_risk_by_product": dashboard.HIGH_RISK_BY_PRODUCT_SQL,
    "high_probability_deals": dashboard.HIGH_PROBABILITY_DEALS_SQL,
    "product_market_matrix": dashboard.PRODUCT_MARKET_MATRIX_SQL,
    "funnel_by_stage": dashboard.FUNNEL_BY_STAGE_SQL,
    "funnel_by_status": dashboard.FUNNEL_BY_STATUS_SQL,
    "risk_level_summary": dashboard.RISK_LEVEL_SUMMARY_SQL,
    "sliced_kpi_summary": dashboard.SLICED_KPI_SUMMARY_SQL,
    "industry_leaders": dashboard.INDUSTRY_LEADERS_SQL,
    "late_deals_by_agent": dashboard.LATE_DEALS_BY_AGENT_SQL,
    "kpi_by_year": dashboard.KPI_BY_YEAR_SQL,
    "agent_rank_by_close_month": dashboard.AGENT_RANK_BY_CLOSE_MONTH_SQL,
    "overdue_open_deals": dashboard.OVERDUE_OPEN_DEALS_SQL,
    "open_pipeline_by_month_end": trends.OPEN_PIPELINE_BY_MONTH_END_SQL,
    "conversion_by_lead_cohort": trends.CONVERSION_BY_LEAD_COHORT_SQL,
    "win_drivers": trends.WIN_DRIVERS_SQL,
    "forecast_gap_causes": trends.FORECAST_GAP_CAUSES_SQL,
    "loss_hotspots": trends.LOSS_HOTSPOTS_SQL,
    "closing_time_curve": trends.CLOSING_TIME_CURVE_SQL,
    "dropped_deals": quality.DROPPED_DEALS_SQL,
    "dropped_deal_summary": quality.DROPPED_DEAL_SUMMARY_SQL,
    "audit_deals": quality.AUDIT_DEALS_SQL,
    "twin_deals": quality.TWIN_DEALS_SQL,
    "source_id_conflicts": quality.SOURCE_ID_CONFLICTS_SQL,
    "replayed_batches": quality.REPLAYED_BATCHES_SQL,
    "staging_column_profile": quality.STAGING_COLUMN_PROFILE_SQL,
    "label_spelling_variants": quality.LABEL_SPELLING_VARIANTS_SQL,
    "upsert_dimensions": dimensions.UPSERT_DIMENSIONS_SQL,
    "probability_calibration": estimates.PROBABILITY_CALIBRATION_SQL,
    "conversion_vs_average": dashboard.CONVERSION_VS_AVERAGE_SQL,
    "reconcile_expected_value": dashboard.RECONCILE_EXPECTED_VALUE_SQL,
    "assign_deal_keys": keys.ASSIGN_DEAL_KEYS_SQL,
    "build_fact_deal_status": facts.BUILD_FACT_DEAL_STATUS_SQL,
    "build_fact_deal_forecast": facts.BUILD_FACT_DEAL_FORECAST_SQL,
    "match_back_counts": facts.MATCH_BACK_COUNTS_SQL,
    "fact_not_null_check": quality.FACT_NOT_NULL_CHECK_SQL,
    "duplicate_key_check": quality.DUPLICATE_KEY_CHECK_SQL,
    "orphan_key_check": quality.ORPHAN_KEY_CHECK_SQL,
    "open_pipeline_by_agent_stage": dashboard.OPEN_PIPELINE_BY_AGENT_STAGE_SQL,
}
