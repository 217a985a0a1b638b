"""The six validation reports and the headline tiles, over a deal view.

Each report is one grouped aggregation of the view (partial aggregation before
the shuffle, so a sales agent holding a tenth of all deals is no hotter than any
other) and a sort of the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmstar.functions import measures as M
from crmstar.functions import rules as R
from crmstar.plans.view import deal_view_sql, sql_avg6, sql_n, sql_pct


def kpi_summary(view: DataFrame) -> DataFrame:
    """One row of headline tiles; every column null when the view is empty."""
    return view.agg(*M.kpi_columns())


def closed_by_product(view: DataFrame) -> DataFrame:
    """Closed (won plus lost) deals per product; products with none are absent."""
    return (
        view.where(F.col("is_won") | F.col("is_lost"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("leads_closed"))
        .orderBy(F.desc("leads_closed"), "product")
    )


def actual_vs_expected_by_month(view: DataFrame) -> DataFrame:
    """Won value against expected value per month of lead acquisition."""
    return (
        view.groupBy(R.month_start("lead_acquisition_date").alias("month_start"))
        .agg(M.won_value_sum("actual_closed_value"), M.expected_value_total("expected_closed_value"))
        .orderBy("month_start")
    )


def probability_buckets(view: DataFrame) -> DataFrame:
    """Deals and unrounded expected value per probability bucket."""
    return (
        view.groupBy("probability_bucket")
        .agg(F.count(F.lit(1)).alias("deals"), M.expected_value_total("expected_value"))
        .orderBy("probability_bucket")
    )


def closed_by_agent_product(view: DataFrame) -> DataFrame:
    """Closed deals per (sales agent, product)."""
    return (
        view.where(F.col("is_won") | F.col("is_lost"))
        .groupBy("sales_agent", "product")
        .agg(F.count(F.lit(1)).alias("leads_closed"))
        .orderBy("sales_agent", "product")
    )


def scorecard(view: DataFrame, by: str) -> DataFrame:
    """Leads, closed leads, won value and the two averages per value of `by`."""
    return view.groupBy(by).agg(
        M.leads_total(),
        M.leads_closed(),
        M.won_value_sum(),
        M.avg_closed_deal_value(),
        M.avg_days_to_close(),
    )


def agent_scorecard(view: DataFrame) -> DataFrame:
    """Per sales agent scorecard, best won value first."""
    return scorecard(view, "sales_agent").orderBy(F.desc("closed_deal_value"), "sales_agent")


def conversion_by_country(view: DataFrame) -> DataFrame:
    """Per country: deals, won deals, conversion over all deals and win rate over closed ones."""
    won = M.n("is_won")
    closed = M.n(F.col("is_won") | F.col("is_lost"))
    return view.groupBy("country").agg(
        F.count(F.lit(1)).alias("deals"),
        won.alias("won_deals"),
        R.pct(won, F.count(F.lit(1))).alias("conversion_rate_pct"),
        R.pct(won, closed).alias("win_rate_pct"),
    )


# The reports the job writes for the BI tool, in the order it writes them.
VALIDATION_REPORTS = {
    "kpi_summary": kpi_summary,
    "closed_by_product": closed_by_product,
    "actual_vs_expected_by_month": actual_vs_expected_by_month,
    "probability_buckets": probability_buckets,
    "closed_by_agent_product": closed_by_agent_product,
    "agent_scorecard": agent_scorecard,
}


# The same reports in DuckDB SQL over the input tables, used to test the jobs.

_WON_VALUE = "coalesce(sum(CASE WHEN is_won THEN deal_value END), 0)"
_CLOSED = "(is_won OR is_lost)"
_AVG_WON_VALUE = sql_avg6(
    "sum(CASE WHEN is_won AND deal_value IS NOT NULL THEN CAST(deal_value * 100 AS BIGINT) END)",
    "count(CASE WHEN is_won AND deal_value IS NOT NULL THEN 1 END)",
    2,
    "DECIMAL(22,6)",
)
_AVG_DAYS = sql_avg6(
    "sum(CASE WHEN is_won THEN days_to_close END)",
    "count(CASE WHEN is_won THEN days_to_close END)",
    0,
    "DECIMAL(14,6)",
)


def kpi_sql_columns() -> str:
    won, lost = sql_n("is_won"), sql_n("is_lost")
    return f"""CAST(CASE WHEN count(*) > 0 THEN {_WON_VALUE} END AS DECIMAL(28,2)) AS closed_deal_value,
  {sql_pct(won, 'count(*)')} AS conversion_rate_pct,
  {_AVG_DAYS} AS avg_days_to_close,
  {sql_pct(won, f'{won} + {lost}')} AS win_rate_pct,
  {sql_pct(lost, f'{won} + {lost}')} AS lost_rate_pct,
  CAST({sql_n('is_open')} AS BIGINT) AS leads_open,
  CAST(sum(expected_value) AS DECIMAL(37,6)) AS expected_value_total,
  CAST({sql_n('expected_close_date IS NOT NULL')} AS BIGINT) AS expected_closed_deals,
  {sql_pct(sql_n('coalesce(probability_pct >= 75, false)'), 'count(*)')} AS high_prob_deals_pct,
  CAST({sql_n('coalesce(probability_pct < 50, false) OR is_late')} AS BIGINT) AS high_risk_deals"""


def scorecard_sql(by: str) -> str:
    return f"""SELECT {by}, count(*) AS leads_total, CAST({sql_n(_CLOSED)} AS BIGINT) AS leads_closed,
  CAST({_WON_VALUE} AS DECIMAL(28,2)) AS closed_deal_value, {_AVG_WON_VALUE} AS avg_closed_deal_value,
  {_AVG_DAYS} AS avg_days_to_close
FROM deal_view GROUP BY {by}"""


KPI_SUMMARY_SQL = deal_view_sql() + f"SELECT {kpi_sql_columns()} FROM deal_view"
CLOSED_BY_PRODUCT_SQL = deal_view_sql() + (
    f"SELECT product, count(*) AS leads_closed FROM deal_view WHERE {_CLOSED} GROUP BY product "
    "ORDER BY leads_closed DESC, product"
)
ACTUAL_VS_EXPECTED_BY_MONTH_SQL = deal_view_sql() + f"""SELECT CAST(date_trunc('month', lead_acquisition_date) AS DATE) AS month_start,
  CAST({_WON_VALUE} AS DECIMAL(28,2)) AS actual_closed_value, CAST(sum(expected_value) AS DECIMAL(37,6)) AS expected_closed_value
FROM deal_view GROUP BY 1 ORDER BY 1"""
PROBABILITY_BUCKETS_SQL = deal_view_sql() + """SELECT probability_bucket, count(*) AS deals,
  CAST(sum(expected_value) AS DECIMAL(37,6)) AS expected_value FROM deal_view GROUP BY 1 ORDER BY 1"""
CLOSED_BY_AGENT_PRODUCT_SQL = deal_view_sql() + (
    f"SELECT sales_agent, product, count(*) AS leads_closed FROM deal_view WHERE {_CLOSED} "
    "GROUP BY 1, 2 ORDER BY 1, 2"
)
AGENT_SCORECARD_SQL = deal_view_sql() + scorecard_sql("sales_agent") + " ORDER BY closed_deal_value DESC, sales_agent"
CONVERSION_BY_COUNTRY_SQL = deal_view_sql() + f"""SELECT country, count(*) AS deals, CAST({sql_n('is_won')} AS BIGINT) AS won_deals,
  {sql_pct(sql_n('is_won'), 'count(*)')} AS conversion_rate_pct,
  {sql_pct(sql_n('is_won'), sql_n(_CLOSED))} AS win_rate_pct
FROM deal_view GROUP BY country"""
