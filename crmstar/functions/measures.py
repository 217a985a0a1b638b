"""Dashboard measures as aggregate Columns over deal-view rows.

Each measure is an aggregate expression with a fixed name, so it works under any
grouping (`df.groupBy(...).agg(...)`) and under none (`df.agg(...)`). All are
decomposable into partial and final aggregates, so Spark combines them map-side
before the shuffle and a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmstar.functions import rules as R


def n(cond: Column | str) -> Column:
    """Number of rows where cond holds. Null on empty input, unlike count_if."""
    return F.sum(F.when(R.col(cond), F.lit(1)).otherwise(F.lit(0)))


def leads_total() -> Column:
    return F.count(F.lit(1)).alias("leads_total")


def leads_closed() -> Column:
    return n(F.col("is_won") | F.col("is_lost")).alias("leads_closed")


def leads_open() -> Column:
    return n("is_open").alias("leads_open")


def won_value_sum(name: str = "closed_deal_value") -> Column:
    """Sum of deal_value over won deals, nulls skipped, 0.00 when nothing is summed."""
    return F.coalesce(F.sum(F.when(F.col("is_won"), F.col("deal_value"))), F.lit(0).cast("decimal(28,2)")).alias(name)


def avg_closed_deal_value() -> Column:
    """Mean deal_value of won deals, nulls skipped, 6 decimals; null if none."""
    return F.avg(F.when(F.col("is_won"), F.col("deal_value"))).cast("decimal(22,6)").alias("avg_closed_deal_value")


def avg_days_to_close() -> Column:
    """Mean days_to_close of won deals, 6 decimals; null if none."""
    days = F.col("days_to_close").cast("decimal(10,2)")
    return F.avg(F.when(F.col("is_won"), days)).cast("decimal(14,6)").alias("avg_days_to_close")


def expected_value_total(name: str = "expected_value_total") -> Column:
    """Unrounded sum of expected_value, nulls skipped; null when all are null."""
    return F.sum("expected_value").cast("decimal(37,6)").alias(name)


def expected_closed_deals() -> Column:
    return n(F.col("expected_close_date").isNotNull()).alias("expected_closed_deals")


def high_risk_deals() -> Column:
    return n(R.is_high_risk("probability_pct", "is_late")).alias("high_risk_deals")


def won_count(name: str = "won") -> Column:
    return n("is_won").alias(name)


def lost_count(name: str = "lost") -> Column:
    return n("is_lost").alias(name)


def kpi_columns() -> list[Column]:
    """The ten headline tiles. On empty input every one of them is null."""
    deals = F.count(F.lit(1))
    won = n("is_won")
    lost = n("is_lost")
    has_rows = deals > 0
    return [
        F.when(has_rows, won_value_sum()).alias("closed_deal_value"),
        R.pct(won, deals).alias("conversion_rate_pct"),
        avg_days_to_close(),
        R.pct(won, won + lost).alias("win_rate_pct"),
        R.pct(lost, won + lost).alias("lost_rate_pct"),
        leads_open(),
        expected_value_total(),
        expected_closed_deals(),
        R.pct(n(R.is_high_probability("probability_pct")), deals).alias("high_prob_deals_pct"),
        high_risk_deals(),
    ]


KPI_COLUMN_NAMES = (
    "closed_deal_value",
    "conversion_rate_pct",
    "avg_days_to_close",
    "win_rate_pct",
    "lost_rate_pct",
    "leads_open",
    "expected_value_total",
    "expected_closed_deals",
    "high_prob_deals_pct",
    "high_risk_deals",
)

# Named measures for the dimension switcher: any of them under any grouping.
MEASURES = {
    "leads_total": leads_total,
    "leads_closed": leads_closed,
    "leads_open": leads_open,
    "closed_deal_value": won_value_sum,
    "avg_closed_deal_value": avg_closed_deal_value,
    "avg_days_to_close": avg_days_to_close,
    "expected_value_total": expected_value_total,
    "expected_closed_deals": expected_closed_deals,
    "high_risk_deals": high_risk_deals,
    "conversion_rate_pct": lambda: R.pct(n("is_won"), F.count(F.lit(1))).alias("conversion_rate_pct"),
    "win_rate_pct": lambda: R.pct(n("is_won"), n(F.col("is_won") | F.col("is_lost"))).alias("win_rate_pct"),
    "lost_rate_pct": lambda: R.pct(n("is_lost"), n(F.col("is_won") | F.col("is_lost"))).alias("lost_rate_pct"),
}


def measure(name: str) -> Column:
    """Look up a named measure."""
    try:
        return MEASURES[name]()
    except KeyError:
        raise ValueError(f"unknown measure {name!r}; known: {sorted(MEASURES)}") from None
