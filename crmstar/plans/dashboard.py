"""The computations behind the two dashboard pages, as DataFrame operators over a deal view.

Every operator aggregates deal rows first (partial aggregation before the
shuffle) and only then applies windows, which therefore run over a handful of
result rows (months, buckets, products, countries), never over deal rows. The
one per-deal ranking (the follow-up worklist) is partitioned by agent, and
Spark limits each partition to its top rows before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmstar.functions import measures as M
from crmstar.functions import rules as R
from crmstar.plans.reports import _CLOSED, _WON_VALUE, kpi_sql_columns, kpi_summary, scorecard, scorecard_sql
from crmstar.plans.view import deal_view_sql, sql_avg6, sql_n, sql_pct

# The dimensions of the lead distribution, with their deal-view columns.
LEAD_DIMENSIONS = (
    ("country", "country"),
    ("industry", "industry"),
    ("org_size", "org_size_label"),
    ("product", "product"),
    ("sales_agent", "sales_agent"),
)

# Product columns of the product and market matrix: (output column, product label).
MATRIX_PRODUCTS = (("saas", "SaaS"), ("services", "Services"), ("custom_solutions", "Custom Solutions"))

# The slicers of the sliced headline tiles.
SLICED_COUNTRIES = ("Netherlands", "Portugal", "Spain")
SLICED_PRODUCTS = ("SaaS", "Services")

# The date the overdue list is measured against.
OVERDUE_REPORT_DATE = date(2024, 12, 31)


def _all() -> Window:
    """A window over all rows of a small aggregated result."""
    return Window.partitionBy()


def _closed() -> Column:
    return F.col("is_won") | F.col("is_lost")


def share_of_total(m: str, over: Window | None = None) -> Column:
    """Percent of the total of m over the window (all rows by default)."""
    return R.pct(F.col(m), F.sum(m).over(over if over is not None else _all()))


def lead_distribution(view: DataFrame, dimensions=LEAD_DIMENSIONS) -> DataFrame:
    """Leads per value of each dimension, with the value's share of all leads."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).alias("value")) for name, c in dimensions])
    counted = view.select(F.inline(pairs)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("leads"))
    return counted.withColumn("share_pct", share_of_total("leads", Window.partitionBy("dimension")))


def measures_by(view: DataFrame, dims: list[str], measures: list[str]) -> DataFrame:
    """Any named measures under any grouping: the dimension switcher."""
    return view.groupBy(*dims).agg(*[M.measure(m) for m in measures])


COUNTRY_SIZE_MEASURES = [
    "leads_total",
    "leads_closed",
    "closed_deal_value",
    "conversion_rate_pct",
    "win_rate_pct",
    "expected_value_total",
    "high_risk_deals",
]


def outcome_rates(view: DataFrame, by: str = "country") -> DataFrame:
    """Closed, win and loss rates over all leads and over closed deals."""
    deals = F.count(F.lit(1))
    won = M.n("is_won")
    lost = M.n("is_lost")
    return view.groupBy(by).agg(
        deals.alias("deals"),
        won.alias("won"),
        lost.alias("lost"),
        R.pct(won + lost, deals).alias("closed_rate_pct"),
        R.pct(won, deals).alias("win_rate_all_pct"),
        R.pct(lost, deals).alias("lost_rate_all_pct"),
        R.pct(won, won + lost).alias("win_rate_closed_pct"),
        R.pct(lost, won + lost).alias("lost_rate_closed_pct"),
    )


def offer_acceptance_rate(view: DataFrame, accepted: Column | None = None) -> DataFrame:
    """Accepted offers over all leads; an accepted offer is a won deal unless given."""
    acc = F.col("is_won") if accepted is None else accepted
    leads = F.count(F.lit(1))
    n_acc = F.coalesce(M.n(acc), F.lit(0).cast("bigint"))
    return view.agg(
        leads.alias("leads"),
        n_acc.alias("accepted"),
        R.pct(n_acc, leads).alias("offer_acceptance_rate_pct"),
    )


def closed_share_by_product(view: DataFrame) -> DataFrame:
    """Closed deals per product and the product's share of all closed deals."""
    counted = view.where(_closed()).groupBy("product").agg(F.count(F.lit(1)).alias("leads_closed"))
    return counted.withColumn("share_pct", share_of_total("leads_closed"))


def conversion_vs_average(view: DataFrame, by: str = "country") -> DataFrame:
    """Each market's conversion against the unweighted mean over markets."""
    won = M.n("is_won")
    deals = F.count(F.lit(1))
    per = view.where(F.col(by).isNotNull()).groupBy(by).agg(
        deals.alias("deals"),
        R.pct(won, deals).alias("conversion_rate_pct"),
        F.try_divide(won.cast("decimal(20,0)") * F.lit(100), deals.cast("decimal(20,0)")).alias("_rate"),
    )
    mean = F.avg("_rate").over(_all())
    return per.select(
        by,
        "deals",
        "conversion_rate_pct",
        mean.cast("decimal(10,2)").alias("average_rate_pct"),
        (F.col("_rate") < mean).alias("below_average"),
    )


def industry_scorecard(view: DataFrame) -> DataFrame:
    """Per industry: leads, closed leads, won value and the two averages."""
    return scorecard(view, "industry")


def forecast_gap_by_close_month(view: DataFrame) -> DataFrame:
    """Won value by actual close month against expected value by expected close month."""
    sides = F.array(
        F.struct(
            F.when(F.col("is_won"), R.month_start("actual_close_date")).alias("month_start"),
            F.col("deal_value").alias("won"),
            F.lit(None).cast("decimal(27,6)").alias("expected"),
        ),
        F.struct(
            R.month_start("expected_close_date").alias("month_start"),
            F.lit(None).cast("decimal(18,2)").alias("won"),
            F.col("expected_value").alias("expected"),
        ),
    )
    return (
        view.select(F.inline(sides))
        .where(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            F.coalesce(F.sum("won"), F.lit(0).cast("decimal(28,2)")).alias("actual_won_value"),
            F.coalesce(F.sum("expected"), F.lit(0).cast("decimal(37,6)")).alias("expected_value"),
        )
        .withColumn("gap", (F.col("actual_won_value") - F.col("expected_value")).cast("decimal(38,6)"))
    )


def monthly_close_trend(view: DataFrame) -> DataFrame:
    """Closed deals and won value per close month, gaps filled, with change and peak."""
    per = (
        view.where(_closed())
        .groupBy(R.month_start("actual_close_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("closed_deals"), M.won_value_sum("won_value"))
    )
    months = per.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = months.join(per, "month_start", "left").select(
        "month_start",
        F.coalesce("closed_deals", F.lit(0).cast("bigint")).alias("closed_deals"),
        F.coalesce("won_value", F.lit(0).cast("decimal(28,2)")).alias("won_value"),
    )
    by_month = Window.orderBy("month_start")
    return filled.select(
        "month_start",
        "closed_deals",
        "won_value",
        (F.col("closed_deals") - F.lag("closed_deals").over(by_month)).alias("closed_change"),
        (F.col("closed_deals") == F.max("closed_deals").over(_all())).alias("is_peak"),
    )


def bucket_vs_average(view: DataFrame) -> DataFrame:
    """Deals per probability bucket against the mean count per bucket."""
    per = view.groupBy("probability_bucket").agg(F.count(F.lit(1)).alias("deals"))
    mean = F.avg(F.col("deals").cast("double")).over(_all())
    return per.select(
        "probability_bucket", "deals", mean.alias("average_deals"), (F.col("deals") > mean).alias("above_average")
    )


def high_risk_by_product(view: DataFrame) -> DataFrame:
    """High-risk deals (probability below 50 or late) per product, share and expected value."""
    per = (
        view.where(R.is_high_risk("probability_pct", "is_late"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("high_risk_deals"), M.expected_value_total("expected_value"))
    )
    return per.select(
        "product", "high_risk_deals", share_of_total("high_risk_deals").alias("share_pct"), "expected_value"
    )


def high_risk_worklist(view: DataFrame, k: int = 10, per: str | None = "sales_agent") -> DataFrame:
    """Open high-risk deals by expected value, soonest expected close first among equals.

    Top k per value of `per` (overall when per is None). Open deals are never
    late, so high risk here means a probability below 50.
    """
    order = [
        F.col("expected_value").desc_nulls_last(),
        F.col("expected_close_date").asc_nulls_last(),
        F.col("source_id").asc_nulls_last(),
    ]
    w = Window.partitionBy(per).orderBy(*order) if per else Window.orderBy(*order)
    candidates = view.where(F.col("is_open") & (F.col("probability_pct") < R.MODERATE_FROM))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    cols = ([per] if per else []) + [
        "rank",
        "source_id",
        "product",
        "probability_pct",
        "expected_value",
        "expected_close_date",
    ]
    return ranked.select(*cols)


def high_probability_deals(view: DataFrame) -> DataFrame:
    """Deals at 75 percent or more, for the detail table."""
    return view.where(R.is_high_probability("probability_pct")).select(
        "source_id",
        "sales_agent",
        "product",
        "status",
        "probability_pct",
        "deal_value",
        "expected_value",
        "expected_close_date",
        "is_open",
    )


def product_market_matrix(view: DataFrame, rows: str = "country", products=MATRIX_PRODUCTS) -> DataFrame:
    """Closed deals per row value and product, with row totals and a grand-total row."""
    closed = _closed()
    known = [label for _, label in products]
    counts = [
        F.coalesce(M.n(closed & R.label_in("product", [label])), F.lit(0).cast("bigint")).alias(name)
        for name, label in products
    ]
    other = F.coalesce(
        M.n(closed & ~F.coalesce(R.label_in("product", known), F.lit(False))), F.lit(0).cast("bigint")
    ).alias("other_products")
    # The total is an aggregate of its own, so an empty view has one too.
    grand = view.agg(*counts, other).select(F.lit(None).cast(view.schema[rows].dataType).alias(rows), "*", F.lit(1).alias("_g"))
    cube = view.groupBy(rows).agg(*counts, other).withColumn("_g", F.lit(0)).unionByName(grand)
    names = [name for name, _ in products] + ["other_products"]
    total = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    return cube.select(rows, (F.col("_g") == 1).alias("is_total"), *names, total.alias("total"))


def pipeline_by(view: DataFrame, axis: str) -> DataFrame:
    """Deals, open deals, value and expected value per stage or status, in funnel order.

    The view must carry `<axis>_sequence` (deal_view(..., sequences=True)).
    """
    seq = f"{axis}_sequence"
    return (
        view.groupBy(axis, seq)
        .agg(
            F.count(F.lit(1)).alias("deals"),
            M.n("is_open").alias("open_deals"),
            F.coalesce(F.sum("deal_value"), F.lit(0).cast("decimal(28,2)")).alias("deal_value"),
            M.expected_value_total("expected_value"),
        )
        .orderBy(F.col(seq).asc_nulls_first(), axis)
    )


def risk_level_summary(view: DataFrame) -> DataFrame:
    """Deals and expected value per stored risk level."""
    return view.groupBy("risk_level").agg(F.count(F.lit(1)).alias("deals"), M.expected_value_total("expected_value"))


def slice_deals(view: DataFrame, filters: dict[str, list[str] | tuple[str, ...]]) -> DataFrame:
    """Dashboard slicers: any value within a slicer, all slicers together.

    Values match ignoring case and trailing spaces; a null never matches.
    """
    out = view
    for column, values in filters.items():
        out = out.where(F.coalesce(R.label_in(column, list(values)), F.lit(False)))
    return out


def sliced_kpi_summary(view: DataFrame, filters=None) -> DataFrame:
    """The headline tiles under the dashboard slicers."""
    filters = filters or {"country": SLICED_COUNTRIES, "product": SLICED_PRODUCTS}
    return kpi_summary(slice_deals(view, filters))


def leaders(view: DataFrame, by: str, k: int = 5) -> DataFrame:
    """Groups with the top k won values, ties sharing a place (dense rank)."""
    per = view.where(F.col(by).isNotNull()).groupBy(by).agg(M.won_value_sum(), M.leads_closed())
    ranked = per.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("closed_deal_value"))))
    return ranked.where(F.col("rank") <= k)


def late_deals_by_agent(view: DataFrame) -> DataFrame:
    """How often and by how many days each agent closes after the expected date."""
    dated = M.n(F.col("actual_close_date").isNotNull() & F.col("expected_close_date").isNotNull())
    late = M.n("is_late")
    days_late = F.datediff("actual_close_date", "expected_close_date").cast("decimal(10,2)")
    return view.groupBy("sales_agent").agg(
        dated.alias("dated_closes"),
        late.alias("late_deals"),
        R.pct(late, dated).alias("late_rate_pct"),
        F.avg(F.when(F.col("is_late"), days_late)).cast("decimal(14,6)").alias("avg_days_late"),
    )


def kpi_by_year(view_all_years: DataFrame) -> DataFrame:
    """The headline tiles per acquisition year."""
    return view_all_years.groupBy(F.year("lead_acquisition_date").alias("year")).agg(*M.kpi_columns())


def agent_rank_by_close_month(view: DataFrame, k: int = 3) -> DataFrame:
    """Per close month, agents by won value, dense-ranked, top k places kept."""
    per = (
        view.where("is_won")
        .groupBy(R.month_start("actual_close_date").alias("month_start"), "sales_agent")
        .agg(M.won_value_sum("won_value"), F.count(F.lit(1)).alias("won_deals"))
    )
    w = Window.partitionBy("month_start").orderBy(F.desc("won_value"))
    return per.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)


def overdue_open_deals(view: DataFrame, report_date: date = OVERDUE_REPORT_DATE) -> DataFrame:
    """Open deals whose expected close date is before the report date, oldest first."""
    day = F.lit(report_date)
    return (
        view.where(F.col("is_open") & (F.col("expected_close_date") < day))
        .select(
            "source_id",
            "sales_agent",
            "product",
            "status",
            "expected_close_date",
            F.datediff(day, F.col("expected_close_date")).alias("days_overdue"),
            "expected_value",
        )
        .orderBy("expected_close_date", F.col("source_id").asc_nulls_last())
    )


# The same reports in DuckDB SQL over the input tables, used to test the jobs.

_V = deal_view_sql()
_HIGH_RISK = "(coalesce(probability_pct < 50, false) OR is_late)"

LEAD_DISTRIBUTION_SQL = _V + ", pairs AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {c} AS value FROM deal_view" for name, c in LEAD_DIMENSIONS
) + f""")
SELECT dimension, value, count(*) AS leads,
  {sql_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY dimension)')} AS share_pct
FROM pairs GROUP BY dimension, value"""

MEASURES_BY_COUNTRY_SIZE_SQL = _V + f"""SELECT country, org_size_label, count(*) AS leads_total,
  CAST({sql_n(_CLOSED)} AS BIGINT) AS leads_closed, CAST({_WON_VALUE} AS DECIMAL(28,2)) AS closed_deal_value,
  {sql_pct(sql_n('is_won'), 'count(*)')} AS conversion_rate_pct,
  {sql_pct(sql_n('is_won'), sql_n(_CLOSED))} AS win_rate_pct,
  CAST(sum(expected_value) AS DECIMAL(37,6)) AS expected_value_total,
  CAST({sql_n(_HIGH_RISK)} AS BIGINT) AS high_risk_deals
FROM deal_view GROUP BY 1, 2"""

_won, _lost = sql_n("is_won"), sql_n("is_lost")
OUTCOME_RATES_BY_COUNTRY_SQL = _V + f"""SELECT country, count(*) AS deals, CAST({_won} AS BIGINT) AS won, CAST({_lost} AS BIGINT) AS lost,
  {sql_pct(f'{_won} + {_lost}', 'count(*)')} AS closed_rate_pct,
  {sql_pct(_won, 'count(*)')} AS win_rate_all_pct,
  {sql_pct(_lost, 'count(*)')} AS lost_rate_all_pct,
  {sql_pct(_won, f'{_won} + {_lost}')} AS win_rate_closed_pct,
  {sql_pct(_lost, f'{_won} + {_lost}')} AS lost_rate_closed_pct
FROM deal_view GROUP BY country"""

OFFER_ACCEPTANCE_RATE_SQL = _V + f"""SELECT count(*) AS leads, CAST(coalesce({_won}, 0) AS BIGINT) AS accepted,
  {sql_pct(f'coalesce({_won}, 0)', 'count(*)')} AS offer_acceptance_rate_pct FROM deal_view"""

CLOSED_SHARE_BY_PRODUCT_SQL = _V + f"""SELECT product, count(*) AS leads_closed,
  {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM deal_view WHERE {_CLOSED} GROUP BY product"""

INDUSTRY_SCORECARD_SQL = _V + scorecard_sql("industry")

FORECAST_GAP_BY_CLOSE_MONTH_SQL = _V + """, sides AS (
  SELECT CAST(date_trunc('month', actual_close_date) AS DATE) AS month_start, deal_value AS won, CAST(NULL AS DECIMAL(27,6)) AS expected
  FROM deal_view WHERE is_won AND actual_close_date IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('month', expected_close_date) AS DATE), NULL, expected_value FROM deal_view WHERE expected_close_date IS NOT NULL
)
SELECT month_start, CAST(coalesce(sum(won), 0) AS DECIMAL(28,2)) AS actual_won_value,
  CAST(coalesce(sum(expected), 0) AS DECIMAL(37,6)) AS expected_value,
  CAST(coalesce(sum(won), 0) - coalesce(sum(expected), 0) AS DECIMAL(38,6)) AS gap
FROM sides GROUP BY month_start"""

MONTHLY_CLOSE_TREND_SQL = _V + f""", per AS (
  SELECT CAST(date_trunc('month', actual_close_date) AS DATE) AS month_start, count(*) AS closed_deals,
    CAST({_WON_VALUE} AS DECIMAL(28,2)) AS won_value
  FROM deal_view WHERE {_CLOSED} GROUP BY 1
), months AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM per
), filled AS (
  SELECT m.month_start, coalesce(p.closed_deals, 0) AS closed_deals, coalesce(p.won_value, 0) AS won_value
  FROM months m LEFT JOIN per p USING (month_start)
)
SELECT month_start, CAST(closed_deals AS BIGINT) AS closed_deals, CAST(won_value AS DECIMAL(28,2)) AS won_value,
  CAST(closed_deals - lag(closed_deals) OVER (ORDER BY month_start) AS BIGINT) AS closed_change,
  closed_deals = max(closed_deals) OVER () AS is_peak
FROM filled"""

BUCKET_VS_AVERAGE_SQL = _V + """, per AS (SELECT probability_bucket, count(*) AS deals FROM deal_view GROUP BY 1)
SELECT probability_bucket, deals, avg(deals) OVER () AS average_deals, deals > avg(deals) OVER () AS above_average FROM per"""

HIGH_RISK_BY_PRODUCT_SQL = _V + f"""SELECT product, count(*) AS high_risk_deals,
  {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct,
  CAST(sum(expected_value) AS DECIMAL(37,6)) AS expected_value
FROM deal_view WHERE {_HIGH_RISK} GROUP BY product"""

HIGH_PROBABILITY_DEALS_SQL = _V + """SELECT source_id, sales_agent, product, status, probability_pct, deal_value, expected_value,
  expected_close_date, is_open FROM deal_view WHERE probability_pct >= 75"""

_MATRIX_COLS = ", ".join(
    f"CAST({sql_n(_CLOSED + ' AND lower(rtrim(product, chr(32))) = ' + repr(label.lower()))} AS BIGINT) AS {name}"
    for name, label in MATRIX_PRODUCTS
)
_MATRIX_KNOWN = ", ".join(repr(label.lower()) for _, label in MATRIX_PRODUCTS)
PRODUCT_MARKET_MATRIX_SQL = _V + f""", m AS (
  SELECT country, grouping(country) = 1 AS is_total, {_MATRIX_COLS},
    CAST({sql_n(_CLOSED + ' AND lower(rtrim(product, chr(32))) NOT IN (' + _MATRIX_KNOWN + ')')} AS BIGINT) AS other_products
  FROM deal_view GROUP BY ROLLUP (country)
)
SELECT *, saas + services + custom_solutions + other_products AS total FROM m"""


def _funnel_sql(axis: str) -> str:
    return _V + f"""SELECT {axis}, {axis}_sequence, count(*) AS deals, CAST({sql_n('is_open')} AS BIGINT) AS open_deals,
  CAST(coalesce(sum(deal_value), 0) AS DECIMAL(28,2)) AS deal_value, CAST(sum(expected_value) AS DECIMAL(37,6)) AS expected_value
FROM deal_view GROUP BY 1, 2 ORDER BY 2 NULLS FIRST, 1"""


FUNNEL_BY_STAGE_SQL = _funnel_sql("stage")
FUNNEL_BY_STATUS_SQL = _funnel_sql("status")

RISK_LEVEL_SUMMARY_SQL = _V + """SELECT risk_level, count(*) AS deals, CAST(sum(expected_value) AS DECIMAL(37,6)) AS expected_value
FROM deal_view GROUP BY 1"""

SLICED_KPI_SUMMARY_SQL = _V + f"""SELECT {kpi_sql_columns()} FROM deal_view
WHERE lower(rtrim(country, ' ')) IN ({', '.join(repr(c.lower()) for c in SLICED_COUNTRIES)})
  AND lower(rtrim(product, ' ')) IN ({', '.join(repr(p.lower()) for p in SLICED_PRODUCTS)})"""

INDUSTRY_LEADERS_SQL = _V + f""", per AS (
  SELECT industry, CAST({_WON_VALUE} AS DECIMAL(28,2)) AS closed_deal_value, CAST({sql_n(_CLOSED)} AS BIGINT) AS leads_closed
  FROM deal_view WHERE industry IS NOT NULL GROUP BY 1
), ranked AS (SELECT *, CAST(dense_rank() OVER (ORDER BY closed_deal_value DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM ranked WHERE rank <= 5"""

_DATED = "(actual_close_date IS NOT NULL AND expected_close_date IS NOT NULL)"
_DAYS_LATE = "datediff('day', expected_close_date, actual_close_date)"
LATE_DEALS_BY_AGENT_SQL = _V + f"""SELECT sales_agent, CAST({sql_n(_DATED)} AS BIGINT) AS dated_closes,
  CAST({sql_n('is_late')} AS BIGINT) AS late_deals, {sql_pct(sql_n('is_late'), sql_n(_DATED))} AS late_rate_pct,
  {sql_avg6(f'sum(CASE WHEN is_late THEN {_DAYS_LATE} END)', 'count(CASE WHEN is_late THEN 1 END)', 0, 'DECIMAL(14,6)')} AS avg_days_late
FROM deal_view GROUP BY sales_agent"""

KPI_BY_YEAR_SQL = deal_view_sql("r.lead_acquisition_date IS NOT NULL") + f"""SELECT CAST(year(lead_acquisition_date) AS INTEGER) AS year,
  {kpi_sql_columns()} FROM deal_view GROUP BY 1"""

AGENT_RANK_BY_CLOSE_MONTH_SQL = _V + f""", per AS (
  SELECT CAST(date_trunc('month', actual_close_date) AS DATE) AS month_start, sales_agent,
    CAST({_WON_VALUE} AS DECIMAL(28,2)) AS won_value, count(*) AS won_deals
  FROM deal_view WHERE is_won GROUP BY 1, 2
), ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY won_value DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM ranked WHERE rank <= 3"""

OVERDUE_OPEN_DEALS_SQL = _V + """SELECT source_id, sales_agent, product, status, expected_close_date,
  CAST(datediff('day', expected_close_date, DATE '2024-12-31') AS INTEGER) AS days_overdue, expected_value
FROM deal_view WHERE is_open AND expected_close_date < DATE '2024-12-31'"""

CONVERSION_VS_AVERAGE_SQL = _V + f""", per AS (
  SELECT country, count(*) AS deals, {sql_pct(sql_n('is_won'), 'count(*)')} AS conversion_rate_pct,
    {sql_n('is_won')} * 100.0 / count(*) AS rate
  FROM deal_view WHERE country IS NOT NULL GROUP BY country
)
SELECT country, deals, conversion_rate_pct, CAST(round(avg(rate) OVER (), 2) AS DECIMAL(10,2)) AS average_rate_pct,
  rate < avg(rate) OVER () AS below_average
FROM per"""

RECONCILE_EXPECTED_VALUE_SQL = _V + """SELECT CAST(date_trunc('month', lead_acquisition_date) AS DATE) AS month_start,
  CAST(coalesce(sum(expected_value), 0) AS DECIMAL(38,6)) AS report_value,
  CAST(coalesce(sum(CAST(expected_value AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS stored_value,
  CAST(coalesce(sum(CAST(expected_value AS DECIMAL(18,2))), 0) - coalesce(sum(expected_value), 0) AS DECIMAL(38,6)) AS difference,
  count(*) FILTER (WHERE CAST(expected_value AS DECIMAL(18,2)) <> expected_value) AS deals_differing
FROM deal_view GROUP BY 1"""


def open_pipeline_by_agent_stage(view: DataFrame) -> DataFrame:
    """Each agent's open deals per stage, in funnel order: deals, value and expected value.

    The view must carry stage_sequence (deal_view(..., sequences=True)).
    """
    return (
        view.where("is_open")
        .groupBy("sales_agent", "stage", "stage_sequence")
        .agg(
            F.count(F.lit(1)).alias("open_deals"),
            F.coalesce(F.sum("deal_value"), F.lit(0).cast("decimal(28,2)")).alias("open_value"),
            M.expected_value_total("open_expected_value"),
        )
        .orderBy("sales_agent", F.col("stage_sequence").asc_nulls_first(), "stage")
    )


OPEN_PIPELINE_BY_AGENT_STAGE_SQL = _V + """SELECT sales_agent, stage, stage_sequence, count(*) AS open_deals,
  CAST(coalesce(sum(deal_value), 0) AS DECIMAL(28,2)) AS open_value,
  CAST(sum(expected_value) AS DECIMAL(37,6)) AS open_expected_value
FROM deal_view WHERE is_open GROUP BY 1, 2, 3 ORDER BY 1, 3 NULLS FIRST, 2"""
