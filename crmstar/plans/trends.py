"""How the pipeline develops: backlog by month, cohorts, closing times, and what goes with wins and losses.

All run over a deal view. Deals are aggregated first; windows then run over the
months, ages or attribute values that are left.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmstar.functions import rules as R
from crmstar.operators.materialize import cut_lineage
from crmstar.plans.view import deal_view_sql, sql_pct

ATTRIBUTES = ("org_size_label", "sales_agent", "product", "industry", "country")
REPORT_DATE = date(2024, 12, 31)
HOTSPOTS = 20


def months_of(year: int) -> Column:
    """The first days of a year's months, as an array."""
    return F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 1)), F.expr("INTERVAL 1 MONTH"))


def open_pipeline_by_month_end(view: DataFrame, year: int = 2024) -> DataFrame:
    """The deals open at each month end of a year: number, value, expected value and mean age in days.

    A deal is open from its lead date until the day before its close. It enters the sums in
    the month of its lead and leaves them in the month of its close; running sums over the months
    give the backlog, so no deal is repeated for each month it stays open.
    """
    start = F.greatest(R.month_start("lead_acquisition_date"), F.lit(date(year, 1, 1)))
    close = R.month_start("actual_close_date")
    amounts = [F.lit(1).alias("deals"), F.datediff("lead_acquisition_date", F.lit(date(1970, 1, 1))).alias("lead_days"), "deal_value", "expected_value"]
    stays = view.select(start.alias("start"), close.alias("close"), *amounts).where("close IS NULL OR close > start")
    names = ["deals", "lead_days", "deal_value", "expected_value"]
    enters = F.struct(F.col("start").alias("month_start"), *names)
    leaves = F.struct(F.col("close").alias("month_start"), *[(-F.col(c)).alias(c) for c in names])
    changes = stays.select(F.inline(F.array(enters, leaves))).where(F.col("month_start") <= F.lit(date(year, 12, 1)))
    per_month = changes.groupBy("month_start").agg(*[F.sum(c).alias(c) for c in names])
    months = view.sparkSession.range(1).select(F.explode(months_of(year)).alias("month_start"))
    so_far = Window.orderBy("month_start")
    sums = months.join(per_month, "month_start", "left").select(
        F.last_day("month_start").alias("month_end"), *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])
    days = F.col("deals") * F.datediff("month_end", F.lit(date(1970, 1, 1))) - F.col("lead_days")
    return sums.select(
        "month_end",
        F.col("deals").cast("bigint").alias("open_deals"),
        F.col("deal_value").cast("decimal(28,2)").alias("open_value"),
        F.col("expected_value").cast("decimal(37,6)").alias("expected_value"),
        F.try_divide(days.cast("decimal(20,0)"), F.col("deals").cast("decimal(17,0)")).cast("decimal(14,6)").alias("avg_age_days"),
    )


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def conversion_by_lead_cohort(view: DataFrame) -> DataFrame:
    """For the leads of each month, how many were won after 0, 1, 2, ... months, and the share won by then."""
    age = F.greatest(_month_number("actual_close_date") - _month_number("lead_acquisition_date"), F.lit(0))
    counted = view.groupBy(R.month_start("lead_acquisition_date").alias("month_start"), F.when(F.col("is_won"), age).alias("months_since")).agg(
        F.count("*").alias("deals"))
    cohorts = counted.groupBy("month_start").agg(F.sum("deals").alias("leads"), F.coalesce(F.max("months_since"), F.lit(0)).alias("oldest"))
    ages = cohorts.select("month_start", "leads", F.explode(F.sequence(F.lit(0), "oldest")).alias("months_since"))
    filled = ages.join(counted, ["month_start", "months_since"], "left").select("month_start", "months_since", "leads", F.coalesce("deals", F.lit(0)).alias("won_deals"))
    to_date = F.sum("won_deals").over(Window.partitionBy("month_start").orderBy("months_since"))
    return filled.withColumn("won_to_date", to_date).withColumn("conversion_to_date_pct", R.pct("won_to_date", "leads"))


def win_drivers(view: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """How strongly each attribute goes with winning a closed deal: chi-square of its table and Cramer's V.

    Both are null where there is nothing to compare: fewer than two values, or only one outcome.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"), "is_won") for a in attributes])
    values = view.where("is_won OR is_lost").select(F.inline(pairs)).groupBy("attribute", "value").agg(
        F.count("*").alias("deals"), F.count_if("is_won").alias("won"))
    whole = Window.partitionBy("attribute")
    values = values.select("*", F.sum("deals").over(whole).alias("all_deals"), F.sum("won").over(whole).alias("all_won"))
    cells = F.lit(0.0)
    for seen, total in ((F.col("won"), F.col("all_won")), (F.col("deals") - F.col("won"), F.col("all_deals") - F.col("all_won"))):
        expected = F.col("deals").cast("double") * total / F.col("all_deals")
        cells = cells + F.try_divide(F.pow(seen - expected, F.lit(2.0)), expected)
    tables = values.groupBy("attribute").agg(F.count("*").alias("value_count"), F.first("all_deals").alias("closed_deals"), F.sum(cells).alias("chi_square"))
    tables = tables.withColumn("chi_square", F.when(F.col("value_count") > 1, F.col("chi_square")))
    names = view.sparkSession.range(1).select(F.explode(F.array(*[F.lit(a) for a in attributes])).alias("attribute"))
    return names.join(tables, "attribute", "left").fillna(0, ["value_count", "closed_deals"]).withColumn(
        "strength", F.sqrt(F.col("chi_square") / F.col("closed_deals")))


def forecast_gap_causes(view: DataFrame) -> DataFrame:
    """Each month's gap between won and expected value, split by cause.

    A deal won in its planned month counts there with won minus expected value. Won in
    another month, it moves in there and leaves its expected value missing in the planned month,
    as do deals that were lost, are open or were closed otherwise.
    """
    plan, win = R.month_start("expected_close_date"), R.month_start("actual_close_date")
    value, expected = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(27,6)") for c in ("deal_value", "expected_value"))
    deals = view.select(plan.alias("plan"), win.alias("win"), value.alias("won"), expected.alias("expected"), "is_won", "is_lost", "is_open")
    as_planned = F.col("is_won") & F.col("plan").eqNullSafe(F.col("win"))

    def part(condition: Column, month: str, cause: Column | str, amount: Column) -> Column:
        named = F.lit(cause) if isinstance(cause, str) else cause
        return F.when(condition, F.struct(F.col(month).alias("month_start"), named.alias("cause"), amount.cast("decimal(28,6)").alias("amount")))

    missed = F.when(F.col("is_won"), F.when(F.col("win") > F.col("plan"), "won_later").otherwise("won_earlier")).when(
        F.col("is_lost"), "lost").when(F.col("is_open"), "open").otherwise("closed_otherwise")
    parts = F.array(
        part(as_planned, "win", "won_as_planned", F.col("won") - F.col("expected")),
        part(F.col("is_won") & ~as_planned, "win", "moved_in", F.col("won")),
        part(F.col("plan").isNotNull() & ~as_planned, "plan", missed, -F.col("expected")),
    )
    return deals.select(F.inline(F.filter(parts, lambda p: p.isNotNull()))).groupBy("month_start", "cause").agg(
        F.count("*").alias("deals"), F.sum("amount").cast("decimal(38,6)").alias("gap_value"))


def loss_hotspots(view: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, top: int = HOTSPOTS) -> DataFrame:
    """The pairs of attribute values with the most lost deals beyond the average loss rate, ties included.

    Ranks compare whole numbers (lost x all closed - closed x all lost), so equal segments tie exactly.
    """
    pairs = F.array(*[
        F.struct(F.lit(a).alias("attribute_1"), F.col(a).alias("value_1"), F.lit(b).alias("attribute_2"), F.col(b).alias("value_2"), "is_lost", "deal_value")
        for i, a in enumerate(attributes) for b in attributes[i + 1 :]
    ])
    segments = cut_lineage(view.where("is_won OR is_lost").select(F.inline(pairs)).groupBy("attribute_1", "value_1", "attribute_2", "value_2").agg(
        F.count("*").alias("closed_deals"), F.count_if("is_lost").alias("lost_deals"),
        F.coalesce(F.sum(F.when(F.col("is_lost"), F.col("deal_value"))), F.lit(0).cast("decimal(28,2)")).alias("lost_value")))
    one_pair = segments.where((F.col("attribute_1") == attributes[0]) & (F.col("attribute_2") == attributes[1]))
    closed, lost = one_pair.agg(F.coalesce(F.sum("closed_deals"), F.lit(0)), F.coalesce(F.sum("lost_deals"), F.lit(0))).first()
    beyond = F.col("lost_deals").cast("decimal(19,0)") * F.lit(closed) - F.col("closed_deals").cast("decimal(19,0)") * F.lit(lost)
    segments = segments.withColumn("beyond", beyond.cast("decimal(38,0)"))
    highest = segments.groupBy("beyond").agg(F.count("*").alias("ties")).orderBy(F.desc("beyond")).limit(top)
    above = F.sum("ties").over(Window.orderBy(F.desc("beyond")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = highest.select("beyond", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank")).where(F.col("rank") <= top)
    size = F.lit(max(closed, 1)).cast("decimal(19,0)")
    millionths = F.expr("div(twice, whole)")
    rounded = segments.join(F.broadcast(ranks), "beyond").withColumn("whole", 2 * size).withColumn(
        "twice", F.abs("beyond").cast("decimal(30,0)") * 2_000_000 + size)
    excess = F.signum("beyond").cast("decimal(1,0)") * millionths.cast("decimal(20,0)") * F.lit(0.000001).cast("decimal(7,6)")
    return rounded.select(
        "attribute_1", "value_1", "attribute_2", "value_2", "closed_deals", "lost_deals", "lost_value", excess.cast("decimal(28,6)").alias("excess_lost"), "rank")


def closing_time_curve(view: DataFrame, by: str = "industry", report_date: date = REPORT_DATE) -> DataFrame:
    """The share of deals still open after so many days, per industry, counting those still running (Kaplan-Meier)."""
    ended = F.coalesce(F.col("actual_close_date") <= F.lit(report_date), F.lit(False))
    last_day = F.when(ended, F.col("actual_close_date")).otherwise(F.lit(report_date))
    days = F.greatest(F.datediff(last_day, "lead_acquisition_date"), F.lit(0)).alias("days")
    ages = view.groupBy(by, days).agg(F.count("*").alias("deals"), F.count_if(ended).alias("ended"))
    older = Window.partitionBy(by).orderBy(F.desc("days"))
    risks = ages.withColumn("at_risk", F.sum("deals").over(older)).where("ended > 0")
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy(by).orderBy("days"))
    return risks.select(by, "days", "at_risk", "ended", share.alias("still_open_share"))


# The same in DuckDB SQL over the input tables, used to test the jobs.
OPEN_PIPELINE_BY_MONTH_END_SQL = deal_view_sql("r.lead_acquisition_date IS NOT NULL") + """, months AS (
  SELECT last_day(m::DATE) AS month_end FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
)
SELECT month_end, count(lead_acquisition_date) AS open_deals, CAST(coalesce(sum(deal_value), 0) AS DECIMAL(28,2)) AS open_value,
  CAST(coalesce(sum(expected_value), 0) AS DECIMAL(37,6)) AS expected_value,
  CAST(CASE WHEN count(lead_acquisition_date) > 0 THEN
    CAST((2000000 * sum(datediff('day', lead_acquisition_date, month_end)) + count(lead_acquisition_date)) // (2 * count(lead_acquisition_date)) AS DECIMAL(20,0))
    * CAST(0.000001 AS DECIMAL(7,6)) END AS DECIMAL(14,6)) AS avg_age_days
FROM months LEFT JOIN deal_view ON lead_acquisition_date <= month_end AND (actual_close_date IS NULL OR actual_close_date > month_end)
GROUP BY month_end"""

CONVERSION_BY_LEAD_COHORT_SQL = deal_view_sql() + f""", aged AS (
  SELECT date_trunc('month', lead_acquisition_date)::DATE AS month_start,
    CASE WHEN is_won THEN greatest(datediff('month', lead_acquisition_date, actual_close_date), 0) END AS age FROM deal_view
), cohorts AS (SELECT month_start, count(*) AS leads, coalesce(max(age), 0) AS oldest FROM aged GROUP BY 1
), ages AS (SELECT month_start, leads, unnest(range(0, oldest + 1)) AS months_since FROM cohorts
), counted AS (
  SELECT g.month_start, CAST(months_since AS INTEGER) AS months_since, leads, (SELECT count(*) FROM aged a WHERE a.month_start = g.month_start AND a.age = months_since) AS won_deals,
    (SELECT count(*) FROM aged a WHERE a.month_start = g.month_start AND a.age <= months_since) AS won_to_date FROM ages g
)
SELECT *, {sql_pct("won_to_date", "leads")} AS conversion_to_date_pct FROM counted"""

_CLOSED_ATTRIBUTES = " UNION ALL ".join(f"SELECT '{a}' AS attribute, {a} AS value, is_won FROM deal_view WHERE is_won OR is_lost" for a in ATTRIBUTES)
WIN_DRIVERS_SQL = deal_view_sql() + f""", closed AS ({_CLOSED_ATTRIBUTES}
), totals AS (SELECT attribute, count(*) AS n, sum(is_won::INT) AS w FROM closed GROUP BY 1
), cells AS (
  SELECT c.attribute, c.value, n, sum((c.is_won = o.won)::INT) AS seen, count(*) * (CASE WHEN o.won THEN w ELSE n - w END)::DOUBLE / n AS expected
  FROM closed c JOIN totals t ON t.attribute = c.attribute, (VALUES (true), (false)) o(won) GROUP BY c.attribute, c.value, n, w, o.won
), chi AS (
  SELECT attribute, count(*) // 2 AS value_count, CAST(any_value(n) AS BIGINT) AS closed_deals,
    CASE WHEN count(*) > 2 AND min(expected) > 0 THEN sum((seen - expected) ** 2 / expected) END AS chi_square FROM cells GROUP BY 1
)
SELECT a.attribute, coalesce(value_count, 0) AS value_count, coalesce(closed_deals, 0) AS closed_deals, chi_square, sqrt(chi_square / closed_deals) AS strength
FROM (VALUES {", ".join(f"('{a}')" for a in ATTRIBUTES)}) a(attribute) LEFT JOIN chi ON chi.attribute = a.attribute"""

FORECAST_GAP_CAUSES_SQL = deal_view_sql() + """, d AS (
  SELECT date_trunc('month', expected_close_date)::DATE AS p, date_trunc('month', actual_close_date)::DATE AS w,
    coalesce(deal_value, 0) AS v, coalesce(expected_value, 0) AS e, is_won, is_lost, is_open FROM deal_view
), parts AS (
  SELECT w AS month_start, 'won_as_planned' AS cause, v - e AS amount FROM d WHERE is_won AND p = w
  UNION ALL SELECT w, 'moved_in', v FROM d WHERE is_won AND p IS DISTINCT FROM w
  UNION ALL SELECT p, CASE WHEN w > p THEN 'won_later' ELSE 'won_earlier' END, -e FROM d WHERE is_won AND p != w
  UNION ALL SELECT p, CASE WHEN is_lost THEN 'lost' WHEN is_open THEN 'open' ELSE 'closed_otherwise' END, -e FROM d WHERE NOT is_won AND p IS NOT NULL
)
SELECT month_start, cause, count(*) AS deals, CAST(sum(amount) AS DECIMAL(38,6)) AS gap_value FROM parts GROUP BY 1, 2"""

_SEGMENTS = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute_1, {a} AS value_1, '{b}' AS attribute_2, {b} AS value_2, is_lost, deal_value FROM deal_view WHERE is_won OR is_lost"
    for i, a in enumerate(ATTRIBUTES) for b in ATTRIBUTES[i + 1 :])
LOSS_HOTSPOTS_SQL = deal_view_sql() + f""", pairs AS ({_SEGMENTS}
), totals AS (SELECT count(*) AS n, count(*) FILTER (is_lost) AS l FROM deal_view WHERE is_won OR is_lost
), segments AS (
  SELECT attribute_1, value_1, attribute_2, value_2, count(*) AS closed_deals, count(*) FILTER (is_lost) AS lost_deals,
    CAST(coalesce(sum(deal_value) FILTER (is_lost), 0) AS DECIMAL(28,2)) AS lost_value FROM pairs GROUP BY ALL
), ranked AS (
  SELECT s.*, CAST(lost_deals * n - closed_deals * l AS HUGEINT) AS beyond, n, rank() OVER (ORDER BY lost_deals * n - closed_deals * l DESC) AS rank FROM segments s, totals
)
SELECT attribute_1, value_1, attribute_2, value_2, closed_deals, lost_deals, lost_value,
  CAST(CAST(sign(beyond) * ((abs(beyond) * 2000000 + n) // (2 * n)) AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(28,6)) AS excess_lost, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= {HOTSPOTS}"""

CLOSING_TIME_CURVE_SQL = deal_view_sql() + """, d AS (
  SELECT industry, coalesce(actual_close_date <= DATE '2024-12-31', false) AS ended,
    greatest(datediff('day', lead_acquisition_date, CASE WHEN actual_close_date <= DATE '2024-12-31' THEN actual_close_date ELSE DATE '2024-12-31' END), 0) AS days FROM deal_view
), ages AS (SELECT industry, days, count(*) AS deals, count(*) FILTER (ended) AS ended FROM d GROUP BY 1, 2
), risks AS (SELECT industry, days, CAST(sum(deals) OVER (PARTITION BY industry ORDER BY days DESC) AS BIGINT) AS at_risk, ended FROM ages)
SELECT industry, CAST(days AS INTEGER) AS days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY industry ORDER BY days) AS still_open_share
FROM risks WHERE ended > 0"""
