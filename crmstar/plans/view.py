"""The enriched deal view behind every report.

One row per deal row that has org size, owner, product, stage and status
labels, all seven labels within their length limits, and a lead date in the
report window. Labels show the member spelling; the row rules add outcome
flags, expected value, days to close, lateness, probability bucket and risk
level. The plan is a filtered scan of the extract (the date window reaches the
Parquet reader), a semi join to each batch's first delivery and seven
broadcast lookups: no shuffle of deal rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmstar.functions import rules as R
from crmstar.operators.dimensions import DIMENSIONS, attach_members, labels_within_limits
from crmstar.operators.materialize import SizedTable
from crmstar.plans.inputs import DealInputs

VIEW_COLUMNS = (
    "batch_id",
    "source_id",
    "org_size_label",
    "sales_agent",
    "product",
    "status",
    "stage",
    "industry",
    "country",
    "lead_acquisition_date",
    "expected_close_date",
    "actual_close_date",
    "deal_value",
    "probability_pct",
    "is_won",
    "is_lost",
    "is_open",
    "expected_value",
    "days_to_close",
    "is_late",
    "probability_bucket",
    "risk_level",
)

# Labels a deal needs to appear in a report: the four the load requires, and status.
VIEW_REQUIRED = ("org_size", "owner", "product", "stage", "status")


def reportable_deals(rows: DataFrame) -> DataFrame:
    """Deal rows that carry every label a report needs, all within their limits."""
    cond = labels_within_limits()
    for d in DIMENSIONS:
        if d.name in VIEW_REQUIRED:
            cond = cond & F.col(d.column).isNotNull()
    return rows.where(cond)


def enrich(rows: DataFrame, labels: SizedTable, rules: R.Rules = R.DEFAULT_RULES, sequences: bool = False) -> DataFrame:
    """Swap labels for member spellings and add the row rules; keeps every input row."""
    joined = attach_members(rows, labels)
    cols = [F.col("batch_id"), F.col("source_id")]
    for d in DIMENSIONS:
        cols.append(F.col(f"_{d.name}_label").alias(d.view_column))
    cols += [
        F.col("lead_acquisition_date"),
        F.col("expected_close_date"),
        F.col("actual_close_date"),
        F.col("deal_value"),
        F.col("probability_pct"),
        R.is_won("status_name", "actual_close_date", rules).alias("is_won"),
        R.is_lost("status_name", "actual_close_date", rules).alias("is_lost"),
        R.is_open("actual_close_date").alias("is_open"),
        R.expected_value("deal_value", "probability_pct").alias("expected_value"),
        R.days_to_close("lead_acquisition_date", "actual_close_date").alias("days_to_close"),
        R.is_late("actual_close_date", "expected_close_date").alias("is_late"),
        R.probability_bucket("probability_pct").alias("probability_bucket"),
        R.risk_level("probability_pct", rules).alias("risk_level"),
    ]
    if sequences:
        cols += [F.col("_status_sequence").alias("status_sequence"), F.col("_stage_sequence").alias("stage_sequence")]
    return joined.select(*cols)


def in_window(date_from: date | None, date_to: date | None) -> F.Column:
    lead = F.col("lead_acquisition_date")
    if date_from is None and date_to is None:
        return lead.isNotNull()
    return lead.between(F.lit(date_from), F.lit(date_to))


def deal_view(
    inputs: DealInputs,
    date_from: date | None = R.REPORT_FROM,
    date_to: date | None = R.REPORT_TO,
    rules: R.Rules = R.DEFAULT_RULES,
    sequences: bool = False,
) -> DataFrame:
    """The enriched deal view for leads acquired from date_from to date_to, inclusive.

    With both dates None, every deal with a lead date is kept (used by the
    per-year tiles). With sequences, the member sequences of status and stage
    are added as status_sequence and stage_sequence.
    """
    rows = reportable_deals(inputs.rows).where(in_window(date_from, date_to))
    return enrich(rows, inputs.labels, rules, sequences)


# The same view in DuckDB SQL over the input tables, as a WITH list ending in
# `deal_view`; report SQL appends its own SELECT. Used to test the Spark jobs.
def _label_union() -> str:
    parts = []
    for d in DIMENSIONS:
        seq = d.sequence or "CAST(NULL AS INTEGER)"
        parts.append(
            f"SELECT batch_id, '{d.name}' AS dimension, {d.column} AS label, {seq} AS sequence, "
            f"{d.max_length} AS max_len FROM deal_rows"
        )
    return "\n    UNION ALL ".join(parts)


def _member_joins() -> str:
    out = []
    for d in DIMENSIONS:
        kind = "JOIN" if d.name in VIEW_REQUIRED else "LEFT JOIN"
        out.append(
            f"{kind} members m_{d.name} ON m_{d.name}.dimension = '{d.name}' "
            f"AND m_{d.name}.key = lower(rtrim(r.{d.column}, ' '))"
        )
    return "\n  ".join(out)


def _limits_sql() -> str:
    return " AND ".join(f"coalesce(length(r.{d.column}) <= {d.max_length}, true)" for d in DIMENSIONS)


def _in_list(values) -> str:
    return ", ".join("'" + v.lower() + "'" for v in values)


def deal_view_sql(where: str = "r.lead_acquisition_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'") -> str:
    """DuckDB WITH list defining deal_rows, members and deal_view (plus the two sequences)."""
    labels = ", ".join(f"m_{d.name}.label AS {d.view_column}" for d in DIMENSIONS)
    return f"""WITH firsts AS (
  SELECT batch_id, min(load_dts) AS load_dts FROM deal_extract GROUP BY batch_id
), deal_rows AS (
  SELECT e.* FROM deal_extract e JOIN firsts f ON e.batch_id = f.batch_id AND e.load_dts = f.load_dts
), labels AS (
    {_label_union()}
), seen AS (
  SELECT dimension, lower(rtrim(label, ' ')) AS key, batch_id, min(rtrim(label, ' ')) AS label, min(sequence) AS sequence
  FROM labels WHERE label IS NOT NULL AND length(label) <= max_len GROUP BY ALL
), first_seen AS (
  SELECT dimension, key, label, sequence FROM seen
  QUALIFY row_number() OVER (PARTITION BY dimension, key ORDER BY batch_id) = 1
), members AS (
  SELECT dimension, lower(rtrim(label, ' ')) AS key, label, sequence FROM warehouse_members
  UNION ALL
  SELECT f.dimension, f.key, f.label, f.sequence FROM first_seen f
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_members m WHERE m.dimension = f.dimension AND lower(rtrim(m.label, ' ')) = f.key)
), deal_view AS (
  SELECT r.batch_id, r.source_id, {labels},
    r.lead_acquisition_date, r.expected_close_date, r.actual_close_date, r.deal_value, r.probability_pct,
    coalesce(r.actual_close_date IS NOT NULL AND lower(rtrim(r.status_name, ' ')) IN ({_in_list(R.WON_STATUSES)}), false) AS is_won,
    coalesce(r.actual_close_date IS NOT NULL AND lower(rtrim(r.status_name, ' ')) IN ({_in_list(R.LOST_STATUSES)}), false) AS is_lost,
    r.actual_close_date IS NULL AS is_open,
    CAST(r.deal_value * r.probability_pct * 0.01 AS DECIMAL(27,6)) AS expected_value,
    CAST(datediff('day', r.lead_acquisition_date, r.actual_close_date) AS INTEGER) AS days_to_close,
    coalesce(r.actual_close_date > r.expected_close_date, false) AS is_late,
    CASE WHEN r.probability_pct BETWEEN 0 AND 25 THEN '0-25%' WHEN r.probability_pct BETWEEN 26 AND 50 THEN '26-50%'
         WHEN r.probability_pct BETWEEN 51 AND 75 THEN '51-75%' ELSE '76-100%' END AS probability_bucket,
    CASE WHEN r.probability_pct >= 75 THEN 'High Confidence' WHEN r.probability_pct >= 50 THEN 'Moderate' ELSE 'High Risk' END AS risk_level,
    m_status.sequence AS status_sequence, m_stage.sequence AS stage_sequence
  FROM deal_rows r
  {_member_joins()}
  WHERE {where} AND {_limits_sql()}
)
"""


def sql_pct(n: str, d: str) -> str:
    """DuckDB: 100 x n / d rounded half away from zero to 2 decimals (n, d non-negative integers)."""
    return (
        f"CAST(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST((20000 * ({n}) + ({d})) // (2 * ({d})) AS DECIMAL(20,0)) "
        f"* CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(10,2))"
    )


def sql_avg6(scaled_sum: str, count: str, scale: int, target: str) -> str:
    """DuckDB: exact mean to 6 decimals, half away from zero, of values summed as integers at `scale` decimals."""
    m = 10 ** (6 - scale)
    q = f"sign({scaled_sum}) * ((abs({scaled_sum}) * {2 * m} + ({count})) // (2 * ({count})))"
    return f"CAST(CASE WHEN ({count}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS {target})"


def sql_n(cond: str) -> str:
    return f"sum(CASE WHEN {cond} THEN 1 ELSE 0 END)"


DEAL_VIEW_SQL = deal_view_sql() + "SELECT " + ", ".join(VIEW_COLUMNS) + " FROM deal_view"
