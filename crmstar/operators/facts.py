"""The three fact tables of the star schema.

`loaded_deals` swaps each keyed deal row's labels for member ids in one pass
(seven broadcast lookups, no shuffle of deal rows); the three facts are
projections of it, so they always agree with each other.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.functions import rules as R
from crmstar.operators.dimensions import DIMENSIONS, attach_members, labels_within_limits
from crmstar.operators.materialize import SizedTable

FACT_DEAL_COLUMNS = (
    "deal_id",
    "source_id",
    "batch_id",
    "org_size_id",
    "owner_id",
    "product_id",
    "stage_id",
    "status_id",
    "industry_id",
    "country_id",
    "lead_acquisition_date",
    "expected_close_date",
    "actual_close_date",
    "deal_value",
    "probability_pct",
    "created_at",
)
FACT_STATUS_COLUMNS = ("deal_id", "source_id", "status_id", "status_sequence", "is_won", "is_lost", "is_open")
FACT_FORECAST_COLUMNS = ("deal_id", "source_id", "expected_value", "risk_level", "probability_bucket", "is_late")


def load_time() -> datetime:
    """One UTC timestamp in whole seconds for a load run."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def loadable(rows: DataFrame) -> DataFrame:
    """Rows the load keeps: the four required labels present, all seven within limits."""
    cond = labels_within_limits()
    for d in DIMENSIONS:
        if d.required:
            cond = cond & F.col(d.column).isNotNull()
    return rows.where(cond)


def loaded_deals(keyed: DataFrame, dimensions: SizedTable, created_at: datetime | None = None) -> DataFrame:
    """Keyed deal rows the load keeps, with member ids and every fact column."""
    at = created_at or load_time()
    joined = attach_members(loadable(keyed), dimensions)
    ids = [F.col(f"_{d.name}_id").cast("int").alias(f"{d.name}_id") for d in DIMENSIONS]
    return joined.select(
        "deal_id",
        "source_id",
        "batch_id",
        *ids,
        "lead_acquisition_date",
        "expected_close_date",
        "actual_close_date",
        "deal_value",
        "probability_pct",
        F.lit(at).cast(T.TimestampType()).alias("created_at"),
        "status_name",
        "status_sequence",
    )


def fact_deal(loaded: DataFrame) -> DataFrame:
    return loaded.select(*FACT_DEAL_COLUMNS)


def fact_deal_status(loaded: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Status key, the row's own sequence and the outcome flags, for deals with a status."""
    return loaded.where(F.col("status_id").isNotNull()).select(
        "deal_id",
        "source_id",
        "status_id",
        "status_sequence",
        R.is_won("status_name", "actual_close_date", rules).alias("is_won"),
        R.is_lost("status_name", "actual_close_date", rules).alias("is_lost"),
        R.is_open("actual_close_date").alias("is_open"),
        *(["batch_id"] if "batch_id" in loaded.columns else []),
    )


def fact_deal_forecast(loaded: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Expected value in cents, risk level, probability bucket and lateness, per deal."""
    return loaded.select(
        "deal_id",
        "source_id",
        R.stored_expected_value("deal_value", "probability_pct").alias("expected_value"),
        R.risk_level("probability_pct", rules).alias("risk_level"),
        R.probability_bucket("probability_pct").alias("probability_bucket"),
        R.is_late("actual_close_date", "expected_close_date").alias("is_late"),
        "batch_id",
    )


# The facts in DuckDB SQL over the input tables, used to test the jobs.
def _loaded_sql() -> str:
    from crmstar.operators.dimensions import UPSERT_DIMENSIONS_SQL
    from crmstar.operators.keys import KEYED_DEALS_SQL

    required = " AND ".join(f"k.{d.column} IS NOT NULL" for d in DIMENSIONS if d.required)
    limits = " AND ".join(f"coalesce(length(k.{d.column}) <= {d.max_length}, true)" for d in DIMENSIONS)
    joins = "\n  ".join(
        f"LEFT JOIN dims m_{d.name} ON m_{d.name}.dimension = '{d.name}' AND lower(rtrim(m_{d.name}.label, ' ')) = lower(rtrim(k.{d.column}, ' '))"
        for d in DIMENSIONS
    )
    ids = ", ".join(f"m_{d.name}.member_id AS {d.name}_id" for d in DIMENSIONS)
    return KEYED_DEALS_SQL + f""", dims AS (
{UPSERT_DIMENSIONS_SQL}
), loaded AS (
  SELECT k.*, {ids} FROM keyed k
  {joins}
  WHERE {required} AND {limits}
)
"""


_WON = "lower(rtrim(status_name, ' ')) IN ('closed won', 'won', 'closed deal')"
_LOST = "lower(rtrim(status_name, ' ')) IN ('closed lost', 'lost', 'churned customer')"
BUILD_FACT_DEAL_STATUS_SQL = _loaded_sql() + f"""SELECT deal_id, source_id, status_id, status_sequence,
  coalesce(actual_close_date IS NOT NULL AND {_WON}, false) AS is_won,
  coalesce(actual_close_date IS NOT NULL AND {_LOST}, false) AS is_lost,
  actual_close_date IS NULL AS is_open
FROM loaded WHERE status_id IS NOT NULL"""

BUILD_FACT_DEAL_FORECAST_SQL = _loaded_sql() + """SELECT deal_id, source_id,
  CAST(deal_value * probability_pct * 0.01 AS DECIMAL(18,2)) AS expected_value,
  CASE WHEN probability_pct >= 75 THEN 'High Confidence' WHEN probability_pct >= 50 THEN 'Moderate' ELSE 'High Risk' END AS risk_level,
  CASE WHEN probability_pct BETWEEN 0 AND 25 THEN '0-25%' WHEN probability_pct BETWEEN 26 AND 50 THEN '26-50%'
       WHEN probability_pct BETWEEN 51 AND 75 THEN '51-75%' ELSE '76-100%' END AS probability_bucket,
  coalesce(actual_close_date > expected_close_date, false) AS is_late
FROM loaded"""

MATCH_BACK_COUNTS_SQL = _loaded_sql() + """, staged AS (
  SELECT lower(rtrim(owner_name, ' ')) AS o, lower(rtrim(product_name, ' ')) AS p, lead_acquisition_date AS l,
    coalesce(expected_close_date, DATE '1900-01-01') AS e, coalesce(actual_close_date, DATE '1900-01-01') AS a,
    coalesce(deal_value, 0) AS v, coalesce(probability_pct, 0) AS q, count(*) AS n
  FROM deal_rows WHERE status_name IS NOT NULL AND lead_acquisition_date IS NOT NULL GROUP BY ALL
)
SELECT f.deal_id, f.source_id, coalesce(s.n, 0) AS matches FROM loaded f LEFT JOIN staged s
  ON s.o = lower(rtrim(f.owner_name, ' ')) AND s.p = lower(rtrim(f.product_name, ' ')) AND s.l = f.lead_acquisition_date
 AND s.e = coalesce(f.expected_close_date, DATE '1900-01-01') AND s.a = coalesce(f.actual_close_date, DATE '1900-01-01')
 AND s.v = coalesce(f.deal_value, 0) AND s.q = coalesce(f.probability_pct, 0)"""
