"""The reporting job: load, form the deal view from the star schema, write the reports.

The view here is the classic star join: the deal fact (committed batches, lead
dates in the window, status present) joined to the seven dimensions by id.
Dimensions are broadcast when their measured size allows, so the deal fact is
scanned once with no shuffle; the outcome flags come from the status label,
exactly as the status fact stores them. The view is written once to the
checkpoint folder and all six reports read that copy.

Exports for the BI tool are versioned: each table is written to a new
`<table>/version=<run>` folder, and a manifest row per table, appended only
after the folder is complete, names the version readers should use.
"""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.functions import rules as R
from crmstar.operators.dimensions import DIMENSIONS
from crmstar.operators.facts import FACT_DEAL_COLUMNS, FACT_FORECAST_COLUMNS, FACT_STATUS_COLUMNS
from crmstar.operators.materialize import SizedTable, cut_lineage
from crmstar.plans.load import Warehouse
from crmstar.plans.reports import VALIDATION_REPORTS
from crmstar.plans.view import VIEW_COLUMNS


def warehouse_view(
    warehouse: Warehouse,
    date_from: date = R.REPORT_FROM,
    date_to: date = R.REPORT_TO,
    rules: R.Rules = R.DEFAULT_RULES,
) -> DataFrame:
    """The enriched deal view read from the loaded star schema."""
    dims = SizedTable.of(warehouse.dimensions().select("dimension", "member_id", "label"))
    deals = warehouse.fact("fact_deal").where(
        F.col("lead_acquisition_date").between(F.lit(date_from), F.lit(date_to)) & F.col("status_id").isNotNull()
    )
    out = deals
    for d in DIMENSIONS:
        lookup = dims.for_join(
            dims.df.where(F.col("dimension") == d.name).select(
                F.col("member_id").alias(f"{d.name}_id"), F.col("label").alias(d.view_column)
            )
        )
        out = out.join(lookup, f"{d.name}_id", "left")
    return out.select(
        "batch_id",
        "source_id",
        *[d.view_column for d in DIMENSIONS],
        "lead_acquisition_date",
        "expected_close_date",
        "actual_close_date",
        "deal_value",
        "probability_pct",
        R.is_won("status", "actual_close_date", rules).alias("is_won"),
        R.is_lost("status", "actual_close_date", rules).alias("is_lost"),
        R.is_open("actual_close_date").alias("is_open"),
        R.expected_value("deal_value", "probability_pct").alias("expected_value"),
        R.days_to_close("lead_acquisition_date", "actual_close_date").alias("days_to_close"),
        R.is_late("actual_close_date", "expected_close_date").alias("is_late"),
        R.probability_bucket("probability_pct").alias("probability_bucket"),
        R.risk_level("probability_pct", rules).alias("risk_level"),
    ).select(*VIEW_COLUMNS)


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def new_version() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], version: str) -> DataFrame:
    """Write each table to <root>/<name>/version=<version>, then record them in the manifest.

    Returns (table_name, rows). A table becomes current only when its manifest
    row is appended, after its folder is complete.
    """
    written = []
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(root, name, f"version={version}"))
        rows = spark.read.parquet(os.path.join(root, name, f"version={version}")).count()
        written.append((name, version, rows, datetime.now(timezone.utc).replace(microsecond=0)))
    manifest = spark.createDataFrame(written, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").parquet(os.path.join(root, "_manifest"))
    return manifest.select("table_name", "rows")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    manifest = spark.read.parquet(os.path.join(root, "_manifest")).where(F.col("table_name") == name)
    version = manifest.agg(F.max_by("version", "written_at")).first()[0]
    if version is None:
        raise FileNotFoundError(f"table {name!r} was never published under {root}")
    return spark.read.parquet(os.path.join(root, name, f"version={version}"))


def report_tables(view: DataFrame) -> dict[str, DataFrame]:
    """The six validation reports over one (materialised) view."""
    return {name: fn(view) for name, fn in VALIDATION_REPORTS.items()}


# The grouping columns of each report; all its other columns are figures.
REPORT_GROUPS = {
    "kpi_summary": (),
    "closed_by_product": ("product",),
    "actual_vs_expected_by_month": ("month_start",),
    "probability_buckets": ("probability_bucket",),
    "closed_by_agent_product": ("sales_agent", "product"),
    "agent_scorecard": ("sales_agent",),
}
FIGURE = "decimal(38,6)"


def report_figures(reports: dict[str, DataFrame]) -> DataFrame:
    """Reports of different shape as one long table: report, group_1, group_2, measure, value."""
    out = None
    for name, df in reports.items():
        groups = [F.col(c).cast("string") for c in REPORT_GROUPS[name]] + [F.lit(None).cast("string")] * 2
        figures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast(FIGURE).alias("value")) for c in df.columns if c not in REPORT_GROUPS[name]]
        part = df.select(F.lit(name).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"), F.inline(F.array(*figures)))
        out = part if out is None else out.unionByName(part)
    return out


def compare_releases(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Every figure that differs between two releases of the reports, with both values and their difference.

    A group that one release lacks has null values there. Null equals null only.
    """
    sides = report_figures(earlier).withColumn("is_later", F.lit(False)).unionByName(report_figures(later).withColumn("is_later", F.lit(True)))
    both = sides.groupBy("report", "group_1", "group_2", "measure").agg(
        F.max(F.when(~F.col("is_later"), F.col("value"))).alias("earlier_value"), F.max(F.when(F.col("is_later"), F.col("value"))).alias("later_value"))
    changed = both.where(~F.col("earlier_value").eqNullSafe(F.col("later_value")))
    return changed.withColumn("difference", (F.col("later_value") - F.col("earlier_value")).cast(FIGURE))


def read_release(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    """The six reports as published in one version."""
    return {name: spark.read.parquet(os.path.join(root, name, f"version={version}")) for name in REPORT_GROUPS}


def refresh_reports(warehouse: Warehouse, reports_root: str) -> DataFrame:
    """Form the 2024 view from the loaded warehouse and publish the six reports: (report, rows)."""
    view = cut_lineage(warehouse_view(warehouse))
    published = publish(warehouse.spark, reports_root, report_tables(view), new_version())
    return published.select(F.col("table_name").alias("report"), "rows")


def model_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Dimensions, facts and the six reports, as the BI tool imports them."""
    dims = warehouse.dimensions()
    tables: dict[str, DataFrame] = {}
    for d in DIMENSIONS:
        tables[f"dim_{d.name}"] = dims.where(F.col("dimension") == d.name).select(
            "dimension", "member_id", "label", "sequence", "is_new"
        )
    tables["fact_deal"] = warehouse.fact("fact_deal").select(*FACT_DEAL_COLUMNS)
    tables["fact_deal_status"] = warehouse.fact("fact_deal_status").select(*FACT_STATUS_COLUMNS)
    tables["fact_deal_forecast"] = warehouse.fact("fact_deal_forecast").select(*FACT_FORECAST_COLUMNS)
    view = cut_lineage(warehouse_view(warehouse))
    tables.update(report_tables(view))
    return tables


def export_bi_model(warehouse: Warehouse, export_root: str) -> DataFrame:
    """Publish the star schema and the six reports, one folder per table: (table_name, rows)."""
    return publish(warehouse.spark, export_root, model_tables(warehouse), new_version())
