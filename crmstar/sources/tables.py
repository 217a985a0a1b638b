"""Reading the input tables and the first step every deal job shares.

Input tables are Parquet files named after the table (`deal_extract.parquet`,
`warehouse_members.parquet`, ...) in one folder. Schemas are declared, not
inferred, so a changed extract fails loudly instead of drifting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEAL_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("load_dts", T.TimestampType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("org_size_label", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("lead_acquisition_date", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("status_name", T.StringType()),
        T.StructField("status_sequence", T.IntegerType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("stage_sequence", T.IntegerType()),
        T.StructField("deal_value", T.DecimalType(18, 2)),
        T.StructField("probability_pct", T.DecimalType(5, 2)),
        T.StructField("expected_close_date", T.DateType()),
        T.StructField("actual_close_date", T.DateType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# The fifteen business columns of a deal row, in extract order.
BUSINESS_COLUMNS = tuple(f.name for f in DEAL_EXTRACT_SCHEMA.fields[2:])

DEAL_FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
)

WAREHOUSE_MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("member_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("sequence", T.IntegerType()),
    ]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
    ]
)

SCHEMAS = {
    "deal_extract": DEAL_EXTRACT_SCHEMA,
    "deal_feed_text": DEAL_FEED_TEXT_SCHEMA,
    "warehouse_members": WAREHOUSE_MEMBERS_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_deal_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "deal_extract")


def read_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension members already loaded; repeated copies of a member count once."""
    return read_input(spark, tables_dir, "warehouse_members").distinct()


def first_deliveries(extract: DataFrame) -> DataFrame:
    """(batch_id, load_dts) of each batch's earliest delivery: one row per batch."""
    from pyspark.sql import functions as F

    return extract.groupBy("batch_id").agg(F.min("load_dts").alias("load_dts"))


def deal_rows(extract: DataFrame) -> DataFrame:
    """The rows of each batch's earliest delivery; later re-deliveries are ignored.

    Repeated lines inside that delivery stay, each a separate deal. The batch
    table is one row per batch, so the semi join is planned as a broadcast once
    adaptive execution has measured it, and falls back to a shuffle join (with
    skew splitting) if it were ever too large.
    """
    return extract.join(first_deliveries(extract), ["batch_id", "load_dts"], "left_semi")
