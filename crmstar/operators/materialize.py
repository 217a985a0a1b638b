"""Materialising small intermediate tables and joining them by their measured size.

Lookup tables here (batch deliveries, dimension members) are aggregates whose
size depends on the data, not on a constant. They are computed once, written to
the session's checkpoint folder (a shared path on a cluster, so a lost executor
costs nothing), counted, and broadcast only when the count is under a limit;
above it the join stays a shuffle join, which adaptive execution splits if a
key is skewed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table, in rows, that a join ships to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

WAREHOUSE_CONF = "crmstar.warehouse.dir"


def warehouse_base(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    Taken from the session setting `crmstar.warehouse.dir`; without it, a
    `crmstar` folder under Spark's own warehouse folder.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/crmstar"
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names; one under the warehouse base only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(warehouse_base(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df as Parquet under the checkpoint folder and continue from the written copy.

    One job computes and writes the rows (an RDD checkpoint would compute them
    twice); the copy lives in the shared checkpoint folder, so losing an
    executor later costs nothing, and the plan that reads it is a plain scan.
    """
    spark = df.sparkSession
    path = ensure_checkpoint_dir(spark).rstrip("/") + f"/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


class SizedTable:
    """A materialised lookup table with its exact row count."""

    def __init__(self, df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT):
        self.df = df
        self.rows = rows
        self.limit = limit

    @classmethod
    def of(cls, df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> "SizedTable":
        done = cut_lineage(df)
        return cls(done, done.count(), limit)  # a count of Parquet files reads only their footers

    @property
    def broadcastable(self) -> bool:
        return self.rows <= self.limit

    def for_join(self, df: DataFrame | None = None) -> DataFrame:
        """df (default: the table) with a broadcast hint if the table is small enough."""
        side = self.df if df is None else df
        return F.broadcast(side) if self.broadcastable else side


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh folder name under the warehouse base for one run's intermediate output."""
    return os.path.join(warehouse_base(spark), "_scratch", f"{kind}-{uuid.uuid4().hex}")
