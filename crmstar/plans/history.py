"""What changed from one extract batch to the next: funnel positions of members, and versions of deals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmstar.functions.rules import label_key
from crmstar.operators.dimensions import DIMENSIONS
from crmstar.operators.keys import shared_source_ids
from crmstar.operators.materialize import SizedTable, cut_lineage
from crmstar.plans.inputs import DealInputs
from crmstar.sources.tables import BUSINESS_COLUMNS

CONTENT = tuple(c for c in BUSINESS_COLUMNS if c != "source_id")
_LABELS = {d.column for d in DIMENSIONS}


def dimension_sequence_history(inputs: DealInputs) -> DataFrame:
    """Per batch, the sequence numbers that each status and stage member came with, and whether the usual one changed.

    Works on counted spellings, a few rows per batch, not on deals.
    """
    first = inputs.spellings.join(inputs.deliveries.for_join(), ["batch_id", "load_dts"], "left_semi")
    member = ["dimension", "key"]
    counted = first.where(F.col("dimension").isin([d.name for d in DIMENSIONS if d.sequence])).groupBy(
        "dimension", label_key("label").alias("key"), "batch_id", "sequence").agg(F.sum("rows").alias("rows"))
    earliest = F.min("batch_id").over(Window.partitionBy(*member, "sequence"))
    counted = counted.withColumn("is_first", earliest == F.col("batch_id"))
    known = F.col("sequence").isNotNull()
    per = counted.groupBy(*member, "batch_id").agg(
        F.sum("rows").alias("rows"),
        F.array_sort(F.collect_list("sequence")).alias("sequences"),
        F.array_sort(F.collect_list(F.when(F.col("is_first"), F.col("sequence")))).alias("first_seen"),
        F.max(F.when(known, F.struct("rows", (-F.col("sequence")).alias("low")))).alias("usual"),
    ).withColumn("usual_sequence", -F.col("usual.low"))
    before = F.last("usual_sequence", ignorenulls=True).over(Window.partitionBy(*member).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    per = per.withColumn("changed", F.coalesce(F.col("usual_sequence") != before, F.lit(False)))
    labels = inputs.labels.for_join(inputs.labels.df.select(*member, "label"))
    return per.join(labels, member).select("dimension", "label", "batch_id", "rows", "sequences", "first_seen", "usual_sequence", "changed")


def deal_versions(inputs: DealInputs) -> tuple[DataFrame, DataFrame]:
    """(the versions of every deal, the contents set aside because a batch holds several for one deal).

    Rows are reduced to one per deal and batch by aggregation before any
    window, so a source id that many rows share stays cheap. A row that shares its
    source id with no other is a deal with one version and isn't shuffled.
    """
    content = [(label_key(c) if c in _LABELS else F.col(c)).alias(c) for c in CONTENT]
    rows = inputs.rows.select("source_id", "batch_id", *content)
    shared = SizedTable.of(shared_source_ids(inputs.rows).withColumn("is_shared", F.lit(True)))
    marked = rows.join(shared.for_join(), "source_id", "left")
    distinct = marked.where("is_shared").drop("is_shared").distinct()
    per_batch = cut_lineage(distinct.groupBy("source_id", "batch_id").agg(F.count("*").alias("contents"), F.min(F.struct(*CONTENT)).alias("content")))
    aside = distinct.join(per_batch.where("contents > 1").select("source_id", "batch_id"), ["source_id", "batch_id"], "left_semi")

    in_order = Window.partitionBy("source_id").orderBy("batch_id")
    stages = per_batch.where("contents = 1").withColumn("before", F.lag("content").over(in_order))
    differs = [F.when(~F.col(f"content.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CONTENT]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    starts = stages.withColumn("changed", changed).where("before IS NULL OR size(changed) > 0")
    versions = starts.select(
        "source_id", F.row_number().over(in_order).alias("version"), F.col("batch_id").alias("from_batch_id"),
        F.lead("batch_id").over(in_order).alias("to_batch_id"), "changed", "content")
    alone = marked.where("is_shared IS NULL").select(
        "source_id", F.lit(1).alias("version"), F.col("batch_id").alias("from_batch_id"), F.lit(None).cast("bigint").alias("to_batch_id"),
        F.array().cast("array<string>").alias("changed"), F.struct(*CONTENT).alias("content"))
    return versions.unionByName(alone), aside


def build_deal_history(inputs: DealInputs, root: str) -> DataFrame:
    """Write every deal's versions to root/deal_history, contradictory contents to root/contradictions; return the history."""
    versions, aside = deal_versions(inputs)
    out = versions.withColumn("is_current", F.col("to_batch_id").isNull())
    for d in (d for d in DIMENSIONS if d.sequence):
        names = inputs.labels.df.where(F.col("dimension") == d.name).select(F.col("key").alias(f"{d.name}_key"), F.col("label").alias(d.name))
        out = out.withColumn(f"{d.name}_key", F.col(f"content.{d.column}")).join(inputs.labels.for_join(names), f"{d.name}_key", "left")
    history = out.select(
        "source_id", "version", "from_batch_id", "to_batch_id", "is_current", "changed", "status", "stage",
        "content.deal_value", "content.probability_pct", "content.actual_close_date")
    aside.write.mode("errorifexists").parquet(os.path.join(root, "contradictions"))
    history.write.mode("errorifexists").parquet(os.path.join(root, "deal_history"))
    return inputs.spark.read.parquet(os.path.join(root, "deal_history"))
