"""Dimension members: which labels exist, how they are spelled, and their keys.

A deal carries seven labels (org size, owner, product, status, stage, industry,
country). Two labels are the same member when they are equal after trailing
spaces are removed and the text is lower-cased; leading spaces count. Members
already in the warehouse keep their id and spelling. A label first seen in the
extract becomes a new member of the batch that first holds it, spelled as the
code-point smallest trailing-trimmed spelling in that batch, with the single
sequence seen there (status and stage only).

All label work runs as one pass over the deal rows: the seven labels are
unpivoted into (dimension, label) pairs and aggregated twice, first per batch
and then per member. Both aggregations combine map-side, so a label carried
by a third of all rows costs one partial-aggregate row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.functions.rules import LABEL_MAX_LENGTH, ORG_SIZE_MAX_LENGTH, label_key
from crmstar.operators.indexing import with_position
from crmstar.operators.materialize import SizedTable, cut_lineage, scratch_path


@dataclass(frozen=True)
class Dimension:
    name: str  # dimension name in the member table
    column: str  # label column of a deal row
    max_length: int  # longest label the dimension accepts
    sequence: str | None  # funnel-order column of a deal row, if any
    view_column: str  # column name of the label in the deal view
    required: bool  # a deal without this label is not loaded


DIMENSIONS = (
    Dimension("org_size", "org_size_label", ORG_SIZE_MAX_LENGTH, None, "org_size_label", True),
    Dimension("owner", "owner_name", LABEL_MAX_LENGTH, None, "sales_agent", True),
    Dimension("product", "product_name", LABEL_MAX_LENGTH, None, "product", True),
    Dimension("status", "status_name", LABEL_MAX_LENGTH, "status_sequence", "status", False),
    Dimension("stage", "stage_name", LABEL_MAX_LENGTH, "stage_sequence", "stage", True),
    Dimension("industry", "industry", LABEL_MAX_LENGTH, None, "industry", False),
    Dimension("country", "country", LABEL_MAX_LENGTH, None, "country", False),
)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType(), False),
        T.StructField("member_id", T.IntegerType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("sequence", T.IntegerType(), True),
        T.StructField("is_new", T.BooleanType(), False),
    ]
)


def labels_within_limits(dims: tuple[Dimension, ...] = DIMENSIONS) -> Column:
    """Every label of the row is null or within its dimension's length limit."""
    cond = F.lit(True)
    for d in dims:
        cond = cond & F.coalesce(F.length(F.col(d.column)) <= d.max_length, F.lit(True))
    return cond


def label_observations(
    rows: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS, apply_limits: bool = True
) -> DataFrame:
    """Unpivot deal rows into (batch_id, dimension, label, key, sequence), one per usable label.

    Null labels are left out, and with apply_limits labels over their length limit too.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(d.name).alias("dimension"),
                F.col(d.column).alias("label"),
                (F.col(d.sequence) if d.sequence else F.lit(None).cast("int")).alias("sequence"),
                F.lit(d.max_length).alias("max_length"),
            )
            for d in dims
        ]
    )
    return (
        rows.select("batch_id", F.inline(pairs))
        .where(
            F.col("label").isNotNull()
            & (F.length("label") <= F.col("max_length") if apply_limits else F.lit(True))
        )
        .select("batch_id", "dimension", "label", label_key("label").alias("key"), "sequence")
    )


def existing_members(members: DataFrame) -> DataFrame:
    """Warehouse members with their matching key."""
    return members.select(
        "dimension", "member_id", "label", "sequence", label_key("label").alias("key")
    )


DELIVERY_MARKER = ""  # dimension value of the one observation every extract row contributes


def delivery_spellings(extract: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """Rows per (batch_id, load_dts, dimension, label, sequence) over every delivery of the extract.

    Each extract row also contributes one observation with an empty dimension
    and a null label, so every delivery appears even if all its labels are
    null. The result is small (distinct spellings per delivery) and is
    computed with one pass over the extract, aggregated map-side.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(d.name).alias("dimension"),
                F.col(d.column).alias("label"),
                (F.col(d.sequence) if d.sequence else F.lit(None).cast("int")).alias("sequence"),
                F.lit(d.max_length).alias("max_length"),
            )
            for d in dims
        ],
        F.struct(
            F.lit(DELIVERY_MARKER).alias("dimension"),
            F.lit(None).cast("string").alias("label"),
            F.lit(None).cast("int").alias("sequence"),
            F.lit(0).alias("max_length"),
        ),
    )
    usable = (F.col("dimension") == DELIVERY_MARKER) | (
        F.col("label").isNotNull() & (F.length("label") <= F.col("max_length"))
    )
    return (
        extract.select("batch_id", "load_dts", F.inline(pairs))
        .where(usable)
        .groupBy("batch_id", "load_dts", "dimension", "label", "sequence")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def member_candidates(rows: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """One row per (dimension, key) seen in the deal rows, described by its first batch.

    Columns: dimension, key, first_batch_id, label (smallest trimmed spelling in
    that batch), seq_min, seq_max, seq_has_null (sequences seen in that batch),
    rows (deal rows carrying it anywhere).
    """
    # Distinct spellings first: a hash aggregate on (batch, dimension, label,
    # sequence) shrinks millions of label occurrences to a few per batch before
    # the string minimum, which Spark computes with a sort-based aggregate.
    spellings = (
        label_observations(rows, dims)
        .groupBy("batch_id", "dimension", "label", "sequence")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return candidates_from_spellings(spellings)


def candidates_from_spellings(spellings: DataFrame) -> DataFrame:
    """member_candidates from counted spellings (batch_id, dimension, label, sequence, rows)."""
    per_batch = spellings.withColumn("key", label_key("label")).groupBy("dimension", "key", "batch_id").agg(
        F.min(F.rtrim("label")).alias("label"),
        F.min("sequence").alias("seq_min"),
        F.max("sequence").alias("seq_max"),
        F.max(F.col("sequence").isNull()).alias("seq_has_null"),
        F.sum("rows").alias("rows"),
    )
    first = F.min(F.struct("batch_id", "label", "seq_min", "seq_max", "seq_has_null"))
    return (
        per_batch.groupBy("dimension", "key")
        .agg(first.alias("f"), F.sum("rows").alias("rows"))
        .select(
            "dimension",
            "key",
            F.col("f.batch_id").alias("first_batch_id"),
            F.col("f.label").alias("label"),
            F.col("f.seq_min").alias("seq_min"),
            F.col("f.seq_max").alias("seq_max"),
            F.col("f.seq_has_null").alias("seq_has_null"),
            "rows",
        )
    )


def sequence_conflict() -> Column:
    """Two different sequences in the first batch, null counting as one value."""
    return F.coalesce(F.col("seq_min") != F.col("seq_max"), F.lit(False)) | (
        F.col("seq_has_null") & F.col("seq_min").isNotNull()
    )


def member_labels(rows: DataFrame, members: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """Every member the deal rows need, without ids: dimension, key, label, sequence, is_new.

    Existing members keep their spelling and sequence; new ones take them from
    their first batch. Lazy: nothing runs until the result is used.
    """
    return labels_from_candidates(member_candidates(rows, dims), members, dims)


def labels_from_candidates(candidates: DataFrame, members: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """member_labels from member candidates and the existing members."""
    names = [d.name for d in dims]
    old = existing_members(members).where(F.col("dimension").isin(names))
    new = candidates.join(old.select("dimension", "key"), ["dimension", "key"], "left_anti")
    return old.select(
        "dimension",
        "key",
        "label",
        "sequence",
        F.lit(False).alias("is_new"),
        F.lit(None).cast("bigint").alias("first_batch_id"),
        F.lit(None).cast("bigint").alias("rows"),
    ).unionByName(
        new.select(
            "dimension",
            "key",
            "label",
            F.col("seq_min").alias("sequence"),
            F.lit(True).alias("is_new"),
            "first_batch_id",
            F.col("rows").cast("bigint").alias("rows"),
        )
    )


def sequence_conflicts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """New status and stage members whose first batch carries two sequences."""
    ordered = tuple(d for d in DIMENSIONS if d.sequence)
    old = existing_members(members).select("dimension", "key")
    return (
        member_candidates(rows, ordered)
        .join(old, ["dimension", "key"], "left_anti")
        .where(sequence_conflict())
        .select("dimension", "label", "first_batch_id", "seq_min", "seq_max", "seq_has_null")
    )


class SequenceConflictError(ValueError):
    """New status or stage labels arrive with more than one sequence."""


def check_no_sequence_conflicts(rows: DataFrame, members: DataFrame) -> None:
    """Fail, listing the conflicts, if any new status or stage label has two sequences."""
    raise_on_conflicts(sequence_conflicts(rows, members))


def raise_on_conflicts(conflicts: DataFrame) -> None:
    """Raise SequenceConflictError if there are conflicts; all are in the table that it names, the first in its text."""
    path = scratch_path(conflicts.sparkSession, "sequence-conflicts")
    conflicts.write.parquet(path)
    found = conflicts.sparkSession.read.parquet(path).orderBy("dimension", "label").limit(10).collect()
    if found:
        listing = "; ".join(
            f"{r.dimension} {r.label!r} in batch {r.first_batch_id}: sequences "
            f"{r.seq_min}..{r.seq_max}{' and null' if r.seq_has_null else ''}"
            for r in found
        )
        raise SequenceConflictError(f"sequence conflicts block the dimension load; all are in {path}: {listing}")


def upsert_dimensions(
    rows: DataFrame, members: DataFrame, check: bool = True, candidates: DataFrame | None = None
) -> DataFrame:
    """All seven dimensions after adding the labels first seen in the deal rows.

    Existing members return unchanged with is_new false. New members get ids
    consecutive from their dimension's current maximum plus one, ordered by
    first batch (or its arrival, if the candidates have that column) and then label, so
    reruns give the same ids. Raises
    SequenceConflictError before anything is written if a new status or stage
    label carries two sequences in its first batch. The candidates for new
    members are computed once (one pass over the deal rows, or given as
    `candidates`, see member_candidates) and written out; the conflict check
    and the numbering both read that small table.
    """
    existing = existing_members(members).select("dimension", "key")
    if candidates is None:
        candidates = member_candidates(rows)
    candidates = cut_lineage(candidates.join(existing, ["dimension", "key"], "left_anti"))
    if check:
        conflicts = candidates.where(F.col("dimension").isin([d.name for d in DIMENSIONS if d.sequence]))
        raise_on_conflicts(conflicts.where(sequence_conflict()))
    old = members.select("dimension", "member_id", "label", "sequence", F.lit(False).alias("is_new"))
    top = {r[0]: r[1] for r in members.groupBy("dimension").agg(F.max("member_id")).collect()}
    first = F.col("arrival" if "arrival" in candidates.columns else "first_batch_id")
    new = candidates.select("dimension", "label", F.col("seq_min").alias("sequence"), "first_batch_id", first.alias("first_seen"))
    placed = with_position(new, ["dimension", "first_seen", "label"], "position")
    firsts = {r[0]: r[1] for r in placed.groupBy("dimension").agg(F.min("position")).collect()}
    base = F.create_map(
        *[x for d in DIMENSIONS for x in (F.lit(d.name), F.lit(int(top.get(d.name) or 0) + 1 - int(firsts.get(d.name, 0))))]
    )
    new_ids = placed.select(
        "dimension",
        (base[F.col("dimension")] + F.col("position")).cast("int").alias("member_id"),
        "label",
        F.col("sequence").cast("int").alias("sequence"),
        F.lit(True).alias("is_new"),
        "first_batch_id",
    )
    return old.withColumn("first_batch_id", F.lit(None).cast("bigint")).unionByName(new_ids)


def member_lookup(members_with_ids: DataFrame, dim: Dimension, prefix: str) -> DataFrame:
    """One dimension's members keyed for a join: <prefix>_key, _id, _label, _sequence."""
    return members_with_ids.where(F.col("dimension") == dim.name).select(
        label_key("label").alias(f"{prefix}_key"),
        F.col("member_id").alias(f"{prefix}_id") if "member_id" in members_with_ids.columns else F.lit(None).cast("int").alias(f"{prefix}_id"),
        F.col("label").alias(f"{prefix}_label"),
        F.col("sequence").alias(f"{prefix}_sequence"),
    )


def attach_members(
    rows: DataFrame,
    members: SizedTable,
    dims: tuple[Dimension, ...] = DIMENSIONS,
) -> DataFrame:
    """Add <dim>_id, <dim>_label and <dim>_sequence for each dimension by label key.

    Left joins: a row whose label is null or unknown gets nulls. The member
    table is broadcast when its measured size allows.
    """
    out = rows
    for d in dims:
        prefix = f"_{d.name}"
        lookup = members.for_join(member_lookup(members.df, d, prefix))
        out = out.withColumn(f"{prefix}_key", label_key(d.column)).join(lookup, f"{prefix}_key", "left").drop(f"{prefix}_key")
    return out


def sequence_conflicts_over_lines(staged: DataFrame, members: DataFrame) -> DataFrame:
    """Status and stage labels new to the warehouse seen with two or more sequences.

    Over all the given lines, null counting as a sequence value. Columns:
    dimension, label (smallest trimmed spelling), sequences (distinct non-null,
    ascending), has_null_sequence, lines.
    """
    ordered = tuple(d for d in DIMENSIONS if d.sequence)
    obs = label_observations(staged.withColumn("batch_id", F.lit(0).cast("bigint")), ordered, apply_limits=False)
    old = existing_members(members).select("dimension", "key")
    per = (
        obs.join(old, ["dimension", "key"], "left_anti")
        .groupBy("dimension", "key")
        .agg(
            F.min(F.rtrim("label")).alias("label"),
            F.array_sort(F.collect_set("sequence")).alias("sequences"),
            F.max(F.col("sequence").isNull()).alias("has_null_sequence"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    distinct_values = F.size("sequences") + F.col("has_null_sequence").cast("int")
    return per.where(distinct_values >= 2).select("dimension", "label", "sequences", "has_null_sequence", "lines")


# The upsert in DuckDB SQL over the input tables, used to test the job.
def _upsert_sql() -> str:
    union = "\n    UNION ALL ".join(
        f"SELECT batch_id, '{d.name}' AS dimension, {d.column} AS label, "
        f"{d.sequence or 'CAST(NULL AS INTEGER)'} AS sequence, {d.max_length} AS max_len FROM deal_rows"
        for d in DIMENSIONS
    )
    return f"""WITH firsts AS (
  SELECT batch_id, min(load_dts) AS load_dts FROM deal_extract GROUP BY batch_id
), deal_rows AS (
  SELECT e.* FROM deal_extract e JOIN firsts f ON e.batch_id = f.batch_id AND e.load_dts = f.load_dts
), labels AS (
    {union}
), seen AS (
  SELECT dimension, lower(rtrim(label, ' ')) AS key, batch_id, min(rtrim(label, ' ')) AS label, min(sequence) AS sequence
  FROM labels WHERE label IS NOT NULL AND length(label) <= max_len GROUP BY ALL
), first_seen AS (
  SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY dimension, key ORDER BY batch_id) = 1
), new AS (
  SELECT f.* FROM first_seen f
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_members m WHERE m.dimension = f.dimension AND lower(rtrim(m.label, ' ')) = f.key)
), top AS (
  SELECT dimension, max(member_id) AS top FROM warehouse_members GROUP BY dimension
)
SELECT dimension, member_id, label, sequence, false AS is_new FROM warehouse_members
UNION ALL
SELECT n.dimension,
  CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY n.dimension ORDER BY n.batch_id, n.label) AS INTEGER),
  n.label, n.sequence, true
FROM new n LEFT JOIN top t ON t.dimension = n.dimension"""


UPSERT_DIMENSIONS_SQL = _upsert_sql()
