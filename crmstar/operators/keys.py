"""Stable 64-bit deal keys.

A deal row keeps its source CRM id as deal_id when no other deal row carries
the same id. Rows without a source id, and rows sharing one (deals sent again,
repeated lines), get generated keys. These lie above 2^62: the batch's range, its id modulo 2^32, fills the
next 32 bits, the place among the range's generated keys the last 30. So a row's
key depends on its own batch and on which source ids are shared, not on which
batches are loaded together, earlier or later. Only batches whose ids differ by a
multiple of 2^32 share a range; they are numbered one after the other, so their keys
differ too. Places follow the rows' full
contents, so a rerun gives the same keys in any partitioning; rows identical in
every column are interchangeable and take their group's keys in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmstar.operators.indexing import with_position
from crmstar.operators.materialize import SizedTable
from crmstar.sources.tables import BUSINESS_COLUMNS

FIRST_GENERATED = 1 << 62  # source ids from here on are treated as shared
PLACE_BITS = 30  # generated keys that one range can have, as a power of two
RANGES = 1 << 62 - PLACE_BITS


def shared_source_ids(rows: DataFrame) -> DataFrame:
    """Source ids that can't serve as keys, one row each: carried by several deal rows, or too large."""
    carriers = rows.where(F.col("source_id").isNotNull()).groupBy("source_id").agg(F.count(F.lit(1)).alias("carriers"))
    return carriers.where((F.col("carriers") > 1) | (F.col("source_id") >= FIRST_GENERATED)).select("source_id")


def keepers_of_shared_ids(rows: DataFrame, among: DataFrame, arrivals: SizedTable) -> DataFrame:
    """Source ids shared among all deal rows, each with the batch that keeps it as key, or null.

    That is the first batch to arrive that has the id on a single deal row, if that is one of
    the rows to key. `arrivals` (batch_id, arrival) orders the batches.
    """
    counted = among.select("source_id", "batch_id", F.lit(1).alias("carrier"), F.lit(0).alias("keyed")).unionByName(
        rows.select("source_id", "batch_id", F.lit(0).alias("carrier"), F.lit(1).alias("keyed")))
    per_batch = counted.where(F.col("source_id").isNotNull()).groupBy("source_id", "batch_id").agg(
        F.sum("carrier").alias("carriers"), F.sum("keyed").alias("keyed"))
    single = F.when((F.col("carriers") == 1) & (F.col("keyed") == 1) & (F.col("source_id") < FIRST_GENERATED), F.struct("arrival", "batch_id"))
    ids = per_batch.join(arrivals.for_join(), "batch_id").groupBy("source_id").agg(F.sum("carriers").alias("carriers"), F.min(single).alias("first"))
    return ids.where((F.col("carriers") > 1) | (F.col("source_id") >= FIRST_GENERATED)).select("source_id", F.col("first.batch_id").alias("keeper"))


def assign_deal_keys(
    rows: DataFrame, among: DataFrame | None = None, taken: DataFrame | None = None, arrivals: SizedTable | None = None
) -> DataFrame:
    """rows with deal_id (never null, unique) and is_generated added.

    `among` holds all deal rows among which a source id must be unique, if rows
    are only some of them. `taken` (a deal_id column) lists keys in use: a row whose
    source id is one of them gets a generated key, and a batch whose range has generated
    keys already continues after the last one. Any batch id will do. With more than 2^30
    generated keys in one range the job fails.

    With `arrivals` (batch_id, arrival) the batches get their keys in that order, as if each
    came alone: the first with a source id keeps it (see keepers_of_shared_ids).

    Only the list of shared ids is aggregated over the rows, from that one column. It is
    broadcast if its counted size allows, so the other columns stay where they are.
    """
    among = rows if among is None else among
    if arrivals is None:
        shared = shared_source_ids(among).withColumn("keeper", F.lit(None).cast("bigint"))
    else:
        shared = keepers_of_shared_ids(rows, among, arrivals)
    if taken is not None:
        ids = rows.select("source_id").distinct()
        used_ids = ids.join(taken.select(F.col("deal_id").alias("source_id")), "source_id", "left_semi")
        both = shared.withColumn("in_use", F.lit(False)).unionByName(used_ids.withColumn("in_use", F.lit(True)), allowMissingColumns=True)
        shared = both.groupBy("source_id").agg(F.when(~F.max("in_use"), F.max("keeper")).alias("keeper"))
    listed = SizedTable.of(shared.withColumn("is_shared", F.lit(True)))
    known = rows.where(F.col("source_id").isNotNull()).join(listed.for_join(), "source_id", "left")
    keeps = F.col("is_shared").isNull() | F.col("keeper").eqNullSafe(F.col("batch_id"))
    own = known.where(keeps).drop("is_shared", "keeper")
    others = known.where(~keeps).drop("is_shared", "keeper").unionByName(rows.where(F.col("source_id").isNull()))

    others = others.withColumn("key_range", F.pmod("batch_id", F.lit(RANGES)))
    placed = with_position(others, ["key_range", "batch_id", *BUSINESS_COLUMNS], "place_overall")
    starts = placed.groupBy("key_range").agg(F.min("place_overall").alias("range_start"))
    if taken is None:
        starts = starts.withColumn("used", F.lit(0).cast("bigint"))
    else:
        used = taken.where(F.col("deal_id") >= FIRST_GENERATED).groupBy(
            F.shiftright(F.col("deal_id") - F.lit(FIRST_GENERATED), PLACE_BITS).alias("key_range")
        ).agg((F.max(F.col("deal_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))) + 1).alias("used"))
        starts = starts.join(used, "key_range", "left").fillna(0, ["used"])
    place = F.col("place_overall") - F.col("range_start") + F.col("used")
    key = F.lit(FIRST_GENERATED) + F.shiftleft(F.col("key_range"), PLACE_BITS) + place
    generated = placed.join(SizedTable.of(starts).for_join(), "key_range").withColumn(
        "deal_id", F.when(place < F.lit(1 << PLACE_BITS), key).otherwise(F.raise_error(F.lit("more generated deal keys than a batch can have")).cast("bigint"))
    )
    return own.select("*", F.col("source_id").alias("deal_id"), F.lit(False).alias("is_generated")).unionByName(
        generated.drop("place_overall", "range_start", "used", "key_range").withColumn("is_generated", F.lit(True)))


# The keys in DuckDB SQL over the input tables, used to test the job. Generated
# keys follow the ascending order of the row contents, nulls first, as Spark sorts them.
_RANGE_SQL = f"((batch_id % {RANGES} + {RANGES}) % {RANGES})"
_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in BUSINESS_COLUMNS)
KEYED_DEALS_SQL = f"""WITH firsts AS (
  SELECT batch_id, min(load_dts) AS load_dts FROM deal_extract GROUP BY batch_id
), deal_rows AS (
  SELECT e.* FROM deal_extract e JOIN firsts f ON e.batch_id = f.batch_id AND e.load_dts = f.load_dts
), shared AS (
  SELECT source_id FROM deal_rows WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1
), keyed AS (
  SELECT r.*, r.source_id AS deal_id, false AS is_generated FROM deal_rows r
  WHERE r.source_id IS NOT NULL AND r.source_id NOT IN (SELECT source_id FROM shared)
  UNION ALL
  SELECT r.*, {FIRST_GENERATED} + {_RANGE_SQL} * {1 << PLACE_BITS} + row_number() OVER (PARTITION BY {_RANGE_SQL} ORDER BY batch_id, {_ORDER_SQL}) - 1 AS deal_id,
    true AS is_generated
  FROM deal_rows r WHERE r.source_id IS NULL OR r.source_id IN (SELECT source_id FROM shared)
)
"""

ASSIGN_DEAL_KEYS_SQL = KEYED_DEALS_SQL + "SELECT batch_id, source_id, deal_id, is_generated FROM keyed"
