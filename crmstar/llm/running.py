"""Running totals over ordered rows of a group, however many rows the group has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def running(rows: DataFrame, group: str, place: Column, values: list[str], total, join) -> DataFrame:
    """rows with each of the values replaced by its total over the group's rows up to this one, in order of place.

    `total` is the aggregate function and `join` adds two totals. A group is cut
    into blocks of places, each summed by itself; only one total per block passes
    from one block to the next. Places are whole numbers, one row each.
    """
    rows = rows.withColumn("place_in_group", place).withColumn("block", F.floor(F.col("place_in_group") / BLOCK))
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "block").agg(*[total(v).alias(v) for v in values])
    before = blocks.select(group, "block", F.count("*").over(earlier).alias("earlier"), *[total(v).over(earlier).alias(f"{v}_before") for v in values])
    within = Window.partitionBy(group, "block").orderBy("place_in_group").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.select(*[c for c in rows.columns if c not in values], *[total(v).over(within).alias(v) for v in values])
    both = inside.join(before.where("earlier > 0").drop("earlier"), [group, "block"], "left")
    sums = [F.when(F.col(f"{v}_before").isNull(), F.col(v)).otherwise(join(F.col(v), F.col(f"{v}_before"))).alias(v) for v in values]
    kept = [c for c in inside.columns if c not in (*values, "block", "place_in_group")]
    return both.select(*kept, *sums)
