"""Consecutive positions in a total order, computed without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted by Spark, each sorted partition
numbers its own rows, and a per-partition count (one small row per partition)
turns local numbers into global ones. A tie-breaker column lets the range
partitioner split even a group of identical rows that holds a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmstar.operators.materialize import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition number in its low 33 bits


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a 0-based bigint position in the order given; positions are 0..n-1.

    Rows tied on every order column receive distinct positions in no
    particular order among themselves, so callers order by enough columns
    to make the rows they care to tell apart distinct. The sorted rows are
    written to the checkpoint folder once so both passes read the same data.
    """
    tie = "_position_tie"
    pos = "_position_raw"
    ordered = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(*order, tie)
        .withColumn(pos, F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    part = F.shiftright(F.col(pos), _LOCAL_BITS)
    counts = sorted(
        (r[0], r[1]) for r in ordered.groupBy(part.alias("p")).count().collect()
    )
    offsets: list = []
    running = 0
    for p, c in counts:
        offsets.extend([F.lit(p), F.lit(running)])
        running += c
    local = F.col(pos).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    if offsets:
        start = F.create_map(*offsets)[part]
    else:
        start = F.lit(0).cast("bigint")
    return ordered.withColumn(name, (start + local).cast("bigint")).drop(tie, pos)
