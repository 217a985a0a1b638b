"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents are linked if their texts are equal, or if they share the line with the smallest
or the largest hash, as documents with many lines in common mostly do. Equal texts move as
one unit, or as a few if they are too many for a shard. In each round a unit looks at where
its neighbours are now and prefers the shard that holds most of one of its groups. Quotas
keep every shard within its capacity: units change places, and beyond that only free room is
filled. Rounds end when they no longer reduce the links that are cut.

A group of neighbours is known by its counts per shard only, so the largest one costs no
more than a row per shard.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.llm.columns import read_documents
from crmstar.operators.indexing import with_position
from crmstar.operators.materialize import cut_lineage

LEAST_LINE = 20  # characters; shorter lines say little
UNITS_PER_SHARD = 4  # a group of equal texts larger than a shard's fourth is split into units of that size


def preferences(units: DataFrame) -> DataFrame:
    """The groups with several units: group, the shard that holds most of it, its weight there (pull) and in all.

    Ties are broken by group, so groups with equal counts don't all prefer the same shard.
    """
    placed = units.select(F.explode("groups").alias("group"), "shard", "weight").groupBy("group", "shard").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("units"))
    return cut_lineage(placed.groupBy("group").agg(
        F.max_by("shard", F.struct("weight", F.xxhash64("group", "shard"))).alias("liked"),
        F.max("weight").alias("pull"), F.sum("weight").alias("weight"), F.sum("units").alias("units")).where("units > 1"))


def cut_links(groups: DataFrame) -> int:
    """How many documents lie outside the shard that holds most of their group, over all groups."""
    return groups.agg(F.coalesce(F.sum(F.col("weight") - F.col("pull")), F.lit(0))).first()[0]


def quotas(wishes: dict[tuple[int, int], int], sizes: dict[int, int], capacity: int) -> list[tuple[int, int, float]]:
    """(from, to, share that may move) for each pair of shards, given the weights that want to move."""
    allowed = []
    for (source, target), weight in wishes.items():
        exchanged = min(weight, wishes.get((target, source), 0))
        others = sum(w - min(w, wishes.get((t, s), 0)) for (s, t), w in wishes.items() if t == target)
        room = max(0, capacity - sizes.get(target, 0))
        filled = room * (weight - exchanged) / others if others else 0
        allowed.append((source, target, min(1.0, (exchanged + filled) / weight)))
    return allowed


def moved(units: DataFrame, groups: DataFrame, capacity: int, number: int) -> DataFrame:
    """The units after one round."""
    best = units.select("unit", F.explode("groups").alias("group")).join(groups.select("group", "liked", "pull"), "group").groupBy("unit").agg(
        F.max_by("liked", F.struct("pull", F.xxhash64("group"))).alias("liked"))
    wanting = cut_lineage(units.join(best, "unit", "left").withColumn("liked", F.coalesce("liked", "shard")))
    # At most one row per pair of shards.
    flows = {(r.shard, r.liked): r.weight for r in wanting.groupBy("shard", "liked").agg(F.sum("weight").alias("weight")).collect()}
    sizes = {s: sum(w for (at, _), w in flows.items() if at == s) for s, _ in flows}
    shares = quotas({pair: w for pair, w in flows.items() if pair[0] != pair[1]}, sizes, capacity)
    if not shares:
        return units
    allowed = units.sparkSession.createDataFrame(shares, "shard int, liked int, share double")
    chance = F.pmod(F.xxhash64("unit", F.lit(number)), F.lit(1_000_000)) / 1_000_000
    after = wanting.join(F.broadcast(allowed), ["shard", "liked"], "left")
    return cut_lineage(after.select("unit", "groups", "weight", F.when(chance < F.col("share"), F.col("liked")).otherwise(F.col("shard")).alias("shard")))


def propagate(units: DataFrame, capacity: int, patience: int = 2) -> DataFrame:
    """Move units (unit, groups, weight, shard) towards their neighbours until `patience` rounds bring nothing."""
    best, least, idle = units, None, 0
    for number in count():
        groups = preferences(units)
        cut = cut_links(groups)
        if least is None or cut < least:
            best, least, idle = units, cut, 0
        else:
            idle += 1
        if cut == 0 or idle == patience:
            return best
        units = moved(units, groups, capacity, number)


def fill_shards(large: dict[int, int], most: int, rows: int, shards: int) -> tuple[list[tuple[int, int, int]], list[float]]:
    """Where large groups start: (link, parts, first part), counting parts over all of them; and how room is left.

    The second list gives for each shard the share of all free room that lies in it and the shards before.
    """
    starts, free, part = [], [rows / shards] * shards, 0
    for link, size in sorted(large.items()):
        parts = -(-size // most)
        starts.append((link, parts, part))
        for at in range(part, part + parts):
            free[at // UNITS_PER_SHARD % shards] -= size / parts
        part += parts
    free = [max(0.0, x) for x in free]
    total = sum(free) or 1.0
    return starts, [sum(free[: i + 1]) / total for i in range(shards)]


def assign_shards(docs: DataFrame, shards: int = 16, surplus: float = 0.02) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) with row counts at most one apart and gapless slots.

    During the rounds a shard holds up to `surplus` more than its part. Afterwards, shards that
    are too long or short pass rows to the next; equal texts lie side by side in that order, so
    at most one group is cut at each border. A null text counts as empty, a null doc_id is
    kept, repeated rows are rows of their own, and texts may have any length. Other input
    columns are left out.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: F.length(line) >= LEAST_LINE), lambda line: F.xxhash64(line))
    nodes = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("link"), F.xxhash64("doc_id").alias("tie"), lines.alias("lines")).select(
        "doc_id", "size", "text_crc32", "link", "tie", F.array_min("lines").alias("low"), F.array_max("lines").alias("high")))
    rows = nodes.count()
    most = max(1, rows // (shards * UNITS_PER_SHARD))
    # Groups above that size are at most as many as there are units in all shards.
    large = nodes.groupBy("link").count().where(F.col("count") > most).collect()
    starts, room = fill_shards({r.link: r["count"] for r in large}, most, rows, shards)
    parts = spark.createDataFrame(starts, "link bigint, parts int, first_part int")
    nodes = nodes.join(F.broadcast(parts), "link", "left").withColumn("part", F.pmod("tie", F.coalesce("parts", F.lit(1))))
    nodes = nodes.withColumn("unit", F.xxhash64("link", "part"))
    groups = F.array_distinct(F.array_compact(F.array("link", "low", "high")))
    units = nodes.groupBy("unit").agg(F.first(groups).alias("groups"), F.count("*").alias("weight"), F.first(F.col("first_part") + F.col("part")).alias("place"))
    # Units of large groups fill one shard after the other, the others share the room that is left.
    drawn = F.pmod("unit", F.lit(1_000_000)) / 1_000_000
    small = F.size(F.filter(F.array(*[F.lit(x) for x in room]), lambda x: x <= drawn))
    home = F.coalesce(F.floor(F.col("place") / UNITS_PER_SHARD), F.least(small, F.lit(shards - 1)))
    units = cut_lineage(units.select("unit", "groups", "weight", F.pmod(home, F.lit(shards)).cast("int").alias("shard")))
    settled = propagate(units, int((1 + surplus) * rows / shards) + 1)

    joined = nodes.join(settled.select("unit", F.col("shard").alias("home")), "unit")
    placed = with_position(joined.select("doc_id", "size", "text_crc32", "link", "low", "home"), ["home", "low", "link", "doc_id"], "place")
    shard = F.expr(f"place * {shards} div {max(rows, 1)}")
    first = F.expr(f"({max(rows, 1)} * shard + {shards - 1}) div {shards}")
    return placed.select("doc_id", "size", "text_crc32", "place", shard.cast("int").alias("shard")).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt to 16 shards with equal row counts."""
    placed = assign_shards(read_documents(spark, tables))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
