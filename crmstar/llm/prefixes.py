"""The tree of beginnings that conversations share, as a cache of common prompts would hold them.

A conversation may take its first turns from another one, as after an edit of a
shared opening. Such rebuilt conversations are never written out. Each turn is
stored once, as a reference (a digest) with its size, and gives a fingerprint for the
place where it stands. Fingerprints of turns combine into that of a sequence by an
associative operation with inverses, so a rebuilt beginning is the product of the other
conversation's head and the own turns after it, and dividing by the last turn gives its
parent's.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmstar.llm.running import running
from crmstar.operators.indexing import with_position
from crmstar.operators.materialize import cut_lineage

PRINT = ["print_a", "print_b"]
REFERENCE = ["turn_a", "turn_b"]
NOTHING_SHA256 = hashlib.sha256(b"").hexdigest()


def _turn_references(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    parts = [F.conv(F.substring(F.col("digest"), at, 15), 16, 10).cast("bigint").alias(c) for at, c in zip((1, 16), REFERENCE)]
    rows = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    return rows.select("conv_id", "turn", *parts, "size")


def rebuilt_turns(conversations: DataFrame, base: Column, head: Column) -> tuple[DataFrame, DataFrame]:
    """The turns of every rebuilt conversation, by reference, and each conversation's length.

    The first table has conv_id, position (from 0), the turn's reference and size; the
    second conv_id and length, also of conversations that are left without turns.
    """
    placed = with_position(_turn_references(conversations), ["conv_id", "turn", *REFERENCE], "place")
    own = placed.groupBy("conv_id").agg(F.min("place").alias("first_place"), F.count("*").alias("turns"))
    plans = own.select("*", base.cast("bigint").alias("base"), head.cast("bigint").alias("head"))
    lengths = own.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"))
    taken = F.least("head", F.coalesce("base_turns", F.lit(0)))
    plans = cut_lineage(plans.join(lengths, "base", "left").withColumn("taken", taken))

    turns = placed.join(plans.select("conv_id", "first_place", "head", "taken"), "conv_id")
    turns = turns.withColumn("position", F.col("place") - F.col("first_place"))
    suffixes = turns.where("position >= head").select("conv_id", (F.col("position") - F.col("head") + F.col("taken")).alias("position"), *REFERENCE, "size")
    longest = plans.agg(F.max("taken")).first()[0] or 0
    heads = turns.where(F.col("position") < longest).select(F.col("conv_id").alias("base"), "position", *REFERENCE, "size")
    heads = heads.join(plans.where("taken > 0").select("conv_id", "base", F.col("taken").alias("wanted")), "base").where("position < wanted")
    length = (F.col("taken") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length")
    return suffixes.unionByName(heads.select(suffixes.columns)), plans.select("conv_id", length)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversation ids ending at each node, ascending; the ids stream through, none are gathered."""
    keys = ["depth", *PRINT]

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(b",%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*keys, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*keys, "ends_sha256"])

    ordered = ends.select(*keys, "conv_id").repartition(*keys).sortWithinPartitions(*keys, "conv_id")
    return ordered.mapInArrow(digest, "depth bigint, print_a bigint, print_b bigint, ends_sha256 string")


def _with_subtrees(chains: DataFrame) -> DataFrame:
    """chains with leaves and saved summed over all chains that hang below each, at any distance.

    Every pass doubles the distance covered, so few passes reach any depth.
    """
    while not chains.where("above IS NOT NULL").isEmpty():
        below = chains.where("above IS NOT NULL").groupBy(F.col("above").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = chains.select(F.col("conv_id").alias("above"), F.col("above").alias("next_above")).where("next_above IS NOT NULL")
        joined = chains.join(below, "conv_id", "left").join(higher, "above", "left")
        chains = cut_lineage(joined.select(
            "conv_id", "parent_conv_id", "top", F.col("next_above").alias("above"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    return chains


def prefix_tree(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """One row per distinct beginning of the conversations, after each took its first `head` turns from `base`.

    `base` (a conv_id) and `head` (a number from 0) are computed from conv_id. A
    conversation becomes the first `head` turns of its base (all if it has fewer, none if
    there is no such conversation), then its own turns after its first `head`. Turns are
    ordered by turn, null first, and by digest where several share a number. Null roles
    and texts count as empty; rows without conv_id are ignored; repeated rows are separate
    turns; texts may have any length; an empty table has no nodes.

    conv_id (the smallest conversation beginning so) and depth identify a node.
    parent_conv_id is null for the root, the empty beginning. n_convs counts the
    conversations beginning so, n_children the nodes one turn longer, n_leaves the
    childless nodes of its subtree. saved_tokens sums (n_convs - 1) times the bytes of the
    last text over the subtree. ends_sha256 is the SHA-256 of the ids of conversations
    that end here, ascending and joined by commas.

    Nodes whose smallest conversation is the same form a chain from some depth down to that
    conversation's end. Subtree sums run along chains, and between chains by pointer doubling.
    """
    turns, lengths = rebuilt_turns(conversations, base, head)
    lengths = cut_lineage(lengths)
    prints = [F.xxhash64(F.lit(n), "position", *REFERENCE).alias(c) for n, c in enumerate(PRINT)]
    terms = turns.select("*", *prints, *[p.alias(f"last_{c}") for p, c in zip(prints, PRINT)])
    begun = running(terms, "conv_id", F.col("position"), PRINT, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    begun = cut_lineage(begun.select(
        "conv_id", (F.col("position") + 1).alias("depth"), *PRINT,
        *[F.col(c).bitwiseXOR(F.col(f"last_{c}")).alias(f"parent_{c}") for c in PRINT], *REFERENCE, "size"))

    # Equal fingerprints mean equal beginnings only if last turn and parent agree too, at every depth.
    parents = [f"parent_{c}" for c in PRINT]
    grouped = begun.groupBy("depth", *PRINT).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").cast("bigint").alias("size"),
        *[f(c).alias(f"{n}_{c}") for c in (*REFERENCE, *parents) for n, f in (("least", F.min), ("most", F.max))])
    agree = F.lit(True)
    for c in (*REFERENCE, *parents):
        agree = agree & (F.col(f"least_{c}") == F.col(f"most_{c}"))
    checked = F.when(agree, F.col("n_convs")).otherwise(F.raise_error(F.lit("two beginnings have one fingerprint")).cast("bigint"))
    nodes = grouped.select("depth", *PRINT, "conv_id", checked.alias("n_convs"), "size", *[F.col(f"least_{c}").alias(c) for c in parents])
    none = F.lit(0).cast("bigint")
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        none.alias("depth"), *[none.alias(c) for c in PRINT], "conv_id", "n_convs", none.alias("size"), *[F.lit(None).cast("bigint").alias(c) for c in parents])
    nodes = cut_lineage(nodes.unionByName(root))

    at_end = begun.join(lengths, "conv_id").where("depth = length").select("depth", *PRINT, "conv_id")
    turnless = lengths.where("length = 0").select(none.alias("depth"), *[none.alias(c) for c in PRINT], "conv_id")
    ends = _digests_of_ends(at_end.unionByName(turnless))
    above = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(c).alias(p) for c, p in zip(PRINT, parents)], F.col("conv_id").alias("parent_conv_id"))
    linked = cut_lineage(nodes.join(above, ["depth", *parents], "left").join(ends, ["depth", *PRINT], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        F.coalesce("ends_sha256", F.lit(NOTHING_SHA256)).alias("ends_sha256")))

    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    counted = cut_lineage(linked.join(children, ["conv_id", "depth"], "left").select(
        "*", F.col("n_children").isNull().cast("bigint").alias("leaves")).fillna(0, ["n_children"]))
    chains = counted.groupBy("conv_id").agg(
        F.min_by("parent_conv_id", "depth").alias("parent_conv_id"), F.min("depth").alias("top"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    chains = _with_subtrees(cut_lineage(chains.withColumn("above", F.col("parent_conv_id"))))
    hanging = chains.where("top > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    sums = counted.join(hanging, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"])
    sums = sums.withColumn("n_leaves", F.col("leaves") + F.col("more_leaves")).withColumn("saved_tokens", F.col("saved") + F.col("more_saved"))
    summed = running(sums, "conv_id", -F.col("depth"), ["n_leaves", "saved_tokens"], F.sum, lambda a, b: a + b)
    return summed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
