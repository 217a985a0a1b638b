"""Order MinHash fingerprints: alike for texts that a few edits turn into each other.

A text's word pairs, numbered by occurrence, are hashed and dealt to slots. Each
slot keeps the pairs with the smallest hashes, in the order the text has them,
and hashes that tuple. Moving a passage changes tuples even where the set of
pairs stays, so agreement follows edit distance rather than overlap alone. One
hash function split over the slots takes the place of one function for each.
Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmstar.llm.columns import let, read_documents

SLOT_BITS = 6
KEPT = 2
PAIR_WORDS = 2
EMPTY = "----"
# Long words count by pieces, so a text without spaces has a fingerprint too.
PIECE = "[^\\x20\\x09-\\x0D]{1,12}"


def numbered_pairs(pieces: Column) -> Column:
    """Structs (hash, at): each word pair's hash, different for each of its occurrences, and its place.

    Sorting brings equal pairs together in text order, so a pair's occurrence is
    its distance from the first of its run.
    """

    def occurrences(runs: Column, keys: Column) -> Column:
        def number(first: Column, i: Column) -> Column:
            last = F.coalesce(F.get(runs, i + 1), F.size(keys)) - 1
            return F.transform(F.sequence(first, last), lambda j: F.struct(
                F.xxhash64(F.get(keys, j)["pair"], j - first).alias("hash"), F.get(keys, j)["at"].alias("at")))

        return F.flatten(F.transform(runs, number))

    def hashed(p: Column) -> Column:
        pairs = F.transform(p, lambda x, i: F.struct(F.xxhash64(x, *[F.get(p, i + k) for k in range(1, PAIR_WORDS)]).alias("pair"), i.alias("at")))
        return let(F.sort_array(pairs), lambda keys: let(
            F.filter(F.sequence(F.lit(0), F.size(keys) - 1), lambda j: (j == 0) | (F.get(keys, j)["pair"] != F.get(keys, j - 1)["pair"])),
            lambda runs: occurrences(runs, keys)))

    return let(pieces, lambda p: F.when(F.size(p) > 0, hashed(p)).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")))


def fingerprint(text: Column) -> Column:
    """The slots' values in a row, four hexadecimal digits each; an empty slot is four dashes."""
    slots = 1 << SLOT_BITS

    def slot(pair: Column) -> Column:
        return F.shiftrightunsigned(pair["hash"], 64 - SLOT_BITS)

    def tuples(pairs: Column) -> Column:
        # Sorted by hash, the pairs of a slot lie side by side; the first of each slot starts its tuple.
        firsts = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: (i == 0) | (slot(F.get(pairs, i)) != slot(F.get(pairs, i - 1))))

        def value(i: Column) -> Column:
            own = let(slot(F.get(pairs, i)), lambda s: F.filter(F.slice(pairs, i + 1, KEPT), lambda pair: slot(pair) == s))
            ordered = F.sort_array(F.transform(own, lambda x: F.struct(x["at"].alias("at"), x["hash"].alias("hash"))))
            return F.struct(slot(F.get(pairs, i)).alias("slot"), F.right(F.hex(F.xxhash64(F.transform(ordered, lambda x: x["hash"]))), F.lit(4)).alias("value"))

        return F.transform(firsts, value)

    def spread(found: Column) -> Column:
        """The values at their slots' places, with marks in the gaps between."""
        def with_gap(x: Column, i: Column) -> Column:
            before = F.coalesce(F.get(found, i - 1)["slot"], F.lit(-1))
            return F.concat(F.repeat(F.lit(EMPTY), (x["slot"] - before - 1).cast("int")), F.lpad(x["value"], 4, "0"))

        last = F.coalesce(F.get(found, F.size(found) - 1)["slot"], F.lit(-1))
        return F.concat(F.array_join(F.transform(found, with_gap), ""), F.repeat(F.lit(EMPTY), (slots - 1 - last).cast("int")))

    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    ordered = let(numbered_pairs(pieces), lambda pairs: F.sort_array(pairs))
    return let(ordered, lambda pairs: F.when(F.size(pairs) > 0, let(tuples(pairs), lambda t: spread(F.sort_array(t)))).otherwise(
        F.lit(EMPTY * slots)))


def likeness(one: Column, other: Column) -> Column:
    """Share of slots with equal values, of those not empty in both; 1 for two empty texts."""

    def values(print_: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit((1 << SLOT_BITS) - 1)), lambda i: F.substring(print_, i * 4 + 1, F.lit(4)))

    pairs = F.filter(F.arrays_zip(values(one).alias("a"), values(other).alias("b")), lambda x: (x["a"] != EMPTY) | (x["b"] != EMPTY))
    same = let(pairs, lambda p: F.size(F.filter(p, lambda x: x["a"] == x["b"])) / F.greatest(F.size(p), F.lit(1)))
    return F.when(one == other, F.lit(1.0)).otherwise(same)


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """docs dealt to ranges of doc_id (column range); the greatest row of each range also closes the next one, as a guest.

    In descending order a range's last row is followed by the first of the range
    below, so with the guests a window over one range finds every successor. The
    greatest row of all closes the lowest range.
    """
    shares = [i / ranges for i in range(1, ranges + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges).alias("p")).first().p  # one doc_id for each range
    last = docs.agg(F.max("doc_id")).first()[0]
    bounds = sorted({*(found or []), *([] if last is None else [last])})
    limits = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    own = F.least(F.size(F.filter(limits, lambda b: b < F.col("doc_id"))), F.lit(max(len(bounds) - 1, 0)))
    places = let(F.greatest(own, F.lit(0)), lambda r: F.when(
        F.get(limits, r) == F.col("doc_id"),
        F.array(F.struct(r.alias("range"), F.lit(0).alias("guest")), F.struct(((r + 1) % max(len(bounds), 1)).alias("range"), F.lit(1).alias("guest"))),
    ).otherwise(F.array(F.struct(r.alias("range"), F.lit(0).alias("guest")))))
    return docs.select("*", F.inline(places))


def compare_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each document's fingerprint, that of an edited text, and how alike they and the next document's are.

    The next document is the one before it by doc_id, and after the smallest the
    greatest. The edit puts the next document's beginning in place of the text's
    second half. A null text is empty. Null doc_ids come last of all; rows with
    one doc_id follow each other in order of their texts' hashes. Other input
    columns are left out.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt = in_ranges(texts, ranges).withColumn("tie", F.xxhash64("text"))
    downwards = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), "tie")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", "text"), F.lit(1), half))
    printed = dealt.withColumn("next_text", F.lead("text").over(downwards)).withColumn("edited", edited).select(
        "range", "guest", "doc_id", "tie", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"))
    compared = printed.withColumn("next_print", F.coalesce(F.lead("fingerprint").over(downwards), "fingerprint")).where("guest = 0")
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """All documents' fingerprints, compared with an edited text's and the next document's."""
    return compare_edits(read_documents(spark, tables))
