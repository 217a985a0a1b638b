"""Finding secrets: known formats, and strings that look random rather than named.

Known formats are patterns. Other candidates, long unbroken strings, are scored
by two character Markov models, one of random strings and one of ordinary
identifiers: the mean log-likelihood ratio of a string's character pairs tells
which it resembles. Everything runs as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.llm.columns import let, read_documents, with_results, words_of

# Per kind: the pattern, the group that carries the secret, its least length.
KINDS = {
    "assign": ("(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SPAN = "array<struct<start:int,end:int>>"


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def totals_before(values: Column) -> Column:
    """For each entry the sum of the entries before it, by way of blocks as long as there are blocks."""

    def sums(v: Column, block: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(v) - 1, block), lambda at: total(F.slice(v, at + 1, block)))
        return let(blocks, lambda b: F.transform(v, lambda _, i: total(F.slice(b, F.lit(1), F.floor(i / block).cast("int")))
                                                 + total(F.slice(v, i - i % block + 1, i % block))))

    return let(values, lambda v: let(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda block: sums(v, block)))


def matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Spans (start, end) of the pattern's matches whose group is long enough, in characters.

    A match starts after all earlier matches and the pieces of text between them.
    """

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda x: F.length(x))

    def spans(gaps: Column, whole: Column) -> Column:
        before = totals_before(F.transform(whole, lambda n, i: n + F.get(gaps, i)))
        return F.transform(before, lambda at, i: F.struct(
            (at + F.get(gaps, i)).alias("start"), (at + F.get(gaps, i) + F.get(whole, i)).alias("end")))

    found = let(lengths(F.split(text, pattern, -1)), lambda gaps: let(
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda whole: spans(gaps, whole)))
    carried = lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    long_enough = let(carried, lambda sizes: F.filter(found, lambda span, i: F.get(sizes, i) >= least))
    return F.when(text.rlike(pattern), long_enough).otherwise(F.array().cast(SPAN))


def character_pairs(string: Column) -> Column:
    """The string's consecutive character pairs, each as one number; unlisted characters share a code."""
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    return let(codes, lambda c: F.transform(F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), lambda x, i: x * (len(SYMBOLS) + 1) + F.get(c, i + 1)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from samples (string, is_random).

    The model's size depends on the alphabet alone. Pairs not seen count once.
    """
    width = len(SYMBOLS) + 1
    pairs = samples.select("is_random", F.explode(character_pairs(F.col("string"))).alias("pair"))
    seen = {(r[0], r[1]): r[2] for r in pairs.where("is_random is not null").groupBy("is_random", "pair").count().collect()}

    def chance(label: bool, first: int, second: int) -> float:
        row = sum(seen.get((label, first * width + x), 0) for x in range(width))
        return (seen.get((label, first * width + second), 0) + 1) / (row + width)

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(width) for b in range(width)]


def randomness(string: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of the string's character pairs: above 0 it resembles random strings."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    return let(character_pairs(string), lambda pairs: F.aggregate(
        pairs, F.lit(0.0), lambda a, pair: a + F.get(ratios, pair)) / F.greatest(F.size(pairs), F.lit(1)))


def labelled_strings(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Samples (string, is_random) for training, from at most sample_rows different texts.

    These are the texts with the smallest hashes. Only hashes are compared to find them, so no
    task gathers texts that aren't in the sample, and copies of a text count once.

    Digests of the documents stand for random strings; their long words, alone
    and joined with the next word, for ordinary identifiers.
    """
    hashed = docs.where("text is not null").select(F.xxhash64("text").alias("hash"), "text")
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample_rows).agg(F.max("hash")).first()[0]
    some = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("text").alias("text"))
    digest = F.unhex(F.sha2("text", 512))
    random = some.select(F.explode(F.array(F.base64(digest), F.regexp_replace(F.base64(digest), "[^A-Za-z0-9]", ""), F.sha2("text", 256))).alias("string"))
    words = let(F.filter(words_of(F.col("text")), lambda w: w.rlike("^[A-Za-z]{2,}$")), lambda w: F.transform(
        w, lambda x, i: F.when(i % 2 == 0, x).otherwise(F.concat_ws("_", x, F.get(w, i + 1)))))
    return random.withColumn("is_random", F.lit(True)).unionByName(
        some.select(F.explode(words).alias("string")).withColumn("is_random", F.lit(False)))


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = 1.2, least_characters: int = 8) -> DataFrame:
    """docs with `secrets`: an array of (start, rank, end, kind) in order of start, then of kind.

    Ranks 0 to 2 are the known formats, 3 a string that the model finds random
    and that no known format covers. Positions count characters, the end is
    exclusive. A null or empty text has none, a null doc_id and repeated rows don't matter, and
    texts may have any length. An input column named secrets gives way.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [matches(text, *rule) for rule in KINDS.values()]

    def looks_random(string: Column) -> Column:  # a line of equal signs resembles no identifier, but has too few characters
        return (F.size(F.array_distinct(F.split(string, ""))) >= least_characters) & (randomness(string, model) > least_ratio)

    strings = let(matches(text, CANDIDATE, 0, 20), lambda spans: F.filter(
        spans, lambda s: let(F.substring(text, s["start"] + 1, s["end"] - s["start"]), looks_random)))

    def ranked(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    known = F.concat(*[ranked(spans, rank, kind) for rank, (kind, spans) in enumerate(zip(KINDS, found, strict=True))])
    every = let(known, lambda k: F.sort_array(F.concat(k, F.filter(
        ranked(strings, len(KINDS), "random"), lambda s: ~F.exists(k, lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"]))))))
    return with_results(docs, {"secrets": every})


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch covered by secrets replaced by a mark."""

    def pieces(characters: Column, spans: Column) -> Column:
        def before(start: Column, i: Column) -> Column:  # from the end of all earlier secrets to this one
            return let(F.coalesce(F.array_max(F.slice(F.transform(spans, lambda s: s["end"]), F.lit(1), i)), F.lit(0)), lambda end: F.slice(
                characters, end + 1, F.greatest(start - end, F.lit(0))))

        parts = F.transform(spans, lambda s, i: let(before(s["start"], i), lambda p: F.when((F.size(p) > 0) | (i == 0), F.concat(p, F.array(F.lit(mark)))).otherwise(p)))
        return F.array_join(F.flatten(F.concat(parts, F.array(before(F.size(characters), F.size(spans))))), "")

    return F.when(F.size(secrets) > 0, let(F.split(text, ""), lambda c: let(secrets, lambda s: pieces(c, s)))).otherwise(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's secrets: counts of the known formats, a digest of their spans, and all spans."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    found = find_secrets(docs, train(labelled_strings(docs))).select("doc_id", "secrets")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    known = F.filter("secrets", lambda s: s["rank"] < len(KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
