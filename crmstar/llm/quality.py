"""Quality rules for documents: repetition counts and divergence from the language's norm.

Two rules of thumb reject a text outright: too few words, or most words lying
in repeated three-word windows. The rest are judged by how far their character
classes and their common words stray from those of all documents in the same
language, measured as Jensen-Shannon distance. Everything is a column
expression or an aggregate, so no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmstar.llm.columns import free_name, let, read_documents, with_results, words_of
from crmstar.operators.materialize import cut_lineage

SYMBOLS = "[#*$%&|<>]+"
# Character classes, each a run pattern. The first holds most of a text; what none matches is the last class.
RUNNING_TEXT = "[a-z\\x20]+"
CLASSES = ["[A-Z]+", "[0-9]+", "[\\x09-\\x0D]+", "[\\x21-\\x7E]+"]
# So many of a language's most frequent words are compared one by one; they are mostly articles and conjunctions.
COMMON_WORDS = 20


def unusual(text: Column) -> Column:
    """The text without its runs of lower-case letters and spaces: short, so cheap to look into."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), RUNNING_TEXT, "")


def class_counts(text: Column, rest: Column) -> Column:
    """Characters of each class; rest is unusual(text), from which one class after the other is removed."""

    def peel(left: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(left).cast("double"))
        return let(
            F.regexp_replace(left, patterns[0], ""),
            lambda less: F.concat(F.array((F.length(left) - F.length(less)).cast("double")), peel(less, patterns[1:])),
        )

    return F.concat(F.array((F.coalesce(F.length(text), F.lit(0)) - F.length(rest)).cast("double")), peel(rest, CLASSES))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words lying in windows of `width` words that occur at least twice in the text.

    Most texts have no such window, which a set of the windows' hashes tells.
    For the others, each hash gives up its high bits for the window's position,
    and sorting brings equal windows together.
    """

    def cut(x: Column, bits: Column) -> Column:
        return F.call_function("shiftrightunsigned", x, bits)

    def count(hashes: Column) -> Column:
        return let(F.ceil(F.log2(F.size(hashes) + F.lit(1))).cast("int"), lambda bits: let(
            F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("bigint")))),
            lambda keys: covered(keys, bits)))

    def covered(keys: Column, bits: Column) -> Column:
        twins = F.filter(F.sequence(F.lit(0), F.size(keys) - 2), lambda i: cut(F.get(keys, i).bitwiseXOR(F.get(keys, i + 1)), bits) == 0)
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        starts = let(twins, lambda t: F.array_union(
            F.transform(t, lambda i: F.get(keys, i).bitwiseAND(low)), F.transform(t, lambda i: F.get(keys, i + 1).bitwiseAND(low))))
        return let(F.sort_array(starts), lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(width).cast("bigint"), F.coalesce(F.get(s, i + 1) - x, F.lit(width).cast("bigint")))),
            F.lit(0).cast("bigint"), lambda total, x: total + x))

    windows = let(words, lambda w: F.when(F.size(w) > width, F.transform(
        w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(h)).otherwise(F.lit(0).cast("bigint")))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance (0 to 1) between two histograms given as arrays of counts of equal length."""

    def share(h: Column) -> Column:
        return let(F.aggregate(h, F.lit(0.0), lambda a, x: a + x), lambda n: F.transform(h, lambda x: x / F.greatest(n, F.lit(1e-9))))

    def information(a: Column, b: Column) -> Column:
        middle = (a + b) / 2
        return sum((F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0) for x in (a, b)), F.lit(0.0)) / 2

    def distance(own: Column) -> Column:
        parts = F.zip_with(share(own), share(q), information)
        return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))

    return let(p, distance)


def common_word_counts(short: Column, common: Column) -> Column:
    """How often each common word occurs among the short words, then the count of the others."""
    return let(
        F.filter(short, lambda x: F.array_contains(common, x)),
        lambda hits: F.concat(
            F.transform(common, lambda c: F.size(F.filter(hits, lambda x: x == c)).cast("double")),
            F.array((F.size(short) - F.size(hits)).cast("double"))))


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language: class totals, its most common words, their counts and the length of the longest.

    All come from all documents. Common words may have any length. They are
    compared with the other words that are no longer than the longest of them, so
    what counts as short follows from the language and its script. Each task adds
    up its own words before the shuffle and passes on only its most frequent ones.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("ref_lang"), "text")
    parts = docs.select("ref_lang", let(unusual(F.col("text")), lambda rest: class_counts(F.col("text"), rest)).alias("c"))
    totals = parts.groupBy("ref_lang").agg(F.array(*[F.sum(F.get("c", F.lit(i))) for i in range(len(CLASSES) + 2)]).alias("ref_classes"))
    counted = docs.select("ref_lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("ref_lang", "word").agg(
        F.count("*").cast("double").alias("n"))
    most = Window.partitionBy("ref_lang").orderBy(F.desc("n"), "word")
    common = counted.withColumn("place", F.row_number().over(most)).where(F.col("place") <= COMMON_WORDS).groupBy("ref_lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top"),
        F.max(F.char_length("word")).alias("ref_length"), F.sum("n").alias("n_common"))
    lengths = counted.groupBy("ref_lang", F.char_length("word").alias("length")).agg(F.sum("n").alias("n"))
    short = lengths.join(common.select("ref_lang", "ref_length"), "ref_lang").where("length <= ref_length").groupBy("ref_lang").agg(
        F.sum("n").alias("n_short"))
    return totals.join(common.join(short, "ref_lang"), "ref_lang", "left").select(
        "ref_lang", "ref_classes", "ref_length", F.col("top.word").alias("ref_common"),
        F.concat("top.n", F.array(F.col("n_short") - F.col("n_common"))).alias("ref_words"))


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_class_distance: float = 0.28,
    max_word_distance: float = 0.62,
    min_words_for_distance: int = 100,
) -> DataFrame:
    """docs (with text and lang) and, per row, the counts, the distances and the verdict `kept`.

    A null or empty text has no words and is rejected; a null doc_id is kept as it is. A null lang is a language
    of its own. The word distance is judged only from min_words_for_distance
    words on, since a short text can't show the common words in proportion, and
    only if at least min_words of them are short enough to be compared.
    Repeated rows are judged alike. An input column named like a result gives way.
    """
    # Written first: Spark then knows the size of this table and ships it only if it is small.
    norm, facts_name, signs_name = (free_name(docs, name) for name in ("language_norm", "quality_facts", "quality_signs"))
    references = cut_lineage(language_references(docs)).select(F.struct("*").alias(norm))
    joined = docs.join(references, F.coalesce(docs["lang"].cast("string"), F.lit("")) == F.col(f"{norm}.ref_lang"), "left")
    text, words = F.col("text"), words_of(F.col("text"))
    facts = let(words, lambda w: let(F.filter(w, lambda x: F.char_length(x) <= F.col(f"{norm}.ref_length")), lambda short: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words"),
        F.size(short).alias("n_compared"),
        jensen_shannon(common_word_counts(short, F.coalesce(f"{norm}.ref_common", F.array().cast("array<string>"))), F.col(f"{norm}.ref_words")).alias("word_distance"))))
    joined = with_results(joined, {
        facts_name: facts,
        signs_name: let(unusual(text), lambda rest: F.struct(
            jensen_shannon(class_counts(text, rest), F.col(f"{norm}.ref_classes")).alias("class_distance"),
            (F.length(rest) - F.length(F.regexp_replace(rest, SYMBOLS, ""))).cast("bigint").alias("n_symbols"))),
        "n_dup_lines": repeated_lines(text),
    })
    fact = {name: F.col(f"{facts_name}.{name}") for name in ("n_words", "word_chars", "n_repeat_words", "word_distance")}
    fact |= {name: F.col(f"{signs_name}.{name}") for name in ("class_distance", "n_symbols")}
    failed = (fact["n_words"] < min_words) | (100 * fact["n_repeat_words"] > max_repeated_percent * fact["n_words"])
    comparable = (fact["n_words"] >= min_words_for_distance) & (F.col(f"{facts_name}.n_compared") >= min_words)
    strays = reduce(lambda a, b: a | b, [
        F.coalesce(fact["class_distance"] > max_class_distance, F.lit(False)),
        F.coalesce(comparable & (fact["word_distance"] > max_word_distance), F.lit(False)),
    ])
    return with_results(joined, {**fact, "base_failed": failed, "kept": ~failed & ~strays}).drop(
        norm, facts_name, signs_name)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's counts, distances from its language's norm, and whether it is kept."""
    docs = read_documents(spark, tables).select("doc_id", "text", "lang")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
