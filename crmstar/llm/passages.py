"""Removing long passages that an earlier document already holds.

A passage is any run of `window` consecutive words. Comparing the runs of all
documents directly would shuffle a hash for every word of the corpus. Instead
each run is represented by its anchor, the short word sequence in it with the
smallest hash: equal runs have equal anchors, and a text has only one anchor
for about twenty words. Only runs around anchors that two documents share are
then hashed in full and traced to the first document that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.llm.columns import free_name, let, read_documents, with_results, words_of
from crmstar.llm.hashing import run_hashes, word_hashes
from crmstar.operators.materialize import cut_lineage

ANCHOR_WORDS = 8


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """A batch's texts as UTF-8; null as empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of `window` words the smallest hash of the anchor-length runs inside it."""
    least = run_hashes(hashes, ANCHOR_WORDS)
    width, reach = window - ANCHOR_WORDS + 1, 1
    if len(least) < width:
        return least[:0]
    while reach < width:  # each step doubles what an entry covers, the last one fits it to the width
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _outline(window: int):
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors = [], []
            for text in texts_of(batch):
                words = text.split()
                own = window_anchors(word_hashes(words), window)
                keys.append(xxhash.xxh3_64_intdigest(b" ".join(words)) if len(own) else None)
                anchors.append(np.unique(own).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.uint64()).view(pa.int64()), pa.array(anchors, pa.list_(pa.int64()))],
                ["doc_id", "words_key", "anchors"])

    return outline


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, shared in zip(batch.column("doc_id").to_pylist(), texts_of(batch), batch.column("anchors"), strict=True):
                hashes = word_hashes(text.split())
                wanted = shared.values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(window_anchors(hashes, window), wanted))
                keys = run_hashes(hashes, window)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.repeat(pa.scalar(doc, batch.column("doc_id").type), len(keys)), pa.array(starts.astype(np.int32))],
                    ["window_key", "doc_id", "start"])

    return windows


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """For each document with repeated passages: whether it is a whole copy, else where its repeated runs start."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    outline = cut_lineage(texts.mapInArrow(_outline(window), f"doc_id {kind}, words_key bigint, anchors array<bigint>"))
    originals = outline.where("words_key is not null").groupBy("words_key").agg(F.min("doc_id").alias("original"))
    traced = outline.join(originals, "words_key").withColumn("copy", F.col("doc_id") != F.col("original"))
    copies = traced.where("copy").select("doc_id")

    anchors = cut_lineage(traced.where("not copy").select("doc_id", F.explode("anchors").alias("anchor")))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    marked = cut_lineage(anchors.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))

    found = cut_lineage(texts.join(marked, "doc_id").mapInArrow(_windows(window), f"window_key bigint, doc_id {kind}, start int"))
    first = found.groupBy("window_key").agg(F.min("doc_id").alias("first"))
    again = found.join(first, "window_key").where(F.col("doc_id") > F.col("first"))
    starts = again.groupBy("doc_id").agg(F.sort_array(F.collect_list("start")).alias("repeat_starts"))
    return starts.select("doc_id", F.lit(False).alias("is_copy"), "repeat_starts").unionByName(
        copies.select("doc_id", F.lit(True).alias("is_copy"), F.lit(None).cast("array<int>").alias("repeat_starts")))


def without_runs(words: Column, starts: Column, window: int) -> Column:
    """The words outside the runs of `window` words that begin at the sorted starts."""

    def gaps(s: Column, w: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), F.transform(s, lambda x: x + window))
        between = F.transform(ends, lambda end, i: F.struct(end.alias("begin"), (F.coalesce(F.get(s, i), F.size(w)) - end).alias("length")))
        return F.filter(between, lambda gap: gap["length"] > 0)

    return let(words, lambda w: let(starts, lambda s: F.flatten(
        F.transform(gaps(s, w), lambda gap: F.slice(w, gap["begin"] + 1, gap["length"])))))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """docs with n_words, n_removed and kept_text, its words outside repeated passages joined by spaces.

    A word goes if a run of `window` words around it also starts in a document
    with a smaller doc_id. Runs are compared as the input has them. A null text
    has no words. Rows with a null doc_id stay whole and repeat nothing; doc_id
    is taken to name one document. An input column named like a result gives way.
    """
    named, found, left = (free_name(docs, name) for name in ("repeated_id", "repeats", "kept_words"))
    repeats = repeated_windows(docs, window).select(F.col("doc_id").alias(named), F.struct("is_copy", "repeat_starts").alias(found))
    joined = docs.join(repeats, F.col(named) == docs["doc_id"], "left")
    words, starts = words_of(F.col("text")), F.col(f"{found}.repeat_starts")
    kept = F.when(F.col(f"{found}.is_copy"), F.array().cast("array<string>")).when(
        starts.isNotNull(), without_runs(words, starts, window)).otherwise(words)
    counted = let(words, lambda w: F.size(w)).cast("bigint")
    joined = with_results(joined, {"n_words": counted, left: kept})
    return with_results(joined, {
        "n_removed": F.col("n_words") - F.size(left), "kept_text": F.array_join(left, " "),
    }).drop(named, found, left)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's word count, words removed, and a digest of the text that is left."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
