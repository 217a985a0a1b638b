"""Near-duplicate documents by min-max hashing of their word shingles.

Every hash function gives two signature values, the smallest and the largest
hash of a document's shingles, so a signature costs half the hash evaluations.
Bands of the signature propose pairs; each proposed pair is confirmed on the full
shingle sets, and confirmed links form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmstar.llm.columns import read_documents
from crmstar.llm.components import connected_components
from crmstar.llm.hashing import mixed, run_hashes, word_hashes
from crmstar.llm.passages import texts_of
from crmstar.operators.materialize import SizedTable, cut_lineage

SHINGLE_WORDS = 5
# A pair of similarity 0.75 shares no band with probability (1 - 0.75**6)**56, under 1 in 50,000.
BANDS = 56
BAND_VALUES = 6
# Members of a bucket to which all others are compared at first; chosen by hash, the same ones in all buckets of a large group.
HUBS = 4
# So many neighbouring bands are joined, one number after the other, to compare members of a bucket
# that are still apart after that. The more bands, the more alike are the pairs they propose.
WIDTHS = (3, 2)
_CHUNK = 4096


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; a shorter text is one shingle."""
    words = word_hashes(text.lower().split())  # bytes.lower() changes A-Z only
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))


def min_max_signature(hashes: np.ndarray, functions: int) -> np.ndarray:
    """The smallest, then the largest value of each hash function over the shingles."""
    factors = mixed(np.arange(1, functions + 1, dtype=np.uint64)) | np.uint64(1)
    offsets = mixed(np.arange(functions + 1, 2 * functions + 1, dtype=np.uint64))
    low, high = np.full(functions, np.iinfo(np.uint64).max, np.uint64), np.zeros(functions, np.uint64)
    for at in range(0, len(hashes), _CHUNK):
        values = hashes[at : at + _CHUNK] * factors[:, None] + offsets[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band; a band takes values of different hash functions."""
    rows = mixed(signature[: BANDS * BAND_VALUES]).reshape(BAND_VALUES, BANDS)
    # In small sets a function's minimum and maximum depend on each other, so they go to bands far apart.
    rows[BAND_VALUES // 2 :] = np.roll(rows[BAND_VALUES // 2 :], BANDS // 2, axis=1)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in rows:
        keys = mixed(keys ^ row) + row
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in texts_of(batch):
            own = shingles(text)
            sizes.append(len(own))
            keys.append(int(mixed(own).sum() ^ np.uint64(len(own))) if len(own) else None)
            bands.append(band_keys(min_max_signature(own, BANDS * BAND_VALUES // 2)) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.uint64()).view(pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([shingles(x).view(np.int64) for x in texts_of(part)], pa.list_(pa.int64()))], ["doc_id", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by the percentage of their union.

    Sets are far larger than pairs. The pairs are written first, so Spark knows
    their size and need not shuffle the sets of documents in no pair.
    """
    pairs = cut_lineage(pairs)
    of_b = sets.toDF("b", "of_b").join(pairs.select("b"), "b", "left_semi")
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(of_b, "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total")).where(
        100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def with_labels(docs: DataFrame, components: DataFrame) -> DataFrame:
    """docs with each one's component as label; a document in none is its own."""
    return docs.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id"))


def pairs_with_hubs(docs: DataFrame, components: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs (a, b) of a document and a member of another component that has `width` neighbouring bands in common with it.

    Each bucket compares its members with one of the smallest component there.
    So a document is paired once a bucket, however many copies lie in it.
    """
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS // width - 1)), lambda i: F.xxhash64(i, F.slice("bands", i * width + 1, width)))
    members = with_labels(docs, components).select(F.explode(bands).alias("band"), "doc_id", "n_shingles", "label")
    hub = F.struct("label", F.xxhash64("doc_id", "band").alias("order"), "doc_id", "n_shingles")
    hubs = members.groupBy("band").agg(F.min(hub).alias("hub"), F.max("label").alias("last")).where("hub.label < last").select("band", "hub")
    near_size = 100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles")
    met = members.join(hubs, "band").where((F.col("label") != F.col("hub.label")) & near_size)
    return met.select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b")).distinct()


def pairs_by_rare_shingles(docs: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that share a band but no component yet and may have the similarity.

    With each document's shingles in order, rarest first, two documents alike
    enough must share one early in both: behind the first they share, enough have
    to follow. So copies that each differ from the original in their own way,
    and fall just short of the similarity, are told apart without being paired.
    """
    labelled = cut_lineage(with_labels(docs, components).select("doc_id", "label", F.explode("bands").alias("band")))
    split = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    apart = cut_lineage(labelled.join(split, "band", "left_semi").select("doc_id", "label").distinct())
    lists = cut_lineage(sets.join(apart, "doc_id"))
    single = lists.select("doc_id", F.explode("shingles").alias("shingle"))
    frequent = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")  # what one document alone has comes first, and matches nothing
    ordered = single.join(frequent, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    size = F.size("shingles")
    alone = size - F.size("common")
    early = F.greatest(F.floor(size * (100 - percent) / 100).cast("int") + 1 - alone, F.lit(0))
    placed = lists.join(ordered, "doc_id").select("doc_id", "label", size.alias("size"), alone.alias("alone"), F.slice("common", F.lit(1), early).alias("early"))
    placed = cut_lineage(placed.select("doc_id", "label", "size", "alone", F.posexplode("early").alias("place", "own")).select(
        F.col("own.shingle").alias("shingle"), "doc_id", "label", "size", (F.col("size") - F.col("alone") - F.col("place")).alias("left")))

    # A shingle's largest component is compared with the others only, never within itself.
    held = placed.groupBy("shingle", "label").agg(F.count("*").alias("n"))
    mixed_ones = held.groupBy("shingle").agg(F.max(F.struct("n", "label")).alias("most"), F.count("*").alias("labels")).where("labels > 1")
    met = placed.join(mixed_ones.select("shingle", F.col("most.label").alias("main")), "shingle")
    one, two = met.where("label != main").alias("one"), met.alias("two")
    enough = (100 + percent) * F.least("one.left", "two.left") >= percent * (F.col("one.size") + F.col("two.size"))
    once = (F.col("two.label") == F.col("two.main")) | (F.col("one.label") > F.col("two.label"))
    pairs = one.join(two, (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.label") != F.col("two.label")) & once & enough)
    return pairs.select(F.greatest("one.doc_id", "two.doc_id").alias("a"), F.least("one.doc_id", "two.doc_id").alias("b")).distinct()


def joined_by(links: DataFrame, components: DataFrame) -> DataFrame:
    """The components after more links."""
    return connected_components(links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: n_shingles, component_id (the smallest doc_id linked to it, directly or not) and kept.

    Documents with equal shingle sets count as one from the start. In each
    bucket of a band, the rest are first compared with a few of its members,
    which joins large groups without listing their pairs. Members of a bucket that
    are still apart are then found by the rare shingles they share, so no link is lost.
    A document without words is linked with nothing; so is a row with a null
    doc_id, whose component_id is null and which is kept. Repeated rows share
    their result. Other input columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketch = cut_lineage(docs.select("doc_id", "text").mapInArrow(_sketch, f"doc_id {kind}, n_shingles bigint, set_key bigint, bands array<bigint>"))
    classes = cut_lineage(sketch.where("set_key is not null").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first")))
    firsts = sketch.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = firsts.select(F.explode("bands").alias("band"), "doc_id")
    # One plan at every size: the bands of all documents are too many to broadcast.
    shared = cut_lineage(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band").hint("merge"), "band"))
    hubs = shared.groupBy("band").agg(
        *[F.min(F.struct(F.xxhash64("doc_id", F.lit(k)).alias("order"), F.col("doc_id").alias("hub"))).alias(f"hub{k}") for k in range(HUBS)])
    met = cut_lineage(shared.join(hubs, "band").groupBy("doc_id").agg(*[F.min(f"hub{k}").alias(f"hub{k}") for k in range(HUBS)]))
    candidates = cut_lineage(firsts.join(met.select("doc_id"), "doc_id", "left_semi"))
    # A list of ids is far smaller than the texts, which stay where they are while the list can be shipped.
    texts = docs.select("doc_id", "text").join(SizedTable.of(met.select("doc_id")).for_join(), "doc_id", "left_semi")
    sets = cut_lineage(texts.dropDuplicates(["doc_id"]).mapInArrow(_sets, f"doc_id {kind}, shingles array<bigint>"))

    stars = met.select("doc_id", F.explode(F.array(*[f"hub{k}.hub" for k in range(HUBS)])).alias("hub")).where("doc_id != hub").select(
        F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    components = connected_components(confirmed(stars, sets, percent))
    for width in WIDTHS:
        components = joined_by(confirmed(pairs_with_hubs(candidates, components, percent, width), sets, percent), components)
    components = joined_by(confirmed(pairs_by_rare_shingles(candidates, sets, components, percent), sets, percent), components)

    named = classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first").alias("component"))
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id"))
    return sketch.join(named, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's component of near duplicates and whether it is the one to keep."""
    return near_duplicates(read_documents(spark, tables))
