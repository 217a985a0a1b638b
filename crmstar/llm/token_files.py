"""A corpus as one long array of token ids, with document boundaries in Elias-Fano form.

The array lies in blocks, one Parquet row each: the packed ids, the documents'
ids, and where each document ends in the block. Boundaries only rise, so their
high bits are kept in unary and their low bits as they are, about two bits plus
the logarithm of the mean document length for each, and any one of them can be
read without the others.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmstar.llm.columns import read_documents
from crmstar.llm.tokens import END_ID, tokenizer_path, word_encoder
from crmstar.operators.materialize import ensure_checkpoint_dir

BLOCK_TOKENS = 2_000_000
_SAMPLE = 64  # of so many boundaries, one has its place in the unary part listed
_ENCODED_AT_ONCE = 64


class Boundaries:
    """Rising numbers in Elias-Fano form; b[i] is the i-th."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        values = values.astype(np.int64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        places = (values >> low_bits) + np.arange(count)
        unary = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        unary[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(unary, bitorder="little"),
                   places[::_SAMPLE].astype("<u4"))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        sample = int(self.samples[i // _SAMPLE])
        bits = np.unpackbits(self.high[sample // 8 :][: 16 * _SAMPLE], bitorder="little")
        ones = np.flatnonzero(bits[sample % 8 :])
        if len(ones) <= i % _SAMPLE:  # long gaps: the one sought lies further on
            ones = np.flatnonzero(np.unpackbits(self.high[sample // 8 :], bitorder="little")[sample % 8 :])
        first = i * self.low_bits
        low = np.unpackbits(self.low[first // 8 : (first + self.low_bits) // 8 + 1], bitorder="little")[first % 8 :][: self.low_bits]
        return (sample + int(ones[i % _SAMPLE]) - i << self.low_bits) + int(low.astype(np.int64) @ (1 << np.arange(self.low_bits)))

    def all(self) -> np.ndarray:
        """All numbers at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        low = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits))

    def to_bytes(self) -> bytes:
        sizes = np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<u4")
        return sizes.tobytes() + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Boundaries:
        count, low_bits, low, high = np.frombuffer(data, "<u4", 4).tolist()
        body = np.frombuffer(data, np.uint8, offset=16)
        return cls(count, low_bits, body[:low], body[low : low + high], body[low + high :].view("<u4") if count else body[:0])


def _blocks(path: str, id_type: pa.DataType):
    names = ["part", "block", "id_bytes", "n_tokens", "doc_ids", "boundaries", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = word_encoder(path, True), TaskContext.get().partitionId(), 0
        docs: list = []
        ids: list[np.ndarray] = []
        tokens = 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in ids])
            values = [part, block, encoder.dtype.itemsize, int(ends[-1]), docs, Boundaries.of(ends).to_bytes(), np.concatenate(ids).tobytes()]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(id_type), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, _ENCODED_AT_ONCE):
                some = batch.slice(at, _ENCODED_AT_ONCE)
                for doc, own in zip(some.column("doc_id").to_pylist(), encoder.encode([x or "" for x in some.column("text").to_pylist()]), strict=True):
                    docs.append(doc)
                    ids.append(np.append(own, own.dtype.type(END_ID)))
                    tokens += len(ids[-1])
                    if tokens >= BLOCK_TOKENS:
                        yield row()
                        docs, ids, tokens, block = [], [], 0, block + 1
        if docs:
            yield row()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode every text, add the end id, and write the blocks in ascending doc_id order.

    A null or empty text is its end id alone. Null doc_ids come first; rows with
    one doc_id come in order of their texts' hashes. Other columns are left out.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema["doc_id"].dataType
    order = [F.col("doc_id"), F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = f"part int, block int, id_bytes int, n_tokens long, doc_ids array<{kind.simpleString()}>, boundaries binary, ids binary"
    ordered.mapInArrow(_blocks(tokenizer, to_arrow_type(kind)), schema).write.parquet(folder)


def _documents(id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                ends = Boundaries.from_bytes(block["boundaries"].as_py()).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(block["ids"].as_buffer(), f"<u{block['id_bytes'].as_py()}")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(starts + block["block_start"].as_py(), pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document; start counts the ids of all documents before it."""
    from pyspark.sql.pandas.types import to_arrow_type

    blocks = spark.read.parquet(folder)
    kind = blocks.schema["doc_ids"].dataType.elementType
    sizes = blocks.select("part", "block", "n_tokens")
    # One row per written partition, so this window's single task stays small at any corpus size.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = sizes.withColumn("before", before).join(parts, "part").select("part", "block", (F.col("part_start") + F.col("before")).alias("block_start"))
    return blocks.join(F.broadcast(starts), ["part", "block"]).select("id_bytes", "doc_ids", "boundaries", "ids", "block_start").mapInArrow(
        _documents(to_arrow_type(kind)), f"doc_id {kind.simpleString()}, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_documents(spark, tables), tokenizer_path("byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder)
