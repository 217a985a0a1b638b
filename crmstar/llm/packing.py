"""Packing documents into training sequences of several context lengths.

Each document goes to the shortest context that holds it. The longest ones open
sequences; what they leave free is filled from the shorter ones, and the last
filler is cut to fit. So every sequence is exactly as long as its context and
nothing is padded. Sequences of one length form steps of equal size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crmstar.llm.columns import read_documents
from crmstar.llm.tokens import END_ID, tokenizer_path, word_encoder

CONTEXTS = (512, 1024, 2048, 4096)
BUFFERED_TOKENS = 4_000_000
STEP_TOKENS = 32_768
_ENCODED_AT_ONCE = 64


class Pool:
    """Pieces (document, start, length) by length; finds the longest that fits in constant time."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0  # bit n is set while there is a piece of length n

    def add(self, doc: int, start: int, length: int) -> None:
        if length:
            self.by_length.setdefault(length, []).append((doc, start))
            self.lengths |= 1 << length

    def take(self, length: int) -> tuple[int, int, int]:
        pieces = self.by_length[length]
        doc, start = pieces.pop()
        if not pieces:
            self.lengths &= ~(1 << length)
        return doc, start, length

    def longest(self, limit: int) -> int:
        """The greatest length up to the limit; 0 if there is none."""
        return max(0, (self.lengths & ((2 << limit) - 1)).bit_length() - 1)


def pack(sizes: list[int]) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences for documents of these sizes, each a list of (document, start, length)."""
    longest, pool = CONTEXTS[-1], Pool()
    for doc, size in enumerate(sizes):
        whole = size - size % longest
        yield from ([(doc, start, longest)] for start in range(0, whole, longest))
        pool.add(doc, whole, size - whole)
    while pool.lengths:
        sequence = [pool.take(pool.longest(longest))]
        context = next(c for c in CONTEXTS if c >= sequence[0][2])
        free = context - sequence[0][2]
        while free and pool.lengths:
            if fits := pool.longest(free):
                sequence.append(pool.take(fits))
                free -= fits
            else:  # all are longer than what is free: cut the shortest
                doc, start, length = pool.take((pool.lengths & -pool.lengths).bit_length() - 1)
                sequence.append((doc, start, free))
                pool.add(doc, start + free, length - free)
                free = 0
        yield from [sequence] if not free else at_powers_of_two(sequence)


def at_powers_of_two(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces of a last, unfilled sequence dealt to sequences whose lengths are powers of two."""
    left = sum(length for _, _, length in sequence)
    pieces = sequence[::-1]
    while left:
        free, part = 1 << (left.bit_length() - 1), []
        left -= free
        while free:
            doc, start, length = pieces.pop()
            part.append((doc, start, min(free, length)))
            if length > free:
                pieces.append((doc, start + free, length - free))
            free -= part[-1][2]
        yield part


def _packer(path: str, id_type: pa.DataType):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step"]

    def packed(docs: list, ids: list[np.ndarray], first: int, steps: dict[int, list[int]]) -> tuple[pa.RecordBatch, int]:
        rows, sequence_id = [], first
        for sequence in pack([len(x) for x in ids]):
            offset, size = 0, sum(length for _, _, length in sequence)
            step = steps.setdefault(size, [0, 0])  # its number, the tokens in it
            if step[1] + size > STEP_TOKENS:
                step[:] = [step[0] + 1, 0]
            step[1] += size
            for doc, start, length in sequence:
                crc = zlib.crc32(ids[doc][start : start + length].astype("<u4").tobytes())
                rows.append((docs[doc], start, length, crc, len(ids[doc]), sequence_id, offset, size, step[0]))
                offset += length
            sequence_id += 1
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *[pa.array(x, pa.int64()) for x in columns[1:]]], names), sequence_id

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path, False)
        sequence_id, steps = TaskContext.get().partitionId() << 40, {}
        docs, ids, tokens = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, _ENCODED_AT_ONCE):
                part = batch.slice(at, _ENCODED_AT_ONCE)
                for own in encoder.encode([x or "" for x in part.column("text").to_pylist()]):
                    ids.append(np.append(own, own.dtype.type(END_ID)))
                    tokens += len(ids[-1])
                docs += part.column("doc_id").to_pylist()
                if tokens >= BUFFERED_TOKENS:
                    out, sequence_id = packed(docs, ids, sequence_id, steps)
                    yield out
                    docs, ids, tokens = [], [], 0
        yield packed(docs, ids, sequence_id, steps)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there.

    Each task packs the documents it reads, some million tokens at a time, so
    ids are never shuffled; only a buffer's last tokens fall into sequences
    shorter than a context, each still a power of two long. step numbers the
    groups of equal sequences within a task. A null or empty text is its end id
    alone; a null doc_id stays null; repeated rows are packed each for itself.
    Other input columns are left out.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context long, step long"
    return docs.select("doc_id", "text").mapInArrow(_packer(tokenizer, to_arrow_type(kind)), schema)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_documents(spark, tables), tokenizer_path("word_bpe_49k.json"))
