"""Concatenate tokenised documents and cut them into fixed windows.

The tokens of all documents form one long row. Where a document starts in it
follows from two sums: tokens before it in its partition, counted while the
partition is tokenised, and tokens of all earlier partitions, summed over one
total per partition. A document that crosses a window's end is cut there and
gets one record on each side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.bpe import encoder, word_table
from marketframe.llm.words import short_batches, slices
from marketframe.session import new_output_dir

END_ID = 1


def tokenise(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``part``, ``before`` (tokens before it in the part) and ``ids``.

    The rows are stored in the work folder first, as later sums rely on their order.
    """
    table = word_table(docs, tokenizer_file, id_col, text_col)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, bounds = encoder(tokenizer_file).encode(batch.column("text"), table)
            ids, bounds = np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))
            raw = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
            binary = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds * 4), raw])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(batch.num_rows, part, np.int32)),
                 pa.array(before + bounds[:-1]), binary.cast(pa.binary())], ["id", "part", "before", "ids"])
            before += int(bounds[-1])

    spark = docs.sparkSession
    short_batches(spark)
    path = new_output_dir(spark, "tokens")
    schema = docs.select("id").schema.add("part", "integer").add("before", "long").add("ids", "binary")
    docs.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Cut the row of all documents' tokens into sequences of ``length`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and the piece's ``ids`` as little-endian 32-bit
    numbers. Only the last sequence can need padding. A null or empty text is
    its end token alone; rows that repeat an id are packed each by itself; an
    empty table gives no pieces.
    """
    tokens = tokenise(docs, tokenizer_file, id_col, text_col)
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("n")).collect()
    totals = sorted((r["part"], r["n"]) for r in totals)
    base = dict(zip([p for p, _ in totals], np.cumsum([0, *[n for _, n in totals]]).tolist(), strict=False))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            offsets, raw = _ranges(batch.column("ids"))
            tokens_of = np.diff(offsets) // 4
            begin = batch.column("before").to_numpy() + np.array([base[p] for p in batch.column("part").to_pylist()])
            pieces = (begin + tokens_of - 1) // length - begin // length + 1
            row = np.repeat(np.arange(len(pieces)), pieces)
            sequence = begin[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low = np.maximum(begin[row], sequence * length)
            high = np.minimum(begin[row] + tokens_of[row], (sequence + 1) * length)
            start, size = low - begin[row], high - low
            at = offsets[row] + start * 4
            ids = [raw[a:b] for a, b in zip(at.tolist(), (at + size * 4).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(start), pa.array(size),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(tokens_of[row]), pa.array(sequence),
                 pa.array(low - sequence * length), pa.array(ids, pa.binary())],
                [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    schema = docs.select(id_col).schema
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    return tokens.mapInArrow(cut, schema.add("ids", "binary"))


def _ranges(column: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Byte offsets of the rows of a binary column, and the bytes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, memoryview(data)
