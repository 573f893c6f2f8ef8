"""Packs tokenized documents into fixed windows: concatenate and cut.

Pass one tokenizes each document once and stores its ids with the number of
ids before it in its partition.  The partitions' totals give every document a
global offset.  Pass two cuts the ids where windows end, so a document that
crosses a boundary gives one piece for each window it touches.  Only the very
last window can be short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.llm.rows import partition_starts, text_or_empty
from labelscore.llm.word_cache import word_cache
from labelscore.storage import ship_package, spread, stored

TOKENIZED = "doc_id long, part int, before long, n_tokens long, token_ids binary"


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, batch: int = 200) -> DataFrame:
    """Each document's ids with ``end_id`` last, as little-endian unsigned
    32-bit integers, and the number of ids ``before`` it in partition ``part``."""
    ending = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        cache = word_cache(tokenizer_path)
        for rows in batches:
            for at in range(0, len(rows), batch):
                some = rows.slice(at, batch)
                ids = [x + ending for x in cache.encode(some.column("text").to_pylist())]
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "before", "n_tokens", "token_ids"],
                )

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(encode, TOKENIZED)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pieces that fill windows of ``window`` ids without a gap.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row
    per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and the piece's
    ``token_ids``.  Null or empty text is one ``end_id``.  Repeated rows and
    repeated or null ids are packed row by row.  No documents, no pieces."""
    spark = docs.sparkSession
    ids = stored(tokenized(spread(docs), tokenizer_path, end_id), "tokenized")
    begin = F.col("base") + F.col("before")
    placed = ids.join(F.broadcast(partition_starts(spark, ids, "part", "n_tokens")), "part").withColumn("begin", begin)
    last = F.col("begin") + F.col("n_tokens") - 1
    size = F.lit(window).cast("long")

    def piece(sequence):
        left = F.greatest(sequence * size, F.col("begin"))
        length = F.least((sequence + 1) * size, last + 1) - left
        start = left - F.col("begin")
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence.alias("sequence_id"),
            (left - sequence * size).alias("offset"),
            F.substring("token_ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("token_ids"),
        )

    windows = F.sequence(F.floor(F.col("begin") / size), F.floor(last / size))
    pieces = placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(windows, piece)).alias("p"))
    return pieces.select("doc_id", "p.start", "p.length", "doc_tokens", "p.sequence_id", "p.offset", "p.token_ids")
