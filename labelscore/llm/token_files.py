"""Writes a corpus as token-id files in document order, and reads them back.

Documents are range-partitioned and sorted by id, tokenized and encoded as
patched frame-of-reference payloads (``packed_ints``).  Spark's writer commits
the files, so a task that is lost and run again leaves one copy.  A file's
rows each hold a few million ids of whole documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.llm.packed_ints import pack, unpack
from labelscore.llm.rows import partition_starts, text_or_empty
from labelscore.llm.word_cache import word_cache
from labelscore.storage import ship_package

SEGMENTS = "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
DOCUMENTS = "doc_id long, part int, before long, n_tokens long, token_ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, segment: int = 1 << 20) -> None:
    """Write ``docs`` (``doc_id``, ``text``) to ``path`` in ascending id order.

    Each document's ids end with ``end_id``; null text is empty.  Rows with the
    same id follow each other in order of their text, null ids come first.
    ``segment`` is the number of ids after which a row of the file ends."""
    ending = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        cache = word_cache(tokenizer_path)
        keys, ids, held = [], [], 0

        def flush():
            lengths = [len(x) // 4 for x in ids]
            values = np.frombuffer(b"".join(ids), "<u4")
            rows = [[part], [before], [len(values)], [keys], [lengths], [pack(values)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types)], names)

        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        names = ["part", "before", "n_ids", "doc_ids", "lengths", "payload"]
        for rows in batches:
            for at in range(0, len(rows), 200):
                some = rows.slice(at, 200)
                for key, x in zip(some.column("doc_id").to_pylist(), cache.encode(some.column("text").to_pylist())):
                    keys.append(key)
                    ids.append(x + ending)
                    held += len(x) // 4 + 1
                    if held >= segment:
                        yield flush()
                        before += held
                        keys, ids, held = [], [], 0
        if keys:
            yield flush()

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and its ``token_ids`` as unsigned 32-bit integers."""

    def decode(batches):
        for rows in batches:
            for row in rows.to_pylist():
                raw = unpack(row["payload"]).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(ids), row["part"], np.int32)), pa.array(row["before"] + ends - lengths), pa.array(lengths), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "before", "n_tokens", "token_ids"],
                )

    ship_package(spark)
    files = spark.read.schema(SEGMENTS).parquet(path)
    docs = files.mapInArrow(decode, DOCUMENTS)
    starts = partition_starts(spark, files, "part", "n_ids")
    return docs.join(F.broadcast(starts), "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "token_ids")
