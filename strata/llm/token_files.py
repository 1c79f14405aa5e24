"""Files of token ids: whole documents in ascending id order, compressed in independent blocks.

A file is a Parquet file whose rows are blocks: the ids of consecutive
documents, coded by ``range_coder``, with the documents' ids and lengths beside
them. Spark's writers commit the files, so a lost executor leaves no halves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm import range_coder
from strata.llm.tokens import tokenizer_json, with_end, worker_tokenizer
from strata.llm.words import small_batches
from strata.session import scratch_dir

#: Ids in a block, but for the rest of its last document.
BLOCK_IDS = 1 << 21


def _blocks(key: T.DataType) -> T.StructType:
    return (
        T.StructType()
        .add("shard", "integer")
        .add("first", "long")
        .add("documents", T.ArrayType(key))
        .add("sizes", T.ArrayType(T.LongType()))
        .add("ids", "binary")
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize whole texts, end each with ``end_id`` and write them to ``path`` in ascending order of ``key``.

    A null text counts as empty and gives ``end_id`` alone. Rows with a null key come
    first; rows that share a key follow each other in the order of their texts.
    """
    schema = _blocks(docs.schema[key].dataType)
    arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, first = worker_tokenizer(tokenizer_json), TaskContext.get().partitionId(), 0
        keys, sizes, ids = [], [], []

        def block() -> pa.RecordBatch:
            coded = range_coder.encode(np.concatenate(ids))
            row = {"shard": shard, "first": first, "documents": keys, "sizes": np.concatenate(sizes), "ids": coded}
            return pa.RecordBatch.from_pylist([row], arrow)

        for batch in small_batches(batches, "text", 1 << 20):
            found, ends = with_end(*tokenizer.encode(batch.column("text").to_pylist()), end_id)
            keys += batch.column("key").to_pylist()
            sizes.append(np.diff(ends, prepend=0))
            ids.append(found)
            if sum(map(len, ids)) >= BLOCK_IDS:
                yield block()
                first += sum(map(len, ids))
                keys, sizes, ids = [], [], []
        if keys:
            yield block()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", ids: bool = False) -> DataFrame:
    """Decode the files under ``path``: per document its key, ``start`` (ids before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if asked for, the ``ids`` themselves."""
    blocks = spark.read.parquet(path)
    schema = T.StructType().add(key, blocks.schema["documents"].dataType.elementType)
    schema = schema.add("shard", "integer").add("start", "long").add("n_tokens", "long").add("ids_crc32", "long")
    schema = schema.add("ids", T.ArrayType(T.IntegerType())) if ids else schema
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = np.array(row["sizes"].as_py(), np.int64)
                found = range_coder.decode(row["ids"].as_py())
                ends = np.cumsum(sizes)
                parts = np.split(found, ends[:-1])
                columns = [
                    row["documents"].values.cast(arrow.field(key).type),
                    pa.array(np.full(len(sizes), row["shard"].as_py(), np.int32)),
                    pa.array(row["first"].as_py() + ends - sizes),
                    pa.array(sizes),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in parts], pa.int64()),
                ]
                if ids:
                    columns.append(pa.array([x.astype(np.int32) for x in parts], arrow.field("ids").type))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    # One row per shard, so the running total over all of them is small.
    ends = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = ends.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    rest = ["n_tokens", "ids_crc32"] + ["ids"] * ids
    return blocks.mapInArrow(read, schema).join(before, "shard").select(key, (F.col("start") + F.col("before")).alias("start"), *rest)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as token files and describe each document as read back from them.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_json("byte_bpe_50k.json", tokenizer), end_id)
    return read_token_files(spark, path)
