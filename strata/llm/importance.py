"""Importance resampling: draw the documents whose words look most like a target's.

Runs of words fall into hash buckets. A bucket that is more frequent in the
target than in the documents has a gain above 0. A document weighs the mean gain
of its runs; noise of fixed seed turns the highest scores into a random sample
in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.grams import gram_table
from strata.llm.staging import staged
from strata.llm.words import small_batches

_BATCH = 2 << 20


def bucket_counts(docs: DataFrame, text: str, buckets: int, shortest: int, longest: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, "text", _BATCH):
            runs = gram_table(batch.column("text"), buckets, shortest, longest)
            total += np.bincount(runs.bucket, runs.count, buckets).astype(np.int64)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log of its share in the target over that in the source, rounded down; one is added to all counts."""
    n, s, t = len(source), float(source.sum()), float(target.sum())
    ratios = (target + 1.0) * (s + n) / ((source + 1.0) * (t + n))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    runs: tuple[int, int] = (1, 1),
    buckets: int = 10_000,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, by their likeness to ``target``.

    Returns for every row the key, ``n_features`` (runs of words of the lengths in ``runs``), ``weight`` (mean
    gain, 0 without runs), ``score`` and ``rank`` (1 for the highest score; null if not drawn). The noise depends
    on ``seed`` and key alone. Ties go to the smaller key, null last, then to the lower weight. A null text counts as
    empty, a null key as an empty one; both tables may be empty.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets, *runs), bucket_counts(target, text, buckets, *runs))
    schema = T.StructType().add("key", docs.schema[key].dataType).add("n_features", "long").add("weight", "long").add("enough", "boolean")
    arrow = to_arrow_schema(schema)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH):
            found = gram_table(batch.column("text"), buckets, *runs)
            total = np.concatenate([[0], np.cumsum(gains[found.bucket][found.slots])])
            n = np.diff(found.firsts)
            weight = (total[found.firsts[1:]] - total[found.firsts[:-1]]) // np.maximum(n, 1)
            columns = [batch.column("key"), pa.array(n), pa.array(weight), pa.array(found.words >= least_words)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    weighed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(weigh, schema)
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(drawn)))
    rows = staged(weighed.withColumn("score", F.col("weight") + noise), "importance")

    # Scores are whole numbers within some ten thousands of 0, so their histogram is small however many documents there are.
    counts = sorted(rows.where("enough").groupBy("score").count().collect(), reverse=True)
    left = places = sum(n for _, n in counts) * percent // 100
    before, higher = [], 0
    for score, n in counts:
        if left <= 0:
            break
        before.append((score, higher))
        higher, left = higher + n, left - n
    above = docs.sparkSession.createDataFrame(before, "score long, higher long")
    near = F.col("enough") & (F.col("score") >= (before[-1][0] if before else 1 << 62))
    order = Window.partitionBy("score").orderBy(F.col("key").asc_nulls_last(), "weight", "n_features")
    ranked = rows.where(near).withColumn("place", F.row_number().over(order)).join(F.broadcast(above), "score")
    rank = F.col("higher") + F.col("place")
    ranked = ranked.withColumn("rank", F.when(rank <= places, rank))
    rest = rows.where(~near).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the ``documents`` by how much their words resemble the texts of ``benchmark``."""
    return importance_sample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
