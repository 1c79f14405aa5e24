"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of all.

The first pass counts documents by length and prefix hash. Documents alone in
their class are settled. Only for the others does the second pass hash the whole
text, and only those are grouped by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import staged

PREFIX = 256
#: Classes that are sent to every executor at most (about 30 bytes each); beyond it the join shuffles hashes.
MOST_BROADCAST = 500_000


def without_spaces(text: str) -> Column:
    """The text without spaces and U+0009 to U+000D; null counts as empty."""
    out = F.coalesce(F.col(text), F.lit(""))
    for space in " \t\n\v\f\r":
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[Column] = ()) -> DataFrame:
    """Find texts that are equal but for white space.

    Of equal texts the one with the most characters before white space is removed stays, then the
    smallest key (null last); of identical rows one stays. Returns per row the key, ``keep_id`` (key of
    the row that stays), ``group_size``, ``kept``, and the columns ``carry`` computed from ``docs``.
    Null and empty texts are equal.
    """
    content = without_spaces(text)
    shape = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.length(text), F.lit(0)).alias("chars"),
        F.length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, PREFIX)).alias("prefix"),
        content.alias("content"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
    )
    classes = staged(shape.groupBy("length", "prefix").count().where("count > 1").select("length", "prefix", F.lit(True).alias("shared")), "dedup-classes")
    digest = F.unhex(F.sha2("content", 256))
    if classes.count() <= MOST_BROADCAST:
        hashed = shape.join(F.broadcast(classes), ["length", "prefix"], "left").withColumn("digest", F.when(F.col("shared"), digest))
    else:
        hashed = shape.withColumn("digest", digest).drop("content").join(classes, ["length", "prefix"], "left")
        hashed = hashed.withColumn("digest", F.when(F.col("shared"), F.col("digest")))
    rows = staged(hashed.select("key", "chars", "digest", "carried", F.monotonically_increasing_id().alias("row")), "dedup-hashes")

    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("key").isNull().alias("no_key"), "key", "row")).alias("best")
    groups = rows.where("digest is not null").groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best)
    groups = groups.select("digest", "group_size", F.col("best.key").alias("keep_id"), F.col("best.row").alias("keep_row"))
    alone = rows.where("digest is null").select("key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "carried")
    shared = rows.where("digest is not null").join(groups, "digest").select("key", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "carried")
    return alone.unionByName(shared).select(F.col("key").alias(key), "keep_id", "group_size", "kept", "carried.*").drop("_")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for it and the SHA-256 of its text without white space."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return exact_duplicates(docs, carry=[F.sha2(without_spaces("text"), 256).alias("text_sha256")])
