"""De-duplication that ranks only rows whose key may repeat, for tables where most keys have one row.

Ranking all rows would shuffle every column of the table. Here the keys alone
are counted first. Those found more than once are noted in a bitmap of their
hashes, whose size doesn't grow with the table. Rows whose hash is not in
it are the only ones of their key and stay where they are; all others are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.session import scratch_dir

# 2^27 bits are 16 MB. Where they fill up, more rows are ranked than need be.
HASH_BITS = 27

_BUCKET = "__bucket"
_BITMAP = "__bitmap"


def _place(keys: Sequence[str], hash_bits: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << hash_bits))


def mark_repeated(df: DataFrame, key: str | Sequence[str], name: str, hash_bits: int = HASH_BITS) -> DataFrame:
    """Add ``name``: false on rows that are the only ones of their ``key`` (NULL is a value), true on all repeats and few others."""
    keys = [key] if isinstance(key, str) else list(key)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_place(keys, hash_bits).alias("place"))
    bitmaps = repeated.groupBy(F.bitmap_bucket_number("place").alias(_BUCKET)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias(_BITMAP)
    )
    place = _place(keys, hash_bits)
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring(F.col(_BITMAP), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    return df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col(_BUCKET), "left").select(*df.columns, found.alias(name))


def latest_of_stored(spark: SparkSession, df: DataFrame, key: str, version: Sequence[Column], hash_bits: int = HASH_BITS) -> DataFrame:
    """``latest_per_key`` for rows that are cheap to read again, as stored ones are.

    The survivors of the ranked rows are staged, so that using the result more than once doesn't rank them again.
    """
    marked = mark_repeated(df, key, "__repeated", hash_bits)
    ranked = latest_per_key(marked.where("__repeated").drop("__repeated"), key, version)
    stage = scratch_dir(spark, "latest")
    ranked.write.parquet(stage)
    return marked.where("NOT __repeated").drop("__repeated").unionByName(spark.read.schema(ranked.schema).parquet(stage))
