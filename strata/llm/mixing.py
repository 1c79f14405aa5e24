"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash. A source takes each of its documents a whole
number of times, plus once more those whose hash is below the source's
threshold. The threshold comes from nested histograms: words by source and hash
bucket find the bucket in which the budget runs out, and only that bucket is
looked at again, hash by hash. Nothing is sorted but the histograms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.words import SPACES

#: Hash bits that the first histogram does not look at: it has 2^16 buckets per source.
_FINE_BITS = 48


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): shares of the total size by weight, at most ``most`` times the size.

    Weights repeat over the sources in code point order, null last. What a source can't
    use is shared among the others by weight. One row per source goes through one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    limit = most * F.col("source_size")
    # In ascending order of limit / weight, sources reach their limits one after the other.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    filled = weighted.withColumn("level", left / F.sum("weight").over(later))
    share = F.first(F.when(limit > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True).over(everything)
    target = F.least(limit, F.coalesce(share * F.col("weight"), limit))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def _cut(sizes: DataFrame, by: str) -> DataFrame:
    """Per source, the first value of ``by`` at which the sizes up to it exceed ``budget``, and the budget left before it."""
    sums = sizes.groupBy("source", "budget", by).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy(by))
    over = sums.withColumn("upto", upto).where("upto > budget")
    first = F.min(F.struct(by, "words", (F.col("budget") - F.col("upto") + F.col("words")).alias("left"))).alias("cut")
    return over.groupBy("source").agg(first).select("source", "cut.*")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, key: str = "doc_id", source: str = "source", text: str = "text", hashed: Sequence[str] | None = None, carry: bool = False) -> DataFrame:
    """How often the mix takes each document, so that sources hold their targets of all words.

    Returns the key, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words taken, repeats
    counted) and ``copies`` (0 to ``most``). Documents are taken whole, so a source can miss its
    target by up to half of the document at its threshold. A null text has no words; null is a source
    of its own. Documents are told apart by the columns ``hashed``, by default key and text; rows that
    are equal in them share their fate. With ``carry`` each row of ``docs`` comes along whole, as the
    struct ``doc``: thresholds are sent to the documents, so no text is shuffled.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")
    columns = [F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(*(hashed or (key, text))).alias("hash")]
    rows = docs.select(*columns)
    rows = staged(rows.withColumn("bucket", F.shiftright("hash", _FINE_BITS)), "mix-sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = staged(sources, "mix-targets")

    def with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "its_source")
        return left.join(right, F.col("source").eqNullSafe(F.col("its_source")), how).drop("its_source")

    coarse = staged(_cut(with_source(rows, sources.select("source", "budget")), "bucket").select("source", "bucket", F.col("left").alias("budget")), "mix-buckets")
    boundary = with_source(rows, coarse.withColumnRenamed("bucket", "cut_bucket")).where("bucket = cut_bucket")
    fine = _cut(boundary, "hash").select("source", F.col("hash").alias("cut"), (F.col("left") * 2 >= F.col("words")).alias("with_cut"))
    # A source whose budget never runs out takes all of its documents once more; budgets are below the source's size, so it has none.
    whole_rows = docs.select(*columns, F.struct("*").alias("doc")) if carry else rows
    chosen = with_source(with_source(whole_rows, sources), staged(fine, "mix-cuts"), "left")
    extra = F.when((F.col("hash") < F.col("cut")) | ((F.col("hash") == F.col("cut")) & F.col("with_cut")), 1).otherwise(0)
    copies = F.least(F.col("whole") + extra, F.lit(most)).cast("int")
    return chosen.select(F.col("key").alias(key), "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"), *(["doc"] if carry else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all ``documents`` with source weights 5, 2, 1, repeating, and at most three copies of a document."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
