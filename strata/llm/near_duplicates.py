"""Near duplicates: a similarity join on word shingles with adaptive multi-match prefixes.

A document is the set of its five-word shingles. All shingles have one order,
rare ones first. If two sets are similar enough, the first ``n - ceil(t * n) + k``
shingles of both share at least ``k``. Documents whose first shingles are common
would meet many others; they take a longer prefix and ask for more shared
shingles, as far as the estimated cost of their candidates falls.

Sets are known by a fingerprint, so equal sets are one node however many
documents hold them. In a group of near copies all pairs would meet, so each
document is first compared with the nearest of a few hubs, in the first round
with those that have the fewest shingles of their own; only pairs that this
leaves in different components are joined in full, by the few shingles that can be
the first ones they share. Where a shared shingle stands
in both prefixes bounds what the sets can share at all, so documents with many
shingles of their own meet few others. Parities of the shingles'
hash buckets tell most candidates apart that differ too much; the rest are
compared exactly, on their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.components import connected
from strata.llm.hash_filter import hash_filter, passes
from strata.llm.staging import staged
from strata.llm.words import find_words, give_back_memory, mixed, slices, small_batches, window_prints, word_prints

#: Words of a shingle, and the similarity in percent from which documents are linked.
WIDTH, PERCENT = 5, 75
#: Shingles that a prefix may have to share, and the cost of comparing a candidate against that of finding it.
MOST_SHARED, COMPARISON = 8, 20
#: Hubs of a group of similar sets, and rounds in which documents are compared with hubs only.
HUBS, HUB_ROUNDS = 16, 2
#: Shingle frequencies are counted in this many hash buckets.
_BUCKET_BITS = 15
#: Prefix shingles that one task groups at a time.
_GROUP = 500_000
#: Shingles in a hash bucket from which on they count as very common.
_COMMON = 500_000
_POSTINGS = "token long, doc long, size long, place long, shared long"
#: Bits of a number that hold the shingles to share, and those that hold a place in a prefix; the size of the set is above them.
_SHARED_BITS, _PLACE_BITS = 4, 28


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted fingerprints of each text's shingles; a shorter text is one shingle, an empty one has none."""
    words = find_words(texts, lower=True)
    prints = word_prints(words)
    windows = window_prints(prints, width)
    sets = []
    for a, b in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(windows[a : b - width + 1]))
        else:
            sets.append(slices(prints, np.array([a]), np.array([b])) if b > a else prints[:0])
    return sets


def _set_print(shingles: np.ndarray) -> int:
    """A fingerprint of a whole set."""
    return int(np.add.reduce(mixed(shingles ^ np.uint64(len(shingles)))).astype(np.int64))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def parities(shingles: np.ndarray) -> bytes:
    """For about as many hash buckets as the set has shingles, whether an odd number of them falls in each."""
    buckets = 1 << max(6, int(len(shingles)).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound for the number of shingles in one of two sets only, from their parities."""
    (x, n), (y, m) = sorted(((int.from_bytes(v, "little"), len(v)) for v in (a, b)), key=lambda v: v[1])
    while m > n:
        m //= 2
        y = y >> (8 * m) ^ y & ((1 << (8 * m)) - 1)
    return (x ^ y).bit_count()


def _sets(docs: DataFrame) -> DataFrame:
    """Per document its set's size, fingerprint and parities, and in extra rows the number of shingles by hash ``bucket``."""
    schema = T.StructType().add("key", docs.schema["key"].dataType).add("n_shingles", "long").add("doc", "long").add("bucket", "integer").add("parities", "binary")
    arrow = to_arrow_schema(schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts))
            prints = [_set_print(x) if len(x) else None for x in sets]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(map(len, sets), pa.int64()), pa.array(prints, pa.int64()), pa.nulls(len(sets), pa.int32()), pa.array(map(parities, sets), pa.binary())], schema=arrow)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(full), arrow[0].type), pa.array(counts[full]), pa.nulls(len(full), pa.int64()), pa.array(full.astype(np.int32)), pa.nulls(len(full), pa.binary())], schema=arrow)

    return staged(docs.mapInArrow(summarize, schema), "shingle-sets")


def choose_prefix(shingles: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many of its shingles a similar set must share with it.

    ``common`` estimates for each shingle how many other documents hold it.
    """
    n = len(shingles)
    need = -(-PERCENT * n // 100)
    order = np.lexsort((shingles, common))[: n - need + min(MOST_SHARED, need)]
    shared = np.arange(1, min(MOST_SHARED, need) + 1)
    met = np.cumsum(common[order])[n - need + shared - 1]
    best = int((shared + met * (1 + COMPARISON / shared)).argmin()) + 1
    return shingles[order[: n - need + best]], best


def _postings(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Prefix shingles that more than one set holds, with the sets that hold them.

    ``before`` counts such shingles of the set up to this one, ``after`` all its shingles behind this one.

    Postings travel packed by group of shingles. A group is bounded: very common shingles are dealt
    by document instead, and not looked at again here.
    """
    excess = np.maximum(0, counts - int(np.median(counts)))
    groups = max(12, int(counts.sum()) * (110 - PERCENT) // 100 // _GROUP)
    hot_groups = max(1, int(excess[excess > _COMMON].sum()) // _GROUP)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 8 << 20):
            tokens, docs, sizes = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles):
                    prefix, shared = choose_prefix(shingles, excess[_bucket(shingles)])
                    tokens.append(prefix)
                    docs.append(np.full(len(prefix), _set_print(shingles)))
                    sizes.append((len(shingles) << _PLACE_BITS | np.arange(len(prefix))) << _SHARED_BITS | shared)
            if not tokens:
                continue
            token, doc, size = map(np.concatenate, (tokens, docs, sizes))
            hot = excess[_bucket(token)] > _COMMON
            group = np.where(hot, groups + (mixed(doc.astype(np.uint64)) % np.uint64(hot_groups)).astype(np.int64), (mixed(token) % np.uint64(groups)).astype(np.int64))
            order = np.argsort(group, kind="stable")
            ends = np.flatnonzero(np.diff(group[order], append=-1)) + 1
            parts = [np.split(x[order], ends[:-1]) for x in (token, doc, size)]
            packed = [pa.array([x.tobytes() for x in part], pa.binary()) for part in parts]
            yield pa.RecordBatch.from_arrays([pa.array(group[order][ends - 1]), *packed], ["group", "token", "doc", "size"])

    def repeated(key: tuple, table: pa.Table) -> pa.Table:
        give_back_memory()
        token, doc, size = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table[c]]) for c, t in (("token", np.uint64), ("doc", np.int64), ("size", np.int64)))
        order = np.lexsort((doc, token))
        token, doc, size = token[order], doc[order], size[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (doc[1:] != doc[:-1])
        token, doc, size = token[new], doc[new], size[new]
        if key[0].as_py() < groups:
            same = np.concatenate([[False], token[1:] == token[:-1], [False]])
            again = same[1:] | same[:-1]
            token, doc, size = token[again], doc[again], size[again]
        shared, place = size & ((1 << _SHARED_BITS) - 1), size >> _SHARED_BITS & ((1 << _PLACE_BITS) - 1)
        return pa.table({"token": token.astype(np.int64), "doc": doc, "size": size >> (_SHARED_BITS + _PLACE_BITS), "place": place, "shared": shared})

    packed = docs.select("text").mapInArrow(pack, "group long, token binary, doc binary, size binary")
    found = packed.groupBy("group").applyInArrow(repeated, _POSTINGS)
    before = F.row_number().over(Window.partitionBy("doc").orderBy("place")).cast("long")
    return staged(found.select("token", "doc", "size", "shared", before.alias("before"), (F.col("size") - F.col("place") - 1).alias("after")), "prefix-shingles")


def _enough(overlap: Column, a: str, b: str) -> Column:
    """Whether sets of the sizes ``a`` and ``b`` with this many common shingles are similar enough."""
    return overlap * (100 + PERCENT) >= (F.col(a) + F.col(b)) * PERCENT


def _may_link(other: str) -> Column:
    """Whether two sets can be similar enough by where a common shingle stands in both."""
    return _enough(F.least("before", f"{other}_before") + F.least("after", f"{other}_after"), "size", f"{other}_size")


def _near_enough(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that may be similar by their sets' parities, with their least ``distance`` as a share of both sizes."""

    @F.pandas_udf("double")
    def distance(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([least_difference(x, y) for x, y in zip(a, b)], dtype=float) / sizes

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parities").alias(f"parities_{side}")), side)
    sizes = F.col("n_a") + F.col("n_b")
    most = 1 - 2 * F.ceil(PERCENT * sizes / (100 + PERCENT)) / sizes
    return pairs.select("a", "b", most.alias("most"), distance("parities_a", "parities_b", sizes).alias("distance")).where("distance <= most + 1e-9").drop("most")


def _with_roots(postings: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return postings.withColumn("root", F.col("doc"))
    return postings.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))


def _hub_candidates(postings: DataFrame, roots: DataFrame | None, sets: DataFrame, number: int) -> DataFrame:
    """For each set the nearest of the hubs that it shares prefix shingles with, outside of its component.

    Each shingle has one hub, a set that holds it; similar sets have few hubs together, others in each round.
    The first hubs are the sets with the smallest share of shingles that no other set has: most copies are near those.
    """
    rows = _with_roots(postings, roots)
    order = F.xxhash64("doc", F.pmod("token", F.lit(HUBS)), F.lit(number))
    own = F.lit(1.0) - (F.col("before") + F.col("after")) / F.col("size") if number == 0 else F.lit(0.0)
    columns = [F.col(c).alias(f"hub_{c}") for c in ("size", "before", "after", "root")]
    hub = F.min(F.struct(own.alias("own"), order.alias("order"), F.col("doc").alias("hub"), *columns)).alias("hub")
    hubs = rows.groupBy("token").agg(hub).select("token", "hub.*").drop("own", "order")
    met = rows.join(hubs, "token").where((F.col("root") != F.col("hub_root")) & _may_link("hub"))
    near = _near_enough(met.select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct(), sets)
    return near.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("best")).select("a", "best.b")


def _open_shingles(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Prefix shingles that sets in different components hold: only these can link sets that are not linked yet.

    They are ordered anew, by the number of sets that hold them: ``rest`` counts those of the set behind this one.
    ``unseen`` counts all shingles of the set behind its prefix.
    """
    rows = _with_roots(postings, roots)
    tokens = rows.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("held"))
    rest = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("held"), F.desc("token"))) - 1
    unseen = F.ceil(F.col("size") * PERCENT / 100) - F.col("shared")
    rows = rows.join(tokens.where("low != high").select("token", "held"), "token")
    return staged(rows.select(*postings.columns, "root", rest.alias("rest"), unseen.alias("unseen")), "open-shingles")


def _open_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of sets in different components, by the open shingles that can be the first ones they have in common.

    Sets that are similar enough share many open shingles, so the first of these has as many behind it in both sets. What both
    have in common besides is at most what the one whose prefix ends first has behind it.
    """
    other = rows.select("token", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "token"])
    most = F.least("rest", "other_rest") + 1 + F.greatest("unseen", "other_unseen")
    may_link = _may_link("other") & _enough(most, "size", "other_size")
    return rows.join(other, "token").where((F.col("doc") < F.col("other_doc")) & (F.col("root") != F.col("other_root")) & may_link)


def _other_candidates(postings: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of sets in different components that share as many prefix shingles as both prefixes ask for."""
    rows = _open_shingles(postings, roots)
    pairs = _open_pairs(rows).select(F.col("doc").alias("a"), F.col("other_doc").alias("b")).distinct()
    # In the order of the prefix, so that the last common shingle tells how many more there can be.
    tokens = F.sort_array(F.collect_list(F.struct(-F.col("after"), "token")))
    held = rows.groupBy("doc").agg(*[F.first(c).alias(c) for c in ("size", "shared", "unseen")], tokens.alias("found")).select(
        "doc", "size", "shared", "unseen", F.col("found.token").alias("tokens"), F.transform("found", lambda x: -x["col1"].cast("int")).alias("afters")
    )
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("doc").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in held.columns if c != "doc"]), side)
    pairs = pairs.withColumn("common", F.array_intersect("tokens_a", "tokens_b"))
    met, last = F.size("common"), F.element_at("common", -1)
    after = [F.get(f"afters_{side}", F.array_position(f"tokens_{side}", last).cast("int") - 1) for side in ("a", "b")]
    left = F.least(*after, F.greatest("unseen_a", "unseen_b"))
    possible = (met >= F.least("shared_a", "shared_b")) & _enough(met + left, "size_a", "size_b")
    return _near_enough(pairs.where(possible).select("a", "b"), sets).select("a", "b")


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough, compared on their texts."""
    needed = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    # The filter keeps most texts that are not needed from being shuffled; the join is exact.
    wanted = hash_filter(needed, F.col("doc"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            prints = np.array([_set_print(x) if len(x) else 0 for x in shingle_sets(batch.column("text"))], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints), batch.column("text")], ["doc", "text"]).filter(pa.array(passes(wanted, prints)))

    found = docs.select("text").mapInArrow(texts, "doc long, text string").dropDuplicates(["doc"])
    found = staged(found.join(needed, "doc", "left_semi"), "candidate-texts")

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(a), 100):
            left, right = (shingle_sets(pa.array(x.iloc[i : i + 100], pa.string())) for x in (a, b))
            for x, y in zip(left, right):
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    with_a = pairs.join(found.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(found.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
    return staged(both.where(alike("text_a", "text_b")).select("a", "b"), "similar-pairs")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_shingles`` and ``component_id`` (smallest key reachable by links, its own included) of every document.

    Documents link if their shingle sets have a Jaccard similarity of 0.75 or more; A-Z count as a-z.
    Texts without words, null ones among them, have no shingles and link with nothing.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = _sets(docs)
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for bucket, n in sets.where("bucket is not null").groupBy("bucket").agg(F.sum("n_shingles")).collect():  # one row per hash bucket
        counts[bucket] = n
    postings = _postings(docs, counts)
    distinct = staged(sets.where("doc is not null").select("doc", "n_shingles", "parities").dropDuplicates(["doc"]), "distinct-sets")
    roots = None
    for number in range(HUB_ROUNDS + 1):
        last = number == HUB_ROUNDS
        found = staged(_other_candidates(postings, roots, distinct) if last else _hub_candidates(postings, roots, distinct, number), "candidates")
        if roots is None or not found.isEmpty():
            links = _similar(found, docs)
            roots = staged(connected(links if roots is None else links.union(roots.select("node", "root"))), "components")
    rows = sets.where("bucket is null").join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    first = rows.where("root is not null").groupBy("root").agg(F.min("key").alias("first_key"))
    return rows.join(first, "root", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("first_key", "key").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
