"""Remove passages that an earlier document holds already, found by suffix trees of memory size.

A passage repeats if ``LENGTH`` words in a row are the same. The suffixes of all
texts are split by content into groups, and each group's suffixes form a tree;
inner nodes at depth ``LENGTH`` are the repeats. Two things keep this small:

* A suffix goes to the group of its seed, the ``SEED`` words with the smallest
  hash among its first ``LENGTH`` words. Equal suffixes have equal seeds, and
  neighbours mostly share theirs, so they travel together as one piece of text.
  Seeds that a single document holds are settled without any text.
* Equal pieces are one. If a seed still has more pieces than fit into memory, its
  suffixes are split further, by a longer prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hash_filter import hash_filter, passes
from strata.llm.staging import staged
from strata.llm.words import Words, find_words, slices, small_batches, window_prints, word_prints

LENGTH, SEED = 50, 16
#: Depths at which the trees' nodes are split.
DEPTHS = (0, 16, 32, LENGTH)
#: Pieces of text that one task holds at a time.
MOST_PIECES = 40_000


def _pieces(words: Words, prints: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one seed: seed, fingerprint of the piece, row, first suffix (a word of the batch), and their number."""
    starts = np.arange(max(0, len(prints) - LENGTH + 1))
    starts = starts[words.rows[starts] == words.rows[starts + LENGTH - 1]]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    seeds = window_prints(prints, SEED)
    choices = np.lib.stride_tricks.sliding_window_view(seeds, LENGTH - SEED + 1)
    chosen = starts + np.concatenate([choices[starts[i : i + 100_000]].argmin(1) for i in range(0, len(starts), 100_000)])
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (words.rows[starts[1:]] != words.rows[starts[:-1]])
    at = np.flatnonzero(new)
    n = np.diff(at, append=len(starts))
    first = starts[at]
    return seeds[chosen[at]].astype(np.int64), slices(prints, first, first + n - 1 + LENGTH).astype(np.int64), words.rows[first], first, n


def _text_prints(words: Words, prints: np.ndarray) -> np.ndarray:
    """A fingerprint of each row's whole sequence of words."""
    return slices(prints, words.firsts[:-1], words.firsts[1:]).astype(np.int64)


def _all_pieces(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            prints = word_prints(words)
            seed, piece, row, first, n = _pieces(words, prints)
            columns = [seed, piece, batch.column("key").take(pa.array(row)), _text_prints(words, prints)[row], first - words.firsts[row], n]
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], ["seed", "piece", "key", "doc", "at", "n"])

    rows = docs.where("key is not null").mapInArrow(cut, "seed long, piece long, key long, doc long, at long, n long")
    return staged(rows, "passage-pieces")


def deep_nodes(prints: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The node at depth ``LENGTH`` of each suffix's tree, -1 for suffixes that no other one equals so far.

    The tree grows from its root, a level at a time; a node with one suffix is a leaf and not followed further.
    """
    nodes = np.zeros(len(starts), np.int64)
    alive = np.arange(len(starts))
    for top, bottom in zip(DEPTHS, DEPTHS[1:]):
        edges = slices(prints, starts[alive] + top, starts[alive] + bottom)
        order = np.lexsort((edges, nodes[alive]))
        here, edge = nodes[alive][order], edges[order]
        new = np.ones(len(order), bool)
        new[1:] = (here[1:] != here[:-1]) | (edge[1:] != edge[:-1])
        children = np.cumsum(new) - 1
        nodes[alive[order]] = np.where(np.bincount(children)[children] > 1, children, -1) if len(order) else 0
        alive = alive[nodes[alive] >= 0]
    return nodes


def _first_holders(pieces: DataFrame) -> DataFrame:
    """For every suffix of every piece the smallest key that holds it (``holders``, in order), from trees in memory."""

    def grow(table: pa.Table) -> pa.Table:
        prints = word_prints(find_words(table["text"].combine_chunks()))
        n, first = table["n"].to_numpy(), table["first"].to_numpy()
        ends = np.cumsum(n)
        suffix = np.arange(ends[-1]) - np.repeat(ends - n, n)
        starts = np.repeat(np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1), n) + suffix
        nodes, holders = deep_nodes(prints, starts), np.repeat(first, n)
        inner = nodes >= 0
        least = np.full(int(nodes.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, nodes[inner], holders[inner])
        holders[inner] = least[nodes[inner]]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(holders))
        return pa.table({"seed": table["seed"], "piece": table["piece"], "holders": lists})

    return pieces.groupBy("group").applyInArrow(grow, "seed long, piece long, holders array<long>")


def _first_holders_by_prefix(pieces: DataFrame) -> DataFrame:
    """The same for seeds with too many pieces: each suffix is filed under its first ``LENGTH`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            windows = window_prints(word_prints(words), LENGTH).astype(np.int64)
            n = np.diff(words.firsts) - LENGTH + 1
            row = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            kept = [batch.column(c).take(pa.array(row)) for c in ("seed", "piece", "first")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(place), pa.array(windows[words.firsts[row] + place])], ["seed", "piece", "first", "place", "prefix"])

    suffixes = pieces.select("seed", "piece", "first", "text").mapInArrow(cut, "seed long, piece long, first long, place long, prefix long")
    holders = suffixes.groupBy("prefix").agg(F.min("first").alias("holder"))
    found = suffixes.join(holders, "prefix").groupBy("seed", "piece").agg(F.array_sort(F.collect_list(F.struct("place", "holder"))).alias("found"))
    return found.select("seed", "piece", F.col("found.holder").alias("holders"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Suffixes of (``key``, ``text``) rows that a smaller key holds as well.

    Returns for each row with any its key, ``doc`` (fingerprint of its words) and ``spans``: first and last
    such suffix of a run, as the numbers of the words they start with.
    """
    pieces = _all_pieces(docs)
    seeds = pieces.groupBy("seed").agg(F.min("key").alias("first"), F.max("key").alias("last"), (F.min("piece") == F.max("piece")).alias("one_piece"))
    shared = staged(pieces.join(seeds.where("first < last").drop("last"), "seed"), "shared-pieces")
    equal = shared.where("one_piece and first < key").select("key", "doc", F.array(F.struct("at", (F.col("at") + F.col("n") - 1).alias("to"))).alias("spans"))

    several = shared.where("not one_piece")
    distinct = several.groupBy("seed", "piece").agg(F.min("key").alias("first"), F.first("n").alias("n"))
    counts = distinct.groupBy("seed").agg(F.count(F.lit(1)).alias("pieces"))
    distinct = staged(distinct.join(counts, "seed"), "distinct-pieces")
    wanted = hash_filter(distinct, F.col("piece"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            _, piece, _, first, n = _pieces(words, word_prints(words))
            piece, at = np.unique(piece, return_index=True)
            keep = passes(wanted, piece)
            first, n = first[at[keep]], n[at[keep]]
            # Words of a piece stand in one text, so the bytes from its first to its last word are the piece.
            spans = zip(words.starts[first].tolist(), words.ends[first + n + LENGTH - 2].tolist())
            data = words.data.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(piece[keep]), pa.array([data[a:b].decode() for a, b in spans], pa.string())], ["piece", "text"])

    found = docs.where("key is not null").select("text").mapInArrow(texts, "piece long, text string")
    found = staged(distinct.join(found.dropDuplicates(["piece"]), "piece"), "piece-texts")
    groups = distinct.count() // MOST_PIECES * 2 + 12
    small = found.where(F.col("pieces") <= MOST_PIECES).withColumn("group", F.pmod(F.xxhash64("seed"), F.lit(groups)))
    holders = _first_holders(small).unionByName(_first_holders_by_prefix(found.where(F.col("pieces") > MOST_PIECES)))

    late = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda i: F.get("holders", i.cast("int")) < F.col("key"))
    spans = F.transform(late, lambda i: F.struct((F.col("at") + i).alias("at"), (F.col("at") + i).alias("to")))
    differing = several.drop("first").join(holders, ["seed", "piece"]).select("key", "doc", spans.alias("spans")).where(F.size("spans") > 0)
    # Identical rows give the same spans twice, which does no harm.
    return equal.unionByName(differing).groupBy("key", "doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", texts: bool = False) -> DataFrame:
    """Remove every word that lies in ``LENGTH`` consecutive words which also start in a row with a smaller key.

    Returns the key (an integer), ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one
    space) and, if asked for, ``kept_text``. Null texts have no words. Rows with a null key neither lose words
    nor cost others any; rows that share a key don't affect each other.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    spans = staged(repeated_spans(docs), "repeated-spans")
    wanted = hash_filter(spans, F.col("doc"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            prints = _text_prints(words, word_prints(words))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints), pa.array(passes(wanted, prints)), batch.column("text")], ["key", "doc", "maybe", "text"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            totals, removed, kept = np.diff(words.firsts), [], []
            data = words.data.tobytes()
            for i, found in enumerate(batch.column("spans").to_pylist()):
                a, b = words.firsts[i], words.firsts[i + 1]
                edges = np.zeros(b - a + 1, np.int64)
                for span in found or ():
                    edges[span["at"]] += 1
                    edges[span["to"] + LENGTH] -= 1
                stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0) + a
                removed.append(b - a - len(stay))
                kept.append(b" ".join([data[x:y] for x, y in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            columns = [batch.column("key"), pa.array(totals), pa.array(removed, pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())]
            columns += [pa.array([x.decode() for x in kept], pa.string())] * texts
            yield pa.RecordBatch.from_arrays(columns, [key, "n_words", "n_removed", "kept_sha256", "kept_text"][: len(columns)])

    marked = docs.mapInArrow(mark, "key long, doc long, maybe boolean, text string")
    # Texts without repeats need no spans: a key of their own keeps them from meeting in one task.
    marked = marked.withColumn("doc", F.when(F.col("maybe"), F.col("doc"))).drop("maybe")
    result = f"`{key}` long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * texts
    return marked.join(spans, ["key", "doc"], "left").select("key", "text", "spans").mapInArrow(keep, result)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier document holds."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
