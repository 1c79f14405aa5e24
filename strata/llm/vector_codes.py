"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds, as in k-means. Most parts keep their entry from
one round to the next, and bounds prove it without looking at all entries: with
every part its nearest entries are stored, with ordered lower bounds of their
distances, and one outer bound for all other entries. As entries move, bounds
shrink by the way moved. The distance to the own entry, computed exactly, then
tells how many of the stored entries may be nearer; only those are compared, and
all entries only if the outer bound fails too. The number of stored entries
adapts to how many were needed. Distances are those of integers, so ties and
sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.staging import staged

#: Components are rounded down to multiples of 1 / SCALE; as integers they count as at most MOST.
SCALE, MOST = 256, 1 << 21
#: Of the stored entries, so many must do for this share of the parts.
ENOUGH = 0.99
#: Labels whose sums are sent to every executor at most; with more, the join shuffles.
MOST_BROADCAST = 500_000


def _whole(vector: str) -> Column:
    """Whether a vector has only finite components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _integers(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors' components as integers, with zeros behind vectors that are shorter than ``size``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), size), np.int32)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out[np.arange(size) < lengths[:, None]] = np.clip(np.floor(flat * SCALE), -MOST, MOST)
    return out


def _ranked(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each part to its row of ``entries`` (or to all), with the entry's place in the last byte."""
    gaps = parts[:, None, :].astype(np.int64) - entries
    return np.einsum("ijk,ijk->ij", gaps, gaps) << 8 | np.arange(gaps.shape[1])


def _root(squares: np.ndarray) -> np.ndarray:
    """A lower bound of the root, in two bytes."""
    return np.minimum(np.sqrt(squares.astype(float)) * (1 - 1e-12), 65535).astype(np.uint16)


class Bounds:
    """For parts at one place of their vectors: the own entry, the next nearest ones, and lower bounds for those and for all others."""

    def __init__(self, near: np.ndarray, lower: np.ndarray):
        self.near, self.lower = near, lower

    @classmethod
    def measured(cls, parts: np.ndarray, entries: np.ndarray, kept: int) -> Bounds:
        """Compare with all entries and keep the nearest one and the ``kept`` next."""
        kept = min(kept, len(entries) - 1)
        # Squares by matrix product are exact: all sums stay below 2^53.
        x, y = parts.astype(float), entries.astype(float)
        squares = (x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)
        ranked = squares.astype(np.int64) << 8 | np.arange(len(entries))
        if kept + 2 < len(entries):
            ranked = np.partition(ranked, kept + 1, axis=1)[:, : kept + 2]
        ranked = np.sort(ranked, axis=1)
        lower = np.full((len(parts), kept + 1), 65535, np.uint16)
        lower[:, : ranked.shape[1] - 1] = _root(ranked[:, 1:] >> 8)
        return cls((ranked[:, : kept + 1] & 255).astype(np.uint8), lower)

    def move(self, parts: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Find the nearest entries after these have moved by ``moved``; return how many stored ones had to be compared."""
        lower = self.lower.astype(np.int64)
        lower[:, :-1] -= moved[self.near[:, 1:]]
        lower[:, -1] -= moved.max(initial=0)
        # Ordered again: each bound holds for its entry and all behind it.
        lower = np.minimum.accumulate(np.maximum(lower, 0)[:, ::-1], axis=1)[:, ::-1]
        own = ((parts.astype(np.int64) - entries[self.near[:, 0]]) ** 2).sum(1)
        needed = (lower * lower <= own[:, None]).sum(1)
        self.lower = lower.astype(np.uint16)
        some = np.flatnonzero((needed > 0) & (needed < lower.shape[1]))
        if len(some):
            near = np.sort(self.near[some], axis=1)  # of entries at one distance the first wins
            ranked = np.sort(_ranked(parts[some], entries[near]), axis=1)
            self.near[some] = np.take_along_axis(near, ranked & 255, 1)
            self.lower[some, :-1] = np.minimum(_root(ranked[:, 1:] >> 8), self.lower[some, -1:])
        every = np.flatnonzero(needed == lower.shape[1])
        if len(every):
            new = Bounds.measured(parts[every], entries, lower.shape[1] - 1)
            self.near[every], self.lower[every] = new.near, new.lower
        return needed

    def keep(self, kept: int) -> None:
        """Store fewer entries; the first bound that goes becomes the outer one."""
        self.near, self.lower = self.near[:, : kept + 1], self.lower[:, : kept + 1]


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where the number of stored entries changes."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("near")).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(sizes, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield batch.slice(a, b - a)


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, last: bool) -> DataFrame:
    """Find the entries of all vectors. The result has their codes and errors, or else their bounds, and the sums of each entry's parts.

    ``rows`` has the vectors or, if the entries have moved by ``moved``, what the round before returned."""
    parts, entries, width = books.shape
    schema = T.StructType([f for f in rows.schema if f.name in ("key", "label")])
    schema = schema.add("code", "binary").add("error", "long") if last else schema.add("vector", "binary").add("near", "binary").add("lower", "binary").add("place", "integer").add("total", "long")
    arrow = to_arrow_schema(schema)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches if moved is None else _alike(batches):
            n = batch.num_rows
            if moved is None:
                vectors = _integers(batch.column("vector"), parts * width)
            else:
                vectors, near, lower = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t).reshape(n, -1) for c, t in (("vector", np.int32), ("near", np.uint8), ("lower", np.uint16)))
                near, lower = near.reshape(n, parts, -1), lower.reshape(n, parts, -1)
            cut, found, needed = vectors.reshape(n, parts, width), [], []
            for i in range(parts):
                if moved is None:
                    found.append(Bounds.measured(cut[:, i], books[i], max(1, entries // 8)))
                else:
                    found.append(Bounds(near[:, i].copy(), lower[:, i]))
                    needed.append(found[-1].move(cut[:, i], books[i], moved[i]))
            own = np.stack([x.near[:, 0] for x in found], 1)
            same = [batch.column(c) for c in arrow.names if c in ("key", "label")]
            if last:
                error = ((cut - books[np.arange(parts), own]).astype(np.int64) ** 2).sum((1, 2))
                yield pa.RecordBatch.from_arrays([*same, pa.array(map(bytes, own), pa.binary()), pa.array(error)], schema=arrow)
                continue
            if needed and n:
                enough = int(np.quantile(np.concatenate(needed), ENOUGH, method="higher"))
                for x in found:
                    x.keep(max(1, enough))
            for i in range(parts):
                for j in range(width):
                    sums[i, :, j] += np.bincount(own[:, i], cut[:, i, j], entries).astype(np.int64)
                sums[i, :, width] += np.bincount(own[:, i], minlength=entries)
            stored = [pa.array(map(np.ndarray.tobytes, x), pa.binary()) for x in (vectors, np.stack([x.near for x in found], 1), np.stack([x.lower for x in found], 1))]
            yield pa.RecordBatch.from_arrays([*same, *stored, pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], schema=arrow)
        if not last:
            full = np.flatnonzero(sums)
            empty = [pa.nulls(len(full), f.type) for f in arrow][:-2]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(full.astype(np.int32)), pa.array(sums.ravel()[full])], schema=arrow)

    return staged(rows.mapInArrow(assign, schema), "vector-codes")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Encode every vector by one byte per part, with codebooks of up to 256 entries (as many as there are vectors, at most).

    Entries start as the parts of the vectors with the smallest keys (null last). Returns the codebooks, by part,
    entry and component, and a table of key, label, ``code`` and ``error`` (the squared distance between the vector and what its code stands for).
    Vectors that are null or have components that are null, NaN or infinite are left out. Vectors shorter than the longest count as if
    they ended in zeros, and components beyond 8192 as that.
    """
    rows = vectors.where(_whole(vector)).select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow().column("vector").combine_chunks()
    books = _integers(first, parts * width).reshape(-1, parts, width).transpose(1, 0, 2).astype(np.int64)
    moved = None
    for _ in range(rounds if len(first) else 0):
        rows = _assign(rows, books, moved, last=False)
        sums = np.zeros(books[:, :, 0].size * (width + 1), np.int64)
        for place, total in rows.where("place is not null").groupBy("place").agg(F.sum("total")).collect():  # a few numbers per entry
            sums[place] = total
        sums = sums.reshape(parts, -1, width + 1)
        n = sums[:, :, width:]
        new = np.where(n > 0, sums[:, :, :width] // np.maximum(n, 1), books)
        moved = np.ceil(np.sqrt(((new - books) ** 2).sum(2)) * (1 + 1e-12)).astype(np.int64)
        rows, books = rows.where("place is null").drop("place", "total"), new
    coded = _assign(rows, books, moved, last=True)
    return coded.select(F.col("key").alias(key), F.col("label").alias(label), "code", "error"), books


def label_errors(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all vectors of the same label; nulls are one label."""
    sums = coded.groupBy(F.col(label).alias("same_label")).agg(F.sum("error").alias("label_error"))
    sums = staged(sums, "label-errors")
    sums = F.broadcast(sums) if sums.count() <= MOST_BROADCAST else sums
    return coded.join(sums, F.col(label).eqNullSafe(F.col("same_label"))).drop("same_label")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` in hex digits, with their errors and the digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return label_errors(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
