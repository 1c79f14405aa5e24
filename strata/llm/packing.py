"""Pack documents into as few token sequences as possible.

Which lengths go together is a linear program over the histogram of lengths: one
variable per way to fill a sequence, one covering constraint per length. It is
solved by multiplicative weights: lengths that are covered badly gain weight,
and a knapsack over the weights finds the next filling. Rounding down leaves few
pieces over, which are packed by best fit. The program's size depends on the
sequence length alone; the pieces are then dealt to their places in Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.staging import staged
from strata.llm.tokens import tokenizer_json, with_end, worker_tokenizer
from strata.llm.words import small_batches

#: How fast a length loses weight as it is covered.
RATE = 8.0
#: Fillings from the program are used if they are this full; the rest is packed by best fit.
FULL = 0.9995

Filling = tuple[tuple[int, int], ...]


def _knapsack(lengths: np.ndarray, worth: np.ndarray, room: int) -> np.ndarray:
    """For every size up to ``room`` the length that the most valuable multiset of that size ends with, or 0 for none."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    reach = np.searchsorted(lengths, np.arange(room + 1), "right")
    for size in range(int(lengths[0]), room + 1):
        values = worth[: reach[size]] + best[size - lengths[: reach[size]]]
        k = int(values.argmax())
        best[size] = max(values[k], best[size - 1])
        last[size] = lengths[k] if values[k] > best[size - 1] else 0
    return last


def _filling(last: np.ndarray, first: int) -> Filling:
    """The best way to fill a sequence that holds a piece of length ``first``."""
    taken, size = {first: 1}, len(last) - 1 - first
    while size > 0:
        length = int(last[size])
        if length:
            taken[length] = taken.get(length, 0) + 1
        size -= length or 1
    return tuple(sorted(taken.items(), reverse=True))


def _fractional(counts: np.ndarray, room: int, steps: int) -> dict[Filling, float]:
    """Fillings with how often to use them, so that together they cover ``counts`` (by length) evenly and at most once."""
    lengths = np.flatnonzero(counts)
    need = counts[lengths].astype(float)
    place = np.zeros(room + 1, np.int64)
    place[lengths] = np.arange(len(lengths))
    covered, used = np.zeros(len(lengths)), {}
    for _ in range(steps):
        weight = np.exp(-RATE * (covered - covered.min()))
        last = _knapsack(lengths, weight / need, room)
        # One knapsack prices a filling for each length; those that are covered worst get theirs.
        for i in np.argsort(covered, kind="stable")[: max(1, len(lengths) // 4)]:
            filling = _filling(last, int(lengths[i]))
            at, n = place[[x for x, _ in filling]], np.array([k for _, k in filling])
            times = float((need[at] / n).min()) / 4
            covered[at] += times * n / need[at]
            used[filling] = used.get(filling, 0.0) + times
    # Scaled so that no length is used more often than it occurs.
    most = float(covered.max())
    return {filling: times / most for filling, times in used.items()}


def _best_fit(left: np.ndarray, room: int) -> dict[int, int]:
    """Fill a sequence from what is left: the largest piece first, then one or two that fill it up, if there are any."""
    left, filling = left.copy(), {}
    while room and left[: room + 1].any():
        fits = left[: room + 1] > 0
        pairs = np.flatnonzero(fits & fits[::-1])
        pairs = pairs[(pairs * 2 != room) | (left[pairs] > 1)]
        length = room if filling and fits[room] else int(pairs[-1]) if filling and len(pairs) else int(np.flatnonzero(fits)[-1])
        filling[length] = filling.get(length, 0) + 1
        left[length] -= 1
        room -= length
    return filling


def plan_sequences(counts: np.ndarray, room: int, steps: int = 60) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each; every one of ``counts[length]`` pieces gets one place."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(filling: Filling, times: int) -> None:
        if times > 0:
            plan.append((filling, times))
            for length, n in filling:
                left[length] -= n * times

    use(((room, 1),), int(left[room]))
    while left.any():
        before = int(left.sum())
        fractional = _fractional(left, room, steps)
        for filling, times in sorted(fractional.items(), key=lambda x: -x[1]):
            if sum(length * n for length, n in filling) >= FULL * room:
                use(filling, min(int(times), *(int(left[length]) // n for length, n in filling)))
        if int(left.sum()) > before * 0.7:
            break
    while left.any():
        filling = _best_fit(left, room)
        use(tuple(filling.items()), min(int(left[length]) // n for length, n in filling.items()))
    return plan


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, room: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and give every piece a place in a sequence of ``room`` ids.

    Only longer documents are cut, into pieces of ``room`` ids. Returns per piece the key, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    A null text counts as empty: a piece of one id. Rows that share a key are packed each for itself.
    """
    schema = T.StructType().add("key", docs.schema[key].dataType).add("piece", "integer").add("start", "long").add("length", "long")
    schema = schema.add("ids_crc32", "long").add("part", "integer").add("place", "long")
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = worker_tokenizer(tokenizer_json), TaskContext.get().partitionId(), np.zeros(room + 1, np.int64)
        for batch in small_batches(batches, "text", 1 << 20):
            ids, ends = with_end(*tokenizer.encode(batch.column("text").to_pylist()), end_id)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // room)
            rows = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * room
            length = np.minimum(sizes[rows] - start, room)
            at, raw = (ends - sizes)[rows] + start, ids.astype("<u4")
            crc = [zlib.crc32(raw[a : a + n].data) for a, n in zip(at.tolist(), length.tolist())]
            # The place of a piece among those of its length, in this part.
            place = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
            seen += np.bincount(length, minlength=room + 1)
            columns = [batch.column("key").take(pa.array(rows)), piece, start, length, crc, np.full(len(rows), part), place]
            yield pa.RecordBatch.from_arrays([pa.array(x).cast(f.type) if not isinstance(x, pa.Array) else x.cast(f.type) for x, f in zip(columns, arrow)], schema=arrow)

    pieces = staged(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema), "packing-pieces")
    parts = staged(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "packing-lengths")
    counts = np.zeros(room + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("pieces")).collect():  # at most ``room`` rows
        counts[length] = n

    # Runs of places: from a place on, pieces of a length go to consecutive sequences, at one offset.
    runs, sequence, dealt = [], 0, np.zeros(room + 1, np.int64)
    for filling, times in plan_sequences(counts, room):
        offset = 0
        for length, n in filling:
            for _ in range(n):
                runs.append((length, dealt[length], sequence, offset))
                dealt[length] += times
                offset += length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, place: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() << 48 | place.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 2] + place.to_numpy() - runs[run, 1], "offset": runs[run, 3]})

    earlier = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    seated = pieces.join(parts.select("part", "length", earlier.alias("earlier")), ["part", "length"])
    seated = seated.withColumn("seat", seat("length", F.col("place") + F.col("earlier")))
    return seated.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "seat.*")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1, room: int = 4096) -> DataFrame:
    """Pack all ``documents``; ``tokenizer`` is a JSON file's path, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json("word_bpe_49k.json", tokenizer), end_id, room)
