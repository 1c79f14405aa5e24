"""Bring the rows of each table partition together in tasks of about even size.

A wide row takes many times its stored size when it is shuffled by itself. Here each task packs
the rows that it has for another one as Parquet, so that far fewer bytes move and
little has to be kept in memory meanwhile. The sizes of the table's partitions are known before: small ones
share a task, and one that is too large for a task is dealt to several.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows that one task writes, and those that it packs at a time.
TASK_ROWS = 250_000

_TASK, _TASKS = "__task", "__tasks"


def partition_sizes(df: DataFrame, partition_cols: Sequence[str]) -> dict[tuple, int]:
    """Rows per table partition; as many entries as the table has folders."""
    return {tuple(r)[:-1]: r[-1] for r in df.groupBy(*partition_cols).agg(F.count(F.lit(1))).collect()}


def deal(sizes: Mapping[tuple, int], task_rows: int = TASK_ROWS) -> tuple[list[tuple], int]:
    """Per partition its values, its first task and its number of tasks; and the number of all tasks."""
    places, task, held = [], 0, 0
    for values, rows in sorted(sizes.items(), key=lambda x: [(v is None, str(v)) for v in x[0]]):
        if held and held + rows > task_rows:
            task, held = task + 1, 0
        tasks = max(1, -(-rows // task_rows))
        places.append((*values, task, tasks))
        task, held = (task + tasks, 0) if tasks > 1 else (task, held + rows)
    return places, task + 1


def _pack(batches: Iterator[pa.RecordBatch], pack_rows: int) -> Iterator[pa.RecordBatch]:
    def packed(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        tasks = rows.column(_TASK).to_numpy()
        order = np.argsort(tasks, kind="stable")
        rows, tasks = rows.drop_columns([_TASK]).take(order).combine_chunks(), tasks[order]
        starts = np.flatnonzero(np.diff(tasks, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(tasks)]):
            sink = pa.BufferOutputStream()
            pq.write_table(rows.slice(start, end - start), sink, compression="zstd", write_statistics=False, store_schema=False)
            yield pa.RecordBatch.from_arrays([pa.array(tasks[start : start + 1]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], [_TASK, "rows"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= pack_rows:
            yield from packed(held)
            held, n = [], 0
    if n:
        yield from packed(held)


def regroup(df: DataFrame, partition_cols: Sequence[str], sizes: Mapping[tuple, int], task_rows: int = TASK_ROWS) -> DataFrame:
    """The same rows, dealt to tasks by table partition. ``sizes`` are those of ``partition_sizes``, at least roughly."""
    fields = [df.schema[c] for c in partition_cols]
    names = [f"__of_{f.name}" for f in fields]
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, fields)]).add(_TASK, "integer").add(_TASKS, "integer")
    dealt, tasks = deal(sizes, task_rows)
    places = df.sparkSession.createDataFrame(dealt, schema)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(partition_cols, names)])
    # Equal rows go to the same task, also when a lost one is run again.
    part = F.pmod(F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind]), F.col(_TASKS)).cast("int")
    task = F.coalesce(F.when(F.col(_TASKS) > 1, F.col(_TASK) + part).otherwise(F.col(_TASK)), F.lit(0))
    rows = df.join(F.broadcast(places), same, "left").select(*df.columns, task.alias(_TASK))
    arrow = to_arrow_schema(df.schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("rows"):
                yield from pq.read_table(pa.BufferReader(packed.as_buffer())).cast(arrow).to_batches(max_chunksize=10_000)

    packed = rows.mapInArrow(lambda batches: _pack(batches, task_rows), f"{_TASK} int, rows binary")
    return packed.repartitionById(tasks, F.col(_TASK)).mapInArrow(unpack, df.schema)
