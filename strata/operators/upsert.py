"""Latest-wins upsert of a batch into a partitioned Parquet table.

The table is plain Parquet in folders per partition value. A merge:

1. reduces the batch to its newest row per key;
2. finds the touched partitions: those of the batch, plus those holding a
   stored row whose key (NULL matching NULL) is in the batch; only key and
   partition columns are scanned for this, and the partition list (bounded by
   the number of partitions, not rows) is gathered on the driver;
3. reads only the touched partitions (partition pruning), ranks them with the
   batch, newest version first and batch before stored on equal versions;
4. stages the result as Parquet in the shared checkpoint folder: the write then
   never reads the files it replaces;
5. writes with dynamic partition overwrite, so untouched partitions stay;
6. replaces partitions the merge emptied with no rows, through a static
   partition overwrite on a session-catalog table over the same folder.

A batch value that does not fit the stored column type raises during step 4,
before anything is written; so does a corrupt stored file in a touched
partition. The table is unchanged in both cases.

The merge assumes one writer. A log beside the table notes the staged rows
before step 5 and the end of the merge after step 6. The next merge completes
one that was stopped in between, so no stored row is lost.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key
from strata.operators.matching import match_keys
from strata.operators.regroup import partition_sizes
from strata.operators.repeats import latest_of_stored
from strata.operators.sinks import read_layer, write_partitioned
from strata.session import scratch_dir

_SRC = "__stored"
_KEY = "__key"
_SEP = "\u0001"
_NULL = "\u0000"


@dataclass
class MergeResult:
    """Outcome of a merge: the partitions it rewrote or removed, and the table read afresh.

    The table is read only when ``table`` is first used: reading merges the
    schemas of all stored files, which callers that only merge can skip.
    """

    spark: SparkSession
    path: str
    first_load: bool
    touched: list[tuple] = field(default_factory=list)
    emptied: list[tuple] = field(default_factory=list)
    empty: DataFrame | None = None
    _table: DataFrame | None = field(default=None, repr=False)

    @property
    def table(self) -> DataFrame:
        if self._table is None:
            stored = read_existing(self.spark, self.path)
            self._table = stored if stored is not None else self.empty
        return self._table


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when the path is absent or holds no data files.

    Any other failure (such as a corrupt footer) is raised, never taken for
    a first load.
    """
    try:
        return read_layer(spark, path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A stored table whose columns are known, or None when the path is absent. No footers are read to find them."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _strict_cast(c: str, target: T.DataType) -> Column:
    col = F.col(c)
    cast = col.try_cast(target)
    msg = f"value of column {c} does not fit stored type {target.simpleString()}"
    return F.when(col.isNotNull() & cast.isNull(), F.raise_error(F.lit(msg))).otherwise(cast).alias(c)


def align_to(batch: DataFrame, stored_schema: T.StructType) -> DataFrame:
    """Cast batch columns to the stored types; a value that would be lost raises at run time."""
    stored = {f.name: f.dataType for f in stored_schema.fields}
    cols = []
    for f in batch.schema.fields:
        target = stored.get(f.name)
        if target is None or target == f.dataType or isinstance(target, T.NullType):
            cols.append(F.col(f.name))
        else:
            cols.append(_strict_cast(f.name, target))
    return batch.select(*cols)


def _partition_key(partition_cols: Sequence[str]) -> Column:
    return F.concat_ws(_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit(_NULL)) for c in partition_cols])


def in_partitions(partition_cols: Sequence[str], partitions: Sequence[tuple]) -> Column:
    """Whether a row lies in one of the partitions; a reader then opens only those."""
    return _partition_key(partition_cols).isin([_SEP.join(_NULL if v is None else str(v) for v in p) for p in partitions])


def _spec(partition_cols: Sequence[str], values: tuple) -> str:
    parts = []
    for c, v in zip(partition_cols, values):
        lit = "null" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
        parts.append(f"`{c}` = {lit}")
    return ", ".join(parts)


def remove_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    partitions: Sequence[tuple],
) -> None:
    """Replace each listed partition of the table at ``path`` with no rows.

    A session-catalog table is declared over the folder for the duration of
    the call; ``INSERT OVERWRITE ... PARTITION`` with an empty source makes
    Spark clear that partition. Dropping the declared table keeps the data.
    Partition columns are declared as text, which can name a NULL partition.
    """
    if not partitions:
        return
    pset = set(partition_cols)
    data_fields = [f for f in schema.fields if f.name not in pset]
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields] + [f"`{c}` STRING" for c in partition_cols])
    name = f"strata_merge_{uuid.uuid4().hex}"
    view = f"{name}_none"
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)}) LOCATION '{location}'"
    )
    try:
        spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(view)
        for values in partitions:
            spec = _spec(partition_cols, values)
            if None not in values:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec})")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(view)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: str,
    version: Sequence[Column],
    partition_cols: Sequence[str],
    stored_version: Callable[[DataFrame], DataFrame] | None = None,
    helper_columns: Sequence[str] = (),
    batch_unique: bool = False,
    batch_grouped: bool = False,
    batch_stored: bool = False,
) -> MergeResult:
    """Merge ``batch`` into the table at ``path`` by ``key``; the newest whole row wins.

    ``version`` are descending sort expressions that must resolve on both batch
    and stored rows. ``stored_version`` adds columns that ``version`` needs to
    stored rows (for example a tie-break looked up from lineage).
    ``helper_columns`` are dropped before writing. Stored rows without a batch
    key stay; nothing is deleted; a column only in the batch is NULL for other
    rows, and a stored column missing from the batch becomes NULL for replaced
    rows. Merging the same batch again changes nothing. ``batch_unique`` says
    the batch already holds one row per key, which saves ranking it;
    ``batch_grouped`` that it is read from a table with the same partitions, which
    saves a first load its shuffle; and ``batch_stored`` that reading it again is
    cheap: then only rows whose key repeats are ranked.
    """
    pcols = list(partition_cols)

    def newest(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
        return latest_of_stored(spark, rows, key, order) if batch_stored else latest_per_key(rows, key, order)

    latest = batch if batch_unique else newest(batch, version)
    number = finish_merge(spark, path, pcols) + 1
    stored = read_existing(spark, path)

    if stored is None:
        sizes = partition_sizes(batch, pcols) if batch_stored else None
        return _first_load(spark, latest.drop(*helper_columns), path, pcols, number, batch_grouped, sizes)

    latest = align_to(latest, stored.schema)
    keys = latest.select(F.col(key).alias(_KEY))
    moved = stored.select(key, *pcols).join(keys, F.col(key).eqNullSafe(F.col(_KEY)), "left_semi")
    touched_df = latest.select(*pcols).unionByName(moved.select(*pcols)).distinct()
    touched = [tuple(r) for r in touched_df.collect()]
    if not touched:
        return MergeResult(spark, path, first_load=False, _table=stored)

    old = stored.where(in_partitions(pcols, touched))
    if stored_version is not None:
        old = stored_version(old)
    both = old.withColumn(_SRC, F.lit(1)).unionByName(latest.withColumn(_SRC, F.lit(0)), allowMissingColumns=True)
    merged = newest(both, [*version, F.col(_SRC).asc()])
    return _store(spark, path, merged.drop(_SRC, *helper_columns), pcols, touched, number)


def _first_load(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    pcols: list[str],
    number: int,
    grouped: bool = False,
    sizes: Mapping[tuple, int] | None = None,
) -> MergeResult:
    merge_id = uuid.uuid4().hex
    _log_merge(spark, path, [MergeStep(merge_id, number, None, "[]", None)] * 2)
    write_partitioned(rows, path, pcols, overwrite="dynamic", mode="append", grouped=grouped, sizes=sizes)
    return MergeResult(spark, path, first_load=True, empty=rows.limit(0))


def replace_rows(spark: SparkSession, gone: DataFrame, rows: DataFrame, path: str, keys: Sequence[str], partition_cols: Sequence[str]) -> MergeResult:
    """Delete the stored rows whose ``keys`` are in ``gone`` (NULL matching NULL) and add ``rows``.

    Only partitions that lose or gain rows are rewritten, and those left empty are removed. With no table
    stored, ``rows`` become one.
    """
    pcols = list(partition_cols)
    number = finish_merge(spark, path, pcols) + 1
    stored = read_existing(spark, path)
    if stored is None:
        return _first_load(spark, rows, path, pcols, number)
    rows = align_to(rows, stored.schema)
    touched = match_keys(stored, gone, keys).select(*pcols).unionByName(rows.select(*pcols)).distinct()
    touched = [tuple(r) for r in touched.collect()]
    if not touched:
        return MergeResult(spark, path, first_load=False, _table=stored)
    kept = match_keys(stored.where(in_partitions(pcols, touched)), gone, keys, "left_anti")
    return _store(spark, path, kept.unionByName(rows, allowMissingColumns=True), pcols, touched, number)


def _store(spark: SparkSession, path: str, merged: DataFrame, pcols: list[str], touched: list[tuple], number: int) -> MergeResult:
    """Stage the rows of all ``touched`` partitions, then replace these."""
    stage = scratch_dir(spark, "merge")
    merged.write.parquet(stage)
    merged = spark.read.schema(merged.schema).parquet(stage)

    sizes = partition_sizes(merged, pcols)
    emptied = [t for t in touched if t not in sizes]
    step = MergeStep(uuid.uuid4().hex, number, stage, _as_text(emptied), _as_text(touched))
    _log_merge(spark, path, [step])
    _replace(spark, path, merged, pcols, emptied, sizes)
    _log_merge(spark, path, [step._replace(stage=None)])
    return MergeResult(spark, path, first_load=False, touched=touched, emptied=emptied)


def _replace(
    spark: SparkSession,
    path: str,
    merged: DataFrame,
    partition_cols: Sequence[str],
    emptied: Sequence[tuple],
    sizes: Mapping[tuple, int] | None = None,
) -> None:
    """Write the partitions of ``merged`` and clear those the merge emptied; doing it again changes nothing."""
    write_partitioned(merged, path, partition_cols, overwrite="dynamic", sizes=sizes)
    remove_partitions(spark, path, merged.schema, partition_cols, emptied)


def _merge_log(path: str) -> str:
    return f"{path.rstrip('/')}_merges"


class MergeStep(NamedTuple):
    """A row of the merge log; a merge has one when it starts, with its staged rows, and one when it ends.

    ``touched`` is null where a merge may have touched any partition."""

    merge_id: str
    number: int
    stage: str | None
    emptied: str
    touched: str | None


def _as_text(partitions: Sequence[tuple]) -> str:
    return json.dumps([[None if v is None else str(v) for v in p] for p in partitions])


_STEPS = "merge_id STRING, number LONG, stage STRING, emptied STRING, touched STRING"


def _log_merge(spark: SparkSession, path: str, steps: list[MergeStep]) -> None:
    rows = spark.createDataFrame(steps, _STEPS)
    rows.coalesce(1).write.mode("append").parquet(_merge_log(path))


def finish_merge(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> int:
    """Complete a merge into ``path`` that was stopped while it replaced partitions, from its staged rows.

    Returns the number of merges so far."""
    log = read_stored(spark, _merge_log(path), _STEPS)
    if log is None:
        return 0
    merges = log.groupBy("merge_id", "number", "emptied", "touched").agg(F.count(F.lit(1)).alias("n"), F.max("stage").alias("stage"))
    for merge in merges.where("n = 1").collect():  # one writer: at most one
        emptied = [tuple(p) for p in json.loads(merge.emptied)]
        _replace(spark, path, spark.read.parquet(merge.stage), partition_cols, emptied)
        _log_merge(spark, path, [MergeStep(merge.merge_id, merge.number, None, merge.emptied, merge.touched)])
    return log.agg(F.max("number")).first()[0]


def touched_since(spark: SparkSession, path: str, number: int) -> list[tuple] | None:
    """The partitions that merges after the first ``number`` ones may have changed, or None if that can be any."""
    log = read_stored(spark, _merge_log(path), _STEPS)
    if log is None or log.agg(F.max("number")).first()[0] < number:
        return None
    found = [r.touched for r in log.where(F.col("number") > number).select("touched").distinct().collect()]
    return None if None in found else sorted({tuple(p) for x in found for p in json.loads(x)}, key=str)
