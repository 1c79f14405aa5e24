"""Stored layers, merges, per-file history and streaming on a tiny hand-built delivery set."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import brute
import tiny
from compare import bag
from strata.operators import history
from strata.operators.sinks import read_layer
from strata.operators.upsert import upsert
from strata.plans import bronze
from strata.queries import history as history_jobs
from strata.queries import layers, storage
from strata.schema import CUSTOMER_COUNTS, CUSTOMER_GROUP, DATA_COLUMNS, DATE_PARTITIONS, LAYER_COLUMNS
from strata.sources import records as rec
from strata.sources.tables import Deliveries


@pytest.fixture(scope="module")
def data():
    return tiny.write(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def want_bronze(data):
    return bag(list(brute.bronze(data).values()), LAYER_COLUMNS)


def test_tiny_has_the_intended_shape(data):
    recs = brute.records(data)
    assert len([r for r in recs if r["delivery_id"] == 2]) == 3
    short = [r for r in recs if r["row_id"] == 12][0]
    assert short["ship_date"] is None and short["sales"] is None
    two_lines = [r for r in recs if r["row_id"] == 11][0]
    assert two_lines["product_name"] == "Lamp\ntwo lines"


def test_bronze_ingest_stores_the_content(spark, data):
    got = storage.bronze_ingest(spark, data).collect()
    assert bag(got, LAYER_COLUMNS) == want_bronze(data)
    assert bag(layers.bronze_content(spark, data).collect(), LAYER_COLUMNS) == want_bronze(data)


def test_file_by_file_equals_one_batch_and_removes_emptied_days(spark, data, workdir):
    tables = Deliveries.load(spark, data)
    path = f"{workdir}/bronze"
    emptied = []
    for k in brute.file_order(data):
        one = tables.deliveries.where(F.col("delivery_id") == k)
        load = bronze.ingest(spark, tables.only(one), path)
        emptied += [(k, *p) for p in load.merge.emptied]
    assert emptied == [(3, 2018, 1, 2)]
    assert not os.path.exists(f"{path}/order_year=2018/order_month=1/order_day=2")
    got = read_layer(spark, path).collect()
    assert bag(got, LAYER_COLUMNS) == want_bronze(data)
    # Replaying an old and the newest file changes nothing.
    for k in (1, 4):
        one = tables.deliveries.where(F.col("delivery_id") == k)
        bronze.ingest(spark, tables.only(one), path)
    assert bag(read_layer(spark, path).collect(), LAYER_COLUMNS) == want_bronze(data)


def test_history_matches_sequential_replay(spark, data):
    touched, emptied, changes = set(), set(), {}
    for k, before, mine, after in brute.replay(data):
        for key, row in mine.items():
            touched.add((k, *brute.part(row)))
            if key in before:
                touched.add((k, *brute.part(before[key])))
        parts_before = {brute.part(r) for r in before.values()}
        parts_after = {brute.part(r) for r in after.values()}
        emptied |= {(k, *p) for p in parts_before - parts_after}
        ins = sum(1 for key in mine if key not in before)
        upd = sum(1 for key, r in mine.items() if key in before and any(r[c] != before[key][c] for c in DATA_COLUMNS))
        changes[k] = (ins, upd, len(mine) - ins - upd)
    got_t = {tuple(r) for r in history_jobs.upsert_touched_partitions(spark, data).collect()}
    got_e = {tuple(r) for r in history_jobs.emptied_partitions(spark, data).collect()}
    got_c = {r["delivery_id"]: (r["inserted"], r["updated"], r["unchanged"]) for r in history_jobs.delivery_change_counts(spark, data).collect()}
    assert got_t == touched
    assert got_e == emptied == {(3, 2018, 1, 2)}
    assert got_c == changes


def test_live_versions_at_cutoffs(spark, data):
    tables = Deliveries.load(spark, data)
    versions = history.file_versions(rec.prepared_records(tables))
    cutoffs = [dt.datetime(2018, 1, 6, 12), dt.datetime(2018, 1, 8), dt.datetime(2018, 1, 12)]
    live = history.live_at(versions, cutoffs).collect()
    recs = brute.records(data)
    for t in cutoffs:
        want = brute.bronze_of([r for r in recs if r["execution_datetime"] < t])
        got = [r for r in live if r["cutoff"] == t]
        assert bag(got, LAYER_COLUMNS) == bag(list(want.values()), LAYER_COLUMNS)


def test_schema_drift(spark, data):
    got = {r["delivery_id"]: (r["columns"], r["added"], r["removed"]) for r in history_jobs.delivery_schema_drift(spark, data).collect()}
    assert got[1][0] == 20 and len(got[1][1]) == 20
    assert got[2] == (19, [], ["channel"])
    assert got[3] == (20, ["channel"], [])
    assert got[4] == (20, [], [])


def test_quality_report_per_file(spark, data):
    rows = {(r["delivery_id"], r["check_name"], r["column_name"]): r["violations"] for r in layers.quality_bronze(spark, data).collect()}
    assert rows[(1, "surplus_row_id", "row_id")] == 2  # a repeated id and a NULL id
    assert rows[(1, "columns", None)] == 25
    assert rows[(2, "columns", None)] == 24
    assert rows[(2, "missing", "sales")] == 1  # the short record
    assert rows[(3, "missing", "order_id")] == 1
    assert rows[(4, "missing", "sales")] == 1


def test_store_short_records(spark, data):
    from strata.queries import store

    got = [tuple(r) for r in store.store_short_records(spark, data).collect()]
    assert got == [(2, 5, 3, 19)]


@pytest.fixture()
def dated(spark):
    def make(rows, ts, extra=None):
        schema = "row_id bigint, v string, order_date date, execution_datetime timestamp"
        df = spark.createDataFrame([(r, v, d, ts) for r, v, d in rows], schema)
        df = df.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date"), "order_day": F.dayofmonth("order_date")})
        if extra:
            df = df.withColumns(extra)
        return df

    return make


def merge(spark, df, path):
    return upsert(spark, df, path, "row_id", [F.col("execution_datetime").desc_nulls_last()], DATE_PARTITIONS)


def test_upsert_scenarios(spark, dated, workdir):
    path = f"{workdir}/t"
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    t1, t2, t0 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2023, 1, 1)
    first = merge(spark, dated([(1, "a", d1), (1, "a2", d1), (2, "b", d2), (None, "n", d1), (None, "m", d1)], t1), path)
    assert first.first_load
    assert sorted((r["row_id"] or 0, r["v"]) for r in first.table.collect()) == [(0, "m"), (1, "a"), (2, "b")]

    # Update row 2 into another day (its old day empties), add a column, keep row 1.
    res = merge(spark, dated([(2, None, d3)], t2, {"channel": F.lit("web")}), path)
    assert res.emptied == [(2020, 1, 2)]
    assert not os.path.exists(f"{path}/order_year=2020/order_month=1/order_day=2")
    rows = {r["row_id"]: r for r in res.table.collect()}
    assert rows[2]["v"] is None and rows[2]["channel"] == "web" and rows[2]["order_date"] == d3
    assert rows[1]["channel"] is None and rows[1]["v"] == "a"

    before = bag(read_layer(spark, path).collect())
    # An older batch and an empty batch change nothing.
    merge(spark, dated([(1, "old", d1)], t0), path)
    merge(spark, dated([], t2), path)
    assert bag(read_layer(spark, path).collect()) == before

    # A value that does not fit the stored type fails before anything is written.
    bad = spark.createDataFrame([("x", "z", d1, t2)], "row_id string, v string, order_date date, execution_datetime timestamp")
    bad = bad.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date"), "order_day": F.dayofmonth("order_date")})
    with pytest.raises(Exception):
        merge(spark, bad, path)
    assert bag(read_layer(spark, path).collect()) == before


def test_medallion_restart_equals_run(spark, data):
    run = {r["layer"]: (r["rows"], r["columns"]) for r in storage.medallion_run(spark, data).collect()}
    again = {r["layer"]: (r["rows"], r["columns"]) for r in storage.medallion_restart(spark, data).collect()}
    assert run == again
    assert run["bronze"] == (len(brute.bronze(data)), 25)
    assert run["silver"][1] == 25 and run["gold_sales"][1] == 10 and run["gold_customers"][1] == 11


def test_exports_round_trip(spark, data):
    manifest = {r["layer"]: (r["rows"], r["columns"]) for r in storage.layers_export(spark, data).collect()}
    loaded = {r["layer"]: r["rows"] for r in storage.dataset_load(spark, data).collect()}
    assert {k: v[0] for k, v in manifest.items()} == loaded
    assert manifest["bronze"][1] == 25 and manifest["gold_customers"][1] == 11
    back = storage.csv_export(spark, data).collect()
    silver = {r["row_id"]: r for r in layers.silver_content(spark, data).collect()}
    assert len(back) == len(silver)
    for r in back:
        s = silver[int(r["row_id"]) if r["row_id"] is not None else None]
        assert r["customer_name"] == (s["customer_name"] or None)
        assert r["product_name"] == (s["product_name"] or None)


def test_partitioned_sinks(spark, data):
    days = storage.sink_by_date(spark, data).collect()
    assert sum(r["rows"] for r in days) == len(brute.bronze(data))
    assert any(r["order_year"] is None for r in days)
    segs = storage.sink_by_segment(spark, data).collect()
    assert sum(r["rows"] for r in segs) == layers.gold_customers_counts(spark, data).count()


def test_inspection(spark, data):
    prof = storage.layer_inspect(spark, data).collect()
    assert len(prof) == 25 and prof[0]["name"] == "row_id" and prof[0]["columns"] == 25
    with pytest.raises(ValueError):
        storage.layer_inspect(spark, data, layer="platinum")
    top = storage.preview_rows(spark, data, n=2).collect()
    assert [r["row_id"] for r in top] == [1, 2]
    assert storage.preview_rows(spark, data, n=0).count() == 0


def test_not_a_python_udf_anywhere(spark, data):
    plan = layers.gold_customers_counts(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_late_arrivals(spark, data):
    from strata.queries import keys

    got = {r["delivery_id"]: r for r in keys.late_arrivals(spark, data, days=3).collect()}
    recs = brute.records(data)
    for k, r in got.items():
        mine = [x for x in recs if x["delivery_id"] == k]
        delays = [(x["execution_datetime"].date() - x["order_date"]).days for x in mine if x["order_date"]]
        assert r["records"] == len(mine)
        assert r["late_records"] == sum(1 for d in delays if d > 3)
        assert r["undated"] == sum(1 for x in mine if x["order_date"] is None)
        assert r["max_delay_days"] == (max(delays) if delays else None)


def test_counts_at_month_ends_move_each_line_once(spark, data):
    found = history_jobs.customer_counts_point_in_time(spark, data)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(") < plan.index("RepartitionByExpression")  # the upper step comes first in the text
    got = {tuple(r[c] for c in ("as_of", *CUSTOMER_GROUP)): tuple(r[c] for c in CUSTOMER_COUNTS) for r in found.collect()}
    want = {}
    for end in history_jobs.month_ends(2018):
        known = [r for r in brute.records(data) if r["execution_datetime"].date() <= end]
        want |= {(end, *k): v for k, v in brute.customer_counts(brute.silver_of(brute.bronze_of(known)), end).items()}
    assert got == want
