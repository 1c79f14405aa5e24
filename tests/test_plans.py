"""Physical plan shapes that matter at scale."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.upsert import _partition_key
from strata.queries import layers
from strata.schema import DATE_PARTITIONS
from strata.sources import records as rec
from strata.sources.tables import Deliveries
from strata.plans import bronze


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_the_shuffle(spark, small):
    rows = bronze.bronze_rows(rec.prepared_records(Deliveries.load(spark, small)))
    p = plan(rows)
    assert "WindowGroupLimit" in p and "Partial" in p


def test_customer_counts_have_no_expand_and_no_python(spark, small):
    p = plan(layers.gold_customers_counts(spark, small))
    assert "Expand" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_store_reader_stays_in_the_jvm(spark, small):
    from strata.queries import store

    p = plan(store.store_csv_scan(spark, small))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_touched_partitions_prune_the_scan(spark, workdir):
    df = spark.createDataFrame(
        [(i, dt.date(2020, 1, 1 + i % 5)) for i in range(50)], "row_id bigint, order_date date"
    ).withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date"), "order_day": F.dayofmonth("order_date")})
    df.write.partitionBy(*DATE_PARTITIONS).parquet(f"{workdir}/t")
    stored = spark.read.parquet(f"{workdir}/t")
    picked = stored.where(_partition_key(DATE_PARTITIONS).isin(["2020\u00011\u00012"]))
    text = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    assert picked.count() == 10
