"""Running distinct-order counts per customer over streamed records.

The state is kept per (customer_id, order_id) pair by streaming
de-duplication, so it spreads over many keys even when one customer holds a
large share of all records; counting the surviving pairs per customer is a
second, small aggregation. The latest delivery time per customer is a plain
streaming maximum. Both results are complete tables rewritten each trigger,
one row per customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.sinks import read_layer

RECORD_SCHEMA = "customer_id STRING, order_id STRING, execution_datetime TIMESTAMP, delivery_id BIGINT"


@dataclass(frozen=True)
class CustomerOrderPaths:
    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest"


def _overwrite(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start(spark: SparkSession, records_folder: str, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two streaming aggregations over the records folder; return the queries."""
    paths = CustomerOrderPaths(root)
    records = spark.readStream.schema(RECORD_SCHEMA).parquet(records_folder)
    pairs = records.dropDuplicates(["customer_id", "order_id"])
    orders = pairs.groupBy("customer_id").agg(F.count("order_id").alias("orders"))
    latest = records.groupBy("customer_id").agg(F.max("execution_datetime").alias("last_delivered"))
    out = []
    for name, frame, path in (("orders", orders, paths.orders), ("latest", latest, paths.latest)):
        w = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(_overwrite(path))
            .option("checkpointLocation", f"{root}/_stream_{name}")
        )
        w = w.trigger(availableNow=True) if available_now else w
        out.append(w.start())
    return out


def result(spark: SparkSession, root: str) -> DataFrame:
    """``customer_id``, ``orders``, ``last_delivered``: the current running counts."""
    paths = CustomerOrderPaths(root)
    orders = read_layer(spark, paths.orders)
    latest = read_layer(spark, paths.latest).withColumnRenamed("customer_id", "__c")
    joined = orders.join(latest, orders["customer_id"].eqNullSafe(latest["__c"]), "full")
    return joined.select(
        F.coalesce("customer_id", "__c").alias("customer_id"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "last_delivered",
    )
