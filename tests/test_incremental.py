"""Marts kept by load-time increments equal the batch marts, and reruns change nothing."""

import os

from pyspark.sql import functions as F
from shopmarts.plans import incremental
from shopmarts.sources import TableStore
from shopmarts.sources.schemas import SOURCE_SCHEMAS
from tests.rows import rows_of_spark


def _same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def test_received_rows_of_many_tasks_take_one_file_a_bucket(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), register=False)
    updater = incremental.OrderMartUpdater(spark, store, "fo", buckets=4)
    orders = spark.range(400).selectExpr("concat('o', id) order_id", "id session_id").repartition(6)
    for name, kind in ((f.name, f.dataType) for f in SOURCE_SCHEMAS["web_orders"].fields[2:]):
        orders = orders.withColumn(name, F.lit(None).cast(kind))
    updater.apply({"web_orders": orders})
    for layout in ("web_orders", "web_orders_by_session"):
        assert len(list((tmp_path / "store/fo/received" / layout).glob("seq=1/bucket=*/*.parquet"))) == 4
    assert updater.current().count() == 400
