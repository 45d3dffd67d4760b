"""Atomic publishing, landing with schema checks, and results independent of partitioning."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from shopmarts.sources import TableStore
from shopmarts.sources.bucketed import BucketedTable


def test_partial_version_is_never_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), register=False)
    first = store.publish("t", spark.range(3))
    # A later version whose write stopped before its commit marker.
    partial = tmp_path / "store" / "t" / "v9999999999999-deadbeef"
    partial.mkdir()
    pq.write_table(pa.table({"id": [7, 8]}), str(partial / "part-0.parquet"))
    assert store.current("t") == first
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    second = store.publish("t", spark.range(5), meta={"k": 1})
    assert store.current("t") == second and store.meta("t") == {"k": 1}
    assert store.read("t").count() == 5


def test_bucketed_table_keeps_its_bucket_count(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "t", "id", 4)
    rows = spark.range(20).selectExpr("id", "0L AS v")
    table.upsert(rows, rows.select(rows.id.alias("k")), {"n": 1})
    reopened = BucketedTable(spark, str(tmp_path), "t", "id", 64)
    assert reopened.buckets == 4
    change = spark.createDataFrame([(3, 7)], "id bigint, v bigint")
    reopened.upsert(change, change.select(change.id.alias("k")), {"n": 2})
    got = {r.id: r.v for r in reopened.read().collect()}
    assert len(got) == 20 and got[3] == 7 and reopened.meta() == {"n": 2}
