"""Marts from catalog tables: the data dictionary, stored descriptions, and sources that lack a column."""

import os

import pytest

from shopmarts.plans import catalog
from shopmarts.plans.marts import MART_NAMES, build_marts
from shopmarts.sources import TableStore, read_sources
from shopmarts.sources.readers import SourceSchemaError
from tests.rows import rows_of_spark


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE catalog_test")
    yield "catalog_test"
    spark.sql("DROP DATABASE catalog_test CASCADE")


def test_marts_from_catalog_tables(spark, data_dir, tmp_path, database):
    folder = os.path.join(data_dir, "sf0.001")
    catalog.register_sources(spark, folder, database)
    spark.sql(f"DROP TABLE {database}.hr_quits")
    quits = read_sources(spark, folder)["hr_quits"]
    quits.selectExpr("QUIT_DATE AS Quit_Date", "employee_id AS EMPLOYEE_ID").write.saveAsTable(f"{database}.HR_QUITS")

    store = TableStore(spark, str(tmp_path / "store"))
    store.publish("dim_sku", spark.createDataFrame([], "item_name string, gross_units_sold long, returned_units long, net_units_sold long, avg_price_per_unit decimal(22,6), net_revenue decimal(38,2)"))
    found = catalog.publish_described_marts(spark, store, database, "2025-12-31").collect()
    marts = build_marts(read_sources(spark, folder), "2025-12-31")
    expected = []
    for name in MART_NAMES:
        rows = rows_of_spark(marts[name])
        assert sorted(map(repr, rows)) == sorted(map(repr, rows_of_spark(spark.table(name))))
        for i, f in enumerate(marts[name].schema.fields):
            expected.append((name, f.name, i + 1, f.dataType.simpleString(), catalog.MART_COLUMNS[name][f.name], sum(r[i] is not None for r in rows)))
    assert sorted(map(tuple, found)) == sorted(expected)
    comments = {c.name: c.description for c in spark.catalog.listColumns("dim_sku")}
    assert comments == catalog.MART_COLUMNS["dim_sku"]  # also where the table was there before


def test_source_without_a_needed_column_is_rejected(spark, database):
    spark.createDataFrame([(1, "home")], "session_id long, page string").write.saveAsTable(f"{database}.page_views")
    with pytest.raises(SourceSchemaError, match="missing column page_name"):
        catalog.read_catalog_source(spark, "page_views", database)
    spark.createDataFrame([(1, "home")], "Session_ID int, PAGE_NAME string").write.mode("overwrite").saveAsTable(f"{database}.page_views")
    assert [tuple(r) for r in catalog.read_catalog_source(spark, "Page_Views".lower(), database).collect()] == [(1, "home")]
