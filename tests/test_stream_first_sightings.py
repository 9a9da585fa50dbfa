"""Streamed sales whose drops share one load time."""

from __future__ import annotations

from retailflow.plans.sales import RAW_COLUMNS, clean_sales
from retailflow.sources.tables import SHOP_SALES, read_raw
from retailflow.streaming.sales import SalesStreams

from .conftest import data_root, spark_rows


def test_rows_of_one_load_time_may_arrive_in_several_batches(spark, tmp_path):
    rows = read_raw(spark, data_root("odd"), SHOP_SALES).select(*RAW_COLUMNS)
    load = rows.groupBy("_ingest_ts").count().orderBy("count", ascending=False).first()[0]
    drop = rows.filter(rows["_ingest_ts"] == load).checkpoint()
    streams = SalesStreams(spark, str(tmp_path / "drops"), str(tmp_path / "out"), str(tmp_path / "state"))
    for i, part in enumerate((drop.filter("units_sold % 2 = 0"), drop, drop.filter("price > 10"))):
        part.write.parquet(str(tmp_path / "drops" / str(i)))
        streams.process_silver()
    assert spark_rows(streams.silver()) == spark_rows(clean_sales(drop))
