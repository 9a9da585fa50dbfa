"""Streams that find many loads at once, after they have not run for a while."""

from __future__ import annotations

import datetime as dt

from retailflow.streaming.baskets import LINES_SCHEMA, ORDERS_SCHEMA, BasketStreams
from retailflow.streaming.sales import RAW_SALES_SCHEMA, SalesStreams


def load(day):
    return dt.datetime(2024, 5, day)


def sale(date, price, day, category="Toys"):
    return (date, category, price, 0.0, "Retail", 1.0, 2, load(day), f"{day}.csv")


def sales_streams(spark, tmp_path, *drops):
    streams = SalesStreams(spark, str(tmp_path / "drops"), str(tmp_path / "out"), str(tmp_path / "state"))
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, RAW_SALES_SCHEMA).write.parquet(str(tmp_path / "drops" / str(i)))
        yield streams


def test_lateness_is_judged_by_load(spark, tmp_path):
    first = [sale("2024-04-30", 1.0, 1), sale("2024-04-01", 1.0, 2), sale("2024-05-20", 1.0, 2), sale("2024-05-01", 1.0, 3)]
    for streams in sales_streams(spark, tmp_path, first, [sale("2024-05-12", 1.0, 4), sale("2024-05-13", 1.0, 4)]):
        streams.process_daily()
    found = {str(r["date"]): (r["kept_rows"], r["revenue"], r["late_rows"]) for r in streams.daily().collect()}
    kept, late = (1, 2.0, 0), (0, None, 1)
    assert found == {"2024-04-30": kept, "2024-04-01": late, "2024-05-20": kept, "2024-05-01": late, "2024-05-12": late, "2024-05-13": kept}


def test_mart_is_kept_for_every_load(spark, tmp_path):
    first = [sale("2024-04-30", 1.0, 1), sale("2024-04-30", 1.0, 2), sale("2024-04-02", 3.0, 2), sale("2024-05-02", 5.0, 3)]
    for streams in sales_streams(spark, tmp_path, first, [sale("2024-04-03", 7.0, 4), sale("2024-05-02", 5.0, 4)]):
        streams.process_monthly()
    updates = {(r["_ingest_ts"].day, r["month"]): r["total_revenue"] for r in streams.monthly_updates().collect()}
    assert updates == {(1, 4): 2.0, (2, 4): 8.0, (3, 5): 10.0, (4, 4): 22.0}
    assert {r["month"]: r["total_revenue"] for r in streams.monthly().collect()} == {4: 22.0, 5: 10.0}


def baskets(spark, tmp_path, schema, *drops):
    streams = BasketStreams(spark, str(tmp_path / "out"), str(tmp_path / "state"))
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "drops" / str(i)))
        yield streams


def test_orders_of_a_product_count_once_over_batches(spark, tmp_path):
    first = [(1, 7, 1, 1, load(1), "a"), (1, 7, 2, None, load(2), "b"), (None, 7, 1, 1, load(2), "b")]
    for streams in baskets(spark, tmp_path, LINES_SCHEMA, first, [(1, 7, 1, 0, load(3), "c"), (2, 7, 1, 1, load(3), "c")]):
        streams.process_product_counts(str(tmp_path / "drops"))
    assert [tuple(r) for r in streams.product_counts().collect()] == [(7, 5, 2, 3)]


def test_orders_count_in_the_cell_of_their_first_load(spark, tmp_path):
    first = [(1, 5, "prior", 1, 3, 9, None, load(1), "a"), (1, 5, "prior", 1, 4, 9, None, load(2), "b")]
    second = [(1, 5, "prior", 1, 0, 1, None, load(3), "c"), (2, 5, "prior", 2, None, 1, None, load(3), "c")]
    for streams in baskets(spark, tmp_path, ORDERS_SCHEMA, first, second):
        streams.process_order_cells(str(tmp_path / "drops"))
    assert {(r["order_dow"], r["order_hour_of_day"], r["orders"]) for r in streams.order_cells().collect()} == {(3, 9, 1), (None, 1, 1)}
