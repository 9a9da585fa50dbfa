"""Customers per span of hours against exact distinct counts."""

from retailflow.plans.customer_windows import customers_by_time_window_job

from .conftest import data_root


def test_every_window_is_close_to_the_exact_count(spark):
    root = data_root("sf0.01")
    latest = {}
    for r in spark.read.parquet(f"{root}/grocery_orders.parquet").collect():
        rank = (r["_ingest_ts"], r["_source_file"], *((v is not None, v or 0) for v in (r["user_id"], r["order_dow"], r["order_hour_of_day"])))
        if r["order_id"] not in latest or rank > latest[r["order_id"]][0]:
            latest[r["order_id"]] = (rank, r["order_dow"], r["order_hour_of_day"], r["user_id"])
    cells = {}
    for _, day, hour, user in latest.values():
        cells.setdefault((day, hour), []).append(user)
    found = customers_by_time_window_job(spark, root).collect()
    assert len(found) == len({r[:3] for r in found}) == 2100
    for r in found:
        orders = [u for hour in range(r["from_hour"], r["to_hour"] + 1) for u in cells.get((r["order_dow"], hour), [])]
        exact = len(set(orders) - {None})
        assert r["orders"] == len(orders)
        assert abs(r["customers"] - exact) <= 0.03 * exact
