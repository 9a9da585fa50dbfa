"""Erasing customers from the stored grocery tables and marts.

All orders of the customers go, with every line of them, from the raw tables and
the cleaned order lines; the marts are built again from what is left.  Order
lines are cleaned order by order, so the cleaned lines of other orders
stay as they are.  Older versions of the tables still hold the erased rows and
are removed at the end.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.relational import broadcast_up_to
from retailflow.plans.baskets import enrich_order_lines, orders_by_dow_hour, top_products
from retailflow.plans.sales import stamp
from retailflow.sources.lake import Lakehouse
from retailflow.sources.tables import RawTables

LOGGER = logging.getLogger(__name__)
#: Raw tables by their role in the cleaned order lines.
RAW = {
    "prior": "order_lines_prior", "train": "order_lines_train", "orders": "orders",
    "products": "products", "aisles": "aisles", "departments": "departments",
}
MARTS = {"top_products": top_products, "orders_by_dow_hour": orders_by_dow_hour}
#: Tables with a row per order or line.  Orders come last: they tell which lines to erase if a run has to be repeated.
BY_ORDER = [("bronze", "order_lines_prior"), ("bronze", "order_lines_train"), ("silver", "order_lines"), ("bronze", "orders")]

#: Up to so many ids of erased orders are sent to every task, which saves the shuffle of all tables.
ERASED_ORDERS = 4_000_000


def store_grocery_tables(lake: Lakehouse, tables: dict[str, DataFrame]) -> None:
    """Store the raw grocery tables, the cleaned order lines and both marts."""
    stored = {role: lake.publish(tables[role], "bronze", table) for role, table in RAW.items()}
    lake.publish(enrich_order_lines(**stored), "silver", "order_lines")
    _publish_marts(lake)


def _publish_marts(lake: Lakehouse) -> None:
    lines = lake.read("silver", "order_lines")
    for table, build in MARTS.items():
        lake.publish(stamp(build(lines), "_gold_ts"), "gold", table)


def erase_customers(lake: Lakehouse, customers: DataFrame) -> DataFrame:
    """Erase the ``user_id`` rows of ``customers``; returns ``layer, table_name, rows_before, rows_after``.

    An order goes if any of its rows names such a customer, and with it all rows
    of that order, whatever customer they name.  Without such an order nothing
    is written.  A run that was stopped can be repeated.  Older versions that
    another run wrote are taken off the list, but their files are named in a
    warning and left to the storage's own clean-up.
    """
    spark, tables = lake.spark, [*BY_ORDER, *[("gold", table) for table in MARTS]]
    before = {t: lake.read(*t).count() for t in tables}
    # not checkpointed, as the ids would stay behind in the checkpoint folder
    erased = lake.read("bronze", "orders").join(customers.select("user_id").distinct(), "user_id", "left_semi").select("order_id").distinct().persist()
    if not erased.isEmpty():
        ids = broadcast_up_to(erased, ERASED_ORDERS)
        for layer, table in BY_ORDER:
            if table == "orders":
                _publish_marts(lake)
            rows = lake.read(layer, table)
            lake.publish(rows.join(ids, "order_id", "left_anti").select(rows.columns), layer, table)
    erased.unpersist()
    # also without such orders: a run that was stopped may have left old versions
    for path in [path for t in tables for path in lake.remove_versions(*t, older_than=dt.timedelta(0))]:
        LOGGER.warning("files of an older version still hold erased rows: %s", path)
    rows = [(*t, n, lake.read(*t).count()) for t, n in before.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows_after bigint")


def customer_erasure_job(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """Store the grocery tables and erase the customers whose id is divisible by ``every``.

    Each run stores tables of its own, so it finds all customers again.
    """
    lake = Lakehouse(spark, root=f"{Lakehouse(spark, source=root).root}/erasure_{uuid.uuid4().hex}")
    store_grocery_tables(lake, RawTables(spark, root).grocery())
    orders = lake.read("bronze", "orders")
    return erase_customers(lake, orders.filter(F.col("user_id") % every == 0).select("user_id"))
