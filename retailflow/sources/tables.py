"""Readers for the raw (landed) retail tables.

The raw layer holds one Parquet dataset per table under a root folder:
``<root>/<name>.parquet``.  Readers are lazy; projections and filters written
downstream are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_SALES = "shop_sales"
GROCERY_ORDERS = "grocery_orders"
GROCERY_LINES_PRIOR = "grocery_lines_prior"
GROCERY_LINES_TRAIN = "grocery_lines_train"
GROCERY_PRODUCTS = "grocery_products"
GROCERY_AISLES = "grocery_aisles"
GROCERY_DEPARTMENTS = "grocery_departments"
LANDING_FILES = "landing_files"

RAW_TABLES = (
    SHOP_SALES,
    GROCERY_ORDERS,
    GROCERY_LINES_PRIOR,
    GROCERY_LINES_TRAIN,
    GROCERY_PRODUCTS,
    GROCERY_AISLES,
    GROCERY_DEPARTMENTS,
    LANDING_FILES,
)


#: What people who query a mart in SQL read about it in the catalog.
MART_DESCRIPTIONS = {
    "monthly_by_category": "Revenue/units/marketing por mes y categoría (e-commerce)",
    "segment_by_category": "Comportamiento de segmentos de clientes por categoría",
    "top_products": "Top 20 productos más comprados con tasa de recompra",
    "orders_by_dow_hour": "Distribución de órdenes por día de semana y hora del día",
}


def raw_path(root: str, name: str) -> str:
    """Where raw table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root``."""
    return spark.read.parquet(raw_path(root, name))


class RawTables:
    """Named access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)

    def grocery(self) -> dict[str, DataFrame]:
        """The six grocery tables, keyed by their role in the order-line fact."""
        return {
            "prior": self.grocery_lines_prior,
            "train": self.grocery_lines_train,
            "orders": self.grocery_orders,
            "products": self.grocery_products,
            "aisles": self.grocery_aisles,
            "departments": self.grocery_departments,
        }
