"""Products whose names are nearly alike: misspelt or doubled catalog entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.similar_texts import similar_pairs
from retailflow.sources.tables import GROCERY_PRODUCTS, read_raw


def normalized_name(name: Column) -> Column:
    """Lower case, no outer white space, and single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def similar_product_names(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different normalized names that share most of their letters in order, with the products carrying each."""
    names = products.select("product_id", normalized_name(F.col("product_name")).alias("name"))
    carried = names.groupBy("name").agg(F.count_distinct("product_id").alias("products"))
    pairs = similar_pairs(carried, "name", threshold).toDF("name_a", "name_b", "similarity")
    for side in "ab":
        pairs = pairs.join(carried.toDF(f"name_{side}", f"products_{side}"), f"name_{side}")
    return pairs.select("name_a", "name_b", "similarity", "products_a", "products_b")


# --- jobs over a raw root ----------------------------------------------------------


def similar_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_product_names(read_raw(spark, root, GROCERY_PRODUCTS))
