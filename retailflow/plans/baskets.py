"""Grocery baskets: the enriched order-line fact, its marts and basket reports.

The fact joins deduplicated order lines to orders, products, aisles and
departments.  Lines are first hash-partitioned by ``order_id``, in partitions
of a bounded number of lines: the keyed dedup on ``(order_id, product_id)`` and
the join to orders then share one shuffle.  Catalogs of up to half a million
products are broadcast, so that a product holding a large share of lines never
meets in one task; larger ones are sort-merge joined, with skewed partitions
split at run time.

Repeated dimension keys multiply lines, exactly as the joins say; nothing is
deduplicated there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.rounding import exact_ratio, money
from retailflow.functions.scalar import weekday_name
from retailflow.operators.cleaning import min_struct_per_key
from retailflow.operators.relational import broadcast_up_to, enrich, spread_by, top_k
from retailflow.operators.replicate import replicate_rows
from retailflow.plans.sales import stamp
from retailflow.sources.lake import Lakehouse
from retailflow.sources.tables import RawTables

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
FACT_COLUMNS = [
    "order_id",
    "user_id",
    "product_id",
    "product_name",
    "department_id",
    "department",
    "aisle_id",
    "aisle",
    "add_to_cart_order",
    "reordered",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "eval_set",
]
ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
ID_TYPES = {"order_id": "bigint", "product_id": "bigint", "user_id": "bigint", "aisle_id": "bigint", "department_id": "bigint"}
INT_TYPES = {
    "add_to_cart_order": "int",
    "reordered": "int",
    "order_number": "int",
    "order_dow": "int",
    "order_hour_of_day": "int",
}

MOST_LINES_PER_TASK = 5_000_000


def _typed(df: DataFrame, cols: list[str]) -> DataFrame:
    types = {**ID_TYPES, **INT_TYPES, "days_since_prior_order": "double"}
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in cols])


def tagged_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Prior and train lines combined by column name, with ``src`` 0 = prior, 1 = train."""
    p = _typed(prior, LINE_COLUMNS).withColumn("src", F.lit(0))
    t = _typed(train, LINE_COLUMNS).withColumn("src", F.lit(1))
    return p.unionByName(t)


def survivor_order() -> list[str]:
    """Fields deciding which copy of an (order, product) line survives, in order."""
    return ["src", "atc_null", "add_to_cart_order", "reo_null", "reordered"]


def _with_null_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"atc_null": F.col("add_to_cart_order").isNull(), "reo_null": F.col("reordered").isNull()}
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One line per (order_id, product_id): prior first, lowest cart position, lowest flag, NULLs last."""
    flagged = _with_null_flags(spread_by(lines, "order_id", most_rows_per_task=MOST_LINES_PER_TASK))
    return min_struct_per_key(
        flagged, ["order_id", "product_id"], survivor_order(), ["add_to_cart_order", "reordered", "src"]
    )


def ordered_lines(prior: DataFrame, train: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicated lines with their order, if it has a user.

    Orders are merged with the lines, which are dealt by order already.  Small
    files can hold millions of orders, too many to send whole to every task.
    """
    lines = enrich(dedup_lines(tagged_lines(prior, train)), [(_typed(orders, ORDER_COLUMNS).hint("merge"), "order_id", "inner")])
    return lines.filter(F.col("user_id").isNotNull())


def name_products(df: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Add names, aisle and department by ``product_id``; unknown products go, repeated ones multiply rows."""
    p = broadcast_up_to(_typed(products, ["product_id", "product_name", "aisle_id", "department_id"]))
    a = _typed(aisles, ["aisle_id", "aisle"])
    d = _typed(departments, ["department_id", "department"])
    return enrich(df, [(p, "product_id", "inner"), (a, "aisle_id", "left"), (d, "department_id", "left")])


def enrich_order_lines(
    prior: DataFrame,
    train: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
    ts=None,
) -> DataFrame:
    """The denormalised order-line fact with ``_silver_ts``."""
    joined = name_products(ordered_lines(prior, train, orders), products, aisles, departments)
    fact = joined.fillna({"days_since_prior_order": 0.0})
    return stamp(fact.select(*FACT_COLUMNS), "_silver_ts", ts)


def fact_from(tables: RawTables) -> DataFrame:
    """The enriched order-line fact over the six grocery tables of ``tables``."""
    g = tables.grocery()
    return enrich_order_lines(g["prior"], g["train"], g["orders"], g["products"], g["aisles"], g["departments"])


# --- marts over the fact ---------------------------------------------------------


PRODUCT_GROUP = ["product_id", "product_name", "department", "aisle"]


def order_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Times ordered and reordered, and distinct customers, per ``keys``."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("times_ordered"),
        F.sum("reordered").cast("long").alias("times_reordered"),
        F.count_distinct("user_id").alias("unique_customers"),
    )


def most_ordered(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` product groups ordered most, with their reorder rate."""
    out = totals.withColumn("reorder_rate_pct", exact_ratio("times_reordered", "times_ordered", 100))
    columns = [*PRODUCT_GROUP, "times_ordered", "times_reordered", "unique_customers", "reorder_rate_pct"]
    return top_k(out.select(*columns), most_ordered_first(), k)


def most_ordered_first() -> list[Column]:
    return [F.col("times_ordered").desc(), *[F.col(c).asc_nulls_first() for c in PRODUCT_GROUP]]


def top_products(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product groups ordered most, with reorders, customers and reorder rate."""
    return most_ordered(order_totals(fact, PRODUCT_GROUP), k)


def top_products_from_lines(
    lines: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame, k: int = 20
) -> DataFrame:
    """:func:`top_products` from :func:`ordered_lines`, without building the fact.

    Lines are reduced to one row per product before products are named, so a
    product that holds a large share of lines never meets in one task.
    """
    named = name_products(order_totals(lines, ["product_id"]), products, aisles, departments)
    totals = named.groupBy(*PRODUCT_GROUP).agg(
        F.sum("times_ordered").alias("times_ordered"),
        F.sum("times_reordered").alias("times_reordered"),
        F.max("unique_customers").alias("unique_customers"),
    )
    return most_ordered(totals, k)


def one_line_per_order(fact: DataFrame) -> DataFrame:
    """Each order's first line: lowest cart position, then product, weekday, hour, department (NULLs last)."""
    order = []
    for c in ["add_to_cart_order", "product_id", "order_dow", "order_hour_of_day", "department"]:
        order += [f"{c}__null", c]
    flagged = fact.withColumns({f"{c}__null": F.col(c).isNull() for c in order[1::2]})
    return min_struct_per_key(flagged, ["order_id"], order, ["order_dow", "order_hour_of_day", "department"])


def orders_by_dow_hour(fact: DataFrame) -> DataFrame:
    """Orders and distinct departments per weekday and hour, one line per order."""
    firsts = one_line_per_order(fact)
    agg = firsts.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("num_orders"), F.count_distinct("department").alias("unique_departments")
    )
    return agg.select(
        "order_dow", weekday_name("order_dow").alias("day_name"), "order_hour_of_day", "num_orders", "unique_departments"
    )


def orders_by_dow_hour_all_lines(fact: DataFrame) -> DataFrame:
    """Distinct orders and every department bought, per weekday and hour."""
    agg = fact.groupBy("order_dow", "order_hour_of_day").agg(
        F.count_distinct("order_id").alias("num_orders"), F.count_distinct("department").alias("unique_departments")
    )
    return agg.select(
        "order_dow", weekday_name("order_dow").alias("day_name"), "order_hour_of_day", "num_orders", "unique_departments"
    )


HOURS = list(range(24))


def order_heatmap(by_dow_hour: DataFrame) -> DataFrame:
    """Weekday × hour matrix of order counts, columns h00 … h23, empty cells 0."""
    pivot = by_dow_hour.groupBy("order_dow", "day_name").pivot("order_hour_of_day", HOURS).agg(F.sum("num_orders"))
    return pivot.select(
        "order_dow", "day_name", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in HOURS]
    )


# --- reconciliation and loss ------------------------------------------------------


def reconcile_sources(prior: DataFrame, train: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw prior + train rows against the enriched fact's rows."""
    parts = (
        prior.select(F.lit(1).alias("i"), F.lit(0).alias("o"))
        .unionByName(train.select(F.lit(1).alias("i"), F.lit(0).alias("o")))
        .unionByName(fact.select(F.lit(0).alias("i"), F.lit(1).alias("o")))
    )
    c = parts.agg(
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("inputs"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("output"),
    )
    return c.withColumn("diff", F.col("inputs") - F.col("output"))


def _order_lookup(orders: DataFrame) -> DataFrame:
    o = _typed(orders, ["order_id", "user_id"])
    return o.groupBy("order_id").agg(F.max(F.col("user_id").isNotNull()).alias("has_user")).hint("merge")


def _product_lookup(products: DataFrame) -> DataFrame:
    return broadcast_up_to(_typed(products, ["product_id"]).distinct().withColumn("has_product", F.lit(True)))


def judged_survivors(prior: DataFrame, train: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order_id, product_id) survivor, with the first reason it is lost (or NULL)."""
    s = dedup_lines(tagged_lines(prior, train))
    s = s.join(_order_lookup(orders), "order_id", "left").join(_product_lookup(products), "product_id", "left")
    reason = (
        F.when(F.col("has_user").isNull(), "missing_order")
        .when(F.col("has_product").isNull(), "missing_product")
        .when(~F.col("has_user"), "null_user")
    )
    return s.withColumn("reason", reason)


def order_lines_quarantine(prior: DataFrame, train: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every raw line the enrichment loses, with the first reason.

    Copies are counted per (key, source, cart position, flag); the survivor's
    group gives one copy fewer as ``duplicate_key``.  The survivor itself is
    judged against orders and products.
    """
    flagged = _with_null_flags(tagged_lines(prior, train))
    groups = flagged.groupBy("order_id", "product_id", *survivor_order()).agg(F.count(F.lit(1)).alias("copies"))
    best = groups.groupBy("order_id", "product_id").agg(
        F.min(F.struct(*survivor_order())).alias("best")
    )
    marked = groups.join(best, ["order_id", "product_id"]).withColumn(
        "copies", F.col("copies") - F.when(F.struct(*survivor_order()) == F.col("best"), 1).otherwise(0)
    )
    out = ["src", "order_id", "product_id", "add_to_cart_order", "reordered"]
    dups = replicate_rows(marked.select(*out, "copies"), "copies").withColumn("reason", F.lit("duplicate_key"))
    lost = judged_survivors(prior, train, orders, products).filter(F.col("reason").isNotNull()).select(*out, "reason")
    both = dups.unionByName(lost)
    return both.select(
        F.when(F.col("src") == 0, "prior").otherwise("train").alias("source"),
        "order_id",
        "product_id",
        "add_to_cart_order",
        "reordered",
        "reason",
    )


def row_loss_breakdown(prior: DataFrame, train: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Input lines, lines lost to each reason and surviving lines, in one row."""
    lines = tagged_lines(prior, train)
    total = lines.agg(F.count(F.lit(1)).alias("input_lines"))
    judged = judged_survivors(prior, train, orders, products)
    per = judged.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("reason") == "missing_order").alias("missing_order"),
        F.count_if(F.col("reason") == "missing_product").alias("missing_product"),
        F.count_if(F.col("reason") == "null_user").alias("null_user"),
    )
    # the raw line count is an uncorrelated scalar subquery, computed once
    row = per.withColumn("input_lines", total.scalar())
    dup = F.col("input_lines") - F.col("keys")
    return row.select(
        "input_lines",
        dup.alias("duplicate_key"),
        "missing_order",
        "missing_product",
        "null_user",
        (F.col("keys") - F.col("missing_order") - F.col("missing_product") - F.col("null_user")).alias(
            "surviving_lines"
        ),
    )


# --- basket reports ---------------------------------------------------------------


def _rate(reordered: str = "reordered") -> F.Column:
    return exact_ratio(F.sum(reordered), F.count(reordered), 100)


def reorder_rate_by_department(fact: DataFrame) -> DataFrame:
    """Lines, reorders, distinct products and reorder rate (of lines with a known flag) per department."""
    return fact.groupBy("department").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").cast("long").alias("reordered"),
        F.count_distinct("product_id").alias("products"),
        _rate().alias("reorder_rate_pct"),
    )


def reorder_rate_by_aisle(fact: DataFrame) -> DataFrame:
    """Lines, reorders, reorder rate and distinct customers per (department, aisle)."""
    return fact.groupBy("department", "aisle").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").cast("long").alias("reordered"),
        _rate().alias("reorder_rate_pct"),
        F.count_distinct("user_id").alias("users"),
    )


def _with_total(df: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Attach a one-row, one-column aggregate as column ``name`` (a scalar subquery, run once)."""
    return df.withColumn(name, total.scalar())


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Distinct products per order."""
    pairs = fact.select("order_id", "product_id").distinct()
    return pairs.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("basket_size"))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each basket size (distinct products), with their share of all orders."""
    sizes = basket_sizes(fact)
    dist = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))
    total = dist.agg(F.sum("orders").alias("all_orders"))
    return _with_total(dist, total, "all_orders").select(
        "basket_size", "orders", exact_ratio("orders", "all_orders", 100).alias("share_pct")
    )


def add_to_cart_position_by_product(fact: DataFrame) -> DataFrame:
    """Per product: lines, mean cart position and share of lines added to the cart first."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_ratio(F.sum("add_to_cart_order"), F.count("add_to_cart_order")).alias("avg_position"),
        exact_ratio(F.count_if(F.col("add_to_cart_order") == 1), F.count("add_to_cart_order"), 100).alias(
            "first_in_cart_pct"
        ),
    )


def user_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, distinct products, reorder ratio and mean days between orders."""
    per_user = fact.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        exact_ratio(F.sum("reordered"), F.count("reordered")).alias("reorder_ratio"),
    )
    gaps = (
        fact.filter(F.col("order_number") > 1)
        .select("user_id", "order_id", "days_since_prior_order")
        .distinct()
        .groupBy("user_id")
        .agg(exact_ratio(F.sum(money("days_since_prior_order")), F.count("days_since_prior_order")).alias("avg_days_between"))
    )
    return per_user.join(gaps, "user_id", "left")


def department_demand_by_hour(fact: DataFrame) -> DataFrame:
    """Lines and orders per (hour, department), with the department's share of the hour's lines."""
    cells = fact.groupBy("order_hour_of_day", "department").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    )
    hours = cells.groupBy(F.col("order_hour_of_day").alias("h")).agg(F.sum("lines").alias("hour_lines"))
    joined = cells.join(hours, cells["order_hour_of_day"].eqNullSafe(hours["h"]), "left")
    return joined.select(
        "order_hour_of_day", "department", "lines", "orders", exact_ratio("lines", "hour_lines", 100).alias("share_pct")
    )


def user_product_history(fact: DataFrame) -> DataFrame:
    """Per (customer, product) over prior orders: orders, first and last order number, share of the customer's orders and mean cart position."""
    prior = fact.filter(F.col("eval_set") == "prior")
    up = prior.groupBy("user_id", "product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"),
        exact_ratio(F.sum("add_to_cart_order"), F.count("add_to_cart_order")).alias("avg_position"),
    )
    users = prior.groupBy("user_id").agg(F.count_distinct("order_id").alias("user_orders"))
    j = up.join(users, "user_id")
    return j.select(
        "user_id",
        "product_id",
        "orders",
        "first_order_number",
        "last_order_number",
        "user_orders",
        exact_ratio("orders", "user_orders").alias("order_share"),
        "avg_position",
    )


def reorder_rate_by_order_number(fact: DataFrame) -> DataFrame:
    """Orders, lines and reorder rate per position in the customer's order sequence."""
    return fact.groupBy("order_number").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), _rate().alias("reorder_rate_pct")
    )


def department_aisle_rollup(fact: DataFrame) -> DataFrame:
    """Lines, orders and products per (department, aisle) with department subtotals and a grand total; ``level`` tells subtotals from NULL names."""
    agg = fact.rollup("department", "aisle").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return agg.select(level.cast("int").alias("level"), "department", "aisle", "lines", "orders", "products")


def approx_unique_customers_by_product(fact: DataFrame, log_size: int = 14) -> DataFrame:
    """Exact lines and an estimate of distinct customers per product.

    Every product gets one mergeable sketch of at most ``2 ** log_size`` bytes,
    built map-side, so a hot product costs no more than any other.  The sketch
    is almost exact for few customers and off by about one percent for many.
    """
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).cast("double").alias("customers_estimate"),
    )


def approx_basket_size_quantiles(fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Basket-size quantiles from a GK sketch (rank error about 1/accuracy)."""
    q = basket_sizes(fact).agg(F.percentile_approx("basket_size", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("q"), F.col("v").alias("b"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.b").cast("int").alias("basket_size")
    )


# --- reports on the raw tables ----------------------------------------------------


def raw_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Prior and train lines as delivered (repeats kept), with their source."""
    return tagged_lines(prior, train)


def approx_heavy_hitter_products(prior: DataFrame, train: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all raw lines, with their line counts.

    Counts come from a hash aggregate with map-side partial counts, so memory
    per task is bounded by the products in its partition and the result is
    exact (well inside any sketch's error bound).
    """
    counts = raw_lines(prior, train).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate").alias("L"))
    j = _with_total(counts, total, "L")
    return j.filter(F.col("lines_estimate") >= F.col("L") * share).select("product_id", "lines_estimate")


def product_key_skew(prior: DataFrame, train: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest product keys among raw lines and their share of lines."""
    counts = raw_lines(prior, train).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("L"))
    top = counts.orderBy(F.col("lines").desc(), F.col("product_id").asc_nulls_first()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("product_id").asc_nulls_first())),
    )
    return _with_total(ranked, total, "L").select(
        F.col("rank").cast("int"), "product_id", "lines", (F.col("lines") / F.col("L")).alias("share")
    )


def eval_set_summary(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Per evaluation set: orders, customers, and raw prior and train lines of its orders."""
    o = _typed(orders, ["order_id", "user_id", "eval_set"])
    per_set = o.groupBy("eval_set").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("users")
    )
    sets = o.select("order_id", "eval_set").distinct()

    def lines_per_set(lines: DataFrame, name: str) -> DataFrame:
        per_order = _typed(lines, ["order_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        j = sets.join(per_order, "order_id")
        return j.groupBy(F.col("eval_set").alias(f"{name}_set")).agg(F.sum("n").alias(f"{name}_lines"))

    p = lines_per_set(prior, "prior")
    t = lines_per_set(train, "train")
    out = per_set.join(p, per_set["eval_set"].eqNullSafe(p["prior_set"]), "left").join(
        t, per_set["eval_set"].eqNullSafe(t["train_set"]), "left"
    )
    return out.select(
        "eval_set",
        "orders",
        "users",
        F.coalesce("prior_lines", F.lit(0)).cast("long").alias("prior_lines"),
        F.coalesce("train_lines", F.lit(0)).cast("long").alias("train_lines"),
    )


def dimension_key_conflicts(orders: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Keys held by more than one row in each dimension, and how many distinct variants they carry."""

    def conflicts(df: DataFrame, name: str, key: str) -> DataFrame:
        business = [c for c in df.columns if not c.startswith("_")]
        g = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*business)).alias("variants")
        )
        return g.filter(F.col("copies") > 1).select(F.lit(name).alias("table_name"), "key_value", "copies", "variants")

    return (
        conflicts(orders, "grocery_orders", "order_id")
        .unionByName(conflicts(products, "grocery_products", "product_id"))
        .unionByName(conflicts(aisles, "grocery_aisles", "aisle_id"))
        .unionByName(conflicts(departments, "grocery_departments", "department_id"))
    )


def unmatched_dimension_report(
    products: DataFrame, aisles: DataFrame, departments: DataFrame, prior: DataFrame, train: DataFrame
) -> DataFrame:
    """Products whose aisle or department reference has no dimension row, and lines affected."""
    p = _typed(products, ["product_id", "aisle_id", "department_id"])
    line_counts = raw_lines(prior, train).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))

    def unmatched(dim: DataFrame, name: str, key: str) -> DataFrame:
        keys = _typed(dim, [key]).filter(F.col(key).isNotNull()).distinct()
        orphans = p.join(keys, key, "left_anti")
        j = orphans.join(line_counts, "product_id", "left")
        return j.groupBy(F.col(key).alias("ref_id")).agg(
            F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines")
        ).select(F.lit(name).alias("dimension"), "ref_id", "products", "lines")

    return unmatched(aisles, "aisle", "aisle_id").unionByName(unmatched(departments, "department", "department_id"))


# --- jobs over a raw root ----------------------------------------------------------
# Each ``<name>_job(spark, root)`` runs ``<name>`` over the raw tables under ``root``.


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_from(RawTables(spark, root))


def silver_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the enriched order-line fact and replace ``silver/order_lines``; returns it."""
    return Lakehouse(spark, source=root).publish(_fact(spark, root), "silver", "order_lines")


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    g = RawTables(spark, root).grocery()
    lines = ordered_lines(g["prior"], g["train"], g["orders"])
    mart = stamp(top_products_from_lines(lines, g["products"], g["aisles"], g["departments"]), "_gold_ts")
    return Lakehouse(spark, source=root).publish(mart, "gold", "top_products").orderBy(*most_ordered_first())


def orders_by_dow_hour_job(spark: SparkSession, root: str) -> DataFrame:
    mart = stamp(orders_by_dow_hour(_fact(spark, root)), "_gold_ts")
    return Lakehouse(spark, source=root).publish(mart, "gold", "orders_by_dow_hour").orderBy("order_dow", "order_hour_of_day")


def orders_by_dow_hour_all_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_dow_hour_all_lines(_fact(spark, root)).orderBy("order_dow", "order_hour_of_day")


def order_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return order_heatmap(orders_by_dow_hour(_fact(spark, root))).orderBy(F.col("order_dow").asc_nulls_first())


def reconcile_sources_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reconcile_sources(t.grocery_lines_prior, t.grocery_lines_train, fact_from(t))


def _loss_inputs(spark: SparkSession, root: str):
    t = RawTables(spark, root)
    return t.grocery_lines_prior, t.grocery_lines_train, t.grocery_orders, t.grocery_products


def row_loss_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return row_loss_breakdown(*_loss_inputs(spark, root))


def order_lines_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write lost order lines to ``silver/order_lines_quarantine``; returns them."""
    return Lakehouse(spark, source=root).overwrite(order_lines_quarantine(*_loss_inputs(spark, root)), "silver", "order_lines_quarantine")


def reorder_rate_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return reorder_rate_by_department(_fact(spark, root))


def reorder_rate_by_aisle_job(spark: SparkSession, root: str) -> DataFrame:
    return reorder_rate_by_aisle(_fact(spark, root))


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(_fact(spark, root))


def add_to_cart_position_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return add_to_cart_position_by_product(_fact(spark, root))


def user_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return user_order_summary(_fact(spark, root))


def department_demand_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return department_demand_by_hour(_fact(spark, root))


def user_product_history_job(spark: SparkSession, root: str) -> DataFrame:
    return user_product_history(_fact(spark, root))


def reorder_rate_by_order_number_job(spark: SparkSession, root: str) -> DataFrame:
    return reorder_rate_by_order_number(_fact(spark, root))


def department_aisle_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return department_aisle_rollup(_fact(spark, root))


def approx_unique_customers_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_unique_customers_by_product(_fact(spark, root))


def approx_basket_size_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_basket_size_quantiles(_fact(spark, root))


def approx_heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return approx_heavy_hitter_products(t.grocery_lines_prior, t.grocery_lines_train)


def product_key_skew_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return product_key_skew(t.grocery_lines_prior, t.grocery_lines_train)


def eval_set_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return eval_set_summary(t.grocery_orders, t.grocery_lines_prior, t.grocery_lines_train)


def dimension_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return dimension_key_conflicts(t.grocery_orders, t.grocery_products, t.grocery_aisles, t.grocery_departments)


def unmatched_dimension_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return unmatched_dimension_report(
        t.grocery_products, t.grocery_aisles, t.grocery_departments, t.grocery_lines_prior, t.grocery_lines_train
    )
