"""Shop sales: cleaning to the silver table, rejection reports and sales marts.

The silver rules, in order: the date text (trimmed) must name a real day as
``yyyy[-m[m][-d[d]]]``; price, units and category must be present; price and
units must be positive; rows equal in the seven business columns (date as
parsed) count once, keeping the provenance of the earliest load.  Net revenue
is price × units × (1 − discount/100) rounded to cents, NULL for a NULL
discount; discounts outside 0..100 are kept.  Text is never normalised.

Aggregates sum exact decimals and round half away from zero
(:mod:`retailflow.functions.rounding`), so results do not depend on partition
order.  Every grouping is a hash aggregate with map-side partial aggregation,
so a category or key holding a large share of rows does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.rounding import exact_ratio, money, round_decimal
from retailflow.functions.scalar import net_revenue, parse_sale_date, parse_slashed_date, utc_date
from retailflow.operators.cleaning import audit_last, lowercase_columns, min_struct_per_key
from retailflow.operators.replicate import replicate_rows
from retailflow.operators.running import running_total
from retailflow.sources.lake import Lakehouse, ensure_checkpoint_dir
from retailflow.sources.tables import SHOP_SALES, read_raw

BUSINESS_COLUMNS = [
    "date",
    "product_category",
    "price",
    "discount",
    "customer_segment",
    "marketing_spend",
    "units_sold",
]
AUDIT_COLUMNS = ["_ingest_ts", "_source_file"]
RAW_COLUMNS = BUSINESS_COLUMNS + AUDIT_COLUMNS
SALES_TYPES = {
    "price": "double",
    "discount": "double",
    "marketing_spend": "double",
    "units_sold": "int",
    "product_category": "string",
    "customer_segment": "string",
}
SILVER_COLUMNS = BUSINESS_COLUMNS + ["total_revenue", "year", "month"] + AUDIT_COLUMNS

# Rejection rules in the order they are judged; the first failing rule wins.
REJECTION_RULES = (
    "bad_date",
    "null_price",
    "null_units",
    "null_category",
    "price_not_positive",
    "units_not_positive",
)


def typed_sales(raw: DataFrame) -> DataFrame:
    """Raw sales with lower-cased names, typed values and the raw date text kept.

    ``raw_date`` holds the date as delivered; ``date`` is the parsed day (or
    NULL).  Values that do not convert become NULL instead of failing the job.
    """
    df = lowercase_columns(raw)
    casts = {c: F.col(c).try_cast(t) for c, t in SALES_TYPES.items()}
    return df.withColumns(casts).withColumns(
        {"raw_date": F.col("date").cast("string"), "date": parse_sale_date(F.col("date"))}
    )


def rejection_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first row-level rule a typed sales row breaks, or NULL."""
    reason = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("units_sold").isNull(), "null_units")
        .when(F.col("product_category").isNull(), "null_category")
        .when(~(F.col("price") > 0), "price_not_positive")
        .when(~(F.col("units_sold") > 0), "units_not_positive")
    )
    return df.withColumn("reason", reason)


def valid_sales(raw: DataFrame) -> DataFrame:
    """Typed sales rows that pass every row-level rule (repeats still present)."""
    return rejection_reason(typed_sales(raw)).filter(F.col("reason").isNull()).drop("reason")


def add_revenue(df: DataFrame) -> DataFrame:
    """Add ``total_revenue``, ``year`` and ``month`` to cleaned sales."""
    return df.withColumns(
        {
            "total_revenue": net_revenue("price", "units_sold", "discount"),
            "year": F.year("date"),
            "month": F.month("date"),
        }
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """The silver sales rows: typed, valid, deduplicated, with revenue.

    Deduplication is a hash aggregate on the business columns keeping the
    smallest ``(_ingest_ts, _source_file)``; partial aggregation collapses
    repeats before the shuffle.
    """
    valid = valid_sales(raw)
    kept = min_struct_per_key(valid, BUSINESS_COLUMNS, AUDIT_COLUMNS, AUDIT_COLUMNS)
    return audit_last(add_revenue(kept).select(*SILVER_COLUMNS))


def as_delivered(judged: DataFrame) -> DataFrame:
    """Judged rows as the quarantine holds them: the raw date text, and the reason."""
    return judged.select(F.col("raw_date").alias("date"), *RAW_COLUMNS[1:], "reason")


def counted_copies(valid: DataFrame, present: DataFrame | None = None) -> DataFrame:
    """Valid rows with their number of ``copies``, and whether one of them ``is_keeper``.

    Copies are counted per (business key, raw date text, load, file).  The row
    to keep is the smallest ``(_ingest_ts, _source_file, raw date text)`` of
    its key; no row is, if cleaned rows ``present`` hold the key already.
    """
    copies = valid.groupBy(*BUSINESS_COLUMNS, "raw_date", *AUDIT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    rank = F.struct(F.lit(1).alias("new"), "_ingest_ts", "_source_file", "raw_date")
    ranked = copies.select(*BUSINESS_COLUMNS, rank.alias("rank"))
    if present is not None:
        first = F.struct(F.lit(0).alias("new"), "_ingest_ts", "_source_file", F.lit(None).cast("string").alias("raw_date"))
        ranked = ranked.unionByName(present.select(*BUSINESS_COLUMNS, first.alias("rank")))
    keeper = ranked.groupBy(*BUSINESS_COLUMNS).agg(F.min("rank").alias("keeper"))
    keeper = keeper.select(*[F.col(c).alias(f"k_{c}") for c in BUSINESS_COLUMNS], "keeper")
    match = None
    for c in BUSINESS_COLUMNS:
        term = F.col(c).eqNullSafe(F.col(f"k_{c}"))
        match = term if match is None else match & term
    return copies.join(keeper, match, "inner").select(*copies.columns, (rank == F.col("keeper")).alias("is_keeper"))


def surplus_copies(counted: DataFrame) -> DataFrame:
    """Every copy but the kept ones, as quarantined rows with reason ``duplicate``."""
    surplus = counted.withColumn("copies", F.col("copies") - F.col("is_keeper").cast("int")).drop("is_keeper")
    return as_delivered(replicate_rows(surplus, "copies").withColumn("reason", F.lit("duplicate")))


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning step rejects, with the first rule it breaks.

    Row-level failures are the raw rows themselves; of repeated valid rows,
    every copy but the one silver keeps has reason ``duplicate``.
    """
    judged = rejection_reason(typed_sales(raw))
    failed = as_delivered(judged.filter(F.col("reason").isNotNull()))
    return failed.unionByName(surplus_copies(counted_copies(judged.filter(F.col("reason").isNull()))))


def repair_quarantine(quarantine: DataFrame, silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose date was only written in another format: ``(rows to load, remaining quarantine)``.

    Dates are read as ``d/m/yyyy`` or ``yyyy/m/d``.  Repaired rows must pass
    the other rules, and are loaded once and only if ``silver`` doesn't hold
    them yet; otherwise they stay, with the rule they now break.
    """
    bad_date = F.col("reason").eqNullSafe("bad_date")
    repaired = quarantine.filter(bad_date).withColumnRenamed("date", "raw_date").withColumn("date", parse_slashed_date("raw_date"))
    judged = rejection_reason(repaired)
    counted = counted_copies(judged.filter(F.col("reason").isNull()), silver)
    loaded = audit_last(add_revenue(counted.filter("is_keeper")).select(*SILVER_COLUMNS))
    still_bad = as_delivered(judged.filter(F.col("reason").isNotNull()))
    return loaded, quarantine.filter(~bad_date).unionByName(still_bad).unionByName(surplus_copies(counted))


def sales_rejection_breakdown(raw: DataFrame, silver: DataFrame | None = None) -> DataFrame:
    """Rows lost per first-failing rule, plus ``duplicate`` and ``kept``.

    The duplicate count is the valid rows minus the silver rows, so no copy
    needs to be materialised.  All counts come from one union and one
    aggregate; ``pct`` is relative to all raw rows.
    """
    silver = clean_sales(raw) if silver is None else silver
    judged = rejection_reason(typed_sales(raw)).select(
        F.coalesce(F.col("reason"), F.lit("__valid")).alias("reason"), F.lit(1).alias("w")
    )
    kept = silver.select(F.lit("kept").alias("reason"), F.lit(1).alias("w"))
    counts = judged.unionByName(kept).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(
        F.sum(F.when(F.col("reason") != "kept", F.col("rows"))).alias("raw_rows"),
        F.sum(F.when(F.col("reason") == "__valid", F.col("rows"))).alias("valid_rows"),
        F.sum(F.when(F.col("reason") == "kept", F.col("rows"))).alias("kept_rows"),
    )
    dup = totals.select(
        F.lit("duplicate").alias("reason"),
        (F.coalesce("valid_rows", F.lit(0)) - F.coalesce("kept_rows", F.lit(0))).alias("rows"),
    )
    kept_row = totals.select(F.lit("kept").alias("reason"), F.coalesce("kept_rows", F.lit(0)).alias("rows"))
    rows = counts.filter(~F.col("reason").isin("__valid", "kept")).unionByName(kept_row).unionByName(dup).filter(
        (F.col("rows") > 0) | (F.col("reason") == "kept")
    )
    # the raw total is an uncorrelated scalar subquery, computed once
    out = rows.withColumn("raw_rows", totals.select("raw_rows").scalar())
    return out.select(
        "reason", F.col("rows").cast("long").alias("rows"), exact_ratio(F.col("rows"), F.col("raw_rows"), 100).alias("pct")
    )


def compare_layers(raw: DataFrame, silver: DataFrame, table_name: str = "sales") -> DataFrame:
    """Rows before and after cleaning: counts, difference, percent removed."""
    both = raw.select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        silver.select(F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    counts = both.agg(F.sum("b").cast("long").alias("before"), F.sum("a").cast("long").alias("after"))
    counts = counts.select(
        F.coalesce("before", F.lit(0).cast("long")).alias("before"),
        F.coalesce("after", F.lit(0).cast("long")).alias("after"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "before",
        "after",
        (F.col("before") - F.col("after")).alias("diff"),
        F.coalesce(exact_ratio(F.col("before") - F.col("after"), F.col("before"), 100), F.lit(0.0)).alias(
            "pct_removed"
        ),
    )


# --- marts -------------------------------------------------------------------------


def stamp(df: DataFrame, column: str, ts=None) -> DataFrame:
    """Add a layer timestamp column: the run time, or a fixed ``ts``."""
    value = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    return df.withColumn(column, value)


def monthly_by_category(silver: DataFrame) -> DataFrame:
    """Revenue, units, mean price and discount, spend and revenue per unit by month."""
    agg = silver.groupBy("year", "month", "product_category").agg(
        F.sum(money("total_revenue")).alias("rev"),
        F.sum("units_sold").alias("total_units"),
        F.sum(money("price")).alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum(money("discount")).alias("disc_sum"),
        F.count("discount").alias("disc_n"),
        F.sum(money("marketing_spend")).alias("spend"),
    )
    return monthly_measures(agg)


def monthly_measures(sums: DataFrame) -> DataFrame:
    """The monthly mart from exact sums and counts per year, month and category."""
    return sums.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "product_category",
        round_decimal("rev").alias("total_revenue"),
        F.col("total_units").cast("long").alias("total_units"),
        exact_ratio("price_sum", "price_n").alias("avg_price"),
        exact_ratio("disc_sum", "disc_n").alias("avg_discount_pct"),
        round_decimal("spend").alias("total_marketing_spend"),
        exact_ratio("rev", "total_units").alias("revenue_per_unit"),
    )


def monthly_order() -> list:
    """Mart order: year, month, then revenue descending."""
    return [F.col("year"), F.col("month"), F.col("total_revenue").desc()]


def segment_by_category(silver: DataFrame) -> DataFrame:
    """Revenue, units, transactions, mean discount and average ticket by segment × category."""
    agg = silver.groupBy("customer_segment", "product_category").agg(
        F.sum(money("total_revenue")).alias("rev"),
        F.sum("units_sold").alias("total_units"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum(money("discount")).alias("disc_sum"),
        F.count("discount").alias("disc_n"),
    )
    return segment_measures(agg)


def segment_measures(sums: DataFrame) -> DataFrame:
    """The segment mart from exact sums and counts per segment and category."""
    return sums.select(
        "customer_segment",
        "product_category",
        round_decimal("rev").alias("total_revenue"),
        F.col("total_units").cast("long").alias("total_units"),
        F.col("num_transactions").cast("long").alias("num_transactions"),
        exact_ratio("disc_sum", "disc_n").alias("avg_discount_pct"),
        exact_ratio("rev", "num_transactions").alias("avg_ticket"),
    )


def segment_order() -> list:
    """Mart order: revenue descending, then the group keys."""
    return [F.col("total_revenue").desc(), F.col("customer_segment"), F.col("product_category")]


def top_month_category_rows(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` month × category rows with the highest revenue (NULL revenue last)."""
    cols = [c for c in monthly.columns if c != "_gold_ts"]
    return monthly.select(*cols).orderBy(
        F.col("total_revenue").desc_nulls_last(), "year", "month", "product_category"
    ).limit(k)


def mart_revenue_reconciliation(silver: DataFrame, monthly: DataFrame, segment: DataFrame) -> DataFrame:
    """Revenue, units and row counts of silver sales and of both marts, side by side."""

    def summary(df: DataFrame, source: str, units: str) -> DataFrame:
        return df.agg(
            F.lit(source).alias("source"),
            round_decimal(F.sum(money("total_revenue"))).alias("revenue"),
            F.sum(units).cast("long").alias("units"),
            F.count(F.lit(1)).alias("groups"),
        )

    return (
        summary(silver, "silver", "units_sold")
        .unionByName(summary(monthly, "monthly", "total_units"))
        .unionByName(summary(segment, "segment", "total_units"))
    )


# --- sales analytics ---------------------------------------------------------------


def redelivered_sales(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once: copies, files and first/last load time."""
    df = raw.select(*RAW_COLUMNS).withColumn("date", F.col("date").cast("string"))
    agg = df.groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_source_file").alias("files"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    return agg.filter(F.col("copies") > 1)


def late_sales(raw: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per drop: rows with a readable date, how many arrive late or dated ahead."""
    df = raw.select(parse_sale_date(F.col("date")).alias("d"), "_ingest_ts", "_source_file").filter(
        F.col("d").isNotNull()
    )
    df = df.withColumn("lag", F.datediff(utc_date("_ingest_ts"), F.col("d")))
    return df.groupBy("_source_file").agg(
        F.max("_ingest_ts").alias("ingest_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > threshold_days).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
    )


def category_month_revenue(silver: DataFrame) -> DataFrame:
    """Exact revenue (NULL if no non-NULL revenue) per year, month and category."""
    return silver.groupBy("year", "month", "product_category").agg(F.sum(money("total_revenue")).alias("rev"))


def top_category_per_month(silver: DataFrame) -> DataFrame:
    """The top-earning category of each month and its share of the month's revenue."""
    rev = category_month_revenue(silver)
    w = Window.partitionBy("year", "month")
    ranked = rev.withColumn("month_rev", F.sum("rev").over(w)).withColumn(
        "rn", F.row_number().over(w.orderBy(F.col("rev").desc_nulls_last(), F.col("product_category")))
    )
    top = ranked.filter(F.col("rn") == 1)
    return top.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "product_category",
        round_decimal("rev").alias("revenue"),
        exact_ratio("rev", "month_rev", 100).alias("share_pct"),
    )


def category_month_over_month(silver: DataFrame) -> DataFrame:
    """Revenue per category and month against the same category's previous month."""
    rev = category_month_revenue(silver).withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    prev = rev.select(
        F.col("product_category").alias("p_cat"), (F.col("idx") + 1).alias("p_idx"), F.col("rev").alias("prev")
    )
    joined = rev.join(
        prev, (rev["product_category"] == prev["p_cat"]) & (rev["idx"] == prev["p_idx"]), "left"
    )
    return joined.select(
        "product_category",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        round_decimal("rev").alias("revenue"),
        round_decimal("prev").alias("prev_revenue"),
        exact_ratio(F.col("rev") - F.col("prev"), F.col("prev"), 100).alias("growth_pct"),
    )


def marketing_efficiency_by_category(silver: DataFrame) -> DataFrame:
    """Revenue per unit of marketing spend, per year and category."""
    agg = silver.groupBy("year", "product_category").agg(
        F.sum(money("total_revenue")).alias("rev"), F.sum(money("marketing_spend")).alias("spend")
    )
    return agg.select(
        F.col("year").cast("int"),
        "product_category",
        round_decimal("rev").alias("revenue"),
        round_decimal("spend").alias("marketing_spend"),
        exact_ratio("rev", "spend").alias("revenue_per_spend"),
    )


def discount_band(d) -> F.Column:
    """Band of a discount percentage."""
    return (
        F.when(d.isNull(), "missing")
        .when(d < 0, "negative")
        .when(d == 0, "none")
        .when(d <= 10, "0-10")
        .when(d <= 20, "10-20")
        .when(d <= 30, "20-30")
        .when(d <= 50, "30-50")
        .when(d <= 100, "50-100")
        .otherwise("over_100")
    )


def discount_band_revenue(silver: DataFrame) -> DataFrame:
    """Rows, units, revenue and mean units per sale for bands of discount."""
    agg = silver.groupBy(discount_band(F.col("discount")).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("units_sold").cast("long").alias("units"),
        F.sum(money("total_revenue")).alias("rev"),
    )
    return agg.select(
        "band", "rows", "units", round_decimal("rev").alias("revenue"), exact_ratio("units", "rows").alias("avg_units")
    )


def segment_share_of_revenue(silver: DataFrame) -> DataFrame:
    """Each customer segment's share of the year's revenue."""
    rev = silver.groupBy("year", "customer_segment").agg(F.sum(money("total_revenue")).alias("rev"))
    year_total = rev.groupBy(F.col("year").alias("y")).agg(F.sum("rev").alias("year_rev"))
    joined = rev.join(year_total, rev["year"] == year_total["y"], "left")
    return joined.select(
        F.col("year").cast("int"),
        "customer_segment",
        round_decimal("rev").alias("revenue"),
        exact_ratio("rev", "year_rev", 100).alias("share_pct"),
    )


def daily_revenue_moving_average(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue over every calendar day in range, with a trailing mean.

    The calendar comes from the data's own first and last day.  The trailing
    window is built by fanning each day's total out to the ``days`` days it
    contributes to and summing per day: a plain aggregation, no single-task
    window over the whole series.
    """
    daily = silver.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(money("total_revenue")).alias("rev")
    )
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"), "lo")
    full = calendar.join(daily, "date", "left").select(
        "date",
        "lo",
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("rev", F.lit(0).cast("decimal(38,6)")).alias("rev"),
    )
    spread = full.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("off"), "date", "rev"
    ).select(F.date_add("date", F.col("off")).alias("target"), "rev")
    window_sum = spread.groupBy("target").agg(F.sum("rev").alias("win_rev"))
    out = full.join(window_sum, full["date"] == window_sum["target"], "left")
    n_days = F.least(F.lit(days), F.datediff("date", "lo") + 1)
    return out.select(
        "date",
        "rows",
        round_decimal("rev").alias("revenue"),
        exact_ratio("win_rev", n_days).alias("avg_7d"),
    )


def category_name_variants(raw: DataFrame) -> DataFrame:
    """Raw category spellings grouped by trimmed, lower-cased form."""
    df = raw.select(F.col("product_category").cast("string").alias("cat")).filter(F.col("cat").isNotNull())
    norm = F.lower(F.regexp_replace("cat", r"^\s+|\s+$", ""))
    per_spelling = df.groupBy(norm.alias("normalized"), "cat").agg(F.count(F.lit(1)).alias("n"))
    agg = per_spelling.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("long").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("cat").alias("cat"))).alias("top"),
    )
    return agg.select("normalized", "variants", "rows", F.col("top.cat").alias("top_spelling"))


def sales_rollup(silver: DataFrame) -> DataFrame:
    """Rows, units and revenue by year × category × segment with rollup subtotals."""
    agg = silver.rollup("year", "product_category", "customer_segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("units_sold").cast("long").alias("units"),
        F.sum(money("total_revenue")).alias("rev"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return agg.select(
        level.cast("int").alias("level"),
        F.col("year").cast("int"),
        "product_category",
        "customer_segment",
        "rows",
        "units",
        round_decimal("rev").alias("revenue"),
    )


def price_percentiles_by_category(silver: DataFrame, percents=(25, 50, 75)) -> DataFrame:
    """Exact nearest-rank price percentiles per category: the price at position ceil(p × n / 100).

    Rows are first counted by category and price.  Running counts are taken per
    price range, so a category holding most of the rows is spread over tasks.
    """
    counted = silver.groupBy("product_category", "price").agg(F.count(F.lit(1)).alias("c"))
    sizes = counted.groupBy(F.col("product_category").alias("category")).agg(F.sum("c").alias("n"))
    ranked = running_total(counted, "price", "c", "before", ["product_category"])
    running = ranked.join(sizes, F.col("product_category").eqNullSafe(F.col("category"))).withColumn("cum", F.col("before") + F.col("c"))
    aggs = [F.max("n").alias("rows"), F.max("price").alias("max_price")]
    for p in percents:
        rank = F.ceil(F.col("n") * p / 100)
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("price"))).alias(f"p{p}"))
    out = running.groupBy("product_category").agg(*aggs)
    return out.select(
        "product_category", F.col("rows").cast("long"), *[f"p{p}" for p in percents], "max_price"
    )


def sample_sales(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability ``fraction``.

    The draw is a hash of the row's business key and the seed, so it does not
    depend on partitioning or task order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in BUSINESS_COLUMNS])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return silver.filter(u < F.lit(fraction))


def approx_revenue_quantiles_by_category(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of sale revenue per category, from a GK sketch.

    ``percentile_approx`` merges fixed-size sketches per partition, so memory
    does not grow with the category's size; rank error is about 1/accuracy.
    """
    df = silver.filter(F.col("total_revenue").isNotNull())
    agg = df.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_revenue", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("product_category", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def read_month(lake: Lakehouse, year: int, month: int, table: str = "sales_by_month") -> DataFrame:
    """One month of the month-partitioned cleaned sales; only that partition's files are read."""
    return lake.read("silver", table).filter((F.col("year") == year) & (F.col("month") == month))


def partition_report(table: DataFrame) -> DataFrame:
    """Rows and revenue per (year, month) partition of a cleaned sales table."""
    agg = table.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(money("total_revenue")).alias("rev")
    )
    return agg.select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", round_decimal("rev").alias("total_revenue"))


# --- jobs over a raw root ----------------------------------------------------------
# Each ``<name>_job(spark, root)`` runs ``<name>`` over the raw tables under ``root``.


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return clean_sales(read_raw(spark, root, SHOP_SALES))


def silver_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean raw sales and replace the silver ``sales`` table; returns it."""
    return Lakehouse(spark, source=root).publish(_silver(spark, root), "silver", "sales")


def monthly_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver sales, then publish the monthly category mart; returns the mart."""
    lake = Lakehouse(spark, source=root)
    silver = lake.publish(_silver(spark, root), "silver", "sales")
    mart = stamp(monthly_by_category(silver), "_gold_ts").orderBy(*monthly_order())
    return lake.publish(mart, "gold", "monthly_by_category").orderBy(*monthly_order())


def segment_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the segment × category mart over cleaned sales; returns the mart."""
    mart = stamp(segment_by_category(_silver(spark, root)), "_gold_ts").orderBy(*segment_order())
    return Lakehouse(spark, source=root).publish(mart, "gold", "segment_by_category").orderBy(*segment_order())


def top_month_category_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return top_month_category_rows(monthly_by_category(_silver(spark, root)))


def mart_revenue_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root)
    return mart_revenue_reconciliation(silver, monthly_by_category(silver), segment_by_category(silver))


def compare_layers_job(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root, SHOP_SALES)
    return compare_layers(raw, clean_sales(raw))


def sales_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected raw sales to ``silver/sales_quarantine``; returns them."""
    quarantine = sales_quarantine(read_raw(spark, root, SHOP_SALES))
    return Lakehouse(spark, source=root).overwrite(quarantine, "silver", "sales_quarantine")


def sales_quarantine_reload_job(spark: SparkSession, root: str) -> DataFrame:
    """Load quarantined sales whose date can be repaired; returns the rows loaded.

    Cleaned sales and quarantine are worked out from the raw rows each time, so
    running it again gives the same tables and the same result.
    """
    ensure_checkpoint_dir(spark)
    raw = read_raw(spark, root, SHOP_SALES)
    silver, quarantine = clean_sales(raw).checkpoint(), sales_quarantine(raw).checkpoint()
    loaded, remaining = repair_quarantine(quarantine, silver)
    lake = Lakehouse(spark, source=root)
    loaded = lake.overwrite(loaded, "silver", "sales_reloaded")
    lake.publish(silver.unionByName(loaded), "silver", "sales")
    lake.overwrite(remaining, "silver", "sales_quarantine")
    return loaded


def sales_rejection_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_rejection_breakdown(read_raw(spark, root, SHOP_SALES))


def redelivered_sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    return redelivered_sales(read_raw(spark, root, SHOP_SALES))


def late_sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_sales(read_raw(spark, root, SHOP_SALES))


def top_category_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return top_category_per_month(_silver(spark, root))


def category_month_over_month_job(spark: SparkSession, root: str) -> DataFrame:
    return category_month_over_month(_silver(spark, root))


def marketing_efficiency_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return marketing_efficiency_by_category(_silver(spark, root))


def discount_band_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_band_revenue(_silver(spark, root))


def segment_share_of_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_share_of_revenue(_silver(spark, root))


def daily_revenue_moving_average_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_moving_average(_silver(spark, root))


def category_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return category_name_variants(read_raw(spark, root, SHOP_SALES))


def sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_rollup(_silver(spark, root))


def price_percentiles_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return price_percentiles_by_category(_silver(spark, root))


def sample_sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_sales(_silver(spark, root))


def approx_revenue_quantiles_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_revenue_quantiles_by_category(_silver(spark, root))


def silver_sales_partitioned_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned sales partitioned by year and month (dynamic overwrite); report partitions."""
    table = Lakehouse(spark, source=root).overwrite(
        _silver(spark, root), "silver", "sales_by_month", partition_by=["year", "month"], dynamic_partitions=True
    )
    return partition_report(table)
