"""Checks on newly delivered sales files: how they write dates, and whether their values have shifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.operators.running import running_total
from retailflow.sources.tables import SHOP_SALES, read_raw

MEASURES = ["price", "discount", "marketing_spend", "units_sold"]
#: Distance beyond which two samples differ at the 1 % level, times sqrt(n * m / (n + m)).
SHIFT_LEVEL = 1.63


def _is_day(year: Column, month: Column, day: Column) -> Column:
    """Whether the numbers name a calendar day."""
    last = F.when(month.between(1, 12), F.day(F.last_day(F.make_date(year, month, F.lit(1)))))
    return F.coalesce(day.between(1, last), F.lit(False))


def date_formats(raw: DataFrame) -> DataFrame:
    """Per file, whether dates like ``03/04/2024`` put the day or the month first.

    Only dates that are real in one reading and not in the other are evidence.
    A file without any stays undecided; other files or a default never settle it.
    """
    slashed = r"^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *\z"
    a, b, year = (F.regexp_extract("date", slashed, i).try_cast("int") for i in (1, 2, 3))
    day_first, month_first = _is_day(year, b, a), _is_day(year, a, b)
    per_file = raw.filter(F.col("date").rlike(slashed)).groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("dates"),
        F.count_if(day_first & ~month_first).alias("only_day_first"),
        F.count_if(month_first & ~day_first).alias("only_month_first"),
    )
    day, month = F.col("only_day_first") > 0, F.col("only_month_first") > 0
    verdict = F.when(day & month, "mixed").when(day, "day/month/year").when(month, "month/day/year").otherwise("undecided")
    return per_file.withColumn("format", verdict)


def distribution_shifts(raw: DataFrame, level: float = SHIFT_LEVEL) -> DataFrame:
    """Greatest distance between the distributions of each measure in a file and in the one before (Kolmogorov-Smirnov).

    Files are counted down to their distinct values first.  With ``n`` values in
    the new file and ``m`` in the old, a value counts ``m`` for each copy in the
    new and ``-n`` for each in the old.  The running sum over ascending values is
    then ``n * m`` times the difference of the shares, in whole numbers, so files
    with the same values in another order are at distance 0 exactly.
    """
    files = raw.groupBy("_source_file").agg(F.min("_ingest_ts").alias("loaded"))
    order = Window.orderBy("loaded", "_source_file")  # one row per file
    follows = files.select("_source_file", F.lag("_source_file").over(order).alias("previous_file")).filter("previous_file IS NOT NULL")
    cells = raw.select("_source_file", F.explode(F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.col(m).cast("double"))])).alias("measure", "value"))
    counts = cells.filter("value IS NOT NULL").groupBy("_source_file", "measure", "value").agg(F.count(F.lit(1)).alias("copies"))
    totals = counts.groupBy("_source_file", "measure").agg(F.sum("copies").alias("values"))
    pairs = (
        follows.withColumn("measure", F.explode(F.array(*map(F.lit, MEASURES))))
        .join(totals, ["_source_file", "measure"], "left")
        .join(totals.toDF("previous_file", "measure", "previous_values"), ["previous_file", "measure"], "left")
        .fillna(0, ["values", "previous_values"])
    )
    keys, exact = ["_source_file", "measure"], "decimal(38,0)"
    new = counts.join(pairs, keys).select(*keys, "value", (F.col("copies").cast(exact) * F.col("previous_values")).cast(exact).alias("step"))
    old = counts.toDF("previous_file", "measure", "value", "copies").join(pairs, ["previous_file", "measure"]).select(
        *keys, "value", (-F.col("copies").cast(exact) * F.col("values")).cast(exact).alias("step")
    )
    steps = new.union(old).groupBy(*keys, "value").agg(F.sum("step").cast(exact).alias("step"))
    reached = F.abs(F.col("before") + F.col("step"))
    greatest = running_total(steps, "value", "step", "before", keys).groupBy(*keys).agg(F.max(reached).cast("double").alias("greatest"))
    n, m = F.col("values").cast("double"), F.col("previous_values").cast("double")
    both = (n > 0) & (m > 0)
    return pairs.join(greatest, keys, "left").withColumn("distance", F.when(both, F.col("greatest") / (n * m))).select(
        "_source_file", "measure", "previous_file", "values", "previous_values", "distance",
        F.when(both, F.col("distance") > level * F.sqrt((n + m) / (n * m))).alias("shifted"),
    )


# --- jobs over a raw root ----------------------------------------------------------
# Each ``<name>_job(spark, root)`` reads the raw sales under ``root``.


def sales_date_formats_job(spark: SparkSession, root: str) -> DataFrame:
    return date_formats(read_raw(spark, root, SHOP_SALES))


def sales_drop_distribution_shift_job(spark: SparkSession, root: str) -> DataFrame:
    return distribution_shifts(read_raw(spark, root, SHOP_SALES))
