"""Bronze ingestion: landed CSV lines into typed raw tables, plus landing reports.

Each landed file feeds one raw table chosen by its base name.  Files of one
target are combined by normalized column name (a column a file lacks is NULL
there).  Column types are either given explicitly or inferred in a single
aggregate pass: the narrowest of int, bigint, double that every present value
converts to, else string.  ``_ingest_ts`` (load time, fixed by argument for a
reproducible rerun) and ``_source_file`` are added to every row, and row
counts are observed during the write rather than counted in extra passes.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.sources import landing as L
from retailflow.sources.lake import Lakehouse
from retailflow.sources.tables import LANDING_FILES, read_raw

INT_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Columns the cleaning steps convert, and the type each one is converted to.
CLEANING_TYPES = {
    "sales": {"date": "date", "price": "double", "discount": "double", "marketing_spend": "double", "units_sold": "int"},
    "orders": {
        "order_id": "bigint",
        "user_id": "bigint",
        "order_number": "int",
        "order_dow": "int",
        "order_hour_of_day": "int",
        "days_since_prior_order": "double",
    },
    "order_lines_prior": {"order_id": "bigint", "product_id": "bigint", "add_to_cart_order": "int", "reordered": "int"},
    "order_lines_train": {"order_id": "bigint", "product_id": "bigint", "add_to_cart_order": "int", "reordered": "int"},
    "products": {"product_id": "bigint", "aisle_id": "bigint", "department_id": "bigint"},
}


def converts(text, target_type: str):
    """True when trimmed text converts to ``target_type`` (int, bigint, double, date)."""
    t = F.trim(text)
    if target_type in ("int", "bigint"):
        return t.rlike(INT_TEXT) & t.try_cast(target_type).isNotNull()
    if target_type == "double":
        return t.rlike(DOUBLE_TEXT)
    if target_type == "date":
        return t.rlike(DATE_TEXT) & t.try_cast("date").isNotNull()
    return F.lit(True)


def text_table(recs: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """One target's records as string columns, plus ``_source_file``."""
    mine = recs.filter(F.col("target") == target)
    record = F.map_from_arrays("names", "values")
    return mine.select(*[F.element_at(record, F.lit(c)).alias(c) for c in columns], F.col("file_path").alias("_source_file"))


def infer_types(recs: DataFrame) -> dict[tuple[str, str], str]:
    """Per (target, column): the narrowest of int, bigint, double every present value fits, else string.

    One aggregate over all records of all targets; only the per-column verdicts
    reach the driver.
    """
    cells = recs.select("target", F.explode(F.arrays_zip("names", "values")).alias("c")).select(
        "target", F.col("c.names").alias("column"), F.col("c.values").alias("value")
    )
    present = F.col("value").isNotNull()
    agg = cells.groupBy("target", "column").agg(
        *[F.count_if(present & ~converts(F.col("value"), t)).alias(t) for t in ("int", "bigint", "double")]
    )
    out = {}
    for r in agg.collect():
        out[(r["target"], r["column"])] = next((t for t in ("int", "bigint", "double") if r[t] == 0), "string")
    return out


def typed_table(texts: DataFrame, columns: list[str], types: Mapping[str, str], ts=None) -> DataFrame:
    """Convert string columns to ``types`` (failures become NULL) and add audit columns."""
    load = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    cols = []
    for c in columns:
        t = types.get(c, "string")
        cols.append((F.trim(F.col(c)).try_cast(t) if t != "string" else F.col(c)).alias(c))
    return texts.select(*cols, load.alias("_ingest_ts"), "_source_file")


def _schema_types(schema: StructType | None) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields} if schema else {}


def stage_records(landing: DataFrame, lake: Lakehouse, layer: str = "bronze") -> DataFrame:
    """Parse every landed line once into ``<layer>/_landing_records``, partitioned by target.

    Later steps read only their target's partition instead of re-parsing the
    landing area, and the written table cuts the lineage of the parse.
    """
    recs = L.records(landing).filter(F.col("target").isNotNull())
    return lake.overwrite(recs, layer, "_landing_records", partition_by=["target"])


def ingest_all(
    landing: DataFrame,
    lake: Lakehouse,
    ts=None,
    schemas: Mapping[str, StructType] | None = None,
    layer: str = "bronze",
) -> DataFrame:
    """Write every target's raw table and return the per-target summary.

    Summary rows: ``table, files, rows, columns`` per target with a file, plus a
    total row with ``table`` NULL.  With ``schemas[target]`` given, those column
    types are used instead of inference.  Files whose header names collide or
    are empty can't be read; they are listed in ``<layer>/_ingest_errors``.
    """
    spark = landing.sparkSession
    lake.overwrite(invalid_headers(landing), layer, "_ingest_errors")
    hdr = L.headers(landing).select("file_path", "names", "valid").cache()
    columns = L.target_columns(hdr)
    files = {
        r["target"]: r["files"]
        for r in hdr.filter("valid")
        .groupBy(L.target_of(F.col("file_path")).alias("target"))
        .agg(F.count(F.lit(1)).alias("files"))
        .collect()
        if r["target"] is not None
    }
    hdr.unpersist()
    recs = stage_records(landing, lake, layer)
    inferred = infer_types(recs) if set(columns) - set(schemas or {}) else {}
    present = [target for target, _ in L.TARGETS if target in columns]

    def write(target: str) -> tuple:
        texts = text_table(recs, target, columns[target])
        types = _schema_types((schemas or {}).get(target)) or {
            c: inferred.get((target, c), "string") for c in columns[target]
        }
        lake.overwrite(typed_table(texts, columns[target], types, ts), layer, target)
        return (target, files.get(target, 0), lake.last_counts[f"{layer}.{target}"], len(columns[target]) + 2)

    # the target tables are independent jobs; submitting them together lets the
    # scheduler fill the cluster when some targets are small
    with ThreadPoolExecutor(max_workers=max(len(present), 1)) as pool:
        summary = list(pool.map(write, present))
    total = (None, sum(s[1] for s in summary), sum(s[2] for s in summary), None)
    return spark.createDataFrame(summary + [total], "table string, files bigint, rows bigint, columns int")


def invalid_headers(landing: DataFrame) -> DataFrame:
    """``file_path, message`` of files whose normalized names collide or are empty, quoting their headers."""
    bad = L.headers(landing).filter(~F.col("valid"))
    text = F.format_string("headers [%s] normalize to [%s]", F.array_join("original", ", "), F.array_join("names", ", "))
    return bad.select("file_path", text.alias("message"))


FILES_TABLE = "landed_files"


def _file_key(path: Column) -> Column:
    # a folder name of fixed length that no two paths share
    return F.concat(F.lit("f"), F.sha2(path, 256))


def ingest_files(
    landing: DataFrame, lake: Lakehouse, ts=None, schemas: Mapping[str, StructType] | None = None, layer: str = "bronze"
) -> DataFrame:
    """Write every valid file's records to ``<layer>/landed_files`` in one job; returns a report per file.

    Each file has a partition of its own, so ingesting it again replaces its
    rows and columns and no others.  One row of a partition describes the file:
    delimiter, column names and types.  Types are inferred per file unless
    ``schemas[file_path]`` gives them.  Read a file back with :func:`landed_file`.
    """
    spark = landing.sparkSession
    hdr = L.headers(landing).filter("valid")
    recs = L.records(landing).select("file_path", "values")
    cells = recs.select("file_path", F.posexplode("values").alias("i", "value"))
    misfits = cells.groupBy("file_path", "i").agg(
        *[F.count_if(F.col("value").isNotNull() & ~converts(F.col("value"), t)).alias(t) for t in ("int", "bigint", "double")]
    )
    narrowest = F.when(F.col("int") == 0, "int").when(F.col("bigint") == 0, "bigint").when(F.col("double") == 0, "double").otherwise("string")
    inferred = misfits.groupBy("file_path").agg(F.array_sort(F.collect_list(F.struct("i", narrowest.alias("t")))).alias("inferred"))
    given = [(path, [f.dataType.simpleString() for f in schema.fields]) for path, schema in (schemas or {}).items()]
    given = spark.createDataFrame(given, "file_path string, given array<string>")
    types = F.coalesce("given", F.col("inferred.t"), F.transform("names", lambda _: F.lit("string")))
    described = hdr.join(inferred, "file_path", "left").join(given, "file_path", "left").select(
        "file_path", "delimiter", "names", types.alias("types")
    )
    load = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    rows = described.unionByName(recs, allowMissingColumns=True).select(
        "delimiter", "names", "types", "values", load.alias("_ingest_ts"), F.col("file_path").alias("_source_file"),
        _file_key(F.col("file_path")).alias("file"),
    )
    written = lake.overwrite(rows.hint("rebalance", "file"), layer, FILES_TABLE, partition_by=["file"], dynamic_partitions=True)
    mine = written.join(hdr.select(_file_key(F.col("file_path")).alias("file")), "file", "left_semi")
    report = mine.groupBy(F.col("_source_file").alias("file_path")).agg(
        F.max("delimiter").alias("delimiter"), F.max("names").alias("column_names"), F.count("values").alias("data_rows")
    )
    return report.withColumn("columns", (F.size("column_names") + 2).cast("int"))


def landed_file(lake: Lakehouse, file_path: str, layer: str = "bronze") -> DataFrame:
    """One ingested file as a table: its columns, typed, and the audit columns."""
    rows = lake.read(layer, FILES_TABLE).filter(F.col("file") == _file_key(F.lit(file_path)))
    header = rows.filter(F.col("names").isNotNull()).select("names", "types").first()
    if header is None:
        raise ValueError(f"{file_path} has not been ingested")
    columns = [F.trim(F.col("values")[i]) if t != "string" else F.col("values")[i] for i, t in enumerate(header["types"])]
    typed = [c.try_cast(t).alias(name) for c, t, name in zip(columns, header["types"], header["names"])]
    return rows.filter(F.col("values").isNotNull()).select(*typed, "_ingest_ts", "_source_file")


def cast_failures(landing: DataFrame) -> DataFrame:
    """Per target and typed column: present values and those that do not convert.

    Files without records count too: their columns have 0 of each.
    """
    hdr = L.headers(landing)
    recs = L.records(landing, hdr)
    cells = recs.select("target", F.posexplode(F.arrays_zip("names", "values")).alias("i", "c")).select(
        "target", F.col("c.names").alias("column"), F.col("c.values").alias("value")
    )
    typed = [(t, c, ty) for t, cols in CLEANING_TYPES.items() for c, ty in cols.items()]
    spec = F.create_map(*[x for t, c, ty in typed for x in (F.lit(f"{t}.{c}"), F.lit(ty))])
    named = hdr.filter("valid").select(
        L.target_of(F.col("file_path")).alias("target"), F.explode("names").alias("column"), F.lit(None).cast("string").alias("value")
    )
    cells = cells.unionByName(named).withColumn("target_type", F.try_element_at(spec, F.concat_ws(".", "target", "column"))).filter(
        F.col("target_type").isNotNull()
    )
    ok = F.lit(False)
    for ty in ("int", "bigint", "double", "date"):
        ok = F.when(F.col("target_type") == ty, converts(F.col("value"), ty)).otherwise(ok)
    present = F.col("value").isNotNull()
    return cells.groupBy(F.col("target").alias("table"), "column", "target_type").agg(
        F.count_if(present).alias("present"), F.count_if(present & ~ok).alias("failed")
    )


# --- jobs over a raw root ----------------------------------------------------------
# Each ``<name>_job(spark, root)`` runs ``<name>`` over the raw tables under ``root``.


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, LANDING_FILES)


def csv_detect_delimiter_job(spark: SparkSession, root: str) -> DataFrame:
    return L.delimiters(_landing(spark, root))


def header_normalization_report_job(spark: SparkSession, root: str) -> DataFrame:
    return L.header_report(_landing(spark, root))


def raw_file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return L.manifest(_landing(spark, root))


def truncation_check_job(spark: SparkSession, root: str) -> DataFrame:
    return L.truncation_check(_landing(spark, root))


def landing_schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return L.schema_drift(_landing(spark, root))


def landing_malformed_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines that don't fit their header to ``bronze/_malformed_lines``, for review."""
    return Lakehouse(spark, source=root).overwrite(L.malformed_lines(_landing(spark, root)), "bronze", "_malformed_lines")


def cast_failure_report_job(spark: SparkSession, root: str) -> DataFrame:
    return cast_failures(_landing(spark, root))


def bronze_ingest_file_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest each landed file into a partition of its own; report per file.

    A file whose normalized header names collide or are empty fails on its
    own: it is not written, and its message, quoting the headers, goes to
    ``bronze/_ingest_errors``.  The other files are ingested and reported.
    """
    landing = _landing(spark, root)
    lake = Lakehouse(spark, source=root)
    lake.overwrite(invalid_headers(landing), "bronze", "_ingest_errors")
    return ingest_files(landing, lake)


def bronze_ingest_all_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_all(_landing(spark, root), Lakehouse(spark, source=root))


def table_truncation_check(bronze_table: DataFrame, limit: int = 1_048_575) -> DataFrame:
    """Per source file of a raw table: its rows and whether they equal the export limit."""
    per = bronze_table.groupBy("_source_file").agg(F.count(F.lit(1)).alias("data_rows"))
    return per.select("_source_file", "data_rows", (F.col("data_rows") == limit).alias("truncated"))
