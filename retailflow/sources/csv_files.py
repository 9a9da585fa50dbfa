"""CSV files on storage: delimiter detection, reading, manifests and raw ingestion.

For landed files that live on a file system or object store (rather than as
line rows), these readers use Spark's own sources:

* the delimiter of each file is chosen from its first line (``;`` when it
  holds more ``;`` than ``,``), found with ``read.text`` and the file
  metadata column, one row per file;
* files are read with ``read.csv`` using standard quoting (``escape='"'``),
  grouped by delimiter and combined by column name;
* column names are normalized as in :mod:`retailflow.sources.landing`, failing
  on collisions or empty names with the original headers quoted;
* ``_ingest_ts`` and ``_source_file`` (from ``_metadata.file_path``) are added.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.sources import landing as L
from retailflow.sources.lake import Lakehouse, ensure_checkpoint_dir


def _kept(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return ch == "_" or cat.startswith("L") or cat == "Nd"


def normalize_name(name: str) -> str:
    """Header text to a column name.

    Trim spaces, lower-case, turn each run of characters other than Unicode
    letters, decimal digits and ``_`` into one ``_``, strip outer ``_``.
    """
    lowered = name.strip(" ").lower()
    out, in_junk = [], False
    for ch in lowered:
        if _kept(ch):
            out.append(ch)
            in_junk = False
        elif not in_junk:
            out.append("_")
            in_junk = True
    return "".join(out).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name in one projection.

    Raises ``ValueError`` quoting the original headers when two names collide
    or a name normalizes to nothing.
    """
    names = [normalize_name(c) for c in df.columns]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(f"headers {df.columns} normalize to {names}: empty or colliding names")
    return df.toDF(*names)


def file_path() -> Column:
    """The path of the file a row comes from, as written; the metadata column holds it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def detect_delimiters(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per file: ``;`` and ``,`` counts in its first line and the delimiter.

    The first line is the first row of the split that starts at byte 0 of the
    file; only those splits are scanned for it.
    """
    text = spark.read.text(path).select(
        file_path().alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    first = text.filter(F.col("start") == 0).groupBy("file_path").agg(F.min_by("value", "pos").alias("line"))
    return first.select(
        "file_path",
        L.count_char(F.col("line"), ";").alias("semicolons"),
        L.count_char(F.col("line"), ",").alias("commas"),
        L.delimiter_of(F.col("line")).alias("delimiter"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files anywhere under ``folder`` as line rows, for :mod:`retailflow.sources.landing`.

    ``line_no`` is 1 for the first line of a file and 2 for all others: a file
    is read in pieces, and the jobs need to tell the header only.  Lines are
    written to a checkpoint before the header is looked for, so a repeated
    task can't number them differently.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n")
    lines = reader.text(folder).select(
        file_path().alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    ).checkpoint()
    first = lines.filter(F.col("start") == 0).groupBy("file_path").agg(F.min("at").alias("first"))
    line_no = F.when(F.col("at") == F.col("first"), 1).otherwise(2).cast("long")
    return lines.join(first, "file_path").select("file_path", line_no.alias("line_no"), "line")


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str | None = None,
    schema: StructType | None = None,
    infer_schema: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header into one DataFrame with normalized column names.

    With ``sep`` None each file's delimiter is detected and files are read in
    groups by delimiter, then combined by column name.  An explicit ``schema``
    (applied to the files' own header order) replaces inference.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if sep is None:
        groups: dict[str, list[str]] = {}
        for r in detect_delimiters(spark, paths).collect():
            groups.setdefault(r["delimiter"], []).append(r["file_path"])
    else:
        groups = {sep: paths}
    frames = []
    for delimiter, files in sorted(groups.items()):
        reader = spark.read.option("header", "true").option("sep", delimiter).option("escape", '"')
        for k, v in options.items():
            reader = reader.option(k, v)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", str(infer_schema).lower())
        frames.append(normalize_columns(reader.csv(files)).withColumn("_source_file", file_path()))
    if not frames:
        raise ValueError(f"no files found under {paths}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size, without reading contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.col("path").alias("file_path"), F.col("length").alias("bytes"))


def ingest_to_bronze(
    spark: SparkSession,
    source_path: str,
    table: str,
    lake: Lakehouse,
    sep: str | None = None,
    schema: StructType | None = None,
    ts=None,
) -> dict:
    """Read CSV files into the raw table ``bronze.<table>``, replacing it.

    Returns ``{"table", "rows", "columns"}``; rows are counted during the write.
    """
    df = read_csv(spark, source_path, sep=sep, schema=schema)
    load = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    cols = [c for c in df.columns if c != "_source_file"]
    df = df.select(*cols, load.alias("_ingest_ts"), "_source_file")
    lake.overwrite(df, "bronze", table)
    return {"table": table, "rows": lake.last_counts[f"bronze.{table}"], "columns": len(df.columns)}


def ingest_many(spark: SparkSession, root: str, mapping: Mapping[str, str], lake: Lakehouse, ts=None) -> DataFrame:
    """Ingest ``{relative path: table}`` under ``root``; summary per table plus a total row."""
    rows = [ingest_to_bronze(spark, f"{root.rstrip('/')}/{rel}", table, lake, ts=ts) for rel, table in mapping.items()]
    summary = [(r["table"], r["rows"], r["columns"]) for r in rows]
    summary.append((None, sum(r["rows"] for r in rows), None))
    return spark.createDataFrame(summary, "table string, rows bigint, columns int")
