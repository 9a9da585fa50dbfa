"""Landed CSV files held as line rows: delimiter, headers, records and targets.

A landed file arrives as rows ``(file_path, line_no, line)``, line 1 being the
header.  Everything here is a column expression over those rows, so files of
any size are parsed in parallel, line by line, inside whole-stage codegen:

* the delimiter is ``;`` when the header holds more ``;`` than ``,``, else ``,``;
* fields are split on delimiters outside double quotes; only a quote that
  starts a field opens a quoted part, where a doubled quote stands for one;
* a trailing carriage return is not data; empty fields are NULL;
* header names are trimmed, lower-cased, each run of characters other than
  Unicode letters, digits and ``_`` becomes ``_``, and outer ``_`` are removed.

Only per-file metadata (one header per file) ever reaches the driver, to build
the column list of a target table.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landed file base names and the raw table each one feeds.
TARGETS = (
    ("sales", r"sales.*\.csv"),
    ("orders", r"orders\.csv"),
    ("order_lines_prior", r"order_products__prior\.csv"),
    ("order_lines_train", r"order_products__train\.csv"),
    ("products", r"products\.csv"),
    ("aisles", r"aisles\.csv"),
    ("departments", r"departments\.csv"),
)
AUDIT_COLUMNS = ("_ingest_ts", "_source_file")
NAME_JUNK = r"[^\p{L}\p{Nd}_]+"


#: What a quote at the start of a field encloses, and what follows it.
QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"?+'


def _field_pattern(delim: str) -> str:
    # a field after its delimiter, read once from left to right
    return rf'{delim}("[^"]*+(?:""[^"]*+)*+(?:"[^{delim}]*+)?+|[^{delim}]*+)'


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def count_char(line: Column, ch: str) -> Column:
    """How many times ``ch`` occurs in ``line``."""
    return (F.length(line) - F.length(F.regexp_replace(line, re.escape(ch), ""))).cast("int")


def delimiter_of(header: Column) -> Column:
    """``;`` when the header holds strictly more ``;`` than ``,``, else ``,``."""
    return F.when(count_char(header, ";") > count_char(header, ","), F.lit(";")).otherwise(F.lit(","))


def unquote(field: Column) -> Column:
    """Remove the quotes around a field's quoted part and undouble those inside it."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED, 1), '""', '"')
    rest = F.regexp_replace(field, f"^{QUOTED}", "")
    return F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)


def quoted_fields(line: Column, delimiter: Column) -> Column:
    """The fields of a line as they stand in it, split on the delimiter outside quotes."""

    def fields(delim: str) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(_field_pattern(delim)), F.lit(1))

    return F.when(delimiter == ";", fields(";")).otherwise(fields(","))


def split_fields(line: Column, delimiter: Column) -> Column:
    """The fields of a line without their quotes."""
    return F.transform(quoted_fields(line, delimiter), unquote)


def normalize_name(name: Column) -> Column:
    """Header text to a column name (see module docstring); may be empty."""
    lowered = F.lower(F.trim(name))
    return F.regexp_replace(F.regexp_replace(lowered, NAME_JUNK, "_"), r"^_+|_+$", "")


def target_of(file_path: Column) -> Column:
    """The raw table a landed file feeds, from its base name; NULL if none."""
    base = F.regexp_extract(file_path, r"([^/]*)$", 1)
    expr = None
    for table, pattern in TARGETS:
        cond = base.rlike(f"^{pattern}$")
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def family_of(file_path: Column) -> Column:
    """Schema family: the target, with prior and train lines as one family."""
    t = target_of(file_path)
    return F.when(t.isin("order_lines_prior", "order_lines_train"), F.lit("order_lines")).otherwise(t)


def landed_lines(landing: DataFrame) -> DataFrame:
    """Line rows with carriage returns removed."""
    return landing.select("file_path", F.col("line_no").cast("long").alias("line_no"), clean_line(F.col("line")).alias("line"))


def delimiters(landing: DataFrame) -> DataFrame:
    """Per file: ``;`` and ``,`` counts in line 1 and the chosen delimiter."""
    first = landing.filter(F.col("line_no") == 1).select("file_path", "line")
    return first.select(
        "file_path",
        count_char(F.col("line"), ";").alias("semicolons"),
        count_char(F.col("line"), ",").alias("commas"),
        delimiter_of(F.col("line")).alias("delimiter"),
    ).dropDuplicates(["file_path"])


def headers(landing: DataFrame) -> DataFrame:
    """Per file: delimiter, original header fields and normalized names.

    Adds ``valid``: false when a normalized name is empty or repeats.
    """
    first = landed_lines(landing).filter(F.col("line_no") == 1).dropDuplicates(["file_path"])
    d = delimiter_of(F.col("line"))
    h = first.select("file_path", d.alias("delimiter"), split_fields(F.col("line"), d).alias("original"))
    h = h.withColumn("names", F.transform("original", normalize_name))
    bad = (F.size(F.array_distinct("names")) < F.size("names")) | F.array_contains("names", "")
    return h.withColumn("valid", ~bad)


def header_report(landing: DataFrame) -> DataFrame:
    """One row per file and header position with its normalized name and flags."""
    h = headers(landing)
    pos = h.select("file_path", F.posexplode(F.arrays_zip("original", "names")).alias("i", "f"))
    pos = pos.select(
        "file_path",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("f.original").alias("original"),
        F.col("f.names").alias("normalized"),
    )
    counts = pos.groupBy("file_path", "normalized").agg(F.count(F.lit(1)).alias("same"))
    out = pos.join(counts, ["file_path", "normalized"])
    return out.select(
        "file_path",
        "position",
        "original",
        "normalized",
        ((F.col("same") > 1) & (F.col("normalized") != "")).alias("collides"),
        (F.col("normalized") == "").alias("empty"),
    )


def records(landing: DataFrame, header_rows: DataFrame | None = None) -> DataFrame:
    """Data records of every valid file as ``(file_path, line_no, target, names, values)``.

    ``values`` is padded with NULLs or cut to the header's length; empty
    fields are NULL.  Every line after the header is a record, repeats included.
    """
    h = headers(landing) if header_rows is None else header_rows
    h = h.filter("valid").select("file_path", "delimiter", "names", F.size("names").alias("n"))
    data = landed_lines(landing).filter(F.col("line_no") > 1)
    joined = data.join(h, "file_path")
    fields = split_fields(F.col("line"), F.col("delimiter"))
    padded = F.slice(F.concat(fields, F.array_repeat(F.lit(None).cast("string"), F.col("n"))), 1, F.col("n"))
    values = F.transform(padded, lambda v: F.when(v != "", v))
    return joined.select("file_path", "line_no", target_of(F.col("file_path")).alias("target"), "names", values.alias("values"))


def malformed_lines(landing: DataFrame) -> DataFrame:
    """Lines that don't fit their file's header, with the first fault of each.

    ``bad_header`` is a header with an empty or repeated name, ``open_quote`` a
    line that ends inside quotes, ``short`` and ``long`` one with fewer or more
    fields than the header.  :func:`records` would pad or cut such lines.
    """
    h = headers(landing).select("file_path", "delimiter", "valid", F.size("names").alias("expected"))
    fields = quoted_fields(clean_line(F.col("line")), F.col("delimiter"))
    judged = landing.join(h, "file_path").withColumn("quoted", fields)
    closed = r'^"[^"]*+(?:""[^"]*+)*+"'
    is_open = F.exists("quoted", lambda f: f.startswith('"') & ~f.rlike(closed))
    header, n = F.col("line_no") == 1, F.size("quoted")
    reason = (
        F.when(header, F.when(~F.col("valid"), "bad_header"))
        .when(is_open, "open_quote")
        .when(n < F.col("expected"), "short")
        .when(n > F.col("expected"), "long")
    )
    found = judged.select("file_path", "line_no", reason.alias("reason"), n.alias("fields"), "expected", "line").filter("reason IS NOT NULL")
    return found.withColumn("fields", F.when(F.col("reason") != "open_quote", F.col("fields"))).dropDuplicates(["file_path", "line_no"])


def manifest(landing: DataFrame) -> DataFrame:
    """Per file: UTF-8 size in bytes (each line plus a line feed) and line count."""
    return landing.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"), F.count(F.lit(1)).alias("lines")
    )


def truncation_check(landing: DataFrame, limit: int = 1_048_575) -> DataFrame:
    """Per file: data rows (lines after the header) and whether they equal ``limit``."""
    per = landing.groupBy("file_path").agg(F.count_if(F.col("line_no") > 1).alias("data_rows"))
    return per.select("file_path", "data_rows", (F.col("data_rows") == limit).alias("truncated"))


def schema_drift(landing: DataFrame) -> DataFrame:
    """Columns missing, extra or moved in each file against its family's base file."""
    h = headers(landing).withColumn("family", family_of(F.col("file_path"))).filter(F.col("family").isNotNull())
    cells = h.select("family", "file_path", F.posexplode("names").alias("i", "column"))
    # a name that occurs twice in a file stands at its first place
    cols = cells.groupBy("family", "file_path", "column").agg((F.min("i") + 1).cast("int").alias("position"))
    base_file = h.groupBy("family").agg(F.min("file_path").alias("base_path"))
    base_cols = cols.join(base_file, (cols["family"] == base_file["family"]) & (cols["file_path"] == base_file["base_path"])).select(
        cols["family"].alias("b_family"), cols["column"].alias("b_column"), cols["position"].alias("base_position")
    )
    others = h.join(base_file, "family").filter(F.col("file_path") != F.col("base_path")).select("family", "file_path")
    mine = cols.join(others, ["family", "file_path"])
    # every base column paired with every other file of the family
    expected = others.join(base_cols, others["family"] == base_cols["b_family"]).select(
        "family", "file_path", F.col("b_column").alias("column"), "base_position"
    )
    both = mine.select("family", "file_path", "column", "position").join(
        expected, ["family", "file_path", "column"], "full_outer"
    )
    status = (
        F.when(F.col("position").isNull(), "missing")
        .when(F.col("base_position").isNull(), "extra")
        .when(F.col("position") != F.col("base_position"), "moved")
    )
    out = both.withColumn("status", status).filter(F.col("status").isNotNull())
    return out.select("family", "file_path", "column", "status", "position", "base_position")


def target_columns(header_rows: DataFrame) -> dict[str, list[str]]:
    """Normalized column names per target, in order of first appearance.

    Reads one header per file to the driver: metadata whose size is the file
    count, needed to give each raw table a fixed schema.
    """
    rows = (
        header_rows.filter("valid")
        .select(target_of(F.col("file_path")).alias("target"), "file_path", "names")
        .filter(F.col("target").isNotNull())
        .orderBy("file_path")
        .collect()
    )
    out: dict[str, list[str]] = {}
    for r in rows:
        cols = out.setdefault(r["target"], [])
        cols.extend(n for n in r["names"] if n not in cols)
    return out
