"""CSV files whose quoted fields hold line breaks, read in parallel.

Spark reads such files whole, one task each, because a line break ends a record
only outside quotes, and that depends on all text before it.  It depends on very
little of it, though: on whether the number of quotes so far is odd.  So quotes
are counted per block of the file first, a number for each.  Their running sum
tells every task whether its block starts inside quotes, and the task then joins
lines to records by itself.  Only records that cross from block to block are put
together afterwards, from at most two pieces per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

PIECES = "file string, block long, opens boolean, closes boolean, first boolean, text string"


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each block, which arrive in order, to records and pieces of records.

    ``inside`` says whether a block starts within quotes.  A piece that doesn't
    open a record continues the one before, and one that doesn't close it is
    continued.
    """
    waiting, current, inside = [], None, False  # lines of an unfinished record, the block they are in, whether it began earlier

    def piece(closes: bool) -> pa.RecordBatch:
        file, block, first = current
        return _pieces(file, block, ["\n".join(waiting)], not inside, closes, first)

    for batch in batches:
        file, block = batch.column("file"), batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero((block[1:] != block[:-1]) | pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)) + 1).tolist(), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            lines, at = batch.column("line").slice(a, b - a), (file[a].as_py(), int(block[a]))
            if current is None or at != current[:2]:
                if waiting:
                    yield piece(False)
                waiting, current, inside = [], (*at, at[1] == 0), batch.column("inside")[a].as_py()
            odd = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + bool(inside or waiting)) % 2  # an unfinished record has a quote open
            ends = np.flatnonzero(odd == 0) + 1  # lines after which no quote is open
            start = 0
            if len(ends) and (waiting or inside):
                waiting += lines[: ends[0]].to_pylist()
                yield piece(True)
                waiting, inside, current, start, ends = [], False, (*at, False), int(ends[0]), ends[1:]
            if len(ends):
                records = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(start, ends).astype(np.int32)), lines.cast(pa.string())), "\n")
                yield _pieces(*at, records, True, True, current[2])
                current, start = (*at, False), int(ends[-1])
            waiting += lines[start:].to_pylist()
    if waiting:
        yield piece(False)


def _pieces(file: str, block: int, texts, opens: bool, closes: bool, first: bool) -> pa.RecordBatch:
    texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
    constant = [pa.array([v]).take(pa.array(np.zeros(len(texts), np.int64))) for v in (file, block, opens, closes)]
    is_first = pa.array(np.arange(len(texts)) == (0 if first else -1))
    return pa.RecordBatch.from_arrays([*constant, is_first, texts], ["file", "block", "opens", "closes", "first", "text"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at ``path`` as text: ``file, record``, and whether it is the file's ``first``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    quotes = (F.length("line") - F.length(F.replace("line", F.lit('"')))).cast("long")
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))
    # a number per block of the file, and a join by broadcast keeps the lines in order
    pieces = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "inside", "line").mapInArrow(join_lines, PIECES)
    whole = F.col("opens") & F.col("closes")
    in_order = Window.partitionBy("file").orderBy("block", "opens")
    record = F.sum(F.col("opens").cast("int")).over(in_order)
    crossing = pieces.filter(~whole).withColumn("record", record).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "opens", "text"))).alias("parts"), F.max("first").alias("first")
    )
    joined = crossing.select("file", F.array_join("parts.text", "\n").alias("record"), "first")
    return pieces.filter(whole).select("file", F.col("text").alias("record"), "first").union(joined)


def read_multiline_csv(spark: SparkSession, path: str, schema: StructType | str, delimiter: str = ",") -> DataFrame:
    """Read CSV files with a header, in which quoted fields may hold delimiters, quotes (doubled) and line breaks.

    ``schema`` names the columns in file order.  Large files are shared among
    tasks.  Text keeps its white space and line breaks, and an empty field or an
    empty text is null.  An empty line is no record.  A carriage return before a
    line feed belongs to the line end outside quotes.
    """
    schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    options = {"sep": delimiter, "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "lineSep": "\n"}
    text = F.regexp_replace("record", r"\r\z", "")
    records = csv_records(spark, path).filter(~F.col("first")).select(text.alias("record")).filter("record != ''")
    parsed = records.select(F.from_csv("record", _ddl(schema), options).alias("r")).select("r.*")
    return parsed.select(*[_filled(f.name, isinstance(f.dataType, StringType)) for f in schema.fields])


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _filled(name: str, is_text: bool) -> Column:
    column = F.col(f"`{name}`")
    return F.when(column != "", column).alias(name) if is_text else column
