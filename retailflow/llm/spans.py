"""Columns that summarise the spans found in a text.

Spans are an array of ``struct<kind, start, end>``: code points from 0, end
exclusive, ordered by start and then by the order in which kinds are listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


def span_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_digest(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Spans per kind, a checksum of the spans of all these kinds, and every span as text."""
    counts = [F.size(of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(span_text(of_kinds(spans, kinds)), 256).alias("base_sha256"), span_text(spans).alias("spans")]
