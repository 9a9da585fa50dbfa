"""Turn raw documents into a cleaned, mixed and tokenised training corpus.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on,
with the columns they came with; the last one returns their subword pieces.
Stages are written to shared storage and read again, so a failure costs one
stage at most and no stage is computed twice.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import mixing, pieces, quality, secrets, simhash
from retailflow.llm.jobs import PIECE_MODEL, tokenizer_file
from retailflow.sources.lake import checkpoint_root
from retailflow.sources.tables import read_raw


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which no two rows share: the file that a row of ``docs`` was read from and its place there.

    Ids may be missing or repeated, and whole rows too.
    """
    return docs.withColumn("row_key", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that fail a quality rule, and those of hosts that mostly do."""
    keyed = with_key(docs)
    rejected = quality.judge_documents(keyed, id_col="row_key").filter(~F.col("kept")).select("row_key")
    return keyed.join(rejected, "row_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits: that with the smallest id, if any has one."""
    keyed = with_key(docs)
    ranked = keyed.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    copies = simhash.near_duplicates(ranked, id_col="rank").filter(F.col("rank") != F.col("component_id")).select("rank.row_key")
    return keyed.join(copies, "row_key", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a marker and bring ``n_chars`` up to date."""
    masked = docs.withColumn("text", secrets.without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in an order that holds every source to its target weight throughout."""
    return mixing.interleave_sources(docs).orderBy("position").select("doc.*")


def with_position(docs: DataFrame) -> DataFrame:
    """Add ``position``: each row's place in the order in which the files of ``docs`` were written.

    Spark reads files by size, so the order of rows isn't that of the files.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    counts = sorted(docs.groupBy(file.alias("file")).count().collect(), key=lambda r: (len(r["file"]), r["file"]))
    starts = accumulate((r["count"] for r in counts), initial=0)
    before = docs.sparkSession.createDataFrame([(r["file"], start) for r, start in zip(counts, starts)], "file string, before long")
    return docs.withColumns({"file": file, "row": row}).join(F.broadcast(before), "file").select(
        *docs.columns, (F.col("before") + F.col("row")).alias("position")
    )


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut every text into sampled subword pieces that decode to it, in the order of the mixture, which ``position`` keeps."""
    return pieces.sample_pieces(with_position(docs).orderBy("position"), tokenizer_file(PIECE_MODEL), keep=["position"])


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("pieces", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the last stage's table."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_raw(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
