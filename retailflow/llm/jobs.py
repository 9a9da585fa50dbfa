"""The operators applied to whole tables of a folder, with their production settings.

Each function takes the session and the folder that holds ``documents``,
``pages`` and ``embeddings`` as Parquet, and returns one row per input row.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (
    html_text,
    language_model,
    lexical_search,
    mixing,
    personal_data,
    pieces,
    quality,
    repeated_text,
    secrets,
    simhash,
    token_files,
    vector_neighbours,
)
from retailflow.llm.spans import span_digest
from retailflow.sources.lake import checkpoint_root
from retailflow.sources.tables import read_raw

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone, in the storage that all executors share."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def secrets_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts, a checksum of the plain kinds, and all spans."""
    found = read_raw(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *span_digest(F.col("found"), ("assign", "access", "hex")))


def quality_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict of document and host rules."""
    return quality.judge_documents(read_raw(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_raw(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens written to files, and their place and checksum as read back."""
    path = new_folder(spark, "token_files")
    token_files.write_token_files(read_raw(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER), path)
    return token_files.token_index(token_files.read_token_files(spark, path))


def interleaved_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's position in a mixture that weighs sources by the square root of their size."""
    docs = read_raw(spark, root, "documents").select("doc_id", "source")
    return mixing.interleave_sources(docs).select("doc.doc_id", "source", "position")


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled, reproducible subword segmentation of every document."""
    return pieces.sample_pieces(read_raw(spark, root, "documents"), tokenizer_file(PIECE_MODEL))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_raw(spark, root, "pages"))


def personal_data_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts, a checksum of the certain kinds, and all spans."""
    found = personal_data.find_personal_data(read_raw(spark, root, "documents"))
    return found.select("doc_id", *span_digest(F.col("found"), personal_data.BASE_KINDS))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those of its label."""
    return vector_neighbours.near_duplicates(read_raw(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document; a seventh of them, by a hash of the id, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(read_raw(spark, root, "documents"), held_out)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier ones hold too, and a checksum of what is left."""
    left = repeated_text.remove_repeats(read_raw(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return left.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item, to see what the corpus knows about it."""
    return lexical_search.rank_documents(read_raw(spark, root, "documents"), read_raw(spark, root, "benchmark"))
