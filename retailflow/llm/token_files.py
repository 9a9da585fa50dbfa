"""Token ids of documents as Parquet files in document order.

Every row holds a document's id, its number of tokens and the list of token
ids, ended by an end id.  Files cover ranges of document ids and are sorted, so
row-group statistics and page indexes lead a reader to the documents it wants,
and counts can be read without the tokens.  Ids are dictionary encoded, or
delta encoded where a row group has too many different ones.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.running import running_total

END_ID = 1
#: Words after which a task starts to forget those it hasn't met again.
CACHED_WORDS = 300_000
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Each distinct word of a batch is encoded once.  Capitals A-Z are lowered
    first and a final comma or full stop after a letter is split off, as the
    tokenizer itself does both; this leaves far fewer distinct words.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        # Spark already runs a task per core, where the tokenizer's own threads only cost time
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        probe = self._ids(["Probe", "probe", "probe,", ",", "probe.", ".", "probe probe"])
        if probe[0] != probe[1] or probe[2] != probe[1] + probe[3] or probe[4] != probe[1] + probe[5] or probe[6] != probe[1] * 2:
            raise ValueError("the tokenizer must lower capitals and split at white space and punctuation")
        self.marks = {",": packed(probe[3]), ".": packed(probe[5])}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as packed 32-bit integers.

        Words stay known until as many others have come since their last use.
        """
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        found = [self.known.get(w) for w in words]
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = {}
        for i in missing:
            word = words[i]
            if ids := self.older.get(word):
                self.known[word] = ids
            else:
                cut = word[-1:] in self.marks and word[-2:-1].isascii() and word[-2:-1].isalpha()
                new[word] = word[:-1] if cut else word
        stems = [s for s in dict.fromkeys(new.values()) if s not in self.known]
        self.known.update(zip(stems, map(packed, self._ids(stems))))
        for word, stem in new.items():
            if stem is not word:
                self.known[word] = self.known[stem] + self.marks[word[-1]]
        for i in missing:
            found[i] = self.known[words[i]]
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text, then the end id; a null text counts as empty."""
        # special tokens are written in lower case only, so texts that may hold one stay as they are
        plain = [t or "" for t in texts.to_pylist()]
        lowered = pa.array([t if "<|" in t else t.encode().lower().decode() for t in plain], pa.large_string())
        words = pc.split_pattern(pc.replace_substring(lowered, "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        ids = [*self.encode_words(found.dictionary.to_pylist()), packed([END_ID])]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        use = np.insert(found.indices.to_numpy().astype(np.int64), ends, len(ids) - 1)
        stops = np.cumsum(size[use])
        places = np.repeat((np.cumsum(size) - size)[use] - (stops - size[use]), size[use]) + np.arange(stops[-1] if len(stops) else 0)
        edges = np.concatenate(([0], stops[ends + np.arange(len(ends))]))
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(flat[places], pa.int32()))


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(tokenizer_path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, in the partitions and order of the input."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pc.list_value_length(ids).cast(pa.int64()), ids], names=["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents' tokens to the new folder ``path``, ascending by id within and across files."""
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ordered, tokenizer_path).write.options(**WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; filters on ``doc_id`` and unread columns skip row groups and pages."""
    return spark.read.parquet(path)


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of token ids as little-endian 32-bit integers."""

    @F.arrow_udf(T.LongType())
    def checksum(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy().astype("<u4", copy=False)
        edges = lists.offsets.to_pylist()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())

    return checksum(ids)


def token_index(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: where each document's tokens begin among all, and their checksum."""
    digest = tokens.select("doc_id", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))
    return running_total(digest, "doc_id", "n_tokens", "start").select("doc_id", F.col("start").cast("long"), "n_tokens", "ids_crc32")
