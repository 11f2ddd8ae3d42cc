"""Token counts of documents, encoding each distinct text once.

A cache on shared storage maps (tokenizer digest, text digest) to a count.
Documents are joined to it by digest; only texts it lacks are encoded, once
each, and appended.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.exact_dedup import text_digest
from streamland.llm.tables import table
from streamland.session import scratch_path

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"

# Byte-level pre-tokenizers always start a new piece at a space between two
# visible characters, so texts can be cut there and counted piece by piece.
PIECE_BORDER = re.compile(r"(?<=\S)(?= \S)")
MEMO_PIECES = 1_000_000
PIECES_AT_ONCE = 20_000


class PieceCounter:
    """Counts tokens with the ``tokenizers`` library, remembering pieces it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[str, int] = {}

    def _learn(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[start : start + PIECES_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.memo.update(zip(some, map(len, encoded)))

    def count(self, text: str) -> int:
        pieces = PIECE_BORDER.split(text)
        if len(self.memo) > MEMO_PIECES:
            self.memo.clear()
        self._learn(list({piece for piece in pieces if piece not in self.memo}))
        return sum(map(self.memo.__getitem__, pieces))


@functools.lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of this Python worker; workers are reused between tasks."""
    return PieceCounter(path)


def _counter_column(path: str):
    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = piece_counter(path)
        return pa.array((counter.count(text.as_py() or "") for text in texts), pa.int64())

    return n_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text; needs the columns doc_id and text.

    ``tokenizer_path`` is a ``tokenizers`` JSON file with a byte-level
    pre-tokenizer, readable on every machine. No begin, end or padding tokens
    are added; special strings inside a text count as the library's default
    has it. A null text counts as empty (0 tokens). ``cache_path`` is a
    Parquet folder on shared storage; it is created when missing and texts it
    lacks are appended. Returns doc_id, n_bytes, n_tokens and over_limit
    (more than ``limit`` tokens), one row per input row.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return stored.filter(F.col("tokenizer") == version).select("digest", "n_tokens")

    text = F.coalesce(docs["text"], F.lit(""))
    # The first step of the aggregation runs before the shuffle, so a text
    # with many copies is sent once per task.
    distinct = docs.groupBy(text_digest(docs["text"]).alias("digest")).agg(F.first(text).alias("text"))
    misses = distinct.join(cached().select("digest"), "digest", "left_anti")
    misses.select(
        "digest", F.lit(version).alias("tokenizer"), _counter_column(tokenizer_path)("text").alias("n_tokens")
    ).write.mode("append").parquet(cache_path)

    keyed = docs.select(
        docs["doc_id"], F.octet_length(text).cast("long").alias("n_bytes"), text_digest(docs["text"]).alias("digest")
    )
    return keyed.join(cached(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, folder, "documents"), path, scratch_path(spark, "token-counts"))
