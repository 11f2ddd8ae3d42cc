"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to one row per digest, anti-joined with the index by sort-merge (the
index side needs no shuffle), and the digests that are new are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.tables import one_per, staged, table

COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def create_index(spark: SparkSession, name: str | None = None, buckets: int | None = None) -> str:
    """Create an empty digest index and return its table name.

    ``buckets`` defaults to the session's number of shuffle partitions, which
    lets a batch join the index without moving either side again.
    """
    name = name or f"digest_index_{uuid.uuid4().hex[:12]}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
    )
    return name


def _add_batch(docs: DataFrame, index: str, batch: str) -> tuple[DataFrame, DataFrame]:
    """Append the batch's new digests; returns its groups and what other batches left in the index."""
    groups = staged(
        docs.groupBy(text_digest(docs["text"]).alias("digest")).agg(
            F.max(docs["doc_id"]).cast("long").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ),
        "digest-groups",
    )
    stored = docs.sparkSession.table(index)
    new = groups.join(stored.select("digest").hint("merge"), "digest", "left_anti")
    new.select("digest", "keep_id", F.lit(batch).alias("batch")).write.insertInto(index)
    return groups, docs.sparkSession.table(index).filter(F.col("batch") != batch)


def find_copies(docs: DataFrame, index: str, batch: str) -> DataFrame:
    """Say for every row of ``docs`` which document stays for its text.

    ``batch`` names these documents. Digests that a batch itself left in the
    index don't count against it, so a run that failed after storing them is
    repeated under the same name and gives the answer it would have given.

    Needs the columns doc_id and text; others are ignored. Texts are equal
    when their UTF-8 bytes are, null counting as empty. Of equal texts in a
    batch the largest doc_id stays (null if all are null); a text the index
    held before keeps the document it had. Returns doc_id, keep_id,
    group_size (rows of this batch with the text), kept and text_sha256.
    Rows that repeat the kept doc_id and text are the same document and carry
    the same answer. An empty batch gives no rows.
    """
    groups, before = _add_batch(docs, index, batch)
    old = before.select("digest", F.col("keep_id").alias("old_id"), F.lit(True).alias("old"))
    decided = staged(
        groups.join(old, "digest", "left").select(
            "digest",
            "group_size",
            F.when(F.col("old"), F.col("old_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("old", F.lit(False)).alias("old"),
        ),
        "digest-decisions",
    )
    # Both sides are plain scans, so a text that many rows share is split
    # over several tasks by adaptive execution.
    keyed = docs.select(docs["doc_id"], text_digest(docs["text"]).alias("digest"))
    return keyed.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & ~F.col("old")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def new_documents(docs: DataFrame, index: str, batch: str) -> DataFrame:
    """The rows of ``docs`` whose text neither another batch in the index nor a kept row has.

    The digests are stored before the caller has written the rows. After a
    failure, repeat the run with the same ``batch``: it returns the same rows.

    Whole rows with all their columns; exactly one row stays per text, the one
    with the largest doc_id.
    """
    _, before = _add_batch(docs, index, batch)
    first = one_per(docs, text_digest(docs["text"]), F.max_by, docs["doc_id"])
    return first.join(
        before.select(F.col("digest").alias("known")), text_digest(first["text"]) == F.col("known"), "left_anti"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts in ``documents`` and the document each group keeps."""
    return find_copies(table(spark, folder, "documents"), create_index(spark), "documents")
