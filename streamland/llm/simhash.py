"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Distinct fingerprints are put in buckets that any two within the radius must
share at least once. Inside a bucket, distances are computed bit-sliced: the
fingerprints' bits are stored as planes of 64 lanes a word, and carry-save
counters add up the differing bits of all lanes at once. Each task reports
links that connect what it found, never all pairs, and the links are joined to
groups by repeated minimum steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.components import components
from streamland.llm.tables import one_per, staged, table

BITS = 64
HASH_SEED = 42
BUCKET_ROWS = 8192
ROWS_AT_ONCE = 1 << 17
HITS_AT_ONCE = 1 << 13
PLANES_BETWEEN_CHECKS = 8
ALL_LANES = np.uint64((1 << 64) - 1)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are runs of other characters than ASCII
    white space. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*[words[start:] for start in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[start : start + ROWS_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(value.as_py(), shingle_words) for value in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints(text)


def bucket_keys(value: Column, radius: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    The bits are cut into ``radius + 3`` blocks. At most ``radius`` of them can
    differ, so three blocks agree whole; there is a key for each choice of
    three. A key fixes about half of the bits, which keeps buckets small for
    billions of fingerprints.
    """
    edges = [round(i * BITS / (radius + 3)) for i in range(radius + 4)]
    keys = []
    for chosen in combinations(range(radius + 3), 3):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(len(keys)), value.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of every value, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _low_bits(count: np.ndarray) -> np.ndarray:
    """Words whose lowest ``count`` bits are set, for counts from 0 to 64."""
    count = np.clip(count, 0, 64)
    return np.where(count == 0, np.uint64(0), ALL_LANES >> (64 - np.maximum(count, 1)).astype(np.uint64))


def _within(values: np.ndarray, planes: np.ndarray, words: np.ndarray, lanes: np.ndarray, radius: int) -> np.ndarray:
    """Compare each value with 64 others at once: those in word ``words[i]`` of the planes.

    Of the lanes set in ``lanes[i]``, keeps those that differ from value i in
    at most ``radius`` bits. Carry-save counters hold every lane's number of
    differing bits in binary, one word per digit. A comparison is given up as
    soon as all of its lanes are beyond the radius.
    """
    result = np.zeros_like(lanes)
    live = np.flatnonzero(lanes)
    values, words, near = values[live], words[live], lanes[live]
    counters = np.zeros((radius.bit_length() + 1, len(live)), np.uint64)
    for start in range(0, BITS, PLANES_BETWEEN_CHECKS):
        for plane in range(start, start + PLANES_BETWEEN_CHECKS):
            own = -(values >> np.uint64(plane) & np.uint64(1))
            carry = planes[plane, words] ^ own
            for digit in range(len(counters) - 1):
                counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
            counters[-1] |= carry
        beyond, equal = counters[-1].copy(), ~counters[-1]
        for digit in range(len(counters) - 2, -1, -1):
            if not radius >> digit & 1:
                beyond |= equal & counters[digit]
                equal &= ~counters[digit]
            else:
                equal &= counters[digit]
        near = near & ~beyond
        some = near != 0
        if not some.all():
            live, values, words, near, counters = live[some], values[some], words[some], near[some], counters[:, some]
        if not len(live):
            break
    result[live] = near
    return result


def linked(keys: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Connect values that share a key and differ in at most ``radius`` bits.

    ``keys`` is sorted. All rows are compared with the 64 rows of their own
    word of the bit planes, then with the next word, and so on while their
    bucket reaches that far and isn't connected yet. Returns for each row the
    first row of its group.
    """
    root = np.arange(len(keys))
    planes = _planes(values)
    firsts, ends = np.searchsorted(keys, keys), np.searchsorted(keys, keys, "right")
    rows, ahead = np.arange(len(keys)), 0
    while len(rows := rows[(rows // 64 + ahead) * 64 < ends[rows]]):
        words = rows // 64 + ahead
        lanes = _low_bits(ends[rows] - words * 64) & ~_low_bits(rows + 1 - words * 64)
        near = _within(values[rows], planes, words, lanes, radius)
        found = np.flatnonzero(near)
        # In a large group of near copies every lane may hit, so lanes are listed for some rows at a time.
        for start in range(0, len(found), HITS_AT_ONCE):
            hits = found[start : start + HITS_AT_ONCE]
            bits = np.unpackbits(near[hits].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, lane = np.nonzero(bits)
            pairs = root[np.stack([rows[hits[hit]], words[hits[hit]] * 64 + lane])]
            while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
                np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                pairs = root[pairs]
        # A bucket that is one group already has no further link to find.
        apart = np.zeros(len(keys), bool)
        apart[firsts[root != firsts]] = True
        rows = rows[apart[firsts[rows]]]
        ahead += 1
    return root


def _links(radius: int):
    """Links inside the buckets of a partition that is sorted by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            root = linked(keys, values, radius)
            rows = np.flatnonzero(root != np.arange(len(root)))
            pairs = [pa.array(values[some].view(np.int64)) for some in (rows, root[rows])]
            return pa.RecordBatch.from_arrays(pairs, ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("bucket").to_numpy(zero_copy_only=False)])
            values = np.concatenate([values, batch.column("value").to_numpy(zero_copy_only=False).view(np.uint64)])
            if len(keys) >= ROWS_AT_ONCE:
                whole = int(np.searchsorted(keys, keys[-1]))
                yield found(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        yield found(keys, values)

    return run


def near_links(fingerprints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect distinct ``value``s within ``radius`` bits.

    A bucket with more than ``bucket_rows`` fingerprints is cut into parts by
    hash, and every two parts meet in a task of their own, so no task gets a
    whole large bucket and no pair is missed.
    """
    keyed = staged(fingerprints.select("value", F.explode(bucket_keys(F.col("value"), radius)).alias("bucket")), "buckets")
    large = (
        keyed.groupBy(F.col("bucket").alias("large"))
        .count()
        .filter(F.col("count") > bucket_rows)
        .select("large", F.ceil(2 * F.col("count") / bucket_rows).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64(F.lit("part"), "value"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)),
    )
    spread = keyed.join(large, F.col("bucket") == F.col("large"), "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(meetings)).alias("bucket"), "value"
    )
    dealt = spread.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(_links(radius), "a long, b long").distinct()


def _components_of(printed: DataFrame, radius: int) -> DataFrame:
    """The group of every fingerprint in (doc_id, value): of (the fingerprint) and component_id."""
    distinct = staged(printed.groupBy("value").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = components(near_links(distinct, radius))
    member = distinct.join(groups, F.col("value") == F.col("node"), "left").select(
        "value", "least_id", F.coalesce("component", "value").alias("component")
    )
    least = member.groupBy(F.col("component").alias("of")).agg(F.min("least_id").alias("component_id"))
    joined = member.join(least, F.col("component") == F.col("of"))
    return staged(joined.select(F.col("value").alias("of"), "component", "component_id"), "groups")


def group_by_simhash(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint every text and group those linked by nearly equal fingerprints.

    Needs doc_id and text; other columns are ignored. Two documents are linked
    when their fingerprints differ in at most ``radius`` bits; null, empty and
    blank texts have fingerprint 0 and are linked like any other. Returns
    doc_id, value (the signed fingerprint), fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links (null if all are
    null), one row per input row.
    """
    printed = staged(docs.select(docs["doc_id"], fingerprint_column(docs["text"], shingle_words).alias("value")), "fingerprints")
    return printed.join(_components_of(printed, radius), F.col("value") == F.col("of")).select(
        "doc_id", "value", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Keep one whole row of every group of near copies, the one with the smallest doc_id.

    A row without doc_id stays only if its whole group has none. Every text is
    fingerprinted once; the rows to keep are chosen from narrow columns and
    then looked up by doc_id and a hash of the text.
    """
    name = [F.coalesce(docs["doc_id"], F.lit(0)).alias("id"), F.xxhash64(docs["text"]).alias("hash")]
    printed = staged(
        docs.select(docs["doc_id"], *name, fingerprint_column(docs["text"], shingle_words).alias("value")), "fingerprints"
    )
    grouped = printed.join(_components_of(printed, radius), F.col("value") == F.col("of"))
    order = F.struct(F.col("doc_id").isNull(), "id", "hash")
    chosen = staged(grouped.groupBy("component").agg(F.min(order).alias("first")).select("first.id", "first.hash"), "chosen")
    row = F.struct(*[docs[name] for name in docs.columns]).alias("row")
    kept = docs.select(row, *name).join(chosen, ["id", "hash"])
    # The same document may stand in several rows.
    return one_per(kept, F.struct("id", "hash"), F.min_by, F.col("row.doc_id")).select("row.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among ``documents`` by SimHash of three-word shingles, at most 3 bits apart."""
    return group_by_simhash(table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")
