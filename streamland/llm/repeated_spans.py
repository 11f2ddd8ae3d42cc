"""Remove byte strings that occur more than once in a corpus.

Comparing every suffix of a corpus would mean moving it hundreds of times over.
Instead each window of ``WINDOW`` bytes is represented by its anchor: the short
string inside it with the least hash. Equal windows have equal anchors at the
same place, so only windows whose anchor text occurs again are looked at. The
bytes behind and before such anchors are sorted like a suffix array, and runs
of neighbours with long common prefixes give the windows that occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.suffix_sort import common_prefix, sorted_order
from streamland.llm.tables import shuffles_freed, staged, table
from streamland.llm.text_bytes import Texts, slices, span_hash

WINDOW = 200
ANCHOR = 50
PLACE_BITS = np.uint64(28)
GROUP_LIMIT = 50_000
ROWS_AT_ONCE = 100_000
NAMES_KEPT = 500_000


def anchors(texts: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its number, and place, hash, first and last window start of each anchor."""
    sums, starts = texts.sums(), np.arange(max(0, len(texts.data) - ANCHOR + 1))
    hashes = span_hash(sums, starts, starts + ANCHOR)
    width = WINDOW - ANCHOR + 1
    for number, (begin, end) in enumerate(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())):
        if end - begin < WINDOW:
            continue
        own = hashes[begin : end - ANCHOR + 1]
        # Hash and place in one number: ties go to the leftmost.
        ranks = own >> PLACE_BITS << PLACE_BITS | np.arange(len(own), dtype=np.uint64)
        padded = np.full(-(-len(ranks) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(ranks)] = ranks
        blocks = padded.reshape(-1, width)
        forward = np.minimum.accumulate(blocks, axis=1).ravel()
        backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(ranks) - width + 1
        place = (np.minimum(backward[:count], forward[width - 1 : width - 1 + count]) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        yield number, place[first], own[place[first]], first, np.append(first[1:], count) - 1


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column("text"), lower=False):
            for number, place, hashes, first, last in anchors(texts):
                name = pa.array([batch.column("text_id")[start + number].as_py()], pa.binary())
                columns = [pa.array(hashes.view(np.int64)), name.take(pa.array(np.zeros(len(place), np.int64)))]
                columns += [pa.array(column.astype(np.int32)) for column in (place, first, last)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "text_id", "place", "first", "last"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The string around each repeated anchor; its bytes go with the first row of a task that has it."""
    names = ["text_id", "copies", "start", "anchor", "before", "string_id", "body"]
    kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    met: set[bytes] = set()
    for batch in batches:
        rows = []
        if len(met) > NAMES_KEPT:
            met.clear()
        for row in batch.to_pylist():
            text = row["text"].encode()
            for hit in row["hits"]:
                body = text[hit["first"] : hit["last"] + WINDOW]
                before = hit["place"] - hit["first"]
                name = xxhash.xxh3_128_digest(body, before)
                rows.append((row["text_id"], row["copies"], hit["first"], hit["anchor"], before, name, None if name in met else body))
                met.add(name)
            if len(rows) > ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def repeated_ranges(groups: np.ndarray, before: list[int], bodies: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in each string, of the bytes covered by windows that occur again.

    ``groups`` is sorted; strings of a group have the same anchor, which
    ``before`` bytes precede. A window starting i bytes before the anchor
    occurs in two strings if they agree on i bytes backwards and on
    WINDOW - i bytes forwards. Both directions are sorted, so strings that
    agree so far are neighbours. A string without repeats gets an empty range.
    """
    count = len(groups)
    bounds = np.append(np.flatnonzero(np.append(True, groups[1:] != groups[:-1])), count)

    def ranked(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        order, shared = np.empty(count, np.int64), np.full(count, -1)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = [low + row for row in sorted_order(parts[low:high])]
            order[low:high] = own
            shared[low + 1 : high] = [common_prefix(parts[a], parts[b]) for a, b in zip(own, own[1:])]
        return order, shared

    forward, forward_shared = ranked([body[at:] for at, body in zip(before, bodies)])
    backward, backward_shared = ranked([body[:at][::-1] for at, body in zip(before, bodies)])
    at, lengths = np.array(before, np.int64), np.array([len(body) for body in bodies], np.int64)
    least, most = np.full(count, WINDOW), np.full(count, -1)
    left, right = np.empty(count, np.int64), np.empty(count, np.int64)
    for i in range(WINDOW - ANCHOR + 1):
        right[forward] = np.cumsum(forward_shared < WINDOW - i)
        left[backward] = np.cumsum(backward_shared < i)
        has = np.flatnonzero((at >= i) & (lengths - at >= WINDOW - i))
        _, same = np.unique(right[has] * (count + 1) + left[has], return_inverse=True)
        again = has[np.bincount(same, copies[has])[same] > 1] if len(has) else has
        least[again] = np.minimum(least[again], i)
        most[again] = i
    found = most >= 0
    return np.where(found, at - most, 0), np.where(found, at - least + WINDOW, 0)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of the strings of a partition that is sorted by anchor."""

    def out(part: pa.Table) -> pa.RecordBatch:
        starts, ends = repeated_ranges(
            part["anchor"].to_numpy(), part["before"].to_pylist(), part["body"].to_pylist(), part["copies"].to_numpy()
        )
        found = np.flatnonzero(ends > starts)
        names = part["string_id"].combine_chunks().take(pa.array(found))
        return pa.RecordBatch.from_arrays(
            [names, pa.array(starts[found].astype(np.int32)), pa.array(ends[found].astype(np.int32))], ["string_id", "from", "to"]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            part = pa.Table.from_batches(held)
            keys = part["anchor"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield out(part.slice(0, whole))
                held = part.slice(whole).to_batches()
    if held:
        yield out(pa.Table.from_batches(held))


RANGE = "string_id binary, from int, to int"


def _window_ranges(strings: DataFrame) -> DataFrame:
    """The same ranges for anchors with too many strings for a task: windows meet by their own bytes."""
    low = F.greatest(F.lit(0), F.lit(WINDOW) - (F.length("body") - F.col("before")))
    windows = strings.select("string_id", "before", "copies", "body", F.explode(F.sequence(low, F.col("before"))).alias("i")).select(
        "string_id", "before", "copies", "i", F.sha2(F.substring(F.col("body"), F.col("before") - F.col("i") + 1, F.lit(WINDOW)), 256).alias("window")
    )
    again = windows.groupBy(F.col("window").alias("same")).agg(F.sum("copies").alias("n")).filter("n > 1")
    return windows.join(again, F.col("window") == F.col("same")).groupBy("string_id").agg(
        F.min(F.col("before") - F.col("i")).cast("int").alias("from"), F.max(F.col("before") - F.col("i") + WINDOW).cast("int").alias("to")
    )


def by_crowding(strings: DataFrame, group_limit: int) -> tuple[DataFrame, DataFrame]:
    """The strings of anchors with up to ``group_limit`` strings, and those of the others.

    There is at most one crowded anchor for every ``group_limit`` strings, so
    these few are broadcast and the strings stay where they are.
    """
    large = strings.groupBy(F.col("anchor").alias("large")).count().filter(F.col("count") > group_limit).select("large")
    same = F.col("anchor") == F.col("large")
    return strings.join(F.broadcast(large), same, "left_anti"), strings.join(F.broadcast(large), same, "left_semi")


def _without(text: Column, ranges: Column) -> Column:
    """Cut byte ranges out of texts; gives the number of bytes and runs cut and the digest of the rest."""

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            data = text.as_py().encode()
            kept, removed, runs, end = hashlib.sha256(), 0, 0, -1
            place = 0
            for low, high in sorted((span["from"], span["to"]) for span in own.as_py()):
                runs += low > end
                kept.update(data[place : max(place, low)])
                removed += max(0, high - max(place, low))
                place, end = max(place, high), max(end, high)
            kept.update(data[place:])
            rows.append({"n_removed": removed, "n_spans": runs, "kept_sha256": kept.hexdigest()})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    return cut(text, ranges)


def remove_repeats(docs: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Say what is left of each text without the bytes of 200-byte strings that occur again.

    Needs doc_id and text; other columns are ignored. Texts are UTF-8 bytes, a
    null text counts as empty, and strings never cross texts. Every occurrence
    is removed, also inside one document and when occurrences overlap; all are
    judged on the input. An anchor with more than ``group_limit`` different
    strings around it is handled window by window. Returns doc_id, n_bytes,
    n_removed, n_spans (runs removed) and kept_sha256, one row per input row.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    text_id = F.unhex(F.md5(text))
    with shuffles_freed(docs.sparkSession):
        keyed = docs.select(text_id.alias("text_id"), text.alias("text"))
        found = keyed.filter(F.octet_length("text") >= WINDOW).mapInArrow(
            _anchor_rows, "anchor long, text_id binary, place int, first int, last int"
        )
        # Written first, so that the join can split an anchor found in very many places.
        again = staged(found.groupBy(F.col("anchor").alias("same")).count().filter("count > 1").select("same"), "repeated-anchors")
        hit = F.struct("anchor", "place", "first", "last")
        hits = found.join(again, F.col("anchor") == F.col("same")).groupBy(F.col("text_id").alias("of")).agg(F.collect_set(hit).alias("hits"))
        distinct = keyed.groupBy("text_id").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        suspects = staged(distinct.join(hits, F.col("text_id") == F.col("of")).drop("of"), "suspect-texts")

        contexts = staged(
            suspects.mapInArrow(
                _contexts,
                "text_id binary, copies long, start int, anchor long, before int, string_id binary, body binary",
            ),
            "anchor-contexts",
        )
        strings = staged(
            contexts.groupBy("string_id", "anchor", "before").agg(F.sum("copies").alias("copies"), F.max("body").alias("body")), "anchor-strings"
        )
        small, crowded = by_crowding(strings, group_limit)
        ranges = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_ranges, RANGE).unionByName(_window_ranges(crowded))
        ranges = staged(ranges.withColumnRenamed("string_id", "which"), "repeated-ranges")
        span = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
        spans = contexts.join(ranges, F.col("string_id") == F.col("which")).groupBy(F.col("text_id").alias("of")).agg(F.collect_set(span).alias("spans"))
        cut = suspects.join(spans, F.col("text_id") == F.col("of")).select("of", _without(F.col("text"), F.col("spans")).alias("cut"))
        cut = staged(cut.select("of", "cut.*"), "cut-texts")

    sizes = docs.select(docs["doc_id"], text_id.alias("text_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return sizes.join(cut, F.col("text_id") == F.col("of"), "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that occur again in the corpus."""
    return remove_repeats(table(spark, folder, "documents"))
