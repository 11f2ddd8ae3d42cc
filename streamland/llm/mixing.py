"""Mix text sources to target shares along a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and the line is cut
into blocks of equal length. The schedule has one slot per block to take. Slots
get van der Corput points, and cumulative target weights map each point to a
source, so at any moment the sources are near their shares. A slot's rank among
its source's slots says which block it takes; ranks beyond the last block start
another pass over the source. The mix is written in the order of the slots, so
every stretch of it is near the target shares too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.llm.tables import staged, table

WORD = r"[^\x20\x09-\x0D]+"
SHARD_ROWS = 2_000
SLOT_STRETCH = 1 << 16
DOCUMENT = ["source", "shard", "row", "doc_id", "size", "source_size", "target"]


def n_words(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_passes: int = 3) -> DataFrame:
    """Add each source's target to a table of (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and
    share the sum of all sizes. A target stops at ``max_passes`` times its
    source's size and the others share the excess: target = min(cap, level *
    weight), where the level is found from the running sums of caps and
    weights in order of cap / weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weighed = (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("cap", F.lit(float(max_passes)) * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = weighed.withColumn("own_level", left / weight_left)
    level = F.max(F.when(F.col("own_level") <= F.col("ratio"), F.col("own_level"))).over(everything)
    share = F.least("cap", F.coalesce(level, F.col("ratio")) * F.col("weight"))
    return levels.withColumn("target", share).select("source", "source_size", "target")


def _reversed_bits(number: Column, bits: int) -> Column:
    """The van der Corput permutation of 0 .. 2**bits - 1; it is its own inverse."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def block_slots(sources: DataFrame) -> DataFrame:
    """Run the schedule; returns when it takes each block: source, block, slots (ascending, one for each pass).

    ``sources`` has source, blocks and slots. Point v of the schedule belongs
    to the source whose stretch of the cumulative slot counts holds v, and it
    comes at slot ``reversed bits of v``. Points beyond the last stretch are
    left out, so each source gets exactly its number of slots.
    """
    total = sources.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(total + 1)))
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    stretches = sources.filter("slots > 0").withColumn("low", F.coalesce(F.sum("slots").over(before), F.lit(0)))
    starts = F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOT_STRETCH).cast("long"))
    pieces = stretches.select("source", "blocks", "slots", "low", F.explode(starts).alias("start")).repartition(
        F.col("source"), F.col("start")
    )
    last = F.least(F.col("start") + SLOT_STRETCH, F.col("slots")) - 1
    points = pieces.select("source", "blocks", F.explode(F.sequence(F.col("low") + F.col("start"), F.col("low") + last)).alias("point"))
    slots = points.select("source", "blocks", _reversed_bits(F.col("point"), bits).alias("slot")).withColumn(
        "stretch", F.shiftright("slot", int(math.log2(SLOT_STRETCH)))
    )
    # Ranks are counted inside stretches of the schedule and shifted by what
    # the source has in earlier stretches, so no task ranks a whole source.
    per_stretch = slots.groupBy("source", "stretch").count()
    so_far = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_stretch.select(
        F.col("source").alias("of"),
        F.col("stretch").alias("at"),
        F.coalesce(F.sum("count").over(so_far), F.lit(0)).alias("shift"),
    )
    inside = Window.partitionBy("source", "stretch").orderBy("slot")
    ranked = slots.withColumn("rank", F.row_number().over(inside) - 1).join(
        shifts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at"))
    )
    block = (F.col("rank") + F.col("shift")) % F.col("blocks")
    return ranked.groupBy("source", block.alias("block")).agg(F.sort_array(F.collect_list("slot")).alias("slots"))


def scheduled_parts(docs: DataFrame, max_passes: int, block_words: int, min_blocks: int) -> DataFrame:
    """Cut documents where blocks end, and give each part the slots that take its block.

    Returns the columns of ``DOCUMENT``, which tell input rows apart, and for
    each part its words and slots; slots is null if its block is never taken.
    """
    sized = staged(docs.select(docs["doc_id"], docs["source"], n_words(docs["text"]).alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.expr(f"source_size div {min_blocks}")))
    sources = staged(
        source_targets(sizes, max_passes)
        .withColumn("length", length.cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
        .withColumn("slots", F.least(F.round(F.col("target") / F.col("length")).cast("long"), F.col("blocks") * max_passes)),
        "sources",
    )
    slots = staged(block_slots(sources), "block-slots")

    # Place documents in their source's shuffled line: running sums inside
    # shards of the hash range, shifted by the shards before.
    shards = max(1, math.ceil(sized.count() / SHARD_ROWS))
    placed = sized.withColumn("order", F.xxhash64(F.lit("mix"), "doc_id"))
    placed = placed.withColumn("shard", F.pmod(F.shiftright("order", 20), F.lit(shards)))
    inside = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
    placed = placed.withColumn("row", F.row_number().over(inside)).withColumn(
        "place", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    per_shard = sized.withColumn("shard", F.pmod(F.shiftright(F.xxhash64(F.lit("mix"), "doc_id"), 20), F.lit(shards)))
    offsets = (
        per_shard.groupBy("source", "shard")
        .agg(F.sum("size").alias("words"))
        .withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .alias("o")
        .join(sources.alias("s"), F.col("o.source").eqNullSafe(F.col("s.source")))
        .select(
            F.col("o.source").alias("of"), F.col("shard").alias("at"), "offset", "source_size", "target", "length"
        )
    )
    lines = placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at"))).withColumn(
        "start", F.col("offset") + F.col("place")
    )
    first = F.expr("start div length")
    last = F.expr("greatest(start, start + size - 1) div length")
    parts = lines.select(
        "doc_id", "source", "shard", "row", "size", "source_size", "target", "start", "length",
        F.explode(F.sequence(first, last)).alias("part"),
    )
    overlap = F.least(F.col("start") + F.col("size"), (F.col("part") + 1) * F.col("length")) - F.greatest(
        F.col("start"), F.col("part") * F.col("length")
    )
    used = slots.select(F.col("source").alias("from"), "block", "slots")
    return parts.withColumn("words", overlap).join(
        used, F.col("source").eqNullSafe(F.col("from")) & (F.col("part") == F.col("block")), "left"
    ).select(*DOCUMENT, "words", "slots")


def mix_sources(docs: DataFrame, max_passes: int = 3, block_words: int = 4096, min_blocks: int = 1000) -> DataFrame:
    """Decide how many words of every document the mix takes.

    Needs doc_id, text and source; other columns are ignored. A source is cut
    into blocks of ``block_words`` words, or shorter ones if it would have
    fewer than ``min_blocks``, so what it gives is within a block of its
    target. The order of documents in a source follows a hash of doc_id, so
    reruns agree. A null source is a source of its own; null and empty texts
    have size 0 and nothing is taken. Returns doc_id, size, source_size,
    target and taken (repeats counted, at most ``max_passes`` times size), one
    row per input row.
    """
    parts = scheduled_parts(docs, max_passes, block_words, min_blocks)
    return (
        parts.groupBy(*DOCUMENT)
        .agg(F.sum(F.col("words") * F.coalesce(F.array_size("slots"), F.lit(0))).alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a three-to-one weighted mix of all sources takes from every document."""
    return mix_sources(table(spark, folder, "documents"))


def mixed_documents(docs: DataFrame, max_passes: int = 3, block_words: int = 4096, min_blocks: int = 1000) -> DataFrame:
    """The mix itself: a row of ``docs`` for every pass in which words of it are taken, in the order of the schedule.

    All columns stay, and three follow: ``mix_pass`` (from 1), ``mix_words``,
    how many words of the text that pass takes, and ``mix_position``, the slot
    at which it takes the first of them. Rows are range-partitioned and sorted
    by mix_position. Rows that share a doc_id are taken alike. Documents the
    mix does not reach are left out.
    """
    parts = scheduled_parts(docs, max_passes, block_words, min_blocks).filter("words > 0")
    taken = parts.select(*DOCUMENT, "words", F.posexplode("slots").alias("pass", "slot"))
    passes = (
        taken.groupBy(*DOCUMENT, "pass")
        .agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
        .groupBy(F.col("doc_id").alias("of"), F.col("size").alias("of_size"), (F.col("pass") + 1).alias("mix_pass"))
        .agg(F.max("words").alias("mix_words"), F.min("slot").alias("mix_position"))
    )
    passes = staged(passes, "mix-passes")
    same = docs["doc_id"].eqNullSafe(passes["of"]) & (n_words(docs["text"]) == passes["of_size"])
    added = [passes[name] for name in ("mix_pass", "mix_words", "mix_position")]
    mixed = docs.join(passes, same).select(*[docs[name] for name in docs.columns], *added)
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
