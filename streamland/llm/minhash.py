"""Groups of documents whose sets of word shingles nearly agree.

Every text is reduced to its set of shingles and a MinHash signature. Sets that
agree in a whole band of the signature are candidates. Candidates are compared
a batch of hashes at a time and given up as soon as the posterior probability
that they are similar enough falls below a chosen chance of missing them. What
survives is counted on the full sets, so every link is exact.

Pairs are never written out. Where sets meet, a task reports only links that
connect what it found; meetings too large for a task are cut into parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.components import components
from streamland.llm.tables import staged, table
from streamland.llm.text_bytes import MIX, SPACE, Texts, slices, span_hash

HASHES = 252
BATCH_HASHES = 36
MISS_IN_BANDS = 1e-6
MISS_IN_BATCHES = 1e-7
# A meeting holds about this many shingles or fewer, and each set counts as at least SET_WEIGHT of them.
MEETING_SHINGLES = 1 << 20
SET_WEIGHT = 256
BUCKET_SETS = 4096
GUIDES = 64
TABLE_BYTES = 24 << 20
SHINGLES_AT_ONCE = 1 << 21

_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)

Similar = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and the bounds of each text's set.

    A text with fewer words than a shingle is one shingle; one without words
    has an empty set.
    """
    starts, ends, of = texts.runs(~SPACE)
    word = span_hash(texts.sums(), starts, ends)
    in_text = np.bincount(of, minlength=len(texts))
    left = np.cumsum(in_text)[of] - np.arange(len(of))
    value = word.copy()
    for step in range(1, words):
        more = np.flatnonzero(left > step)
        joined = (value[more] ^ value[more] >> np.uint64(31)) * MIX + word[more + step]
        value[more] = joined ^ joined >> np.uint64(29)
    whole = (left >= words) | (left == in_text[of])
    value, of = value[whole], of[whole]
    order = np.lexsort((value, of))
    value, of = value[order], of[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (of[1:] != of[:-1])
    return value[new], np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=len(texts)))])


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One byte of the smallest value of every set under each hash function; no set may be empty."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    result = np.empty((len(bounds) - 1, HASHES), np.uint8)
    for i in range(HASHES):
        result[:, i] = np.minimum.reduceat(short * FACTORS[i] + OFFSETS[i], bounds[:-1])
    return result


def sketch(text: Column, words: int) -> Column:
    """Size, digest and signature of a text's shingle set; digest and signature are null for an empty set."""

    @F.arrow_udf("n_shingles long, node long, signature binary")
    def sketches(column: pa.Array) -> pa.Array:
        sizes, nodes, signs = [], [], []
        for _, texts in slices(column):
            values, bounds = shingle_sets(texts, words)
            size = np.diff(bounds)
            full = size > 0
            node = np.zeros(len(size), np.int64)
            sign = np.full(len(size), None, object)
            if full.any():
                firsts = np.append(bounds[:-1][full], bounds[-1])
                mixed = (values ^ values >> np.uint64(32)) * MIX
                node[full] = np.add.reduceat(mixed ^ mixed >> np.uint64(29), firsts[:-1]).view(np.int64)
                sign[full] = [row.tobytes() for row in signatures(values, firsts)]
            sizes.append(size)
            nodes.append(pa.array(node, mask=~full))
            signs.append(pa.array(sign, pa.binary()))
        if not sizes:
            return pa.array([], pa.struct([("n_shingles", pa.int64()), ("node", pa.int64()), ("signature", pa.binary())]))
        columns = [pa.array(np.concatenate(sizes)), pa.concat_arrays(nodes), pa.concat_arrays(signs)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "node", "signature"])

    return sketches(text)


@cache
def needed_matches(percent: int, miss: float) -> list[int]:
    """Matching hashes that a pair needs after each batch to be compared further.

    After m of n hashes match, a uniform prior gives the pair's match rate a
    Beta(m + 1, n - m + 1) posterior. Its mass beyond the rate of a pair that
    is just similar enough equals a binomial sum. Pairs are given up where that
    mass is below ``miss``.
    """
    rate = percent / 100
    rate += (1 - rate) / 256  # different values share a byte by chance
    needed = []
    for seen in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        mass, matches = (1 - rate) ** (seen + 1), 0
        while mass < miss:
            matches += 1
            mass += comb(seen + 1, matches) * rate**matches * (1 - rate) ** (seen + 1 - matches)
        needed.append(matches)
    return needed


def band_hashes(percent: int) -> int:
    """Hashes in a band: as many as let a pair that is just similar enough agree in no band once in a million."""
    return max(
        size for size in range(1, HASHES + 1) if size == 1 or (1 - (percent / 100) ** size) ** (HASHES // size) <= MISS_IN_BANDS
    )


def likely_similar(signs: np.ndarray, percent: int, miss: float) -> Similar:
    """Whether pairs of rows may be similar, judged by ever more of their signatures."""

    def similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        live, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
        for batch, needed in enumerate(needed_matches(percent, miss)):
            part = slice(batch * BATCH_HASHES, (batch + 1) * BATCH_HASHES)
            matches += (signs[left[live], part] == signs[right[live], part]).sum(axis=1)
            keep = matches >= needed
            live, matches = live[keep], matches[keep]
        result = np.zeros(len(left), bool)
        result[live] = True
        return result

    return similar


def surely_similar(values: np.ndarray, bounds: np.ndarray, percent: int) -> Similar:
    """Whether pairs of rows are similar, counted on their full sets."""
    sizes = np.diff(bounds)
    names, rank = np.unique(values, return_inverse=True)
    # Ranked by row and then by shingle, all sets form one sorted array in which any element can be looked up.
    ranked = np.repeat(np.arange(len(sizes)), sizes) * len(names) + rank

    def similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = np.zeros(len(left), bool)
        fits = np.minimum(sizes[left], sizes[right]) * 100 >= np.maximum(sizes[left], sizes[right]) * percent
        rows = np.flatnonzero(fits)
        steps = np.cumsum(sizes[left[rows]])
        first = 0
        while first < len(rows):
            begun = steps[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(steps, begun + SHINGLES_AT_ONCE, "right")))
            some = rows[first:last]
            size = sizes[left[some]]
            ends = np.cumsum(size)
            inside = np.arange(ends[-1]) + np.repeat(bounds[left[some]] - ends + size, size)
            wanted = np.repeat(right[some], size) * len(names) + rank[inside]
            place = np.minimum(np.searchsorted(ranked, wanted), len(ranked) - 1)
            common = np.add.reduceat(ranked[place] == wanted, ends - size, dtype=np.int64)
            result[some] = common * 100 >= (size + sizes[right[some]] - common) * percent
            first = last
        return result

    return similar


def connected(keys: np.ndarray, *tests: Similar) -> np.ndarray:
    """Connect rows that share a key and pass all tests.

    ``keys`` is sorted. Every row is tested against the next row of its key,
    then the one after, and so on; pairs that are connected already are left
    out. Returns for each row the first row of its group.
    """
    root, rows = np.arange(len(keys)), np.arange(len(keys) - 1)
    firsts, ahead = np.searchsorted(keys, keys), 1
    while len(rows := rows[: np.searchsorted(rows, len(keys) - ahead)]):
        rows = rows[keys[rows + ahead] == keys[rows]]
        left = rows[root[rows] != root[rows + ahead]]
        for test in tests:
            left = left[test(left, left + ahead)] if len(left) else left
        pairs = root[np.stack([left, left + ahead])]
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            pairs = root[pairs]
        if ahead & (ahead - 1) == 0:  # now and then, leave out keys that are one group already
            apart = np.zeros(len(keys), bool)
            apart[firsts[root != firsts]] = True
            rows = rows[apart[firsts[rows]]]
        ahead += 1
    return root


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by ``meeting`` to tables of about TABLE_BYTES that hold whole meetings."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TABLE_BYTES:
            rows = pa.Table.from_batches(held)
            keys = rows["meeting"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield rows[:last]
            held = rows[last:].to_batches()
            size = sum(part.nbytes for part in held)
    if held:
        yield pa.Table.from_batches(held)


def _links(percent: int, miss: float, words: int | None = None):
    """Links between rows of a meeting: likely ones, or with ``words`` those that hold on the full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            if not len(rows):
                continue
            signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
            tests = [likely_similar(signs, percent, miss)]
            if words:
                parts = [shingle_sets(texts, words) for _, texts in slices(rows["text"].combine_chunks())]
                sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                tests.append(surely_similar(np.concatenate([values for values, _ in parts]), bounds, percent))
            root = connected(rows["meeting"].to_numpy(), *tests)
            nodes = rows["node"].to_numpy()
            some = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[root[some]])], ["a", "b"])

    return run


def _meet(rows: DataFrame, run) -> DataFrame:
    """Bring the rows of every meeting together and return the links found there."""
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def likely_links(sets: DataFrame, percent: int, miss: float, bucket_sets: int = BUCKET_SETS) -> DataFrame:
    """Links that connect all sets which may be similar, and some that aren't.

    Sets meet where they share a band. Many bands bring the same sets
    together; only one of those is looked at. A band with more than
    ``bucket_sets`` sets is taken as connected without looking.
    """
    size = band_hashes(percent)
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * size + 1, size)) for i in range(HASHES // size)]
    dealt = sets.select("node", F.explode(F.array(*bands)).alias("meeting"))
    met = (
        dealt.groupBy("meeting")
        .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .filter("n > 1")
        .groupBy("n", "least", "who")
        .agg(F.min("meeting").alias("meeting"))
    )
    shared = staged(dealt.join(met, "meeting").select("meeting", "node", "n", "least"), "bands")
    large = shared.filter(F.col("n") > bucket_sets).select(F.col("node").alias("a"), F.col("least").alias("b"))
    small = shared.filter(F.col("n") <= bucket_sets).join(sets.select("node", "signature"), "node")
    return _meet(small.select("meeting", "node", "signature"), _links(percent, miss)).unionByName(large)


def _dealt(members: DataFrame, meeting_shingles: int) -> DataFrame:
    """Add how many parts each neighbourhood needs, the part of each member, and the number of members."""
    weight = F.greatest(F.col("n_shingles"), F.lit(SET_WEIGHT))
    sizes = members.groupBy(F.col("place").alias("of")).agg(
        F.ceil(2 * F.sum(weight) / meeting_shingles).cast("int").alias("parts"), F.count(F.lit(1)).alias("n")
    )
    part = F.pmod(F.xxhash64(F.lit("part"), "node"), F.col("parts")).cast("int")
    return members.join(sizes, F.col("place") == F.col("of")).drop("of").withColumn("part", part)


def sure_links(
    docs: DataFrame, members: DataFrame, words: int, percent: int, miss: float, meeting_shingles: int = MEETING_SHINGLES
) -> DataFrame:
    """Links that connect exactly the sets which are similar.

    ``members`` has node, place (its neighbourhood: no similar sets are in
    different ones), n_shingles, signature and id, hash (a document that has
    this set). A neighbourhood too large for one meeting is cut into parts.
    Each part meets alone, together with a few guides that all parts share, so
    that a large group of near copies ends up connected. Only the sets outside
    the largest group of their neighbourhood must then meet every part.
    """
    members = staged(_dealt(members, meeting_shingles), "neighbourhoods")
    texts = docs.select(*_name(docs), docs["text"])

    def meet(rows: DataFrame) -> DataFrame:
        found = rows.join(texts, ["id", "hash"]).select(F.explode("meetings").alias("meeting"), "node", "signature", "text")
        return _meet(found, _links(percent, miss, words))

    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.xxhash64("place", "part")
    guide = F.pmod(F.xxhash64(F.lit("guide"), "node"), F.greatest(F.col("n"), F.lit(GUIDES))) < GUIDES
    everywhere = F.transform(parts, lambda part: F.xxhash64("place", part))
    first = meet(members.withColumn("meetings", F.when(guide, everywhere).otherwise(F.array(own))))
    links = staged(first, "sure-links")

    large = members.filter("parts > 1")
    if large.isEmpty():
        return links
    groups = components(links)
    placed = staged(
        large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "placed",
    )
    main = (
        placed.groupBy("place", "component")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("place")
        .agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    )
    placed = placed.join(main, "place").withColumn("outside", F.col("component") != F.col("main"))
    blocks = placed.filter("outside").groupBy("place").agg(
        F.ceil(2 * F.sum(F.greatest("n_shingles", F.lit(SET_WEIGHT))) / meeting_shingles).cast("int").alias("blocks")
    )
    placed = placed.join(blocks, "place")
    block = F.pmod(F.xxhash64(F.lit("block"), "node"), F.col("blocks")).cast("int")
    as_part = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.xxhash64("place", "part", i))
    as_guest = F.transform(parts, lambda i: F.xxhash64("place", i, block))
    last = meet(placed.withColumn("meetings", F.when(F.col("outside"), F.array_union(as_part, as_guest)).otherwise(as_part)))
    return links.unionByName(staged(last, "sure-links"))


def _name(docs: DataFrame) -> list[Column]:
    """Columns by which a document's text is found again."""
    return [F.coalesce(docs["doc_id"], F.lit(0)).cast("long").alias("id"), F.xxhash64(docs["text"]).alias("hash")]


def group_by_shingles(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss: float = MISS_IN_BATCHES,
    bucket_sets: int = BUCKET_SETS,
    meeting_shingles: int = MEETING_SHINGLES,
) -> DataFrame:
    """Group documents linked by shingle sets that are at least ``percent`` per cent alike.

    Needs doc_id and text; other columns are ignored. A-Z are lower-cased,
    words are runs of other characters than ASCII white space, and a text with
    fewer words than a shingle is one shingle. Likeness is the size of the
    intersection over that of the union. Null, empty and blank texts have no
    shingles and are linked with nothing. Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links;
    null if none is known) and kept (doc_id equals component_id). Rows that
    repeat a doc_id and text get the same answer. An empty table gives no rows.
    """
    printed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), *_name(docs), sketch(docs["text"], shingle_words).alias("set"))
    printed = staged(printed.select("doc_id", "id", "hash", "set.*"), "shingle-sets")
    sets = staged(
        printed.filter("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("id", "hash")).alias("source"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
        )
        .select("node", "least_id", "source.*", "n_shingles", "signature"),
        "distinct-sets",
    )
    places = components(likely_links(sets, percent, miss, bucket_sets)).withColumnRenamed("component", "place")
    placed = sets.drop("least_id").join(places, "node")
    links = sure_links(docs, placed, shingle_words, percent, miss, meeting_shingles)
    member = sets.select("node", "least_id").join(components(links), "node", "left")
    member = staged(member.withColumn("component", F.coalesce("component", "node")), "members")
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = member.join(least, "component").select("node", "component_id")
    grouped = printed.filter("n_shingles > 0").join(named, "node").select("doc_id", "n_shingles", "component_id")
    alone = printed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among ``documents``: sets of three-word shingles at least 85 per cent alike."""
    return group_by_shingles(table(spark, folder, "documents"), shingle_words=3, percent=85)
