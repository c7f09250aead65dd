"""Near-duplicate documents: an exact Jaccard join of word shingles through a token-group matrix.

Every document becomes its set of distinct word shingles. Two sets are linked if
their Jaccard similarity reaches the threshold. The join works in four steps, each
of them linear in the rows it reads, and loses no link:

1. Equal sets become one node. Each set keeps a *prefix*, the first part of its
   shingles in one order that all sets share. Linked sets share a known
   number of prefix shingles, so a set that shares fewer with all others is done.
2. The remaining sets are partitioned into groups of similar sets, by the
   smallest hash of their shingles; large groups are cut into bounded parts.
3. The token-group matrix holds the union of each group's prefix shingles. The
   overlap of a set with a group's union bounds its overlap with any member, and
   only groups where the bound is high enough are opened.
4. An opened group compares the set with its members. It reports enough links to
   connect all that belong together, not every pair.

Connected components of these links are the classes of near duplicates.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.llm import text
from haulstream.llm.components import connected_components
from haulstream.llm.sides import sent_if_small
from haulstream.workspace import checkpoint_root

# Members of a group that are compared in one task, and sets sent to it at most.
GROUP_MEMBERS = 1024
GROUP_QUERIES = 16384
# Frequent shingles that are put last in the common order. Any order gives the
# same links; this one keeps passages that many documents share out of prefixes.
FREQUENT = 1 << 17
# Bits of the filter of sets that need a comparison; it only saves traffic.
FILTER_BITS = 1 << 24


def shingles(batch: pa.RecordBatch, column: str, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    for _, _, data, offsets in text.text_slices(text.text_column(batch, column)):
        words = text.split_words(data, offsets, text.NON_SPACE)
        hashes = words.hashes()
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield text.distinct(text.windows_of(hashes[a:b], min(size, b - a))) if b > a else hashes[:0]


def _ceil_share(n, percent: int):
    return -(-n * percent // 100)


def needed(n: int, percent: int) -> int:
    """How many prefix shingles a set of ``n`` shares with any set linked to it, at least."""
    return 1 + _ceil_share(n, percent) // 20


def prefix_length(n: int, percent: int) -> int:
    """Long enough for ``needed`` of this set and of every larger set linked to it."""
    return min(n, n - _ceil_share(n, percent) + needed(n * 100 // percent + 1, percent))


def _node(found: np.ndarray) -> int:
    """A hash of the whole set."""
    parts = np.array([np.bitwise_xor.reduce(text.mix(found)), np.add.reduce(found), len(found)], np.uint64)
    return int(text.windows_of(parts, 3).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return text.lists([x.view(np.int64) for x in arrays], pa.int64())


def _frequent_shingles(docs: DataFrame, column: str, size: int) -> np.ndarray:
    """The shingles that most documents hold, at most ``FREQUENT`` of them.

    A task reports what it has seen in four documents or more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingles(batch, column, size)])
            values, counts = np.unique(found, return_counts=True)
            keep = counts >= 4
            yield pa.record_batch({"token": values[keep].view(np.int64), "docs": counts[keep]})

    counted = docs.select(column).mapInArrow(count, "token long, docs long")
    top = counted.groupBy("token").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "token").limit(FREQUENT)
    return np.sort(np.array([row[0] for row in top.select("token").collect()], np.int64).view(np.uint64))


def _documents_as_sets(docs: DataFrame, column: str, size: int, percent: int, frequent) -> DataFrame:
    """Each row's key with its set's size, node, family (smallest hash) and prefix."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = frequent.value
        for batch in batches:
            nodes, families, sizes, prefixes = [], [], [], []
            for found in shingles(batch, column, size):
                n = len(found)
                sizes.append(n)
                nodes.append(_node(found) if n else None)
                families.append(int(text.mix(found ^ np.uint64(0x5BD1E995)).min() >> np.uint64(1)) if n else None)
                if n and len(last):
                    late = last[np.minimum(np.searchsorted(last, found), len(last) - 1)] == found
                    found = np.concatenate([found[~late], found[late]])
                prefixes.append(found[: prefix_length(n, percent)])
            yield pa.record_batch(
                {
                    "key": batch.column(batch.schema.get_field_index("key")),
                    "n": pa.array(sizes, pa.int64()),
                    "node": pa.array(nodes, pa.int64()),
                    "family": pa.array(families, pa.int64()),
                    "prefix": _lists(prefixes),
                }
            )

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.select("key", column).mapInArrow(
        build, f"key {key_type}, n long, node long, family long, prefix array<long>"
    )


def _full_sets(docs: DataFrame, column: str, size: int, wanted: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the wanted nodes."""
    rows = wanted.select(F.expr(f"pmod(node, {FILTER_BITS})").alias("bit")).groupBy(F.expr("bit div 63").alias("word"))
    bits = np.zeros(FILTER_BITS // 63 + 1, np.int64)
    for word, value in rows.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 63 as int)))")).collect():
        bits[word] = value
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for found in shingles(batch, column, size):
                if len(found):
                    node = _node(found)
                    bit = node % FILTER_BITS
                    if known.value[bit // 63] >> (bit % 63) & 1:
                        nodes.append(node)
                        sets.append(found)
            yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "shingles": _lists(sets)})

    made = docs.select(column).mapInArrow(build, "node long, shingles array<long>")
    return made.join(sent_if_small(wanted.select("node")), "node").dropDuplicates(["node"])


def _compare(percent: int):
    """Links between the sets sent to a group and its members, for rows sorted by group part, members first."""

    def links_of(found: np.ndarray, tokens, owners, sizes) -> np.ndarray:
        low, high = np.searchsorted(tokens, found), np.searchsorted(tokens, found, "right")
        count = high - low
        hits = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        both = np.bincount(owners[hits], minlength=len(sizes))
        return np.flatnonzero(100 * both >= percent * (sizes + len(found) - both))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, members, index, label = None, [], None, None
        for batch in batches:
            out: list[tuple[int, int]] = []
            parts = list(zip(batch["group"].to_pylist(), batch["part"].to_pylist()))
            nodes, asks = batch["node"].to_pylist(), batch["asks"].to_pylist()
            lists = batch["shingles"]
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            for k, at in enumerate(parts):
                found = values[offsets[k] : offsets[k + 1]]
                if at != part:
                    part, members, index = at, [], None
                if not asks[k]:
                    members.append((nodes[k], found.copy()))
                    continue
                if index is None:
                    tokens = np.concatenate([x for _, x in members])
                    owners = np.repeat(np.arange(len(members)), [len(x) for _, x in members])
                    order = np.argsort(tokens)
                    index = tokens[order], owners[order], np.array([len(x) for _, x in members])
                    label = np.arange(len(members))
                linked = links_of(found, *index)
                if len(linked):
                    joined = np.unique(label[linked])
                    out += [(nodes[k], members[joined[0]][0]), *((members[joined[0]][0], members[x][0]) for x in joined[1:])]
                    label[np.isin(label, joined)] = joined[0]
            yield pa.record_batch({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return run


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``(key, n_shingles, component)``: one row for each row of ``docs``.

    ``component`` is the smallest key among the rows reachable by links of
    ``percent`` per cent Jaccard similarity or more, the row itself included.
    A null or empty text, or one without words, has no shingles and no links.
    Repeated rows share a component; a row with a null key takes part, and its
    component is null only if no reachable row has a key. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text.limit_batches(spark)
    docs = docs.select(F.col(key).alias("key"), F.col(column).alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent_shingles(docs, "text", size))
    sets = _documents_as_sets(docs, "text", size, percent, frequent).checkpoint()
    rows = sets.select("key", "n", "node")
    least = F.expr(f"1 + ((n * {percent} + 99) div 100) div 20")

    # Only sets that occur more than once need to move to be merged.
    filled = sets.where("node is not null")
    copied = filled.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1").select("node")
    copied = sent_if_small(copied)
    unique = filled.join(copied, "node", "left_anti").unionByName(filled.join(copied, "node", "left_semi").dropDuplicates(["node"]))
    tokens = unique.select("node", F.explode("prefix").alias("token"))
    # A shingle that one set alone holds links nothing.
    shared = (
        tokens.withColumn("sets", F.expr("count(*) over (partition by token)")).where("sets > 1").drop("sets").checkpoint()
    )
    alive = (
        shared.groupBy("node").agg(F.count("*").alias("common"))
        .join(unique.select("node", "family", least.alias("least")), "node")
        .where("common >= least")
        .select("node", "family", "least")
    )
    parts = alive.groupBy("family").agg(F.expr(f"(count(*) + {GROUP_MEMBERS} - 1) div {GROUP_MEMBERS}").alias("parts"))
    grouped = (
        alive.join(parts, "family")
        .select("node", "least", F.xxhash64("family", F.expr("pmod(node, parts)")).alias("group"))
        .checkpoint()
    )

    entries = shared.join(grouped, "node")
    matrix = entries.select("token", F.col("group").alias("other")).distinct()
    opened = (
        entries.join(matrix, "token")
        .where("group <= other")
        .groupBy("node", "other")
        .agg(F.count("*").alias("common"), F.first("least").alias("least"), F.first("group").alias("own"))
        .where("common >= least")
        .select("node", "own", F.col("other").alias("group"))
    )
    members = grouped.groupBy("group").agg(F.count("*").alias("members"))
    opened = opened.join(members, "group").where("own != group or members > 1").select("node", "group").checkpoint()
    asked = opened.groupBy("group").agg(F.expr(f"(count(*) + {GROUP_QUERIES} - 1) div {GROUP_QUERIES}").alias("parts"))

    full = _full_sets(docs, "text", size, grouped).checkpoint()
    asks = opened.join(asked, "group").select(
        "group", F.expr("pmod(node, parts)").alias("part"), F.lit(True).alias("asks"), "node"
    )
    holds = grouped.join(asked, "group").select(
        "group", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.lit(False).alias("asks"), "node"
    )
    edges = (
        asks.union(holds)
        .join(full, "node")
        .repartition("group", "part")
        .sortWithinPartitions("group", "part", "asks")
        .select("group", "part", "asks", "node", "shingles")
        .mapInArrow(_compare(percent), "a long, b long")
    )
    roots = connected_components(edges)
    classed = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classed.where("root is not null").groupBy("root").agg(F.min("key").alias("component"))
    return classed.join(smallest, "root", "left").select(
        "key",
        F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("component")).alias("component"),
    )
