"""Fixity audit of archive replicas by Merkle trees over ordered offset ranges.

Every record is hashed with its offset. The hashes of an offset range give the
range's hash, ranges give larger ranges, and these the archive's root. Two
replicas are compared from the roots down, and only below nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.workspace import checkpoint_root

# Bytes that a node covers at each level above the records.
RANGES = (1 << 16, 1 << 20, 1 << 24, 1 << 28)


def record_hashes(records: DataFrame) -> DataFrame:
    """``(archive, offset, hash)`` of records with a payload; a null payload counts as empty.

    Records that share an offset are hashed together, in an order of their own.
    """
    one = F.sha2(F.coalesce(F.col("payload").cast("binary"), F.lit(b"")), 256)
    hashed = records.select("archive", "offset", one.alias("hash"))
    return hashed.groupBy("archive", "offset").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("hash")), ","), 256).alias("hash"))


def _level(nodes: DataFrame, span: int | None) -> DataFrame:
    """Hashes of the ranges of ``span`` bytes, or of whole archives, from those one level below."""
    start = F.lit(0).cast("long") if span is None else F.expr(f"offset - pmod(offset, {span}L)")
    children = F.sort_array(F.collect_list(F.struct("offset", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["offset"].cast("string"), c["hash"])), ",")
    return nodes.groupBy("archive", start.alias("offset")).agg(F.sha2(joined, 256).alias("hash"))


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Nodes whose hash differs, or that one side lacks."""
    ours = one.select(F.col("archive").alias("a"), F.col("offset").alias("o"), F.col("hash").alias("ours"))
    theirs = other.select(F.col("archive").alias("b"), F.col("offset").alias("p"), F.col("hash").alias("theirs"))
    both = ours.join(theirs, F.expr("a <=> b and o <=> p"), "full").where("not (ours <=> theirs)")
    mine = F.col("ours").isNotNull()
    place = [F.when(mine, F.col(x)).otherwise(F.col(y)) for x, y in (("a", "b"), ("o", "p"))]
    return both.select(place[0].alias("archive"), place[1].alias("offset"), "ours", "theirs")


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """``(archive, offset, fault)`` of each record that two replicas don't share.

    Both have the columns ``archive``, ``offset`` and ``payload``; others are
    ignored. ``fault`` is ``differs``, ``missing`` (from the other replica) or ``extra``
    (only there). Archives with equal roots are not looked into. Null archives
    or offsets count as values; two empty replicas have no faults.
    """
    checkpoint_root(replica.sparkSession)
    trees = []
    for records in (replica, other):
        levels = [record_hashes(records).checkpoint()]
        for span in (*RANGES, None):
            levels.append(_level(levels[-1], span))
        trees.append(levels)
    suspects = _differing(trees[0][-1], trees[1][-1]).checkpoint()
    for k in range(len(RANGES), -1, -1):
        span = (*RANGES, None)[k]
        parent = F.lit(0).cast("long") if span is None else F.expr(f"offset - pmod(offset, {span}L)")
        above = suspects.select(F.col("archive").alias("in_archive"), F.col("offset").alias("in_range"))
        sides = [
            tree[k].join(above, F.col("archive").eqNullSafe(F.col("in_archive")) & parent.eqNullSafe(F.col("in_range")), "left_semi")
            for tree in trees
        ]
        suspects = _differing(*sides).checkpoint()
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("differs")
    return suspects.select("archive", "offset", fault.alias("fault"))
