"""Ranges of an ordered key, to bring neighbouring rows together without one task holding them all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows that are handled at once, beside the ones that Spark sends together.
RUN_ROWS = 1000


def range_of(rows: DataFrame, key: Column, parts: int) -> Column:
    """The number, from 0, of the key's range among about ``parts`` ranges of equally many rows."""
    found = rows.agg(F.percentile_approx(key, [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = sorted(set(found or [])) if parts > 1 else []

    def choose(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < bounds[middle], choose(low, middle)).otherwise(choose(middle + 1, high))

    return choose(0, len(bounds))


def map_with_following(
    rows: DataFrame, key: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], result: str, parts: int
) -> DataFrame:
    """What ``compute`` makes of each row and the one that follows it in order of an integer ``key``.

    ``compute`` receives runs of rows in that order and returns the columns
    ``result`` (a DDL string) for all of them but the last. The first row of all
    follows the last. Null keys come first, and rows with one key are ordered by
    their other columns. Each range of keys is sorted by itself and ends with a copy of
    the next range's first row.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)).cast("long"))
    part = range_of(rows, place, parts)
    firsts = sorted(rows.groupBy(part.alias("part")).agg(F.min(place).alias("first")).collect())
    ahead = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    moved = F.lit(0)
    for first, to in ahead.items():
        moved = F.when(place == first, to).otherwise(moved)
    others = [name for name in rows.columns if name != key]
    placed = rows.select("*", place.alias("_place"), part.alias("_part"), F.lit(False).alias("_copy"))
    copies = rows.where(place.isin(list(ahead))).select("*", place.alias("_place"), moved.alias("_part"), F.lit(True).alias("_copy"))
    ordered = placed.union(copies).repartition(parts, "_part").sortWithinPartitions("_part", "_copy", "_place", *others)
    schema, at = StructType.fromDDL(result), len(rows.columns) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, len(batch), RUN_ROWS):
                now = batch.slice(start, RUN_ROWS)
                if held is not None:
                    now = pa.Table.from_batches([held, now]).combine_chunks().to_batches()[0]
                held = now.slice(len(now) - 1)
                if len(now) > 1:
                    own = pa.compute.invert(now.column(at).slice(0, len(now) - 1))
                    yield pa.RecordBatch.from_arrays(compute(now), schema.names).filter(own)

    return ordered.mapInArrow(run, schema)
