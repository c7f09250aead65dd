"""Small sides of joins, and tables that are read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.workspace import work_dir

# Rows of a few numbers that every task may hold: tens of megabytes.
SMALL_ROWS = 1_000_000


def sent_if_small(side: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``side``, to be broadcast if it has at most so many rows; a larger one is joined by a shuffle."""
    return F.broadcast(side) if side.count() <= rows else side


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared checkpoint folder and read back: compressed, unlike a checkpoint."""
    folder = work_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
