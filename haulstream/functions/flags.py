"""Per-row flags used by the statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def violation(event_type: Column, normal: str = "Normal") -> Column:
    """0 for the exact normal event type, 1 for anything else, null included.

    The comparison is byte-sensitive: 'normal' and ' Normal' are violations.
    """
    return F.when(event_type.eqNullSafe(F.lit(normal)), F.lit(0)).otherwise(F.lit(1))
