"""Joins against lookup-sized tables.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the join falls back to a shuffle join, where AQE's
skew handling splits a hot key. Callers pass a side that is cheap to count:
a lookup file or a model already written as a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(small) if small.count() <= max_rows else small


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Equi-join ``big`` to a lookup, broadcasting the lookup when its size allows."""
    return big.join(bounded_side(small, max_rows), list(on), how)
