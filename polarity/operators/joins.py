"""Join helpers that broadcast only what has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table (vocabulary, model terms, weights) up to this many rows is
# broadcast; about 100 bytes a row keeps it well under executor memory.
BROADCAST_ROWS = 2_000_000


def lookup_join(rows: DataFrame, lookup: DataFrame, on: str | list[str], weight: str,
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join to a lookup table with unique keys that may be too large to broadcast.

    Beyond ``max_rows`` the join has two parts.  The entries with the largest
    ``weight`` (how many rows have the key) are broadcast, so no task gets all
    rows of a frequent key.  Only rows with other keys are shuffled.  The lookup
    table is read several times, and the rows twice: pass stored tables.
    """
    size = lookup.count()
    if size <= max_rows:
        return rows.join(F.broadcast(lookup), on)
    [least] = lookup.approxQuantile(weight, [1 - max_rows / size], min(0.1, max_rows / size / 10))
    # Ties stay on the side of the shuffle, so the bound holds.
    frequent = F.broadcast(lookup.where(F.col(weight) > least))
    keys = [on] if isinstance(on, str) else on
    rare = rows.join(F.broadcast(lookup.where(F.col(weight) > least).select(*keys)), on, "left_anti")
    return rows.join(frequent, on).unionByName(rare.join(lookup.where(F.col(weight) <= least), on))


def sized_lookup(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is an action, so pass a materialised (cached or
    checkpointed) table.  Beyond the bound the table is returned unchanged and
    the join shuffles both sides, with AQE splitting skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
