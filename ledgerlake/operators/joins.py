"""Join helpers: broadcast only behind a size check.

A side is broadcast when a count (or a proven upper bound on its rows) is at
most ``limit``; beyond it the join is left to Catalyst and AQE (sort-merge,
with skewed partitions split).  A side that must be counted is first
checkpointed to the session's checkpoint folder, so the count and the join
read it once, its lineage is cut, and nothing stays cached in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

# Rows below which a lookup side is broadcast (a few tens of MB of keys).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       known_max_rows: int | None = None) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``limit`` rows.

    ``known_max_rows`` is an upper bound the caller can prove (for example
    the number of fetch ranges); without one the side is checkpointed and
    counted.
    """
    if known_max_rows is not None:
        return F.broadcast(side) if known_max_rows <= limit else side
    checkpoint_root(side.sparkSession)
    saved = side.checkpoint(eager=True)
    return F.broadcast(saved) if saved.count() <= limit else saved
