"""Broadcasting a small per-group table, behind a measured size check.

``broadcast_if_small`` materializes a table once (checkpointed to the shared
folder), counts it, and marks it for broadcast only when it holds at most
``max_rows`` rows; a join with it then never shuffles the large side. Above
the bound the table is joined with a shuffle join, where adaptive execution
splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.sources.storage import checkpointed

# Largest per-group table broadcast to every executor (rows). Group tables
# here are a few narrow columns, so this stays around ten megabytes.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small``, computed once, with a broadcast hint only if its measured
    row count is at most ``max_rows``."""
    small = checkpointed(small)
    return F.broadcast(small) if small.count() <= max_rows else small
