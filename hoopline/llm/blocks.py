"""Letting all rows of a group meet without bringing the group together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_count(rows: Column, size: int) -> Column:
    """Into how many blocks a group of ``rows`` is cut."""
    return F.ceil(rows / size).cast("int")


def meetings(group: Column, node: Column, blocks: Column) -> Column:
    """Keys of the tasks that a row of ``group`` takes part in.

    The group's rows fall into ``blocks`` blocks by a hash of ``node``, and
    every two blocks have a key of their own. So each pair of rows shares a
    key, and no key has more than two blocks.
    """
    own = F.pmod(F.xxhash64(node), blocks).cast("int")
    return F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(group, F.least(own, other), F.greatest(own, other))
    )
