"""Surrogate keys for the lookup dimensions.

A team, player or city id is a 64-bit hash of its exact name. Every table can then
compute the id of a name where it stands, so a billion-row delivery table needs no
shuffle join against the player dimension to resolve its three players. Ids are
stable across snapshots; their uniqueness within a snapshot is verified by the
primary-key check that gates publishing.

The calendar id is the day number counted from the calendar's first day, plus one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creasework.schemas import CALENDAR_START


def name_id(col: Column | str) -> Column:
    """Id of a name; NULL for a NULL name."""
    src = F.col(col) if isinstance(col, str) else col
    return F.when(src.isNotNull(), F.xxhash64(src))


def date_id(col: Column | str) -> Column:
    """Days since the calendar start, plus one."""
    src = F.col(col) if isinstance(col, str) else col
    return (F.datediff(src, F.lit(CALENDAR_START).cast("date")) + 1).cast("bigint")
