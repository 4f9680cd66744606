"""Keys of rows, for tables whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(*columns: str) -> Column:
    """A 64-bit hash of some columns, never null; null differs from every value. Only rows that are alike in all of them share it."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def packed(docs: DataFrame, *keys: Column) -> DataFrame:
    """The given columns beside ``doc``, which holds each whole input row, so that no working column meets one of the input's.

    ``select("doc.*")`` gives the rows back as they were.
    """
    return docs.select(*keys, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
