"""Working tables: results written once so that later steps neither recompute nor lose them.

A working table is a Parquet folder under the session's shared working folder (see
``creasework.session.shared_dir``), unique to the run that writes it. Every executor can
read it, so a lost executor costs a reread and not a recomputation, and its size on disk
lets the planner choose broadcast joins by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creasework.session import new_run_dir


def saved(df: DataFrame) -> DataFrame:
    """Write a frame to the shared working folder and return it as read back."""
    spark = df.sparkSession
    path = new_run_dir(spark, "work")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
