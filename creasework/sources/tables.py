"""Reading the landed and staged tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Staging written
by the older row-at-a-time loader holds dates and rosters as JSON array text and the
win margin as text; ``read_staging`` turns those into arrays and integers on read, so
every job sees one typed staging layout whichever loader wrote the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creasework.schemas import STAGING_COLUMNS, STAGING_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def _as_string_array(col: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.col(col)
    return F.from_json(F.col(col), "array<string>")


def normalize_matches(df: DataFrame) -> DataFrame:
    """Typed match rows: JSON array text decoded, the margin text cast to an integer."""
    types = {f.name: f.dataType for f in df.schema.fields}
    margin = F.col("win_margin")
    if not isinstance(types["win_margin"], T.IntegerType):
        margin = margin.try_cast("int")
    return df.select(
        F.col("match_id").cast("bigint").alias("match_id"),
        _as_string_array("match_date", types["match_date"]).alias("match_date"),
        "city", "match_type", "result", "team1", "team2", "winning_team", "win_type",
        margin.alias("win_margin"), "event_name",
        _as_string_array("team1_players", types["team1_players"]).alias("team1_players"),
        _as_string_array("team2_players", types["team2_players"]).alias("team2_players"),
        "source_filename", "load_timestamp")


def normalize_staging(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out = dict(tables)
    out["staged_matches"] = normalize_matches(tables["staged_matches"])
    for name in STAGING_TABLES[1:]:
        out[name] = tables[name].select(*STAGING_COLUMNS[name])
    return out


def read_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five staging tables of a folder, typed."""
    return normalize_staging({name: read_table(spark, folder, name) for name in STAGING_TABLES})


def read_name_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_fixes")


def read_match_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_files")
