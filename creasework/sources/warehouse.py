"""The warehouse folder: staging and star tables, written load by load.

    <table>/<load>/     Parquet that one load, rewrite or refresh wrote for a table
    loads/              one row for each load and table, appended when all of the load's tables are written

A load's rows in ``loads`` are appended together, as one file and last of all. Readers take the loads listed there: a load that
stopped half way isn't, so its tables stay as they were, and the next run simply writes a new load. A rewrite holds the whole table, so
loads before it no longer count. One job at a time writes to a warehouse.

Staging can start from tables that an older loader left; they are read in place until a rewrite replaces them.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creasework.schemas import STAGING_COLUMNS, STAGING_SCHEMA, STAGING_TABLES, STAR_TABLES

QUARANTINE, STREAM_LOG, EVENT_WICKETS = "quarantine", "stream_log", "event_wickets"
LOADS_SCHEMA = "load string, table_name string, whole boolean"
SCHEMAS = STAGING_SCHEMA | {
    # Files set aside by loads.
    QUARANTINE: "file_name string, received_at timestamp, problem string, missing_path string",
    # Matches that the stream of landed files staged, with their child counts and arrival.
    STREAM_LOG: "match_id bigint, source_filename string, match_date array<string>, city string, match_type string, "
                "result string, team1 string, team2 string, winning_team string, win_type string, win_margin int, "
                "event_name string, team1_players array<string>, team2_players array<string>, n_innings bigint, "
                "n_overs bigint, n_deliveries bigint, n_wickets bigint, received_at timestamp",
    # The stream's running count of wickets by event and bowler.
    EVENT_WICKETS: "event_name string, player_name string, wickets_taken bigint",
}


class Warehouse:
    """Tables under one root folder; ``base`` holds older staging tables that the loads add to."""

    def __init__(self, spark: SparkSession, root: str, base: Mapping[str, DataFrame] | None = None):
        self.spark, self.root, self.base = spark, root.rstrip("/"), dict(base or {})
        spark.createDataFrame([], LOADS_SCHEMA).write.mode("ignore").parquet(f"{self.root}/loads")

    def new_load(self) -> str:
        """A name for a load; names sort by time."""
        return f"{time.time_ns():020d}"

    def write(self, load: str, table: str, df: DataFrame) -> DataFrame:
        """Write a load's share of a table and return it as read back. It doesn't count until it is published."""
        folder = f"{self.root}/{table}/{load}"
        df.write.parquet(folder, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(folder)

    def publish(self, added: Iterable[tuple[str, str]] = (), whole: Iterable[tuple[str, str]] = ()) -> None:
        """Make written tables count, all at once: (load, table) pairs that add rows, and those that hold the whole table."""
        rows = [(*entry, False) for entry in added] + [(*entry, True) for entry in whole]
        self.spark.createDataFrame(rows, LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Some tables as all published loads made them; those never written are empty.

        One short row for each load since a table's last rewrite reaches the driver, which lists the files of these loads anyway.
        """
        newest = F.max(F.when(F.col("whole"), F.col("load"))).over(Window.partitionBy("table_name"))
        loads = (self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/loads").where(F.col("table_name").isin(*names))
                 .withColumn("newest", newest).where("newest is null or load >= newest").collect())
        out = {}
        for name in names:
            own = [r for r in loads if r.table_name == name]
            reader = self.spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else self.spark.read
            out[name] = reader.parquet(*[f"{self.root}/{name}/{r.load}" for r in own]) if own else self.spark.createDataFrame([], SCHEMAS[name])
            if name in self.base and not any(r.whole for r in own):
                older = self.base[name].select(*STAGING_COLUMNS[name])
                out[name] = older.unionByName(out[name]) if own else older
        return out

    def table(self, name: str) -> DataFrame:
        return self.tables([name])[name]

    def staging(self) -> dict[str, DataFrame]:
        """The five staging tables."""
        return self.tables(STAGING_TABLES)

    def star(self) -> dict[str, DataFrame]:
        """The twelve tables of the star published last."""
        if self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/loads").where(F.col("table_name") == STAR_TABLES[0]).isEmpty():
            raise RuntimeError(f"no star has been published under {self.root}")
        return self.tables(STAR_TABLES)
