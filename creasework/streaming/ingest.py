"""Loading match files as a stream, with exactly-once staging and a leaderboard kept current.

Each micro-batch of landed rows is staged by ``operators.loading.stage_arrivals``: per stem not staged before the stream, the
earliest valid arrival counts, and invalid arrivals are quarantined, so a bad copy never blocks a good one. Batches are bounded and may
hold files in any order. All that a batch writes is published at once. If the stream stops after that but before its checkpoint
records the batch, the replayed batch finds its arrivals loaded and adds nothing; if it stops earlier, nothing of the batch is
visible. Either way a restart ends with the same tables.

The leaderboard's state is a table of counts per (event, repaired bowler), brought up to date by every batch, so it grows
with events times bowlers, not with deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasework.functions.names import Rules, repair
from creasework.operators import loading
from creasework.sources.warehouse import EVENT_WICKETS, STREAM_LOG, Warehouse

MATCH_FILES_SCHEMA = "file_name string, received_at timestamp, body string"


def event_wickets(matches: DataFrame, staging: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """Wicket-flagged deliveries per (event, repaired bowler) of some matches, given staging rows that hold their children."""
    events = matches.where(F.col("event_name").isNotNull()).select("match_id", "event_name")
    innings = staging["staged_innings"].join(events, "match_id").select("innings_id", "event_name")
    overs = staging["staged_overs"].join(innings, "innings_id").select("over_id", "event_name")
    return (staging["staged_deliveries"].where(F.col("wicket_taken"))
            .join(overs, "over_id")
            .groupBy("event_name", repair("bowler", rules).alias("player_name"))
            .agg(F.count("*").alias("wickets_taken")))


def leaderboard(counts: DataFrame) -> DataFrame:
    """Per event, the bowlers with the most wicket-flagged deliveries; ties kept."""
    best = counts.groupBy("event_name").agg(F.max("wickets_taken").alias("wickets_taken"))
    return (counts.join(best, ["event_name", "wickets_taken"])
            .select("event_name", "player_name", F.col("wickets_taken").cast("bigint"),
                    F.lit(1).alias("rank")))


def load_batch(warehouse: Warehouse, rules: Rules):
    """The foreachBatch function: stage one micro-batch of landed rows."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            loading.stage_arrivals(warehouse, batch, lambda matches, staging: event_wickets(matches, staging, rules))
    return run


def stream_match_files(spark: SparkSession, warehouse: Warehouse, source: str, rules: Rules,
                       checkpoint: str, files_per_batch: int = 1, glob: str | None = None) -> None:
    """Run the stream over every file now in ``source`` and stop (available-now
    trigger); a later call resumes from the checkpoint."""
    reader = (spark.readStream.schema(MATCH_FILES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    query = (reader.parquet(source).writeStream
             .foreachBatch(load_batch(warehouse, rules))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def loaded_matches(warehouse: Warehouse) -> DataFrame:
    """Every match that the stream staged, with its arrival time."""
    return warehouse.table(STREAM_LOG)


def current_leaderboard(warehouse: Warehouse) -> DataFrame:
    """The leaderboard after the last batch."""
    return leaderboard(warehouse.table(EVENT_WICKETS))
