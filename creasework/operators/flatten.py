"""Flattening valid match documents into one row per match, innings, over,
delivery and dismissal.

Each level is a ``posexplode`` of its parent's array, so positions come for free and
every child keeps its parent's position without a join. Positions count from 1.
An innings without overs, an over without deliveries and an empty dismissal list
give no child rows; ``wicket_taken`` is true whenever a delivery lists a
``wickets`` key that is not null, even an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def win_columns(outcome: Column) -> tuple[Column, Column]:
    """Win type and margin: only with a winner and a margin; wickets, then innings,
    then runs."""
    by, has_winner = outcome["by"], outcome["winner"].isNotNull()
    kinds = [("wickets", by["wickets"]), ("innings", by["innings"]), ("runs", by["runs"])]
    win_type = F.lit(None).cast("string")
    win_margin = F.lit(None).cast("int")
    for kind, value in reversed(kinds):
        present = has_winner & value.isNotNull()
        win_type = F.when(present, F.lit(kind)).otherwise(win_type)
        win_margin = F.when(present, value).otherwise(win_margin)
    return win_type, win_margin


def match_rows(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One flat row per document, with defaults for missing optional fields; the
    ``keep`` columns of ``docs`` come first."""
    info = F.col("doc.info")
    outcome = info["outcome"]
    team1, team2 = F.get(info["teams"], 0), F.get(info["teams"], 1)
    win_type, win_margin = win_columns(outcome)
    return docs.select(
        *(keep or []),
        F.col("stem").alias("source_filename"),
        info["dates"].alias("match_date"),
        F.coalesce(info["city"], F.lit("Unknown")).alias("city"),
        info["match_type"].alias("match_type"),
        F.coalesce(outcome["result"], F.lit("result")).alias("result"),
        team1.alias("team1"), team2.alias("team2"),
        outcome["winner"].alias("winning_team"),
        win_type.alias("win_type"), win_margin.alias("win_margin"),
        info["event"]["name"].alias("event_name"),
        F.try_element_at(info["players"], team1).alias("team1_players"),
        F.try_element_at(info["players"], team2).alias("team2_players"))


def innings_rows(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per innings: innings_number, team and the innings struct ``inn``."""
    keep = keep or ["stem"]
    return (docs.select(*keep, F.posexplode("doc.innings").alias("pos", "inn"))
            .select(*keep, (F.col("pos") + 1).alias("innings_number"),
                    F.col("inn.team").alias("team"), "inn"))


def over_rows(innings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per over of each innings: over_position, over_number and ``ov``."""
    keep = (keep or ["stem"]) + ["innings_number"]
    return (innings.select(*keep, F.posexplode("inn.overs").alias("pos", "ov"))
            .select(*keep, (F.col("pos") + 1).alias("over_position"),
                    F.col("ov.over").alias("over_number"), "ov"))


def delivery_rows(overs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per delivery of each over, with players, runs and the wicket flag."""
    keep = (keep or ["stem"]) + ["innings_number", "over_position"]
    d = F.col("d")
    return (overs.select(*keep, F.posexplode("ov.deliveries").alias("pos", "d"))
            .select(*keep, (F.col("pos") + 1).alias("delivery_number"),
                    d["batter"].alias("batter"), d["bowler"].alias("bowler"),
                    d["non_striker"].alias("non_striker"),
                    d["runs"]["total"].alias("total_runs"), d["runs"]["batter"].alias("batter_runs"),
                    d["runs"]["extras"].alias("extras"),
                    d["wickets"].isNotNull().alias("wicket_taken"),
                    d["wickets"].alias("wickets")))


def wicket_rows(deliveries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per listed dismissal: wicket_position, player_out and kind."""
    keep = (keep or ["stem"]) + ["innings_number", "over_position", "delivery_number"]
    return (deliveries.select(*keep, F.posexplode("wickets").alias("pos", "w"))
            .select(*keep, (F.col("pos") + 1).alias("wicket_position"),
                    F.col("w.player_out").alias("player_out"), F.col("w.kind").alias("kind")))


def child_counts(doc: str = "doc") -> dict[str, Column]:
    """Innings, overs, deliveries and dismissals listed in a document, counted on the
    nested row itself."""
    innings = F.coalesce(F.col(f"{doc}.innings"), F.array())
    overs = F.flatten(F.transform(innings, lambda i: F.coalesce(i["overs"], F.array())))
    deliveries = F.flatten(F.transform(overs, lambda o: F.coalesce(o["deliveries"], F.array())))
    wickets = F.flatten(F.transform(deliveries, lambda d: F.coalesce(d["wickets"], F.array())))
    return {"n_innings": F.size(innings).cast("bigint"), "n_overs": F.size(overs).cast("bigint"),
            "n_deliveries": F.size(deliveries).cast("bigint"), "n_wickets": F.size(wickets).cast("bigint")}
