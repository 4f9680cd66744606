"""Match documents out of staging, and documents that hold the same match.

Publishing is the reverse of flattening: rows are gathered into their parents level by level, wickets first, so no group
holds more than one match. What is published can be landed and flattened again with the same values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasework.operators.flatten import match_rows
from creasework.plans.history import first_loads
from creasework.session import written
from creasework.sources.documents import JSON_SUFFIX


def _gathered(children: DataFrame, parent: str, order: list[str], value: Column, name: str, sums: tuple[str, ...] = ()) -> DataFrame:
    """One row for each parent: the children's values as an array in some order, their number ``n_<name>``, and sums over them."""
    entry = F.struct(*order, value.alias("value"))
    return (children.groupBy(parent)
            .agg(F.array_sort(F.collect_list(entry)).alias("entries"), F.count("*").alias(f"n_{name}"), *[F.sum(c).alias(c) for c in sums])
            .withColumn(name, F.col("entries.value")).drop("entries"))


def _info(team1: Column, team2: Column) -> Column:
    """A match's own fields. Absent values leave their key out; a margin needs its type and a winner."""
    decided = F.col("winning_team").isNotNull()
    margins = F.struct(*[F.when(decided & (F.col("win_type") == kind), F.col("win_margin")).alias(kind) for kind in ("runs", "innings", "wickets")])
    by = F.when(decided & F.col("win_type").isNotNull() & F.col("win_margin").isNotNull(), margins)
    rosters = F.when(team1 == team2, F.create_map(team1, "team1_players")).otherwise(F.create_map(team1, "team1_players", team2, "team2_players"))
    return F.struct(
        "city", F.col("match_date").alias("dates"), F.when(F.col("event_name").isNotNull(), F.struct(F.col("event_name").alias("name"))).alias("event"), "match_type",
        F.struct(F.nullif("result", F.lit("result")).alias("result"), F.col("winning_team").alias("winner"), by.alias("by")).alias("outcome"),
        F.array(team1, team2).alias("teams"), rosters.alias("players"))


def match_documents(staging: Mapping[str, DataFrame]) -> DataFrame:
    """One document for each staged source file: file_name, body and the rows below the match at each level.

    A file staged twice is published from its smallest match id. Innings without overs and overs without deliveries are kept,
    and a flagged delivery without dismissals gets an empty list. A missing team name is published as an empty one.
    """
    none = F.lit(0).cast("bigint")
    wickets = _gathered(staging["staged_wickets"], "delivery_id", ["wicket_id"], F.struct("player_out", "kind"), "wickets")
    listed = F.when(F.col("wickets").isNotNull(), F.col("wickets")).when(F.col("wicket_taken"), F.array().cast("array<struct<player_out:string,kind:string>>"))
    delivery = F.struct("batter", "bowler", "non_striker",
                        F.struct(F.col("batter_runs").alias("batter"), "extras", F.col("total_runs").alias("total")).alias("runs"), listed.alias("wickets"))
    deliveries = _gathered(staging["staged_deliveries"].join(wickets, "delivery_id", "left"), "over_id", ["delivery_number", "delivery_id"], delivery,
                           "deliveries", ("n_wickets",))
    over = F.struct(F.col("over_number").alias("over"), F.coalesce("deliveries", F.array()).alias("deliveries"))
    below = ("n_deliveries", "n_wickets")
    overs = _gathered(staging["staged_overs"].join(deliveries, "over_id", "left"), "innings_id", ["over_number", "over_id"], over, "overs", below)
    innings = _gathered(staging["staged_innings"].join(overs, "innings_id", "left"), "match_id", ["innings_number", "innings_id"], F.struct("team", "overs"),
                        "innings", ("n_overs", *below))
    team1, team2 = (F.coalesce(t, F.lit("")) for t in ("team1", "team2"))
    body = F.to_json(F.struct(_info(team1, team2).alias("info"), F.coalesce("innings", F.array()).alias("innings")))
    return (first_loads(staging["staged_matches"]).join(innings, "match_id", "left")
            .select(F.concat("source_filename", F.lit(JSON_SUFFIX)).alias("file_name"), body.alias("body"),
                    *[F.coalesce(n, none).alias(n) for n in ("n_innings", "n_overs", *below)]))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Valid documents that hold the same match as another file, with the file received first and the number of copies.

    Documents are compared by all values that flattening reads from them, as a digest, so neither their other keys nor the way they
    are written matter. An innings without overs equals one with an empty list, as neither gives rows.
    """
    overs = F.transform("doc.innings", lambda i: F.struct(i["team"], F.coalesce(i["overs"], F.array()).alias("overs")))
    rows = match_rows(docs, ["received_at", overs.alias("innings")])
    content = F.to_json(F.struct(*[c for c in rows.columns if c not in ("received_at", "source_filename")]))
    # Written once: the documents would be parsed again for the join.
    digests = written(rows.select("source_filename", "received_at", F.sha2(content, 256).alias("digest")), "document-digests")
    shared = (digests.groupBy("digest").agg(F.min(F.struct("received_at", "source_filename")).alias("first"), F.count("*").alias("copies"))
              .where(F.col("copies") > 1))
    return digests.join(shared, "digest").select("source_filename", "received_at", F.col("first.source_filename").alias("first_source_filename"), "copies")
