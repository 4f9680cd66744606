"""The ten analytical questions over the star, and their intended-reading variants.

Every function takes the star (a mapping of table name to DataFrame) and returns a
lazy DataFrame. A delivery reaches its match through its over, the innings dimension
and the innings bridge ("the chain"). Plans follow three rules:

* aggregate the delivery table on its own keys before it meets anything else;
* resolve ids to names only after aggregating, when few rows are left;
* take a per-group maximum with ``groupBy().agg(max)`` and a join back, never with a
  window over a raw group, so one team or event holding a third of all rows is
  still split across every executor by partial aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasework.functions.ids import name_id
from creasework.functions.names import REPAIRED_NAMES_SQL
from creasework.operators.star import deliveries_without_players
from creasework.schemas import NOT_BOWLER_WICKETS, STAR_COLUMNS

Star = dict[str, DataFrame]


def over_matches(star: Star) -> DataFrame:
    """over_id -> innings_id, match_id along the chain of star tables."""
    innings = (star["dim_innings"].select("innings_id")
               .join(star["match_innings_bridge"], "innings_id")
               .join(star["fact_match"].select("match_id"), "match_id", "left_semi"))
    return star["dim_overs"].select("over_id", "innings_id").join(innings, "innings_id")


def player_names(star: Star, id_col: str, name_col: str = "player_name") -> DataFrame:
    return star["dim_player"].select(F.col("player_id").alias(id_col), F.col("player_name").alias(name_col))


def batter_innings_runs(star: Star) -> DataFrame:
    """(match_id, innings_id, batsman_id, TotalRuns): batter runs per batter innings."""
    return (star["dim_deliveries"].select("over_id", "batsman_id", "batter_runs")
            .join(over_matches(star), "over_id")
            .groupBy("match_id", "innings_id", "batsman_id")
            .agg(F.sum("batter_runs").alias("TotalRuns")))


def named_batter_innings_runs(star: Star) -> DataFrame:
    """(match_id, innings_id, batsman_id, player_name, TotalRuns). With the delivery
    rows' names at hand the runs are grouped by name and the id derived from it, so no
    player dimension is built; otherwise ids are grouped and then named."""
    if "spelled_deliveries" in star:
        runs = (star["spelled_deliveries"].select("over_id", F.col("batter").alias("player_name"), F.col("batter_runs").alias("TotalRuns"))
                .join(over_matches(star), "over_id"))
        return sums_by_player(star, runs, ["match_id", "innings_id"], ["TotalRuns"]).withColumn("batsman_id", name_id("player_name"))
    return batter_innings_runs(star).join(player_names(star, "batsman_id"), "batsman_id")


def repaired_name(star: Star, column: str = "player_name") -> Column:
    """A name column repaired, where the star mapping's rows hold names as staged."""
    repaired = getattr(star, "repaired", None)
    return repaired(column) if repaired else F.col(column)


def sums_by_player(star: Star, rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sum some columns by ``keys`` and player_name: first by the name as it stands, then once more by the repaired one.

    So repairs run on grouped rows, and no name has to be looked up for a single delivery.
    """
    sums = [F.sum(v).alias(v) for v in values]
    spelled = rows.groupBy(*keys, "player_name").agg(*sums)
    if getattr(star, "repaired", None) is None:
        return spelled
    return spelled.withColumn("player_name", repaired_name(star)).groupBy(*keys, "player_name").agg(*sums)


def deliveries_with_names(star: Star) -> DataFrame:
    """Delivery rows with the batter's and bowler's names, as staged when the star mapping has such rows (to be
    repaired after grouping), else the delivery dimension named through the player one."""
    columns = ["delivery_id", "over_id", "total_runs", "batter_runs", "wicket_taken"]
    if "spelled_deliveries" in star:
        return star["spelled_deliveries"].select(*columns, "batter", "bowler")
    return (star["dim_deliveries"].select(*columns, "batsman_id", "bowler_id")
            .join(player_names(star, "batsman_id", "batter"), "batsman_id")
            .join(player_names(star, "bowler_id", "bowler"), "bowler_id")
            .drop("batsman_id", "bowler_id"))


def named_bowler_rows(star: Star, columns: list[str]) -> DataFrame:
    """Delivery rows with ``columns`` and the bowler's name as ``player_name``, to be repaired after grouping."""
    if "spelled_deliveries" in star:
        return star["spelled_deliveries"].select(*columns, F.col("bowler").alias("player_name"))
    return (star["dim_deliveries"].select(*columns, "bowler_id")
            .join(player_names(star, "bowler_id"), "bowler_id").drop("bowler_id"))


# 1 -------------------------------------------------------------------------------
def matches_in_city(star: Star, city: str = "Sydney") -> DataFrame:
    """Fact rows of one city (exact, case-sensitive), with the city name."""
    cities = star["dim_city"].where(F.col("city") == F.lit(city))
    return star["fact_match"].join(cities, "city_id").select(*STAR_COLUMNS["fact_match"], "city")


# 2 -------------------------------------------------------------------------------
def wickets_per_match(star: Star) -> DataFrame:
    """Wicket-flagged deliveries per match that has deliveries (zero is a value)."""
    per_over = (deliveries_without_players(star)
                .groupBy("over_id")
                .agg(F.sum(F.col("wicket_taken").cast("int")).alias("flags")))
    return (per_over.join(over_matches(star), "over_id")
            .groupBy("match_id")
            .agg(F.sum("flags").cast("bigint").alias("TotalWicketsTaken")))


# 3 -------------------------------------------------------------------------------
def players_for_team(star: Star, team: str = "Pakistan") -> DataFrame:
    """Distinct players ever on one team's roster."""
    if "roster_entries" in star:
        return (star["roster_entries"].where(F.col("team_name") == F.lit(team))
                .select("player_name").distinct())
    team_ids = star["dim_team"].where(F.col("team_name") == F.lit(team)).select("team_id")
    ids = (star["match_player_bridge"].join(team_ids, "team_id", "left_semi")
           .select("player_id").distinct())
    return ids.join(star["dim_player"], "player_id").select("player_name")


# 4 -------------------------------------------------------------------------------
def _bowler_dismissals(star: Star, excluded_kinds: list[str]) -> DataFrame:
    """(match_id, player_name) for each dismissal credited to the bowler."""
    wickets = (star["dim_wicket"]
               .where(F.col("kind").isNotNull() & ~F.col("kind").isin(*excluded_kinds))
               .select("delivery_id"))
    deliveries = named_bowler_rows(star, ["delivery_id", "over_id"])
    return (wickets.join(deliveries, "delivery_id")
            .join(over_matches(star), "over_id")
            .select("match_id", "player_name"))


def bowler_wickets(star: Star, start: str = "2020-01-01", end: str = "2020-12-31",
                   once_per_match: bool = False,
                   excluded_kinds: list[str] | None = None) -> DataFrame:
    """Dismissals per bowler in a date range, highest first.

    By default a dismissal counts once per playing day of its match in the range;
    ``once_per_match`` counts it once when any playing day is in the range.
    """
    excluded = NOT_BOWLER_WICKETS if excluded_kinds is None else excluded_kinds
    days = (star["match_date_bridge"]
            .join(star["dim_date"].where(F.col("date").between(F.lit(start).cast("date"),
                                                               F.lit(end).cast("date")))
                  .select("date_id"), "date_id")
            .groupBy("match_id").agg(F.count("*").alias("days")))
    weight = F.lit(1) if once_per_match else F.col("days")
    counted = _bowler_dismissals(star, excluded).join(days, "match_id").withColumn("TotalWicketsTaken", weight)
    counts = sums_by_player(star, counted, [], ["TotalWicketsTaken"])
    return (counts.select("player_name", F.col("TotalWicketsTaken").cast("bigint"))
            .orderBy(F.desc("TotalWicketsTaken"), "player_name"))


# 5 -------------------------------------------------------------------------------
def top_scorers(star: Star) -> DataFrame:
    """The one batter with the most batter runs in each innings; a tie goes to the
    name first in binary order."""
    runs = named_batter_innings_runs(star)
    order = Window.partitionBy("innings_id").orderBy(F.desc("TotalRuns"), "player_name")
    return (runs.withColumn("rn", F.row_number().over(order)).where(F.col("rn") == 1)
            .select("match_id", "innings_id", "batsman_id", "TotalRuns"))


def top_scorers_per_match(star: Star) -> DataFrame:
    """The one batter with the most batter runs in each match, over all its innings."""
    runs = (named_batter_innings_runs(star).groupBy("match_id", "player_name")
            .agg(F.sum("TotalRuns").alias("TotalRuns")))
    order = Window.partitionBy("match_id").orderBy(F.desc("TotalRuns"), "player_name")
    return (runs.withColumn("rn", F.row_number().over(order)).where(F.col("rn") == 1)
            .select("match_id", "player_name", F.col("TotalRuns").cast("bigint").alias("TotalRuns")))


# 6 -------------------------------------------------------------------------------
def bowler_economy(star: Star, exact: bool = False) -> DataFrame:
    """Distinct overs, runs conceded and runs per over for every bowler.

    The default quotient is truncated to an integer; ``exact`` gives a double. Runs are summed by over and
    bowler first, so what is left to count are overs.
    """
    by_over = sums_by_player(star, named_bowler_rows(star, ["over_id", "total_runs"]), ["over_id"], ["total_runs"])
    per_bowler = by_over.groupBy("player_name").agg(F.count("*").alias("TotalOvers"), F.sum("total_runs").alias("TotalRunsConceded"))
    if exact:
        rpo = (F.col("TotalRunsConceded").cast("double") / F.col("TotalOvers")).alias("AverageRPO")
    else:
        rpo = F.expr("TotalRunsConceded div TotalOvers").alias("AverageRPO")
    return (per_bowler
            .select("player_name", F.col("TotalOvers").cast("bigint").alias("TotalOvers"),
                    F.col("TotalRunsConceded").cast("bigint").alias("TotalRunsConceded"), rpo))


# 7 -------------------------------------------------------------------------------
def centuries(star: Star, threshold: int = 100, inclusive: bool = False) -> DataFrame:
    """Batter innings above the threshold (``inclusive`` also keeps it), highest first."""
    runs = named_batter_innings_runs(star)
    keep = F.col("TotalRuns") >= threshold if inclusive else F.col("TotalRuns") > threshold
    return (runs.where(keep)
            .select("match_id", "innings_id", "player_name", "TotalRuns")
            .orderBy(F.desc("TotalRuns"), "match_id", "innings_id", "player_name"))


# 8 -------------------------------------------------------------------------------
def best_win_margins(star: Star) -> DataFrame:
    """Each team's largest win by runs and by wickets; tied matches each give a row."""
    wins = (star["fact_match"]
            .where(F.col("winning_team_id").isNotNull() & F.col("win_type").isin("runs", "wickets")
                   & F.col("win_margin").isNotNull())
            .select("winning_team_id", "win_type", "win_margin", "event_name"))
    best = wins.groupBy("winning_team_id", "win_type").agg(F.max("win_margin").alias("win_margin"))
    teams = star["dim_team"].select(F.col("team_id").alias("winning_team_id"), "team_name")
    return (wins.join(best, ["winning_team_id", "win_type", "win_margin"])
            .join(teams, "winning_team_id")
            .select("team_name", "win_type", "win_margin", "event_name"))


# 9 -------------------------------------------------------------------------------
def event_top_wicket_takers(star: Star) -> DataFrame:
    """Per event name, the bowlers with the most wicket-flagged deliveries; ties kept."""
    events = star["fact_match"].where(F.col("event_name").isNotNull()).select("match_id", "event_name")
    flagged = named_bowler_rows(star, ["over_id", "wicket_taken"]).where(F.col("wicket_taken")).withColumn("wickets_taken", F.lit(1))
    counts = sums_by_player(star, flagged.join(over_matches(star), "over_id").join(events, "match_id"), ["event_name"], ["wickets_taken"])
    best = counts.groupBy("event_name").agg(F.max("wickets_taken").alias("wickets_taken"))
    return (counts.join(best, ["event_name", "wickets_taken"])
            .select("event_name", "player_name", "wickets_taken", F.lit(1).alias("rank")))


# 10 ------------------------------------------------------------------------------
def high_scoring_matches(star: Star, factor: float | str = "1.5", exact: bool = False) -> DataFrame:
    """Matches above ``factor`` times their match type's mean total, by type then runs.

    The default mean is the sum of totals divided by the number of all matches of the
    type, NULL totals included, truncated; the comparison is in exact decimal.
    ``exact`` uses the average of the non-null totals instead.
    """
    fact = star["fact_match"].select("match_id", "match_type", "total_runs", "event_name")
    if exact:
        means = fact.groupBy("match_type").agg(F.avg("total_runs").alias("mean"))
        above = F.col("total_runs") > F.col("mean") * float(factor)
    else:
        means = fact.groupBy("match_type").agg(
            F.expr("sum(total_runs) div count(*)").alias("mean"))
        above = F.col("total_runs") > F.col("mean") * F.lit(Decimal(str(factor)))
    return (fact.join(means, "match_type").where(above)
            .select("match_id", "match_type", "total_runs", "event_name")
            .orderBy("match_type", "total_runs", "match_id"))


# Reference SQL (DuckDB) -----------------------------------------------------------------
# Stated over the staged tables, registered as views under their own names. The chain
# keeps innings whose batting side is a first or second team of some match, as the
# innings dimension does.
CHAIN_SQL = """
teams AS (
  SELECT team1 AS team_name FROM staged_matches WHERE team1 IS NOT NULL
  UNION SELECT team2 FROM staged_matches WHERE team2 IS NOT NULL),
known_innings AS (
  SELECT i.innings_id, i.match_id FROM staged_innings i
  WHERE i.team IN (SELECT team_name FROM teams)
    AND i.match_id IN (SELECT match_id FROM staged_matches)),
over_match AS (
  SELECT o.over_id, k.innings_id, k.match_id FROM staged_overs o JOIN known_innings k USING (innings_id)),
match_totals AS (
  SELECT i.match_id, CAST(sum(d.total_runs) AS BIGINT) AS total_runs
  FROM staged_deliveries d JOIN staged_overs o USING (over_id) JOIN staged_innings i USING (innings_id)
  GROUP BY i.match_id),
facts AS (
  SELECT m.match_id, m.match_type, m.event_name, t.total_runs
  FROM staged_matches m LEFT JOIN match_totals t USING (match_id))
"""

WICKETS_PER_MATCH_SQL = "WITH " + CHAIN_SQL + """
SELECT om.match_id, CAST(sum(CAST(d.wicket_taken AS INTEGER)) AS BIGINT) AS TotalWicketsTaken
FROM staged_deliveries d JOIN over_match om USING (over_id)
GROUP BY om.match_id
"""

PLAYERS_FOR_TEAM_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
roster AS (
  SELECT unnest(from_json(team1_players, '["VARCHAR"]')) AS name FROM staged_matches WHERE team1 = 'Pakistan'
  UNION ALL
  SELECT unnest(from_json(team2_players, '["VARCHAR"]')) FROM staged_matches WHERE team2 = 'Pakistan')
SELECT DISTINCT f.fixed AS player_name FROM roster r JOIN fixed_names f ON f.name = r.name
"""

_BOWLER_DISMISSALS_SQL = """,
""" + CHAIN_SQL + """,
match_days AS (
  SELECT match_id, count(DISTINCT day) AS days FROM (
    SELECT match_id, TRY_CAST(unnest(from_json(match_date, '["VARCHAR"]')) AS DATE) AS day
    FROM staged_matches) d
  WHERE day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
    AND day BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
  GROUP BY match_id),
credited AS (
  SELECT d.bowler, md.days
  FROM wickets w JOIN deliveries d USING (delivery_id)
  JOIN over_match om ON om.over_id = d.over_id
  JOIN match_days md ON md.match_id = om.match_id
  WHERE w.kind NOT IN ('retired hurt', 'run out', 'retired not out'))
"""

BOWLER_WICKETS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + _BOWLER_DISMISSALS_SQL + """
SELECT bowler AS player_name, CAST(sum(days) AS BIGINT) AS TotalWicketsTaken
FROM credited GROUP BY bowler ORDER BY TotalWicketsTaken DESC, player_name
"""

BOWLER_WICKETS_ONCE_PER_MATCH_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + _BOWLER_DISMISSALS_SQL + """
SELECT bowler AS player_name, count(*) AS TotalWicketsTaken
FROM credited GROUP BY bowler ORDER BY TotalWicketsTaken DESC, player_name
"""

TOP_SCORERS_PER_MATCH_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + ",\n" + CHAIN_SQL + """,
runs AS (
  SELECT om.match_id, d.batter AS player_name, CAST(sum(d.batter_runs) AS BIGINT) AS TotalRuns
  FROM deliveries d JOIN over_match om USING (over_id) GROUP BY om.match_id, d.batter),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY TotalRuns DESC, player_name) AS rn FROM runs)
SELECT match_id, player_name, TotalRuns FROM ranked WHERE rn = 1
"""

BOWLER_ECONOMY_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """
SELECT bowler AS player_name, count(DISTINCT over_id) AS TotalOvers,
       CAST(sum(total_runs) AS BIGINT) AS TotalRunsConceded,
       CAST(sum(total_runs) // count(DISTINCT over_id) AS BIGINT) AS AverageRPO
FROM deliveries GROUP BY bowler
"""

BOWLER_ECONOMY_EXACT_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """
SELECT bowler AS player_name, count(DISTINCT over_id) AS TotalOvers,
       CAST(sum(total_runs) AS BIGINT) AS TotalRunsConceded,
       CAST(sum(total_runs) AS DOUBLE) / count(DISTINCT over_id) AS AverageRPO
FROM deliveries GROUP BY bowler
"""

CENTURIES_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + ",\n" + CHAIN_SQL + """
SELECT om.match_id, om.innings_id, d.batter AS player_name, CAST(sum(d.batter_runs) AS BIGINT) AS TotalRuns
FROM deliveries d JOIN over_match om USING (over_id)
GROUP BY om.match_id, om.innings_id, d.batter
HAVING sum(d.batter_runs) > 100
ORDER BY TotalRuns DESC, match_id, innings_id, player_name
"""

BEST_WIN_MARGINS_SQL = "WITH " + CHAIN_SQL + """,
wins AS (
  SELECT winning_team AS team_name, win_type, TRY_CAST(win_margin AS INTEGER) AS win_margin, event_name
  FROM staged_matches
  WHERE winning_team IN (SELECT team_name FROM teams) AND win_type IN ('runs', 'wickets')
    AND TRY_CAST(win_margin AS INTEGER) IS NOT NULL),
best AS (SELECT team_name, win_type, max(win_margin) AS win_margin FROM wins GROUP BY team_name, win_type)
SELECT w.team_name, w.win_type, w.win_margin, w.event_name FROM wins w JOIN best b USING (team_name, win_type, win_margin)
"""

EVENT_TOP_WICKET_TAKERS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + ",\n" + CHAIN_SQL + """,
counts AS (
  SELECT m.event_name, d.bowler AS player_name, count(*) AS wickets_taken
  FROM deliveries d JOIN over_match om USING (over_id) JOIN staged_matches m ON m.match_id = om.match_id
  WHERE d.wicket_taken AND m.event_name IS NOT NULL
  GROUP BY m.event_name, d.bowler),
best AS (SELECT event_name, max(wickets_taken) AS wickets_taken FROM counts GROUP BY event_name)
SELECT c.event_name, c.player_name, c.wickets_taken, CAST(1 AS INTEGER) AS rank
FROM counts c JOIN best b USING (event_name, wickets_taken)
"""

HIGH_SCORING_MATCHES_SQL = "WITH " + CHAIN_SQL + """,
means AS (SELECT match_type, sum(total_runs) // count(*) AS mean FROM facts GROUP BY match_type)
SELECT f.match_id, f.match_type, f.total_runs, f.event_name
FROM facts f JOIN means m USING (match_type)
WHERE f.total_runs > m.mean * 1.5
ORDER BY f.match_type, f.total_runs, f.match_id
"""

HIGH_SCORING_MATCHES_EXACT_SQL = "WITH " + CHAIN_SQL + """,
means AS (SELECT match_type, avg(total_runs) AS mean FROM facts GROUP BY match_type)
SELECT f.match_id, f.match_type, f.total_runs, f.event_name
FROM facts f JOIN means m USING (match_type)
WHERE f.total_runs > m.mean * 1.5
ORDER BY f.match_type, f.total_runs, f.match_id
"""
