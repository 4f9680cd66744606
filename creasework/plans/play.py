"""The course of play: the state after every delivery, runs still to come, and bowling spells.

Deliveries meet their innings and match through their over and are then put in order once, by match. All running totals are
windows over that one order, so the delivery table is shuffled once; no window spans more than a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasework.functions.names import REPAIRED_NAMES_SQL, Rules, repair
from creasework.schemas import NOT_BOWLER_WICKETS, NOT_OUT_KINDS

#: A bowler may bowl every other over; a wider gap starts a new spell.
SPELL_GAP = 2


def _dismissals(staging: dict[str, DataFrame], excluded: list[str], name: str) -> DataFrame:
    """Dismissals on each delivery that has any, except of some kinds."""
    return (staging["staged_wickets"].where(F.col("kind").isNotNull() & ~F.col("kind").isin(*excluded))
            .groupBy("delivery_id").agg(F.count("*").alias(name)))


def ball_by_ball(staging: dict[str, DataFrame]) -> DataFrame:
    """Every delivery with its match, teams and players, and the innings' score, wickets and the batting team's lead after it.

    An innings by neither listed team has no bowling team. Its runs count against both teams' leads, and theirs against its own.
    """
    matches = staging["staged_matches"].select(
        "match_id", F.try_to_date(F.get("match_date", 0), "yyyy-MM-dd").alias("start_date"), "match_type", "city", "event_name", "team1", "team2")
    innings = (staging["staged_innings"].select("innings_id", "match_id", "innings_number", F.col("team").alias("batting_team")).join(matches, "match_id")
               .withColumn("bowling_team", F.when(F.col("batting_team") == F.col("team1"), F.col("team2")).when(F.col("batting_team") == F.col("team2"), F.col("team1")))
               .drop("team1", "team2"))
    overs = staging["staged_overs"].select("over_id", "innings_id", "over_number").join(innings, "innings_id")
    rows = (staging["staged_deliveries"].drop("load_timestamp", "extras", "wicket_taken")
            .join(_dismissals(staging, NOT_OUT_KINDS, "outs"), "delivery_id", "left").join(overs, "over_id"))
    # The first two windows share one sort.
    deliveries = ["over_number", "over_id", "delivery_number", "delivery_id"]
    within_innings = Window.partitionBy("match_id", "innings_number", "innings_id").orderBy(*deliveries).rowsBetween(Window.unboundedPreceding, 0)
    order = ["innings_number", "innings_id", *deliveries]
    within_match = Window.partitionBy("match_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    of_team = Window.partitionBy("match_id", "batting_team").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "delivery_id", "match_id", "start_date", "match_type", "city", "event_name", "innings_id", "innings_number", "batting_team", "bowling_team", "over_number",
        F.row_number().over(Window.partitionBy("match_id", "innings_number", "innings_id").orderBy(*deliveries)).alias("ball_number"),
        "batter", "bowler", "non_striker", "total_runs", "batter_runs",
        F.sum("total_runs").over(within_innings).alias("score"), F.coalesce(F.sum("outs").over(within_innings), F.lit(0)).alias("wickets"),
        (2 * F.sum("total_runs").over(of_team) - F.sum("total_runs").over(within_match)).alias("lead"))


def expected_runs_remaining(staging: dict[str, DataFrame]) -> DataFrame:
    """Mean runs from a delivery to the end of its innings, by match type, innings number, over and wickets down before it."""
    innings = (staging["staged_innings"].select("innings_id", "match_id", "innings_number")
               .join(staging["staged_matches"].select("match_id", "match_type"), "match_id"))
    rows = (staging["staged_deliveries"].select("delivery_id", "over_id", "delivery_number", "total_runs")
            .join(_dismissals(staging, NOT_OUT_KINDS, "outs"), "delivery_id", "left")
            .join(staging["staged_overs"].select("over_id", "innings_id", "over_number"), "over_id"))
    order = Window.partitionBy("innings_id").orderBy("over_number", "over_id", "delivery_number", "delivery_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    states = rows.select(
        "innings_id", "over_number", F.coalesce(F.sum("outs").over(before), F.lit(0)).cast("int").alias("wickets_down"),
        (F.sum("total_runs").over(Window.partitionBy("innings_id")) - F.coalesce(F.sum("total_runs").over(before), F.lit(0))).alias("remaining"))
    # Innings have few states, so they are summed up before they meet their match.
    per_innings = states.groupBy("innings_id", "over_number", "wickets_down").agg(F.count("*").alias("deliveries"), F.sum("remaining").alias("remaining"))
    return (per_innings.join(innings, "innings_id").groupBy("match_type", "innings_number", "over_number", "wickets_down")
            .agg(F.sum("deliveries").alias("deliveries"), (F.sum("remaining") / F.sum("deliveries")).alias("avg_remaining")))


def bowler_spells(staging: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """Each bowler's successive overs within an innings, with balls, runs and wickets. ``staging`` is unrepaired: names
    are repaired once deliveries are summed by over."""
    credited = _dismissals(staging, NOT_BOWLER_WICKETS, "outs")
    by_over = (staging["staged_deliveries"].select("delivery_id", "over_id", "bowler", "total_runs").join(credited, "delivery_id", "left")
               .groupBy("over_id", "bowler").agg(F.count("*").alias("balls"), F.sum("total_runs").alias("runs"), F.sum("outs").alias("outs")))
    by_over = (by_over.groupBy("over_id", repair("bowler", rules).alias("player_name"))
               .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"), F.coalesce(F.sum("outs"), F.lit(0)).alias("outs"))
               .join(staging["staged_overs"].select("over_id", "innings_id", "over_number"), "over_id"))
    order = Window.partitionBy("innings_id", "player_name").orderBy("over_number", "over_id")
    gap = F.col("over_number") - F.lag("over_number").over(order)
    starts = by_over.withColumn("starts", F.when(gap <= SPELL_GAP, 0).otherwise(1))
    return (starts.withColumn("spell_number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .groupBy("innings_id", "player_name", "spell_number")
            .agg(F.min("over_number").alias("first_over"), F.max("over_number").alias("last_over"), F.count("*").alias("overs"),
                 F.sum("balls").alias("balls"), F.sum("runs").alias("runs_conceded"), F.sum("outs").alias("wickets")))


# Reference SQL (DuckDB), over the staged tables registered under their own names.
BALL_BY_BALL_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
outs AS (
  SELECT delivery_id, count(*) AS n FROM staged_wickets WHERE kind NOT IN ('retired hurt', 'retired not out') GROUP BY delivery_id),
played AS (
  SELECT d.*, o.over_number, i.innings_id, i.innings_number, i.team, m.match_id, m.match_type, m.city, m.event_name, m.team1, m.team2,
         TRY_CAST(from_json(m.match_date, '["VARCHAR"]')[1] AS DATE) AS start_date, coalesce(w.n, 0) AS outs,
         row_number() OVER (PARTITION BY m.match_id ORDER BY i.innings_number, i.innings_id, o.over_number, o.over_id, d.delivery_number, d.delivery_id) AS turn
  FROM deliveries d JOIN staged_overs o USING (over_id) JOIN staged_innings i USING (innings_id) JOIN staged_matches m USING (match_id)
  LEFT JOIN outs w ON w.delivery_id = d.delivery_id)
SELECT delivery_id, match_id, start_date, match_type, city, event_name, innings_id, innings_number, team AS batting_team,
       CASE WHEN team = team1 THEN team2 WHEN team = team2 THEN team1 END AS bowling_team, over_number,
       CAST(count(*) OVER w AS INTEGER) AS ball_number, batter, bowler, non_striker, total_runs, batter_runs,
       CAST(sum(total_runs) OVER w AS BIGINT) AS score, CAST(sum(outs) OVER w AS BIGINT) AS wickets,
       CAST((SELECT sum(CASE WHEN q.team = p.team THEN q.total_runs ELSE -q.total_runs END)
             FROM played q WHERE q.match_id = p.match_id AND q.turn <= p.turn) AS BIGINT) AS lead
FROM played p WINDOW w AS (PARTITION BY innings_id ORDER BY turn)
"""

EXPECTED_RUNS_REMAINING_SQL = """
WITH outs AS (
  SELECT delivery_id, count(*) AS n FROM staged_wickets WHERE kind NOT IN ('retired hurt', 'retired not out') GROUP BY delivery_id),
states AS (
  SELECT i.match_id, i.innings_number, o.over_number,
         CAST(coalesce(sum(coalesce(w.n, 0)) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS wickets_down,
         sum(d.total_runs) OVER (run ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining
  FROM staged_deliveries d JOIN staged_overs o USING (over_id) JOIN staged_innings i USING (innings_id) LEFT JOIN outs w USING (delivery_id)
  WINDOW run AS (PARTITION BY i.innings_id ORDER BY o.over_number, o.over_id, d.delivery_number, d.delivery_id))
SELECT m.match_type, s.innings_number, s.over_number, s.wickets_down, count(*) AS deliveries, avg(s.remaining) AS avg_remaining
FROM states s JOIN staged_matches m USING (match_id)
GROUP BY m.match_type, s.innings_number, s.over_number, s.wickets_down
"""

BOWLER_SPELLS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
outs AS (
  SELECT delivery_id, count(*) AS n FROM staged_wickets
  WHERE kind NOT IN ('retired hurt', 'run out', 'retired not out') GROUP BY delivery_id),
bowled AS (
  SELECT o.innings_id, o.over_id, o.over_number, d.bowler, count(*) AS balls, sum(d.total_runs) AS runs, sum(coalesce(w.n, 0)) AS outs
  FROM deliveries d JOIN staged_overs o USING (over_id) LEFT JOIN outs w USING (delivery_id)
  GROUP BY o.innings_id, o.over_id, o.over_number, d.bowler),
flagged AS (
  SELECT *, CASE WHEN over_number - lag(over_number) OVER w <= 2 THEN 0 ELSE 1 END AS starts
  FROM bowled WINDOW w AS (PARTITION BY innings_id, bowler ORDER BY over_number, over_id)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY innings_id, bowler ORDER BY over_number, over_id) AS INTEGER) AS spell FROM flagged)
SELECT innings_id, bowler AS player_name, spell AS spell_number, min(over_number) AS first_over, max(over_number) AS last_over,
       count(*) AS overs, CAST(sum(balls) AS BIGINT) AS balls, CAST(sum(runs) AS BIGINT) AS runs_conceded, CAST(sum(outs) AS BIGINT) AS wickets
FROM numbered GROUP BY innings_id, bowler, spell
"""
