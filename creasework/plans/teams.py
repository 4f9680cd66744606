"""Team and match summaries: results, head-to-head records, city scoring profiles,
dismissal mixes and match-total quantiles.

Match-level summaries aggregate the match table directly (one row per match, so a
team in a third of all matches is just a large group that partial aggregation
splits across tasks); delivery-level ones reduce deliveries before joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasework.functions.names import REPAIRED_NAMES_SQL
from creasework.plans.questions import Star


def team_results(matches: DataFrame) -> DataFrame:
    """Played, won, lost and undecided per team and match type; a match counts for
    both of its teams."""
    sides = matches.select("match_type", "winning_team", F.explode(F.array("team1", "team2")).alias("team_name"))
    sides = sides.where(F.col("team_name").isNotNull())
    return sides.groupBy("team_name", "match_type").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("winning_team") == F.col("team_name")).alias("won"),
        F.count_if(F.col("winning_team").isNotNull() & (F.col("winning_team") != F.col("team_name")))
        .alias("lost"),
        F.count_if(F.col("winning_team").isNull()).alias("undecided"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Results of every pair of teams that met, per match type; the pair is ordered
    in binary order."""
    pairs = matches.select(F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b"),
                           "match_type", "winning_team")
    return pairs.groupBy("team_a", "team_b", "match_type").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("winning_team") == F.col("team_a")).alias("wins_a"),
        F.count_if(F.col("winning_team") == F.col("team_b")).alias("wins_b"),
        F.count_if(F.col("winning_team").isNull()).alias("undecided"))


def city_scoring_profile(star: Star) -> DataFrame:
    """Matches with a total, mean and highest total per city and match type."""
    cities = star["dim_city"]
    return (star["fact_match"].where(F.col("total_runs").isNotNull())
            .join(cities, "city_id", "left")
            .groupBy("city", "match_type")
            .agg(F.count("*").alias("matches"), F.avg("total_runs").alias("mean_runs"),
                 F.max("total_runs").alias("max_runs")))


def dismissal_kinds_by_match_type(staging: dict[str, DataFrame]) -> DataFrame:
    """Dismissals per match type and kind, with their share of the type's dismissals.

    Wickets are joined to their match one level at a time; the type totals are a
    second aggregate over the already small per-kind counts.
    """
    wickets = (staging["staged_wickets"].select("delivery_id", "kind")
               .join(staging["staged_deliveries"].select("delivery_id", "over_id"), "delivery_id")
               .join(staging["staged_overs"].select("over_id", "innings_id"), "over_id")
               .join(staging["staged_innings"].select("innings_id", "match_id"), "innings_id")
               .join(staging["staged_matches"].select("match_id", "match_type"), "match_id"))
    counts = wickets.groupBy("match_type", "kind").agg(F.count("*").alias("wickets"))
    per_type = Window.partitionBy("match_type")
    return counts.withColumn("share", F.col("wickets") / F.sum("wickets").over(per_type))


def approx_match_total_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of match totals per match type, from
    mergeable quantile sketches; the rank error is at most 1/accuracy of n."""
    pct = F.percentile_approx("total_runs", [0.5, 0.9, 0.99], accuracy)
    return (star["fact_match"].where(F.col("total_runs").isNotNull())
            .groupBy("match_type")
            .agg(F.count("*").alias("n"), pct.alias("q"))
            .select("match_type", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


#: Net run rates closer than this are equal.
SAME_RATE = 1e-9


def event_standings(staging: dict[str, DataFrame]) -> DataFrame:
    """The table of every event, year and match type: results, points, net run rate and position of each team.

    A file staged twice counts once, by its smallest match id. Runs and overs are summed by innings before they meet a team, so
    an event with a fifth of all matches is no larger than its number of teams times its matches.
    """
    loads = staging["staged_matches"].groupBy("source_filename").agg(F.min("match_id").alias("match_id"))
    matches = (staging["staged_matches"].where(F.col("event_name").isNotNull()).join(loads.select("match_id"), "match_id", "left_semi")
               .select("match_id", "event_name", F.year(F.try_to_date(F.get("match_date", 0), "yyyy-MM-dd")).alias("year"), "match_type", "winning_team",
                       F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team_name")))
    by_over = staging["staged_deliveries"].groupBy("over_id").agg(F.sum("total_runs").alias("runs"))
    by_innings = (by_over.join(staging["staged_overs"].select("over_id", "innings_id"), "over_id")
                  .groupBy("innings_id").agg(F.sum("runs").alias("runs"), F.count("*").alias("overs")))
    scores = by_innings.join(staging["staged_innings"].select("innings_id", "match_id", "team"), "innings_id")
    # Sums by match and side; each team finds its own side and all others there.
    sides = scores.groupBy("match_id", "team").agg(F.sum("runs").alias("runs"), F.sum("overs").alias("overs"))
    per_match = sides.groupBy("match_id").agg(F.collect_list(F.struct("team", "runs", "overs")).alias("sides"))

    def total(field: str, own: bool) -> Column:
        mine = lambda s: (s["team"] == F.col("team_name")) if own else (s["team"] != F.col("team_name"))
        return F.aggregate(F.filter(F.coalesce("sides", F.array()), mine), F.lit(0).cast("bigint"), lambda n, s: n + s[field])

    won = F.col("winning_team") == F.col("team_name")
    table = (matches.join(per_match, "match_id", "left").groupBy("event_name", "year", "match_type", "team_name")
             .agg(F.count("*").alias("played"), F.count_if(won).alias("won"), F.count_if(~won).alias("lost"),
                  F.count_if(F.col("winning_team").isNull()).alias("undecided"),
                  *[F.sum(total(field, own)).alias(f"{field}_{own}") for field in ("runs", "overs") for own in (True, False)])
             .withColumns({"points": 2 * F.col("won") + F.col("undecided"),
                           "net_run_rate": F.try_divide("runs_True", "overs_True") - F.try_divide("runs_False", "overs_False")}))
    order = Window.partitionBy("event_name", "year", "match_type").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"))
    rate, before = F.col("net_run_rate"), F.lag("net_run_rate").over(order)
    same = (F.lag("points").over(order) == F.col("points")) & F.coalesce(F.abs(rate - before) <= SAME_RATE, rate.isNull() & before.isNull())
    turns = table.withColumns({"turn": F.row_number().over(order), "same": F.coalesce(same, F.lit(False))})
    position = F.max(F.when(~F.col("same"), F.col("turn"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return turns.select("event_name", "year", "match_type", "team_name", "played", "won", "lost", "undecided", "points", "net_run_rate", position.alias("position"))


def find_namesakes(matches: DataFrame) -> DataFrame:
    """Names that two or more teams listed for one day, so that different people must share them. Takes repaired rosters.

    A day's teams under one name are few, so they are kept as a set from the first aggregate on.
    """
    def side(players: str, team: str) -> Column:
        return F.transform(F.coalesce(players, F.array()), lambda n: F.struct(n.alias("player_name"), F.col(team).alias("team")))

    sides = F.concat(side("team1_players", "team1"), side("team2_players", "team2"))
    listed = (matches.select(F.explode(F.transform("match_date", lambda d: F.try_to_date(d, "yyyy-MM-dd"))).alias("day"), sides.alias("sides"))
              .select("day", F.inline("sides")).where("day is not null and player_name is not null"))
    clashes = listed.groupBy("player_name", "day").agg(F.collect_set("team").alias("teams")).where(F.size("teams") > 1)
    return (clashes.groupBy("player_name")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("teams")))).alias("teams"), F.count("*").alias("clash_days"), F.min("day").alias("first_clash")))


# Reference SQL (DuckDB), over the staged tables registered under their own names.
TEAM_RESULTS_SQL = """
WITH sides AS (
  SELECT team1 AS team_name, match_type, winning_team FROM staged_matches
  UNION ALL SELECT team2, match_type, winning_team FROM staged_matches)
SELECT team_name, match_type, count(*) AS played,
       count(*) FILTER (WHERE winning_team = team_name) AS won,
       count(*) FILTER (WHERE winning_team IS NOT NULL AND winning_team <> team_name) AS lost,
       count(*) FILTER (WHERE winning_team IS NULL) AS undecided
FROM sides WHERE team_name IS NOT NULL GROUP BY team_name, match_type
"""

HEAD_TO_HEAD_SQL = """
WITH pairs AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, match_type, winning_team
  FROM staged_matches)
SELECT team_a, team_b, match_type, count(*) AS matches,
       count(*) FILTER (WHERE winning_team = team_a) AS wins_a,
       count(*) FILTER (WHERE winning_team = team_b) AS wins_b,
       count(*) FILTER (WHERE winning_team IS NULL) AS undecided
FROM pairs GROUP BY team_a, team_b, match_type
"""

CITY_SCORING_PROFILE_SQL = """
WITH totals AS (
  SELECT i.match_id, CAST(sum(d.total_runs) AS BIGINT) AS total_runs
  FROM staged_deliveries d JOIN staged_overs o USING (over_id) JOIN staged_innings i USING (innings_id)
  GROUP BY i.match_id)
SELECT m.city, m.match_type, count(*) AS matches, avg(t.total_runs) AS mean_runs, max(t.total_runs) AS max_runs
FROM staged_matches m JOIN totals t USING (match_id)
WHERE t.total_runs IS NOT NULL
GROUP BY m.city, m.match_type
"""

DISMISSAL_KINDS_BY_MATCH_TYPE_SQL = """
WITH counts AS (
  SELECT m.match_type, w.kind, count(*) AS wickets
  FROM staged_wickets w JOIN staged_deliveries d USING (delivery_id) JOIN staged_overs o USING (over_id)
  JOIN staged_innings i USING (innings_id) JOIN staged_matches m USING (match_id)
  GROUP BY m.match_type, w.kind)
SELECT match_type, kind, wickets, wickets / sum(wickets) OVER (PARTITION BY match_type) AS share FROM counts
"""

EVENT_STANDINGS_SQL = """
WITH once AS (
  SELECT * FROM staged_matches m
  WHERE event_name IS NOT NULL AND match_id = (SELECT min(match_id) FROM staged_matches o WHERE o.source_filename = m.source_filename)),
sides AS (
  SELECT match_id, event_name, CAST(year(TRY_CAST(from_json(match_date, '["VARCHAR"]')[1] AS DATE)) AS INTEGER) AS year, match_type, winning_team, team1 AS team FROM once
  UNION
  SELECT match_id, event_name, CAST(year(TRY_CAST(from_json(match_date, '["VARCHAR"]')[1] AS DATE)) AS INTEGER), match_type, winning_team, team2 FROM once),
results AS (
  SELECT event_name, year, match_type, team, count(*) AS played, count(*) FILTER (WHERE winning_team = team) AS won,
         count(*) FILTER (WHERE winning_team <> team) AS lost, count(*) FILTER (WHERE winning_team IS NULL) AS undecided
  FROM sides GROUP BY event_name, year, match_type, team),
rates AS (
  SELECT s.event_name, s.year, s.match_type, s.team,
         CAST(sum(d.total_runs) FILTER (WHERE i.team = s.team) AS DOUBLE) / count(DISTINCT d.over_id) FILTER (WHERE i.team = s.team)
         - CAST(sum(d.total_runs) FILTER (WHERE i.team <> s.team) AS DOUBLE) / count(DISTINCT d.over_id) FILTER (WHERE i.team <> s.team) AS rate
  FROM sides s JOIN staged_innings i USING (match_id) JOIN staged_overs o USING (innings_id) JOIN staged_deliveries d USING (over_id)
  GROUP BY s.event_name, s.year, s.match_type, s.team),
standing AS (
  SELECT r.*, 2 * won + undecided AS points, rate
  FROM results r LEFT JOIN rates t ON t.event_name = r.event_name AND t.year = r.year AND t.match_type = r.match_type AND t.team = r.team)
SELECT event_name, year, match_type, team AS team_name, played, won, lost, undecided, points, rate AS net_run_rate,
       CAST(1 + (SELECT count(*) FROM standing b WHERE b.event_name = a.event_name AND b.year = a.year AND b.match_type = a.match_type
                 AND (b.points > a.points OR b.points = a.points AND (b.rate > a.rate + 1e-9 OR b.rate IS NOT NULL AND a.rate IS NULL))) AS INTEGER) AS position
FROM standing a
"""

FIND_NAMESAKES_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
listed AS (
  SELECT match_date, team1 AS team, unnest(from_json(team1_players, '["VARCHAR"]')) AS name FROM staged_matches
  UNION ALL
  SELECT match_date, team2, unnest(from_json(team2_players, '["VARCHAR"]')) FROM staged_matches),
days AS (
  SELECT DISTINCT f.fixed AS player_name, l.team, TRY_CAST(l.day AS DATE) AS day
  FROM (SELECT team, name, unnest(from_json(match_date, '["VARCHAR"]')) AS day FROM listed) l JOIN fixed_names f ON f.name = l.name),
clashes AS (SELECT player_name, day FROM days GROUP BY player_name, day HAVING count(*) > 1)
SELECT player_name, list(DISTINCT team ORDER BY team) AS teams, count(DISTINCT day) AS clash_days, min(day) AS first_clash
FROM days JOIN clashes USING (player_name, day) GROUP BY player_name
"""
