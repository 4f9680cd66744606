"""Players against each other and over time: matchups, record partnerships, and figures match by match.

Deliveries are summed under the names as staged before they are repaired, so only few names are; no window spans all rows of
a player or match type, since either may hold a large share of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasework.functions.names import REPAIRED_NAMES_SQL, Rules, repair, repair_array
from creasework.plans.careers import NUMBERED_PARTNERSHIPS_SQL, partnerships
from creasework.schemas import NOT_BOWLER_WICKETS, NOT_OUT_KINDS

#: A player's figures in one match.
FIGURES = ["runs", "balls", "outs", "balls_bowled", "runs_conceded", "wickets"]


def _dismissed(excluded: list[str]) -> Column:
    return F.col("kind").isNotNull() & ~F.col("kind").isin(*excluded)


def batter_bowler_matchups(staging: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """Balls, runs, fours, sixes, outs and strike rate of every batter against every bowler faced. ``staging`` is unrepaired."""
    deliveries = staging["staged_deliveries"]
    faced = deliveries.groupBy("batter", "bowler").agg(
        F.count("*").alias("balls"), F.sum("batter_runs").alias("runs"), F.count_if(F.col("batter_runs") == 4).alias("fours"),
        F.count_if(F.col("batter_runs") == 6).alias("sixes"))
    outs = (staging["staged_wickets"].where(_dismissed(NOT_BOWLER_WICKETS)).select("delivery_id", "player_out")
            .join(deliveries.select("delivery_id", "batter", "bowler"), "delivery_id")
            .groupBy("batter", "bowler", "player_out").agg(F.count("*").alias("outs"))
            .where(repair("player_out", rules) == repair("batter", rules)).drop("player_out"))
    counts = ["balls", "runs", "fours", "sixes", "outs"]
    pairs = (faced.unionByName(outs, allowMissingColumns=True)
             .groupBy(repair("batter", rules).alias("batter"), repair("bowler", rules).alias("bowler"))
             .agg(*[F.sum(c).alias(c) for c in counts]))
    return pairs.withColumns({"outs": F.coalesce("outs", F.lit(0).cast("bigint")), "strike_rate": F.lit(100.0) * F.col("runs") / F.col("balls")})


def partnership_records(staging: dict[str, DataFrame]) -> DataFrame:
    """The highest partnerships for each match type and wicket number, ties kept.

    The wicket number is one more than the dismissals before the partnership began.
    """
    found = partnerships(staging, staging["staged_wickets"].where(_dismissed(NOT_OUT_KINDS)))
    before = Window.partitionBy("innings_id").orderBy("partnership_number").rowsBetween(Window.unboundedPreceding, -1)
    innings = (staging["staged_innings"].select("innings_id", "match_id")
               .join(staging["staged_matches"].select("match_id", "match_type"), "match_id").drop("match_id"))
    placed = found.withColumn("wicket_number", (1 + F.coalesce(F.sum("outs").over(before), F.lit(0))).cast("int")).join(innings, "innings_id")
    # A third of all partnerships may share a type and number: each task first keeps its own highest ones.
    rank = F.rank().over(Window.partitionBy("match_type", "wicket_number").orderBy(F.desc("runs")))
    return (placed.withColumn("rank", rank).where("rank = 1")
            .select("match_type", "wicket_number", "innings_id", "partnership_number", "batter_1", "batter_2", "runs", "balls"))


def first_loads(matches: DataFrame) -> DataFrame:
    """One staged match for each source file: the one with the smallest id."""
    return matches.groupBy("source_filename").agg(F.min_by(F.struct(*matches.columns), "match_id").alias("m")).select("m.*")


def _figures_by_match(staging: dict[str, DataFrame], matches: DataFrame, rules: Rules) -> DataFrame:
    """The figures of every name on a match's rosters, deliveries or dismissals."""
    def entry(name: str, **figures: Column) -> Column:
        return F.struct(F.col(name).alias("name"), *[figures.get(f, F.lit(0)).cast("bigint").alias(f) for f in FIGURES])

    deliveries = staging["staged_deliveries"]
    overs = (staging["staged_overs"].select("over_id", "innings_id").join(staging["staged_innings"].select("innings_id", "match_id"), "innings_id")
             .join(matches.select("match_id"), "match_id").select("over_id", "match_id"))
    # Deliveries meet their match first: three players together are then one row for a match, not for every over.
    by_match = deliveries.join(overs, "over_id").groupBy("match_id", "batter", "bowler", "non_striker").agg(
        F.count("*").alias("n"), F.sum("batter_runs").alias("scored"), F.sum("total_runs").alias("conceded"))
    played = by_match.select("match_id", F.inline(F.array(
        entry("batter", runs=F.col("scored"), balls=F.col("n")), entry("bowler", balls_bowled=F.col("n"), runs_conceded=F.col("conceded")), entry("non_striker"))))
    dismissed = (staging["staged_wickets"].select("delivery_id", "player_out", "kind")
                 .join(deliveries.select("delivery_id", "over_id", "bowler"), "delivery_id").join(overs, "over_id")
                 .select("match_id", F.inline(F.array(entry("player_out", outs=_dismissed(NOT_OUT_KINDS).cast("int")),
                                                     entry("bowler", wickets=_dismissed(NOT_BOWLER_WICKETS).cast("int"))))))
    sums = [F.sum(f).alias(f) for f in FIGURES]
    names = F.concat(*[F.coalesce(repair_array(c, rules), F.array()) for c in ("team1_players", "team2_players")])
    listed = matches.select("match_id", F.explode(names).alias("player_name"), *[F.lit(0).cast("bigint").alias(f) for f in FIGURES])
    spelled = played.unionByName(dismissed).groupBy("match_id", "name").agg(*sums).withColumn("player_name", repair("name", rules)).drop("name")
    return listed.unionByName(spelled).where(F.col("player_name").isNotNull()).groupBy("match_id", "player_name").agg(*sums)


def player_match_history(staging: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """Each player's figures in each match, beside their sums over the matches of that type that had ended before its first day.

    ``staging`` is unrepaired; a file staged twice counts once. Earlier figures are summed by day first, so that a running total
    spans a player's playing days and not all rows. Matches without a date have no earlier ones and are earlier than none.
    """
    days = F.transform("match_date", lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    matches = first_loads(staging["staged_matches"].select("source_filename", "match_id", "match_type", "match_date", "team1_players", "team2_players"))
    dated = matches.select("match_id", "match_type", F.array_min(days).alias("start_date"), F.array_max(days).alias("end_date"))
    figures = _figures_by_match(staging, matches, rules).join(dated, "match_id")
    of_player = ["player_name", "match_type"]
    prior = ["prior_matches", *[f"prior_{f}" for f in FIGURES]]
    ended = figures.select(*of_player, F.unix_date("end_date").alias("day"), F.lit(1).cast("bigint").alias("prior_matches"),
                           *[F.col(f).alias(f"prior_{f}") for f in FIGURES])
    started = figures.select(*of_player, F.unix_date("start_date").alias("day"), *[F.lit(0).cast("bigint").alias(p) for p in prior])
    by_day = ended.unionByName(started).where(F.col("day").isNotNull()).groupBy(*of_player, "day").agg(*[F.sum(p).alias(p) for p in prior])
    before = Window.partitionBy(*of_player).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = by_day.select(*of_player, F.date_from_unix_date("day").alias("start_date"), *[F.sum(p).over(before).alias(p) for p in prior])
    return (figures.join(known, [*of_player, "start_date"], "left")
            .select("match_id", "player_name", "match_type", "start_date", *FIGURES, *[F.coalesce(p, F.lit(0).cast("bigint")).alias(p) for p in prior]))


# Reference SQL (DuckDB), over the staged tables registered under their own names.
BATTER_BOWLER_MATCHUPS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
outs AS (
  SELECT d.batter, d.bowler, count(*) AS outs FROM wickets w JOIN deliveries d USING (delivery_id)
  WHERE w.player_out = d.batter AND w.kind NOT IN ('retired hurt', 'run out', 'retired not out') GROUP BY d.batter, d.bowler),
faced AS (
  SELECT batter, bowler, count(*) AS balls, CAST(sum(batter_runs) AS BIGINT) AS runs,
         count(*) FILTER (WHERE batter_runs = 4) AS fours, count(*) FILTER (WHERE batter_runs = 6) AS sixes
  FROM deliveries GROUP BY batter, bowler)
SELECT batter, bowler, balls, runs, fours, sixes, coalesce(outs, 0) AS outs, 100.0 * runs / balls AS strike_rate
FROM faced LEFT JOIN outs USING (batter, bowler)
"""

PARTNERSHIP_RECORDS_SQL = NUMBERED_PARTNERSHIPS_SQL + """,
outs AS (
  SELECT delivery_id, count(*) AS n FROM staged_wickets WHERE kind NOT IN ('retired hurt', 'retired not out') GROUP BY delivery_id),
counted AS (
  SELECT p.*, coalesce(sum(coalesce(o.n, 0)) OVER (PARTITION BY innings_id ORDER BY over_number, over_id, delivery_number, delivery_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS down
  FROM numbered p LEFT JOIN outs o USING (delivery_id)),
partnerships AS (
  SELECT m.match_type, CAST(1 + min(c.down) AS INTEGER) AS wicket_number, c.innings_id, c.partnership_number, any_value(c.batter_1) AS batter_1,
         any_value(c.batter_2) AS batter_2, CAST(sum(c.total_runs) AS BIGINT) AS runs, count(*) AS balls
  FROM counted c JOIN staged_innings i USING (innings_id) JOIN staged_matches m USING (match_id)
  GROUP BY m.match_type, c.innings_id, c.partnership_number)
SELECT * FROM partnerships p
WHERE runs = (SELECT max(runs) FROM partnerships q WHERE q.match_type = p.match_type AND q.wicket_number = p.wicket_number)
"""

PLAYER_MATCH_HISTORY_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
kept AS (
  SELECT match_id, match_type, team1_players, team2_players, from_json(match_date, '["VARCHAR"]') AS days
  FROM staged_matches WHERE match_id IN (SELECT min(match_id) FROM staged_matches GROUP BY source_filename)),
dated AS (
  SELECT match_id, any_value(match_type) AS match_type, min(TRY_CAST(day AS DATE)) AS start_date, max(TRY_CAST(day AS DATE)) AS end_date
  FROM (SELECT match_id, match_type, unnest(days) AS day FROM kept) x GROUP BY match_id),
balls AS (
  SELECT k.match_id, d.* FROM deliveries d JOIN staged_overs USING (over_id) JOIN staged_innings i USING (innings_id) JOIN kept k ON k.match_id = i.match_id),
entries AS (
  SELECT match_id, f.fixed AS player_name, 0 AS runs, 0 AS balls, 0 AS outs, 0 AS balls_bowled, 0 AS runs_conceded, 0 AS wickets
  FROM (SELECT match_id, unnest(from_json(team1_players, '["VARCHAR"]')) AS name FROM kept
        UNION ALL SELECT match_id, unnest(from_json(team2_players, '["VARCHAR"]')) FROM kept) r JOIN fixed_names f USING (name)
  UNION ALL SELECT match_id, batter, batter_runs, 1, 0, 0, 0, 0 FROM balls
  UNION ALL SELECT match_id, non_striker, 0, 0, 0, 0, 0, 0 FROM balls
  UNION ALL SELECT match_id, bowler, 0, 0, 0, 1, total_runs, 0 FROM balls
  UNION ALL SELECT match_id, player_out, 0, 0, CAST(kind NOT IN ('retired hurt', 'retired not out') AS INTEGER), 0, 0, 0 FROM wickets JOIN balls USING (delivery_id)
  UNION ALL SELECT match_id, bowler, 0, 0, 0, 0, 0, 1 FROM wickets JOIN balls USING (delivery_id)
            WHERE kind NOT IN ('retired hurt', 'run out', 'retired not out')),
figures AS (
  SELECT match_id, player_name, match_type, start_date, end_date, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls) AS BIGINT) AS balls,
         CAST(sum(outs) AS BIGINT) AS outs, CAST(sum(balls_bowled) AS BIGINT) AS balls_bowled, CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded,
         CAST(sum(wickets) AS BIGINT) AS wickets
  FROM entries JOIN dated USING (match_id) GROUP BY match_id, player_name, match_type, start_date, end_date)
SELECT f.match_id, f.player_name, f.match_type, f.start_date, f.runs, f.balls, f.outs, f.balls_bowled, f.runs_conceded, f.wickets,
       count(p.match_id) AS prior_matches, CAST(coalesce(sum(p.runs), 0) AS BIGINT), CAST(coalesce(sum(p.balls), 0) AS BIGINT),
       CAST(coalesce(sum(p.outs), 0) AS BIGINT), CAST(coalesce(sum(p.balls_bowled), 0) AS BIGINT),
       CAST(coalesce(sum(p.runs_conceded), 0) AS BIGINT), CAST(coalesce(sum(p.wickets), 0) AS BIGINT)
FROM figures f LEFT JOIN figures p ON p.player_name = f.player_name AND p.match_type = f.match_type AND p.end_date < f.start_date
GROUP BY ALL
"""
