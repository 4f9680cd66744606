"""Player records: careers, scorecards, partnerships, progressions and leaders.

Same plan rules as the ten questions: reduce deliveries on their own keys first,
name players only once few rows are left, and bound every window by an innings or
by rows already aggregated per player, never by a raw hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creasework.functions.names import REPAIRED_NAMES_SQL, name_key
from creasework.operators import star as star_ops
from creasework.operators.star import deliveries_without_players
from creasework.plans.questions import (CHAIN_SQL, Star, deliveries_with_names, named_batter_innings_runs,
                                       over_matches, player_names, repaired_name, sums_by_player)
from creasework.schemas import NOT_BOWLER_WICKETS, NOT_OUT_KINDS


def dismissals_with_names(star: Star) -> DataFrame:
    """Dismissal rows (wicket_id, delivery_id, kind) with the dismissed player's name, to be repaired after grouping."""
    if "spelled_wickets" in star:
        return star["spelled_wickets"].select("wicket_id", "delivery_id", "kind", F.col("player_out").alias("player_name"))
    return star["dim_wicket"].join(player_names(star, "batsman_out_id"), "batsman_out_id").drop("batsman_out_id")


def batter_career_stats(star: Star) -> DataFrame:
    """Innings, runs, balls, outs, highest score, fifties, hundreds, average and
    strike rate of every player who faced a delivery."""
    faced = (deliveries_with_names(star).select("over_id", F.col("batter").alias("player_name"), F.col("batter_runs").alias("runs"), F.lit(1).alias("balls"))
             .join(over_matches(star), "over_id"))
    per_innings = sums_by_player(star, faced, ["innings_id"], ["runs", "balls"])
    careers = per_innings.groupBy("player_name").agg(
        F.count("*").alias("innings"), F.sum("runs").alias("runs"), F.sum("balls").alias("balls"),
        F.max("runs").alias("highest"),
        F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
        F.count_if(F.col("runs") >= 100).alias("hundreds"))
    dismissed = dismissals_with_names(star).where(F.col("kind").isNotNull() & ~F.col("kind").isin(*NOT_OUT_KINDS))
    outs = sums_by_player(star, dismissed.select("player_name", F.lit(1).alias("outs")), [], ["outs"])
    return (careers.join(outs, "player_name", "left")
            .select("player_name", F.col("innings").cast("bigint"), F.col("runs").cast("bigint"),
                    F.col("balls").cast("bigint"), F.coalesce("outs", F.lit(0)).cast("bigint").alias("outs"),
                    F.col("highest").cast("bigint"), F.col("fifties").cast("bigint"),
                    F.col("hundreds").cast("bigint"),
                    F.when(F.col("outs") > 0, F.col("runs") / F.col("outs")).cast("double").alias("average"),
                    (F.lit(100.0) * F.col("runs") / F.col("balls")).alias("strike_rate")))


def bowler_career_stats(star: Star) -> DataFrame:
    """Balls, overs, runs conceded, wickets, best match haul and economy per bowler."""
    deliveries = deliveries_with_names(star).withColumnRenamed("bowler", "player_name")
    by_over = sums_by_player(star, deliveries.withColumn("balls", F.lit(1)), ["over_id"], ["balls", "total_runs"])
    totals = by_over.groupBy("player_name").agg(
        F.sum("balls").alias("balls"), F.count("*").alias("overs"), F.sum("total_runs").alias("runs_conceded"))
    credited = (dismissals_with_names(star)
                .where(F.col("kind").isNotNull() & ~F.col("kind").isin(*NOT_BOWLER_WICKETS))
                .select("delivery_id")
                .join(deliveries.select("delivery_id", "over_id", "player_name"), "delivery_id"))
    per_match = sums_by_player(star, credited.join(over_matches(star), "over_id").withColumn("n", F.lit(1)), ["match_id"], ["n"])
    hauls = per_match.groupBy("player_name").agg(F.sum("n").alias("wickets"), F.max("n").alias("best_match"))
    return (totals.join(hauls, "player_name", "left")
            .select("player_name", F.col("balls").cast("bigint"), F.col("overs").cast("bigint"),
                    F.col("runs_conceded").cast("bigint"),
                    F.coalesce("wickets", F.lit(0)).cast("bigint").alias("wickets"),
                    F.coalesce("best_match", F.lit(0)).cast("bigint").alias("best_match"),
                    (F.col("runs_conceded") / F.col("overs")).cast("double").alias("economy")))


def innings_scorecard(star: Star) -> DataFrame:
    """Runs, balls, fours, sixes and manner of dismissal of every batter innings."""
    balls = (deliveries_with_names(star)
             .select("over_id", F.col("batter").alias("player_name"), F.col("batter_runs").alias("runs"), F.lit(1).alias("balls"),
                     F.when(F.col("batter_runs") == 4, 1).otherwise(0).alias("fours"), F.when(F.col("batter_runs") == 6, 1).otherwise(0).alias("sixes"))
             .join(over_matches(star), "over_id"))
    faced = sums_by_player(star, balls, ["match_id", "innings_id"], ["runs", "balls", "fours", "sixes"])
    dismissals = (dismissals_with_names(star).withColumn("player_name", repaired_name(star))
                  .join(deliveries_without_players(star).select("delivery_id", "over_id"), "delivery_id")
                  .join(over_matches(star), "over_id")
                  .groupBy("innings_id", "player_name")
                  .agg(F.min_by("kind", F.struct("delivery_id", "wicket_id")).alias("out_kind")))
    return (faced.join(dismissals, ["innings_id", "player_name"], "left")
            .select("match_id", "innings_id", "player_name", F.col("runs").cast("bigint"),
                    F.col("balls").cast("bigint"), F.col("fours").cast("bigint"),
                    F.col("sixes").cast("bigint"), "out_kind"))


def innings_run_progression(staging: dict[str, DataFrame]) -> DataFrame:
    """Per over: runs, wicket-flagged deliveries and their running totals in the innings.

    The window is one innings, a few hundred overs at most.
    """
    per_over = (staging["staged_deliveries"].groupBy("over_id")
                .agg(F.sum("total_runs").alias("runs"),
                     F.count_if(F.col("wicket_taken")).alias("wickets")))
    overs = (staging["staged_overs"].select("over_id", "innings_id", "over_number")
             .join(per_over, "over_id", "left")
             .withColumns({"runs": F.coalesce("runs", F.lit(0)).cast("bigint"),
                           "wickets": F.coalesce("wickets", F.lit(0)).cast("bigint")}))
    upto = (Window.partitionBy("innings_id").orderBy("over_number", "over_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return overs.select("innings_id", "over_id", "over_number", "runs", "wickets",
                        F.sum("runs").over(upto).alias("cum_runs"),
                        F.sum("wickets").over(upto).alias("cum_wickets"))


def partnerships(staging: dict[str, DataFrame], dismissals: DataFrame | None = None) -> DataFrame:
    """Every run of consecutive deliveries of an innings with the same two batters: its number, batters, runs, balls and,
    given ``dismissals`` (one row each, with their delivery_id), outs.

    Deliveries are shuffled once, by over. Each over is first reduced to its own such runs, one or two as a rule, and those of
    an innings are then joined where an over ends with the pair that starts the next. Windows never span more than one innings.
    """
    deliveries = staging["staged_deliveries"].where(F.col("over_id").isNotNull())
    balls = deliveries.select("delivery_id", "over_id", "delivery_number", "total_runs", F.lit(0).cast("bigint").alias("outs"),
                              F.least("batter", "non_striker").alias("batter_1"), F.greatest("batter", "non_striker").alias("batter_2"))
    if dismissals is not None:
        counts = dismissals.groupBy("delivery_id").agg(F.count("*").alias("n"))
        by_over = (deliveries.select("over_id", "delivery_id").join(counts, "delivery_id").distinct()
                   .groupBy("over_id").agg(F.map_from_entries(F.collect_list(F.struct("delivery_id", "n"))).alias("counts")))
        balls = (balls.join(by_over, "over_id", "left")
                 .withColumn("outs", F.coalesce(F.try_element_at("counts", F.col("delivery_id")), F.lit(0))).drop("counts"))
    pair = ["batter_1", "batter_2"]
    sums = [F.sum(c).alias(c) for c in ("total_runs", "balls", "outs")]
    in_over = _numbered(balls.withColumn("balls", F.lit(1)), Window.partitionBy("over_id").orderBy("delivery_number", "delivery_id"), "part")
    parts = (in_over.groupBy("over_id", "part", *pair).agg(*sums)
             .join(staging["staged_overs"].select("over_id", "innings_id", "over_number"), "over_id"))
    in_innings = _numbered(parts, Window.partitionBy("innings_id").orderBy("over_number", "over_id", "part"), "partnership_number")
    return (in_innings.groupBy("innings_id", "partnership_number", *pair).agg(*sums)
            .select("innings_id", "partnership_number", *pair, F.col("total_runs").alias("runs"), "balls", "outs"))


def _numbered(rows: DataFrame, order: WindowSpec, name: str) -> DataFrame:
    """Rows with a running count of the changes of their two batters."""
    pair = F.struct("batter_1", "batter_2")
    starts = rows.withColumn("starts", F.when(F.lag(pair).over(order).eqNullSafe(pair), 0).otherwise(1))
    return starts.withColumn(name, F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")).drop("starts")


def batting_partnerships(staging: dict[str, DataFrame]) -> DataFrame:
    """Runs and balls of every run of consecutive deliveries with the same two batters."""
    return partnerships(staging).drop("outs")


def season_run_leaders(star: Star, matches: DataFrame, top: int = 10) -> DataFrame:
    """Top run scorers per year (of a match's first date) and match type; equal runs
    share a rank and the next rank skips. The rank filter is planned as a per-task
    group limit, so each task ships at most ``top`` candidates per group."""
    seasons = matches.select("match_id", "match_type",
                             F.year(F.try_to_date(F.get("match_date", 0), "yyyy-MM-dd")).alias("year"))
    runs = (named_batter_innings_runs(star).join(seasons, "match_id")
            .groupBy("year", "match_type", "player_name").agg(F.sum("TotalRuns").alias("runs")))
    order = Window.partitionBy("year", "match_type").orderBy(F.desc("runs"))
    ranked = runs.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
    return ranked.select("year", "match_type", "player_name", F.col("runs").cast("bigint"), "rank")


def player_appearances(matches: DataFrame) -> DataFrame:
    """Matches per (repaired) roster name and team, with the first and last playing day.

    Each match's first and last day are taken from its own date list before the
    rosters are exploded, so the aggregation only sees one row per roster entry.
    """
    days = F.transform("match_date", lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    per_match = matches.select("match_id", F.array_min(days).alias("first"),
                               F.array_max(days).alias("last"),
                               F.transform(F.coalesce("team1_players", F.array()),
                                           lambda n: F.struct(n.alias("name"), F.col("team1").alias("team")))
                               .alias("side1"),
                               F.transform(F.coalesce("team2_players", F.array()),
                                           lambda n: F.struct(n.alias("name"), F.col("team2").alias("team")))
                               .alias("side2"))
    entries = per_match.select("match_id", "first", "last",
                               F.explode(F.concat("side1", "side2")).alias("e"))
    return (entries.where(F.col("e.name").isNotNull())
            .groupBy(F.col("e.name").alias("player_name"), F.col("e.team").alias("team_name"))
            .agg(F.count_distinct("match_id").alias("matches"),
                 F.min("first").alias("first_date"), F.max("last").alias("last_date")))


def player_name_variants(staging: dict[str, DataFrame]) -> DataFrame:
    """Repaired names that differ only in letter case or surrounding white space."""
    names = star_ops.player_names(staging["staged_matches"], staging["staged_deliveries"],
                                  staging["staged_wickets"])
    return (names.groupBy(name_key("name").alias("name_key"))
            .agg(F.array_sort(F.collect_list("name")).alias("variants"), F.count("*").alias("n_variants"))
            .where(F.col("n_variants") >= 2))


def approx_batters_faced(star: Star, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct batters per bowler, from mergeable sketches: each task
    sketches its share of a bowler's deliveries, so a bowler with a tenth of all
    deliveries is no heavier than any other."""
    if "named_deliveries" in star:
        return (star["named_deliveries"].groupBy(F.col("bowler").alias("player_name"))
                .agg(F.approx_count_distinct("batter", relative_error).cast("bigint").alias("batters")))
    return (star["dim_deliveries"].groupBy("bowler_id")
            .agg(F.approx_count_distinct("batsman_id", relative_error).alias("batters"))
            .join(player_names(star, "bowler_id"), "bowler_id")
            .select("player_name", F.col("batters").cast("bigint")))


# Reference SQL (DuckDB), over the staged tables registered under their own names.
BATTER_CAREER_STATS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + ",\n" + CHAIN_SQL + """,
per_innings AS (
  SELECT d.batter, om.innings_id, sum(d.batter_runs) AS runs, count(*) AS balls
  FROM deliveries d JOIN over_match om USING (over_id) GROUP BY d.batter, om.innings_id),
outs AS (
  SELECT player_out, count(*) AS outs FROM wickets
  WHERE kind NOT IN ('retired hurt', 'retired not out') GROUP BY player_out),
careers AS (
  SELECT batter, count(*) AS innings, sum(runs) AS runs, sum(balls) AS balls, max(runs) AS highest,
         count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties,
         count(*) FILTER (WHERE runs >= 100) AS hundreds
  FROM per_innings GROUP BY batter)
SELECT c.batter AS player_name, c.innings, CAST(c.runs AS BIGINT) AS runs, CAST(c.balls AS BIGINT) AS balls,
       coalesce(o.outs, 0) AS outs, CAST(c.highest AS BIGINT) AS highest, c.fifties, c.hundreds,
       CASE WHEN o.outs > 0 THEN CAST(c.runs AS DOUBLE) / o.outs END AS average,
       100.0 * c.runs / c.balls AS strike_rate
FROM careers c LEFT JOIN outs o ON o.player_out = c.batter
"""

BOWLER_CAREER_STATS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + ",\n" + CHAIN_SQL + """,
totals AS (
  SELECT bowler, count(*) AS balls, count(DISTINCT over_id) AS overs, sum(total_runs) AS runs_conceded
  FROM deliveries GROUP BY bowler),
per_match AS (
  SELECT d.bowler, om.match_id, count(*) AS n
  FROM wickets w JOIN deliveries d USING (delivery_id) JOIN over_match om ON om.over_id = d.over_id
  WHERE w.kind NOT IN ('retired hurt', 'run out', 'retired not out')
  GROUP BY d.bowler, om.match_id),
hauls AS (SELECT bowler, sum(n) AS wickets, max(n) AS best_match FROM per_match GROUP BY bowler)
SELECT t.bowler AS player_name, t.balls, t.overs, CAST(t.runs_conceded AS BIGINT) AS runs_conceded,
       CAST(coalesce(h.wickets, 0) AS BIGINT) AS wickets, CAST(coalesce(h.best_match, 0) AS BIGINT) AS best_match,
       CAST(t.runs_conceded AS DOUBLE) / t.overs AS economy
FROM totals t LEFT JOIN hauls h USING (bowler)
"""

INNINGS_SCORECARD_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + ",\n" + CHAIN_SQL + """,
faced AS (
  SELECT om.match_id, om.innings_id, d.batter AS player_name, CAST(sum(d.batter_runs) AS BIGINT) AS runs,
         count(*) AS balls, count(*) FILTER (WHERE d.batter_runs = 4) AS fours,
         count(*) FILTER (WHERE d.batter_runs = 6) AS sixes
  FROM deliveries d JOIN over_match om USING (over_id) GROUP BY om.match_id, om.innings_id, d.batter),
outs AS (
  SELECT om.innings_id, w.player_out, arg_min(w.kind, (w.delivery_id, w.wicket_id)) AS out_kind
  FROM wickets w JOIN deliveries d USING (delivery_id) JOIN over_match om ON om.over_id = d.over_id
  GROUP BY om.innings_id, w.player_out)
SELECT f.match_id, f.innings_id, f.player_name, f.runs, f.balls, f.fours, f.sixes, o.out_kind
FROM faced f LEFT JOIN outs o ON o.innings_id = f.innings_id AND o.player_out = f.player_name
"""

INNINGS_RUN_PROGRESSION_SQL = """
WITH per_over AS (
  SELECT o.innings_id, o.over_id, o.over_number,
         CAST(coalesce(sum(d.total_runs), 0) AS BIGINT) AS runs,
         count(d.delivery_id) FILTER (WHERE d.wicket_taken) AS wickets
  FROM staged_overs o LEFT JOIN staged_deliveries d USING (over_id)
  GROUP BY o.innings_id, o.over_id, o.over_number)
SELECT innings_id, over_id, over_number, runs, wickets,
       CAST(sum(runs) OVER w AS BIGINT) AS cum_runs, CAST(sum(wickets) OVER w AS BIGINT) AS cum_wickets
FROM per_over
WINDOW w AS (PARTITION BY innings_id ORDER BY over_number, over_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NUMBERED_PARTNERSHIPS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
ordered AS (
  SELECT o.innings_id, o.over_number, d.over_id, d.delivery_number, d.delivery_id, d.total_runs,
         least(d.batter, d.non_striker) AS batter_1, greatest(d.batter, d.non_striker) AS batter_2
  FROM deliveries d JOIN staged_overs o USING (over_id)),
flagged AS (
  SELECT *, CASE WHEN lag(batter_1) OVER w IS NOT DISTINCT FROM batter_1
                  AND lag(batter_2) OVER w IS NOT DISTINCT FROM batter_2
                  AND lag(over_id) OVER w IS NOT NULL THEN 0 ELSE 1 END AS starts
  FROM ordered WINDOW w AS (PARTITION BY innings_id ORDER BY over_number, over_id, delivery_number, delivery_id)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY innings_id ORDER BY over_number, over_id, delivery_number, delivery_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS partnership_number
  FROM flagged)"""

BATTING_PARTNERSHIPS_SQL = NUMBERED_PARTNERSHIPS_SQL + """
SELECT innings_id, partnership_number, any_value(batter_1) AS batter_1, any_value(batter_2) AS batter_2,
       CAST(sum(total_runs) AS BIGINT) AS runs, count(*) AS balls
FROM numbered GROUP BY innings_id, partnership_number
"""

SEASON_RUN_LEADERS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + ",\n" + CHAIN_SQL + """,
seasons AS (
  SELECT match_id, match_type,
         CAST(year(TRY_CAST(from_json(match_date, '["VARCHAR"]')[1] AS DATE)) AS INTEGER) AS year
  FROM staged_matches),
runs AS (
  SELECT s.year, s.match_type, d.batter AS player_name, CAST(sum(d.batter_runs) AS BIGINT) AS runs
  FROM deliveries d JOIN over_match om USING (over_id) JOIN seasons s ON s.match_id = om.match_id
  GROUP BY s.year, s.match_type, d.batter),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year, match_type ORDER BY runs DESC) AS INTEGER) AS rank FROM runs)
SELECT year, match_type, player_name, runs, rank FROM ranked WHERE rank <= 10
"""

PLAYER_APPEARANCES_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
days AS (
  SELECT match_id, min(day) AS first_day, max(day) AS last_day FROM (
    SELECT match_id, TRY_CAST(unnest(from_json(match_date, '["VARCHAR"]')) AS DATE) AS day FROM staged_matches) x
  GROUP BY match_id),
entries AS (
  SELECT match_id, team1 AS team_name, unnest(from_json(team1_players, '["VARCHAR"]')) AS name FROM staged_matches
  UNION ALL
  SELECT match_id, team2, unnest(from_json(team2_players, '["VARCHAR"]')) FROM staged_matches)
SELECT f.fixed AS player_name, e.team_name, count(DISTINCT e.match_id) AS matches,
       min(d.first_day) AS first_date, max(d.last_day) AS last_date
FROM entries e JOIN fixed_names f ON f.name = e.name LEFT JOIN days d USING (match_id)
GROUP BY f.fixed, e.team_name
"""

PLAYER_NAME_VARIANTS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """,
names AS (SELECT DISTINCT fixed AS name FROM fixed_names)
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key, list(name ORDER BY name) AS variants,
       count(*) AS n_variants
FROM names GROUP BY name_key HAVING count(*) >= 2
"""
