"""Ratings of batters and bowlers by runs a ball, adjusted for the opponents each of them faced.

Within a match type a delivery is expected to give m + a + b runs: the mean m, a number a of its batter and b of its bowler.
The numbers minimise the squared error over all deliveries plus ``PENALTY`` times the squares of all numbers. Deliveries only
matter through their pair of players, so they are summed by pair first. Given the bowlers' numbers each batter's follows
from one sum over its pairs, which leaves a linear system in the bowlers' numbers. Conjugate gradients solve it: a step sums
over the pairs by batter and again by bowler, and all match types advance together. Every vector is a distributed table; a
few sums over all players reach the driver in each step.

The system's smallest eigenvalue is at least the penalty, so the length of the residual divided by the penalty bounds the
error of every single number. That is the stopping rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.functions.names import Rules, repair
from creasework.session import written

PENALTY = 100.0
#: Bound for the error of every rating, and steps after which a failure to get there is an error.
TOLERANCE, MOST_STEPS = 1e-8, 500


def player_pairs(staging: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """Deliveries and batter runs for each match type, batter and bowler. Names are repaired after grouping, on few rows."""
    innings = staging["staged_innings"].join(staging["staged_matches"].select("match_id", "match_type"), "match_id").select("innings_id", "match_type")
    overs = staging["staged_overs"].join(innings, "innings_id").select("over_id", "match_type")
    raw = (staging["staged_deliveries"].select("over_id", "batter", "bowler", "batter_runs").join(overs, "over_id")
           .groupBy("match_type", "batter", "bowler").agg(F.count("*").alias("balls"), F.sum("batter_runs").alias("runs")))
    return (raw.groupBy("match_type", repair("batter", rules).alias("batter"), repair("bowler", rules).alias("bowler"))
            .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")))


def _player_totals(pairs: DataFrame, role: str) -> DataFrame:
    """Each player's balls, runs, and runs above the mean (excess) in one role."""
    return (pairs.groupBy("match_type", role).agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"), F.first("mean").alias("mean"))
            .withColumn("excess", F.col("runs") - F.col("mean") * F.col("balls")))


def _over_pairs(pairs: DataFrame, values: DataFrame, given: str, wanted: str) -> DataFrame:
    """For each player of one role the sum over its pairs of balls times the other player's value."""
    return (pairs.join(values.select("match_type", given, "value"), ["match_type", given])
            .groupBy("match_type", wanted).agg(F.sum(F.col("balls") * F.col("value")).alias("total")))


def _batter_numbers(pairs: DataFrame, batters: DataFrame, bowler_values: DataFrame, excess: bool) -> DataFrame:
    """The batters' numbers that fit best beside given numbers of the bowlers; without ``excess`` as if all runs were at the mean."""
    own = F.col("excess") if excess else F.lit(0.0)
    return (batters.join(_over_pairs(pairs, bowler_values, "bowler", "batter"), ["match_type", "batter"])
            .select("match_type", "batter", "balls", "runs", "mean", ((own - F.col("total")) / (F.col("balls") + PENALTY)).alias("value")))


def solve_bowlers(pairs: DataFrame, batters: DataFrame, bowlers: DataFrame) -> DataFrame:
    """The bowlers' numbers: match_type, bowler, balls, runs, mean and value."""
    weight = F.col("balls") + PENALTY
    keys = ["match_type", "bowler"]
    alone = batters.select("match_type", "batter", (F.col("excess") / weight).alias("value"))
    state = written(bowlers.join(_over_pairs(pairs, alone, "batter", "bowler"), keys)
                    .withColumn("residual", F.col("excess") - F.col("total"))
                    .select(*keys, "balls", "runs", "mean", F.lit(0.0).alias("solution"), "residual",
                            (F.col("residual") / weight).alias("direction")), "ratings")
    length, scaled = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / weight)).first()
    for _ in range(MOST_STEPS):
        if not length or length**0.5 / PENALTY <= TOLERANCE:
            return state.withColumnRenamed("solution", "value")
        answer = _batter_numbers(pairs, batters, state.withColumnRenamed("direction", "value"), excess=False)
        moved = written(state.join(_over_pairs(pairs, answer, "batter", "bowler"), keys)
                        .withColumn("image", weight * F.col("direction") + F.col("total")).drop("total"), "ratings")
        step = scaled / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = moved.withColumns({"solution": F.col("solution") + step * F.col("direction"), "residual": F.col("residual") - step * F.col("image")})
        before = scaled
        length, scaled = moved.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / weight)).first()
        state = moved.withColumn("direction", F.col("residual") / weight + scaled / before * F.col("direction")).drop("image")
    raise RuntimeError(f"ratings did not settle in {MOST_STEPS} steps")


def rate_players_by_opposition(staging: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """One row for each match type, role ('batter' or 'bowler') and player: balls, raw_rate (batter runs a ball) and
    adjusted_rate (the same against an average opponent). Matches staged twice count twice."""
    pairs = player_pairs(staging, rules)
    pairs = written(pairs, "ratings")
    means = pairs.groupBy("match_type").agg((F.sum("runs") / F.sum("balls")).alias("mean"))
    pairs = written(pairs.join(means, "match_type"), "ratings")
    batters, bowlers = written(_player_totals(pairs, "batter"), "ratings"), _player_totals(pairs, "bowler")
    solved = solve_bowlers(pairs, batters, bowlers)

    def rated(role: str, values: DataFrame) -> DataFrame:
        return values.select("match_type", F.lit(role).alias("role"), F.col(role).alias("player_name"), F.col("balls").cast("bigint"),
                             (F.col("runs") / F.col("balls")).alias("raw_rate"), (F.col("mean") + F.col("value")).alias("adjusted_rate"))

    return rated("batter", _batter_numbers(pairs, batters, solved, excess=True)).unionByName(rated("bowler", solved))
