"""Building the star from tidied staging.

Four lookup dimensions (calendar, team, player, city), four event dimensions
(innings, overs, deliveries, wickets), one fact per match and three bridges.

Plan shape, chosen for very large delivery tables:

* Team, player and city ids are hashes of the exact name (``functions.ids``), so the
  event dimensions resolve their players where they stand: ``dim_deliveries`` is a
  narrow projection of staged deliveries, with no join at all.
* Distinct-name dimensions aggregate partially on every executor before their one
  shuffle, so a player who bowls a tenth of all deliveries costs one row per task.
* Match totals aggregate deliveries per over before joining anything, then roll up
  over -> innings -> match; the innings and match sides are small.
* Only two joins need a lookup of the team dimension (innings batting side and the
  winner, which may name a team that is nobody's first or second team); the team
  dimension is tiny, and adaptive execution broadcasts it once it has measured it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasework.functions.ids import date_id, name_id
from creasework.schemas import CALENDAR_END, CALENDAR_START, STAR_COLUMNS
from creasework.tables import LazyTables


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per calendar day, both ends included, with its parts and names.

    day_of_week counts from 1 on Sunday to 7 on Saturday; both are the weekend.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    dow = F.dayofweek("date")
    return days.select(
        date_id("date").alias("date_id"),
        "date",
        dow.alias("day_of_week"),
        F.dayofmonth("date").alias("day_of_month"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        dow.isin(1, 7).alias("is_weekend"))


def dim_team(matches: DataFrame) -> DataFrame:
    """Every distinct first or second team name; exact comparison."""
    names = (matches.select(F.explode(F.array("team1", "team2")).alias("team_name"))
             .where(F.col("team_name").isNotNull()).distinct())
    return names.select(name_id("team_name").alias("team_id"), "team_name")


def player_names(matches: DataFrame, deliveries: DataFrame, wickets: DataFrame) -> DataFrame:
    """Distinct names from rosters, the three delivery roles and dismissals."""
    rosters = matches.select(F.explode(F.concat(
        F.coalesce("team1_players", F.array()), F.coalesce("team2_players", F.array()))).alias("name"))
    roles = deliveries.select(F.explode(F.array("batter", "bowler", "non_striker")).alias("name"))
    outs = wickets.select(F.col("player_out").alias("name"))
    return (rosters.unionByName(roles).unionByName(outs)
            .where(F.col("name").isNotNull()).distinct())


def dim_player(matches: DataFrame, deliveries: DataFrame, wickets: DataFrame) -> DataFrame:
    """Every distinct (repaired) player name; namesakes are one player."""
    names = player_names(matches, deliveries, wickets)
    return names.select(name_id("name").alias("player_id"), F.col("name").alias("player_name"))


def dim_city(matches: DataFrame) -> DataFrame:
    """Every distinct non-null city, the placeholder 'Unknown' included."""
    cities = matches.select("city").where(F.col("city").isNotNull()).distinct()
    return cities.select(name_id("city").alias("city_id"), "city")


def dim_innings(innings: DataFrame, teams: DataFrame) -> DataFrame:
    """Staged innings whose batting side is a team of the team dimension."""
    known = innings.join(teams.select(F.col("team_name").alias("team")), "team", "left_semi")
    return known.select("innings_id", "innings_number", name_id("team").alias("team_id"))


def dim_overs(overs: DataFrame) -> DataFrame:
    return overs.select(*STAR_COLUMNS["dim_overs"])


def dim_deliveries(deliveries: DataFrame) -> DataFrame:
    """Staged deliveries with bowler, batter and non-striker as player ids.

    Every delivery name is a player-dimension name by construction, so only a
    missing name can drop a row.
    """
    named = deliveries.where(F.col("batter").isNotNull() & F.col("bowler").isNotNull()
                             & F.col("non_striker").isNotNull())
    return named.select(
        "delivery_id", "over_id", "delivery_number",
        name_id("bowler").alias("bowler_id"),
        name_id("batter").alias("batsman_id"),
        name_id("non_striker").alias("non_striker_id"),
        "total_runs", "batter_runs", "extras", "wicket_taken")


def delivery_facts(deliveries: DataFrame) -> DataFrame:
    """The rows of ``dim_deliveries`` without player ids."""
    named = deliveries.where(F.col("batter").isNotNull() & F.col("bowler").isNotNull()
                             & F.col("non_striker").isNotNull())
    return named.select("delivery_id", "over_id", "delivery_number", "total_runs", "batter_runs",
                        "extras", "wicket_taken")


def named_deliveries(deliveries: DataFrame) -> DataFrame:
    """The rows of ``dim_deliveries`` with the (repaired) player names themselves."""
    return deliveries.where(F.col("batter").isNotNull() & F.col("bowler").isNotNull()
                            & F.col("non_striker").isNotNull())


def deliveries_without_players(star: Mapping[str, DataFrame]) -> DataFrame:
    """Delivery rows for jobs that need no player: the name-free projection when the
    star mapping has one, else the delivery dimension."""
    return star["delivery_facts"] if "delivery_facts" in star else star["dim_deliveries"]


def dim_wicket(wickets: DataFrame) -> DataFrame:
    """Staged dismissals with the dismissed player as a player id."""
    return (wickets.where(F.col("player_out").isNotNull())
            .select("wicket_id", "delivery_id", name_id("player_out").alias("batsman_out_id"), "kind"))


def match_totals(innings: DataFrame, overs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per match with overs: total_overs (over rows, partial ones included) and
    total_runs (NULL when none of its overs has a delivery).

    Deliveries are summed per over first, so the largest table is reduced on every
    executor before it meets the overs.
    """
    per_over = deliveries.groupBy("over_id").agg(F.sum("total_runs").alias("runs"))
    over_match = (overs.select("over_id", "innings_id")
                  .join(innings.select("innings_id", "match_id"), "innings_id"))
    return (over_match.join(per_over, "over_id", "left")
            .groupBy("match_id")
            .agg(F.count("*").alias("total_overs"), F.sum("runs").alias("total_runs")))


def fact_match(matches: DataFrame, innings: DataFrame, overs: DataFrame, deliveries: DataFrame,
               teams: DataFrame) -> DataFrame:
    """One row per staged match, names replaced by ids, with the two stored totals."""
    winners = teams.select(F.col("team_name").alias("winning_team"),
                           F.col("team_id").alias("winning_team_id"))
    totals = match_totals(innings, overs, deliveries)
    return (matches.join(winners, "winning_team", "left")
            .join(totals, "match_id", "left")
            .select("match_id", name_id("city").alias("city_id"), "match_type", "result",
                    name_id("team1").alias("team1_id"), name_id("team2").alias("team2_id"),
                    "total_overs", "total_runs", "winning_team_id", "win_type", "win_margin",
                    "event_name"))


def match_dates(matches: DataFrame) -> DataFrame:
    """(match_id, date) for each distinct calendar date of a match's date list."""
    parsed = F.array_distinct(F.transform(
        "match_date", lambda d: F.try_to_date(d, "yyyy-MM-dd")))
    in_calendar = F.filter(parsed, lambda d: d.between(F.lit(CALENDAR_START).cast("date"),
                                                        F.lit(CALENDAR_END).cast("date")))
    return matches.select("match_id", F.explode(in_calendar).alias("date"))


def match_date_bridge(matches: DataFrame) -> DataFrame:
    """One row per match and distinct playing day inside the calendar."""
    return match_dates(matches).select("match_id", date_id("date").alias("date_id"))


def roster_entries(matches: DataFrame) -> DataFrame:
    """Distinct (player name, match, team name) from both rosters, de-duplicated
    inside each match row."""
    def side(players: str, team: str):
        return F.transform(F.coalesce(players, F.array()),
                           lambda n: F.struct(n.alias("name"), F.col(team).alias("team")))
    entries = F.array_distinct(F.concat(side("team1_players", "team1"), side("team2_players", "team2")))
    return (matches.select("match_id", F.explode(entries).alias("e"))
            .where(F.col("e.name").isNotNull() & F.col("e.team").isNotNull())
            .select(F.col("e.name").alias("player_name"), "match_id", F.col("e.team").alias("team_name")))


def match_player_bridge(matches: DataFrame) -> DataFrame:
    """Distinct (player, match, team) from both rosters, as ids.

    De-duplicated inside each match row, so no shuffle is needed.
    """
    return roster_entries(matches).select(name_id("player_name").alias("player_id"), "match_id",
                                          name_id("team_name").alias("team_id"))


def match_innings_bridge(innings: DataFrame) -> DataFrame:
    return innings.select("match_id", "innings_id")


def build_star(spark: SparkSession, staging: Mapping[str, DataFrame], raw: Mapping[str, DataFrame] | None = None,
               repaired: Callable[[str], Column] | None = None) -> LazyTables:
    """All twelve star tables over tidied staging, each planned on first use.

    Tables without player names (the fact, its totals, teams, cities, innings, overs
    and dates) may read ``raw``, the untidied staging, so they never wait for the
    name repair. With ``repaired``, which repairs a column of names, jobs that group by player can
    do so by the names as staged and repair the few that are left.
    """
    raw = raw if raw is not None else staging

    def teams() -> DataFrame:
        return tables["dim_team"]

    tables = LazyTables({
        "dim_date": lambda: dim_date(spark),
        "dim_team": lambda: dim_team(raw["staged_matches"]),
        "dim_player": lambda: dim_player(staging["staged_matches"], staging["staged_deliveries"],
                                         staging["staged_wickets"]),
        "dim_city": lambda: dim_city(raw["staged_matches"]),
        "dim_innings": lambda: dim_innings(raw["staged_innings"], teams()),
        "dim_overs": lambda: dim_overs(raw["staged_overs"]),
        "dim_deliveries": lambda: dim_deliveries(staging["staged_deliveries"]),
        "dim_wicket": lambda: dim_wicket(staging["staged_wickets"]),
        "fact_match": lambda: fact_match(raw["staged_matches"], raw["staged_innings"], raw["staged_overs"],
                                         raw["staged_deliveries"], teams()),
        "match_player_bridge": lambda: match_player_bridge(staging["staged_matches"]),
        "match_date_bridge": lambda: match_date_bridge(raw["staged_matches"]),
        "match_innings_bridge": lambda: match_innings_bridge(raw["staged_innings"]),
        # Not a star table: the rows of dim_deliveries without the player ids, for
        # jobs that need no player and so should not look any name up.
        "delivery_facts": lambda: delivery_facts(raw["staged_deliveries"]),
        # Not a star table: the rows of dim_deliveries with player names, not ids.
        "named_deliveries": lambda: named_deliveries(staging["staged_deliveries"]),
        # Not star tables: the rows of dim_deliveries and dim_wicket with names that may still need a repair.
        "spelled_deliveries": lambda: named_deliveries((raw if repaired else staging)["staged_deliveries"]),
        "spelled_wickets": lambda: (raw if repaired else staging)["staged_wickets"].where(F.col("player_out").isNotNull()),
        # Not a star table: the rows of match_player_bridge with names, not ids.
        "roster_entries": lambda: roster_entries(staging["staged_matches"]),
    }, repaired)
    return tables
