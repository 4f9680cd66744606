"""Ready-to-run jobs: each takes a session and a folder of input tables.

The folder holds the landed files (``match_files``), the staging tables written by
earlier loads (``staged_*``) and the name repair rules (``name_fixes``), one Parquet
dataset per table. Read-only jobs return a lazy DataFrame; jobs that load or publish
tables write under the session's shared folder (see ``creasework.session``) and
return a DataFrame that describes what they did.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasework.functions.names import load_rules, repair
from creasework.operators import cleanse, flatten, loading, publish, quality, star, validate
from creasework.operators.star import build_star
from creasework.plans import careers, history, play, questions, ratings, teams
from creasework.schemas import STAGING_TABLES, STAR_COLUMNS, STAR_TABLES
from creasework.sources.documents import parse_documents
from creasework.session import new_run_dir, written
from creasework.sources.tables import read_match_files, read_name_fixes, read_staging, read_table, table_path
from creasework.sources.warehouse import Warehouse
from creasework.streaming import ingest as streaming


def tidied_staging(spark: SparkSession, folder: str, raw: dict[str, DataFrame] | None = None):
    """Staging of a folder with the folder's name repairs applied, planned on use."""
    raw = raw if raw is not None else read_staging(spark, folder)
    return cleanse.tidy_staging(raw, lambda: load_rules(read_name_fixes(spark, folder)))


def star_of(spark: SparkSession, folder: str):
    """The star built from a folder's tidied staging, each table planned on use."""
    raw = read_staging(spark, folder)
    return build_star(spark, tidied_staging(spark, folder, raw), raw, name_repair(spark, folder))


def name_repair(spark: SparkSession, folder: str) -> Callable[[str], Column]:
    """A function that repairs a column of names by the folder's rules, which are read on first use."""
    rules = cache(lambda: load_rules(read_name_fixes(spark, folder)))
    return lambda column: repair(column, rules())


# The ten questions -----------------------------------------------------------------
def matches_in_city(spark: SparkSession, folder: str, city: str = "Sydney") -> DataFrame:
    return questions.matches_in_city(star_of(spark, folder), city)


def wickets_per_match(spark: SparkSession, folder: str) -> DataFrame:
    return questions.wickets_per_match(star_of(spark, folder))


def players_for_team(spark: SparkSession, folder: str, team: str = "Pakistan") -> DataFrame:
    return questions.players_for_team(star_of(spark, folder), team)


def bowler_wickets(spark: SparkSession, folder: str, start: str = "2020-01-01",
                   end: str = "2020-12-31") -> DataFrame:
    return questions.bowler_wickets(star_of(spark, folder), start, end)


def bowler_wickets_once_per_match(spark: SparkSession, folder: str, start: str = "2020-01-01",
                                  end: str = "2020-12-31") -> DataFrame:
    return questions.bowler_wickets(star_of(spark, folder), start, end, once_per_match=True)


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_scorers(star_of(spark, folder))


def top_scorers_per_match(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_scorers_per_match(star_of(spark, folder))


def bowler_economy(spark: SparkSession, folder: str) -> DataFrame:
    return questions.bowler_economy(star_of(spark, folder))


def bowler_economy_exact(spark: SparkSession, folder: str) -> DataFrame:
    return questions.bowler_economy(star_of(spark, folder), exact=True)


def centuries(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    return questions.centuries(star_of(spark, folder), threshold)


def best_win_margins(spark: SparkSession, folder: str) -> DataFrame:
    return questions.best_win_margins(star_of(spark, folder))


def event_top_wicket_takers(spark: SparkSession, folder: str) -> DataFrame:
    return questions.event_top_wicket_takers(star_of(spark, folder))


def high_scoring_matches(spark: SparkSession, folder: str) -> DataFrame:
    return questions.high_scoring_matches(star_of(spark, folder))


def high_scoring_matches_exact(spark: SparkSession, folder: str) -> DataFrame:
    return questions.high_scoring_matches(star_of(spark, folder), exact=True)


# Landed files ----------------------------------------------------------------------
def classified_files(spark: SparkSession, folder: str) -> DataFrame:
    """Current landed files, parsed and classified as valid or not."""
    return validate.classify(parse_documents(loading.latest_files(read_match_files(spark, folder))))


def valid_documents(spark: SparkSession, folder: str) -> DataFrame:
    return validate.valid_documents(classified_files(spark, folder))


def validate_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: current files that are not valid match documents."""
    return validate.invalid_files(classified_files(spark, folder))


def match_document_count(spark: SparkSession, folder: str) -> DataFrame:
    """Current files, and how many of them are valid."""
    return (classified_files(spark, folder)
            .agg(F.count("*").alias("n_files"), F.count_if(F.col("problem").isNull()).alias("n_valid"))
            .select("n_files", "n_valid", (F.col("n_files") - F.col("n_valid")).alias("n_invalid")))


def flatten_matches(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.match_rows(valid_documents(spark, folder))


def flatten_innings(spark: SparkSession, folder: str) -> DataFrame:
    return (flatten.innings_rows(valid_documents(spark, folder))
            .select(F.col("stem").alias("source_filename"), "innings_number", "team"))


def flatten_overs(spark: SparkSession, folder: str) -> DataFrame:
    overs = flatten.over_rows(flatten.innings_rows(valid_documents(spark, folder)))
    return overs.select(F.col("stem").alias("source_filename"), "innings_number", "over_position",
                        "over_number")


def flatten_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    docs = valid_documents(spark, folder)
    return (flatten.delivery_rows(flatten.over_rows(flatten.innings_rows(docs)))
            .withColumnRenamed("stem", "source_filename").drop("wickets"))


def flatten_wickets(spark: SparkSession, folder: str) -> DataFrame:
    docs = valid_documents(spark, folder)
    deliveries = flatten.delivery_rows(flatten.over_rows(flatten.innings_rows(docs)))
    return flatten.wicket_rows(deliveries).withColumnRenamed("stem", "source_filename")


def late_file_arrivals(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Valid current files that arrived more than ``days`` whole days after the
    match's last playing day (midnight UTC)."""
    docs = valid_documents(spark, folder)
    last = F.array_max(F.transform("doc.info.dates", lambda d: F.try_to_date(d, "yyyy-MM-dd")))
    day = 86_400_000_000
    late = F.floor((F.unix_micros("received_at") - F.unix_date("last_match_date").cast("bigint") * day)
                   / F.lit(day)).cast("int")
    return (docs.select("file_name", last.alias("last_match_date"), "received_at")
            .withColumn("days_late", late)
            .where(F.col("days_late") > days))


def duplicate_match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Valid current files that hold the same match under different names."""
    return publish.duplicate_documents(valid_documents(spark, folder))


# Staging ---------------------------------------------------------------------------
def tidy_rosters(spark: SparkSession, folder: str) -> DataFrame:
    rules = load_rules(read_name_fixes(spark, folder))
    matches = read_staging(spark, folder)["staged_matches"]
    return cleanse.tidy_rosters(matches, rules).select("match_id", "team1_players", "team2_players")


def tidy_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    rules = load_rules(read_name_fixes(spark, folder))
    staging = read_staging(spark, folder)
    fixes = cleanse.changed_names(staging, rules)
    return (cleanse.tidy_deliveries(staging["staged_deliveries"], rules, fixes)
            .select("delivery_id", "batter", "bowler", "non_striker"))


def tidy_wickets(spark: SparkSession, folder: str) -> DataFrame:
    rules = load_rules(read_name_fixes(spark, folder))
    staging = read_staging(spark, folder)
    fixes = cleanse.changed_names(staging, rules)
    return cleanse.tidy_wickets(staging["staged_wickets"], rules, fixes).select("wicket_id", "player_out", "kind")


def duplicate_staged_matches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(read_staging(spark, folder)["staged_matches"], "match_id")


def duplicate_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_files(read_staging(spark, folder)["staged_matches"])


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the text as staged: the typed reader would turn win_margin into a number."""
    staging = dict(read_staging(spark, folder))
    return quality.length_violations(staging | {"staged_matches": read_table(spark, folder, "staged_matches")})


def check_results_against_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded winning margins that the deliveries don't confirm."""
    return quality.unconfirmed_results(read_staging(spark, folder))


def publish_match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write repaired staging back as match documents under the shared folder, one row each, as landed files are; returns the table."""
    return written(publish.match_documents(tidied_staging(spark, folder)), "match-documents")


# Star tables -----------------------------------------------------------------------
def _star_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return star_of(spark, folder)[name].select(*STAR_COLUMNS[name])


def dim_team(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_team(read_staging(spark, folder)["staged_matches"])


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_city(read_staging(spark, folder)["staged_matches"])


def dim_player(spark: SparkSession, folder: str) -> DataFrame:
    return _star_table(spark, folder, "dim_player")


def dim_innings(spark: SparkSession, folder: str) -> DataFrame:
    return _star_table(spark, folder, "dim_innings")


def dim_overs(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_overs(read_staging(spark, folder)["staged_overs"])


def dim_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return _star_table(spark, folder, "dim_deliveries")


def dim_wicket(spark: SparkSession, folder: str) -> DataFrame:
    return _star_table(spark, folder, "dim_wicket")


def match_date_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return star.match_date_bridge(read_staging(spark, folder)["staged_matches"])


def match_player_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return _star_table(spark, folder, "match_player_bridge")


def match_innings_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return star.match_innings_bridge(read_staging(spark, folder)["staged_innings"])


def fact_match(spark: SparkSession, folder: str) -> DataFrame:
    return _star_table(spark, folder, "fact_match")


# Checks of the star against staging --------------------------------------------------
def _staging_and_star(spark: SparkSession, folder: str):
    """Staging as it is and the star; checks of keys and row counts need no repaired name."""
    return read_staging(spark, folder), star_of(spark, folder)


def reconcile_staging_star_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconcile_counts(*_staging_and_star(spark, folder))


def missing_matches_in_star(spark: SparkSession, folder: str) -> DataFrame:
    staging, built = _staging_and_star(spark, folder)
    return quality.missing_keys(staging["staged_matches"], built["fact_match"], "match_id")


def missing_innings_in_star(spark: SparkSession, folder: str) -> DataFrame:
    staging, built = _staging_and_star(spark, folder)
    return quality.missing_keys(staging["staged_innings"], built["dim_innings"], "innings_id")


def duplicate_fact_matches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(star_of(spark, folder)["fact_match"], "match_id")


def null_parent_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_parent_keys(star_of(spark, folder))


def matches_without_innings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.matches_without_innings(star_of(spark, folder))


def innings_without_overs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.innings_without_overs(star_of(spark, folder))


def check_star_load(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_checks(*_staging_and_star(spark, folder))


def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw = read_staging(spark, folder)
    staging = tidied_staging(spark, folder, raw)
    built = build_star(spark, staging, raw)
    return {**staging, **{t: built[t] for t in STAR_TABLES}}


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(_all_tables(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(_all_tables(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(_all_tables(spark, folder))


# Loads and refreshes -------------------------------------------------------------------
def open_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """A warehouse whose staging starts as the folder's staged tables (referenced, not
    copied). Without ``root``, a new warehouse under the session's shared folder."""
    return Warehouse(spark, root or new_run_dir(spark, "warehouse"), read_staging(spark, folder))


def ingest_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's new valid match files into staging; one row per new match."""
    report = loading.ingest(open_warehouse(spark, folder), read_match_files(spark, folder)).report
    return _with_file_second(report.drop("received_at"))


def _with_file_second(report: DataFrame) -> DataFrame:
    first = ["match_id", "source_filename"]
    return report.select(*first, *[c for c in report.columns if c not in first])


def ingest_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one load: current, loaded, skipped as already staged, quarantined."""
    result = loading.ingest(open_warehouse(spark, folder), read_match_files(spark, folder))
    return loading.load_report(result.landed)


def upsert_revised_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new stems and replace staged matches whose file arrived again later."""
    return loading.upsert(open_warehouse(spark, folder), read_match_files(spark, folder))


def dedupe_staged_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Remove matches staged twice from one file, keeping the earliest load."""
    return loading.dedupe(open_warehouse(spark, folder))


def tidy_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite staging with repaired names; rows changed per table and column."""
    rules = load_rules(read_name_fixes(spark, folder))
    return loading.tidy(open_warehouse(spark, folder), rules)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy staging, then build, check and publish the star; returns its fact table."""
    warehouse = open_warehouse(spark, folder)
    loading.tidy(warehouse, load_rules(read_name_fixes(spark, folder)))
    return loading.publish_star(warehouse)["fact_match"].select(*STAR_COLUMNS["fact_match"])


def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest new files, tidy names, rebuild, check and publish the star; then the
    row count of every staging and star table. Stops at the first failure."""
    warehouse = open_warehouse(spark, folder, root)
    loading.ingest(warehouse, read_match_files(spark, folder))
    loading.tidy(warehouse, load_rules(read_name_fixes(spark, folder)))
    published = loading.publish_star(warehouse)
    staging = warehouse.staging()
    counts = [staging[t].agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
              for t in STAGING_TABLES]
    counts += [published[t].agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
               for t in STAR_TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# Player and team records --------------------------------------------------------------
def batter_career_stats(spark: SparkSession, folder: str) -> DataFrame:
    return careers.batter_career_stats(star_of(spark, folder))


def bowler_career_stats(spark: SparkSession, folder: str) -> DataFrame:
    return careers.bowler_career_stats(star_of(spark, folder))


def innings_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return careers.innings_scorecard(star_of(spark, folder))


def innings_run_progression(spark: SparkSession, folder: str) -> DataFrame:
    return careers.innings_run_progression(read_staging(spark, folder))


def batting_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    return careers.batting_partnerships(tidied_staging(spark, folder))


def season_run_leaders(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_staging(spark, folder)
    return careers.season_run_leaders(star_of(spark, folder), raw["staged_matches"])


def player_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return careers.player_appearances(tidied_staging(spark, folder)["staged_matches"])


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return careers.player_name_variants(tidied_staging(spark, folder))


def approx_batters_faced(spark: SparkSession, folder: str) -> DataFrame:
    return careers.approx_batters_faced(star_of(spark, folder))


def team_results(spark: SparkSession, folder: str) -> DataFrame:
    return teams.team_results(read_staging(spark, folder)["staged_matches"])


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return teams.head_to_head(read_staging(spark, folder)["staged_matches"])


def city_scoring_profile(spark: SparkSession, folder: str) -> DataFrame:
    return teams.city_scoring_profile(star_of(spark, folder))


def dismissal_kinds_by_match_type(spark: SparkSession, folder: str) -> DataFrame:
    return teams.dismissal_kinds_by_match_type(read_staging(spark, folder))


def approx_match_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return teams.approx_match_total_quantiles(star_of(spark, folder))


def event_standings(spark: SparkSession, folder: str) -> DataFrame:
    return teams.event_standings(read_staging(spark, folder))


def find_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    return teams.find_namesakes(tidied_staging(spark, folder)["staged_matches"])


def derive_name_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Name repairs found by comparing the staged names with one another."""
    return cleanse.derive_name_fixes(read_staging(spark, folder))


def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return history.batter_bowler_matchups(read_staging(spark, folder), load_rules(read_name_fixes(spark, folder)))


def partnership_records(spark: SparkSession, folder: str) -> DataFrame:
    return history.partnership_records(tidied_staging(spark, folder))


def player_match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each player's figures by match, with those known before it, under the shared folder; returns the table."""
    return written(history.player_match_history(read_staging(spark, folder), load_rules(read_name_fixes(spark, folder))), "player-match-history")


# The course of play -----------------------------------------------------------------------
def build_ball_by_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide delivery table, with the state of play after each delivery, under the shared folder; returns it."""
    return written(play.ball_by_ball(tidied_staging(spark, folder)), "ball-by-ball")


def expected_runs_remaining(spark: SparkSession, folder: str) -> DataFrame:
    return play.expected_runs_remaining(read_staging(spark, folder))


def bowler_spells(spark: SparkSession, folder: str) -> DataFrame:
    return play.bowler_spells(read_staging(spark, folder), load_rules(read_name_fixes(spark, folder)))


def rate_players_by_opposition(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rate_players_by_opposition(read_staging(spark, folder), load_rules(read_name_fixes(spark, folder)))


# Streams ----------------------------------------------------------------------------------
#: Files of landed rows that one micro-batch takes.
FILES_PER_BATCH = 64


def _streamed_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = open_warehouse(spark, folder)
    rules = load_rules(read_name_fixes(spark, folder))
    # A stream takes a plain path for a folder; the same name as a pattern fits a table of one file too.
    parent, name = os.path.split(table_path(folder, "match_files"))
    streaming.stream_match_files(spark, warehouse, f"{parent}/{{{name}}}", rules,
                                 f"{warehouse.root}/stream_checkpoint", files_per_batch=FILES_PER_BATCH)
    return warehouse


def stream_ingest_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's landed files into staging; one row per
    stem loaded, from its earliest valid arrival."""
    return _with_file_second(streaming.loaded_matches(_streamed_warehouse(spark, folder)))


def stream_event_wicket_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The per-event wicket leaderboard kept current by the stream of landed files."""
    return streaming.current_leaderboard(_streamed_warehouse(spark, folder))


def wicket_flag_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose wicket flag disagrees with their dismissal rows."""
    return quality.wicket_flag_mismatches(read_staging(spark, folder))
