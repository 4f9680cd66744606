"""Schemas and table metadata of the match warehouse.

Three layers:

* the match document, one JSON object per landed file, read with an explicit schema
  (inference would turn every team name under ``players`` into a struct field);
* staging: five flat tables linked by generated ids, names still text;
* the star: four lookup dimensions, four event dimensions, one fact and three bridges.
"""

from __future__ import annotations

# The match document. Only the keys the jobs read are declared; unknown keys are
# ignored by the reader. ``players`` is a map because its keys are team names.
DOCUMENT_SCHEMA = """
info struct<
  city: string,
  dates: array<string>,
  event: struct<name: string>,
  match_type: string,
  outcome: struct<result: string, winner: string, `by`: struct<runs: int, innings: int, wickets: int>>,
  teams: array<string>,
  players: map<string, array<string>>>,
innings array<struct<
  team: string,
  overs: array<struct<
    `over`: int,
    deliveries: array<struct<
      batter: string, bowler: string, non_striker: string,
      runs: struct<batter: int, extras: int, total: int>,
      wickets: array<struct<player_out: string, kind: string>>>>>>>>
"""

STAGING_TABLES = ["staged_matches", "staged_innings", "staged_overs", "staged_deliveries", "staged_wickets"]

# Column order of the five staging tables, typed: dates and rosters are arrays and
# the win margin is an integer.
STAGING_COLUMNS = {
    "staged_matches": ["match_id", "match_date", "city", "match_type", "result", "team1", "team2",
                       "winning_team", "win_type", "win_margin", "event_name", "team1_players",
                       "team2_players", "source_filename", "load_timestamp"],
    "staged_innings": ["innings_id", "match_id", "innings_number", "team", "load_timestamp"],
    "staged_overs": ["over_id", "innings_id", "over_number", "load_timestamp"],
    "staged_deliveries": ["delivery_id", "over_id", "batter", "bowler", "non_striker", "delivery_number",
                          "total_runs", "batter_runs", "extras", "wicket_taken", "load_timestamp"],
    "staged_wickets": ["wicket_id", "delivery_id", "player_out", "kind", "load_timestamp"],
}

STAGING_SCHEMA = {
    "staged_matches": "match_id bigint, match_date array<string>, city string, match_type string, "
                      "result string, team1 string, team2 string, winning_team string, win_type string, "
                      "win_margin int, event_name string, team1_players array<string>, "
                      "team2_players array<string>, source_filename string, load_timestamp timestamp",
    "staged_innings": "innings_id bigint, match_id bigint, innings_number int, team string, "
                      "load_timestamp timestamp",
    "staged_overs": "over_id bigint, innings_id bigint, over_number int, load_timestamp timestamp",
    "staged_deliveries": "delivery_id bigint, over_id bigint, batter string, bowler string, "
                         "non_striker string, delivery_number int, total_runs int, batter_runs int, "
                         "extras int, wicket_taken boolean, load_timestamp timestamp",
    "staged_wickets": "wicket_id bigint, delivery_id bigint, player_out string, kind string, "
                      "load_timestamp timestamp",
}

STAGING_KEYS = {"staged_matches": "match_id", "staged_innings": "innings_id", "staged_overs": "over_id",
                "staged_deliveries": "delivery_id", "staged_wickets": "wicket_id"}

# Child table, its parent-id column, parent table.
STAGING_PARENTS = [
    ("staged_innings", "match_id", "staged_matches"),
    ("staged_overs", "innings_id", "staged_innings"),
    ("staged_deliveries", "over_id", "staged_overs"),
    ("staged_wickets", "delivery_id", "staged_deliveries"),
]

STAR_TABLES = ["dim_date", "dim_team", "dim_player", "dim_city", "dim_innings", "dim_overs",
               "dim_deliveries", "dim_wicket", "fact_match", "match_player_bridge",
               "match_date_bridge", "match_innings_bridge"]

STAR_COLUMNS = {
    "dim_date": ["date_id", "date", "day_of_week", "day_of_month", "month", "year", "quarter",
                 "day_name", "month_name", "is_weekend"],
    "dim_team": ["team_id", "team_name"],
    "dim_player": ["player_id", "player_name"],
    "dim_city": ["city_id", "city"],
    "dim_innings": ["innings_id", "innings_number", "team_id"],
    "dim_overs": ["over_id", "innings_id", "over_number"],
    "dim_deliveries": ["delivery_id", "over_id", "delivery_number", "bowler_id", "batsman_id",
                       "non_striker_id", "total_runs", "batter_runs", "extras", "wicket_taken"],
    "dim_wicket": ["wicket_id", "delivery_id", "batsman_out_id", "kind"],
    "fact_match": ["match_id", "city_id", "match_type", "result", "team1_id", "team2_id", "total_overs",
                   "total_runs", "winning_team_id", "win_type", "win_margin", "event_name"],
    "match_player_bridge": ["player_id", "match_id", "team_id"],
    "match_date_bridge": ["match_id", "date_id"],
    "match_innings_bridge": ["match_id", "innings_id"],
}

# Primary keys of every staging and star table.
PRIMARY_KEYS = {
    **{t: [k] for t, k in STAGING_KEYS.items()},
    "dim_date": ["date_id"], "dim_team": ["team_id"], "dim_player": ["player_id"], "dim_city": ["city_id"],
    "dim_innings": ["innings_id"], "dim_overs": ["over_id"], "dim_deliveries": ["delivery_id"],
    "dim_wicket": ["wicket_id"], "fact_match": ["match_id"],
    "match_player_bridge": ["player_id", "match_id", "team_id"],
    "match_date_bridge": ["match_id", "date_id"],
    "match_innings_bridge": ["match_id", "innings_id"],
}

# Declared foreign keys: (child table, column, parent table, parent key). NULL passes.
FOREIGN_KEYS = [
    ("staged_innings", "match_id", "staged_matches", "match_id"),
    ("staged_overs", "innings_id", "staged_innings", "innings_id"),
    ("staged_deliveries", "over_id", "staged_overs", "over_id"),
    ("staged_wickets", "delivery_id", "staged_deliveries", "delivery_id"),
    ("dim_innings", "team_id", "dim_team", "team_id"),
    ("dim_overs", "innings_id", "dim_innings", "innings_id"),
    ("dim_deliveries", "over_id", "dim_overs", "over_id"),
    ("dim_deliveries", "bowler_id", "dim_player", "player_id"),
    ("dim_deliveries", "batsman_id", "dim_player", "player_id"),
    ("dim_deliveries", "non_striker_id", "dim_player", "player_id"),
    ("dim_wicket", "delivery_id", "dim_deliveries", "delivery_id"),
    ("dim_wicket", "batsman_out_id", "dim_player", "player_id"),
    ("fact_match", "city_id", "dim_city", "city_id"),
    ("fact_match", "winning_team_id", "dim_team", "team_id"),
    ("match_player_bridge", "player_id", "dim_player", "player_id"),
    ("match_player_bridge", "match_id", "fact_match", "match_id"),
    ("match_player_bridge", "team_id", "dim_team", "team_id"),
    ("match_date_bridge", "match_id", "fact_match", "match_id"),
    ("match_date_bridge", "date_id", "dim_date", "date_id"),
    ("match_innings_bridge", "match_id", "fact_match", "match_id"),
    ("match_innings_bridge", "innings_id", "dim_innings", "innings_id"),
]

# Columns that must always be filled.
NOT_NULL = {
    "staged_innings": ["team"],
    "dim_date": STAR_COLUMNS["dim_date"],
    "dim_team": STAR_COLUMNS["dim_team"],
    "dim_player": STAR_COLUMNS["dim_player"],
    "dim_city": STAR_COLUMNS["dim_city"],
    "dim_innings": STAR_COLUMNS["dim_innings"],
    "dim_overs": STAR_COLUMNS["dim_overs"],
    "dim_deliveries": [c for c in STAR_COLUMNS["dim_deliveries"] if c not in ("extras", "wicket_taken")],
    "dim_wicket": [c for c in STAR_COLUMNS["dim_wicket"] if c != "kind"],
    "fact_match": ["match_id", "city_id", "team1_id", "team2_id"],
    "match_player_bridge": STAR_COLUMNS["match_player_bridge"],
    "match_date_bridge": STAR_COLUMNS["match_date_bridge"],
    "match_innings_bridge": STAR_COLUMNS["match_innings_bridge"],
}

# Declared text widths of staging, in characters; they matter only when exporting
# to a database that enforces them.
TEXT_WIDTHS = {
    "staged_matches": {"city": 100, "match_type": 50, "result": 50, "team1": 50, "team2": 50,
                       "winning_team": 50, "win_type": 50, "win_margin": 50, "source_filename": 50},
    "staged_innings": {"team": 100},
    "staged_deliveries": {"batter": 100, "bowler": 100, "non_striker": 100},
    "staged_wickets": {"player_out": 100, "kind": 100},
}

# The calendar spans these days, both ends included.
CALENDAR_START = "2000-01-01"
CALENDAR_END = "2030-12-31"

# Dismissal kinds that are not credited to the bowler.
NOT_BOWLER_WICKETS = ["retired hurt", "run out", "retired not out"]
# Dismissal kinds after which the batter is not out.
NOT_OUT_KINDS = ["retired hurt", "retired not out"]
