"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each statement is written for DuckDB over the input tables registered as views under
their own names, independently of the Spark plans, and is used to test them. Jobs
whose output holds generated ids, or which parse JSON documents, have no entry.
"""

from __future__ import annotations

from creasework.operators import cleanse, quality
from creasework.plans import careers, history, play, questions, teams


def reference_sql() -> dict[str, str]:
    return {
        "wickets_per_match": questions.WICKETS_PER_MATCH_SQL,
        "players_for_team": questions.PLAYERS_FOR_TEAM_SQL,
        "bowler_wickets": questions.BOWLER_WICKETS_SQL,
        "bowler_wickets_once_per_match": questions.BOWLER_WICKETS_ONCE_PER_MATCH_SQL,
        "top_scorers_per_match": questions.TOP_SCORERS_PER_MATCH_SQL,
        "bowler_economy": questions.BOWLER_ECONOMY_SQL,
        "bowler_economy_exact": questions.BOWLER_ECONOMY_EXACT_SQL,
        "centuries": questions.CENTURIES_SQL,
        "best_win_margins": questions.BEST_WIN_MARGINS_SQL,
        "event_top_wicket_takers": questions.EVENT_TOP_WICKET_TAKERS_SQL,
        "high_scoring_matches": questions.HIGH_SCORING_MATCHES_SQL,
        "high_scoring_matches_exact": questions.HIGH_SCORING_MATCHES_EXACT_SQL,
        "tidy_deliveries": cleanse.TIDY_DELIVERIES_SQL,
        "tidy_wickets": cleanse.TIDY_WICKETS_SQL,
        "duplicate_staged_matches": quality.DUPLICATE_STAGED_MATCHES_SQL,
        "duplicate_staged_files": quality.DUPLICATE_STAGED_FILES_SQL,
        "length_violations": quality.LENGTH_VIOLATIONS_SQL,
        "reconcile_staging_star_counts": quality.RECONCILE_STAGING_STAR_COUNTS_SQL,
        "null_parent_key_counts": quality.NULL_PARENT_KEY_COUNTS_SQL,
        "wicket_flag_mismatches": quality.WICKET_FLAG_MISMATCHES_SQL,
        "team_results": teams.TEAM_RESULTS_SQL,
        "head_to_head": teams.HEAD_TO_HEAD_SQL,
        "city_scoring_profile": teams.CITY_SCORING_PROFILE_SQL,
        "dismissal_kinds_by_match_type": teams.DISMISSAL_KINDS_BY_MATCH_TYPE_SQL,
        "batter_career_stats": careers.BATTER_CAREER_STATS_SQL,
        "bowler_career_stats": careers.BOWLER_CAREER_STATS_SQL,
        "innings_scorecard": careers.INNINGS_SCORECARD_SQL,
        "innings_run_progression": careers.INNINGS_RUN_PROGRESSION_SQL,
        "batting_partnerships": careers.BATTING_PARTNERSHIPS_SQL,
        "season_run_leaders": careers.SEASON_RUN_LEADERS_SQL,
        "player_appearances": careers.PLAYER_APPEARANCES_SQL,
        "player_name_variants": careers.PLAYER_NAME_VARIANTS_SQL,
        "build_ball_by_ball": play.BALL_BY_BALL_SQL,
        "expected_runs_remaining": play.EXPECTED_RUNS_REMAINING_SQL,
        "bowler_spells": play.BOWLER_SPELLS_SQL,
        "event_standings": teams.EVENT_STANDINGS_SQL,
        "find_namesakes": teams.FIND_NAMESAKES_SQL,
        "batter_bowler_matchups": history.BATTER_BOWLER_MATCHUPS_SQL,
        "partnership_records": history.PARTNERSHIP_RECORDS_SQL,
        "check_results_against_scores": quality.UNCONFIRMED_RESULTS_SQL,
        "player_match_history": history.PLAYER_MATCH_HISTORY_SQL,
    }
