"""Repairing misspelled player names in the six name columns of staging.

The columns are the elements of both rosters, the three delivery roles and the
dismissed player. The row count never changes.

Rosters are repaired row by row. The delivery and wicket columns hold the same few
thousand names millions of times, so staging is tidied through a map of changed
names instead: every distinct name that a rule could touch (by the exact guard of
``functions.names``) is repaired once, and the names a repair changes are written as a table under the shared folder. Each name column is then looked up
in that map with a left join. The planner reads the map's size from its files: under
the broadcast threshold it is sent to every task and the join is a hash lookup inside
the scan (no shuffle of the large tables); above it, the join is shuffled. Both give
the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.session import new_run_dir
from creasework.tables import LazyTables

from creasework.functions.names import REPAIRED_NAMES_SQL, Rules, may_change, plain_form, repair, repair_array

# Name columns of each staging table: (table, column, holds an array of names).
NAME_COLUMNS = [
    ("staged_matches", "team1_players", True),
    ("staged_matches", "team2_players", True),
    ("staged_deliveries", "batter", False),
    ("staged_deliveries", "bowler", False),
    ("staged_deliveries", "non_striker", False),
    ("staged_wickets", "player_out", False),
]


def changed_names(staging: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """(name, fixed) for every distinct staged name a repair changes, written as a
    table under the shared folder, so the planner knows its size on disk."""
    matches, deliveries = staging["staged_matches"], staging["staged_deliveries"]
    wickets = staging["staged_wickets"]
    spark = matches.sparkSession
    names = (matches.select(F.explode(F.concat(F.coalesce("team1_players", F.array()),
                                               F.coalesce("team2_players", F.array()))).alias("name"))
             .unionByName(deliveries.select(F.explode(F.array("batter", "bowler", "non_striker")).alias("name")))
             .unionByName(wickets.select(F.col("player_out").alias("name"))))
    candidates = names.where(may_change("name", rules)).distinct()
    changed = (candidates.select("name", repair("name", rules).alias("fixed"))
               .where(F.col("name") != F.col("fixed")))
    folder = new_run_dir(spark, "changed-names")
    changed.write.parquet(folder)
    return spark.read.parquet(folder)


def _looked_up(df: DataFrame, columns: list[str], fixes: DataFrame) -> DataFrame:
    order = df.columns
    for col in columns:
        lookup = fixes.select(F.col("name").alias(col), F.col("fixed").alias("_fixed"))
        df = (df.join(lookup, col, "left")
              .withColumn(col, F.coalesce("_fixed", col)).drop("_fixed"))
    return df.select(*order)


def _repaired(table: str, rules: Rules) -> dict:
    return {col: (repair_array(col, rules) if is_array else repair(col, rules))
            for t, col, is_array in NAME_COLUMNS if t == table}


def tidy_rosters(matches: DataFrame, rules: Rules) -> DataFrame:
    """Both rosters with every element repaired; order and length unchanged."""
    return matches.withColumns(_repaired("staged_matches", rules))


def tidy_deliveries(deliveries: DataFrame, rules: Rules, fixes: DataFrame | None = None) -> DataFrame:
    """Batter, bowler and non-striker repaired; other text stays exactly as it was.
    With ``fixes`` (see ``changed_names``) the names are looked up instead."""
    if fixes is not None:
        return _looked_up(deliveries, ["batter", "bowler", "non_striker"], fixes)
    return deliveries.withColumns(_repaired("staged_deliveries", rules))


def tidy_wickets(wickets: DataFrame, rules: Rules, fixes: DataFrame | None = None) -> DataFrame:
    """The dismissed player repaired; the kind is copied."""
    if fixes is not None:
        return _looked_up(wickets, ["player_out"], fixes)
    return wickets.withColumns(_repaired("staged_wickets", rules))


def tidy_staging(staging: Mapping[str, DataFrame], rules: Rules | Callable[[], Rules]) -> LazyTables:
    """Staging with all six name columns repaired, each table planned on first use.

    ``rules`` may be a function that loads them, so a job that needs no repaired
    table never reads them.
    """
    memo: dict[str, object] = {}

    def get_rules() -> Rules:
        if "rules" not in memo:
            memo["rules"] = rules() if callable(rules) else rules
        return memo["rules"]

    def fixes() -> DataFrame | None:
        if "fixes" not in memo:
            memo["fixes"] = changed_names(staging, get_rules()) if get_rules() else None
        return memo["fixes"]

    factories = {t: (lambda t=t: staging[t]) for t in staging}
    factories["staged_matches"] = lambda: tidy_rosters(staging["staged_matches"], get_rules())
    factories["staged_deliveries"] = lambda: tidy_deliveries(staging["staged_deliveries"], get_rules(), fixes())
    factories["staged_wickets"] = lambda: tidy_wickets(staging["staged_wickets"], get_rules(), fixes())
    return LazyTables(factories)


def tidy_report(staging: Mapping[str, DataFrame], rules: Rules, fixes: DataFrame | None = None) -> DataFrame:
    """Rows whose value a repair changes, per table and name column: always six rows.

    Rosters are compared element-wise in one aggregate pass over the matches; the
    other columns count the rows whose name is in the map of changed names.
    """
    fixes = fixes if fixes is not None else changed_names(staging, rules)
    rosters = _repaired("staged_matches", rules)
    counts = staging["staged_matches"].agg(*[
        F.count_if(~F.col(col).eqNullSafe(expr)).alias(col) for col, expr in rosters.items()])
    parts = [counts.select(F.explode(F.array(*[
        F.struct(F.lit("staged_matches").alias("table_name"), F.lit(col).alias("column_name"),
                 F.col(col).cast("bigint").alias("rows_changed")) for col in rosters])).alias("r")).select("r.*")]
    for table, col, is_array in NAME_COLUMNS:
        if is_array:
            continue
        changed = staging[table].select(col).join(fixes.select(F.col("name").alias(col)), col, "left_semi")
        parts.append(changed.agg(F.count("*").alias("rows_changed")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "rows_changed"))
    return reduce(DataFrame.unionByName, parts)


def derive_name_fixes(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Repairs that the staged names themselves suggest: bad_text, good_text and uses (how often the name stands in staging).

    Different names with one plain form are spellings of one name; each that isn't plain is repaired to it. An accented name
    without another spelling is left alone. Rows are counted by name first, so only distinct names are compared.
    """
    matches, deliveries, wickets = (staging[t] for t in ("staged_matches", "staged_deliveries", "staged_wickets"))
    rosters = F.explode(F.concat(F.coalesce("team1_players", F.array()), F.coalesce("team2_players", F.array())))
    # Deliveries are counted by their three names together before these are taken apart.
    trios = deliveries.groupBy("batter", "bowler", "non_striker").agg(F.count("*").alias("n"))
    names = (matches.select(rosters.alias("name"), F.lit(1).cast("bigint").alias("n"))
             .unionByName(trios.select(F.explode(F.array("batter", "bowler", "non_striker")).alias("name"), "n"))
             .unionByName(wickets.select(F.col("player_out").alias("name"), F.lit(1).cast("bigint").alias("n"))))
    counted = (names.where(F.col("name").isNotNull()).groupBy("name").agg(F.sum("n").alias("uses"))
               .select(plain_form("name").alias("good_text"), F.struct(F.col("name").alias("bad_text"), "uses").alias("spelling")))
    return (counted.groupBy("good_text").agg(F.collect_list("spelling").alias("spellings")).where(F.size("spellings") > 1)
            .select("good_text", F.inline("spellings")).where(F.col("bad_text") != F.col("good_text"))
            .select("bad_text", "good_text", "uses"))


# Reference SQL (DuckDB), over the staged tables registered under their own names.
TIDY_DELIVERIES_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """
SELECT delivery_id, batter, bowler, non_striker FROM deliveries
"""

TIDY_WICKETS_SQL = "WITH RECURSIVE " + REPAIRED_NAMES_SQL + """
SELECT wicket_id, player_out, kind FROM wickets
"""
