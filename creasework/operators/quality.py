"""Data-quality checks of staging and of the star built from it.

Five general checks cover the load report: row counts compared, keys missing from the
star, repeated keys, NULL parent keys, and parents without children. Constraint
checks (primary keys, foreign keys, mandatory columns, text widths) return the
offending rows or counts instead of failing a write, since Parquet enforces none.

Every check is an aggregate or an anti-join, so it runs distributed; only one-row
results are ever combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.operators.star import deliveries_without_players
from creasework.schemas import FOREIGN_KEYS, NOT_NULL, NOT_OUT_KINDS, PRIMARY_KEYS, TEXT_WIDTHS

Tables = dict[str, DataFrame]

# Staging table -> its star table, for count reconciliation.
STAR_OF_STAGING = [
    ("staged_matches", "fact_match"),
    ("staged_innings", "dim_innings"),
    ("staged_overs", "dim_overs"),
    ("staged_deliveries", "dim_deliveries"),
    ("staged_wickets", "dim_wicket"),
]

WARNING_CHECKS = {"matches_without_innings", "innings_without_overs"}


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count("*").alias(alias))


def _star_table(star: Tables, name: str) -> DataFrame:
    """A star table for counting; deliveries and dismissals without resolving their players."""
    if name == "dim_wicket" and "spelled_wickets" in star:
        return star["spelled_wickets"]
    return deliveries_without_players(star) if name == "dim_deliveries" else star[name]


def reconcile_counts(staging: Tables, star: Tables) -> DataFrame:
    """Row counts of each staging table beside its star table."""
    parts = [_count(staging[s], "staging_row_count").crossJoin(_count(_star_table(star, t), "star_schema_row_count"))
             .select(F.lit(s).alias("table_name"), "staging_row_count", "star_schema_row_count")
             for s, t in STAR_OF_STAGING]
    return reduce(DataFrame.unionByName, parts)


def missing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of ``source`` absent from ``target``."""
    return (source.select(key).where(F.col(key).isNotNull()).distinct()
            .join(target.select(key), key, "left_anti"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values held by more than one row, with their row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def duplicate_files(matches: DataFrame) -> DataFrame:
    """Source files staged as more than one match, with those match ids ascending."""
    return (matches.where(F.col("source_filename").isNotNull())
            .groupBy("source_filename")
            .agg(F.count("*").alias("n"), F.array_sort(F.collect_list("match_id")).alias("match_ids"))
            .where(F.col("n") > 1))


def null_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias(alias))


def null_parent_keys(star: Tables) -> DataFrame:
    """NULL parent keys in the innings bridge, the overs and the deliveries."""
    return (null_count(star["match_innings_bridge"], "match_id", "null_matches")
            .crossJoin(null_count(star["dim_overs"], "innings_id", "null_innings"))
            .crossJoin(null_count(deliveries_without_players(star), "over_id", "null_overs")))


def childless(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows with no child row on ``key``."""
    return parent.join(child.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def matches_without_innings(star: Tables) -> DataFrame:
    return childless(star["fact_match"], star["match_innings_bridge"], "match_id")


def innings_without_overs(star: Tables) -> DataFrame:
    return childless(star["dim_innings"], star["dim_overs"], "innings_id")


def load_checks(staging: Tables, star: Tables) -> DataFrame:
    """The fourteen load checks: check_name, staging_count, star_count, offending.

    Counts are filled for the five count checks only; offending is the absolute
    count difference there and the number of returned rows elsewhere.
    """
    null_long = F.lit(None).cast("bigint")
    parts = []
    for (s, t), name in zip(STAR_OF_STAGING, ["count_matches", "count_innings", "count_overs",
                                                 "count_deliveries", "count_wickets"]):
        parts.append(_count(staging[s], "staging_count").crossJoin(_count(_star_table(star, t), "star_count"))
                     .select(F.lit(name).alias("check_name"), "staging_count", "star_count",
                             F.abs(F.col("staging_count") - F.col("star_count")).alias("offending")))

    def rows(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("offending")).select(
            F.lit(name).alias("check_name"), null_long.alias("staging_count"),
            null_long.alias("star_count"), "offending")

    parts += [
        rows("missing_matches", missing_keys(staging["staged_matches"], star["fact_match"], "match_id")),
        rows("missing_innings", missing_keys(staging["staged_innings"], star["dim_innings"], "innings_id")),
        rows("duplicate_staged_matches", duplicate_keys(staging["staged_matches"], "match_id")),
        rows("duplicate_fact_matches", duplicate_keys(star["fact_match"], "match_id")),
    ]
    nulls = null_parent_keys(star)
    parts.append(nulls.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), null_long.alias("staging_count"), null_long.alias("star_count"),
                 F.col(name).alias("offending")) for name in nulls.columns]))))
    parts += [
        rows("matches_without_innings", matches_without_innings(star)),
        rows("innings_without_overs", innings_without_overs(star)),
    ]
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(tables: Tables) -> DataFrame:
    """Key values that are NULL in any part or repeated, per table."""
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        if table not in tables:
            continue
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        grouped = tables[table].groupBy(*keys).agg(F.count("*").alias("n"))
        bad = grouped.where(any_null | (F.col("n") > 1))
        parts.append(bad.select(
            F.lit(table).alias("table_name"),
            F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
            .alias("key_value"),
            "n"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Per declared foreign key, child rows whose non-null value has no parent.

    Every child table is read once, and its rows are counted per key value before they
    meet the parents, so a value that a tenth of all rows share moves as one row a task.
    """
    declared = [k for k in FOREIGN_KEYS if k[0] in tables and k[2] in tables]

    def values(child: str) -> DataFrame:
        entries = [F.struct(F.lit(i).alias("fk"), F.lit(parent).alias("parent_table"), F.col(col).cast("bigint").alias("value"))
                   for i, (table, col, parent, _) in enumerate(declared) if table == child]
        return (tables[child].select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
                .groupBy("fk", "parent_table", "value").agg(F.count("*").alias("n")))

    used = reduce(DataFrame.unionByName, [values(child) for child in dict.fromkeys(k[0] for k in declared)])
    known = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("parent_table"), F.col(key).cast("bigint").alias("value"))
        for parent, key in dict.fromkeys((k[2], k[3]) for k in declared)])
    orphans = used.join(known, ["parent_table", "value"], "left_anti").groupBy("fk").agg(F.sum("n").alias("n"))
    keys = used.sparkSession.createDataFrame([(i, *k[:3]) for i, k in enumerate(declared)],
                                             "fk int, table_name string, column_name string, parent_table string")
    return keys.join(orphans, "fk", "left").select(
        "table_name", "column_name", "parent_table", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"))


def not_null_violations(tables: Tables) -> DataFrame:
    """NULL counts of mandatory columns, one row per column holding any NULL."""
    parts = []
    for table, cols in NOT_NULL.items():
        if table not in tables:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("nulls")) for c in cols])).alias("r")).select("r.*")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts).where(F.col("nulls") > 0)


def length_violations(tables: Tables) -> DataFrame:
    """Distinct staged text values longer than their declared width, in characters."""
    parts = []
    for table, widths in TEXT_WIDTHS.items():
        if table not in tables:
            continue
        any_long = reduce(lambda a, b: a | b, [F.length(F.col(c).cast("string")) > w
                                               for c, w in widths.items()])
        df = tables[table].where(any_long)
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                     F.lit(w).alias("width")) for c, w in widths.items()])).alias("v")).select("v.*")
        too_long = values.where(F.col("value").isNotNull() & (F.length("value") > F.col("width")))
        parts.append(too_long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value",
                             F.length("value").alias("length"), "n"))
    return reduce(DataFrame.unionByName, parts)


def wicket_flag_mismatches(staging: Tables) -> DataFrame:
    """Deliveries flagged as taking a wicket with no dismissal row, and dismissal rows
    on deliveries not flagged: delivery_id, wicket_taken, dismissals and issue.

    A flag with an empty dismissal list is how the files mark some deliveries, so the
    first kind is informational; the second means a dismissal was staged without
    its delivery being marked. Dismissals are counted per delivery before the join.
    """
    per_delivery = staging["staged_wickets"].groupBy("delivery_id").agg(F.count("*").alias("dismissals"))
    joined = (staging["staged_deliveries"].select("delivery_id", "wicket_taken")
              .join(per_delivery, "delivery_id", "left")
              .withColumn("dismissals", F.coalesce("dismissals", F.lit(0)).cast("bigint")))
    issue = (F.when(F.col("wicket_taken") & (F.col("dismissals") == 0), F.lit("flag_without_dismissal"))
             .when(~F.coalesce(F.col("wicket_taken"), F.lit(False)) & (F.col("dismissals") > 0),
                   F.lit("dismissal_without_flag")))
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull())


def failed_checks(checks: DataFrame) -> DataFrame:
    """Load checks that must stop a refresh: any nonzero check except the warnings."""
    return checks.where((F.col("offending") > 0) & ~F.col("check_name").isin(*WARNING_CHECKS))


def unconfirmed_results(staging: dict[str, DataFrame]) -> DataFrame:
    """Matches with a recorded margin that their deliveries don't confirm, with the margin and runs computed from these.

    Deliveries are summed by over and innings before they meet their match. Revised targets aren't staged, so such matches are listed too.
    """
    outs = (staging["staged_wickets"].where(F.col("kind").isNotNull() & ~F.col("kind").isin(*NOT_OUT_KINDS))
            .groupBy("delivery_id").agg(F.count("*").alias("outs")))
    by_over = (staging["staged_deliveries"].select("delivery_id", "over_id", "total_runs").join(outs, "delivery_id", "left")
               .groupBy("over_id").agg(F.sum("total_runs").alias("runs"), F.sum("outs").alias("outs")))
    by_innings = (staging["staged_overs"].select("over_id", "innings_id").join(by_over, "over_id")
                  .groupBy("innings_id").agg(F.sum("runs").alias("runs"), F.sum("outs").alias("outs")))
    matches = (staging["staged_matches"].where(F.col("win_type").isNotNull())
               .select("match_id", "source_filename", "winning_team", "win_type", "win_margin"))
    zero = F.lit(0).cast("bigint")
    played = (staging["staged_innings"].select("innings_id", "match_id", "innings_number", "team").join(by_innings, "innings_id", "left")
              .join(matches.select("match_id", "winning_team"), "match_id")
              .withColumns({"won": F.coalesce(F.col("team") == F.col("winning_team"), F.lit(False)), "runs": F.coalesce("runs", zero), "outs": F.coalesce("outs", zero)}))
    sides = played.groupBy("match_id").agg(
        F.sum(F.when(F.col("won"), F.col("runs"))).alias("winner_runs"), F.sum(F.when(~F.col("won"), F.col("runs"))).alias("other_runs"),
        F.sum(F.when(F.col("won"), -1).otherwise(1)).alias("more_innings"),
        F.max_by("outs", F.when(F.col("won"), F.struct("innings_number", "innings_id"))).alias("last_outs"))
    margin = (F.when(F.col("win_type") == "runs", F.col("winner_runs") - F.col("other_runs"))
              .when(F.col("win_type") == "innings", F.coalesce("more_innings", zero)).when(F.col("win_type") == "wickets", 10 - F.col("last_outs")))
    checked = (matches.join(sides, "match_id", "left")
               .withColumns({"winner_runs": F.coalesce("winner_runs", zero), "other_runs": F.coalesce("other_runs", zero)})
               .withColumn("computed_margin", margin.cast("int")))
    confirmed = (F.col("winner_runs") > F.col("other_runs")) & (F.col("computed_margin") == F.col("win_margin"))
    return (checked.where(~F.coalesce(confirmed, F.lit(False)))
            .select("match_id", "source_filename", "winning_team", "win_type", "win_margin", "computed_margin", "winner_runs", "other_runs"))


# Reference SQL (DuckDB), over the staged tables registered under their own names.
DUPLICATE_STAGED_MATCHES_SQL = """
SELECT match_id, count(*) AS n FROM staged_matches WHERE match_id IS NOT NULL
GROUP BY match_id HAVING count(*) > 1
"""

DUPLICATE_STAGED_FILES_SQL = """
SELECT source_filename, count(*) AS n, list(match_id ORDER BY match_id) AS match_ids
FROM staged_matches WHERE source_filename IS NOT NULL
GROUP BY source_filename HAVING count(*) > 1
"""

LENGTH_VIOLATIONS_SQL = """
WITH text_values AS (
  SELECT 'staged_matches' AS table_name, c.column_name, c.value, c.width FROM staged_matches,
    LATERAL (VALUES ('city', city, 100), ('match_type', match_type, 50), ('result', result, 50),
                    ('team1', team1, 50), ('team2', team2, 50), ('winning_team', winning_team, 50),
                    ('win_type', win_type, 50), ('win_margin', CAST(win_margin AS VARCHAR), 50),
                    ('source_filename', source_filename, 50)) c(column_name, value, width)
  UNION ALL
  SELECT 'staged_innings', 'team', team, 100 FROM staged_innings
  UNION ALL
  SELECT 'staged_deliveries', c.column_name, c.value, c.width FROM staged_deliveries,
    LATERAL (VALUES ('batter', batter, 100), ('bowler', bowler, 100),
                    ('non_striker', non_striker, 100)) c(column_name, value, width)
  UNION ALL
  SELECT 'staged_wickets', c.column_name, c.value, c.width FROM staged_wickets,
    LATERAL (VALUES ('player_out', player_out, 100), ('kind', kind, 100)) c(column_name, value, width))
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS n
FROM text_values WHERE value IS NOT NULL AND length(value) > width
GROUP BY table_name, column_name, value
"""

RECONCILE_STAGING_STAR_COUNTS_SQL = """
WITH teams AS (
  SELECT team1 AS team_name FROM staged_matches WHERE team1 IS NOT NULL
  UNION SELECT team2 FROM staged_matches WHERE team2 IS NOT NULL)
SELECT 'staged_matches' AS table_name, (SELECT count(*) FROM staged_matches) AS staging_row_count,
       (SELECT count(*) FROM staged_matches) AS star_schema_row_count
UNION ALL
SELECT 'staged_innings', (SELECT count(*) FROM staged_innings),
       (SELECT count(*) FROM staged_innings WHERE team IN (SELECT team_name FROM teams))
UNION ALL
SELECT 'staged_overs', (SELECT count(*) FROM staged_overs), (SELECT count(*) FROM staged_overs)
UNION ALL
SELECT 'staged_deliveries', (SELECT count(*) FROM staged_deliveries),
       (SELECT count(*) FROM staged_deliveries
        WHERE batter IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL)
UNION ALL
SELECT 'staged_wickets', (SELECT count(*) FROM staged_wickets),
       (SELECT count(*) FROM staged_wickets WHERE player_out IS NOT NULL)
"""

NULL_PARENT_KEY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM staged_innings WHERE match_id IS NULL) AS null_matches,
       (SELECT count(*) FROM staged_overs WHERE innings_id IS NULL) AS null_innings,
       (SELECT count(*) FROM staged_deliveries
        WHERE over_id IS NULL AND batter IS NOT NULL AND bowler IS NOT NULL
          AND non_striker IS NOT NULL) AS null_overs
"""

WICKET_FLAG_MISMATCHES_SQL = """
WITH per_delivery AS (SELECT delivery_id, count(*) AS dismissals FROM staged_wickets GROUP BY delivery_id),
joined AS (
  SELECT d.delivery_id, d.wicket_taken, coalesce(p.dismissals, 0) AS dismissals
  FROM staged_deliveries d LEFT JOIN per_delivery p USING (delivery_id))
SELECT delivery_id, wicket_taken, dismissals,
       CASE WHEN wicket_taken AND dismissals = 0 THEN 'flag_without_dismissal'
            ELSE 'dismissal_without_flag' END AS issue
FROM joined
WHERE (wicket_taken AND dismissals = 0) OR (NOT coalesce(wicket_taken, false) AND dismissals > 0)
"""


UNCONFIRMED_RESULTS_SQL = """
WITH outs AS (
  SELECT delivery_id, count(*) AS n FROM staged_wickets WHERE kind NOT IN ('retired hurt', 'retired not out') GROUP BY delivery_id),
scores AS (
  SELECT i.match_id, i.innings_id, i.innings_number, i.team, coalesce(sum(d.total_runs), 0) AS runs, coalesce(sum(w.n), 0) AS outs
  FROM staged_innings i LEFT JOIN staged_overs o USING (innings_id) LEFT JOIN staged_deliveries d USING (over_id) LEFT JOIN outs w USING (delivery_id)
  GROUP BY i.match_id, i.innings_id, i.innings_number, i.team),
sides AS (
  SELECT m.match_id, m.source_filename, m.winning_team, m.win_type, TRY_CAST(m.win_margin AS INTEGER) AS win_margin,
         (SELECT coalesce(sum(runs), 0) FROM scores s WHERE s.match_id = m.match_id AND s.team = m.winning_team) AS winner_runs,
         (SELECT coalesce(sum(runs), 0) FROM scores s WHERE s.match_id = m.match_id AND s.team IS DISTINCT FROM m.winning_team) AS other_runs,
         (SELECT count(*) FROM scores s WHERE s.match_id = m.match_id AND s.team = m.winning_team) AS innings_won,
         (SELECT count(*) FROM scores s WHERE s.match_id = m.match_id) AS innings,
         (SELECT arg_max(outs, (innings_number, innings_id)) FROM scores s WHERE s.match_id = m.match_id AND s.team = m.winning_team) AS last_outs
  FROM staged_matches m WHERE m.win_type IS NOT NULL),
checked AS (
  SELECT *, CAST(CASE win_type WHEN 'runs' THEN winner_runs - other_runs WHEN 'innings' THEN innings - 2 * innings_won
                               WHEN 'wickets' THEN 10 - last_outs END AS INTEGER) AS computed_margin FROM sides)
SELECT match_id, source_filename, winning_team, win_type, win_margin, computed_margin, CAST(winner_runs AS BIGINT), CAST(other_runs AS BIGINT)
FROM checked WHERE NOT coalesce(winner_runs > other_runs AND computed_margin = win_margin, false)
"""
