"""Loading landed match files into staging, and keeping staging clean.

Every operation here writes its new data first and then publishes all of it at
once (see ``sources.warehouse``), so a run that stops half way
leaves staging as it was and can simply be run again.

A load parses each current file exactly once: the classification of every current
file, together with the parsed document of the valid ones, is written as a nested
Parquet table (``landed``). That turns thousands of small JSON bodies into one
columnar table and cuts the lineage, and the five staging tables are then exploded
from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasework import session
from creasework.functions.names import Rules
from creasework.operators import cleanse, flatten, keys, quality, validate
from creasework.operators import star as star_ops
from creasework.schemas import STAGING_COLUMNS, STAGING_KEYS, STAGING_PARENTS, STAGING_TABLES, STAR_TABLES
from creasework.sources.documents import by_arrivals, current_files, parse_documents
from creasework.sources.warehouse import EVENT_WICKETS, QUARANTINE, STREAM_LOG, Warehouse

REPORT_COLUMNS = STAGING_COLUMNS["staged_matches"][:-1]


@dataclass
class LoadResult:
    """What one load wrote: the new matches with their child counts, and the
    classification of every current file."""
    report: DataFrame
    landed: DataFrame


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def staged_id_bases(staging: dict[str, DataFrame]) -> dict[str, int]:
    """The largest id of each staging table (0 for an empty one), in one job."""
    parts = [staging[t].agg(F.coalesce(F.max(k), F.lit(0)).cast("bigint").alias(t))
             for t, k in STAGING_KEYS.items()]
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(part)
    values = row.collect()[0]
    return {t: int(values[t]) for t in STAGING_KEYS}


def latest_files(match_files: DataFrame) -> DataFrame:
    """The rows of ``current_files``, found by comparing only the names that arrived more than once."""
    once, several = by_arrivals(match_files)
    return once.unionByName(current_files(several))


def earliest_valid(classified: DataFrame) -> DataFrame:
    """For each stem its earliest valid arrival, and all of its invalid ones."""
    valid = F.col("problem").isNull()
    order = Window.partitionBy("stem", valid).orderBy("received_at", "file_name")
    return classified.withColumn("_rank", F.row_number().over(order)).where(~valid | (F.col("_rank") == 1)).drop("_rank")


def known_stems(staged: DataFrame) -> DataFrame:
    """The list of known stems, written as a table: the planner knows its size and sends it to the files while it is small, instead of shuffling their bodies."""
    return session.written(staged, "known-stems")


def classified(files: DataFrame, staged: DataFrame, revisions: bool = False) -> DataFrame:
    """The classification of every file, with its parsed document when valid, and whether its stem is already staged.

    ``staged`` lists known stems once each with ``already_staged``; its other columns are put beside the stem's
    files, so that no later step has to join whole documents with them. Files of staged stems are only listed, without being parsed or classified, unless
    ``revisions`` asks for them.
    """
    known = [c for c in staged.columns if c not in ("stem", "already_staged")]
    files = files.join(staged, "stem", "left")
    files = files.withColumn("already_staged", F.coalesce("already_staged", F.lit(False)))
    wanted = F.lit(revisions) | ~F.col("already_staged")
    parsed = parse_documents(files.withColumn("body", F.when(wanted, F.col("body"))))
    return (validate.classify(parsed).withColumn("problem", F.when(wanted, F.col("problem")))
            .select("file_name", "stem", "received_at", "problem", "missing_path", "already_staged", *known,
                    F.when(F.col("problem").isNull(), F.col("doc")).alias("doc")))


def classified_arrivals(match_files: DataFrame, staged: DataFrame) -> DataFrame:
    """The earliest valid arrival of every stem, and all invalid ones, classified. Only stems that arrived more than once are
    compared; their bodies are brought together before they are parsed, so that no parsed document has to move."""
    once, several = by_arrivals(match_files)
    together = several.repartition("stem").dropDuplicates(["stem", "received_at"])
    return classified(once, staged).unionByName(earliest_valid(classified(together, staged)))


def land(warehouse: Warehouse, files: DataFrame, load: str) -> DataFrame:
    """Write classified files; returns the written table with positions."""
    return keys.with_positions(warehouse.write(load, "landed", files))


def staging_rows(docs: DataFrame, bases: dict[str, int], load_ts: dt.datetime) -> dict[str, DataFrame]:
    """The five staging tables of a batch of valid documents, and its ``report``.

    ``docs`` holds stem, received_at, doc and position; see ``operators.keys`` for the keys.
    """
    width = keys.slot_widths(docs)
    ts = F.lit(load_ts).cast("timestamp").alias("load_timestamp")
    base = {t: F.lit(bases[t]).cast("bigint") for t in STAGING_TABLES}
    innings_slot = F.col("position") * width["innings"] + F.col("innings_number")
    over_slot = innings_slot * width["overs"] + F.col("over_position")
    delivery_slot = over_slot * width["deliveries"] + F.col("delivery_number")
    wicket_slot = delivery_slot * width["wickets"] + F.col("wicket_position")
    match_id = (base["staged_matches"] + F.col("position")).alias("match_id")
    innings_id = (base["staged_innings"] + innings_slot).alias("innings_id")
    over_id = (base["staged_overs"] + over_slot).alias("over_id")
    delivery_id = (base["staged_deliveries"] + delivery_slot).alias("delivery_id")
    wicket_id = (base["staged_wickets"] + wicket_slot).alias("wicket_id")

    keep = ["stem", "position"]
    flat_matches = flatten.match_rows(docs, keep=["position", "doc", "received_at"])
    innings = flatten.innings_rows(docs, keep)
    overs = flatten.over_rows(innings, keep)
    deliveries = flatten.delivery_rows(overs, keep)
    wickets = flatten.wicket_rows(deliveries, keep)
    match_fields = [c for c in REPORT_COLUMNS if c != "match_id"]
    return {
        "staged_matches": flat_matches.select(match_id, *match_fields, ts),
        "staged_innings": innings.select(innings_id, match_id, "innings_number", "team", ts),
        "staged_overs": overs.select(over_id, innings_id, "over_number", ts),
        "staged_deliveries": deliveries.select(
            delivery_id, over_id, "batter", "bowler", "non_striker", "delivery_number",
            "total_runs", "batter_runs", "extras", "wicket_taken", ts),
        "staged_wickets": wickets.select(wicket_id, delivery_id, "player_out", "kind", ts),
        "report": flat_matches.select(match_id, *match_fields, *[
            v.alias(k) for k, v in flatten.child_counts("doc").items()], "received_at"),
    }


# Tables of one batch written at the same time; each write is its own Spark job.
CONCURRENT_WRITES = 2


def write_batch(warehouse: Warehouse, load: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every table of a load and return the tables as read back.

    The writes are submitted as concurrent Spark jobs, so small tables do not wait
    for one another and the cluster stays busy. Nothing is published here: a failed
    write leaves folders that no reader takes.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(warehouse.write, load, name, df) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def cascade(staging: dict[str, DataFrame], removed_matches: DataFrame) -> dict[str, DataFrame]:
    """Ids of the removed matches and of every staged innings, over and delivery below them, level by level.

    Each level is a semi-join of a child table with its removed parents. The ids are written as tables, so the planner
    knows how few they are: under the broadcast threshold they are sent to every task and the staging tables aren't shuffled.
    """
    removed = {"staged_matches": session.written(removed_matches.select("match_id").distinct(), "removed-ids")}
    for table, parent_id, parent in STAGING_PARENTS[:-1]:
        removed[table] = session.written(staging[table].join(removed[parent], parent_id, "left_semi").select(STAGING_KEYS[table]), "removed-ids")
    return removed


def remaining(staging: dict[str, DataFrame], removed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging without the removed matches and all rows below them: one anti-join per table, of children with their removed parents."""
    by = {"staged_matches": ("match_id", "staged_matches")} | {table: (parent_id, parent) for table, parent_id, parent in STAGING_PARENTS}
    return {t: staging[t].join(removed[parent], key, "left_anti").select(*STAGING_COLUMNS[t]) for t, (key, parent) in by.items()}


def _is_empty(df: DataFrame) -> bool:
    return not df.limit(1).collect()


# Operations ------------------------------------------------------------------------
def _quarantined(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Invalid files of a load that aren't in quarantine yet."""
    return validate.invalid_files(landed).join(warehouse.table(QUARANTINE), ["file_name", "received_at"], "left_anti")


def ingest(warehouse: Warehouse, match_files: DataFrame, load_ts: dt.datetime | None = None) -> LoadResult:
    """Stage every valid current file whose stem is not staged yet; quarantine the
    invalid ones. Adds nothing when run again on the same input."""
    staging = warehouse.staging()
    load = warehouse.new_load()
    staged = known_stems(staging["staged_matches"].select(F.col("source_filename").alias("stem"), F.lit(True).alias("already_staged")).distinct())
    landed = land(warehouse, classified(latest_files(match_files), staged), load)
    fresh = landed.where(~F.col("already_staged"))
    docs = fresh.where(F.col("problem").isNull()).select("stem", "received_at", "doc", "position")
    tables = staging_rows(docs, staged_id_bases(staging), load_ts or _now())
    written = write_batch(warehouse, load, {**tables, QUARANTINE: _quarantined(warehouse, fresh)})
    if not _is_empty(written["report"]) or not _is_empty(written[QUARANTINE]):
        warehouse.publish(added=[(load, t) for t in (*STAGING_TABLES, QUARANTINE)])
    return LoadResult(report=written["report"], landed=landed)


def load_report(landed: DataFrame) -> DataFrame:
    """One row: current files, loaded, skipped as already staged, quarantined."""
    skipped = F.col("already_staged")
    valid = F.col("problem").isNull()
    return landed.agg(
        F.count("*").alias("n_current"),
        F.count_if(~skipped & valid).alias("n_loaded"),
        F.count_if(skipped).alias("n_skipped"),
        F.count_if(~skipped & ~valid).alias("n_quarantined"))


def upsert(warehouse: Warehouse, match_files: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Insert valid current files with new stems; replace staged matches (all copies,
    with their children) whose file arrived again after their last load.

    Returns one row per applied file: source_filename, action, received_at, match_id.
    """
    staging = warehouse.staging()
    kept_load, load = warehouse.new_load(), warehouse.new_load()
    staged = known_stems(staging["staged_matches"].groupBy(F.col("source_filename").alias("stem"))
                         .agg(F.lit(True).alias("already_staged"), F.max("load_timestamp").alias("last_load")))
    landed = land(warehouse, classified(latest_files(match_files), staged, revisions=True), load)
    action = (F.when(F.col("last_load").isNull(), F.lit("insert"))
              .when(F.col("received_at") > F.col("last_load"), F.lit("replace")))
    applied = landed.where(F.col("problem").isNull()).withColumn("action", action).where(F.col("action").isNotNull())
    docs = applied.select("stem", "received_at", "doc", "position")
    tables = staging_rows(docs, staged_id_bases(staging), load_ts or _now())
    replaced = staging["staged_matches"].join(
        applied.where(F.col("action") == "replace").select(F.col("stem").alias("source_filename")),
        "source_filename", "left_semi")
    written = write_batch(warehouse, load, {**tables, QUARANTINE: _quarantined(warehouse, landed)})
    report = (written["report"]
              .join(applied.select(F.col("stem").alias("source_filename"), "action", "received_at"),
                    ["source_filename", "received_at"])
              .select("source_filename", "action", "received_at", "match_id"))
    report = warehouse.write(load, "applied", report)
    whole = rewrite_without(warehouse, kept_load, staging, replaced)
    warehouse.publish(added=[(load, t) for t in (*STAGING_TABLES, QUARANTINE)], whole=whole)
    return report


def rewrite_without(warehouse: Warehouse, load: str, staging: dict[str, DataFrame], removed: DataFrame) -> list[tuple[str, str]]:
    """Write all staging tables without some matches and their children, if there are any; returns what to publish as whole tables."""
    if _is_empty(removed):
        return []
    write_batch(warehouse, load, remaining(staging, cascade(staging, removed)))
    return [(load, t) for t in STAGING_TABLES]


def stage_arrivals(warehouse: Warehouse, match_files: DataFrame, wickets_of: Callable[[DataFrame, dict[str, DataFrame]], DataFrame],
                   load_ts: dt.datetime | None = None) -> None:
    """Stage one batch of a stream of landed files: the earliest valid arrival of every stem that wasn't staged before the stream.

    Batches may hold arrivals in any order. A stem that an earlier batch loaded from a later arrival is replaced, with its
    children, so the tables end the same however the files are dealt over batches. A batch that runs again finds its arrivals loaded.
    Invalid arrivals are quarantined. ``wickets_of`` counts the wickets by event and bowler of some matches and their staging rows; the running
    count takes the new matches in and the replaced ones out.
    """
    staging, log = warehouse.staging(), warehouse.table(STREAM_LOG)
    kept_load, load = warehouse.new_load(), warehouse.new_load()
    streamed = log.select(F.col("source_filename").alias("stem"), F.lit(False).alias("already_staged"), F.col("received_at").alias("loaded_at"))
    before = (staging["staged_matches"].select(F.col("source_filename").alias("stem"), F.lit(True).alias("already_staged")).distinct()
              .join(streamed, "stem", "left_anti"))
    landed = land(warehouse, classified_arrivals(match_files, known_stems(before.unionByName(streamed, allowMissingColumns=True))), load)
    fresh = landed.where(~F.col("already_staged"))
    docs = (fresh.where(F.col("problem").isNull()).where("loaded_at is null or received_at < loaded_at")
            .select("stem", "received_at", "doc", "position"))
    tables = staging_rows(docs, staged_id_bases(staging), load_ts or _now())
    written = write_batch(warehouse, load, {**tables, QUARANTINE: _quarantined(warehouse, fresh)})
    loaded = warehouse.write(load, STREAM_LOG, written["report"])
    if _is_empty(loaded) and _is_empty(written[QUARANTINE]):
        return
    replaced = log.join(loaded.select("source_filename"), "source_filename", "left_semi")
    whole = rewrite_without(warehouse, kept_load, staging, replaced)
    wickets = warehouse.table(EVENT_WICKETS).unionByName(wickets_of(loaded, written))
    if whole:
        warehouse.write(kept_load, STREAM_LOG, log.join(loaded.select("source_filename"), "source_filename", "left_anti"))
        whole.append((kept_load, STREAM_LOG))
        gone = wickets_of(replaced, staging).withColumn("wickets_taken", -F.col("wickets_taken"))
        wickets = wickets.unionByName(gone)
    wickets = wickets.groupBy("event_name", "player_name").agg(F.sum("wickets_taken").alias("wickets_taken")).where("wickets_taken > 0")
    warehouse.write(load, EVENT_WICKETS, wickets)
    warehouse.publish(added=[(load, t) for t in (*STAGING_TABLES, QUARANTINE, STREAM_LOG)], whole=[*whole, (load, EVENT_WICKETS)])


def dedupe(warehouse: Warehouse) -> DataFrame:
    """Remove matches staged more than once from one file, keeping the smallest
    match id, with all their children. Returns match_id, source_filename and
    kept_match_id per removed match."""
    staging = warehouse.staging()
    matches = staging["staged_matches"].where(F.col("source_filename").isNotNull())
    kept = matches.groupBy("source_filename").agg(F.min("match_id").alias("kept_match_id"))
    removed = (matches.join(kept, "source_filename")
               .where(F.col("match_id") != F.col("kept_match_id"))
               .select("match_id", "source_filename", "kept_match_id"))
    load = warehouse.new_load()
    removed = warehouse.write(load, "removed", removed)
    whole = rewrite_without(warehouse, load, staging, removed)
    if whole:
        warehouse.publish(whole=whole)
    return removed


def tidy(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Rewrite the three staging tables holding names with every repair applied;
    returns rows changed per table and column."""
    staging = warehouse.staging()
    load = warehouse.new_load()
    fixes = cleanse.changed_names(staging, rules)
    report = warehouse.write(load, "name_changes", cleanse.tidy_report(staging, rules, fixes))
    if not _is_empty(report.where(F.col("rows_changed") > 0)):
        tidied = {"staged_matches": cleanse.tidy_rosters(staging["staged_matches"], rules),
                  "staged_deliveries": cleanse.tidy_deliveries(staging["staged_deliveries"], rules, fixes),
                  "staged_wickets": cleanse.tidy_wickets(staging["staged_wickets"], rules, fixes)}
        write_batch(warehouse, load, tidied)
        warehouse.publish(whole=[(load, t) for t in tidied])
    return report


class LoadCheckError(RuntimeError):
    """A refresh stopped because a load check failed; nothing was published."""


def publish_star(warehouse: Warehouse, staging: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Build the star from (tidied) staging, write it as a new snapshot, check it and
    publish it. Returns the published tables and the check results (``_checks``).

    The fourteen load checks run against the written snapshot; any nonzero check
    other than the two warnings stops the refresh, as does a repeated dimension id;
    the star published before then stays the one that readers see.
    """
    staging = staging or warehouse.staging()
    load = warehouse.new_load()
    built = star_ops.build_star(warehouse.spark, staging)
    written = write_batch(warehouse, load, {t: built[t] for t in STAR_TABLES})
    checks = warehouse.write(load, "load_checks", quality.load_checks(staging, written))
    failed = quality.failed_checks(checks).collect()
    if failed:
        raise LoadCheckError("load checks failed: " + ", ".join(f"{r.check_name}={r.offending}" for r in failed))
    dims = {t: written[t] for t in ("dim_team", "dim_player", "dim_city")}
    clashes = quality.primary_key_violations(dims).limit(1).collect()
    if clashes:
        raise LoadCheckError(f"dimension key repeated: {clashes[0].table_name} {clashes[0].key_value}")
    warehouse.publish(whole=[(load, t) for t in STAR_TABLES])
    return {**written, "_checks": checks}
