"""Laws of the load and maintenance jobs on the sample tables: reruns change
nothing, copies are removed with all their children, revised files replace their
matches, and a stopped stream resumes to the same tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from creasework import jobs
from creasework.functions.names import load_rules
from creasework.operators import loading
from creasework.sources.tables import read_match_files, read_name_fixes
from creasework.sources.warehouse import Warehouse
from creasework.streaming import ingest as streaming


def _fresh(spark, folder):
    root = tempfile.mkdtemp(prefix="loads-")
    return jobs.open_warehouse(spark, folder, root)


def test_ingest_report_law_and_rerun(spark, small):
    warehouse = _fresh(spark, small)
    result = loading.ingest(warehouse, read_match_files(spark, small))
    report = loading.load_report(result.landed).collect()[0]
    assert report.n_current == report.n_loaded + report.n_skipped + report.n_quarantined
    assert result.report.count() == report.n_loaded
    staged = warehouse.staging()["staged_matches"]
    assert staged.where(F.col("match_id") > 0).select("match_id").distinct().count() == staged.count() - \
        staged.groupBy("match_id").count().where("count > 1").count()
    again = loading.ingest(warehouse, read_match_files(spark, small))
    assert again.report.count() == 0
    assert warehouse.staging()["staged_matches"].count() == staged.count()


def test_dedupe_removes_copies_with_children(spark, small):
    warehouse = _fresh(spark, small)
    before = warehouse.staging()
    removed = loading.dedupe(warehouse).collect()
    assert removed and all(r.match_id > r.kept_match_id for r in removed)
    after = warehouse.staging()
    assert after["staged_matches"].groupBy("source_filename").count().where("count > 1").count() == 0
    gone = {r.match_id for r in removed}
    assert after["staged_matches"].count() == before["staged_matches"].count() - len(gone)
    orphans = after["staged_innings"].join(after["staged_matches"], "match_id", "left_anti").count()
    assert orphans == 0
    assert after["staged_deliveries"].join(after["staged_overs"], "over_id", "left_anti").count() == 0
    assert loading.dedupe(warehouse).count() == 0


def test_upsert_then_rerun_applies_nothing(spark, small):
    warehouse = _fresh(spark, small)
    applied = loading.upsert(warehouse, read_match_files(spark, small)).collect()
    actions = {r.action for r in applied}
    assert actions <= {"insert", "replace"}
    staged = warehouse.staging()["staged_matches"]
    replaced = {r.source_filename for r in applied if r.action == "replace"}
    per_stem = staged.where(F.col("source_filename").isin(*replaced)).groupBy("source_filename").count()
    assert all(r["count"] == 1 for r in per_stem.collect())
    assert loading.upsert(warehouse, read_match_files(spark, small)).count() == 0


def test_tidy_twice_changes_nothing(spark, small):
    warehouse = _fresh(spark, small)
    rules = load_rules(read_name_fixes(spark, small))
    first = {(r.table_name, r.column_name): r.rows_changed for r in loading.tidy(warehouse, rules).collect()}
    assert len(first) == 6 and sum(first.values()) > 0
    second = loading.tidy(warehouse, rules).collect()
    assert all(r.rows_changed == 0 for r in second)


def test_stream_restart_gives_same_tables(spark, small):
    landed = read_match_files(spark, small).orderBy("received_at")
    source = tempfile.mkdtemp(prefix="landing-")
    rows = landed.collect()
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    rules = load_rules(read_name_fixes(spark, small))

    one_go = _fresh(spark, small)
    for i, part in enumerate(thirds):
        spark.createDataFrame(part, landed.schema).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    everything = os.path.join(source, "*")
    streaming.stream_match_files(spark, one_go, everything, rules, os.path.join(one_go.root, "cp"), files_per_batch=1)

    stopped = _fresh(spark, small)
    checkpoint = os.path.join(stopped.root, "cp")
    partial = tempfile.mkdtemp(prefix="landing-partial-")
    for i, part in enumerate(thirds):
        spark.createDataFrame(part, landed.schema).coalesce(1).write.parquet(os.path.join(partial, f"part{i}"))
        streaming.stream_match_files(spark, stopped, os.path.join(partial, "*"), rules, checkpoint)

    def loaded(warehouse: Warehouse):
        return sorted((r.source_filename, r.received_at) for r in streaming.loaded_matches(warehouse).collect())

    assert loaded(one_go) == loaded(stopped)
    board = sorted(tuple(r) for r in streaming.current_leaderboard(one_go).collect())
    assert board == sorted(tuple(r) for r in streaming.current_leaderboard(stopped).collect())
    assert loaded(one_go)


def test_stream_loads_earliest_valid_arrival_of_each_new_stem(spark):
    from tests import brute
    from tests.conftest import scale
    folder = scale("odd")
    staged = {r.source_filename for r in spark.read.parquet(f"{folder}/staged_matches.parquet").collect()}
    expected = {}
    for name, received, body in sorted((tuple(r) for r in read_match_files(spark, folder).collect()),
                                       key=lambda r: r[1]):
        if not name.endswith(".json"):
            continue
        stem = name[: -len(".json")]
        if stem in staged or stem in expected or brute.problem(body) is not None:
            continue
        expected[stem] = received
    got = {r.source_filename: r.received_at for r in jobs.stream_ingest_match_files(spark, folder).collect()}
    assert got == expected
