"""Odd but valid documents, long overs, stopped commits and datasets of many files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from creasework import jobs
from creasework.operators import loading, validate
from creasework.schemas import STAGING_TABLES
from creasework.sources.documents import current_files, parse_documents
from creasework.sources.warehouse import Warehouse
from creasework.streaming import ingest as streaming

# Made-up match documents.


def match(deliveries: int = 1, **players) -> dict:
    ball = {"batter": "A", "bowler": "B", "non_striker": "C", "runs": {"batter": 1, "extras": 0, "total": 1},
            "wickets": [{"player_out": "A", "kind": "bowled"}] * 12}
    info = {"dates": ["2020-01-01"], "match_type": "T20", "outcome": {"winner": "X"}, "teams": ["X", "Y"],
            "players": {"X": ["A", "C"], "Y": ["B"], **players}}
    return {"info": info, "innings": [{"team": "X", "overs": [{"over": 0, "deliveries": [ball] * deliveries}]}]}


def landed(spark, bodies: dict[str, str]):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(name, day, body) for name, body in bodies.items()], "file_name string, received_at timestamp, body string")


def test_white_space_and_stray_players_are_valid_but_a_second_value_is_not(spark):
    text = json.dumps(match())
    files = landed(spark, {"plain.json": text, "newline.json": text + "\r\n", "stray.json": json.dumps(match(note=5)),
                           "two.json": text + text, "more.json": text + " and more }", "cut.json": text[:-9]})
    found = {r.file_name: r.problem for r in validate.classify(parse_documents(current_files(files))).collect()}
    assert found == {"plain.json": None, "newline.json": None, "stray.json": None,
                     "two.json": "malformed", "more.json": "malformed", "cut.json": "malformed"}


def test_only_strict_json_is_a_document_and_teams_may_have_any_name(spark):
    text = json.dumps(match())
    named = match()
    for old, new in (("X", "city"), ("Y", "team")):
        named = json.loads(json.dumps(named).replace(f'"{old}"', f'"{new}"'))
    numbers = match()
    numbers["info"]["dates"], numbers["info"]["players"]["X"] = [2020], [1, "A {brace}", 'C " quote']
    wrong = match()
    wrong["info"]["city"], wrong["innings"][0]["team"] = 5, ["X"]
    files = landed(spark, {"single.json": text.replace('"', "'"), "one.json": text.replace('"T20"', "'T20'"), "named.json": json.dumps(named), "numbers.json": json.dumps(numbers),
                           "wrong.json": json.dumps(wrong), "bracket.json": text + "] and more", "two.json": text + ",0] and more", "empty.json": "{}", "bare.json": "{'a': 1}", "list.json": f"[{text}]"})
    found = {r.file_name[:-5]: (r.problem, r.missing_path) for r in validate.classify(parse_documents(current_files(files))).collect()}
    malformed = dict.fromkeys(("single", "one", "bracket", "two", "bare", "list"), ("malformed", None))
    assert found == malformed | {"named": (None, None), "numbers": (None, None), "wrong": ("missing_key", "innings.team"), "empty": ("missing_key", "info")}


def test_long_overs_and_many_dismissals_get_unique_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    loading.ingest(warehouse, landed(spark, {"1.json": json.dumps(match(120)), "2.json": json.dumps(match(2))}))
    staging = warehouse.staging()
    for table, key, rows in (("staged_deliveries", "delivery_id", 122), ("staged_wickets", "wicket_id", 122 * 12)):
        assert staging[table].agg(F.count("*"), F.count_distinct(key)).collect()[0][:] == (rows, rows)


class Stopped(Exception):
    """Stands for a job that is killed."""


def test_a_load_that_stops_before_it_is_published_changes_nothing(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    loading.ingest(warehouse, landed(spark, {"1.json": json.dumps(match())}))
    more = landed(spark, {"1.json": json.dumps(match()), "2.json": json.dumps(match(3)), "bad.json": "{"})

    def stop(*_, **__):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publish", stop)  # all tables are written by then
        with pytest.raises(Stopped):
            loading.ingest(warehouse, more)
    counts = lambda: [warehouse.staging()[t].count() for t in STAGING_TABLES] + [warehouse.table("quarantine").count()]
    assert counts() == [1, 1, 1, 1, 12, 0]
    publish = warehouse.publish

    def publish_and_stop(**tables):
        publish(**tables)
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publish", publish_and_stop)
        with pytest.raises(Stopped):
            loading.ingest(warehouse, more)
    assert counts() == [2, 2, 2, 4, 48, 1]
    assert loading.ingest(warehouse, more).report.count() == 0 and counts() == [2, 2, 2, 4, 48, 1]


def test_a_failed_load_check_leaves_the_old_star_published(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    with pytest.raises(RuntimeError):
        warehouse.star()
    loading.ingest(warehouse, landed(spark, {"1.json": json.dumps(match())}))
    loading.publish_star(warehouse)
    loading.ingest(warehouse, landed(spark, {"2.json": json.dumps(match())}))
    broken = warehouse.staging()
    broken["staged_matches"] = broken["staged_matches"].union(broken["staged_matches"])
    with pytest.raises(loading.LoadCheckError, match="duplicate_staged_matches=2"):
        loading.publish_star(warehouse, broken)
    assert {t: df.count() for t, df in warehouse.star().items() if t in ("fact_match", "dim_deliveries")} == {"fact_match": 1, "dim_deliveries": 1}
    loading.publish_star(warehouse)
    assert warehouse.star()["fact_match"].count() == 2


def test_batches_in_any_order_end_with_the_same_tables(spark, tmp_path):
    """Eight arrivals of four files, valid and not, in one, three and eight batches whose order isn't that of arrival."""
    good = lambda n: json.dumps({**match(n), "info": {**match()["info"], "event": {"name": "Cup"}}})
    arrivals = [("1.json", 5, good(5)), ("1.json", 2, "{"), ("2.json", 8, good(8)), ("1.json", 3, good(3)), ("3.json", 1, "{"),
                ("2.json", 4, good(4)), ("1.json", 9, good(9)), ("4.json", 6, good(6)), ("3.json", 7, "[]")]
    rows = [(name, dt.datetime(2024, 1, day), body) for name, day, body in arrivals]
    found = []
    for parts in (1, 3, 9):
        source, warehouse = tmp_path / f"in{parts}", Warehouse(spark, str(tmp_path / f"w{parts}"))
        for i in range(parts):
            part = spark.createDataFrame(rows[i::parts] if parts < 9 else [rows[i]], streaming.MATCH_FILES_SCHEMA)
            part.coalesce(1).write.parquet(str(source / str(i)))
            if i == parts // 2:  # the stream stops here once, and goes on when all files have landed
                streaming.stream_match_files(spark, warehouse, str(source / "*"), [], str(tmp_path / f"cp{parts}"))
        streaming.stream_match_files(spark, warehouse, str(source / "*"), [], str(tmp_path / f"cp{parts}"))
        staging = warehouse.staging()
        found.append((sorted((r.source_filename, r.received_at.day, r.n_deliveries) for r in streaming.loaded_matches(warehouse).collect()),
                      [staging[t].count() for t in STAGING_TABLES], sorted(map(tuple, streaming.current_leaderboard(warehouse).collect())),
                      sorted((r.file_name, r.received_at.day) for r in warehouse.table("quarantine").collect())))
    assert found[0] == ([("1.json"[:-5], 3, 3), ("2", 4, 4), ("4", 6, 6)], [3, 3, 3, 13, 156], [("Cup", "B", 13, 1)],
                        [("1.json", 2), ("3.json", 1), ("3.json", 7)])
    assert found[1] == found[0] == found[2]


def test_a_second_load_parses_no_staged_document_and_writes_without_shuffles(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    files = landed(spark, {"1.json": json.dumps(match()), "2.json": json.dumps(match(3))})
    first = loading.ingest(warehouse, files)
    docs = first.landed.select("stem", "received_at", "doc", "position")
    for name, table in loading.staging_rows(docs, dict.fromkeys(STAGING_TABLES, 0), dt.datetime(2024, 1, 1)).items():
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(stem" not in plan and "SortMergeJoin" not in plan, name
    again = loading.ingest(warehouse, files).landed
    assert again.where("already_staged and doc is null and problem is null").count() == 2 == again.count()


def test_tables_of_a_load_are_written_with_strong_compression(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "w")).write("1", "rows", spark.range(9))
    assert list((tmp_path / "w/rows/1").glob("*.zstd.parquet")) == list((tmp_path / "w/rows/1").glob("*.parquet"))


def test_names_are_repaired_after_a_staging_file_is_replaced(spark, tiny, tmp_path):
    for name in ("staged_matches", "staged_innings", "staged_overs", "staged_deliveries", "staged_wickets", "name_fixes"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    bad, good = spark.read.parquet(f"{tiny}/name_fixes.parquet").orderBy("apply_order").select("bad_text", "good_text").first()
    assert jobs.tidy_deliveries(spark, str(tmp_path)).count()
    changed = spark.read.parquet(f"{tiny}/staged_deliveries.parquet").withColumn("bowler", F.lit(f"New {bad}"))
    changed.write.mode("overwrite").parquet(str(tmp_path / "staged_deliveries.parquet"))
    assert jobs.tidy_deliveries(spark, str(tmp_path)).where(F.col("bowler").contains(bad)).count() == 0


def test_streaming_many_files_equals_one_file(spark, tiny, tmp_path):
    rows = []
    for parts, name in ((1, "one"), (5, "many")):
        folder = tmp_path / name
        for table in ("staged_matches", "staged_innings", "staged_overs", "staged_deliveries", "staged_wickets", "name_fixes"):
            os.makedirs(folder, exist_ok=True)
            os.symlink(f"{tiny}/{table}.parquet", folder / f"{table}.parquet")
        spark.read.parquet(f"{tiny}/match_files.parquet").repartition(parts).write.parquet(str(folder / "match_files.parquet"))
        loaded = jobs.stream_ingest_match_files(spark, str(folder))
        assert len(loaded.columns) == 19 and loaded.columns[1] == "source_filename"
        rows.append(sorted(map(str, loaded.drop("match_id").collect())))
    assert rows[0] == rows[1] and rows[0]
