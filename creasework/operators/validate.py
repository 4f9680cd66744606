"""Validating parsed match documents before they are staged.

A document is valid when the body is one JSON object holding every key the load
reads: info with dates, match_type, outcome, exactly two teams, an event name when an
event is given and a roster for each team; innings (possibly empty), each with its
team; each over with its number and deliveries; each delivery with its three players
and three run counts; each dismissal with the player out and its kind. A JSON null or
a value of the wrong type counts as absent; dates and rosters must be lists, whatever their entries. Nested levels are tested with
higher-order functions on the parsed row, so validation needs no explode or shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_innings(test) -> Column:
    return F.exists(F.col("doc.innings"), test)


def _any_over(test) -> Column:
    return _any_innings(lambda i: F.exists(i["overs"], test))


def _any_delivery(test) -> Column:
    return _any_over(lambda o: F.exists(o["deliveries"], test))


def _any_wicket(test) -> Column:
    return _any_delivery(lambda d: F.exists(d["wickets"], test))


def _field_missing(key: str):
    def test(element: Column) -> Column:
        return element[key].isNull()
    return test


def _run_missing(key: str):
    def test(delivery: Column) -> Column:
        return delivery["runs"].isNotNull() & delivery["runs"][key].isNull()
    return test


def _lacks_any(delivery: Column) -> Column:
    """Whether a delivery, its runs or one of its dismissals lacks a required key."""
    runs = delivery["runs"]
    keys = [delivery["batter"], delivery["bowler"], delivery["non_striker"], runs["batter"], runs["extras"], runs["total"]]
    return (reduce(or_, [key.isNull() for key in keys])
            | F.exists(delivery["wickets"], lambda w: w["player_out"].isNull() | w["kind"].isNull()))


def missing_path(doc_col: str = "doc") -> Column:
    """The first required path that is absent (dotted), or NULL when none is."""
    info = F.col(f"{doc_col}.info")
    teams = info["teams"]
    teams_bad = (teams.isNull() | (F.size(teams) != 2)
                 | F.coalesce(F.exists(teams, lambda t: t.isNull()), F.lit(False)))

    def roster(i: int) -> Column:
        return F.try_element_at(info["players"], F.get(teams, i))

    checks = [
        ("info", info.isNull()),
        ("info.dates", info["dates"].isNull()),
        ("info.match_type", info["match_type"].isNull()),
        ("info.outcome", info["outcome"].isNull()),
        ("info.teams", teams_bad),
        ("info.event.name", info["event"].isNotNull() & info["event"]["name"].isNull()),
        ("info.players", info["players"].isNull() | roster(0).isNull() | roster(1).isNull()),
        ("innings", F.col(f"{doc_col}.innings").isNull()),
        ("innings.team", _any_innings(lambda i: i["team"].isNull())),
        ("innings.overs.over", _any_over(lambda o: o["over"].isNull())),
        ("innings.overs.deliveries", _any_over(lambda o: o["deliveries"].isNull())),
    ]
    below = len(checks)
    for key in ("batter", "bowler", "non_striker", "runs"):
        checks.append((f"innings.overs.deliveries.{key}", _any_delivery(_field_missing(key))))
    for key in ("batter", "extras", "total"):
        checks.append((f"innings.overs.deliveries.runs.{key}", _any_delivery(_run_missing(key))))
    for key in ("player_out", "kind"):
        checks.append((f"innings.overs.deliveries.wickets.{key}", _any_wicket(_field_missing(key))))
    found = [F.when(F.coalesce(test, F.lit(False)), F.lit(path)) for path, test in checks]
    # Deliveries are many and seldom lack anything: one pass tells whether any does, and only then is each key looked for by itself.
    lacking = F.coalesce(_any_delivery(_lacks_any), F.lit(False))
    return F.coalesce(*found[:below], F.when(lacking, F.coalesce(*found[below:])))


def classify(parsed: DataFrame) -> DataFrame:
    """Adds ``problem`` ('malformed', 'missing_key' or NULL) and ``missing_path``."""
    path = F.when(F.col("is_object"), missing_path())
    return (parsed.withColumn("missing_path", path)
            .withColumn("problem", F.when(~F.col("is_object"), F.lit("malformed"))
                        .when(F.col("missing_path").isNotNull(), F.lit("missing_key"))))


def _rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting ``condition``, all columns kept.

    Written as a generator rather than a filter: the optimizer would otherwise push
    the filter below the projection that parses the body and parse every body twice.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*df.columns)))))


def invalid_files(classified: DataFrame) -> DataFrame:
    """The quarantine: file_name, received_at, problem, missing_path."""
    return (_rows_where(classified.select("file_name", "received_at", "problem", "missing_path"),
                        F.col("problem").isNotNull()))


def valid_documents(classified: DataFrame) -> DataFrame:
    return _rows_where(classified, F.col("problem").isNull())
