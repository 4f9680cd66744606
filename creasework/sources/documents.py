"""Landed match files: picking the current copy of each file and parsing it.

``match_files`` receives one row per delivery of a file; a name can arrive again with
revised content and whole rows can repeat. The current file of a name is its latest
arrival among names ending in ``.json`` (case-sensitive); its stem is the name
without that suffix.

Bodies are by far the largest part of the rows, and most names arrive once, with nothing
to compare them with. ``by_arrivals`` counts the names first, without reading any
body, so that only the bodies of names that came more than once need to be brought
together; all others stay where they are read, neither sorted nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasework.schemas import DOCUMENT_SCHEMA
from creasework.session import written

JSON_SUFFIX = ".json"
#: Keys of text fields with a value that is no text, and ``teams`` with anything but two texts. Counts of runs and rosters are
#: matched first and kept (group 1): one count is called batter like the player, and a team may have any name.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NO_TEXT = (r'"(?:((?:runs|players)"\s*+:\s*+\{(?:[^{}"]++|' + _TEXT + r')*+)|(?:city|match_type|name|result|winner|team|batter|bowler|non_striker|player_out|kind)'
            r'(")(?=\s*+:\s*+[^"\s])|teams(")(?!\s*+:\s*+\[\s*+' + _TEXT + r"\s*+,\s*+" + _TEXT + r"\s*+\]))")


def json_files(match_files: DataFrame) -> DataFrame:
    """Rows of files named ``*.json``, every arrival kept."""
    return match_files.where(F.col("file_name").endswith(JSON_SUFFIX))


def stem(col: str = "file_name"):
    return F.expr(f"substring({col}, 1, length({col}) - {len(JSON_SUFFIX)})")


def by_arrivals(match_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``*.json`` files with their stem: those of names that arrived once, and those of names with several rows.

    The second names are written as a table, so the planner knows how few they are: under the broadcast threshold they are
    sent to every task and no body moves; above it, the joins are shuffled. Both give the same rows. A row without an arrival time counts among the second.
    """
    files = json_files(match_files).select("file_name", stem().alias("stem"), "received_at", "body").where(F.col("stem").isNotNull())
    several = files.groupBy("stem").agg(F.count("received_at").alias("timed"), F.count("*").alias("n")).where("n > 1 or timed = 0")
    names = written(several.select("stem"), "repeated-names")
    return files.join(names, "stem", "left_anti"), files.join(names, "stem", "left_semi")


def current_files(match_files: DataFrame) -> DataFrame:
    """One row per ``*.json`` name: file_name, stem, received_at and body of its
    latest arrival. Repeated rows of one arrival are copies, so ties are harmless.

    Files are grouped by stem, so that a later join by stem finds the bodies in place."""
    latest = (json_files(match_files)
              .groupBy(stem().alias("stem"))
              .agg(F.max_by(F.struct("received_at", "body"), "received_at").alias("f")))
    return latest.select(F.concat("stem", F.lit(JSON_SUFFIX)).alias("file_name"), "stem", "f.received_at", "f.body")


def parse_documents(files: DataFrame) -> DataFrame:
    """Adds ``doc``, the body parsed with the explicit document schema, and
    ``is_object``, whether the body is one JSON object at all.

    Fields of the wrong JSON type parse as NULL, as absent keys do. The parser would take
    a number or an object for text, so the keys of such fields are blanked first; entries of dates and rosters
    aren't told apart and become text. White space around
    the object is allowed, a second value or other text is not: inside brackets the body
    must be an array of one element, and of two with another one behind it. Rosters are parsed one by one, so that an entry
    which is no list doesn't hide the others.
    """
    def elements(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(end)))

    is_object = F.col("body").rlike(r"^\s*\{") & (elements("]") == 1) & (elements(",0]") == 2)
    typed = F.regexp_replace("body", _NO_TEXT, '"$1$2$3')
    doc = F.from_json(typed, DOCUMENT_SCHEMA.replace("map<string, array<string>>", "map<string, string>"),
                      {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # Through a generator, since the optimizer would otherwise parse the body again for each field that is read.
    parsed = files.select("*", F.inline(F.array(F.struct(doc.alias("doc"), F.coalesce(is_object, F.lit(False)).alias("is_object")))))
    rosters = F.transform_values("doc.info.players", lambda _, names: F.from_json(names, "array<string>"))
    # The element counts take single quotes for double ones. The document parser doesn't and returns nothing, as it does for an object
    # without any known key; only then is the body read once more.
    nothing = F.col("doc.info").isNull() & F.col("doc.innings").isNull()
    strict = F.when(F.col("is_object") & nothing, F.try_parse_json("body").isNotNull()).otherwise(F.col("is_object"))
    return parsed.withColumns({"is_object": strict, "doc": F.col("doc").withField("info.players", rosters)})
