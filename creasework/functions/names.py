"""Player-name repair and comparison keys.

A repair rule replaces every occurrence of ``bad_text``, as a literal case-sensitive
substring, by ``good_text``; rules apply one after another in ``apply_order``. The
rule list is a small fixed table, so it is read once and compiled into one fold of
built-in ``replace`` calls that runs on every executor; no name travels to the
driver and nothing is shuffled.

The chain is guarded by one character-class test. From every rule one character of
its ``bad_text`` is picked (non-ASCII first); a value holding none of the picked
characters cannot match the first rule, so stays unchanged, so cannot match the
second, and so on: the guard is exact, and the common clean name skips the chain.
"""

from __future__ import annotations

import json
import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = list[tuple[str, str]]


def load_rules(name_fixes: DataFrame) -> Rules:
    """Ordered (bad_text, good_text) pairs. The rule table is small and fixed, so it is read whole."""
    rows = (name_fixes.select("bad_text", "good_text", "apply_order")
            .orderBy("apply_order", "bad_text")
            .collect())
    return [(r.bad_text, r.good_text or "") for r in rows if r.bad_text]


def _guard_pattern(rules: Rules) -> str:
    """A regex character class holding one character of every rule's bad_text."""
    picked = set()
    for bad, _ in rules:
        chars = sorted(set(bad), key=lambda c: (ord(c) < 128, not c.isalpha(), c))
        picked.add(chars[0])
    return "[" + "".join(re.escape(c) if c not in "-]\\^" else "\\" + c for c in sorted(picked)) + "]"


def _rule_array(rules: Rules) -> Column:
    """The rules as one constant array of (bad, good) structs; folded at planning."""
    text = json.dumps([{"bad": bad, "good": good} for bad, good in rules])
    return F.from_json(F.lit(text), "array<struct<bad: string, good: string>>")


def may_change(col: Column | str, rules: Rules) -> Column:
    """False for values no rule can change (see the guard above); true otherwise."""
    src = F.col(col) if isinstance(col, str) else col
    return src.rlike(_guard_pattern(rules)) if rules else F.lit(False)


def repair(col: Column | str, rules: Rules) -> Column:
    """Apply every rule, in order, to one string column.

    The rules fold over the value with one ``aggregate`` over a constant rule array,
    which keeps the expression small however many rules there are.
    """
    src = F.col(col) if isinstance(col, str) else col
    if not rules:
        return src
    folded = F.aggregate(_rule_array(rules), src, lambda acc, r: F.replace(acc, r["bad"], r["good"]))
    return F.when(src.rlike(_guard_pattern(rules)), folded).otherwise(src)


def repair_array(col: Column | str, rules: Rules) -> Column:
    """Apply every rule to each element of an array of names; order and length kept."""
    src = F.col(col) if isinstance(col, str) else col
    return F.transform(src, lambda name: repair(name, rules))


def name_key(col: Column | str) -> Column:
    """A name without surrounding white space, lower-cased; accents are kept."""
    src = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(src, r"(?U)^\s+|\s+$", ""))


def _cp1252_letters() -> tuple[str, str]:
    """The characters that Windows-1252 has at bytes 0x80 to 0x9F, and the Latin-1 characters of those bytes."""
    known = [(bytes([b]).decode("cp1252", "ignore"), chr(b)) for b in range(0x80, 0xA0)]
    return "".join(c for c, _ in known), "".join(b for c, b in known if c)


def _accented_letters() -> tuple[str, str]:
    """Latin letters with accents or strokes, and the same letters without, from their Unicode names."""
    pairs = []
    for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]):
        found = re.match("LATIN (SMALL|CAPITAL) LETTER ([A-Z]) WITH ", unicodedata.name(c, ""))
        if found:
            pairs.append((c, found[2] if found[1] == "CAPITAL" else found[2].lower()))
    return "".join(c for c, _ in pairs), "".join(plain for _, plain in pairs)


def plain_form(col: Column | str) -> Column:
    """A name as it is read and without accents: a misreading of UTF-8 as Windows-1252 is undone, then accented
    Latin letters become plain ones. Case, white space and everything else stay."""
    src = F.col(col) if isinstance(col, str) else col
    special, latin = _cp1252_letters()
    # Only text that Windows-1252 can hold has bytes there; those must be more than ASCII to change anything.
    misread = src.rlike(f"^[\\x00-\\x7F\\xA0-\\xFF{special}]*$") & src.rlike("[^\\x00-\\x7F]")
    read = F.try_validate_utf8(F.encode(F.translate(src, special, latin), "ISO-8859-1").cast("string"))
    letters = F.translate(F.coalesce(F.when(misread, read), src), *_accented_letters())
    return F.regexp_replace(letters, r"(?<=[A-Za-z])[\u0300-\u036F]+", "")


# Reference SQL (DuckDB) for the repair, over the tables registered as views under
# their own names: the rules fold over every distinct name with a recursive CTE, one
# step per rule in apply order. ``fixed_names`` maps each raw name to its repair.
REPAIRED_NAMES_SQL = """
rules AS (
  SELECT bad_text, coalesce(good_text, '') AS good_text,
         row_number() OVER (ORDER BY apply_order, bad_text) AS step
  FROM name_fixes WHERE bad_text IS NOT NULL AND bad_text <> ''),
raw_names AS (
  SELECT DISTINCT name FROM (
    SELECT unnest(from_json(team1_players, '["VARCHAR"]')) AS name FROM staged_matches
    UNION ALL SELECT unnest(from_json(team2_players, '["VARCHAR"]')) FROM staged_matches
    UNION ALL SELECT batter FROM staged_deliveries
    UNION ALL SELECT bowler FROM staged_deliveries
    UNION ALL SELECT non_striker FROM staged_deliveries
    UNION ALL SELECT player_out FROM staged_wickets) all_names
  WHERE name IS NOT NULL),
repair(name, fixed, step) AS (
  SELECT name, name, 0 FROM raw_names
  UNION ALL
  SELECT r.name, replace(r.fixed, u.bad_text, u.good_text), r.step + 1
  FROM repair r JOIN rules u ON u.step = r.step + 1),
fixed_names AS (SELECT name, fixed FROM repair WHERE step = (SELECT count(*) FROM rules)),
deliveries AS (
  SELECT d.delivery_id, d.over_id, d.delivery_number, d.total_runs, d.batter_runs, d.extras,
         d.wicket_taken, fb.fixed AS batter, fw.fixed AS bowler, fn.fixed AS non_striker
  FROM staged_deliveries d
  JOIN fixed_names fb ON fb.name = d.batter
  JOIN fixed_names fw ON fw.name = d.bowler
  JOIN fixed_names fn ON fn.name = d.non_striker),
wickets AS (
  SELECT w.wicket_id, w.delivery_id, f.fixed AS player_out, w.kind
  FROM staged_wickets w JOIN fixed_names f ON f.name = w.player_out)
"""
