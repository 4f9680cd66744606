"""Plain-Python versions of file selection, validation and flattening, used as the
brute-force expectation for the Spark jobs."""

from __future__ import annotations

import json


def current_files(rows):
    latest = {}
    for name, received, body in rows:
        if name.endswith(".json") and (name not in latest or received > latest[name][0]):
            latest[name] = (received, body)
    return latest


def _is(value, kind):
    return value is not None and isinstance(value, kind) and not (kind is int and isinstance(value, bool))


def problem(body):
    """'malformed', 'missing_key' or None, by the rules of a valid match document."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    info = doc.get("info")
    if not isinstance(info, dict):
        return "missing_key"
    teams = info.get("teams")
    if not _is(info.get("dates"), list) or not _is(info.get("match_type"), str) \
            or not _is(info.get("outcome"), dict):
        return "missing_key"
    if not _is(teams, list) or len(teams) != 2 or any(not _is(t, str) for t in teams):
        return "missing_key"
    event = info.get("event")
    if isinstance(event, dict) and not _is(event.get("name"), str):
        return "missing_key"
    players = info.get("players")
    if not isinstance(players, dict) or any(not _is(players.get(t), list) for t in teams):
        return "missing_key"
    innings = doc.get("innings")
    if not _is(innings, list):
        return "missing_key"
    for inn in innings:
        if not isinstance(inn, dict) or not _is(inn.get("team"), str):
            return "missing_key"
        for over in inn.get("overs") or []:
            if not isinstance(over, dict) or not _is(over.get("over"), int) \
                    or not _is(over.get("deliveries"), list):
                return "missing_key"
            for d in over["deliveries"]:
                if not isinstance(d, dict) or any(not _is(d.get(k), str) for k in ("batter", "bowler", "non_striker")):
                    return "missing_key"
                runs = d.get("runs")
                if not isinstance(runs, dict) or any(not _is(runs.get(k), int) for k in ("batter", "extras", "total")):
                    return "missing_key"
                for w in d.get("wickets") or []:
                    if not isinstance(w, dict) or any(not _is(w.get(k), str) for k in ("player_out", "kind")):
                        return "missing_key"
    return None


def flattened(documents):
    """The rows of all five levels for {stem: body} of valid documents, by the name of the job that returns them."""
    out = {level: [] for level in ("flatten_matches", "flatten_innings", "flatten_overs", "flatten_deliveries", "flatten_wickets")}
    for stem, body in documents.items():
        doc = json.loads(body)
        info, outcome = doc["info"], doc["info"]["outcome"]
        by = (outcome.get("by") or {}) if outcome.get("winner") is not None else {}
        win_type = next((k for k in ("wickets", "innings", "runs") if by.get(k) is not None), None)
        city, result = info.get("city"), outcome.get("result")
        out["flatten_matches"].append((
            stem, info["dates"], "Unknown" if city is None else city, info["match_type"], "result" if result is None else result, *info["teams"],
            outcome.get("winner"), win_type, by.get(win_type), (info.get("event") or {}).get("name"), *(info["players"][t] for t in info["teams"])))
        for i, inn in enumerate(doc["innings"], 1):
            out["flatten_innings"].append((stem, i, inn["team"]))
            for o, over in enumerate(inn.get("overs") or [], 1):
                out["flatten_overs"].append((stem, i, o, over["over"]))
                for n, d in enumerate(over["deliveries"], 1):
                    runs = d["runs"]
                    out["flatten_deliveries"].append((stem, i, o, n, d["batter"], d["bowler"], d["non_striker"], runs["total"], runs["batter"], runs["extras"],
                                                      d.get("wickets") is not None))
                    out["flatten_wickets"] += [(stem, i, o, n, w, x["player_out"], x["kind"]) for w, x in enumerate(d.get("wickets") or [], 1)]
    return out
