"""The set-based load equals applying the calls one at a time in plain Python.

Team names and bodies in the built cases are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators import feeds
from touchline.operators.ordered_load import LoadInput, ordered_load
from touchline.plans import handoff
from touchline.session import new_work_dir, pinned
from touchline.sources.tables import Tables


def sequential_load(fixtures, stats, units, teams, matches, stat_keys, unit_key="call_id"):
    """Plain sequential load: apply units one by one, each validated against the tables so far."""
    names = dict(teams)
    match_ids = set(matches)
    keys = set(stat_keys)
    by_unit_f, by_unit_s = {}, {}
    for r in fixtures:
        by_unit_f.setdefault(r[unit_key], []).append(r)
    for r in stats:
        by_unit_s.setdefault(r[unit_key], []).append(r)
    outcome = {}
    for unit in sorted(units):
        fr = sorted(by_unit_f.get(unit, []), key=lambda r: (r["call_id"], r["position"]))
        sr = sorted(by_unit_s.get(unit, []), key=lambda r: (r["call_id"], r["position"]))
        new_teams, new_matches, new_stats = {}, {}, {}
        for r in fr:
            for tid, name in ((r["home_team_id"], r["home_team"]), (r["away_team_id"], r["away_team"])):
                if tid is not None and name is not None and tid not in names and tid not in new_teams:
                    new_teams[tid] = name
            fid = r["fixture_id"]
            if fid is not None and fid not in match_ids and fid not in new_matches:
                new_matches[fid] = r
        for r in sr:
            key = (r["match_id"], r["team_id"])
            if key not in keys and key not in new_stats:
                new_stats[key] = r
        bad = []
        bad += ["null_key" for r in fr if r["fixture_id"] is None]
        bad += ["null_key" for r in sr if r["match_id"] is None]
        for tid, name in new_teams.items():
            others = [i for i, n in names.items() if n == name and i != tid]
            others += [i for i, n in new_teams.items() if n == name and i != tid]
            if others:
                bad.append("name_on_two_ids")
            if len(name) > schema.TEAM_NAME_MAX:
                bad.append("too_long")
        parents = set(names) | set(new_teams)
        for fid, r in new_matches.items():
            if (r["status"] is not None and len(r["status"]) > schema.STATUS_MAX) or \
                    (r["round"] is not None and len(r["round"]) > schema.ROUND_MAX):
                bad.append("too_long")
            for tid in (r["home_team_id"], r["away_team_id"]):
                if tid is not None and tid not in parents:
                    bad.append("foreign_key")
        match_parents = match_ids | set(new_matches)
        for (mid, tid), r in new_stats.items():
            if r["unconvertible"]:
                bad.append("bad_value")
            if tid is not None and tid not in parents:
                bad.append("foreign_key")
            if mid is not None and mid not in match_parents:
                bad.append("foreign_key")
        if bad:
            outcome[unit] = (False, 0, 0, 0)
            continue
        names.update(new_teams)
        match_ids.update(new_matches)
        keys.update(new_stats)
        outcome[unit] = (True, len(new_teams), len(new_matches), len(new_stats))
    return outcome, names


def python_outcome(spark, source_dir):
    t = Tables(spark, source_dir)
    fixtures = [r.asDict() for r in feeds.fixture_feed(t.fixture_calls).collect()]
    stats = [r.asDict() for r in feeds.stats_feed(t.stat_calls).collect()]
    ok = feeds.call_outcomes(t.fixture_calls, t.stat_calls).where("ok").select("call_id").collect()
    return sequential_load(
        fixtures, stats, [r.call_id for r in ok],
        [(r.team_id, r.team_name) for r in t.teams.collect()],
        [r.match_id for r in t.matches.collect()],
        [(r.match_id, r.team_id) for r in t.match_stats.collect()],
    )


def listing(fid, home, away, status="FT", round_name="Regular Season - 1"):
    return {"fixture": {"id": fid, "date": "2024-08-17T15:00:00+00:00", "status": {"short": status}},
            "league": {"round": round_name, "season": 2024},
            "teams": {"home": {"id": home[0], "name": home[1]}, "away": {"id": away[0], "name": away[1]}},
            "goals": {"home": 1, "away": 0}}


def team_stats(tid, possession="50%"):
    return {"team": {"id": tid, "name": "ignored"}, "statistics": [{"type": "Ball Possession", "value": possession}]}


@pytest.fixture(scope="module")
def built_dir(spark):
    """Tables of a small league with conflicts that cascade from call to call."""
    directory = new_work_dir(spark, "test-load-input")
    body = lambda *items: json.dumps({"response": list(items)})
    fixture_rows = [
        (1, body(listing(100, (5, "Eagle"), (1, "Alder")))),
        (3, body(listing(101, (6, "Alder"), (1, "Alder")))),          # a second id with a stored name
        (5, body(listing(102, (6, None), (1, "Alder")))),             # team 6 has no parent yet
        (7, body(listing(103, (7, "Fern"), (8, "Fern")))),            # one name on two new ids
        (9, body(listing(107, (7, "Fern"), (1, "Alder")))),
        (11, body(listing(105, (9, "Gale"), (6, "Hollow")))),         # team 6 arrives with a new name
        (13, body(listing(106, (6, None), (9, None)))),               # now both have parents
        (15, body(listing(None, (1, "Alder"), (5, "Eagle")))),        # no fixture id
        (17, body(listing(108, (1, "Alder"), (5, "Eagle"), status="FT" * 6))),  # status too long
        (19, body({})),
    ]
    stat_rows = [
        (2, 100, body(team_stats(5), team_stats(1))),
        (4, 102, body(team_stats(6))),                                # match 102 was never added
        (6, 100, body(team_stats(5, "99%"))),                         # key already loaded
        (8, None, body(team_stats(1))),
        (10, 107, body(team_stats(1, "1000%"))),                      # does not fit DECIMAL(5,2)
        (12, 105, body(team_stats(6), team_stats(None))),
        (14, 105, body(team_stats(None))),                            # NULL team repeats a stored key
        (16, 106, body(team_stats(9), team_stats(42))),               # 42 is no team
    ]
    fc = spark.createDataFrame([(c, 900, 2024, None, None, None, 200, b) for c, b in fixture_rows],
                               schema.FIXTURE_CALLS)
    sc = spark.createDataFrame([(c, m, None, None, 200, b) for c, m, b in stat_rows], schema.STAT_CALLS)
    teams = spark.createDataFrame([(1, "Alder"), (2, "Birch")], schema.TEAMS)
    matches = spark.createDataFrame([(99, None, "FT", "r", 2024, 1, 2, 1, 1, None)], schema.MATCHES)
    stats = spark.createDataFrame([(99, 1) + (None,) * 12], schema.MATCH_STATS)
    for name, df in (("fixture_calls", fc), ("stat_calls", sc), ("teams", teams), ("matches", matches),
                     ("match_stats", stats)):
        df.write.parquet(f"{directory}/{name}.parquet")
    return directory


def test_daily_handoff_load_matches_sequential_load(spark, sf0001):
    from touchline.functions.values import parse_kickoff
    from touchline.sources import handoff as files

    work = new_work_dir(spark, "test-handoff-load")
    result = handoff.handoff_store_load(spark, sf0001, work)
    got = {}
    for r in result.collect():
        got.setdefault(r.batch_date, {})[r.table_name] = (r.accepted, r.rows_added)
    fixtures = [r.asDict() for r in files.read_fixture_handoff(spark, files.current_handoff(spark, f"{work}/fixtures"))
                .withColumn("kickoff", parse_kickoff(F.col("date"))).collect()]
    stats = [r.asDict() for r in handoff.typed_stats(files.read_stats_handoff(spark, files.current_handoff(spark, f"{work}/stats")),
                                                     ["batch_date", "call_id", "position", "match_id", "team_id",
                                                      "team_name"]).collect()]
    t = Tables(spark, sf0001)
    expected, _ = sequential_load(
        fixtures, stats, list(got), [(r.team_id, r.team_name) for r in t.teams.collect()],
        [r.match_id for r in t.matches.collect()], [(r.match_id, r.team_id) for r in t.match_stats.collect()],
        unit_key="batch_date",
    )
    assert {d: (v["teams"][0], v["teams"][1], v["matches"][1], v["match_stats"][1]) for d, v in got.items()} == expected


def sequential_recovery(fixtures, stats, rejected, names, match_ids, keys):
    """Plain recovery: goes through the rejected calls and judges and stores one row after another."""
    names, match_ids, keys = dict(names), set(match_ids), set(keys)
    report = set()
    for call in sorted(rejected):
        fr = {r["position"]: r for r in fixtures if r["call_id"] == call}
        sr = {r["position"]: r for r in stats if r["call_id"] == call}
        new = {}
        for position, r in sorted(fr.items()):
            for tid, name in ((r["home_team_id"], r["home_team"]), (r["away_team_id"], r["away_team"])):
                if tid is not None and name is not None and tid not in names:
                    new.setdefault(tid, (name, position))
        good = {}
        for tid, (name, position) in new.items():
            others = {i for i, n in [*names.items(), *((i, n) for i, (n, _) in new.items())] if n == name and i != tid}
            rules = ["name_on_two_ids"] * bool(others) + ["too_long"] * (len(name) > schema.TEAM_NAME_MAX)
            report.add((call, "teams", position, tid, None, not rules, tuple(rules)))
            if not rules:
                good[tid] = name
        names.update(good)
        offered = set()
        for position, r in sorted(fr.items()):
            fid = r["fixture_id"]
            if fid is not None and (fid in match_ids or fid in offered):
                continue
            rules = ["foreign_key"] * any(t is not None and t not in names for t in (r["home_team_id"], r["away_team_id"]))
            rules += ["null_key"] * (fid is None)
            rules += ["too_long"] * (fid is not None and (len(r["status"] or "") > schema.STATUS_MAX
                                                          or len(r["round"] or "") > schema.ROUND_MAX))
            report.add((call, "matches", position, None, fid, not rules, tuple(rules)))
            offered.add(fid)
            if not rules:
                match_ids.add(fid)
        offered = set()
        for position, r in sorted(sr.items()):
            key = mid, tid = r["match_id"], r["team_id"]
            if key in keys or key in offered:
                continue
            rules = ["bad_value"] * bool(r["unconvertible"])
            rules += ["foreign_key"] * ((tid is not None and tid not in names) or (mid is not None and mid not in match_ids))
            rules += ["null_key"] * (mid is None)
            report.add((call, "match_stats", position, tid, mid, not rules, tuple(rules)))
            offered.add(key)
            if not rules:
                keys.add(key)
    return report


def explained_pin(rows):
    rows.explain()
    return pinned(rows)


def test_load_steps_send_no_table_through_the_driver(spark, built_dir, capsys):
    t = Tables(spark, built_dir)
    fixtures, stats = (pinned(rows.where("call_id < 3").withColumn("unit", F.col("call_id")))
                       for rows in (feeds.fixture_listings(t.fixture_calls), feeds.typed_stat_rows(t.stat_calls)))
    units = spark.createDataFrame([(1,), (2,)], "unit bigint")
    capsys.readouterr()
    found = ordered_load(LoadInput(units, fixtures, stats, t.teams, t.matches, t.match_stats), explained_pin)
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert all(r.accepted for r in found.accepted.collect()) and found.stats_added.count() == 2
