"""The daily refresh date by date, on calls and tables made up for the tests."""

import datetime as dt
import json

import pytest
from conftest import as_multiset
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators import dated
from touchline.session import join_path, new_work_dir, pinned
from touchline.sources.tables import Tables
from touchline.streaming import refresh

DAYS = [dt.datetime(2024, 5, day, 8) for day in (1, 2, 4)]


def listing(match_id, home, away, goals=(2, 1)):
    return {"fixture": {"id": match_id, "date": "2024-04-30T18:00:00+02:00", "status": {"short": "FT"}},
            "league": {"round": "R1", "season": 2024},
            "teams": {"home": {"id": home, "name": f"Club {home}"}, "away": {"id": away, "name": f"Club {away}"}},
            "goals": {"home": goals[0], "away": goals[1]}}


def statistics(team, value):
    return {"team": {"id": team, "name": "x"}, "statistics": [{"type": "Ball Possession", "value": f"{value}%"}]}


@pytest.fixture(scope="module")
def tables(spark):
    """Stored: teams 1 and 2, and match 10 whose away team is not stored yet."""
    folder = new_work_dir(spark, "test-refresh-tables")
    kickoff = dt.datetime(2024, 4, 1)
    fixture_calls = [(1, [listing(11, 1, 2)], DAYS[0]), (3, [listing(12, 1, 3, (0, 1))], DAYS[1]), (5, None, DAYS[2])]
    stat_calls = [(2, 11, [statistics(1, 60), statistics(2, 40)], DAYS[0]), (4, 10, [statistics(1, 50)], DAYS[1]),
                  (6, 10, [statistics(3, 55)], DAYS[2]), (8, 12, [statistics(1, 30), statistics(None, 70)], DAYS[2])]
    body = lambda elements: None if elements is None else json.dumps({"response": elements})
    rows = {
        "fixture_calls": ([(c, 900, 2024, None, at, at, 200, body(e)) for c, e, at in fixture_calls], schema.FIXTURE_CALLS),
        "stat_calls": ([(c, m, at, at, 200, body(e)) for c, m, e, at in stat_calls], schema.STAT_CALLS),
        "teams": ([(1, "Club 1"), (2, "Club 2")], schema.TEAMS),
        "matches": ([(10, kickoff, "FT", "R0", 2024, 1, 3, 0, 2, kickoff)], schema.MATCHES),
        "match_stats": ([], schema.MATCH_STATS),
    }
    for name, (data, kind) in rows.items():
        spark.createDataFrame(data, kind).coalesce(1).write.parquet(join_path(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def refreshed(spark, tables):
    work = new_work_dir(spark, "test-refresh")
    refresh.daily_refresh(spark, tables, work)
    return work


def test_a_match_changes_when_its_team_and_statistics_arrive(spark, refreshed):
    states = [{r.match_id: (r.away_team, r.winner, r.has_stats) for r in
               refresh.mart_on(spark, refreshed, "match_results", d.date()).collect()} for d in DAYS]
    assert [s[10] for s in states] == [(None, None, False), ("Club 3", "Club 3", True), ("Club 3", "Club 3", True)]
    assert [sorted(s) for s in states] == [[10, 11], [10, 11, 12], [10, 11, 12]]


def test_a_batch_stopped_between_its_steps_is_finished_by_its_replay(spark, tables, refreshed, monkeypatch):
    work = new_work_dir(spark, "test-refresh-stopped")
    for step in ("pinned", "write_mart", "record_batch"):
        with monkeypatch.context() as patch:
            patch.setattr(refresh, step, lambda *_: 1 / 0)
            with pytest.raises(Exception):
                refresh.daily_refresh(spark, tables, work)
    assert as_multiset(refresh.daily_refresh(spark, tables, work).collect()) == \
        as_multiset(refresh.mart_on(spark, refreshed, "team_stats").collect())
    assert as_multiset(refresh.check_reports(spark, work).collect()) == \
        as_multiset(refresh.check_reports(spark, refreshed).collect())


def test_match_details_are_dated_without_sending_tables_through_the_driver(spark, tables, capsys):
    stored = Tables(spark, tables)
    teams, matches, stats = (rows.withColumn("added_on", F.lit(DAYS[0].date()))
                             for rows in (stored.teams, stored.matches, stored.match_stats))
    results = pinned(dated.match_results_by_date(matches, teams, stats))
    dated.match_details_by_date(results, matches, stats).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
