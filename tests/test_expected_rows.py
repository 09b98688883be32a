"""Jobs over a small league whose results were worked out by hand. All names and bodies are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from touchline import schema
from touchline.plans import jobs
from touchline.session import join_path, new_work_dir

AT = dt.datetime(2024, 3, 10, 12)


def listed(match_id, status, home, away, goals=(None, None)):
    side = lambda team: {"id": team[0], "name": team[1]}
    return {"fixture": {"id": match_id, "date": "2024-03-09T15:00:00+00:00", "status": {"short": status}},
            "league": {"round": "R2", "season": 2024}, "teams": {"home": side(home), "away": side(away)},
            "goals": {"home": goals[0], "away": goals[1]}}


def side(team, **values):
    labels = {"fouls": "Fouls", "possession": "Ball Possession"}
    return {"team": {"id": team, "name": None}, "statistics": [{"type": labels[k], "value": v} for k, v in values.items()]}


ASH, ELM = (1, "Ash"), (2, "Elm")
FIXTURES = [
    listed(51, "FT", ELM, ASH, (2, 2)),
    listed(52, "FT", (3, "Yew"), (9, None), (0, 1)),         # team 9 has no name, so it is never added
    listed(None, "NS", (4, "Ash"), ELM),                      # no id, and a stored name under a new one
    listed(53, "POSTPONED-LATE", ASH, ELM),                   # longer than the column
]
STATISTICS = [
    (2, 51, [side(1, fouls=7), side(8, fouls=5)]),            # team 8 is unknown
    (4, 99, [side(2, possession="most")]),                    # an unknown match and no number
    (6, None, [side(1, fouls=3)]),
    (8, 51, [side(1, fouls=9)]),                              # a later call for the same key
    (10, 52, []),
]


@pytest.fixture(scope="module")
def league(spark):
    folder = new_work_dir(spark, "test-league")
    body = lambda elements: json.dumps({"response": elements})
    played = dt.datetime(2024, 3, 2, 15)
    metric_rows = {1: (D("61.5"), 9, 4, 3, 2, 6, 11, None, 1, 400, 320, D("80")), 2: (D("38.5"), 5, None, 2, 1, 3, 8, 2, None, 250, 175, D("70"))}
    rows = {
        "fixture_calls": ([(1, 900, 2024, "R2", AT, AT, 200, body(FIXTURES))], schema.FIXTURE_CALLS),
        "stat_calls": ([(c, m, AT, AT, 200, body(s)) for c, m, s in STATISTICS], schema.STAT_CALLS),
        "teams": ([ASH, ELM], schema.TEAMS),
        "matches": ([(50, played, "FT", "R1", 2024, 1, 2, 2, 1, AT), (51, None, "NS", "R2", 2024, 2, 1, None, None, AT)],
                    schema.MATCHES),
        "match_stats": ([(50, team, *metrics) for team, metrics in metric_rows.items()], schema.MATCH_STATS),
    }
    for name, (data, kind) in rows.items():
        spark.createDataFrame(data, kind).coalesce(1).write.parquet(join_path(folder, f"{name}.parquet"))
    return folder


def result(spark, league, name, *columns, **options):
    rows = getattr(jobs, name)(spark, league, **options)
    return sorted(map(tuple, (rows.select(*columns) if columns else rows).collect()), key=repr)


def test_collection_state(spark, league):
    assert result(spark, league, "collected_matches") == [(50,)]
    assert result(spark, league, "matches_with_flag", "match_id", "has_stats") == [(50, True), (51, False)]
    # Four listings, one stored match with statistics, two finished ones without, of which one was answered.
    assert result(spark, league, "ingest_counts") == [(4, 1, 2, 1)]
    assert result(spark, league, "new_match_stats", "match_id", "team_id", "fouls", "possession") == [
        (51, 1, 7, None), (51, 8, 5, None), (99, 2, None, None), (None, 1, 3, None)]


def test_planted_faults_are_reported_where_they_are(spark, league):
    assert result(spark, league, "check_foreign_keys", "table_name", "column_name", "row_match_id", "row_team_id",
                  "missing_value") == [
        ("match_stats", "match_id", 99, 2, 99), ("match_stats", "team_id", 51, 8, 8), ("matches", "away_team_id", 52, None, 9)]
    assert result(spark, league, "check_load_constraints", "table_name", "rule", "call_id", "position", "team_id",
                  "match_id") == [
        ("match_stats", "bad_value", 4, 0, 2, 99), ("match_stats", "null_key", 6, 0, 1, None),
        ("matches", "null_key", 1, 2, None, None), ("matches", "too_long", 1, 3, None, 53),
        ("teams", "name_on_two_ids", 1, 2, 4, None)]


COMPARED = [("away", "Elm", 1, "possession", D("38.50")), ("away", "Elm", 2, "shots_total", D("5.00")),
            ("away", "Elm", 3, "shots_on_target", None), ("away", "Elm", 4, "corners", D("3.00")),
            ("away", "Elm", 5, "yellow_cards", D("2.00")),
            ("home", "Ash", 1, "possession", D("61.50")), ("home", "Ash", 2, "shots_total", D("9.00")),
            ("home", "Ash", 3, "shots_on_target", D("4.00")), ("home", "Ash", 4, "corners", D("6.00")),
            ("home", "Ash", 5, "yellow_cards", None)]


def test_the_match_view(spark, league):
    wanted = ("match_id", "home_team", "away_team", "winner", "home_fouls", "away_fouls")
    assert result(spark, league, "match_lookup", *wanted) == [(50, "Ash", "Elm", "Ash", 11, 8)]
    assert result(spark, league, "match_lookup", *wanted, match_id=51) == []
    assert result(spark, league, "match_comparison") == [(50, *row) for row in COMPARED]


def test_chart_points(spark, league):
    ranked = {"avg_possession": ("38.5", "61.5"), "avg_shots": ("5", "9"), "avg_corners": ("3", "6"),
              "avg_passes_accurate": ("175", "320"), "avg_pass_accuracy": ("70", "80")}
    expected = [("team", m, None, None, i, team, D(value)) for m, pair in ranked.items()
                for i, (team, value) in enumerate(zip(("Elm", "Ash"), pair), 1)]
    expected += [("team", "avg_shots_on_target", None, None, 1, "Ash", D(4)), ("team", "avg_shots_on_target", None, None, 2, "Elm", None)]
    expected += [("match", metric, 50, where, order, team, value) for where, team, order, metric, value in COMPARED]
    means = ["avg_possession", "avg_shots", "avg_shots_on_target", "avg_corners", "avg_pass_accuracy"]
    for slot, team, values in (("a", "Ash", ("61.5", 9, 4, 6, 80)), ("b", "Elm", ("38.5", 5, None, 3, 70))):
        expected += [("comparison", m, None, slot, i, team, None if v is None else D(v))
                     for i, (m, v) in enumerate(zip(means, values), 1)]
    found = jobs.dashboard_charts(spark, league).collect()
    assert {tuple(r) for r in found} == set(expected) and len(found) == len(expected)


def test_stored_marts_stay_when_a_check_fails_the_run(spark, league):
    from touchline.operators.quality import QualityCheckFailed
    from touchline.plans.marts import read_mart

    spark.createDataFrame([(60, None, "FT", None, None, None, 2, 1, 0, AT)], schema.MATCHES) \
        .write.mode("append").parquet(join_path(new := new_work_dir(spark, "test-failing"), "matches.parquet"))
    for name in ("teams", "match_stats"):
        spark.read.parquet(join_path(league, f"{name}.parquet")).write.parquet(join_path(new, f"{name}.parquet"))
    folder = new_work_dir(spark, "test-failing-marts")
    with pytest.raises(QualityCheckFailed, match="home_team_id"):
        jobs.mart_checks(spark, new, folder)
    assert [r.match_id for r in read_mart(spark, folder, "match_results").collect()] == [60]
    assert read_mart(spark, folder, "check_report").where("not passed").count() == 2
    assert jobs.mart_checks(spark, new).count() == 17
