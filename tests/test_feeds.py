"""Parsing of landed calls: classification, flattening, cleaning and conversion.

All bodies here are made up for the tests.
"""

import json
from decimal import Decimal

import pytest

from touchline import schema
from touchline.operators import feeds


def calls_frame(spark, rows, stats=False):
    if stats:
        data = [(cid, mid, None, None, status, body) for cid, mid, status, body in rows]
        return spark.createDataFrame(data, schema.STAT_CALLS)
    data = [(cid, 900, 2024, None, None, None, status, body) for cid, status, body in rows]
    return spark.createDataFrame(data, schema.FIXTURE_CALLS)


FIXTURE = {
    "fixture": {"id": 70441, "date": "2023-02-27T22:10:00-03:00", "status": {"short": "AET", "long": "After Extra Time"}},
    "league": {"id": 612, "round": "Quarter-finals", "season": 2022},
    "teams": {"home": {"id": 904, "name": "Larkmoor"}, "away": {"id": 377, "name": "Fennick "}},
    "goals": {"home": 4, "away": 5},
}


def test_call_outcomes_classify_every_status(spark):
    fixtures = calls_frame(spark, [
        (1, 200, json.dumps({"errors": [], "response": []})),
        (3, 404, "not found"),
        (5, 429, json.dumps({"message": "quota"})),
        (7, None, None),
        (9, 200, '{"response": [{"fixture": {"id": 1'),   # cut off mid-text
        (11, 200, None),
        (13, 500, None),
        (13, 500, None),                                   # landed twice
        (15, 200, json.dumps({"errors": {"token": "bad"}, "response": []})),
        (17, 200, '{"response": []} trailing'),
        (19, 200, '{"response": []} {"response": []}'),
        (21, 200, "{'response': []}"),
        (23, 200, '{"response": []}, {"response": []}'),
        (25, 200, '{"response": [], "other": NaN}'),
        (27, 200, '{"response": 5, "other": {"a": [1]}}'),                # an object, if not the expected one
        (29, 200, ""),
    ])
    stats = calls_frame(spark, [(2, 10, 200, json.dumps({"response": []})), (4, 11, 200, "[]")], stats=True)
    got = {r.call_id: (r.endpoint, r.ok, r.error_code) for r in feeds.call_outcomes(fixtures, stats).collect()}
    assert got == {
        1: ("fixtures", True, None),
        3: ("fixtures", False, "404"),
        5: ("fixtures", False, "quota_depasse"),
        7: ("fixtures", False, "max_tentatives_atteint"),
        9: ("fixtures", False, "max_tentatives_atteint"),
        11: ("fixtures", False, "max_tentatives_atteint"),
        13: ("fixtures", False, "500"),
        15: ("fixtures", True, None),
        **{k: ("fixtures", False, "max_tentatives_atteint") for k in (17, 19, 21, 23, 25, 29)},
        27: ("fixtures", True, None),
        2: ("fixtures/statistics", True, None),
        4: ("fixtures/statistics", False, "max_tentatives_atteint"),
    }


def test_fixture_feed_flattens_in_order_and_keeps_nulls(spark):
    body = {"response": [FIXTURE, {}, {"fixture": None, "teams": {"home": None}, "goals": None}]}
    calls = calls_frame(spark, [(1, 200, json.dumps(body)), (1, 200, json.dumps(body)),
                                (3, 200, json.dumps({"response": []})), (5, 200, json.dumps({"response": None})),
                                (7, 404, json.dumps(body))])
    rows = sorted(feeds.fixture_feed(calls).collect(), key=lambda r: (r.call_id, r.position))
    assert [(r.call_id, r.position) for r in rows] == [(1, 0), (1, 1), (1, 2)]
    first = rows[0]
    assert (first.fixture_id, first.status, first.round, first.season) == (70441, "AET", "Quarter-finals", 2022)
    assert (first.home_team_id, first.home_team, first.away_team_id, first.away_team) == (904, "Larkmoor", 377, "Fennick ")
    assert (first.home_goals, first.away_goals) == (4, 5)
    # The offset is dropped: local wall time stays on the 27th.
    assert first.kickoff.isoformat() == "2023-02-27T22:10:00"
    for empty in rows[1:]:
        assert empty.fixture_id is None and empty.kickoff is None and empty.home_team is None


def stat_body(*teams):
    return json.dumps({"response": [
        {"team": {"id": tid, "name": name}, "statistics": [{"type": t, "value": v} for t, v in entries]}
        for tid, name, entries in teams
    ]})


@pytest.mark.parametrize("label, value, metric, expected, converts", [
    ("Passes %", "08.5%%", "pass_accuracy", Decimal("8.50"), True),      # every percent sign goes
    ("Passes %", "  91 % ", "pass_accuracy", None, False),               # the last character is no percent sign
    ("Passes %", "half%", "pass_accuracy", None, True),                  # no number: missing rather than wrong
    ("Ball Possession", "1e3%", "possession", None, False),              # out of range
    ("Ball Possession", 33.335, "possession", Decimal("33.34"), True),
    ("Fouls", 12.5, "fouls", 12, True), ("Fouls", 13.5, "fouls", 14, True),   # half to even
    ("Fouls", "12.0", "fouls", None, False), ("Fouls", " 12", "fouls", 12, True), ("Fouls", "", "fouls", None, False),
    ("Red Cards", None, "red_cards", None, True), ("Red Cards", 3000000000, "red_cards", None, False),
    ("red cards", 1, "red_cards", None, True),                           # another label
])
def test_a_statistic_is_cleaned_then_converted(spark, label, value, metric, expected, converts):
    body = stat_body((5, "Moss", [(label, value)]))
    (row,) = feeds.stats_feed(calls_frame(spark, [(2, 31, 200, body)], stats=True)).collect()
    assert (row[metric], row.unconvertible) == (expected, [] if converts else [metric])
    assert all(row[other] is None for other in schema.METRIC_COLUMNS if other != metric)


def test_statistics_take_the_last_entry_of_a_label_and_the_match_of_the_request(spark):
    body = stat_body((5, "Moss", [("Fouls", 9), ("Offsides", 4), ("Fouls", 6)]), (None, None, []), (6, "Reed", [("Fouls", 1), ("Fouls", None)]))
    calls = [(2, 31, 200, body), (2, 31, 200, body), (4, 32, 200, json.dumps({"response": []})), (6, 33, 500, body)]
    rows = sorted(feeds.stats_feed(calls_frame(spark, calls, stats=True)).collect(), key=lambda r: r.position)
    assert [(r.call_id, r.position, r.match_id, r.team_id, r.team_name, r.fouls) for r in rows] == [
        (2, 0, 31, 5, "Moss", 6), (2, 1, 31, None, None, None), (2, 2, 31, 6, "Reed", None)]


def test_stat_entries_audit(spark):
    body = stat_body((1, "Alder", [("Ball Possession", "57.50%"), ("Fouls", 4), ("Fouls", None),
                                   ("Passes %", "half%"), ("Offsides", 1)]))
    calls = calls_frame(spark, [(2, 77, 200, body)], stats=True)
    rows = sorted(feeds.stat_entries(calls).collect(), key=lambda r: r.entry)
    assert [(r.entry, r.label, r.metric, r.raw, r.cleaned, r.wins) for r in rows] == [
        (0, "Ball Possession", "possession", "57.50%", "57.5", True),
        (1, "Fouls", "fouls", "4", "4", False),
        (2, "Fouls", "fouls", None, None, True),
        (3, "Passes %", "pass_accuracy", "half%", None, True),
    ]


def test_stat_entries_keep_numbers_as_written(spark):
    values = ["3.0", "4.50", "1e1", '"3.0"', '" 57.50 %"', '"%"', "null"]
    entries = ", ".join(f'{{"type": "Fouls", "value": {value}}}' for value in values)
    body = f'{{"response": [{{"team": {{"id": 1, "name": "Alder"}}, "statistics": [{entries}]}}]}}'
    rows = sorted(feeds.stat_entries(calls_frame(spark, [(2, 77, 200, body)], stats=True)).collect(),
                  key=lambda r: r.entry)
    assert [(r.raw, r.cleaned) for r in rows] == [
        ("3.0", "3.0"), ("4.50", "4.50"), ("1e1", "1e1"), ("3.0", "3.0"), (" 57.50 %", "57.5"), ("%", None), (None, None)]


def test_empty_stat_results(spark):
    empty = json.dumps({"errors": [], "response": []})
    full = stat_body((1, "Alder", [("Fouls", 4)]))
    calls = calls_frame(spark, [
        (2, 10, 200, empty), (4, 10, 200, empty), (4, 10, 200, empty),   # pending, asked twice
        (6, 11, 200, empty), (8, 11, 200, full),                        # collected later
        (10, 12, 500, None),                                            # failed only
        (12, None, 200, empty),
    ], stats=True)
    rows = feeds.empty_stat_results(calls).collect()
    assert [(r.match_id, r.empty_calls) for r in rows] == [(10, 2)]


@pytest.mark.parametrize("round_name,expected", [(None, 2), ("Regular Season - 5", 1), ("regular season - 5", 0)])
def test_round_fixtures_filters_on_request(spark, round_name, expected):
    body = json.dumps({"response": [FIXTURE]})
    data = [(1, 900, 2024, "Regular Season - 5", None, None, 200, body),
            (3, 900, 2024, None, None, None, 200, body),
            (5, 39, 2024, "Regular Season - 5", None, None, 200, body),
            (7, 900, 2023, "Regular Season - 5", None, None, 200, body)]
    calls = spark.createDataFrame(data, schema.FIXTURE_CALLS)
    assert feeds.round_fixtures(calls, 900, 2024, round_name).count() == expected
