"""History, gaps, backlog and ratings on small cases made up for the tests, against plain versions."""

import datetime as dt
import random
from math import exp, factorial

import pytest
from pyspark.sql import functions as F

from touchline.operators import candidates, strength, tracking
from touchline.session import pinned

LISTING = ("fixture_id bigint, requested_at timestamp_ntz, call_id bigint, position int, kickoff timestamp_ntz, status string, "
           "round string, season int, home_team_id bigint, away_team_id bigint, home_goals int, away_goals int, "
           "league_id int, request_season int, landed_at timestamp_ntz")


def at(day, hour=0):
    return dt.datetime(2024, 6, day, hour)


def listing(fixture_id, day, call_id, status, goals=(None, None), home=1, kickoff=None, position=0, landed=None):
    return (fixture_id, at(day), call_id, position, kickoff, status, "R1", 2024, home, 2, *goals, 900, 2024, landed or at(day))


def test_history_joins_equal_listings_and_keeps_missing_values(spark):
    rows = [listing(7, 1, 5, "NS", kickoff=at(9)), listing(7, 2, 3, "NS"),                 # no kick-off: it stays
            listing(7, 4, 1, "PST"), listing(7, 4, 9, "NS"), listing(7, 4, 9, "NS"),        # the later call counts, landed twice
            listing(7, 5, 11, "FT", (1, 0), kickoff=at(9)), listing(7, 6, 13, "NS"),        # the result stays
            listing(8, 3, 7, "NS"), listing(None, 3, 7, "NS")]
    found = tracking.fixture_history(spark.createDataFrame(rows, LISTING)).collect()
    assert sorted((r.match_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.status, r.kickoff, r.home_goals, r.listings)
                  for r in found) == [
        (7, 1, 5, "NS", at(9), None, 3), (7, 5, 6, "FT", at(9), 1, 1), (7, 6, None, "NS", at(9), 1, 1),
        (8, 3, None, "NS", None, None, 1)]


def test_gaps_are_explained(spark):
    listings = [listing(m, 1, 1, "FT", (1, 0)) for m in range(1, 7)] + [listing(9, 1, 1, "FT"), listing(9, 2, 3, "PST")]
    matches = [(1, "FT", 1, 2), (2, "NS", 1, 2), (3, "FT", 1, 2), (4, "FT", None, 2), (6, "NS", 1, 2), (9, "FT", 1, 2)]
    stats = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, None), (4, None), (4, 2)]
    found = tracking.match_gap_report(
        spark.createDataFrame(listings, LISTING), spark.createDataFrame([(3, at(2).date())], "match_id bigint, answered_on date"),
        spark.createDataFrame(matches, "match_id bigint, status string, home_team_id bigint, away_team_id bigint"),
        spark.createDataFrame(stats, "match_id bigint, team_id bigint")).collect()
    assert {r.match_id: (r.reasons, r.answered) for r in found} == {
        2: (["stored_unfinished"], False), 3: (["no_away_statistics"], True), 4: (["no_home_statistics"], False),
        5: (["not_stored"], False), 6: (["stored_unfinished", "no_home_statistics", "no_away_statistics"], False)}


def test_backlog_agrees_with_a_count_per_day(spark):
    draw = random.Random(2)
    due = {m: draw.randint(1, 20) for m in range(40)}
    answered = {m: draw.randint(1, 28) for m in range(30)}
    stored = range(25, 34)
    listings = [listing(m, 28, m, "FT", landed=at(d, 23)) for m, d in due.items()] + [listing(50, 1, 1, "NS")]
    found = tracking.collection_backlog(
        spark.createDataFrame(listings, LISTING),
        spark.createDataFrame([(m, at(d).date()) for m, d in answered.items()], "match_id bigint, answered_on date"),
        spark.createDataFrame([(m,) for m in stored], "match_id bigint"),
        spark.createDataFrame([(at(30).date(),)], "day date")).collect()
    until = {m: answered.get(m, 0 if m in stored else 99) for m in due}
    waiting = {day: {m for m in due if due[m] <= day < until[m]} for day in range(0, 31)}
    assert sorted((r.backlog_date.day, r.waiting, r.entered, r.cleared, r.longest_wait) for r in found) == [
        (day, len(waiting[day]), len(waiting[day] - waiting[day - 1]), len(waiting[day - 1] - waiting[day]),
         max((day - due[m] for m in waiting[day]), default=None)) for day in range(min(due.values()), 31)]


def poisson(mean, k):
    return exp(-mean) * mean ** k / factorial(k)


def test_ratings_explain_all_results_and_forecast_the_rest(spark):
    draw = random.Random(6)
    teams = range(1, 7)
    rows = [(i, 900, 2024, "FT", h, a, draw.randint(0, 2 + (h == 1)), draw.randint(0, 2))
            for i, (h, a) in enumerate((h, a) for h in teams for a in teams if h != a and (h + a) % 4)]
    rows += [(900, 900, 2024, "NS", 1, 2, None, None), (901, 900, 2024, "PST", 1, None, None, None),
             (902, 900, 2024, "NS", 3, 3, None, None), (903, 900, 2023, "FT", None, 2, 1, 0)]
    newest = spark.createDataFrame(rows, "fixture_id bigint, league_id int, season int, status string, home_team_id bigint, "
                                         "away_team_id bigint, home_goals int, away_goals int")
    games = strength.scored_games(newest)
    home, away = means = strength.goal_means(games)
    ratings = strength.team_strength(games, means, pinned)
    rated = {r.team_id: r for r in ratings.collect()}
    counted = [r for r in rows if r[3] == "FT" and r[4]]
    for team, own in rated.items():
        at_home, on_tour = [r for r in counted if r[4] == team], [r for r in counted if r[5] == team]
        scored = sum(r[6] for r in at_home) + sum(r[7] for r in on_tour)
        conceded = sum(r[7] for r in at_home) + sum(r[6] for r in on_tour)
        faced = sum(home * rated[r[5]].defence for r in at_home) + sum(away * rated[r[4]].defence for r in on_tour)
        met = sum(away * rated[r[5]].attack for r in at_home) + sum(home * rated[r[4]].attack for r in on_tour)
        assert own.matches == len(at_home) + len(on_tour)
        assert own.attack == pytest.approx((5 + scored) / (5 + faced), rel=1e-4)
        assert own.defence == pytest.approx((5 + conceded) / (5 + met), rel=1e-4)

    chances = strength.open_fixture_chances(newest, ratings, means)
    found = {r.fixture_id: r for r in chances.collect()}
    assert set(found) == {900, 901}
    h, a = home * rated[1].attack * rated[2].defence, away * rated[2].attack * rated[1].defence
    assert found[900].win == pytest.approx(sum(poisson(h, i) * poisson(a, j) for i in range(40) for j in range(i)))
    assert found[900].draw == pytest.approx(sum(poisson(h, i) * poisson(a, i) for i in range(40)))
    standings = spark.createDataFrame([(900, 2024, 1, 10), (900, 2024, 4, 7), (900, 2023, 2, 3)],
                                      "league_id int, season int, team_id bigint, points bigint")
    names = spark.createDataFrame([(1, "One"), (2, "Two")], "team_id bigint, team_name string")
    rows = sorted(strength.season_forecast(chances, standings, names).collect())
    assert [(r.team_id, r.team_name, r.points, r.to_play) for r in rows] == [(1, "One", 10, 2), (2, "Two", 0, 1), (4, None, 7, 0)]
    both = [found[900], found[901]]
    assert rows[0].expected_points == pytest.approx(10 + sum(3 * r.win + r.draw for r in both))


def test_rating_steps_send_no_table_through_the_driver(spark, capsys):
    newest = spark.createDataFrame([(h, a, 1, 0) for h in range(4) for a in range(4) if h != a],
                                   "home_team_id bigint, away_team_id bigint, home_goals int, away_goals int")

    def pin(rows):
        rows.explain()
        return pinned(rows)

    strength.team_strength(newest, (1.0, 0.5), pin).explain()
    plans = capsys.readouterr().out
    assert "ShuffledHashJoin" in plans and "Broadcast" not in plans


def test_large_goal_means_keep_their_chances(spark):
    row = spark.range(1).select(strength.outcome_chances(F.lit(14.0), F.lit(2.5)).alias("p")).first().p
    assert row.win + row.draw + row.loss == pytest.approx(1)
    assert row.loss == pytest.approx(sum(poisson(14, i) * poisson(2.5, j) for j in range(60) for i in range(j)), abs=1e-9)


def test_new_teams_are_found_without_sending_the_stored_ones_through_the_driver(spark, capsys):
    fixtures = spark.createDataFrame([(1, 0, 5, "Five", 6, "Six")], "call_id bigint, position int, home_team_id bigint, "
                                                                    "home_team string, away_team_id bigint, away_team string")
    new = candidates.new_teams(fixtures, spark.createDataFrame([(6, "Six")], "team_id bigint, team_name string"))
    new.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in new.collect()] == [(5, "Five")]


def test_gaps_are_found_without_sending_tables_through_the_driver(spark, capsys):
    kinds = ["match_id bigint, answered_on date", "match_id bigint, status string, home_team_id bigint, away_team_id bigint",
             "match_id bigint, team_id bigint"]
    tracking.match_gap_report(spark.createDataFrame([listing(1, 1, 1, "FT", (1, 0))], LISTING),
                              *[spark.createDataFrame([], kind) for kind in kinds]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
