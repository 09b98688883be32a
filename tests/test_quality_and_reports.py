"""Checks find planted violations; report orders and parameters behave as stated.

Team names here are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchline import schema
from touchline.functions.ordering import with_position
from touchline.operators import quality, reports
from touchline.operators.marts import TEAM_STATS_COLUMNS


def test_generic_checks_find_planted_rows(spark):
    df = spark.createDataFrame([(1, "FT"), (1, "ft"), (2, "FT "), (None, None), (3, "FT")], "k bigint, s string")
    assert [(r.value, r.occurrences) for r in quality.check_unique(df, "k").collect()] == [("1", 2)]
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(df, ["k", "s"]).collect()}
    assert nulls == {"k": 1, "s": 1}
    outside = {r.value: r.row_count for r in quality.check_accepted_values(df, "s", ["FT"]).collect()}
    assert outside == {"ft": 1, "FT ": 1}


def test_mart_checks_count_failures(spark):
    teams = spark.createDataFrame([(1, "A"), (1, "B"), (2, None)], schema.TEAMS)
    empty = spark.createDataFrame([], "match_id bigint, winner string, team_name string, status string, "
                                      "home_team_id bigint, away_team_id bigint, team_id bigint")
    models = {"staged_teams": teams, "staged_matches": empty, "staged_match_stats": empty,
              "match_results": empty, "match_details": empty, "team_stats": empty}
    report = {(r.model, r.column_name, r.check_name): (r.failures, r.passed)
              for r in quality.mart_checks(models).collect()}
    assert len(report) == 17
    assert report[("staged_teams", "team_id", "unique")] == (1, False)
    assert report[("staged_teams", "team_name", "not_null")] == (1, False)
    assert report[("match_details", "match_id", "unique")] == (0, True)
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failures(quality.mart_checks(models).collect())


def team_stats_frame(spark, rows):
    cols = ", ".join(f"{c} {'string' if c == 'team_name' else 'bigint' if c in ('matches_with_stats', 'total_yellow_cards', 'total_red_cards') else 'decimal(12,1)'}"
                     for c in TEAM_STATS_COLUMNS)
    full = [(name, 1, poss, shots, None, None, None, None, None, None) for name, poss, shots in rows]
    return spark.createDataFrame(full, cols)


def test_rankings_place_nulls_as_stated(spark):
    ts = team_stats_frame(spark, [("b", Decimal("50.0"), Decimal("3.0")), ("Z", None, Decimal("1.0")),
                                  ("a", Decimal("50.0"), None), ("é", Decimal("40.0"), Decimal("2.0"))])
    by_possession = [r.team_name for r in sorted(reports.teams_by_possession(ts).collect(), key=lambda r: r.position)]
    assert by_possession == ["Z", "a", "b", "é"]
    ranked = [(r.position, r.team_name) for r in reports.team_ranking(ts, "avg_shots").collect()]
    assert sorted(ranked) == [(1, "Z"), (2, "é"), (3, "b"), (4, "a")]
    with pytest.raises(ValueError):
        reports.team_ranking(ts, "avg_fouls")
    options = sorted((r.position, r.team_name, r.is_default) for r in reports.team_options(ts).collect())
    assert options == [(1, "Z", True), (2, "a", False), (3, "b", False), (4, "é", True)]
    compared = reports.team_comparison(ts).collect()
    assert {(r.slot, r.team_name) for r in compared} == {("a", "Z"), ("b", "é")}
    assert reports.team_comparison(ts, "a", "nobody").select("slot").distinct().collect()[0].slot == "a"
    same = reports.team_comparison(ts, "b", "b").collect()
    assert len(same) == 10


def test_positions_match_a_single_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    got = {r.k: r.position for r in with_position(df, [F.col("g").asc(), F.col("k").desc()]).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.g, -r.k))
    assert got == {r.k: i + 1 for i, r in enumerate(rows)}


def test_match_details_has_one_row_per_match_when_statistics_repeat(spark):
    from touchline import schema
    from touchline.operators import marts

    results = spark.createDataFrame(
        [(1, None, None, "Ash", "Elm", 1, 0, "Ash", True, 10, 20), (2, None, None, "Ash", None, 0, 0, "-", True, 10, None)],
        "match_id bigint, match_date date, round string, home_team string, away_team string, home_goals int, "
        "away_goals int, winner string, has_stats boolean, home_team_id bigint, away_team_id bigint")
    stats = spark.createDataFrame([(1, 10, 3), (1, 10, 7), (1, 10, 7), (1, 20, 4), (1, 30, 9), (2, 10, 1), (2, None, 1)],
                                  "match_id bigint, team_id bigint, fouls int")
    missing = [c for c in schema.METRIC_COLUMNS if c != "fouls"]
    rows = marts.match_details(results, stats.selectExpr("*", *[f"cast(null as int) as {c}" for c in missing])).collect()
    assert [(r.match_id, r.home_fouls, r.away_fouls) for r in rows] == [(1, 7, 4)]
