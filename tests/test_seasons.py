"""Season reports on small hand-written rows; team ids and scores are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from touchline import schema
from touchline.operators import quota, seasons
from touchline.operators.marts import team_stats

DAY = dt.datetime(2024, 5, 1)


def match_rows(spark, rows):
    """(match_id, kickoff, home, away, home goals, away goals) as stored finished matches."""
    return spark.createDataFrame([(m, k, "FT", "R", 2024, h, a, hg, ag, DAY) for m, k, h, a, hg, ag in rows], schema.MATCHES)


def stat_rows(spark, rows):
    """(match_id, team_id, shots_total) as stored statistics."""
    df = spark.createDataFrame(rows, "match_id bigint, team_id bigint, shots_total int")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.MATCH_STATS.fields])


def test_league_table_takes_the_latest_request_and_shares_ranks(spark):
    def listing(call, hours, fixture, status, home, away, hg, ag):
        return (call, 0, fixture, status, home, away, hg, ag, 7, 2024, DAY + dt.timedelta(hours=hours))

    listings = spark.createDataFrame([
        listing(1, 5, 100, "FT", 1, 2, 2, 0),
        listing(3, 1, 100, "FT", 1, 2, 0, 9),  # landed later, requested earlier
        listing(5, 2, 101, "FT", 3, 4, 2, 0), listing(5, 2, 102, "FT", 3, 3, 5, 0),
        listing(7, 3, 103, "2H", 1, 4, 1, 0), listing(7, 3, None, "FT", 1, 4, 1, 0), listing(9, 3, 104, "FT", None, 4, 1, 1),
    ], "call_id bigint, position int, fixture_id bigint, status string, home_team_id bigint, away_team_id bigint, "
       "home_goals int, away_goals int, league_id int, request_season int, requested_at timestamp_ntz")
    names = spark.createDataFrame([(1, "Ash"), (3, "Elm")], "team_id bigint, team_name string")
    got = {r.team_id: (r["rank"], r.team_name, r.played, r.points, r.goal_difference)
           for r in seasons.league_table(listings, names).collect()}
    assert got == {1: (1, "Ash", 1, 3, 2), 3: (1, "Elm", 1, 3, 2), 4: (3, None, 2, 1, -2), 2: (4, None, 1, 0, -2)}


def test_form_agrees_with_a_plain_loop_over_busy_and_quiet_days(spark):
    draw = random.Random(3)
    games = [(i, DAY + dt.timedelta(days=draw.choice([0, 0, 0, 1, 2, 9]), hours=draw.randrange(3)), 1 + i % 2,
              draw.choice([2, 3, 4, None]), draw.randrange(3), draw.randrange(3)) for i in range(60)]
    stats = [(i, 1 + i % 2, draw.choice([None, 3, 8])) for i in range(0, 60, 3)] + [(0, 1, 5)]
    expected = {}
    for team in (1, 2, 3, 4):
        own = sorted((k, i, *((hg, ag) if h == team else (ag, hg))) for i, k, h, a, hg, ag in games
                     if team in (h, a) and h != a)
        for n, (_, match, *_) in enumerate(own):
            last = own[max(0, n - 4):n + 1]
            shots = [s for m, t, s in stats if t == team and s is not None and m in [g[1] for g in last]]
            mean = (Decimal(sum(shots)) / len(shots)).quantize(Decimal("0.1"), "ROUND_HALF_UP") if shots else None
            expected[match, team] = (len(last), sum(3 * (f > a) + (f == a) for *_, f, a in last),
                                     sum(g[2] for g in last), mean)
    got = {(r.match_id, r.team_id): (r.matches, r.points, r.goals_for, r.avg_shots)
           for r in seasons.team_form(match_rows(spark, games), stat_rows(spark, stats)).collect()}
    assert got == expected


def test_refreshed_matches_ignore_old_listings_and_settle(spark):
    stored = match_rows(spark, [(1, DAY, 10, 20, None, None), (2, DAY, 10, 20, 1, 1), (3, DAY, 10, 20, 0, 0)])
    later, earlier = DAY + dt.timedelta(days=1), DAY - dt.timedelta(days=1)
    listings = spark.createDataFrame(
        [(1, 0, 1, later, None, "FT", None, None, 10, 20, 3, 2), (1, 1, 2, earlier, None, "PST", None, None, 10, 20, 4, 4)],
        "call_id bigint, position int, fixture_id bigint, requested_at timestamp_ntz, kickoff timestamp_ntz, status string, "
        "round string, season int, home_team_id bigint, away_team_id bigint, home_goals int, away_goals int")
    once = seasons.refreshed_matches(stored, listings)
    assert {r.match_id: (r.kickoff, r.home_goals, r.updated) for r in once.collect()} == {
        1: (DAY, 3, True), 2: (DAY, 1, False), 3: (DAY, 0, False)}
    assert seasons.refreshed_matches(once.drop("updated"), listings).where("updated").isEmpty()


def test_history_ends_at_the_mart_and_counts_rows_once_their_team_is_known(spark):
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    stats = stat_rows(spark, [(1, 10, 4), (2, 10, 6), (3, 20, 5), (4, 30, 9)]) \
        .withColumn("added_on", F.when(F.col("match_id") == 2, F.lit(second)))
    teams = spark.createDataFrame([(10, "Ash", None), (20, "Elm", first), (30, "Oak", None)],
                                  "team_id bigint, team_name string, added_on date")
    history = {(r.batch_date, r.team_name): (r.matches_with_stats, r.avg_shots)
               for r in seasons.team_stats_history(stats, teams).collect()}
    assert history == {(second, "Ash"): (2, Decimal("5.0")), (first, "Elm"): (1, Decimal("5.0"))}
    mart = {r.team_name: (r.matches_with_stats, r.avg_shots) for r in team_stats(stats, teams).collect()}
    assert all(mart[name] == state for (_, name), state in history.items())


def test_quota_counts_refusals_and_repeats(spark):
    def call(number, hour, ok, error, match, answered):
        return (number, DAY + dt.timedelta(hours=hour), ok, error, match, answered)

    calls = spark.createDataFrame([
        call(2, 1, True, None, 5, True), call(4, 2, False, "quota_depasse", 5, False), call(6, 2, True, None, 6, False),
        call(8, 3, False, "500", None, False), call(1, 4, True, None, None, None),
    ], "call_id bigint, requested_at timestamp_ntz, ok boolean, error_code string, match_id bigint, answered boolean")
    (row,) = quota.quota_usage(calls, daily_quota=3).collect()
    assert tuple(row)[1:] == (5, 2, 1, 2, 1, 1, 1)
