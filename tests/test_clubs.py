"""Clubs of team ids, against merging sets one by one and against rows worked out by hand.

Names and dates are made up for the tests.
"""

import datetime as dt

from touchline.operators import clubs, feeds
from touchline.plans import jobs
from touchline.plans.marts import read_mart
from touchline.session import new_work_dir, pinned
from touchline.sources.tables import Tables

LISTINGS = "requested_at timestamp_ntz, call_id bigint, position int, home_team_id bigint, home_team string, " \
           "away_team_id bigint, away_team string"


def registry(spark, listings, teams):
    named = clubs.named_teams(spark.createDataFrame(listings, LISTINGS),
                              spark.createDataFrame(teams, "team_id bigint, team_name string"))
    return {r.team_id: (r.club_id, r.club_name, r.names) for r in clubs.club_registry(named, pinned).collect()}


def test_renamed_teams_and_second_ids_are_one_club(spark):
    day = lambda n: dt.datetime(2024, 8, n)
    found = registry(spark, [
        (day(1), 9, 0, 3, "Old Mill ", 4, "Harbour"),
        (day(2), 1, 0, 3, "New Mill", 5, "New Mill"),      # team 5 is team 3 under its new name
        (day(2), 1, 1, 4, "harbour", None, "Nobody"),      # another case is another name
        (None, 99, 0, 6, "  ", 7, None),
    ], [(1, "Old Mill"), (2, "Quarry"), (2, "Pit"), (8, None), (4, "Harbour")])
    assert found == {1: (1, "New Mill", 1), 3: (1, "New Mill", 2), 5: (1, "New Mill", 1),
                     2: (2, "Pit", 2), 4: (4, "harbour", 2)}


def test_home_side_names_the_club_before_the_away_side(spark):
    at = dt.datetime(2024, 8, 1)
    assert registry(spark, [(at, 1, 0, 2, "B", 2, "A")], []) == {2: (2, "B", 2)}


def test_long_chain_of_names_is_one_club(spark):
    ids = [i * 37 % 101 for i in range(101)]
    chain = [(None, i, 0, a, f"name {i}", b, f"name {i}") for i, (a, b) in enumerate(zip(ids, ids[1:]))]
    found = registry(spark, chain, [])
    assert len(found) == 101 and {club for club, _, _ in found.values()} == {0}


def test_no_names_give_no_clubs(spark):
    assert registry(spark, [], []) == {}


def test_registry_and_club_statistics_of_whole_tables(spark, sf001):
    marts = new_work_dir(spark, "test-clubs")
    found = {r.team_id: r for r in jobs.club_registry(spark, sf001, mart_dir=marts).collect()}
    t = Tables(spark, sf001)
    names = {}
    for r in feeds.fixture_feed(t.fixture_calls).collect():
        for team, name in ((r.home_team_id, r.home_team), (r.away_team_id, r.away_team)):
            names.setdefault(team, set()).add((name or "").strip(" "))
    for r in t.teams.collect():
        names.setdefault(r.team_id, set()).add((r.team_name or "").strip(" "))
    names = {team: own - {""} for team, own in names.items() if team is not None and own - {""}}
    merged = []
    for team, own in names.items():
        touching = [m for m in merged if m[1] & own]
        merged = [m for m in merged if not m[1] & own]
        merged.append(({team}.union(*(m[0] for m in touching)), own.union(*(m[1] for m in touching))))
    assert {team: (r.club_id, r.names) for team, r in found.items()} == {
        team: (min(ids), len(names[team])) for ids, _ in merged for team in ids}
    assert len({(r.club_id, r.club_name) for r in found.values()}) == len(merged)
    stats = {r.team_name: r.matches_with_stats for r in read_mart(spark, marts, "club_stats").collect()}
    expected = {}
    for r in t.match_stats.collect():
        if r.team_id in found:
            club = found[r.team_id].club_name
            expected[club] = expected.get(club, 0) + 1
    assert stats == expected
