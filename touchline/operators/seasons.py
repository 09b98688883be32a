"""Season reports: league tables, recent form, refreshed matches and the history of team statistics.

League tables and refreshed matches count every fixture by its newest
listing. A listing is dated by the request that brought it, since a call may
land days after it was made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators.marts import TEAM_MEANS, TEAM_STATS_COLUMNS, TEAM_TOTALS, mean_from, scaled_sum

WIN_POINTS, DRAW_POINTS = 3, 1
FORM_MATCHES = 5
FORM_MEANS = [("avg_possession", "possession"), ("avg_shots", "shots_total"), ("avg_shots_on_target", "shots_on_target")]
LEAGUE_TABLE_COLUMNS = ["league_id", "season", "rank", "team_id", "team_name", "played", "won", "drawn", "lost",
                        "goals_for", "goals_against", "goal_difference", "points"]
# What a newer listing may change about a stored match.
REFRESHED_COLUMNS = ["kickoff", "status", "round", "season", "home_team_id", "away_team_id", "home_goals", "away_goals"]


def newest_listings(listings: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each fixture's newest listing: the latest request, then call, then position."""
    newest = F.max_by(F.struct(*columns), F.struct("requested_at", "call_id", "position"))
    return listings.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id").agg(newest.alias("_newest")) \
        .select("fixture_id", "_newest.*")


def team_results(games: DataFrame, keep: list[str]) -> DataFrame:
    """One row per known team of each game with a score: its goals for and against.

    A game that names the same team on both sides is no result.
    """
    played = games.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
                         & F.coalesce(F.col("home_team_id") != F.col("away_team_id"), F.lit(True)))

    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_goals").cast("bigint").alias("scored"),
                        F.col(f"{other}_goals").cast("bigint").alias("conceded"))

    return played.select(*keep, F.inline(F.array(side("home", "away"), side("away", "home")))) \
        .where(F.col("team_id").isNotNull())


def _points() -> Column:
    return F.when(F.col("scored") > F.col("conceded"), WIN_POINTS) \
        .when(F.col("scored") == F.col("conceded"), DRAW_POINTS).otherwise(0)


def league_table(listings: DataFrame, team_names: DataFrame) -> DataFrame:
    """Standings per league and season of the request, from finished fixtures.

    ``listings`` carry ``league_id``, ``request_season`` and ``requested_at``.
    Teams equal in points, goal difference and goals scored share a rank.
    """
    newest = newest_listings(listings, ["league_id", F.col("request_season").alias("season"), "status", "home_team_id",
                                        "away_team_id", "home_goals", "away_goals"])
    results = team_results(newest.where(F.col("status") == schema.FINISHED), ["league_id", "season"])
    totals = results.groupBy("league_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"),
        F.sum(F.col("scored") - F.col("conceded")).alias("goal_difference"),
        F.sum(_points()).alias("points"),
    )
    # The window holds one row per team of a league, not its fixtures.
    better = Window.partitionBy("league_id", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"))
    return totals.withColumn("rank", F.rank().over(better)).join(team_names, "team_id", "left") \
        .select(*LEAGUE_TABLE_COLUMNS)


def refreshed_matches(matches: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored matches brought up to date with their newest listing, plus ``updated``.

    Only a listing requested after the row was loaded counts, and a value it
    lacks stays as stored, so a second run changes nothing.
    """
    newest = newest_listings(listings, ["requested_at", *REFRESHED_COLUMNS])
    joined = matches.alias("old").join(newest.alias("new"), F.col("old.match_id") == F.col("new.fixture_id"), "left")
    counts = F.col("new.requested_at") > F.col("old.loaded_at")
    values = {c: F.coalesce(F.when(counts, F.col(f"new.{c}")), F.col(f"old.{c}")) for c in REFRESHED_COLUMNS}
    changed = F.lit(False)
    for column, value in values.items():
        changed = changed | ~value.eqNullSafe(F.col(f"old.{column}"))
    return joined.select(*[values.get(f.name, F.col(f"old.{f.name}")).alias(f.name) for f in schema.MATCHES.fields],
                         changed.alias("updated"))


def _with_previous_days(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` of each team and day plus, marked ``_carried``, the team's last rows of earlier days.

    A window per team would put all matches of a busy team into one task.
    With the ``length - 1`` rows before each day carried into it, a window
    per team and day sees enough; only the last rows of each day, bounded by
    the calendar, meet in one group per team.
    """
    names = rows.columns
    latest_first = Window.partitionBy("team_id", "_day").orderBy(F.desc("kickoff"), F.desc("match_id"))
    last = rows.withColumn("_nth", F.row_number().over(latest_first)).where(F.col("_nth") < length).drop("_nth")
    in_order = Window.partitionBy("team_id").orderBy("kickoff", "match_id")
    before = F.collect_list(F.struct(*[c for c in names if c not in ("team_id", "_day")])) \
        .over(in_order.rowsBetween(1 - length, -1))
    first_of_day = ~F.col("_day").eqNullSafe(F.lag("_day").over(in_order))
    carried = last.select("team_id", "_day", before.alias("_before"), first_of_day.alias("_first")) \
        .where("_first").select("team_id", "_day", F.inline("_before"))
    return rows.withColumn("_carried", F.lit(False)).unionByName(carried.withColumn("_carried", F.lit(True)))


def team_form(matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Each team's result in every finished match, with points, goals and mean statistics of its last five.

    Matches count in order of kick-off across seasons; one without
    statistics still takes its place among the five.
    """
    finished = matches.where((F.col("status") == schema.FINISHED) & F.col("kickoff").isNotNull())
    results = team_results(finished, ["match_id", "kickoff"])
    stats = match_stats.groupBy("match_id", "team_id").agg(
        *[scaled_sum(source).alias(f"s_{source}") for _, source in FORM_MEANS],
        *[F.count(source).alias(f"n_{source}") for _, source in FORM_MEANS])
    rows = results.join(stats, ["match_id", "team_id"], "left").withColumn("_day", F.col("kickoff").cast("date"))
    recent = Window.partitionBy("team_id", "_day").orderBy("kickoff", "match_id").rowsBetween(1 - FORM_MATCHES, 0)
    summed = _with_previous_days(rows, FORM_MATCHES).select(
        "match_id", "team_id", "kickoff", "_carried",
        F.when(F.col("scored") > F.col("conceded"), "W").when(F.col("scored") == F.col("conceded"), "D")
        .otherwise("L").alias("result"),
        F.count(F.lit(1)).over(recent).cast("int").alias("matches"),
        F.sum(_points()).over(recent).cast("int").alias("points"),
        F.sum("scored").over(recent).alias("goals_for"),
        F.sum("conceded").over(recent).alias("goals_against"),
        *[F.sum(f"{part}_{source}").over(recent).alias(f"{part}_{source}") for _, source in FORM_MEANS for part in "sn"])
    return summed.where(~F.col("_carried")).select(
        "match_id", "team_id", "kickoff", "result", "matches", "points", "goals_for", "goals_against",
        *[mean_from(f"s_{source}", f"n_{source}").alias(name) for name, source in FORM_MEANS])


def team_stats_history(match_stats: DataFrame, teams: DataFrame, with_start: bool = False) -> DataFrame:
    """The team statistics mart's row of a team after each date that changed it.

    Both inputs carry ``added_on``, the date whose load added the row (NULL
    for rows from before the first). A statistics row counts once its team is
    known too. Statistics are only ever added, so running totals over one row
    per team and date give every state of the mart.
    """
    known = match_stats.join(teams.select("team_id", "team_name", F.col("added_on").alias("_team_added_on")), "team_id")
    daily = known.groupBy("team_name", F.greatest("added_on", "_team_added_on").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("matches_with_stats"),
        *[scaled_sum(source).alias(f"s_{source}") for _, source in TEAM_MEANS],
        *[F.count(source).alias(f"n_{source}") for _, source in TEAM_MEANS],
        *[F.sum(source).alias(name) for name, source in TEAM_TOTALS])
    so_far = Window.partitionBy("team_name").orderBy(F.asc_nulls_first("batch_date")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    totals = [c for c in daily.columns if c not in ("team_name", "batch_date")]
    states = daily.select("team_name", "batch_date", *[F.sum(c).over(so_far).alias(c) for c in totals])
    means = {name: mean_from(f"s_{source}", f"n_{source}") for name, source in TEAM_MEANS}
    return states.where(F.col("batch_date").isNotNull() | F.lit(with_start)).select(
        "batch_date", *[means.get(c, F.col(c)).alias(c) for c in TEAM_STATS_COLUMNS])
