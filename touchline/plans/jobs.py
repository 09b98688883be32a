"""Jobs over a table directory: each takes a session and the folder holding
``fixture_calls``, ``stat_calls``, ``teams``, ``matches`` and ``match_stats``
(one ``<name>.parquet`` each) and returns its result as a DataFrame.

Jobs whose purpose is to publish something (parsed feeds, marts) write it
under ``output_dir`` (by default a new folder under the session's checkpoint
folder) and return what they wrote, read back. Reports read the marts stored
under ``mart_dir`` if one is given, and then no other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators import candidates as c
from touchline.operators import clubs, feeds
from touchline.operators import marts as mo
from touchline.operators import quality as q
from touchline.operators import quota
from touchline.operators import reports as r
from touchline.operators import seasons, strength, tracking
from touchline.plans.marts import Models, build_models, materialize_marts, publish_staging_views, read_mart, write_mart
from touchline.session import new_work_dir, pinned
from touchline.sources.tables import Tables


def _write_table(df: DataFrame, output_dir: str | None, purpose: str) -> DataFrame:
    path = output_dir or new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _models(spark: SparkSession, source_dir: str, draw_label: str = schema.DRAW_LABEL) -> Models:
    t = Tables(spark, source_dir)
    return build_models(t.teams, t.matches, t.match_stats, draw_label)


def _mart(spark: SparkSession, source_dir: str, name: str, mart_dir: str | None) -> DataFrame:
    """The stored mart under ``mart_dir``; without one, the mart as the tables would give it now."""
    return read_mart(spark, mart_dir, name) if mart_dir else getattr(_models(spark, source_dir), name)


# Calls and feeds ---------------------------------------------------------------

def call_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct landed call classified as success or failure."""
    t = Tables(spark, source_dir)
    return feeds.call_outcomes(t.fixture_calls, t.stat_calls)


def fixture_feed_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parses every ok fixtures call into flat typed listings and writes them."""
    parsed = feeds.fixture_feed(Tables(spark, source_dir).fixture_calls).select(*feeds.FIXTURE_COLUMNS)
    return _write_table(parsed, output_dir, "fixture-feed")


def round_fixtures(spark: SparkSession, source_dir: str, league_id: int = 900, season: int = 2024,
                   round_name: str | None = None) -> DataFrame:
    """Fixtures of one league and season (optionally one round) as requested."""
    return feeds.round_fixtures(Tables(spark, source_dir).fixture_calls, league_id, season, round_name)


def stats_feed_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parses every ok, non-empty statistics call into typed rows and writes them."""
    parsed = feeds.stats_feed(Tables(spark, source_dir).stat_calls).select(*feeds.STAT_COLUMNS)
    return _write_table(parsed, output_dir, "stats-feed")


def stat_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of every kept statistics entry: raw, cleaned and whether it is used."""
    return feeds.stat_entries(Tables(spark, source_dir).stat_calls)


def empty_stat_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose successful statistics calls have all come back empty."""
    return feeds.empty_stat_results(Tables(spark, source_dir).stat_calls)


# Collection state and load candidates -------------------------------------------

def collected_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored matches whose statistics are already collected."""
    t = Tables(spark, source_dir)
    return c.collected_matches(t.matches, t.match_stats)


def stats_fetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next statistics requests: finished fixtures not yet collected."""
    t = Tables(spark, source_dir)
    fixtures = feeds.fixture_feed(t.fixture_calls)
    return c.stats_fetch_plan(fixtures, t.matches, t.match_stats)


def new_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams a load of all calls would add."""
    t = Tables(spark, source_dir)
    return c.new_teams(feeds.fixture_feed(t.fixture_calls), t.teams)


def new_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches a load of all calls would add."""
    t = Tables(spark, source_dir)
    return c.new_matches(feeds.fixture_feed(t.fixture_calls), t.matches)


def new_match_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics rows a load of all calls would add."""
    t = Tables(spark, source_dir)
    return c.new_match_stats(feeds.stats_feed(t.stat_calls), t.match_stats)


def matches_with_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored matches with the derived has-statistics flag."""
    t = Tables(spark, source_dir)
    return mo.matches_with_flag(t.matches, t.match_stats)


def ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of a collection run over all landed calls."""
    t = Tables(spark, source_dir)
    fixtures = pinned(feeds.fixture_feed(t.fixture_calls))
    collected = c.collected_matches(t.matches, t.match_stats)
    pending = c.stats_fetch_plan(fixtures, t.matches, t.match_stats)
    fetched = feeds.stats_feed(t.stat_calls).select("match_id").where(F.col("match_id").isNotNull()).distinct()
    planned = pending.join(fetched.withColumn("fetched", F.lit(True)), "match_id", "left")
    counts = [
        fixtures.agg(F.count(F.lit(1)).alias("fixtures_seen")),
        collected.agg(F.count(F.lit(1)).alias("already_collected")),
        planned.agg(F.count(F.lit(1)).alias("pending"), F.count("fetched").alias("newly_collected")),
    ]
    # One-row aggregates stacked and folded into one row, so that no
    # join is needed to put them side by side.
    row = counts[0]
    for other in counts[1:]:
        row = row.unionByName(other, allowMissingColumns=True)
    return row.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n)
                     for n in ("fixtures_seen", "already_collected", "pending", "newly_collected")])


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incoming matches and statistics, over all calls, without a parent."""
    t = Tables(spark, source_dir)
    fixtures = pinned(feeds.fixture_feed(t.fixture_calls))
    stats = pinned(feeds.stats_feed(t.stat_calls))
    return c.foreign_key_violations(
        c.team_candidates(fixtures, t.teams), c.match_candidates(fixtures, t.matches),
        c.stats_candidates(stats, t.match_stats), t.teams, t.matches,
    )


def check_load_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint violations of what a load of all calls would insert."""
    t = Tables(spark, source_dir)
    fixtures = pinned(feeds.fixture_feed(t.fixture_calls))
    stats = pinned(feeds.stats_feed(t.stat_calls))
    return c.load_constraint_violations(
        fixtures, stats, c.team_candidates(fixtures, t.teams), c.match_candidates(fixtures, t.matches),
        c.stats_candidates(stats, t.match_stats), t.teams,
    )


# Staging, marts and checks ------------------------------------------------------

def staged_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged teams view, published and read back."""
    views = publish_staging_views(_models(spark, source_dir))
    return spark.table(views["staged_teams"])


def staged_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged finished-matches view, published and read back."""
    views = publish_staging_views(_models(spark, source_dir))
    return spark.table(views["staged_matches"])


def staged_match_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged statistics view, published and read back."""
    views = publish_staging_views(_models(spark, source_dir))
    return spark.table(views["staged_match_stats"])


def stats_with_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics rows with their team's name attached."""
    t = Tables(spark, source_dir)
    return mo.stats_with_team(t.match_stats, t.teams)


def _built_mart(spark: SparkSession, source_dir: str, name: str, mart_dir: str | None,
                draw_label: str) -> DataFrame:
    models = _models(spark, source_dir, draw_label)
    publish_staging_views(models)
    written = materialize_marts(spark, models, mart_dir or new_work_dir(spark, "marts"), (name,))
    return getattr(written, name)


def match_results_mart(spark: SparkSession, source_dir: str, mart_dir: str | None = None,
                       draw_label: str = schema.DRAW_LABEL) -> DataFrame:
    """Rebuilds the marts and returns the match results mart."""
    return _built_mart(spark, source_dir, "match_results", mart_dir, draw_label)


def match_details_mart(spark: SparkSession, source_dir: str, mart_dir: str | None = None,
                       draw_label: str = schema.DRAW_LABEL) -> DataFrame:
    """Rebuilds the marts and returns the match details mart."""
    return _built_mart(spark, source_dir, "match_details", mart_dir, draw_label)


def team_stats_mart(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Rebuilds the marts and returns the team statistics mart."""
    return _built_mart(spark, source_dir, "team_stats", mart_dir, schema.DRAW_LABEL)


def mart_checks(spark: SparkSession, source_dir: str, mart_dir: str | None = None,
                fail_on_error: bool | None = None) -> DataFrame:
    """Rebuilds the marts, then runs the seventeen checks on the written data.

    A run that stores its marts under ``mart_dir`` keeps the report beside
    them (``check_report``) and fails if a check does; the marts stay in
    place. Without ``mart_dir`` the report is all that is asked for, and is
    returned whatever it says. ``fail_on_error`` overrides either.
    """
    models = _models(spark, source_dir)
    publish_staging_views(models)
    folder = mart_dir or new_work_dir(spark, "marts")
    report = write_mart(q.mart_checks(materialize_marts(spark, models, folder).as_dict()), folder, "check_report")
    if fail_on_error or (fail_on_error is None and mart_dir):
        q.raise_on_failures(report.collect())
    return report


def check_unique(spark: SparkSession, source_dir: str, table: str = "stat_calls",
                 column: str = "call_id") -> DataFrame:
    """Values of one column held by more than one row."""
    return q.check_unique(Tables(spark, source_dir).read(table), column)


def check_not_null(spark: SparkSession, source_dir: str, table: str = "matches",
                   columns: tuple[str, ...] = ("kickoff", "home_team_id", "away_team_id")) -> DataFrame:
    """NULL counts of the listed columns of one table."""
    return q.check_not_null(Tables(spark, source_dir).read(table), list(columns))


def check_accepted_values(spark: SparkSession, source_dir: str, table: str = "matches",
                          column: str = "status", accepted: tuple[str, ...] = ("FT",)) -> DataFrame:
    """Values of one column outside an accepted list."""
    return q.check_accepted_values(Tables(spark, source_dir).read(table), column, list(accepted))


# Reports ------------------------------------------------------------------------

def teams_by_possession(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The team mart in the team view's order, with positions."""
    return r.teams_by_possession(_mart(spark, source_dir, "team_stats", mart_dir))


def team_ranking(spark: SparkSession, source_dir: str, metric: str = "avg_possession",
                 mart_dir: str | None = None) -> DataFrame:
    """Teams ranked ascending by one mean."""
    return r.team_ranking(_mart(spark, source_dir, "team_stats", mart_dir), metric)


def stats_coverage(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Total statistics rows behind the ranking."""
    return r.stats_coverage(_mart(spark, source_dir, "team_stats", mart_dir))


def match_options(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The match picker: detailed matches, newest first, with labels."""
    return r.match_options(_mart(spark, source_dir, "match_details", mart_dir))


def latest_match(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The newest detailed match."""
    return r.latest_match(_mart(spark, source_dir, "match_details", mart_dir))


def match_lookup(spark: SparkSession, source_dir: str, match_id: int | None = None,
                 mart_dir: str | None = None) -> DataFrame:
    """The detail row of one match, by default the newest."""
    return r.match_lookup(_mart(spark, source_dir, "match_details", mart_dir), match_id)


def match_comparison(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Both sides of every detailed match over five metrics, long form."""
    return r.match_comparison(_mart(spark, source_dir, "match_details", mart_dir))


def match_summary(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Score line and caption of every detailed match."""
    return r.match_summary(_mart(spark, source_dir, "match_details", mart_dir))


def team_options(spark: SparkSession, source_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The team picker with the default pair marked."""
    return r.team_options(_mart(spark, source_dir, "team_stats", mart_dir))


def team_comparison(spark: SparkSession, source_dir: str, team_a: str | None = None,
                    team_b: str | None = None, mart_dir: str | None = None) -> DataFrame:
    """Two teams side by side over five overall means."""
    return r.team_comparison(_mart(spark, source_dir, "team_stats", mart_dir), team_a, team_b)


def publish_charts(spark: SparkSession, mart_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes every point of the three charts, read from the stored marts alone."""
    teams, details = read_mart(spark, mart_dir, "team_stats"), read_mart(spark, mart_dir, "match_details")
    return _write_table(r.chart_points(teams, details), output_dir, "charts")


def dashboard_charts(spark: SparkSession, source_dir: str, mart_dir: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Rebuilds the marts, then publishes the charts from what was stored."""
    folder = mart_dir or new_work_dir(spark, "marts")
    materialize_marts(spark, _models(spark, source_dir), folder)
    return publish_charts(spark, folder, output_dir)


# Seasons and quota ----------------------------------------------------------------

def _season_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Listings with their request, written once, and the names of stored and new teams."""
    t = Tables(spark, source_dir)
    calls = t.fixture_calls.withColumn("request_season", F.col("season"))
    listings = pinned(feeds.fixture_listings(calls, ["league_id", "request_season", "requested_at"]))
    return listings, t.teams.select("team_id", "team_name").unionByName(c.new_teams(listings, t.teams))


def league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings per league and season from the newest listing of each fixture."""
    return seasons.league_table(*_season_inputs(spark, source_dir))


def _newest_fixtures(listings: DataFrame) -> DataFrame:
    return pinned(seasons.newest_listings(listings, ["league_id", F.col("request_season").alias("season"), "status",
                                                     "home_team_id", "away_team_id", "home_goals", "away_goals"]))


def team_strength(spark: SparkSession, source_dir: str, prior: float = strength.PRIOR_GOALS) -> DataFrame:
    """Every team's attack and defence, allowing for its opponents and for home advantage."""
    listings, names = _season_inputs(spark, source_dir)
    games = strength.scored_games(_newest_fixtures(listings))
    ratings = strength.team_strength(games, strength.goal_means(games) or (0.0, 0.0), pinned, prior)
    return ratings.join(names.hint("merge"), "team_id", "left").select("team_id", "team_name", "matches", "attack", "defence")


def season_forecast(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the chances of every open fixture, and adds what they promise to the points so far."""
    listings, names = _season_inputs(spark, source_dir)
    newest = _newest_fixtures(listings)
    games = strength.scored_games(newest)
    means = strength.goal_means(games)
    if means is None:  # without any rated team there is nothing to forecast from
        newest, means = newest.limit(0), (0.0, 0.0)
    ratings = strength.team_strength(games, means, pinned)
    chances = _write_table(strength.open_fixture_chances(newest, ratings, means), output_dir, "fixture-chances")
    return strength.season_forecast(chances, seasons.league_table(listings, names), names)


def team_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results and mean statistics of each team over its last five matches, at every finished match."""
    t = Tables(spark, source_dir)
    return seasons.team_form(t.matches, t.match_stats)


def match_store_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        mart_dir: str | None = None) -> DataFrame:
    """Writes the stored matches brought up to date, and rebuilds both match marts from them."""
    t = Tables(spark, source_dir)
    listings = feeds.fixture_listings(t.fixture_calls, ["requested_at"])
    matches = _write_table(seasons.refreshed_matches(t.matches, listings), output_dir, "matches")
    materialize_marts(spark, build_models(t.teams, matches.drop("updated"), t.match_stats),
                      mart_dir or new_work_dir(spark, "marts"), ("match_results", "match_details"))
    return matches


def quota_usage(spark: SparkSession, source_dir: str, daily_quota: int = 100) -> DataFrame:
    """Daily use of the API quota, and the requests that were in vain."""
    t = Tables(spark, source_dir)
    return quota.quota_usage(pinned(quota.call_results(t.fixture_calls, t.stat_calls)), daily_quota)


# Collection over time -------------------------------------------------------------

def fixture_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each fixture was moved, postponed, played or corrected."""
    return tracking.fixture_history(feeds.fixture_listings(Tables(spark, source_dir).fixture_calls, ["requested_at"]))


def collection_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many finished matches waited for their statistics on each day."""
    t = Tables(spark, source_dir)
    landed = t.fixture_calls.select("landed_at").unionByName(t.stat_calls.select("landed_at"))
    return tracking.collection_backlog(
        feeds.fixture_listings(t.fixture_calls, ["landed_at"]), pinned(feeds.answered_matches(t.stat_calls)), t.match_stats,
        landed.agg(F.max("landed_at").cast("date").alias("day")))


def club_registry(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  mart_dir: str | None = None) -> DataFrame:
    """Writes which team ids are one club, and the team statistics with one row per club (``club_stats``)."""
    t = Tables(spark, source_dir)
    named = clubs.named_teams(feeds.fixture_listings(t.fixture_calls, ["requested_at"]), t.teams)
    registry = _write_table(clubs.club_registry(named, pinned), output_dir, "club-registry")
    # Two clubs never share a name, so grouping by name is grouping by club.
    names = registry.select("team_id", F.col("club_name").alias("team_name"))
    write_mart(mo.team_stats(t.match_stats, names), mart_dir or new_work_dir(spark, "marts"), "club_stats")
    return registry
