"""Staging views and the three marts.

Staging renames nothing and filters only matches (finished ones, ``FT``);
the marts are match results (team names and winner), match details (both
sides' statistics side by side) and team statistics (per team name counts,
rounded means and card totals).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schema
from touchline.functions.values import match_winner

STAGED_MATCH_COLUMNS = [
    "match_id", "match_date", "status", "round", "season",
    "home_team_id", "away_team_id", "home_goals", "away_goals", "has_stats",
]
MATCH_RESULTS_COLUMNS = [
    "match_id", "match_date", "round", "season", "home_team", "away_team",
    "home_goals", "away_goals", "winner", "has_stats",
]
# Statistics shown side by side in the details mart, in column order.
DETAIL_METRICS = [
    "possession", "shots_total", "shots_on_target", "corners", "fouls",
    "yellow_cards", "red_cards", "passes_accurate", "pass_accuracy",
]
MATCH_DETAILS_COLUMNS = (
    ["match_id", "match_date", "round", "home_team", "away_team", "home_goals", "away_goals", "winner"]
    + [f"home_{m}" for m in DETAIL_METRICS]
    + [f"away_{m}" for m in DETAIL_METRICS]
)
# Means of the team statistics mart: output column and source column.
TEAM_MEANS = [
    ("avg_possession", "possession"),
    ("avg_shots", "shots_total"),
    ("avg_shots_on_target", "shots_on_target"),
    ("avg_corners", "corners"),
    ("avg_passes_accurate", "passes_accurate"),
    ("avg_pass_accuracy", "pass_accuracy"),
]
TEAM_TOTALS = [("total_yellow_cards", "yellow_cards"), ("total_red_cards", "red_cards")]
TEAM_STATS_COLUMNS = ["team_name", "matches_with_stats", *[m for m, _ in TEAM_MEANS], *[t for t, _ in TEAM_TOTALS]]


def staged_teams(teams: DataFrame) -> DataFrame:
    """Teams as the marts join them: id and name, unchanged."""
    return teams.select("team_id", "team_name")


def staged_match_stats(match_stats: DataFrame) -> DataFrame:
    """Statistics as stored: both keys and the twelve metrics, unfiltered."""
    return match_stats.select("match_id", "team_id", *schema.METRIC_COLUMNS)


def matches_with_flag(matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Every stored match plus ``has_stats``: whether any statistics row exists.

    The flag is derived, never stored: one side's row, even with a NULL
    team, is enough. Implemented as a left join to the distinct match ids of
    the statistics, which Spark partially aggregates before the shuffle.
    """
    collected = match_stats.select("match_id").where(F.col("match_id").isNotNull()).distinct() \
        .withColumn("has_stats", F.lit(True))
    return (
        matches.join(collected, "match_id", "left")
        .withColumn("has_stats", F.coalesce(F.col("has_stats"), F.lit(False)))
        .select(*[f.name for f in schema.MATCHES.fields], "has_stats")
    )


def staged_matches(matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Finished matches (status exactly ``FT``) with the kick-off as a date."""
    finished = matches.where(F.col("status") == schema.FINISHED)
    return matches_with_flag(finished, match_stats).select(
        "match_id",
        F.col("kickoff").cast("date").alias("match_date"),
        "status", "round", "season", "home_team_id", "away_team_id",
        "home_goals", "away_goals", "has_stats",
    )


def _named(df: DataFrame, teams: DataFrame, id_col: str, name_col: str) -> DataFrame:
    names = teams.select(F.col("team_id").alias(id_col), F.col("team_name").alias(name_col))
    return df.join(names, id_col, "left")


def match_results_with_ids(staged: DataFrame, teams: DataFrame,
                           draw_label: str = schema.DRAW_LABEL) -> DataFrame:
    """Match results plus the two team ids, which the details mart reuses."""
    named = _named(_named(staged, teams, "home_team_id", "home_team"), teams, "away_team_id", "away_team")
    return named.withColumn(
        "winner",
        match_winner(F.col("home_team"), F.col("away_team"), F.col("home_goals"), F.col("away_goals"), draw_label),
    )


def match_results(staged: DataFrame, teams: DataFrame, draw_label: str = schema.DRAW_LABEL) -> DataFrame:
    """One row per finished match: team names (NULL when unknown) and winner."""
    return match_results_with_ids(staged, teams, draw_label).select(*MATCH_RESULTS_COLUMNS)


def match_details(results_with_ids: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Results with the home and the away statistics row side by side, one row per match.

    A match lacking either side's row, or with rows only for teams that did
    not play it, is absent; a NULL team id matches nothing. Where a side has
    several rows, the one with the highest metrics, compared in column order
    with NULLs lowest, is taken whole. The statistics are read once.
    """
    result_columns = [c for c in MATCH_DETAILS_COLUMNS if c in results_with_ids.columns]
    sides = results_with_ids.select(*result_columns, "home_team_id", "away_team_id").join(
        match_stats.select("match_id", "team_id", F.struct(*DETAIL_METRICS).alias("_row")), "match_id")

    def side(name: str) -> Column:
        return F.max(F.when(F.col("team_id") == F.col(f"{name}_team_id"), F.col("_row"))).alias(f"_{name}")

    both = sides.groupBy(*result_columns).agg(side("home"), side("away")) \
        .where(F.col("_home").isNotNull() & F.col("_away").isNotNull())
    metrics = [F.col(f"_{name}")[m].alias(f"{name}_{m}") for name in ("home", "away") for m in DETAIL_METRICS]
    return both.select(*result_columns, *metrics).select(*MATCH_DETAILS_COLUMNS)


def stats_with_team(match_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Statistics rows with their team's name; NULL or unknown teams drop out."""
    return match_stats.join(teams.select("team_id", "team_name"), "team_id", "inner").select(
        "match_id", "team_id", *schema.METRIC_COLUMNS, "team_name"
    )


def scaled_sum(column: str) -> Column:
    """Sum of a metric times 100 as an exact integer (two decimal places)."""
    return (F.sum(F.col(column)) * 100).cast("decimal(38,0)")


def mean_from(scaled_sum: str, count: str) -> Column:
    """Exact mean from a sum times 100 and a count, half away from zero, 1 place.

    Integer arithmetic only, so no intermediate rounding can move a mean
    across a half: round1(S / n) = sign(S) * ((|100 S| + 5n) div 10n) / 10.
    """
    s = f"CAST({scaled_sum} AS BIGINT)"
    n = f"CAST({count} AS BIGINT)"
    return F.expr(
        f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((abs({s}) + 5 * {n}) div (10 * {n})) AS DECIMAL(38,0))"
        f" / 10 AS DECIMAL(12,1)) END"
    )


def team_stats(match_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team name: row count, six rounded means and two card totals.

    Statistics are first aggregated per team id, where Spark's partial
    aggregation folds even a team holding a large share of the rows into one
    row per task; only those per-id partials meet the teams table and are
    combined per name (two ids may share a name).
    """
    per_id = match_stats.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[scaled_sum(src).alias(f"s_{src}") for _, src in TEAM_MEANS],
        *[F.count(src).alias(f"n_{src}") for _, src in TEAM_MEANS],
        *[F.sum(src).alias(f"t_{src}") for _, src in TEAM_TOTALS],
    )
    per_name = per_id.join(teams.select("team_id", "team_name"), "team_id", "inner").groupBy("team_name").agg(
        F.sum("rows").alias("matches_with_stats"),
        *[F.sum(f"s_{src}").alias(f"s_{src}") for _, src in TEAM_MEANS],
        *[F.sum(f"n_{src}").alias(f"n_{src}") for _, src in TEAM_MEANS],
        *[F.sum(f"t_{src}").alias(out) for out, src in TEAM_TOTALS],
    )
    return per_name.select(
        "team_name",
        F.col("matches_with_stats").cast("bigint").alias("matches_with_stats"),
        *[mean_from(f"s_{src}", f"n_{src}").alias(out) for out, src in TEAM_MEANS],
        *[F.col(out).cast("bigint").alias(out) for out, _ in TEAM_TOTALS],
    )
