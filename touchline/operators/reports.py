"""Report queries over the marts: rankings, pickers, labels and comparisons.

These are the queries behind the three report views (team, match and team
comparison). Orders state their NULL placement explicitly and break ties by
key, so every position is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.ordering import with_position
from touchline.functions.values import text_or_unknown
from touchline.operators.marts import TEAM_MEANS, TEAM_STATS_COLUMNS

RANKABLE_METRICS = [out for out, _ in TEAM_MEANS]
# Metrics of the match view's side-by-side bars, in display order.
MATCH_COMPARISON_METRICS = ["possession", "shots_total", "shots_on_target", "corners", "yellow_cards"]
# Means of the team comparison, in display order.
TEAM_COMPARISON_METRICS = ["avg_possession", "avg_shots", "avg_shots_on_target", "avg_corners", "avg_pass_accuracy"]


def teams_by_possession(team_stats: DataFrame) -> DataFrame:
    """The team mart by mean possession, highest first, NULLs first."""
    order = [F.col("avg_possession").desc_nulls_first(), F.col("team_name").asc()]
    return with_position(team_stats, order).select("position", *TEAM_STATS_COLUMNS)


def team_ranking(team_stats: DataFrame, metric: str = "avg_possession") -> DataFrame:
    """Teams ascending by one mean of the team mart, NULLs last."""
    if metric not in RANKABLE_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {RANKABLE_METRICS}")
    ranked = team_stats.select("team_name", F.col(metric).alias("value"))
    order = [F.col("value").asc_nulls_last(), F.col("team_name").asc()]
    return with_position(ranked, order).select("position", "team_name", "value")


def stats_coverage(team_stats: DataFrame) -> DataFrame:
    """Exactly one row: total statistics rows behind the ranking, 0 when empty."""
    return team_stats.agg(F.coalesce(F.sum("matches_with_stats"), F.lit(0)).cast("bigint").alias("total_rows"))


def match_label(home_team: Column, home_goals: Column, away_goals: Column, away_team: Column,
                match_date: Column) -> Column:
    """'<home> <hg>-<ag> <away> (<YYYY-MM-DD>)', '?' for any NULL part."""
    return F.concat(
        text_or_unknown(home_team), F.lit(" "), text_or_unknown(home_goals), F.lit("-"),
        text_or_unknown(away_goals), F.lit(" "), text_or_unknown(away_team),
        F.lit(" ("), text_or_unknown(F.date_format(match_date, "yyyy-MM-dd")), F.lit(")"),
    )


def _newest_first() -> list[Column]:
    return [F.col("match_date").desc_nulls_first(), F.col("match_id").asc()]


def match_options(match_details: DataFrame) -> DataFrame:
    """Every detailed match, newest first (NULL dates first), with its label."""
    labelled = match_details.select(
        "match_id", "match_date",
        match_label(F.col("home_team"), F.col("home_goals"), F.col("away_goals"), F.col("away_team"),
                    F.col("match_date")).alias("label"),
    )
    return with_position(labelled, _newest_first()).select("position", "match_id", "match_date", "label")


def latest_match(match_details: DataFrame) -> DataFrame:
    """The newest detailed match, at most one row (a distributed top-1)."""
    newest = match_details.orderBy(*_newest_first()).limit(1)
    return newest.select(
        "match_id", "match_date",
        match_label(F.col("home_team"), F.col("home_goals"), F.col("away_goals"), F.col("away_team"),
                    F.col("match_date")).alias("label"),
    )


def match_lookup(match_details: DataFrame, match_id: int | None = None) -> DataFrame:
    """The detail row of one match; by default the latest match."""
    if match_id is not None:
        return match_details.where(F.col("match_id") == F.lit(match_id))
    return match_details.orderBy(*_newest_first()).limit(1)


def match_comparison(match_details: DataFrame) -> DataFrame:
    """Ten rows per detailed match: both sides over five metrics, NULLs kept."""
    rows = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_team").alias("team_name"),
            F.lit(order).alias("metric_order"),
            F.lit(metric).alias("metric"),
            F.col(f"{side}_{metric}").cast("decimal(7,2)").alias("value"),
        )
        for side in ("home", "away")
        for order, metric in enumerate(MATCH_COMPARISON_METRICS, start=1)
    ]
    return match_details.select("match_id", F.inline(F.array(*rows)))


def match_summary(match_details: DataFrame) -> DataFrame:
    """Score line and caption of each detailed match, '?' for NULL parts."""
    score = F.concat(
        text_or_unknown(F.col("home_team")), F.lit(" "), text_or_unknown(F.col("home_goals")), F.lit(" - "),
        text_or_unknown(F.col("away_goals")), F.lit(" "), text_or_unknown(F.col("away_team")),
    )
    # Caption words of the match view: "Winner : <team> · Matchday <round>".
    caption = F.concat(
        F.lit("Vainqueur : "), text_or_unknown(F.col("winner")),
        F.lit(" · Journée "), text_or_unknown(F.col("round")),
    )
    return match_details.select("match_id", score.alias("score_line"), caption.alias("caption"))


def team_options(team_stats: DataFrame) -> DataFrame:
    """Team names in binary order; the first and the last are the default pair."""
    ordered = with_position(team_stats.select("team_name"), [F.col("team_name").asc()], total="_count")
    return ordered.select(
        "position", "team_name",
        ((F.col("position") == 1) | (F.col("position") == F.col("_count"))).alias("is_default"),
    )


def default_pair(team_stats: DataFrame) -> DataFrame:
    """Slots 'a' and 'b' filled with the first and the last team name."""
    bounds = team_stats.agg(F.min("team_name").alias("a"), F.max("team_name").alias("b"))
    return bounds.select(F.inline(F.array(
        F.struct(F.lit("a").alias("slot"), F.col("a").alias("team_name")),
        F.struct(F.lit("b").alias("slot"), F.col("b").alias("team_name")),
    ))).where(F.col("team_name").isNotNull())


def team_comparison(team_stats: DataFrame, team_a: str | None = None, team_b: str | None = None) -> DataFrame:
    """Two teams over five overall means, slot 'a' then 'b'; NULLs kept.

    Without names, the default pair of the team picker is compared. A name
    not in the mart gives no rows for its slot.
    """
    spark = team_stats.sparkSession
    given = [(s, n) for s, n in (("a", team_a), ("b", team_b)) if n is not None]
    missing = [s for s, n in (("a", team_a), ("b", team_b)) if n is None]
    slots = None
    if given:
        slots = spark.createDataFrame(given, "slot string, team_name string")
    if missing:
        defaults = default_pair(team_stats).where(F.col("slot").isin(missing))
        slots = defaults if slots is None else slots.unionByName(defaults)
    chosen = slots.join(team_stats, "team_name", "inner")
    rows = [
        F.struct(F.lit(order).alias("metric_order"), F.lit(metric).alias("metric"), F.col(metric).alias("value"))
        for order, metric in enumerate(TEAM_COMPARISON_METRICS, start=1)
    ]
    return chosen.select("slot", "team_name", F.inline(F.array(*rows)))


def chart_points(team_stats: DataFrame, match_details: DataFrame) -> DataFrame:
    """Every point of the team, match and comparison charts as one table; NULL values keep their point."""
    def points(chart: str, df: DataFrame, match_id: Column, side: Column, position: str) -> DataFrame:
        return df.select(F.lit(chart).alias("chart"), "metric", match_id.cast("bigint").alias("match_id"),
                         side.cast("string").alias("side"), F.col(position).cast("int").alias("position"),
                         "team_name", F.col("value").cast("decimal(12,2)").alias("value"))

    none = F.lit(None)
    out = points("match", match_comparison(match_details), F.col("match_id"), F.col("side"), "metric_order").unionByName(
        points("comparison", team_comparison(team_stats), none, F.col("slot"), "metric_order"))
    for metric in RANKABLE_METRICS:
        ranked = team_ranking(team_stats, metric).withColumn("metric", F.lit(metric))
        out = out.unionByName(points("team", ranked, none, none, "position"))
    return out
