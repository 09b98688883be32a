"""How fixtures and their statistics moved through the collection: history, gaps and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators.seasons import REFRESHED_COLUMNS, newest_listings


def fixture_history(listings: DataFrame) -> DataFrame:
    """Each fixture's values over time, one row per unbroken run of equal listings.

    ``listings`` carry ``requested_at``, which dates them: calls may land late.
    Of listings requested at once the last by call and position counts. A
    value that a listing lacks stays as it was.
    """
    order = F.struct("call_id", "position")
    dated = listings.where(F.col("fixture_id").isNotNull()).groupBy("fixture_id", "requested_at") \
        .agg(F.max_by(F.struct(*REFRESHED_COLUMNS), order).alias("v")).select("fixture_id", "requested_at", "v.*")
    in_order = Window.partitionBy("fixture_id").orderBy("requested_at")
    held = dated.select("fixture_id", "requested_at", F.struct(*[
        F.last(c, ignorenulls=True).over(in_order).alias(c) for c in REFRESHED_COLUMNS]).alias("v"))
    changed = ~F.col("v").eqNullSafe(F.lag("v").over(in_order))
    runs = held.withColumn("run", F.sum((changed | (F.row_number().over(in_order) == 1)).cast("int")).over(in_order)) \
        .groupBy("fixture_id", "run").agg(F.min("requested_at").alias("valid_from"), F.any_value("v").alias("v"),
                                          F.count(F.lit(1)).alias("listings"))
    following = F.lead("valid_from").over(Window.partitionBy("fixture_id").orderBy("run"))
    return runs.select(F.col("fixture_id").alias("match_id"), "valid_from", following.alias("valid_to"), "v.*", "listings")


def match_gap_report(listings: DataFrame, answers: DataFrame, matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Finished matches that the match view lacks, with every reason.

    ``listings`` carry ``league_id``, ``request_season`` and ``requested_at``;
    ``answers`` has ``match_id`` and ``answered_on``. ``answered`` tells
    whether statistics have landed, so that asking again is no use.
    """
    finished = newest_listings(listings, ["league_id", F.col("request_season").alias("season"), "status"]) \
        .where(F.col("status") == schema.FINISHED).select(F.col("fixture_id").alias("match_id"), "league_id", "season")
    stored = matches.select("match_id", F.col("status").alias("stored_status"), "home_team_id", "away_team_id")
    sides = stored.join(match_stats.select("match_id", "team_id").hint("merge"), "match_id").groupBy("match_id").agg(
        *[F.bool_or(F.col("team_id") == F.col(f"{side}_team_id")).alias(side) for side in ("home", "away")])
    reasons = F.when(~F.coalesce("stored", F.lit(False)), F.array(F.lit("not_stored"))).otherwise(F.array_compact(F.array(
        F.when(~F.col("stored_status").eqNullSafe(F.lit(schema.FINISHED)), F.lit("stored_unfinished")),
        *[F.when(~F.coalesce(side, F.lit(False)), F.lit(f"no_{side}_statistics")) for side in ("home", "away")])))
    return finished.join(stored.withColumn("stored", F.lit(True)).hint("merge"), "match_id", "left") \
        .join(sides.hint("merge"), "match_id", "left").join(answers.hint("merge"), "match_id", "left") \
        .select("match_id", "league_id", "season", reasons.alias("reasons"), F.col("answered_on").isNotNull().alias("answered")) \
        .where(F.size("reasons") > 0)


def collection_backlog(listings: DataFrame, answers: DataFrame, match_stats: DataFrame, last_day: DataFrame) -> DataFrame:
    """Finished matches still waiting for statistics, day by day up to ``last_day`` (one row, ``day``).

    ``listings`` carry ``landed_at``. A match waits from the day it was first
    listed as finished to the day before its statistics landed.
    """
    due = listings.where(F.col("fixture_id").isNotNull() & (F.col("status") == schema.FINISHED)) \
        .groupBy(F.col("fixture_id").alias("match_id")).agg(F.min(F.col("landed_at").cast("date")).alias("due"))
    stored = match_stats.select("match_id").distinct().withColumn("stored", F.lit(True))
    spans = due.join(answers, "match_id", "left").join(stored, "match_id", "left") \
        .select("due", F.coalesce("answered_on", F.when(F.col("stored"), F.col("due"))).alias("until")) \
        .groupBy("due", "until").agg(F.count(F.lit(1)).alias("n"))  # from here on, days instead of matches
    waits = spans.where(F.col("until").isNull() | (F.col("until") > F.col("due")))
    days = spans.agg(F.min("due").alias("first")).join(F.broadcast(last_day)) \
        .select(F.explode(F.sequence("first", "day")).alias("backlog_date"))
    entered = waits.groupBy(F.col("due").alias("backlog_date")).agg(F.sum("n").alias("entered"))
    cleared = waits.where("until is not null").groupBy(F.col("until").alias("backlog_date")).agg(F.sum("n").alias("cleared"))
    # Per due date only the match that waits longest matters.
    oldest = waits.groupBy("due").agg(F.max(F.coalesce("until", F.lit("9999-01-01").cast("date"))).alias("until")) \
        .join(F.broadcast(last_day)) \
        .select("due", F.explode(F.sequence("due", F.least(F.date_sub("until", 1), "day"))).alias("backlog_date")) \
        .groupBy("backlog_date").agg(F.min("due").alias("oldest"))
    so_far = Window.orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.join(entered, "backlog_date", "left").join(cleared, "backlog_date", "left") \
        .join(oldest, "backlog_date", "left").fillna(0, ["entered", "cleared"]) \
        .select("backlog_date", F.sum(F.col("entered") - F.col("cleared")).over(so_far).alias("waiting"), "entered", "cleared",
                F.date_diff("backlog_date", "oldest").alias("longest_wait"))
