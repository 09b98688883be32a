"""The marts and their checks after every landed date, from one pass over the store.

The store is only ever added to, so the rows of a mart change on few dates:
when a match, a team or a statistics row arrives. Rather than rebuilding the
marts once per date, these operators derive each row's versions, with the date
from which (``since``) and until which (``until``, NULL for the newest) it
holds. A catch-up over hundreds of dates costs about as much as one.

All inputs carry ``added_on``: the date whose load added the row, NULL for
rows that were there before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import schema
from touchline.functions.values import match_winner
from touchline.operators.marts import DETAIL_METRICS, MATCH_DETAILS_COLUMNS, MATCH_RESULTS_COLUMNS
from touchline.operators.quality import MART_CHECKS, Check

BEFORE = dt.date(1900, 1, 1)  # of rows that were there before any load


def with_since(rows: DataFrame) -> DataFrame:
    """``rows`` with ``since`` in place of ``added_on``; :data:`BEFORE` if that is NULL."""
    return rows.withColumn("since", F.coalesce("added_on", F.lit(BEFORE))).drop("added_on")


def _next(dates: Column, since: Column) -> Column:
    """The earliest of ``dates`` after ``since``."""
    return F.array_min(F.filter(dates, lambda d: d > since))


def match_results_by_date(matches: DataFrame, teams: DataFrame, match_stats: DataFrame,
                          draw_label: str = schema.DRAW_LABEL) -> DataFrame:
    """Versions of the match results mart's rows, with the two team ids.

    A row changes when a team gets known after the match, and when the
    match's first statistics arrive.
    """
    collected = with_since(match_stats.select("match_id", "added_on")).groupBy("match_id").agg(F.min("since").alias("stats_on"))
    rows = with_since(matches.where(F.col("status") == schema.FINISHED)).withColumn("match_date", F.col("kickoff").cast("date")) \
        .join(collected.hint("merge"), "match_id", "left")
    for side in ("home", "away"):
        names = with_since(teams).select(F.col("team_id").alias(f"{side}_team_id"), F.col("team_name").alias(f"_{side}"),
                                     F.col("since").alias(f"{side}_on"))
        rows = rows.join(names, f"{side}_team_id", "left")
    changes = F.array("since", *[F.greatest("since", c) for c in ("home_on", "away_on", "stats_on")])
    rows = rows.withColumn("_dates", F.array_distinct(changes)).drop("since") \
        .select("*", F.explode("_dates").alias("since"))
    home, away = (F.when(F.col(f"{side}_on") <= F.col("since"), F.col(f"_{side}")) for side in ("home", "away"))
    return rows.withColumn("home_team", home).withColumn("away_team", away) \
        .withColumn("has_stats", F.coalesce(F.col("stats_on") <= F.col("since"), F.lit(False))) \
        .withColumn("winner", match_winner(F.col("home_team"), F.col("away_team"), F.col("home_goals"),
                                           F.col("away_goals"), draw_label)) \
        .select(*MATCH_RESULTS_COLUMNS, "home_team_id", "away_team_id", "since",
                _next(F.col("_dates"), F.col("since")).alias("until"))


def match_details_by_date(results: DataFrame, matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Versions of the match details mart's rows, which exist once both sides' statistics do."""
    ids = matches.where(F.col("status") == schema.FINISHED).select("match_id", "home_team_id", "away_team_id")
    rows = with_since(match_stats).select("match_id", "team_id", "since", F.struct(*DETAIL_METRICS).alias("_row"))
    own = {side: F.col("team_id") == F.col(f"{side}_team_id") for side in ("home", "away")}
    sides = ids.join(rows.hint("merge"), "match_id").groupBy("match_id").agg(
        *[F.max(F.when(is_own, F.col("_row"))).alias(f"_{side}") for side, is_own in own.items()],
        *[F.min(F.when(is_own, F.col("since"))).alias(f"_{side}_on") for side, is_own in own.items()]) \
        .where("_home is not null and _away is not null")
    metrics = [F.col(f"_{side}")[m].alias(f"{side}_{m}") for side in own for m in DETAIL_METRICS]
    columns = [c for c in MATCH_DETAILS_COLUMNS if c in results.columns]
    return results.join(sides.hint("merge"), "match_id") \
        .withColumn("since", F.greatest("since", "_home_on", "_away_on")) \
        .where(F.col("until").isNull() | (F.col("until") > F.col("since"))) \
        .select(*columns, *metrics, "since", "until").select(*MATCH_DETAILS_COLUMNS, "since", "until")


def team_names_by_date(match_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """When each name of the team statistics mart first appears: at its first statistics row with a known team."""
    first = with_since(match_stats).groupBy("team_id").agg(F.min("since").alias("stats_on"))
    return first.join(with_since(teams), "team_id").groupBy("team_name") \
        .agg(F.min(F.greatest("stats_on", "since")).alias("since"))


def _failure_changes(rows: DataFrame, check: Check) -> DataFrame:
    """``date`` and by how much the check's failure count changes on it."""
    column = F.col(check.column_name)
    events = F.explode(F.array(F.struct(F.col("since").alias("date"), F.lit(1).alias("n")),
                               F.struct(F.col("until").alias("date"), F.lit(-1).alias("n")))).alias("e")
    if check.check_name == "not_null":
        return rows.where(column.isNull()).select(events).where("e.date is not null") \
            .groupBy("e.date").agg(F.sum("e.n").alias("change"))
    # How many rows hold a value, date by date, and when that number starts or ceases to be a failure.
    least = 2 if check.check_name == "unique" else 1
    held = rows.where(column.isNotNull() & ~column.isin(*check.accepted) if check.accepted else column.isNotNull())
    daily = held.select(column.alias("value"), events).where("e.date is not null") \
        .groupBy("value", "e.date").agg(F.sum("e.n").alias("n"))
    in_order = Window.partitionBy("value").orderBy("date")
    fails = (F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) >= least).cast("int")
    return daily.withColumn("fails", fails) \
        .withColumn("change", F.col("fails") - F.coalesce(F.lag("fails").over(in_order), F.lit(0))) \
        .groupBy("date").agg(F.sum("change").alias("change"))


def mart_checks_by_date(models: dict[str, DataFrame], dates: DataFrame, checks: list[Check] = MART_CHECKS) -> DataFrame:
    """The report of all mart checks after each of ``dates`` (column ``date``).

    ``models`` maps each model of the suite to its rows with ``since`` and,
    where rows change, ``until``.
    """
    names = ("model", "column_name", "check_name")
    labels = [F.struct(*[F.lit(getattr(check, n)).alias(n) for n in names]) for check in checks]
    changes = dates.select("date", F.inline(F.array(*labels)), F.lit(0).cast("bigint").alias("change"),
                           F.lit(True).alias("wanted"))
    for check in checks:
        rows = models[check.model]
        if "until" not in rows.columns:
            rows = rows.withColumn("until", F.lit(None).cast("date"))
        changes = changes.unionByName(_failure_changes(rows, check).select(
            "date", *[F.lit(getattr(check, n)).alias(n) for n in names], F.col("change").cast("bigint").alias("change"),
            F.lit(False).alias("wanted")))
    so_far = Window.partitionBy(*names).orderBy("date")  # by value: all changes of the date count
    return changes.withColumn("failures", F.sum("change").over(so_far)).where("wanted") \
        .select(F.col("date").alias("batch_date"), *names, "failures", (F.col("failures") == 0).alias("passed"))
