"""The daily job: load newly landed calls, bring the marts up to date, check them.

Both call tables are read as streams. Every micro-batch applies its calls to
the store as the call-by-call load does, in landed-date order and then call
order. The three marts and the data checks then follow date by date: each
landed date gets the mart rows that it changed and a check report of its own.
All dates of a micro-batch are worked out together, so a catch-up over years
costs about as much as one day. A failed check is reported and leaves the
marts in place.

Whatever a micro-batch writes is recorded once it is whole, and calls already
in the store's log are skipped, so one replayed after a stop neither loads nor
reports anything twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators import dated
from touchline.operators.marts import MATCH_DETAILS_COLUMNS, MATCH_RESULTS_COLUMNS, TEAM_STATS_COLUMNS
from touchline.operators.seasons import team_stats_history
from touchline.plans.load import Store, load_calls
from touchline.plans.marts import read_mart, write_mart
from touchline.session import join_path, new_work_dir, pinned
from touchline.sources.streams import read_call_stream
from touchline.sources.tables import TABLE_SCHEMAS, Tables
from touchline.streaming.feeds import is_recorded, record_batch, recorded_rows

_CALL_COLUMNS = {name: [f.name for f in TABLE_SCHEMAS[name].fields] for name in ("fixture_calls", "stat_calls")}


def _calls_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both call tables as one stream, tagged by table.

    A micro-batch takes every file there is: with a limit, files of the two
    tables would be paired whatever their dates, and a statistics call could
    run before the fixtures call that supplies its match.
    """
    fixtures = read_call_stream(spark, source_dir, "fixture_calls") \
        .withColumn("_table", F.lit("fixture_calls"))
    stats = read_call_stream(spark, source_dir, "stat_calls") \
        .withColumn("_table", F.lit("stat_calls"))
    return fixtures.unionByName(stats, allowMissingColumns=True)


def _with_dates(store: Store, name: str, landed: DataFrame) -> DataFrame:
    """A stored table with ``added_on``: when the call that added the row landed, NULL if before this batch."""
    rows = store.table(name)
    base = rows.where(F.col("added_by").isNull()).withColumn("added_on", F.lit(None).cast("date"))
    return base.unionByName(rows.where(F.col("added_by").isNotNull()).join(landed.hint("merge"), "added_by", "left"))


def refresh_batch(batch: DataFrame, batch_id: int, store: Store, work_dir: str) -> None:
    """Loads one micro-batch of calls, then writes each landed date's mart changes and check report."""
    spark = batch.sparkSession
    reports = join_path(work_dir, "check_reports")
    if is_recorded(spark, reports, batch_id):
        return
    fixture_calls = batch.where(F.col("_table") == "fixture_calls").select(*_CALL_COLUMNS["fixture_calls"])
    stat_calls = batch.where(F.col("_table") == "stat_calls").select(*_CALL_COLUMNS["stat_calls"])
    load_calls(spark, fixture_calls, stat_calls, store, daily=True)

    landed = pinned(batch.select(F.col("call_id").alias("added_by"), F.col("landed_at").cast("date").alias("added_on"))
                    .distinct())
    teams, matches, match_stats = (_with_dates(store, name, landed) for name in ("teams", "matches", "match_stats"))
    results = pinned(dated.match_results_by_date(matches, teams, match_stats))
    details = pinned(dated.match_details_by_date(results, matches, match_stats))
    history = team_stats_history(match_stats, teams, with_start=True) \
        .select(*TEAM_STATS_COLUMNS, F.coalesce("batch_date", F.lit(dated.BEFORE)).alias("since"))
    versions = {"match_results": results.select(*MATCH_RESULTS_COLUMNS, "since"),
                "match_details": details.select(*MATCH_DETAILS_COLUMNS, "since"), "team_stats": history}
    for name, rows in versions.items():
        path = join_path(work_dir, "mart_changes", name)
        if not is_recorded(spark, path, batch_id):
            # The first batch also writes the marts as they were before it.
            changed = rows.where(F.col("since") > dated.BEFORE) if recorded_rows(spark, path) is not None else rows
            record_batch(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id, path)
        write_mart(mart_on(spark, work_dir, name), join_path(work_dir, "marts"), name)

    stored = {"staged_teams": teams, "staged_matches": matches.where(F.col("status") == schema.FINISHED),
              "staged_match_stats": match_stats}
    models = {name: dated.with_since(rows) for name, rows in stored.items()} | {
        "match_results": results, "match_details": details,
        "team_stats": dated.team_names_by_date(match_stats, teams)}
    dates = landed.select(F.col("added_on").alias("date")).distinct()
    record_batch(dated.mart_checks_by_date(models, dates), batch_id, reports)


def mart_on(spark: SparkSession, work_dir: str, name: str, date: dt.date | None = None) -> DataFrame:
    """A mart as it stood after ``date``, by default the newest: the last version of each row up to then."""
    changes = recorded_rows(spark, join_path(work_dir, "mart_changes", name))
    columns = [c for c in changes.columns if c not in ("since", "batch_id")]
    known = changes if date is None else changes.where(F.col("since") <= F.lit(date))
    last = F.max_by(F.struct(*columns), F.struct("batch_id", "since")).alias("row")
    return known.groupBy(columns[0]).agg(last).select("row.*")


def start_daily_refresh(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True):
    """Starts the refresh stream over ``source_dir``'s call tables; the store,
    marts, check reports and stream checkpoint live under ``work_dir``."""
    t = Tables(spark, source_dir)
    store = Store(spark, join_path(work_dir, "store"))
    store.create_if_absent(t.teams, t.matches, t.match_stats)
    writer = (
        _calls_stream(spark, source_dir).writeStream
        .foreachBatch(lambda df, batch_id: refresh_batch(df, batch_id, store, work_dir))
        .option("checkpointLocation", join_path(work_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 day")
    return writer.start()


def daily_refresh(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Runs the refresh over every landed call and returns the team
    statistics mart as the last micro-batch left it."""
    work = work_dir or new_work_dir(spark, "daily-refresh")
    start_daily_refresh(spark, source_dir, work).awaitTermination()
    return read_mart(spark, join_path(work, "marts"), "team_stats")


def check_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every check report the refresh wrote: one row per landed date (``batch_date``) and check."""
    return recorded_rows(spark, join_path(work_dir, "check_reports"))
