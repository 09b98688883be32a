"""Hand-off jobs: export parsed calls as the loader's files, read them back,
and load a day of hand-off files at a time.

A collection run leaves two files for the loader: the fixtures it saw and
the statistics it fetched, keyed by match. ``handoff_store_load`` replays
that flow for every landed date: each day's pair of files is one batch,
validated whole and loaded into the store, or rejected whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.values import parse_kickoff
from touchline.operators import feeds
from touchline.operators.ordered_load import LoadInput, ordered_load
from touchline.plans.load import LOG_COLUMNS, Store
from touchline.session import join_path, new_work_dir, pinned
from touchline.sources import handoff as files
from touchline.sources.tables import Tables

STATS_READ_COLUMNS = ["match_id", "position", "team_id", "team_name"]


def fixture_records(fixture_calls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed fixtures in the hand-off's record shape (raw ``date`` text)."""
    return feeds.fixture_feed(fixture_calls, keep).select(*(keep or []), *files.FIXTURE_RECORD_COLUMNS)


def latest_stats_records(stat_calls: DataFrame, per: list[str] | None = None) -> DataFrame:
    """Team records of the latest ok, non-empty call of each match (per ``per``).

    The statistics hand-off is keyed by match, so a match fetched twice keeps
    the later result, as a later write to the same key replaces the earlier one.
    Calls without a match id share one key; they are folded before any shuffle.
    """
    records = pinned(feeds.cleaned_stat_records(stat_calls, per))
    latest = records.groupBy(*(per or []), "match_id").agg(F.max("call_id").alias("call_id"))
    return records.join(latest.select("call_id"), "call_id", "left_semi").select(*records.columns)


def typed_stats(records: DataFrame, keep: list[str]) -> DataFrame:
    """Typed metrics and ``unconvertible`` for hand-off team records."""
    return feeds.typed_metrics(records, keep)


def fixture_handoff_export(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the fixtures hand-off of all ok fixtures calls and reads it back."""
    path = output_path or new_work_dir(spark, "fixtures-handoff")
    written = files.write_fixture_handoff(fixture_records(Tables(spark, source_dir).fixture_calls), path)
    return files.read_fixture_handoff(spark, written)


def fixture_handoff_read(spark: SparkSession, source_dir: str, input_path: str | None = None,
                         layout: str = "lines") -> DataFrame:
    """Reads a fixtures hand-off; by default the one exported from ``source_dir``."""
    if input_path is None:
        input_path = files.write_fixture_handoff(fixture_records(Tables(spark, source_dir).fixture_calls),
                                                 new_work_dir(spark, "fixtures-handoff"))
    return files.read_fixture_handoff(spark, input_path, layout)


def _write_stats(spark: SparkSession, source_dir: str, path: str) -> str:
    records = latest_stats_records(Tables(spark, source_dir).stat_calls)
    return files.write_stats_handoff(records, path)


def stats_handoff_export(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the statistics hand-off (latest ok, non-empty call per match)
    and returns its team records read back, typed."""
    written = _write_stats(spark, source_dir, output_path or new_work_dir(spark, "stats-handoff"))
    records = files.read_stats_handoff(spark, written)
    return typed_stats(records, [*STATS_READ_COLUMNS, "call_id"]).drop("unconvertible")


def stats_handoff_read(spark: SparkSession, source_dir: str, input_path: str | None = None,
                       whole_file: bool = False) -> DataFrame:
    """Reads a statistics hand-off into one typed row per match and team
    record; by default the one exported from ``source_dir``."""
    if input_path is None:
        input_path = _write_stats(spark, source_dir, new_work_dir(spark, "stats-handoff"))
    records = files.read_stats_handoff(spark, input_path, whole_file)
    return typed_stats(records, STATS_READ_COLUMNS).drop("unconvertible")


def export_daily_handoffs(spark: SparkSession, source_dir: str, directory: str) -> tuple[str, str]:
    """Writes one fixtures file and one statistics file per landed date,
    as ``batch_date=<date>`` partitions of two folders; returns the two
    version folders written."""
    t = Tables(spark, source_dir)
    day = F.col("landed_at").cast("date").alias("batch_date")
    fixtures = fixture_records(t.fixture_calls.withColumn("batch_date", day), ["batch_date"])
    stats = latest_stats_records(t.stat_calls.withColumn("batch_date", day), ["batch_date"])
    fixtures_path = files.write_fixture_handoff(fixtures, join_path(directory, "fixtures"), ["batch_date"])
    stats_path = files.write_stats_handoff(stats, join_path(directory, "stats"), ["batch_date"])
    return fixtures_path, stats_path


def landed_days(t: Tables) -> DataFrame:
    """Every landed date as ``unit``, also a day whose files hold nothing."""
    days = t.fixture_calls.select("landed_at").unionByName(t.stat_calls.select("landed_at"))
    return days.select(F.col("landed_at").cast("date").alias("unit")).where(F.col("unit").isNotNull()).distinct()


def load_handoffs(store: Store, fixtures_path: str, stats_path: str, days: DataFrame,
                  loaded_at: dt.datetime | None = None) -> str | None:
    """Loads the hand-off files of each date in ``days`` as one batch, in date order.

    Dates in the store's log, accepted or rejected, are passed over and their
    files are not read. A date whose candidate rows violate a constraint or a
    foreign key adds nothing. Returns the name of the run, None if no date
    was left to load.
    """
    spark = store.spark
    # The store's log keys a day by its yyyymmdd number.
    numbered = days.withColumn("call_id", F.date_format("unit", "yyyyMMdd").cast("bigint"))
    units = pinned(numbered.join(store.applied_calls(), "call_id", "left_anti"))
    pending = [row.unit for row in units.select("unit").collect()]  # at most one per calendar date
    if not pending:
        return None
    day = F.col("batch_date").cast("date")
    # The many small files are read and parsed once, not in every step of the load.
    fixtures = pinned(files.read_fixture_handoff(spark, fixtures_path).where(day.isin(pending)).select(
        "*", day.alias("unit"), parse_kickoff(F.col("date")).alias("kickoff")))
    stats = pinned(typed_stats(
        files.read_stats_handoff(spark, stats_path).where(day.isin(pending)).withColumn("unit", day),
        ["unit", "call_id", "position", "match_id", "team_id", "team_name"]))
    outcome = ordered_load(
        LoadInput(units=units.select("unit"), fixtures=fixtures, stats=stats, teams=store.table("teams"),
                  matches=store.table("matches"), match_stats=store.table("match_stats")),
        pinned,
    )
    log = outcome.accepted.join(units, "unit")
    for table in ("teams", "matches", "stats"):
        added = getattr(outcome, f"{table}_added").groupBy("unit").agg(F.count(F.lit(1)).alias(f"{table}_added"))
        log = log.join(added, "unit", "left")
    stamp = F.lit((loaded_at or dt.datetime.now()).isoformat(sep=" ")).cast("timestamp_ntz")
    return store.commit(outcome, pinned(log.select(*LOG_COLUMNS).fillna(0)), stamp,
                        units.select("unit", F.col("call_id").alias("added_by")))


def _handoff_store(spark: SparkSession, source_dir: str, work: str) -> Store:
    t = Tables(spark, source_dir)
    store = Store(spark, join_path(work, "store"))
    store.create_if_absent(t.teams, t.matches, t.match_stats)
    return store


def _logged_day() -> Column:
    return F.to_date(F.col("call_id").cast("string"), "yyyyMMdd").alias("batch_date")


def handoff_store_load(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """Loads each landed date's pair of hand-off files as one batch, in date order.

    The store is created from ``source_dir``'s tables; on an existing one only
    dates not yet in its log are loaded. Returns one row per logged date and
    table: rows added (0 when rejected) and whether the day was accepted.
    """
    work = work_dir or new_work_dir(spark, "handoff-load")
    store = _handoff_store(spark, source_dir, work)
    load_handoffs(store, *export_daily_handoffs(spark, source_dir, work), landed_days(Tables(spark, source_dir)),
                  loaded_at)
    tables = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(column).alias("rows_added")) for name, column in
                       (("teams", "teams_added"), ("matches", "matches_added"), ("match_stats", "stats_added"))])
    return store.log().select(_logged_day(), "accepted", F.inline(tables)) \
        .select("batch_date", "table_name", "rows_added", "accepted")


def handoff_load_resume(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                        stop_date: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Loads the hand-off files up to ``stop_date``, then resumes with all of them.

    Returns the store's log, one row per date, with the run that handled it.
    """
    work = work_dir or new_work_dir(spark, "handoff-load")
    store = _handoff_store(spark, source_dir, work)
    paths = export_daily_handoffs(spark, source_dir, work)
    days = landed_days(Tables(spark, source_dir))
    first = load_handoffs(store, *paths, days.where(F.col("unit") <= F.lit(stop_date)))
    load_handoffs(store, *paths, days)
    return store.log(of_run=first or "").select(
        _logged_day(), F.when(F.col("of_run"), 1).otherwise(2).alias("run"),
        "accepted", "teams_added", "matches_added", "stats_added")
