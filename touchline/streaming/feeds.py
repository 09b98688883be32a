"""Parse landed calls as they arrive, into append-only parsed tables.

Each micro-batch is parsed with the same operators as the batch jobs and
written to a partition of its own, which is recorded in the table's batch log
once it is whole; readers see recorded partitions only. A batch that stopped
half-way is written anew after a restart, one that was recorded is skipped.
Calls already in the table are dropped, so a call landed again adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import feeds
from touchline.session import join_path, missing_path, new_work_dir
from touchline.sources.streams import read_call_stream

LOG_SCHEMA = "batch_id bigint, attempt string"


def recorded_rows(spark: SparkSession, output_path: str) -> DataFrame | None:
    """The rows of all recorded batches; None before the first one."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(join_path(output_path, "_batches"))
        rows = spark.read.parquet(output_path)
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return None
    return rows.join(log.select("attempt"), "attempt", "left_semi").drop("attempt")


def is_recorded(spark: SparkSession, output_path: str, batch_id: int) -> bool:
    """Whether a batch's rows are already in the table."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(join_path(output_path, "_batches"))
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return False
    return not log.where(F.col("batch_id") == batch_id).isEmpty()


def record_batch(rows: DataFrame, batch_id: int, output_path: str) -> None:
    """Writes a batch's rows to a partition of their own, then records it: readers see all of them or none."""
    attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(join_path(output_path, f"attempt={attempt}"))
    rows.sparkSession.createDataFrame([(batch_id, attempt)], LOG_SCHEMA).write.mode("append") \
        .parquet(join_path(output_path, "_batches"))


def append_new_calls(batch: DataFrame, batch_id: int, output_path: str, parse: Callable[[DataFrame], DataFrame]) -> None:
    """Parses a batch of calls and adds, as a unit, the rows of calls not yet written.

    Only the written rows within the batch's call id range are compared: the
    range filter reaches the Parquet scan, whose min/max statistics skip the
    files of earlier batches, since call ids grow with arrival.
    """
    spark = batch.sparkSession
    parsed = parse(batch)
    bounds = batch.agg(F.min("call_id").alias("lo"), F.max("call_id").alias("hi")).collect()[0]
    if bounds.lo is None or is_recorded(spark, output_path, batch_id):
        return
    earlier = recorded_rows(spark, output_path)
    if earlier is not None:
        written = earlier.where(F.col("call_id").between(bounds.lo, bounds.hi)).select("call_id").distinct()
        parsed = parsed.join(written, "call_id", "left_anti")
    record_batch(parsed, batch_id, output_path)


def run_feed_stream(spark: SparkSession, source_dir: str, name: str, parse: Callable[[DataFrame], DataFrame],
                    output_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Starts the parsing stream of one call table; returns the running query."""
    stream = read_call_stream(spark, source_dir, name, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: append_new_calls(df, batch_id, output_path, parse))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _parse_fixtures(batch: DataFrame) -> DataFrame:
    return feeds.fixture_feed(batch).select(*feeds.FIXTURE_COLUMNS)


def _parse_stats(batch: DataFrame) -> DataFrame:
    return feeds.stats_feed(batch).select(*feeds.STAT_COLUMNS)


def _run_to_end(spark: SparkSession, source_dir: str, name: str, parse: Callable[[DataFrame], DataFrame],
                work_dir: str | None) -> DataFrame:
    work = work_dir or new_work_dir(spark, f"{name}-stream")
    output = join_path(work, "parsed")
    query = run_feed_stream(spark, source_dir, name, parse, output, join_path(work, "checkpoint"))
    query.awaitTermination()
    rows = recorded_rows(spark, output)
    if rows is None:
        return parse(spark.createDataFrame([], read_call_stream(spark, source_dir, name).schema))
    return rows


def fixture_feed_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parses ``fixture_calls`` as a stream until all landed rows are in;
    returns the parsed fixtures table."""
    return _run_to_end(spark, source_dir, "fixture_calls", _parse_fixtures, work_dir)


def stats_feed_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parses ``stat_calls`` as a stream until all landed rows are in;
    returns the parsed statistics table."""
    return _run_to_end(spark, source_dir, "stat_calls", _parse_stats, work_dir)
