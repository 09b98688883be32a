"""Landed call tables read as streams, with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.session import join_path
from touchline.sources.tables import TABLE_SCHEMAS


def stream_path(directory: str, name: str) -> str:
    """Glob matching ``<name>.parquet`` as a single file or as a folder of files.

    The file source needs a pattern or a folder; the one-character class
    makes the exact name a pattern without matching anything else.
    """
    return join_path(directory, f"{name}.parque[t]")


def read_call_stream(spark: SparkSession, directory: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """``fixture_calls`` or ``stat_calls`` of a table directory as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(directory, name))
