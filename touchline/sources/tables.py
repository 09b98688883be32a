"""Read the landed call tables and the stored tables with their fixed schemas.

A table directory holds one Parquet dataset per table, named
``<table>.parquet``. Filters and projections applied to the returned frames
reach the Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline import schema
from touchline.session import join_path

TABLE_SCHEMAS: dict[str, StructType] = {
    "fixture_calls": schema.FIXTURE_CALLS,
    "stat_calls": schema.STAT_CALLS,
    "teams": schema.TEAMS,
    "matches": schema.MATCHES,
    "match_stats": schema.MATCH_STATS,
}


def table_path(directory: str, name: str) -> str:
    return join_path(directory, f"{name}.parquet")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """One table of a table directory, read with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(directory, name))


@dataclass(frozen=True)
class Tables:
    """The five tables of one table directory, read lazily."""

    spark: SparkSession
    directory: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.directory, name)

    @property
    def fixture_calls(self) -> DataFrame:
        return self.read("fixture_calls")

    @property
    def stat_calls(self) -> DataFrame:
        return self.read("stat_calls")

    @property
    def teams(self) -> DataFrame:
        return self.read("teams")

    @property
    def matches(self) -> DataFrame:
        return self.read("matches")

    @property
    def match_stats(self) -> DataFrame:
        return self.read("match_stats")
