"""Build the staging views and the three marts from a store's tables.

Staging models are published as temporary views, recomputed on every read;
marts are written in full, replacing the previous version, and read back so
that checks and reports scan the stored result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline import schema
from touchline.operators import marts as m
from touchline.session import join_path
from touchline.sources.versions import current_version, write_new_version

MART_NAMES = ("match_results", "match_details", "team_stats")


@dataclass(frozen=True)
class Models:
    """Lazy frames of the staging views and the marts of one store."""

    staged_teams: DataFrame
    staged_matches: DataFrame
    staged_match_stats: DataFrame
    match_results: DataFrame
    match_details: DataFrame
    team_stats: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


def build_models(teams: DataFrame, matches: DataFrame, match_stats: DataFrame,
                 draw_label: str = schema.DRAW_LABEL) -> Models:
    """The six models as lazy frames; nothing runs until they are read."""
    staged_teams = m.staged_teams(teams)
    staged_matches = m.staged_matches(matches, match_stats)
    staged_stats = m.staged_match_stats(match_stats)
    results_ids = m.match_results_with_ids(staged_matches, staged_teams, draw_label)
    return Models(
        staged_teams=staged_teams,
        staged_matches=staged_matches,
        staged_match_stats=staged_stats,
        match_results=results_ids.select(*m.MATCH_RESULTS_COLUMNS),
        match_details=m.match_details(results_ids, staged_stats),
        team_stats=m.team_stats(staged_stats, staged_teams),
    )


def publish_staging_views(models: Models, prefix: str = "") -> dict[str, str]:
    """Registers the staging models as temporary views; returns their names."""
    names = {}
    for name in ("staged_teams", "staged_matches", "staged_match_stats"):
        view = f"{prefix}{name}"
        getattr(models, name).createOrReplaceTempView(view)
        names[name] = view
    return names


def write_mart(df: DataFrame, mart_dir: str, name: str) -> DataFrame:
    """Writes one mart in full as its newest version, which replaces the
    previous one for every reader, and reads it back."""
    path = write_new_version(df, join_path(mart_dir, name), lambda w, p: w.parquet(p))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_mart(spark: SparkSession, mart_dir: str, name: str) -> DataFrame:
    """The current version of one mart."""
    return spark.read.parquet(current_version(spark, join_path(mart_dir, name)))


def materialize_marts(spark: SparkSession, models: Models, mart_dir: str,
                      names: tuple[str, ...] = MART_NAMES) -> Models:
    """Writes the named marts (by default all three) and returns models whose
    written marts read the stored data."""
    written = {name: write_mart(getattr(models, name), mart_dir, name) if name in names else getattr(models, name)
               for name in MART_NAMES}
    return Models(
        staged_teams=models.staged_teams,
        staged_matches=models.staged_matches,
        staged_match_stats=models.staged_match_stats,
        **written,
    )
