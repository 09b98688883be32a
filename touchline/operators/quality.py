"""Data checks: generic column checks and the project's seventeen mart checks.

Each generic check returns its violations as a DataFrame. ``mart_checks``
runs the fixed suite over the staged views and the marts and returns one
row per check with its failure count; callers decide whether a failure
stops the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count of each listed column, 0 included, in one scan of the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return counts.select(F.inline(pairs))


def check_accepted_values(df: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


@dataclass(frozen=True)
class Check:
    model: str
    column_name: str
    check_name: str
    accepted: tuple[str, ...] = ()


# The suite run after every mart rebuild, in report order.
MART_CHECKS: list[Check] = [
    Check("staged_teams", "team_id", "unique"),
    Check("staged_teams", "team_id", "not_null"),
    Check("staged_teams", "team_name", "not_null"),
    Check("staged_matches", "match_id", "unique"),
    Check("staged_matches", "match_id", "not_null"),
    Check("staged_matches", "home_team_id", "not_null"),
    Check("staged_matches", "away_team_id", "not_null"),
    Check("staged_matches", "status", "accepted_values", ("FT",)),
    Check("staged_match_stats", "match_id", "not_null"),
    Check("staged_match_stats", "team_id", "not_null"),
    Check("match_results", "match_id", "unique"),
    Check("match_results", "match_id", "not_null"),
    Check("match_results", "winner", "not_null"),
    Check("team_stats", "team_name", "unique"),
    Check("team_stats", "team_name", "not_null"),
    Check("match_details", "match_id", "unique"),
    Check("match_details", "match_id", "not_null"),
]


def _null_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    """NULL rows of all listed columns of one model, in one scan."""
    return check_not_null(df, [check.column_name for check in checks]).select(
        "column_name", F.lit("not_null").alias("check_name"), F.col("null_rows").alias("failures"))


def _value_failures(df: DataFrame, check: Check) -> DataFrame:
    """Distinct values of one column that break a ``unique`` or ``accepted_values`` check."""
    if check.check_name == "unique":
        failing = check_unique(df, check.column_name)
    elif check.check_name == "accepted_values":
        failing = check_accepted_values(df, check.column_name, list(check.accepted))
    else:
        raise ValueError(f"unknown check {check.check_name}")
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.column_name).alias("column_name"), F.lit(check.check_name).alias("check_name"), "failures")


def mart_checks(models: dict[str, DataFrame], checks: list[Check] = MART_CHECKS) -> DataFrame:
    """One row per check: model, column, check, failure count and ``passed``.

    ``models`` maps each model name of the suite to its frame, best the
    written marts read back so that each check scans stored data.
    Failures count distinct repeated values for ``unique``, NULL rows for
    ``not_null`` and distinct values outside the list for ``accepted_values``.
    """
    parts = []
    for model in dict.fromkeys(check.model for check in checks):
        own = [check for check in checks if check.model == model]
        nulls = [check for check in own if check.check_name == "not_null"]
        found = [_null_failures(models[model], nulls)] if nulls else []
        found += [_value_failures(models[model], check) for check in own if check not in nulls]
        parts += [part.select(F.lit(model).alias("model"), "column_name", "check_name", "failures") for part in found]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


class QualityCheckFailed(RuntimeError):
    """Raised by a run whose data checks report failures."""


def raise_on_failures(report_rows: list) -> None:
    """Raise :class:`QualityCheckFailed` listing the failed checks, if any."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data checks failed: {names}")
