"""What a load would add, what is already collected, and what to fetch next.

The stored tables are append-only: a key already stored is never updated.
Each operator compares parsed rows with the stored keys through anti joins
(shuffled on the key, never a broadcast of a set that grows with the store).
"First" always means the earliest in arrival order: ``call_id``, then
``position``, then home before away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schema

NEW_MATCH_COLUMNS = [
    "match_id", "kickoff", "status", "round", "season",
    "home_team_id", "away_team_id", "home_goals", "away_goals",
]
NEW_STATS_COLUMNS = ["match_id", "team_id", *schema.METRIC_COLUMNS]


def _arrival(*extra: str) -> Column:
    return F.struct(F.col("call_id"), F.col("position"), *[F.col(c) for c in extra])


def collected_matches(matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Stored match ids with at least one statistics row (one side suffices)."""
    return matches.select("match_id").join(match_stats.select("match_id"), "match_id", "left_semi")


def latest_listings(fixtures: DataFrame) -> DataFrame:
    """Latest listing of each fixture id (greatest call_id, then position).

    NULL fixture ids form one group, as a grouping key NULL equals NULL.
    """
    return fixtures.groupBy("fixture_id").agg(
        F.max_by(F.col("status"), _arrival()).alias("status")
    )


def stats_fetch_plan(fixtures: DataFrame, matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Finished fixtures of the fresh feed whose statistics are not collected.

    A fixture counts by its latest listing, whose status must be exactly
    ``FT``. The anti join keeps a NULL id, as the pending filter lets it through.
    """
    finished = latest_listings(fixtures).where(F.col("status") == schema.FINISHED)
    collected = collected_matches(matches, match_stats).withColumnRenamed("match_id", "fixture_id")
    return finished.join(collected, "fixture_id", "left_anti").select(F.col("fixture_id").alias("match_id"))


def team_pairs(fixtures: DataFrame) -> DataFrame:
    """(team_id, team_name) pairs of each listing, home (side 0) then away.

    Pairs with a NULL id or a NULL name are skipped.
    """
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team_name")),
        F.struct(F.lit(1).alias("side"), F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team_name")),
    )
    return (
        fixtures.select("call_id", "position", F.inline(sides))
        .where(F.col("team_id").isNotNull() & F.col("team_name").isNotNull())
    )


def first_team_pairs(fixtures: DataFrame) -> DataFrame:
    """First pair per team id: ``team_id``, ``team_name``, ``call_id``, ``position``.

    Grouping by team id lets partial aggregation fold a team that appears in
    a large share of the fixtures before the shuffle.
    """
    first = team_pairs(fixtures).groupBy("team_id").agg(
        F.min_by(F.struct("team_name", "call_id", "position"), _arrival("side")).alias("first")
    )
    return first.select("team_id", "first.team_name", "first.call_id", "first.position")


def team_candidates(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """New teams with the row of their first pair (``call_id``, ``position``)."""
    return first_team_pairs(fixtures).join(teams.select("team_id").hint("merge"), "team_id", "left_anti")


def new_teams(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams a load would add: first id and name per team id not yet stored."""
    return team_candidates(fixtures, teams).select("team_id", "team_name")


def match_candidates(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """New matches with the ``call_id`` and ``position`` of their first listing."""
    first = (
        fixtures.where(F.col("fixture_id").isNotNull())
        .groupBy("fixture_id")
        .agg(F.min_by(F.struct(*[c for c in fixtures.columns if c != "fixture_id"]), _arrival()).alias("first"))
        .select(F.col("fixture_id").alias("match_id"), "first.*")
    )
    return first.join(matches.select("match_id"), "match_id", "left_anti")


def new_matches(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches a load would add: first listing of each fixture id not stored."""
    return match_candidates(fixtures, matches).select(*NEW_MATCH_COLUMNS)


def null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has no NULL-safe equal in ``right``."""
    other = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(other.hint("merge"), cond, "left_anti")


def stats_candidates(stats: DataFrame, match_stats: DataFrame) -> DataFrame:
    """New statistics rows with their source ``call_id``, ``position`` and
    ``unconvertible`` list: the first row per (match, team), NULL-safely,
    whose key is not stored."""
    payload = [c for c in stats.columns if c not in ("match_id", "team_id")]
    first = (
        stats.groupBy("match_id", "team_id")
        .agg(F.min_by(F.struct(*payload), _arrival()).alias("first"))
        .select("match_id", "team_id", "first.*")
    )
    return null_safe_anti(first, match_stats.select("match_id", "team_id"), ["match_id", "team_id"])


def new_match_stats(stats: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Statistics rows a load would add; the body's team name is ignored."""
    return stats_candidates(stats, match_stats).select(*NEW_STATS_COLUMNS)


def foreign_key_violations(team_new: DataFrame, match_new: DataFrame, stats_new: DataFrame,
                           teams: DataFrame, matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Incoming rows whose team or match has no parent, stored or incoming.

    One row per offending row and column: ``table_name``, ``column_name``,
    ``row_match_id``, ``row_team_id`` and ``missing_value``; NULL keys pass.
    ``keep`` names candidate columns (such as ``call_id``) to carry along.
    """
    keep = keep or []
    team_parents = teams.select("team_id").unionByName(team_new.select("team_id"))
    match_parents = matches.select("match_id").unionByName(match_new.select("match_id"))

    def orphans(rows: DataFrame, column: str, parents: DataFrame, parent_key: str,
                table: str, team_col: Column) -> DataFrame:
        probe = rows.where(F.col(column).isNotNull())
        missing = probe.join(parents.withColumnRenamed(parent_key, column), column, "left_anti")
        return missing.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("match_id").alias("row_match_id"),
            team_col.alias("row_team_id"),
            F.col(column).alias("missing_value"),
            *keep,
        )

    no_team = F.lit(None).cast("bigint")
    return (
        orphans(match_new, "home_team_id", team_parents, "team_id", "matches", no_team)
        .unionByName(orphans(match_new, "away_team_id", team_parents, "team_id", "matches", no_team))
        .unionByName(orphans(stats_new, "team_id", team_parents, "team_id", "match_stats", F.col("team_id")))
        .unionByName(orphans(stats_new, "match_id", match_parents, "match_id", "match_stats", F.col("team_id")))
    )


def name_conflicts(team_new: DataFrame, teams: DataFrame) -> DataFrame:
    """New teams whose name is held exactly by another id, stored or incoming.

    Names are aggregated to their two smallest ids before the join, so a
    name shared by many ids never fans out.
    """
    holders = teams.select("team_id", "team_name").unionByName(team_new.select("team_id", "team_name"))
    per_name = holders.groupBy("team_name").agg(
        F.count_distinct("team_id").alias("ids"), F.min("team_id").alias("some_id")
    )
    joined = team_new.join(per_name, "team_name", "inner")
    return joined.where((F.col("ids") > 1) | (F.col("some_id") != F.col("team_id"))).drop("ids", "some_id")


def load_constraint_violations(fixtures: DataFrame, stats: DataFrame, team_new: DataFrame,
                               match_new: DataFrame, stats_new: DataFrame, teams: DataFrame) -> DataFrame:
    """Violations of the stored tables' constraints by what a load would insert.

    Rules: ``null_key`` (a listing without fixture id, a statistics row
    without match id), ``name_on_two_ids``, ``too_long`` (name over 150,
    status over 10, round over 50 code points) and ``bad_value`` (a value
    that does not convert to its column type). Candidates must carry
    ``call_id`` and ``position`` of their source row, statistics candidates
    also ``unconvertible``.
    """
    none_id = F.lit(None).cast("bigint")

    def shaped(df: DataFrame, table: str, rule: str, team_id: Column, match_id: Column) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            "call_id", "position", team_id.alias("team_id"), match_id.alias("match_id"),
        )

    return (
        shaped(fixtures.where(F.col("fixture_id").isNull()), "matches", "null_key", none_id, none_id)
        .unionByName(shaped(stats.where(F.col("match_id").isNull()), "match_stats", "null_key",
                            F.col("team_id"), none_id))
        .unionByName(shaped(name_conflicts(team_new, teams), "teams", "name_on_two_ids", F.col("team_id"), none_id))
        .unionByName(shaped(team_new.where(F.length("team_name") > schema.TEAM_NAME_MAX), "teams", "too_long",
                            F.col("team_id"), none_id))
        .unionByName(shaped(match_new.where((F.length("status") > schema.STATUS_MAX)
                                            | (F.length("round") > schema.ROUND_MAX)),
                            "matches", "too_long", none_id, F.col("match_id")))
        .unionByName(shaped(stats_new.where(F.size("unconvertible") > 0), "match_stats", "bad_value",
                            F.col("team_id"), F.col("match_id")))
    )
