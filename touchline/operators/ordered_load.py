"""Apply load units one at a time, in order, as set-based Spark jobs.

A load applies its units (a landed call, or a day of hand-off files) in
order; each unit is validated against the tables as earlier units left
them and is accepted whole or rejected whole. Whether a unit is accepted
depends on what earlier accepted units added, so the outcome is defined
sequentially. Running one Spark job per unit would not scale, so the
outcome is computed as the fixed point of a set-based step instead:

* given a guess of which units are accepted, the unit that adds each
  team, match and statistics key is the earliest accepted unit offering it;
* from those adders, every unit's candidates and violations are evaluated
  at once, with joins, which gives the next guess.

The outcome of a unit depends only on the outcomes of earlier units, so
after ``k`` steps the first ``k`` units of any dependency chain are final,
and once a step changes nothing the guess is exactly the sequential outcome.
Real loads converge in a few steps, because rejections rarely cascade. Each
step's guess is one row per unit and is checkpointed, so lineage never
grows with the number of steps.

All of these tables grow with the load or the store, so every join shuffles
both sides on the key (the ``merge`` hints). Small ones would otherwise be
broadcast through the driver, in many joins of every step.

Units are ordered by an orderable column ``unit`` (a call id, a date, or a
struct of both).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators.candidates import NEW_MATCH_COLUMNS, NEW_STATS_COLUMNS

_log = logging.getLogger(__name__)

VIOLATION_COLUMNS = ["unit", "call_id", "position", "table_name", "rule", "column_name",
                     "team_id", "match_id", "missing_value"]


@dataclass(frozen=True)
class LoadInput:
    """Units to apply and their parsed rows, plus the stored tables.

    ``units`` has ``unit`` (one row per unit); ``fixtures`` holds parsed
    fixture listings and ``stats`` parsed statistics rows (with
    ``unconvertible``), each with ``unit``, ``call_id`` and ``position``.
    """

    units: DataFrame
    fixtures: DataFrame
    stats: DataFrame
    teams: DataFrame
    matches: DataFrame
    match_stats: DataFrame


@dataclass(frozen=True)
class LoadOutcome:
    """The fixed point: acceptance per unit, rows added and violations."""

    accepted: DataFrame        # unit, accepted
    teams_added: DataFrame     # unit, team_id, team_name
    matches_added: DataFrame   # unit, match_id, kickoff, ...
    stats_added: DataFrame     # unit, match_id, team_id, metrics
    violations: DataFrame      # VIOLATION_COLUMNS, for every unit evaluated
    steps: int


def _first(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """First row per (unit, keys) in arrival order (call_id, position[, side])."""
    order = [c for c in ("call_id", "position", "side") if c in df.columns]
    return (
        df.groupBy("unit", *keys)
        .agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_first"))
        .select("unit", *keys, "_first.*")
    )


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    other = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(other.hint("merge"), cond, "left_anti")


@dataclass(frozen=True)
class _Static:
    """Everything that does not depend on which units are accepted."""

    units: DataFrame
    pair_candidates: DataFrame   # unit, team_id, team_name, call_id, position (team not stored)
    match_candidates: DataFrame  # unit, match_id, call_id, position, match columns (match not stored)
    stats_candidates: DataFrame  # unit, match_id, team_id, call_id, position, metrics, unconvertible
    null_keys: DataFrame         # violation rows
    stored_team_ids: DataFrame
    stored_match_ids: DataFrame
    stored_names: DataFrame      # team_id, team_name


def _static(inp: LoadInput, keep: Callable[[DataFrame], DataFrame]) -> _Static:
    stored_team_ids = inp.teams.select("team_id").where(F.col("team_id").isNotNull()).distinct()
    stored_match_ids = inp.matches.select("match_id").where(F.col("match_id").isNotNull()).distinct()

    first_pairs = _first(_pairs_with_unit(inp.fixtures), ["team_id"], ["team_name", "call_id", "position"])
    pair_candidates = first_pairs.join(stored_team_ids.hint("merge"), "team_id", "left_anti")

    listings = inp.fixtures.where(F.col("fixture_id").isNotNull()).withColumnRenamed("fixture_id", "match_id")
    match_payload = [c for c in NEW_MATCH_COLUMNS if c != "match_id"] + ["call_id", "position"]
    first_listings = _first(listings, ["match_id"], match_payload)
    match_candidates = first_listings.join(stored_match_ids.hint("merge"), "match_id", "left_anti")

    stats_payload = [c for c in NEW_STATS_COLUMNS if c not in ("match_id", "team_id")] + \
        ["call_id", "position", "unconvertible"]
    first_stats = _first(inp.stats, ["match_id", "team_id"], stats_payload)
    stats_candidates = _null_safe_anti(first_stats, inp.match_stats.select("match_id", "team_id"),
                                       ["match_id", "team_id"])

    none = F.lit(None).cast("bigint")
    null_keys = (
        inp.fixtures.where(F.col("fixture_id").isNull()).select(
            "unit", "call_id", "position", F.lit("matches").alias("table_name"), F.lit("null_key").alias("rule"),
            F.lit(None).cast("string").alias("column_name"), none.alias("team_id"), none.alias("match_id"),
            none.alias("missing_value"))
        .unionByName(inp.stats.where(F.col("match_id").isNull()).select(
            "unit", "call_id", "position", F.lit("match_stats").alias("table_name"), F.lit("null_key").alias("rule"),
            F.lit(None).cast("string").alias("column_name"), F.col("team_id"), none.alias("match_id"),
            none.alias("missing_value")))
    )
    return _Static(
        units=keep(inp.units.select("unit").distinct()),
        pair_candidates=keep(pair_candidates),
        match_candidates=keep(match_candidates),
        stats_candidates=keep(stats_candidates),
        null_keys=keep(null_keys),
        stored_team_ids=stored_team_ids,
        stored_match_ids=stored_match_ids,
        stored_names=inp.teams.select("team_id", "team_name"),
    )


def _pairs_with_unit(fixtures: DataFrame) -> DataFrame:
    """Team pairs of each listing, carrying the listing's unit."""
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team_name")),
        F.struct(F.lit(1).alias("side"), F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team_name")),
    )
    return (
        fixtures.select("unit", "call_id", "position", F.inline(sides))
        .where(F.col("team_id").isNotNull() & F.col("team_name").isNotNull())
    )


def _earliest_accepted(candidates: DataFrame, accepted_units: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key, the earliest accepted unit offering it: the unit that adds it."""
    return candidates.join(accepted_units.hint("merge"), "unit", "left_semi").groupBy(*keys).agg(F.min("unit").alias(name))


def _new_at_unit(candidates: DataFrame, adders: DataFrame, keys: list[str], name: str,
                 null_safe: bool = False) -> DataFrame:
    """Candidates not added by an earlier accepted unit: new when their unit runs."""
    if null_safe:
        right = adders.select(*[F.col(k).alias(f"_a_{k}") for k in keys], name)
        cond = None
        for k in keys:
            part = F.col(k).eqNullSafe(F.col(f"_a_{k}"))
            cond = part if cond is None else cond & part
        joined = candidates.join(right.hint("merge"), cond, "left").drop(*[f"_a_{k}" for k in keys])
    else:
        joined = candidates.join(adders.hint("merge"), keys, "left")
    return joined.where(F.col(name).isNull() | (F.col(name) >= F.col("unit")))


def _violations(st: _Static, accepted_units: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All violations given a guess of the accepted units, and the new rows."""
    team_adder = _earliest_accepted(st.pair_candidates, accepted_units, ["team_id"], "team_adder")
    match_adder = _earliest_accepted(st.match_candidates, accepted_units, ["match_id"], "match_adder")
    stats_adder = _earliest_accepted(st.stats_candidates, accepted_units, ["match_id", "team_id"], "stats_adder")

    new_teams = _new_at_unit(st.pair_candidates, team_adder, ["team_id"], "team_adder")
    new_matches = _new_at_unit(st.match_candidates, match_adder, ["match_id"], "match_adder")
    new_stats = _new_at_unit(st.stats_candidates, stats_adder, ["match_id", "team_id"], "stats_adder", null_safe=True)

    none = F.lit(None).cast("bigint")
    no_column = F.lit(None).cast("string")

    def shaped(df: DataFrame, table: str, rule: str, team_id: Column, match_id: Column,
               column_name: Column = no_column, missing: Column = none) -> DataFrame:
        return df.select(
            "unit", "call_id", "position", F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            column_name.alias("column_name"), team_id.alias("team_id"), match_id.alias("match_id"),
            missing.alias("missing_value"),
        )

    # Names held by another id before the unit runs: stored, or added earlier.
    added_names = st.pair_candidates.join(team_adder.hint("merge"), "team_id").where(F.col("unit") == F.col("team_adder")) \
        .select("team_id", "team_name", F.col("team_adder").alias("since"))
    holders = st.stored_names.select("team_id", "team_name", F.lit(True).alias("stored"),
                                     F.lit(None).cast(added_names.schema["since"].dataType).alias("since")) \
        .unionByName(added_names.withColumn("stored", F.lit(False)))
    h = holders.select(F.col("team_id").alias("h_id"), F.col("team_name").alias("h_name"), "stored", "since")
    held_elsewhere = new_teams.join(
        h.hint("merge"), (F.col("team_name") == F.col("h_name")) & (F.col("team_id") != F.col("h_id"))
        & (F.col("stored") | (F.col("since") < F.col("unit"))), "left_semi")
    shared_in_unit = new_teams.groupBy("unit", "team_name").agg(F.count_distinct("team_id").alias("_ids")) \
        .where(F.col("_ids") > 1).drop("_ids")
    twice_in_unit = new_teams.join(shared_in_unit.hint("merge"), ["unit", "team_name"], "left_semi")
    name_conflicts = held_elsewhere.unionByName(twice_in_unit).dropDuplicates(["unit", "team_id"])

    def team_orphans(rows: DataFrame, column: str) -> DataFrame:
        probe = rows.where(F.col(column).isNotNull()).withColumn("_ref", F.col(column))
        missing = probe.join(st.stored_team_ids.withColumnRenamed("team_id", "_ref").hint("merge"), "_ref", "left_anti")
        offered = st.pair_candidates.select("unit", F.col("team_id").alias("_ref"))
        missing = missing.join(offered.hint("merge"), ["unit", "_ref"], "left_anti")
        earlier = team_adder.withColumnRenamed("team_id", "_ref")
        return missing.join(earlier.hint("merge"), "_ref", "left").where(
            F.col("team_adder").isNull() | (F.col("team_adder") >= F.col("unit"))).drop("team_adder")

    def match_orphans(rows: DataFrame) -> DataFrame:
        probe = rows.where(F.col("match_id").isNotNull()).withColumn("_ref", F.col("match_id"))
        missing = probe.join(st.stored_match_ids.withColumnRenamed("match_id", "_ref").hint("merge"), "_ref", "left_anti")
        offered = st.match_candidates.select("unit", F.col("match_id").alias("_ref"))
        missing = missing.join(offered.hint("merge"), ["unit", "_ref"], "left_anti")
        earlier = match_adder.withColumnRenamed("match_id", "_ref")
        return missing.join(earlier.hint("merge"), "_ref", "left").where(
            F.col("match_adder").isNull() | (F.col("match_adder") >= F.col("unit"))).drop("match_adder")

    parts = [
        st.null_keys,
        shaped(name_conflicts, "teams", "name_on_two_ids", F.col("team_id"), none),
        shaped(new_teams.where(F.length("team_name") > schema.TEAM_NAME_MAX), "teams", "too_long",
               F.col("team_id"), none),
        shaped(new_matches.where((F.length("status") > schema.STATUS_MAX) | (F.length("round") > schema.ROUND_MAX)),
               "matches", "too_long", none, F.col("match_id")),
        shaped(new_stats.where(F.size("unconvertible") > 0), "match_stats", "bad_value",
               F.col("team_id"), F.col("match_id")),
        shaped(team_orphans(new_matches, "home_team_id"), "matches", "foreign_key", none, F.col("match_id"),
               F.lit("home_team_id"), F.col("_ref")),
        shaped(team_orphans(new_matches, "away_team_id"), "matches", "foreign_key", none, F.col("match_id"),
               F.lit("away_team_id"), F.col("_ref")),
        shaped(team_orphans(new_stats, "team_id"), "match_stats", "foreign_key", F.col("team_id"), F.col("match_id"),
               F.lit("team_id"), F.col("_ref")),
        shaped(match_orphans(new_stats), "match_stats", "foreign_key", F.col("team_id"), F.col("match_id"),
               F.lit("match_id"), F.col("_ref")),
    ]
    violations = parts[0]
    for part in parts[1:]:
        violations = violations.unionByName(part)
    return violations, {"teams": new_teams, "matches": new_matches, "stats": new_stats}


def ordered_load(inp: LoadInput, keep: Callable[[DataFrame], DataFrame]) -> LoadOutcome:
    """The sequential outcome of applying ``inp.units`` in order.

    ``keep`` materializes a frame (a reliable checkpoint or a written table
    in the shared checkpoint folder) and returns a frame reading it; it cuts
    lineage between steps and pins inputs that are read once per step.
    """
    st = _static(inp, keep)
    statically_rejected = st.null_keys.select("unit").distinct()
    guess = keep(st.units.join(statically_rejected.withColumn("_bad", F.lit(True)).hint("merge"), "unit", "left")
                 .select("unit", F.col("_bad").isNull().alias("accepted")))
    steps = 0
    while True:
        steps += 1
        violations, new = _violations(st, guess.where("accepted").select("unit"))
        violations = keep(violations.select(*VIOLATION_COLUMNS))
        bad = violations.select("unit").distinct().withColumn("_bad", F.lit(True))
        nxt = keep(st.units.join(bad.hint("merge"), "unit", "left").select("unit", F.col("_bad").isNull().alias("accepted")))
        changed = nxt.join(guess.withColumnRenamed("accepted", "_before").hint("merge"), "unit") \
            .where(F.col("accepted") != F.col("_before")).limit(1).count()
        _log.info("ordered load step %d: %s", steps, "stable" if changed == 0 else "changed")
        if changed == 0:
            break
        guess = nxt
    # The last step ran on the fixed point, so its violations and new rows are final.
    accepted_units = guess.where("accepted").select("unit").hint("merge")
    return LoadOutcome(
        accepted=guess,
        teams_added=keep(new["teams"].join(accepted_units, "unit", "left_semi").select("unit", "team_id", "team_name")),
        matches_added=keep(new["matches"].join(accepted_units, "unit", "left_semi").select("unit", *NEW_MATCH_COLUMNS)),
        stats_added=keep(new["stats"].join(accepted_units, "unit", "left_semi").select("unit", *NEW_STATS_COLUMNS)),
        violations=violations,
        steps=steps,
    )
