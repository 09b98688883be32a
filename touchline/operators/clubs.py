"""Clubs behind team ids: ids that ever carried the same name are one club, also by way of others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def named_teams(listings: DataFrame, teams: DataFrame) -> DataFrame:
    """``team_id`` and ``team_name`` of stored teams and of both sides of every listing, with the time of the naming.

    ``named_at`` orders the listings' names and is NULL for stored ones.
    Spaces around a name are dropped, and pairs without an id or a name left out.
    """
    def side(name: str, rank: int):
        at = F.struct("requested_at", "call_id", "position", F.lit(rank).alias("side"))
        return F.struct(F.col(f"{name}_team_id").alias("team_id"), F.col(f"{name}_team").alias("team_name"),
                        at.alias("named_at"))

    listed = listings.select(F.inline(F.array(side("home", 1), side("away", 0))))
    stored = teams.select("team_id", "team_name", F.lit(None).cast(listed.schema["named_at"].dataType).alias("named_at"))
    return listed.unionByName(stored).withColumn("team_name", F.trim("team_name")) \
        .where(F.col("team_id").isNotNull() & (F.col("team_name") != ""))


def club_registry(named: DataFrame, pin: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``team_id``, ``club_id``, ``club_name`` and ``names`` (how many the id carried), one row per id of ``named``.

    A club is known by its smallest id and by the name it was given last; by
    the stored name of that id if no listing names it (the first in order, if
    that id is stored under several).

    Every id starts as its own club. In each step all ids that share a name,
    and all names of an id, take the smallest club among them, and each club
    then moves on to where its own id has gone, so even long chains of
    renamings end after few steps. ``pin`` writes a frame and returns one
    reading it.
    """
    pairs = pin(named.groupBy("team_id", "team_name").agg(F.max("named_at").alias("named_at")))
    clubs = pairs.select("team_id", F.col("team_id").alias("club_id")).distinct()
    while True:
        by_name = pairs.join(clubs, "team_id").groupBy("team_name").agg(F.min("club_id").alias("club_id"))
        by_team = pairs.join(by_name, "team_name").groupBy("team_id").agg(F.min("club_id").alias("near"))
        further = clubs.select(F.col("team_id").alias("near"), F.col("club_id").alias("far"))
        moved = pin(by_team.join(further, "near").join(clubs, "team_id").select(
            "team_id", F.least("near", "far").alias("club_id"), (F.least("near", "far") < F.col("club_id")).alias("moved")))
        clubs = moved.select("team_id", "club_id")
        if moved.where("moved").isEmpty():
            break
    members = pairs.join(clubs, "team_id")
    own_name = F.when(F.col("team_id") == F.col("club_id"), F.col("team_name"))
    club_names = members.groupBy("club_id").agg(
        F.coalesce(F.max_by("team_name", "named_at"), F.min(own_name)).alias("club_name"))
    return members.groupBy("team_id", "club_id").agg(F.count(F.lit(1)).alias("names")).join(club_names, "club_id") \
        .select("team_id", "club_id", "club_name", "names")
