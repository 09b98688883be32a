"""Ratings of attack and defence from all results, and what they promise for the fixtures to come."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators.seasons import DRAW_POINTS, WIN_POINTS

PRIOR_GOALS = 5.0  # goals at average strength that every team starts with; draws teams of few matches towards 1
PRECISION = 1e-5  # largest relative change of a rating at which the search stops
STEPS = 3  # per job; each works out defences, then attacks
TO_PLAY = ("NS", "TBD", "PST")


def scored_games(newest: DataFrame) -> DataFrame:
    """Finished games between two known teams, from the newest listing of each fixture."""
    return newest.where((F.col("status") == schema.FINISHED) & F.col("home_goals").isNotNull()
                        & F.col("away_goals").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))


def goal_means(games: DataFrame) -> tuple[float, float] | None:
    """Mean goals of home and of away sides; None without games."""
    home, away = games.agg(F.avg("home_goals"), F.avg("away_goals")).first()
    return None if home is None else (float(home), float(away))


def team_strength(games: DataFrame, means: tuple[float, float], pin: Callable[[DataFrame], DataFrame],
                  prior: float = PRIOR_GOALS) -> DataFrame:
    """``team_id``, ``matches``, ``attack`` and ``defence`` that explain each other over all games.

    A team's attack is its goals over those that average attackers would have
    scored against the same defences, and the other way round; ``prior`` goals
    are added to both. Starting from equal teams, attacks and defences are
    worked out from each other until no rating moves. Games are summed by pair
    of teams first, so a step costs the number of pairings. All joins shuffle
    by team: with so many of them, even small broadcasts would add up.
    """
    home, away = means

    def side(own: str, other: str, scores: float, concedes: float) -> Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent"),
                        F.col(f"{own}_goals").alias("scored"), F.col(f"{other}_goals").alias("conceded"),
                        F.lit(scores).alias("s"), F.lit(concedes).alias("c"))

    pairs = pin(games.select(F.inline(F.array(side("home", "away", home, away), side("away", "home", away, home))))
                .groupBy("team_id", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"),
                                                    F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded")))
    totals = pin(pairs.groupBy("team_id").agg(F.sum("n").alias("matches"), F.sum("scored").alias("scored"),
                                              F.sum("conceded").alias("conceded")))

    def rated(by: DataFrame, against: str, weight: str, goals: str, name: str) -> DataFrame:
        """Ratings ``name`` of all teams, given the opponents' ratings ``against``."""
        faced = pairs.join(by.select(F.col("team_id").alias("opponent"), F.col(against).alias("_rating")).hint("shuffle_hash"), "opponent") \
            .groupBy("team_id").agg(F.sum(F.col(weight) * F.col("_rating")).alias("_expected"))
        return totals.join(faced.hint("shuffle_hash"), "team_id").select(
            "team_id", ((F.col(goals) + prior) / (F.col("_expected") + prior)).alias(name))

    ratings = totals.select("team_id", F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence"))
    moved, scale = 1.0, 1.0
    while moved > PRECISION:
        # Raising all attacks and lowering all defences changes little else, so the steps alone would be slow to
        # settle it. In the solution their sums are equal.
        attack = rated(ratings.withColumn("defence", F.col("defence") * scale), "defence", "s", "scored", "attack")
        for _ in range(STEPS):
            defence = rated(attack, "attack", "c", "conceded", "defence")
            attack = rated(defence, "defence", "s", "scored", "attack")
        after = pin(attack.join(defence.hint("shuffle_hash"), "team_id"))
        change = F.max(F.greatest(*[F.abs(F.col(c) / F.col(f"_{c}") - 1) for c in ("attack", "defence")]))
        before = ratings.select("team_id", *[F.col(c).alias(f"_{c}") for c in ("attack", "defence")])
        found = after.join(before.hint("shuffle_hash"), "team_id").agg(change, F.sum("attack"), F.sum("defence")).first()
        moved, scale = (found[0], (found[1] / found[2]) ** 0.5) if found[0] is not None else (0.0, 1.0)
        ratings = after
    return totals.select("team_id", "matches").join(ratings.hint("shuffle_hash"), "team_id")


def outcome_chances(home_mean: Column, away_mean: Column) -> Column:
    """Chances of a home win, a draw and an away win if both sides' goals are independent Poisson numbers."""
    goals = F.sequence(F.lit(1), (F.ceil(home_mean + away_mean) * 4 + 30).cast("int"))
    zero = F.lit(0.0)
    start = F.struct(F.exp(-home_mean).alias("h"), F.exp(-away_mean).alias("a"), F.exp(-away_mean).alias("a_so_far"),
                     zero.alias("win"), F.exp(-home_mean - away_mean).alias("draw"))

    def add(acc: Column, k: Column) -> Column:
        h, a = acc["h"] * home_mean / k, acc["a"] * away_mean / k
        return F.struct(h.alias("h"), a.alias("a"), (acc["a_so_far"] + a).alias("a_so_far"),
                        (acc["win"] + h * acc["a_so_far"]).alias("win"), (acc["draw"] + h * a).alias("draw"))

    return F.aggregate(goals, start, add, lambda acc: F.struct(
        acc["win"].alias("win"), acc["draw"].alias("draw"), (1 - acc["win"] - acc["draw"]).alias("loss")))


def open_fixture_chances(newest: DataFrame, ratings: DataFrame, means: tuple[float, float]) -> DataFrame:
    """Every fixture still to play with its chances of ``win``, ``draw`` and ``loss`` for the home side.

    ``newest`` carries ``league_id`` and ``season``. A team without a rating counts as average.
    """
    fixtures = newest.where(F.col("status").isin(*TO_PLAY)
                            & F.coalesce(F.col("home_team_id") != F.col("away_team_id"), F.lit(True)))
    for side in ("home", "away"):
        own = ratings.select(F.col("team_id").alias(f"{side}_team_id"), F.col("attack").alias(f"{side}_attack"),
                             F.col("defence").alias(f"{side}_defence"))
        fixtures = fixtures.join(own.hint("shuffle_hash"), f"{side}_team_id", "left").fillna(1.0, [f"{side}_attack", f"{side}_defence"])
    return fixtures.withColumn("home_mean", means[0] * F.col("home_attack") * F.col("away_defence")) \
        .withColumn("away_mean", means[1] * F.col("away_attack") * F.col("home_defence")) \
        .select("fixture_id", "league_id", "season", "home_team_id", "away_team_id",
                outcome_chances(F.col("home_mean"), F.col("away_mean")).alias("p")) \
        .select("fixture_id", "league_id", "season", "home_team_id", "away_team_id", "p.*")


def season_forecast(chances: DataFrame, standings: DataFrame, team_names: DataFrame) -> DataFrame:
    """Final points to expect of each team, in the leagues and seasons with fixtures still to play."""
    def side(own: str, wins: str) -> Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"),
                        (WIN_POINTS * F.col(wins) + DRAW_POINTS * F.col("draw")).alias("gain"))

    ahead = chances.select("league_id", "season", F.inline(F.array(side("home", "win"), side("away", "loss")))) \
        .where(F.col("team_id").isNotNull()).groupBy("league_id", "season", "team_id") \
        .agg(F.count(F.lit(1)).alias("to_play"), F.sum("gain").alias("gain"))
    unfinished = chances.select("league_id", "season").distinct()
    key = ["league_id", "season", "team_id"]
    points = standings.join(unfinished, ["league_id", "season"], "left_semi").select(*key, "points")
    return points.join(ahead, key, "full").fillna(0, ["points", "to_play", "gain"]).join(team_names, "team_id", "left") \
        .select("league_id", "season", "team_id", "team_name", "points", "to_play",
                (F.col("points") + F.col("gain")).alias("expected_points"))
