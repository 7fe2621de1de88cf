"""Season ratings of college teams from their scoring margins.

A game's home margin is explained by the difference of both teams' ratings and, unless the site is neutral, the
season's home advantage. Ratings are the least-squares solution with a penalty of one game's weight on each
rating, which keeps teams with few games near 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATINGS = "season int, team string, rating double, home_advantage double, games bigint, mean_margin double"


def solve_ratings(home: np.ndarray, away: np.ndarray, at_home: np.ndarray, games: np.ndarray, margin: np.ndarray,
                  teams: int) -> tuple[np.ndarray, float]:
    """Ratings and home advantage from pairings with their number of games and summed home margin.

    Conjugate gradients need the pairings only, never a table of all teams by all teams.
    """
    def collected(values: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(home, values, teams) - np.bincount(away, values, teams), (at_home * values).sum())

    found = np.zeros(teams + 1)
    left = collected(margin)
    step, size = left.copy(), left @ left
    enough = size * 1e-26
    for _ in range(10 * (teams + 1)):
        if size <= enough:
            break
        moved = collected(games * (step[home] - step[away] + at_home * step[-1])) + np.append(step[:-1], 0.0)
        length = size / (step @ moved)
        found += length * step
        left -= length * moved
        size, before = left @ left, size
        step = left + size / before * step
    return found[:-1], float(found[-1])


def rate_season(pairings: pd.DataFrame) -> pd.DataFrame:
    """One row per team of a season (columns season, home, away, neutral, games, margin)."""
    sides, teams = pd.factorize(pd.concat([pairings["home"], pairings["away"]]), sort=True)
    home, away = np.split(sides, 2)
    games, margin = (pairings[c].to_numpy(dtype=float) for c in ("games", "margin"))
    at_home = 1.0 - pairings["neutral"].to_numpy(dtype=float)
    ratings, advantage = solve_ratings(home, away, at_home, games, margin, len(teams))
    played = np.bincount(sides, np.tile(games, 2), len(teams))
    made = np.bincount(home, margin, len(teams)) - np.bincount(away, margin, len(teams))
    return pd.DataFrame({"season": pairings["season"].iloc[0], "team": teams, "rating": ratings, "home_advantage": advantage,
                         "games": played.astype(np.int64), "mean_margin": made / played})


def team_ratings(games: DataFrame, names: DataFrame) -> DataFrame:
    """Rating, home advantage, number of games and mean margin of every team and season.

    ``names`` leads from raw_name to canonical_name. Games without a season, a score or two different named teams
    are left out; repeated games count each time. Games are summed by pairing first, so a season's task holds
    its pairings, however many games there are.
    """
    for side in ("HOME", "AWAY"):
        games = games.join(names.select(F.col("raw_name").alias(side), F.trim("canonical_name").alias(f"{side}_TEAM")), side)
    pairings = (games.withColumn("margin", F.col("HOMESCORE").cast("long") - F.col("AWAYSCORE"))
                .where("CATEGORY_SEASON is not null and margin is not null")
                .where("HOME_TEAM != '' and AWAY_TEAM != '' and HOME_TEAM != AWAY_TEAM")
                .groupBy(F.col("CATEGORY_SEASON").alias("season"), F.col("HOME_TEAM").alias("home"),
                         F.col("AWAY_TEAM").alias("away"),
                         F.coalesce("IS_NEUTRAL", F.lit(0)).cast("int").alias("neutral"))
                .agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin")))
    return pairings.groupBy("season").applyInPandas(rate_season, RATINGS)
