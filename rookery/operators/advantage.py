"""White's advantage with the players' strength taken out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import chess
from rookery.operators.reports import _with_tier
from rookery.session import written

#: Below this sum of squares a group has no spread to speak of.
LEAST_SPREAD = 0.000001


def _solve_bonus(gaps: np.ndarray, counts: np.ndarray, score: float) -> float | None:
    """Rating points that White must be given for the mean expected score to be ``score``."""
    if not 0 < score < 1:
        return None
    # If all games had the smallest or the largest gap, the bonus would be at one of these ends.
    alone = 400 * np.log10(score / (1 - score))
    low, high = gaps.min() + alone, gaps.max() + alone
    while True:
        bonus = (low + high) / 2
        if bonus in (low, high):
            return float(bonus)
        expected = 1 / (1 + 10.0 ** np.clip((gaps - bonus) / 400, -300, 300))
        low, high = (bonus, high) if (expected * counts).sum() / counts.sum() < score else (low, bonus)


def white_bonus(enriched: DataFrame, tiers: DataFrame) -> DataFrame:
    """How many rating points White's side is worth, per skill tier and time category.

    Games are first counted per rating gap, so each group has one row per gap, however many games it holds. Then
    the bonus is found for which the rating formula gives White's actual mean score. It is NULL if White won or lost all.
    """
    gap = F.col("black_elo").cast("long") - F.col("white_elo").cast("long")
    per_bracket = (enriched.filter("black_elo IS NOT NULL").groupBy("elo_bracket", "time_category", gap.alias("gap"))
                   .agg(F.count(F.lit(1)).alias("games"), F.sum(2 * F.col("white_win") + F.col("draw")).alias("half_points")))
    per_gap = _with_tier(per_bracket, tiers, "elo_bracket").groupBy("tier_label", "time_category", "gap").agg(
        F.sum("games").alias("games"), F.sum("half_points").alias("half_points"))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        games = int(group["games"].sum())
        score = int(group["half_points"].sum()) / (2 * games)
        bonus = _solve_bonus(group["gap"].to_numpy(float), group["games"].to_numpy(float), score)
        return pd.DataFrame({"tier_label": group["tier_label"].iloc[:1], "time_category": group["time_category"].iloc[:1],
                             "games": games, "white_score": score, "white_bonus": pd.Series([bonus], group.index[:1], dtype=object)})

    return per_gap.groupBy("tier_label", "time_category").applyInPandas(
        solve, "tier_label string, time_category string, games long, white_score double, white_bonus double")


def color_swapped_pairs(games: DataFrame) -> DataFrame:
    """White's edge among players who met with both colours, per time category.

    Each pair gives the mean of its two colour orders, so whoever is stronger cancels out. Ratings play no part.
    """
    met = (games.filter(chess.is_finished("result") & (F.col("white") != F.col("black")))
           .withColumn("time_category", chess.time_category(chess.base_seconds("time_control"))))
    orders = met.groupBy("time_category", "white", "black").agg(
        F.count(F.lit(1)).alias("games"), F.avg(chess.white_score("result")).alias("score"))
    pairs = orders.groupBy("time_category", F.least("white", "black"), F.greatest("white", "black")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("games").alias("games"), F.avg("score").alias("score"))
    return pairs.filter("orders = 2").groupBy("time_category").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("games").alias("games"), F.avg(F.col("score") - 0.5).alias("white_edge"))


def white_edge(enriched: DataFrame, tiers: DataFrame) -> DataFrame:
    """White's mean score above what the ratings predict, per skill tier and time category, with its standard error.

    Games of one player are not independent, so residuals are multiplied over all pairs of games that share a player. No
    pair of games is formed for that: the squared sums of each player's residuals hold every such pair once, or twice if
    both players are the same, and the squared sums of each pair of players take the surplus away.
    """
    group = ["tier_label", "time_category"]
    excess = F.col("white_win") + 0.5 * F.col("draw") - 1 / (1 + F.pow(F.lit(10.0), (F.col("black_elo") - F.col("white_elo")) / 400))
    met = (enriched.filter((F.col("white") != F.col("black")) & F.col("black_elo").isNotNull())
           .groupBy("elo_bracket", "time_category", F.least("white", "black").alias("one"), F.greatest("white", "black").alias("other"))
           .agg(F.count(F.lit(1)).alias("games"), F.sum(excess).alias("excess")))
    nobody = F.lit(None).cast("string")
    shared = F.explode(F.array(F.struct(F.col("one").alias("one"), nobody.alias("other")),
                               F.struct(F.col("other").alias("one"), nobody.alias("other")), F.struct("one", "other")))
    sums = written(_with_tier(met, tiers, "elo_bracket").select(*group, "games", "excess", shared.alias("shared"))
                   .groupBy(*group, "shared").agg(F.sum("games").alias("games"), F.sum("excess").alias("excess")), "player_residuals")
    pair = F.col("shared.other").isNotNull()
    edges = sums.filter(pair).groupBy(F.col("tier_label").alias("tier"), F.col("time_category").alias("pace")).agg(F.sum("games").alias("all_games"), (F.sum("excess") / F.sum("games")).alias("edge"))
    same = F.expr("tier_label <=> tier AND time_category <=> pace")
    square = F.pow(F.col("excess") - F.col("games") * F.col("edge"), F.lit(2.0))
    spread = F.sum(F.when(pair, -square).otherwise(square))
    return (sums.join(edges, same).groupBy(*group, "all_games", "edge").agg(spread.alias("spread"))
            .select(*group, F.col("all_games").alias("games"), "edge",
                    F.when(F.col("spread") >= LEAST_SPREAD, F.sqrt("spread") / F.col("all_games")).alias("standard_error")))
