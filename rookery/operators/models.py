"""Models fitted with Spark ML on the enriched games."""

from __future__ import annotations

import math
import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import chess
from rookery.session import written

#: More pairs of players than this for each core are split into more parts.
PAIRS_PER_PART = 500_000


def held_out(site_col: str = "site"):
    """Games whose site ends with a digit are held out for scoring."""
    return F.coalesce(F.col(site_col).rlike(r"[0-9]$"), F.lit(False))


def white_win_model(enriched: DataFrame) -> DataFrame:
    """Logistic regression of White winning on both ratings, their gap and the time category.

    Trains on games whose site does not end with a digit and returns, for each held-out
    game, ``p_white_win``.
    """
    games = (enriched.filter(F.col("black_elo").isNotNull())
             .select("archive_id", "first_line_no", "site", "time_category",
                     (F.col("white_elo") / 400.0).alias("w"),
                     (F.col("black_elo") / 400.0).alias("b"),
                     ((F.col("white_elo") - F.col("black_elo")) / 400.0).alias("gap"),
                     F.col("white_win").cast("double").alias("label")))
    train = games.filter(~held_out())
    test = games.filter(held_out())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="time_category", outputCol="_tc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_tc"], outputCols=["_tc_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["w", "b", "gap", "_tc_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("archive_id", "first_line_no",
                         vector_to_array("probability")[1].alias("p_white_win"))


def player_strength_fit(games: DataFrame, max_rounds: int | None = None, tol: float = 1e-6,
                        prior_games: float = 1.0) -> DataFrame:
    """One strength per player plus a common White bonus, fitted to all finished results.

    Model (Bradley-Terry with a first-move term): White scores against Black with odds
    ``bonus * g_white / g_black``; a draw counts as half a win for each side. Fitted by
    minorise-maximise rounds. In each, every player's strength goes to the players met, and a
    grouped sum per player follows. Pairs stay where they are, and strengths move between
    executors only, never through the driver. Every player also meets a neutral reference of
    strength 1 in ``prior_games`` virtual drawn games, which keeps strengths finite for
    players who never win or never lose. Strengths are logs, centred on 0; ``white_bonus``
    is the log of the common White odds factor, free of rating gaps.

    Rounds go on until none moves a strength or the bonus by ``tol``; a fit that ``max_rounds``
    ends earlier gives a warning. After two rounds the strengths are carried on along their
    path (squared extrapolation), which saves most rounds. Where White has all points or
    none, no finite bonus fits, and it stays 0.
    """
    finished = games.filter(chess.is_finished("result") & F.col("white").isNotNull()
                            & F.col("black").isNotNull() & (F.col("white") != F.col("black")))
    pairs = written(finished.groupBy("white", "black")
                    .agg(F.count(F.lit(1)).cast("double").alias("n"),
                         F.sum(chess.white_score("result")).alias("wp")), "strength_pairs")
    sides = F.array(F.struct(F.col("white").alias("player"), chess.white_score("result").alias("pts"),
                             F.col("white_elo").alias("elo")),
                    F.struct(F.col("black").alias("player"), (1 - chess.white_score("result")).alias("pts"),
                             F.col("black_elo").alias("elo")))
    # Numbers stand for the players' names in all rounds.
    players = written(finished.select(F.explode(sides).alias("s")).select("s.*").groupBy("player")
                      .agg(F.sum("pts").alias("pts"), F.count(F.lit(1)).alias("games"), F.avg("elo").alias("elo"))
                      .withColumn("id", F.monotonically_increasing_id()), "strength_players")
    white_points, all_points, n_pairs = pairs.agg(F.sum("wp"), F.sum("n"), F.count(F.lit(1))).first()
    has_bonus = 0 < (white_points or 0.0) < (all_points or 0.0)
    # Pair counts and strengths are far smaller than the games: spread them over the
    # cluster's cores, in more parts only where these would grow large.
    parts = max(games.sparkSession.sparkContext.defaultParallelism, n_pairs // PAIRS_PER_PART)
    meetings = _meetings(pairs, players).repartition(parts, "other").persist()
    # Start from the players' mean ratings: the rating scale is already a logistic strength
    # (odds of 10 per 400 points), which saves most of the rounds.
    centre_elo = players.agg(F.avg("elo")).first()[0] or 0.0
    start = (F.col("elo") - F.lit(centre_elo)) * (math.log(10.0) / 400.0)
    state = players.select("id", "pts", F.coalesce(start, F.lit(0.0)).alias("x"), F.lit(0.0).alias("last"))
    fitted, fitted_bonus, settled = state, 0.0, not all_points
    bonus, bonus_last, best, rounds = 0.0, None, math.inf, 0
    while not settled and (max_rounds is None or rounds < max_rounds):
        rounds += 1
        sums = _expected(meetings, state, parts, math.exp(bonus))
        g_new = (F.col("pts") + 0.5 * prior_games) / (F.col("t") + prior_games / (F.exp("x") + 1.0))
        moved = written(sums.select("id", "pts", "x", "last", "home", (F.log(g_new) - F.col("x")).alias("move")),
                        "strength_round")
        centre, low, high, home = moved.agg(F.avg(F.col("x") + F.col("move")), F.min("move"), F.max("move"),
                                            F.sum("home")).first()
        # Centred moves: the reference player pulls all strengths one way in every round.
        step, last = F.col("move") - F.lit(centre), F.col("last")
        bonus_step = math.log(white_points / home) - bonus if has_bonus else 0.0
        shift = max(high - centre, centre - low, abs(bonus_step))
        fitted = moved.select("id", "pts", (F.col("x") + step).alias("x"), step.alias("last"))
        fitted_bonus = bonus + bonus_step
        settled = shift < tol
        if bonus_last is None or shift >= best:  # plain rounds make up for a carry that went too far
            state, bonus, bonus_last = fitted, fitted_bonus, bonus_step
        elif not settled:
            best = shift
            way, bend = moved.agg(F.sum(last * last), F.sum((step - last) * (step - last))).first()
            way, bend = way + bonus_last ** 2, bend + (bonus_step - bonus_last) ** 2
            far = max(1.0, math.sqrt(way / bend)) if bend else 1.0
            state = moved.select("id", "pts", (F.col("x") + (2 * far - 1) * last + far * far * (step - last)).alias("x"),
                                 F.lit(0.0).alias("last"))
            bonus += (2 * far - 1) * bonus_last + far * far * (bonus_step - bonus_last)
            bonus_last = None
    meetings.unpersist()
    if not settled:
        warnings.warn(f"player strengths have not settled after {rounds} rounds", stacklevel=2)
    return (players.join(fitted.select("id", "x").hint("merge"), "id")
            .select("player", "games", F.col("x").alias("strength"), F.lit(fitted_bonus).alias("white_bonus")))


def _meetings(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """``player, other, n, at_home``: both sides of every pair, with the players' numbers."""
    white = players.select(F.col("player").alias("white"), F.col("id").alias("w")).hint("merge")
    black = players.select(F.col("player").alias("black"), F.col("id").alias("b")).hint("merge")
    both = F.array(F.struct(F.col("w").alias("player"), F.col("b").alias("other"), "n", F.lit(True).alias("at_home")),
                   F.struct(F.col("b").alias("player"), F.col("w").alias("other"), "n", F.lit(False).alias("at_home")))
    return pairs.join(white, "white").join(black, "black").select(F.explode(both).alias("s")).select("s.*")


def _expected(meetings: DataFrame, state: DataFrame, parts: int, theta: float) -> DataFrame:
    """``state`` with each player's sum ``t``, by which points are divided, and ``home``, the same for the bonus.

    ``meetings`` are in ``parts`` partitions by ``other`` and stay there. The hints keep Spark from
    collecting the strengths on the driver to broadcast them.
    """
    others = (state.select(F.col("id").alias("other"), F.exp("x").alias("g_other"))
              .repartition(parts, "other").hint("shuffle_hash"))
    met = meetings.join(others, "other").select(F.col("player").alias("id"), "n", "at_home", "g_other")
    own, other, theta = F.exp("x"), F.col("g_other"), F.lit(theta)
    share = F.when(F.col("at_home"), F.col("n") / (theta * own + other)).otherwise(F.col("n") / (theta * other + own))
    return (met.join(state.hint("shuffle_hash"), "id").groupBy("id", "pts", "x", "last")
            .agg(F.sum(F.when(F.col("at_home"), theta * share).otherwise(share)).alias("t"),
                 F.sum(F.when(F.col("at_home"), own * share).otherwise(0.0)).alias("home")))
