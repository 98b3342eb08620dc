"""Studies of half-moves: openings as they were played, time trouble and blunders.

Every operator takes enriched games with the column ``moves`` (see :func:`rookery.functions.moves.with_half_moves`). A game's moves stay
in its row until they are counted, so no step joins moves to games.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.moves import plain_move
from rookery.operators.games import GAME_KEY
from rookery.session import written

#: Evaluations compare as decimal numbers of this type.
PAWNS = "decimal(20,6)"


def white_score():
    return (F.avg(F.col("white_win") + F.col("draw") * 0.5)).alias("white_score")


def game_moves(games: DataFrame) -> DataFrame:
    """One row per half-move; White's have odd ``ply``."""
    return (games.select(*GAME_KEY, F.posexplode("moves").alias("_at", "_move"))
            .select(*GAME_KEY, (F.col("_at") + 1).alias("ply"), "_move.*"))


def opening_explorer(games: DataFrame, depth: int = 6) -> DataFrame:
    """White's results after every sequence of up to ``depth`` first half-moves.

    A sequence is counted where its games lie before it is sent, so popular openings don't gather in one task.
    """
    first = F.transform(F.slice("moves", 1, depth), lambda m: plain_move(m["move"]))
    lengths = F.filter(F.sequence(F.lit(1), F.lit(depth)), lambda n: n <= F.size("_first"))
    sequences = F.transform(lengths, lambda n: F.struct(F.array_join(F.slice("_first", F.lit(1), n), " ").alias("sequence"), n.alias("ply")))
    played = games.withColumn("_first", first).select(F.explode(sequences).alias("_s"), "white_win", "black_win", "draw")
    return played.groupBy("_s.sequence", "_s.ply").agg(
        F.count(F.lit(1)).alias("games"), F.sum("white_win").cast("long").alias("white_wins"),
        F.sum("black_win").cast("long").alias("black_wins"), F.sum("draw").cast("long").alias("draws"), white_score())


def time_trouble(games: DataFrame, share: float = 0.1) -> DataFrame:
    """White's score by which sides ran short of time: whose clock fell below ``share`` of the base time.

    Games without a base time or without a clock reading for each side are left out.
    """
    def lowest(side: int):
        own = F.filter("moves", lambda m, i: i % 2 == side)
        return F.array_min(F.transform(own, lambda m: m["clock_seconds"]))

    limit = F.col("base_seconds") * F.lit(Decimal(str(share)))
    return (games.filter("base_seconds > 0").withColumn("_white", lowest(0)).withColumn("_black", lowest(1))
            .filter("_white IS NOT NULL AND _black IS NOT NULL")
            .groupBy("time_category", (F.col("_white") < limit).alias("white_short"), (F.col("_black") < limit).alias("black_short"))
            .agg(F.count(F.lit(1)).alias("games"), white_score()))


def blunders_by_clock(games: DataFrame, threshold: float = 2.0) -> DataFrame:
    """How often each side loses ``threshold`` pawns or more in one half-move, by tenths of the base time left on its clock.

    A half-move counts if its clock, its evaluation and that of the half-move before are known.
    """
    judged = F.transform("moves", lambda m, i: F.struct(
        i.alias("i"), m["clock_seconds"].alias("clock"), m["eval"].cast(PAWNS).alias("after"),
        F.get("moves", i - 1)["eval"].cast(PAWNS).alias("before")))
    moves = (games.filter("base_seconds > 0").select("time_category", "base_seconds", F.explode(judged).alias("m"))
             .filter("m.clock IS NOT NULL AND m.after IS NOT NULL AND m.before IS NOT NULL"))
    white = F.col("m.i") % 2 == 0
    loss = F.when(white, F.col("m.before") - F.col("m.after")).otherwise(F.col("m.after") - F.col("m.before"))
    tenth = F.expr("int(least(10L * m.clock div base_seconds, 10))")
    return (moves.groupBy("time_category", F.when(white, "white").otherwise("black").alias("side"), tenth.alias("clock_tenth"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_if(loss >= F.lit(Decimal(str(threshold)))).alias("blunders"))
            .withColumn("blunder_rate", F.col("blunders") / F.col("moves")))


def opening_novelties(games: DataFrame, first_depth: int = 8) -> DataFrame:
    """Where each game leaves known play: its first half-move after which no earlier game had gone the same way.

    ``followers`` counts the later games that went the same way up to there. Games without a date, a time or a move are left
    out. Most games leave known play early, so their beginnings are compared up to ``first_depth`` half-moves, then up to twice
    as many, and so on. Games go on to the next depth only while one that went the same way so far has not left known play.

    Every beginning of a game is known by a 128-bit hash. It is first reduced to the time when it was first played; only
    games of that time are then matched with it, so popular beginnings don't gather in one task.
    """
    def way(n):
        return F.unhex(F.md5(F.array_join(F.slice("moves", F.lit(1), n), " "))).alias("way")

    moves = F.transform("moves", lambda m: plain_move(m["move"]))
    played = written(games.filter("utc_date IS NOT NULL AND utc_time IS NOT NULL AND size(moves) > 0")
                     .select(*GAME_KEY, F.struct("utc_date", "utc_time").alias("at"), moves.alias("moves")), "dated_games")
    compared, done, depth, left = played, 0, first_depth, None
    while left is None or not compared.isEmpty():
        plies = F.sequence(F.lit(done + 1), F.least(F.size("moves"), F.lit(depth)))
        beginnings = F.transform(plies, lambda n: F.struct(n.alias("ply"), way(n)))
        ways = compared.select(*GAME_KEY, "at", F.explode(beginnings).alias("_b")).select(*GAME_KEY, "at", "_b.*")
        first = (ways.groupBy("way", "ply", "at").agg(F.count(F.lit(1)).alias("games"))
                 .groupBy("way", "ply").agg(F.min(F.struct("at", "games")).alias("first"), F.sum("games").alias("games"))
                 .select("way", "ply", "first.at", (F.col("games") - F.col("first.games")).alias("followers")))
        new = written(ways.join(first, ["way", "ply", "at"]).groupBy(*GAME_KEY)
                      .agg(F.min(F.struct("ply", "followers")).alias("new")), "novelties")
        left = new if left is None else left.unionByName(new)
        longer = compared.filter(F.size("moves") > depth).withColumn("way", way(F.lit(depth)))
        known = longer.select(*GAME_KEY, "way").join(left, GAME_KEY, "left_anti").select("way").distinct()
        compared = written(longer.join(known, "way", "left_semi").drop("way"), "compared_games")
        done, depth = depth, 2 * depth
    new = left.groupBy(*GAME_KEY).agg(F.min("new").alias("new"))
    return played.join(new, GAME_KEY, "left").select(
        *GAME_KEY, F.col("new.ply").alias("novelty_ply"), F.get("moves", F.col("new.ply") - 1).alias("novelty_move"), "new.followers")
