"""Structured Streaming jobs over the live game feed.

The feed arrives as Parquet files of delivery records in a folder. Every job reads it with
an explicit schema, keeps its progress in a checkpoint (so a restart resumes with no
duplicate and no lost row), and can run continuously or, with ``available_now``, over what
has landed so far and then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookery.functions import chess
from rookery.operators import feed as FD
from rookery.sources.tables import FEED_RECORDS_SCHEMA

FEED_FILE_GLOB = "feed_records*.parquet"


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = FEED_FILE_GLOB,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed records as a stream: new files matching ``file_glob`` in ``source_dir``."""
    reader = spark.readStream.schema(FEED_RECORDS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# --- typed feed games -------------------------------------------------------------------

def start_feed_ingest(stream: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse every delivery into typed game columns and append it to ``out_path``.

    Parsing is per record, so the stream holds no state; the file sink's commit log makes
    each delivery land exactly once across restarts. Offsets repeat in the feed, and the
    earliest delivery of each is chosen when the table is read (:func:`feed_games_table`),
    so delivery order and batch sizes never change the result.
    """
    parsed = FD.parse_feed(stream)
    writer = parsed.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def feed_games_table(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per feed offset, from its earliest delivery in the ingested table."""
    deliveries = spark.read.parquet(out_path)
    payload = [c for c in FD.FEED_GAME_COLUMNS if c not in ("feed_offset", "received_at")]
    firsts = deliveries.groupBy("feed_offset").agg(
        F.min_by(F.struct("received_at", *payload), "received_at").alias("_f"))
    return firsts.select("feed_offset", *[F.col("_f." + c).alias(c)
                                          for c in ["received_at", *payload]])


# --- running time-category totals -------------------------------------------------------

def start_time_category_totals(stream: DataFrame, out_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running game, White-win and draw counts per time category over complete, rated,
    finished feed games. Offsets are deduplicated in the stream's state, so replays and
    copies never count twice; totals live in the checkpointed state store, and each batch
    rewrites the (small) totals table."""
    games = (FD.parse_feed(stream)
             .filter(F.col("complete") & F.col("white_elo").isNotNull()
                     & chess.is_finished("result"))
             .withColumn("time_category", chess.time_category(chess.base_seconds("time_control")))
             .select("feed_offset", "time_category", "result")
             .dropDuplicates(["feed_offset"]))
    totals = games.groupBy("time_category").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.sum(chess.outcome_flag("result", chess.WHITE_WIN)).cast("long").alias("white_wins"),
        F.sum(chess.outcome_flag("result", chess.DRAW)).cast("long").alias("draws"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def time_category_report(spark: SparkSession, out_path: str) -> DataFrame:
    """Exact decimal percentages from the running totals."""
    totals = spark.read.parquet(out_path)
    return totals.select(
        "time_category", "total_games",
        F.expr("ROUND(100.0 * white_wins / total_games, 2)").alias("white_win_pct"),
        F.expr("ROUND(100.0 * draws / total_games, 2)").alias("draw_pct"))


# --- hourly outcomes with a lateness cut-off ----------------------------------------------

def start_hourly_outcomes(stream: DataFrame, out_path: str, checkpoint: str,
                          lateness_hours: float = 2.0, available_now: bool = True) -> StreamingQuery:
    """Outcome counts per hour of play, leaving out games received more than
    ``lateness_hours`` after their hour ended.

    The cut-off is a rule on each record (receipt against its own window's end). Accepted games
    are kept by day of play, so counts don't depend on the order of delivery or on batches. A window
    closes once receipt times pass its end plus the lateness. Each batch recounts and emits only
    the windows that it closes, and closed ones that it changes. Everything a batch writes lies
    under its id, so a replayed batch rewrites it.
    """
    spark = stream.sparkSession
    delay = F.expr(f"INTERVAL {int(3600 + lateness_hours * 3600)} SECONDS")

    def latest_receipt(batch_id: int):
        clock = spark.read.schema("latest TIMESTAMP, batch BIGINT").parquet(f"{out_path}/clock")
        return clock.filter(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted = (FD.parse_feed(batch)
                    .filter(chess.is_finished("result"))
                    .withColumn("played_at", FD.played_at())
                    .filter(F.col("played_at").isNotNull())
                    .withColumn("window_start", FD.hour_start("played_at"))
                    .filter(F.col("received_at") <= F.col("window_start") + delay)
                    .select("feed_offset", "window_start", "result", F.to_date("window_start").alias("day")))
        accepted.write.mode("overwrite").partitionBy("day").parquet(f"{out_path}/games/batch={batch_id}")
        (batch.agg(F.max("received_at").alias("latest")).write.mode("overwrite")
         .parquet(f"{out_path}/clock/batch={batch_id}"))
        before, now = latest_receipt(batch_id), latest_receipt(batch_id + 1)
        games = _hourly_games(spark, out_path)
        touched = games.filter(F.col("batch") == batch_id).select("window_start").distinct()
        if before is not None:
            closing = games.filter(F.col("window_start") + delay >= F.lit(before)).select("window_start").distinct()
            touched = touched.union(closing).distinct()
        closed = games.filter(F.col("window_start") + delay < F.lit(now))
        counts = _hourly_counts(closed.join(touched, "window_start", "left_semi"))
        counts.write.mode("overwrite").parquet(f"{out_path}/windows/batch={batch_id}")

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def _hourly_games(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema("feed_offset BIGINT, window_start TIMESTAMP, result STRING, batch BIGINT, day DATE").parquet(
        f"{out_path}/games")


def _hourly_counts(games: DataFrame) -> DataFrame:
    """Counts each offset once, however often it was delivered."""
    return games.dropDuplicates(["feed_offset"]).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(chess.outcome_flag("result", chess.WHITE_WIN)).cast("long").alias("white_wins"),
        F.sum(chess.outcome_flag("result", chess.BLACK_WIN)).cast("long").alias("black_wins"),
        F.sum(chess.outcome_flag("result", chess.DRAW)).cast("long").alias("draws"))


def hourly_outcomes_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest emitted counts of each window. The end of the feed closes the windows that are
    still open."""
    emitted = spark.read.schema("window_start TIMESTAMP, games BIGINT, white_wins BIGINT, black_wins BIGINT, "
                                "draws BIGINT, batch BIGINT").parquet(f"{out_path}/windows")
    latest = emitted.groupBy("window_start").agg(
        F.max_by(F.struct("games", "white_wins", "black_wins", "draws"), "batch").alias("_l"))
    still_open = _hourly_games(spark, out_path).join(latest, "window_start", "left_anti")
    return latest.select("window_start", "_l.*").unionByName(_hourly_counts(still_open))
