"""Streaming jobs run over the feed table as it stands: each starts a checkpointed stream
over the feed folder, processes everything available, stops, and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.session import work_path
from rookery.sources.tables import table_path
from rookery.streaming import feed as S


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table as a stream, be it one file or a folder of files with any names.

    The path is a pattern, as streams take a path without one to be a folder.
    """
    return S.feed_stream(spark, table_path(data_dir, "feed_record[s]"), file_glob="*")


def feed_game_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed games, one per offset with its earliest receipt."""
    root = work_path(spark, "feed_ingest")
    S.start_feed_ingest(_feed(spark, data_dir), f"{root}/games", f"{root}/checkpoint").awaitTermination()
    return S.feed_games_table(spark, f"{root}/games")


def feed_time_category_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_path(spark, "feed_time_category")
    S.start_time_category_totals(_feed(spark, data_dir), f"{root}/totals",
                                 f"{root}/checkpoint").awaitTermination()
    return S.time_category_report(spark, f"{root}/totals")


def feed_hourly_outcomes(spark: SparkSession, data_dir: str, lateness_hours: float = 2.0) -> DataFrame:
    root = work_path(spark, "feed_hourly")
    S.start_hourly_outcomes(_feed(spark, data_dir), f"{root}/windows", f"{root}/checkpoint",
                            lateness_hours).awaitTermination()
    return S.hourly_outcomes_table(spark, f"{root}/windows")
