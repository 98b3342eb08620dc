"""Approximate one-pass estimates and the win-probability model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import approx as A
from rookery.operators import feed as FD
from rookery.operators import models as M
from rookery.plans import common
from rookery.sources import tables


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_players(common.games(spark, data_dir))


def approx_white_elo_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_quantiles(common.enriched(spark, data_dir), "white_elo", "time_category")


def approx_top_openings(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    heavy = A.heavy_values(common.games(spark, data_dir), "opening", support)
    return heavy.withColumnRenamed("value", "opening").withColumnRenamed("est", "est_games")


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.lag_quantiles(FD.feed_games(tables.feed_records(spark, data_dir)))


def white_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.white_win_model(common.enriched(spark, data_dir))


def player_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.player_strength_fit(common.games(spark, data_dir))
