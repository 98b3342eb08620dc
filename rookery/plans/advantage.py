"""Jobs that measure White's advantage apart from the players' strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import advantage as A
from rookery.operators import games as G
from rookery.plans import common, quality
from rookery.sources import tables


def white_bonus_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.white_bonus(common.enriched(spark, data_dir, only=["black_elo"]), tables.rating_tiers(spark, data_dir))


def color_swapped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts each game once, whatever number of times it was delivered."""
    return A.color_swapped_pairs(quality.deduplicated_games(spark, data_dir))


def white_edge_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether White's edge differs between tiers and paces by more than chance; counts each game once."""
    return A.white_edge(G.enrich(quality.deduplicated_games(spark, data_dir)), tables.rating_tiers(spark, data_dir))
