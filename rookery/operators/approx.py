"""One-pass, bounded-memory estimates: distinct players, rating quantiles, heavy openings."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import chess
from rookery.session import written

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def with_time_category(games: DataFrame) -> DataFrame:
    return games.withColumn("time_category",
                            chess.time_category(chess.base_seconds("time_control")))


def approx_distinct_players(games: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct White or Black names per time category from mergeable HLL sketches
    (about 0.8% relative error at the default size), with the exact record count."""
    g = with_time_category(games)
    per_game = g.groupBy("time_category").agg(F.count(F.lit(1)).alias("games"))
    names = (g.select("time_category", F.explode(F.array("white", "black")).alias("player"))
             .filter(F.col("player").isNotNull()))
    sketches = names.groupBy("time_category").agg(
        F.hll_sketch_agg("player", lg_config_k).alias("_s"))
    est = sketches.select("time_category", F.hll_sketch_estimate("_s").cast("double").alias("players"))
    return per_game.join(est, "time_category", "left").select(
        "time_category", "games", F.coalesce("players", F.lit(0.0)).alias("players"))


def approx_quantiles(df: DataFrame, value: str, group: str, probs=QUANTILES,
                     names=("q01", "q25", "q50", "q75", "q99"), accuracy: int = 10_000,
                     count_name: str = "games") -> DataFrame:
    """Approximate percentiles per group (rank error at most n / accuracy), exact counts."""
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name),
                                F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _summaries(capacity: int):
    """Per partition: a Misra-Gries summary of the values (at most ``capacity`` counters),
    built batch by batch, plus the partition's count as a row with a NULL value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch.column(0).to_pandas()
            values = values[values.notna()]
            total += len(values)
            counts = counts.add(values.value_counts(), fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"value": list(counts.index) + [None],
                            "est": list(counts.astype("int64").values) + [total]})
        yield pa.RecordBatch.from_pandas(out, schema=pa.schema([("value", pa.string()),
                                                                ("est", pa.int64())]),
                                         preserve_index=False)
    return run


def heavy_values(df: DataFrame, value: str, support: float = 0.01,
                 error: float = 0.001) -> DataFrame:
    """Values occurring in at least ``support`` of the non-NULL rows, with estimated counts.

    Each task keeps at most ``1 / error`` counters (Misra-Gries), so memory stays bounded
    whatever the number of distinct values; summed summaries undercount by at most
    ``error * N``. Every value with a true share of ``support`` or more is listed, and none
    below ``support - 2 * error``.
    """
    capacity = int(round(1.0 / error))
    summary = df.select(F.col(value).cast("string")).mapInArrow(
        _summaries(capacity), "value string, est long")
    # The merged summaries (at most capacity rows per task) are written once, so the total
    # and the listing read them instead of summarising the input twice.
    merged = written(summary.groupBy("value").agg(F.sum("est").alias("est")), "heavy_values")
    total = merged.filter(F.col("value").isNull()).select(F.sum("est")).scalar()
    listed = merged.filter(F.col("value").isNotNull()
                           & (F.col("est") >= (support - error) * total))
    return listed.select(F.col("value"), F.col("est").cast("double"))
