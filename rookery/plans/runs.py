"""The end-to-end report job, saved reports, and comparison of two runs."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.chess import pct
from rookery.operators import games as G
from rookery.operators import reports as R
from rookery.plans import common
from rookery.sources import tables


def four_reports(spark: SparkSession, enriched: DataFrame, tiers: DataFrame,
                 bracket_min: int = 1000, opening_min: int = 500, k: int = 3) -> dict[str, DataFrame]:
    """The four headline reports over one enriched games table."""
    brackets = R.outcomes_by_bracket(enriched, bracket_min)
    return {
        "elo_bracket_outcomes": brackets,
        "elo_bracket_tiers": R.label_tiers(brackets, tiers),
        "top_openings_by_time_category": R.top_openings(enriched, opening_min, k),
        "time_category_outcomes_sql": R.time_category_outcomes_sql(spark, enriched),
    }


# Columns of the enriched games that the four reports read; only these are kept.
REPORT_COLUMNS = ["elo_bracket", "time_category", "opening", "result", "white_win",
                  "black_win", "draw"]


def first_move_advantage_run(spark: SparkSession, data_dir: str, show: bool = False,
                             bracket_min: int = 1000, opening_min: int = 500,
                             k: int = 3) -> DataFrame:
    """Read all archives, parse them once, keep the enriched games (only the columns the
    reports read, in memory spilling to disk), print the four reports, release the games,
    and return each report's row count and time.

    The four reports are independent Spark jobs over the kept games and are submitted
    together from a small thread pool, so their stages share the cluster instead of
    running one after another. A lost executor's cached blocks are rebuilt from lineage.
    """
    started = time.perf_counter()
    enriched = (common.enriched(spark, data_dir, only=["opening"]).select(*REPORT_COLUMNS)
                .persist(StorageLevel.MEMORY_AND_DISK))
    tiers = tables.rating_tiers(spark, data_dir)
    try:
        analysed = enriched.count()
        parsed_at = time.perf_counter()
        named = four_reports(spark, enriched, tiers, bracket_min, opening_min, k)

        def run(item):
            name, report = item
            t0 = time.perf_counter()
            rows = report.collect()
            return name, rows, time.perf_counter() - t0

        with ThreadPoolExecutor(max_workers=len(named)) as pool:
            results = list(pool.map(run, named.items()))
    finally:
        enriched.unpersist()
    stats = [("parse", analysed, parsed_at - started)]
    for name, rows, seconds in results:
        if show:
            print(f"== {name} ({len(rows)} rows)")
            for r in rows:
                print("  ", tuple(r))
        stats.append((name, len(rows), seconds))
    stats.append(("total", analysed, time.perf_counter() - started))
    if show:
        print(f"analysed games: {analysed}; elapsed {stats[-1][2]:.2f} s")
    return spark.createDataFrame(stats, "report STRING, rows BIGINT, seconds DOUBLE")


def diff_reports(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows present on one side only, as ``side`` and the row as JSON; empty when equal.

    ``exceptAll`` keeps duplicate counts, so a row twice on one side and once on the other
    shows up once.
    """
    cols = left.columns
    right = right.select(*cols)
    as_json = F.to_json(F.struct(*cols))
    return (left.exceptAll(right).select(F.lit("left_only").alias("side"), as_json.alias("row"))
            .unionByName(right.exceptAll(left).select(F.lit("right_only").alias("side"),
                                                      as_json.alias("row"))))


def report_diff(spark: SparkSession, data_dir: str, bucket_bits: int = 4) -> DataFrame:
    """The bracket and time-category reports of two runs that split the archives
    differently (default scan buckets against tiny ones, so many games straddle buckets);
    lists every row that differs, per report."""
    lines = common.lines(spark, data_dir)
    a = G.enrich(G.parse_games(lines))
    b = G.enrich(G.games_from_tags(G.header_tags(lines, bucket_bits=bucket_bits)))
    pairs = {
        "bracket_time_category": (R.outcomes_by_bracket_and_time_category(a),
                                  R.outcomes_by_bracket_and_time_category(b)),
        "opening_stats": (R.opening_stats(a, 0), R.opening_stats(b, 0)),
    }
    out = None
    for name, (left, right) in pairs.items():
        d = diff_reports(left, right).select(F.lit(name).alias("report"), "side", "row")
        out = d if out is None else out.unionByName(d)
    return out


# Columns of the four reports as one table.
COMBINED_SCHEMA = ("report STRING, elo_bracket INT, tier_label STRING, time_category STRING, opening STRING, rank INT, "
                   "total_games BIGINT, white_wins BIGINT, black_wins BIGINT, draws BIGINT, white_win_pct DOUBLE, "
                   "black_win_pct DOUBLE, draw_pct DOUBLE")


def combined_reports(spark: SparkSession, data_dir: str, bracket_min: int = 1000, opening_min: int = 500,
                     k: int = 3) -> DataFrame:
    """The four headline reports over ``data_dir`` as one table; ``report`` says which one a row is from, and
    columns that it lacks are NULL."""
    made = four_reports(spark, common.enriched(spark, data_dir, only=["opening"]), tables.rating_tiers(spark, data_dir),
                        bracket_min, opening_min, k)
    names = {"elo_bracket_outcomes": "elo_bracket", "elo_bracket_tiers": "elo_tier",
             "top_openings_by_time_category": "opening", "time_category_outcomes_sql": "time_category"}
    wanted = [column.split(" ") for column in COMBINED_SCHEMA.split(", ")]
    out = None
    for key, report in made.items():
        report = report.withColumnRenamed("games_played", "total_games").withColumn("report", F.lit(names[key]))
        report = report.select([(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in wanted])
        out = report if out is None else out.unionByName(report)
    return out


def save_run(enriched: DataFrame, path: str) -> None:
    """Save a run's reports for later comparison: games and White's wins per rating bracket, time category and opening.

    Grouping columns that a report lacks are NULL, and no group is left out for being small.
    """
    openings = enriched.filter(F.col("opening").isNotNull())
    out = None
    for report, rows, keys in (("elo_bracket", enriched, ["elo_bracket"]), ("time_category", enriched, ["time_category"]),
                               ("opening", openings, ["time_category", "opening"])):
        groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"), F.sum("white_win").cast("long").alias("white_wins"))
        groups = groups.select(F.lit(report).alias("report"), *[
            (F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c)
            for c, kind in (("elo_bracket", "int"), ("time_category", "string"), ("opening", "string"))], "games", "white_wins")
        out = groups if out is None else out.unionByName(groups)
    out.write.mode("overwrite").parquet(path)


def compare_runs(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """Compare two runs saved by :func:`save_run` group by group, from the saved rows alone.

    ``status`` is ``same`` when games and White's win rate agree, ``changed`` when not, ``only_a`` or ``only_b`` when one run
    lacks the group.
    """
    keys = ["report", "elo_bracket", "time_category", "opening"]
    runs = {}
    for name, path in (("a", path_a), ("b", path_b)):
        runs[name] = spark.read.parquet(path).select(
            *keys, F.lit(name).alias("run"), "games", pct("white_wins", "games").alias("white_win_pct"))
    sides = [F.max(F.when(F.col("run") == name, F.col(column))).alias(f"{column}_{name}")
             for column in ("games", "white_win_pct") for name in runs]
    status = (F.when(F.col("games_b").isNull(), "only_a").when(F.col("games_a").isNull(), "only_b")
              .when(F.expr("games_a = games_b AND white_win_pct_a = white_win_pct_b"), "same").otherwise("changed"))
    return (runs["a"].unionByName(runs["b"]).groupBy(*keys).agg(*sides).withColumn("status", status)
            .select(*keys, "status", "games_a", "games_b", "white_win_pct_a", "white_win_pct_b"))
