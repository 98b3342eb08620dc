"""Batch jobs over the live-feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import feed as FD
from rookery.plans import common
from rookery.session import work_path
from rookery.sources import tables


def feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_dedup(tables.feed_records(spark, data_dir))


def feed_late_records(spark: SparkSession, data_dir: str, max_delay_hours: float = 6.0) -> DataFrame:
    return FD.late_records(FD.feed_games(tables.feed_records(spark, data_dir)), max_delay_hours)


def feed_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Set aside unusable feed records with their reason, and return them.

    ``path`` gets two tables: ``quarantine``, and ``passed`` with all valid records, for the jobs that follow.
    """
    valid, rejected = FD.feed_quarantine(tables.feed_records(spark, data_dir))
    out = path or work_path(spark, "checked_feed")
    valid.write.mode("overwrite").parquet(f"{out}/passed")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def feed_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.reconcile_feed_archive(common.games(spark, data_dir),
                                     FD.feed_games(tables.feed_records(spark, data_dir)))


UPSERT_TABLE_SCHEMA = (
    "site STRING, source STRING, arrived_at TIMESTAMP, white STRING, black STRING, "
    "result STRING, white_elo INT, black_elo INT, time_control STRING, opening STRING, "
    "utc_date STRING, utc_time STRING, _src_rank INT, archive_id BIGINT, first_line_no BIGINT")
UPSERT_TABLE_COLUMNS = [c.split(" ")[0] for c in UPSERT_TABLE_SCHEMA.split(", ")]


def upsert_games(spark: SparkSession, table_path: str | None, arrivals: DataFrame,
                 out_path: str) -> DataFrame:
    """Merge ``arrivals`` into the games table at ``table_path`` (if any), writing the new
    version to ``out_path`` and returning it. The winner per site is a pure function of all
    arrivals seen, so repeating a merge leaves the table as it was."""
    incoming = arrivals.select(*UPSERT_TABLE_COLUMNS)
    if table_path:
        current = spark.read.schema(UPSERT_TABLE_SCHEMA).parquet(table_path)
        incoming = current.unionByName(incoming)
    FD.latest_by_site(incoming).select(*UPSERT_TABLE_COLUMNS).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(UPSERT_TABLE_SCHEMA).parquet(out_path)


def feed_games_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive games and complete feed games merged by site, the latest arrival winning:
    archive games go in first, then the feed, as two merges into the persistent table."""
    games = common.games(spark, data_dir)
    files = tables.archive_files(spark, data_dir)
    feed = FD.feed_games(tables.feed_records(spark, data_dir))
    arrivals = FD.arrivals(games, files, feed)
    first = work_path(spark, "games_upsert")
    upsert_games(spark, None, arrivals.filter(F.col("source") == "archive"), first)
    second = work_path(spark, "games_upsert")
    table = upsert_games(spark, first, arrivals.filter(F.col("source") == "feed"), second)
    return table.select(*FD.UPSERT_COLUMNS)


# --- SQL restatements for DuckDB (oracles for the jobs above) ---------------------------

FEED_DEDUP_SQL = ("SELECT feed_offset, min(received_at) AS received_at, max(received_at) AS last_received_at,\n"
                  "  count(*) AS deliveries, max(pgn) AS pgn FROM feed_records GROUP BY feed_offset")
