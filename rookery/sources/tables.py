"""The landed input tables, read with explicit schemas.

* ``pgn_lines``     one row per physical line of an archive file (``raw`` bytes, no terminator)
* ``archive_files`` one row per landed file: path, first four bytes, landing time
* ``feed_records``  one row per delivery from the live game feed
* ``rating_tiers``  six half-open rating intervals with a skill label
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PGN_LINES_SCHEMA = "archive_id BIGINT, line_no BIGINT, raw BINARY"
ARCHIVE_FILES_SCHEMA = "archive_id BIGINT, path STRING, magic BINARY, landed_at TIMESTAMP"
FEED_RECORDS_SCHEMA = "feed_offset BIGINT, received_at TIMESTAMP, pgn STRING"
RATING_TIERS_SCHEMA = "tier_min INT, tier_max INT, tier_label STRING"

SCHEMAS = {
    "pgn_lines": PGN_LINES_SCHEMA,
    "archive_files": ARCHIVE_FILES_SCHEMA,
    "feed_records": FEED_RECORDS_SCHEMA,
    "rating_tiers": RATING_TIERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def pgn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pgn_lines")


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records")


def rating_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_tiers")


# The standard skill tiers: half-open rating intervals [tier_min, tier_max) and their labels.
DEFAULT_TIERS = [
    (0, 800, "Beginner"),
    (800, 1200, "Novice"),
    (1200, 1600, "Intermediate"),
    (1600, 2000, "Advanced"),
    (2000, 2400, "Expert"),
    (2400, 9999, "Master"),
]


def default_rating_tiers(spark: SparkSession) -> DataFrame:
    """The standard tier lookup, for runs without a ``rating_tiers`` table."""
    return spark.createDataFrame(DEFAULT_TIERS, RATING_TIERS_SCHEMA)
