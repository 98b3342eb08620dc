"""Jobs over archive files: splitting them, and from files to a stored games table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators import games as G
from rookery.plans import common, runs
from rookery.session import work_path
from rookery.sources import tables
from rookery.sources.archives import plain_path, read_archive_lines, write_archive_files


def splittable_archive_rewrite(spark: SparkSession, data_dir: str, games_per_file: int = 1000,
                               path: str | None = None) -> DataFrame:
    """Rewrite each archive as ``<archive_id>/<file_no>.pgn.zst``, compressed files of whole games.

    A Zstandard file is read by one task from start to end. With many files of a thousand games each, later
    jobs read an archive in parallel. Joined in order, an archive's files give its text byte for byte.
    """
    out = path or work_path(spark, "split_archives")
    target = F.format_string(f"{out.replace('%', '%%')}/%d/%08d.pgn.zst", "archive_id", "file_no")
    files = write_archive_files(G.split_archives(common.lines(spark, data_dir), games_per_file).select(
        target.alias("target"), F.lit("zstd").alias("codec"), "line_no", "raw"))
    part = F.split("target", "/")
    return files.select(F.element_at(part, -2).cast("long").alias("archive_id"),
                        F.substring(F.element_at(part, -1), 1, 8).cast("int").alias("file_no"),
                        "first_line_no", "last_line_no", "games", "lines", "bytes")


def reports_from_files(spark: SparkSession, files: DataFrame, tiers: DataFrame, data_dir: str) -> DataFrame:
    """From archive ``files (path, archive_id)``, plain or Zstandard whatever their names say, to the four reports.

    The games are parsed and stored once, in the folder ``data_dir`` with the tiers. All reports are made from there, now and
    later: any job that reads games can be given ``data_dir``, also after the files are gone.
    """
    lines = read_archive_lines(spark, files.select("path"))
    named = files.select(plain_path("path").alias("path"), "archive_id")
    common.store_games(lines.withColumn("path", plain_path("path")).join(named, "path").select("archive_id", "line_no", "raw"), data_dir)
    tiers.write.mode("overwrite").parquet(tables.table_path(data_dir, "rating_tiers"))
    return runs.combined_reports(spark, data_dir)
