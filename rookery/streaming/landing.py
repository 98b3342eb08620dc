"""Parse archive files as they land in a landing folder, each file whole and once.

The stream lists new files (path and modification time only, never their content); each
micro-batch reads its files with the codec their first bytes show, whatever their names
say, and parses them with the archive rules. The output is kept by archive: taking in a file replaces that
archive's own part of the table and nothing else. So whatever was done before a stop, and however often a file
comes up again after it, its games are there once. The checkpoint records which files were taken, so a
restart skips none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookery.operators import games as G
from rookery.sources.archives import plain_path, read_archive_lines

LANDED_GAME_COLUMNS = ["archive_id", "first_line_no", "path", "landed_at", "site", "white",
                       "black", "result", "white_elo", "black_elo", "time_control", "opening"]
LANDED_GAME_SCHEMA = ("archive_id BIGINT, first_line_no BIGINT, path STRING, landed_at TIMESTAMP, site STRING, "
                      "white STRING, black STRING, result STRING, white_elo INT, black_elo INT, "
                      "time_control STRING, opening STRING")

# Listing columns of the binary-file source; content is never selected, so never read.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def landing_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """New files, oldest first. A batch takes up to ``max_files_per_trigger`` of them, or as many as have
    ``max_bytes_per_trigger`` together, but at least one. Every batch costs several jobs, so small files should share one."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.pgn*"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(landing_dir).select("path", "modificationTime")


def start_landing_ingest(stream: DataFrame, catalog: Callable[[], DataFrame], out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """``catalog()`` gives ``file_path, archive_id, path, landed_at``, naming each landed file's
    archive; ``file_path`` is where the file lies in the landing folder.

    A file may land before its catalogue row. It then waits in a table beside the output, and is
    tried again when the stream starts and with every batch, against the catalogue as it is then.
    """
    spark = stream.sparkSession
    waiting_path = f"{out_path}_waiting"

    def known() -> DataFrame:
        return catalog().select(plain_path(F.col("file_path")).alias("_file"), "archive_id", "path", "landed_at")

    def ingest(files: DataFrame, named: DataFrame) -> None:
        if files.isEmpty():
            return
        lines = (read_archive_lines(spark, files)
                 .withColumn("_file", plain_path(F.col("path"))).drop("path")
                 .join(named, "_file")
                 .select("archive_id", "line_no", "raw"))
        games = G.parse_games(lines).join(named.drop("_file"), "archive_id")
        # An archive's games go to one task for each million lines, or every task would write a file for every archive.
        (games.select(*LANDED_GAME_COLUMNS).repartition("archive_id", F.shiftright("first_line_no", 20)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive_id").parquet(out_path))

    def retry() -> None:
        """Takes in waiting files that now have a row; those already in the output are done."""
        named = known()
        waiting = spark.read.schema("path STRING, batch STRING").parquet(waiting_path).select("path").distinct()
        ready = waiting.join(named.select("_file", "archive_id"), plain_path(waiting["path"]) == F.col("_file"))
        done = landed_games(spark, out_path).select("archive_id").distinct()
        ingest(ready.join(done, "archive_id", "left_anti").select("path"), named)

    def process(batch: DataFrame, batch_id: int) -> None:
        named = known()
        files = batch.select("path", plain_path(F.col("path")).alias("_file")).distinct()
        (files.join(named, "_file", "left_anti").select("path")
         .write.mode("overwrite").parquet(f"{waiting_path}/batch={batch_id}"))
        ingest(files.join(named, "_file", "left_semi").select("path"), named)
        retry()

    spark.createDataFrame([], "path STRING").write.mode("ignore").parquet(f"{waiting_path}/batch=none")
    spark.createDataFrame([], LANDED_GAME_SCHEMA).write.mode("ignore").partitionBy("archive_id").parquet(out_path)
    retry()
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def landed_games(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(LANDED_GAME_SCHEMA).parquet(out_path).select(*LANDED_GAME_COLUMNS)
