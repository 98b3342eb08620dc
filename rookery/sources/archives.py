"""Archive files on a file system: telling their real codec, reading them as lines, and writing them.

Spark picks a decompression codec by file name, so a Zstandard file named ``.pgn`` (or a
plain file named ``.pgn.zst``) would be read as garbage. Each file's first bytes are read
on the executors to tell its real codec. Correctly named files go through Spark's text
source (plain files split across tasks; a Zstandard file is one task, as the format cannot
be split); misnamed ones are decoded as streams inside tasks, in bounded memory. Either way a file's
lines are then spread over many tasks.
"""

from __future__ import annotations

import os
import urllib.parse
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.text import raw_is_event
from rookery.session import local_path, written

ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
LINES_SCHEMA = "path STRING, line_no BIGINT, raw BINARY"
_BATCH_LINES = 8192


def _locate(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path there of a local path, a ``file:`` URI or another file-system URI."""
    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), local_path(path)
    fs, inner = pafs.FileSystem.from_uri(urllib.parse.quote(path, safe=":/@"))
    return fs, urllib.parse.unquote(inner)


def plain_path(path) -> Column:
    """A path column without the ``file:`` that some readers put in front, so that paths can be compared."""
    return F.regexp_replace(path, r"^file:(//)?", "")


def _open(path: str):
    fs, inner = _locate(path)
    return fs.open_input_stream(inner, compression=None)


def _sniff(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column(0).to_pylist()
        codecs = []
        for p in paths:
            with _open(p) as f:
                head = f.read(4)
            codecs.append("zstd" if head == ZSTD_MAGIC else "plain")
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(codecs, pa.string())],
                                         names=["path", "detected_codec"])


def sniff_codecs(files: DataFrame) -> DataFrame:
    """``files(path)`` to ``(path, named_codec, detected_codec, misnamed)`` from the first
    four bytes of each file."""
    detected = files.select("path").mapInArrow(_sniff, "path STRING, detected_codec STRING")
    named = F.when(F.lower("path").endswith(".zst"), F.lit("zstd")).otherwise(F.lit("plain"))
    return (detected.withColumn("named_codec", named)
            .withColumn("misnamed", F.col("named_codec") != F.col("detected_codec")))


def _stream_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode whole files given as (path, detected_codec) into numbered lines, a batch of
    lines at a time."""
    import zstandard

    schema = pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("raw", pa.binary())])
    for batch in batches:
        for path, codec in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with _open(path) as f:
                stream = zstandard.ZstdDecompressor().stream_reader(f) if codec == "zstd" else f
                line_no, pending, out = 0, b"", []
                while True:
                    chunk = stream.read(1 << 20)
                    if not chunk:
                        break
                    parts = (pending + chunk).split(b"\n")
                    pending = parts.pop()
                    for part in parts:
                        line_no += 1
                        out.append((line_no, part))
                    if len(out) >= _BATCH_LINES:
                        yield _lines_batch(schema, path, out)
                        out = []
                if pending:
                    line_no += 1
                    out.append((line_no, pending))
                if out:
                    yield _lines_batch(schema, path, out)


def _lines_batch(schema, path, rows):
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int64()),
         pa.array([r[1] for r in rows], pa.binary())], schema=schema)


#: Lines of one file that are shuffled together.
BLOCK_BITS = 16


def spark_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of correctly named files through Spark's text source, numbered in file order.

    Within a split, rows carry consecutive ids in read order. Rows are shuffled once, in blocks of
    ``2**BLOCK_BITS`` ids, so a Zstandard file, which is a single split, still reaches many tasks. From that one
    shuffle, the rows in all earlier blocks of the file turn ids into 1-based line numbers.
    Only ``\n`` ends a line, so a trailing CR stays part of the line's bytes.
    """
    rows = (spark.read.option("lineSep", "\n").text(paths)
            .select(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path"),
                    F.col("_metadata.file_block_start").alias("_split"),
                    F.monotonically_increasing_id().alias("_id"),
                    F.col("value").cast("binary").alias("raw"))
            .withColumn("_block", F.shiftright("_id", BLOCK_BITS))
            .filter(F.col("path").isNotNull() & F.col("_split").isNotNull())
            .repartition("path", "_split", "_block"))
    blocks = rows.groupBy("path", "_split", "_block").agg(F.min("_id").alias("_first"),
                                                          F.count("raw").alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_split", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "_split", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (rows.join(offsets, ["path", "_split", "_block"])
            .select("path", (F.col("_off") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                    "raw"))


def read_archive_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``files(path)`` to ``(path, line_no, raw)`` for every line, whatever the names say.

    The per-file codec verdicts (one small row per file, like any file listing) come back
    to the driver to choose the reader for each file.
    """
    verdicts = sniff_codecs(files).select("path", "detected_codec", "misnamed").collect()
    named_ok = [r.path for r in verdicts if not r.misnamed]
    misnamed = [(r.path, r.detected_codec) for r in verdicts if r.misnamed]
    parts = []
    if named_ok:
        parts.append(spark_text_lines(spark, named_ok))
    if misnamed:
        listed = spark.createDataFrame(misnamed, "path STRING, detected_codec STRING")
        parts.append(listed.repartition(len(misnamed), "path").mapInArrow(_stream_lines, LINES_SCHEMA))
    if not parts:
        return spark.createDataFrame([], LINES_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WRITTEN_SCHEMA = "target STRING, first_line_no BIGINT, last_line_no BIGINT, games BIGINT, lines BIGINT, bytes BIGINT"


def _write(final_newline: bool):
    import zstandard

    names = [column.split(" ")[0] for column in WRITTEN_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (target, codec), lines in groupby(rows, key=lambda row: row[:2]):
            fs, inner = _locate(target)
            fs.create_dir(os.path.dirname(inner), recursive=True)
            first, count, games, size = None, 0, 0, 0
            with fs.open_output_stream(inner, compression=None) as plain:
                file = zstandard.ZstdCompressor().stream_writer(plain, closefd=False) if codec == "zstd" else plain
                for _, _, last, opens_game, raw in lines:
                    text = raw + b"\n" if final_newline else b"\n" * (count > 0) + raw
                    file.write(text)
                    first = last if first is None else first
                    count, games, size = count + 1, games + opens_game, size + len(text)
                if file is not plain:
                    file.flush(zstandard.FLUSH_FRAME)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (target, first, last, games, count, size)], names=names)
    return run


def write_archive_files(lines: DataFrame, final_newline: bool = True) -> DataFrame:
    """Write ``lines (target, codec, line_no, raw)`` to the files that ``target`` names, in order.

    ``codec`` is ``zstd`` or ``plain``. Each file is streamed by one task, so choose files of bounded size. A task
    that is run again writes the same files again. Returns one row per file: its first and last line numbers, game records,
    lines and uncompressed bytes. The files are there once this function returns.
    """
    rows = (lines.select("target", "codec", "line_no", raw_is_event("raw").alias("opens_game"), "raw")
            .repartition("target").sortWithinPartitions("target", "line_no"))
    return written(rows.mapInArrow(_write(final_newline), WRITTEN_SCHEMA), "written_files")


def read_blocks(spark: SparkSession, paths: list[str] | str, sep: str = "\n\n") -> DataFrame:
    """Blank-line separated blocks of archive files, one row each (``value``).

    Spark's text source splits records on ``sep`` and keeps every record whole across input
    splits. This is the classic header-block reader; it relies on exactly one blank line
    between parts, so CRLF files or doubled blank lines merge blocks (the line-table jobs
    find games at Event lines instead).
    """
    return spark.read.option("lineSep", sep).text(paths)


def header_blocks_of(blocks: DataFrame) -> DataFrame:
    """Blocks that open a game: they start with ``[Event ``; movetext blocks are dropped."""
    return blocks.filter(F.col("value").startswith("[Event "))


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """``(file, bytes)`` of every file under ``path``; only the listing is read, never the
    contents."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .select(F.col("path").alias("file"), F.col("length").alias("bytes")))
    return listing
