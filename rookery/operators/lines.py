"""Line-level jobs over the archive line table: repair, normalisation, numbering, peeks,
counts and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import text as T
from rookery.operators.scan import DEFAULT_BUCKET_BITS, running_latest


def with_text(lines: DataFrame) -> DataFrame:
    """``archive_id, line_no, text``: decoded with U+FFFD for invalid bytes, one trailing CR
    removed, nothing else trimmed."""
    return lines.select("archive_id", "line_no", T.line_text("raw").alias("text"))


def repaired_lines(lines: DataFrame, mode: str = "replace") -> tuple[DataFrame, DataFrame]:
    """Make every line valid UTF-8. Returns ``(repaired, rejected)``.

    ``replace`` turns each invalid byte into U+FFFD; ``drop`` removes invalid bytes and nothing
    else; ``reject`` leaves lines with invalid bytes out of the first result and returns them,
    raw, as the second. Valid lines pass unchanged in every mode.
    """
    s = T.raw_string("raw")
    valid = F.is_valid_utf8(s)
    if mode == "replace":
        text = F.when(valid, s).otherwise(T.with_invalid_bytes_as("raw", "\ufffd"))
        kept = lines
    elif mode == "drop":
        text = F.when(valid, s).otherwise(T.with_invalid_bytes_as("raw", ""))
        kept = lines
    elif mode == "reject":
        text = s
        kept = lines.filter(valid)
    else:
        raise ValueError(f"unknown repair mode {mode!r}")
    repaired = kept.select("archive_id", "line_no", text.alias("text"))
    rejected = lines.filter(~valid).select("archive_id", "line_no", "raw")
    return repaired, rejected


def normalized_lines(lines: DataFrame, drop_blank: bool = True) -> DataFrame:
    """Lines without byte-order mark and surrounding white space; blank ones optionally out."""
    out = lines.select("archive_id", "line_no", T.clean(T.line_text("raw")).alias("text"))
    return out.filter(F.col("text") != "") if drop_blank else out


def header_blocks(lines: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Blank-line separated blocks whose first line opens a game (``[Event ``).

    A block is a maximal run of consecutive non-empty lines (empty after removing one
    trailing CR); its value joins the line texts with newlines, unchanged.
    """
    empty = F.col("text") == ""
    scanned = running_latest(lines.select("archive_id", "line_no", "raw"), {"_empty": empty},
                             payload=[T.line_text("raw").alias("text")], bucket_bits=bucket_bits)
    parts = (scanned.filter(~empty)
             .select("archive_id", "line_no", F.col("_empty").alias("_after"), "text"))
    blocks = parts.groupBy("archive_id", "_after").agg(
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
    first_text = F.col("_lines")[0]["text"]
    return (blocks.filter(T.is_event_line(T.clean(first_text)))
            .select("archive_id", "first_line_no", "last_line_no", "line_count",
                    F.array_join(F.transform("_lines", lambda x: x["text"]), "\n").alias("value")))


def _archive_order(archive_files: DataFrame) -> list[Column]:
    """File order: path ascending in code points; archives without a file row last, by id."""
    return [F.col("path").isNull(), F.col("path"), F.col("archive_id")]


def global_ordinals(rows: DataFrame, archive_files: DataFrame, position: str = "line_no",
                    bucket_bits: int = DEFAULT_BUCKET_BITS, limit: int | None = None) -> DataFrame:
    """Add ``ordinal``: the 1-based position of each row in file order over all archives.

    Rows are counted per (archive, bucket of positions); a running sum over archives (one
    row each) and then over each archive's buckets gives every bucket its offset, and a
    window bounded by the bucket width numbers the rows inside it. No step holds a whole
    archive in one task. With ``limit``, only rows with ordinal up to ``limit`` are
    returned, and buckets that start past it are dropped before any row is numbered. Without it,
    counts and numbers come from one scan and one shuffle of the rows.
    """
    b = F.shiftright(F.col(position), bucket_bits)
    keyed = rows.withColumn("_bucket", b)
    if limit is None:  # the same filters and columns in both uses let Spark run the shuffle once
        keyed = (keyed.filter(F.col("archive_id").isNotNull() & F.col("_bucket").isNotNull())
                 .repartition("archive_id", "_bucket"))
    counts = keyed.groupBy("archive_id", "_bucket").agg(F.count(position).alias("_n"))
    per_archive = counts.groupBy("archive_id").agg(F.sum("_n").alias("_total"))
    files = archive_files.select("archive_id", "path")
    ordered = Window.orderBy(*_archive_order(files)).rowsBetween(Window.unboundedPreceding, -1)
    archive_offsets = (per_archive.join(files, "archive_id", "left")
                       .select("archive_id",
                               F.coalesce(F.sum("_total").over(ordered), F.lit(0)).alias("_a_off")))
    earlier = Window.partitionBy("archive_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    bucket_offsets = (counts.join(archive_offsets, "archive_id")
                      .select("archive_id", "_bucket",
                              (F.col("_a_off") + F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                              .alias("_b_off")))
    if limit is not None:
        bucket_offsets = bucket_offsets.filter(F.col("_b_off") < limit)
    inside = Window.partitionBy("archive_id", "_bucket").orderBy(position)
    out = (keyed.join(bucket_offsets, ["archive_id", "_bucket"])
           .withColumn("ordinal", (F.col("_b_off") + F.row_number().over(inside)).cast("long"))
           .drop("_bucket", "_b_off"))
    return out if limit is None else out.filter(F.col("ordinal") <= limit)


def line_preview(lines: DataFrame, archive_files: DataFrame, limit: int = 10_050_000,
                 width: int = 200) -> DataFrame:
    """The first ``limit`` lines in file order, numbered, cut to ``width`` code points."""
    numbered = global_ordinals(lines.select("archive_id", "line_no", "raw"), archive_files,
                               limit=limit)
    return (numbered
            .select(F.col("ordinal").alias("source_line_number"),
                    F.substring(T.line_text("raw"), 1, width).alias("raw_pgn_preview")))


def head_lines(lines: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` first lines of each archive (top-n per archive, limited before the shuffle)."""
    w = Window.partitionBy("archive_id").orderBy(F.col("line_no").asc())
    return (with_text(lines).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n).drop("_rn"))


def tail_lines(lines: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` last lines of each archive, listed in ascending line order."""
    w = Window.partitionBy("archive_id").orderBy(F.col("line_no").desc())
    return (with_text(lines).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n).drop("_rn"))


def line_count(lines: DataFrame) -> DataFrame:
    """Every physical line, blank and invalid ones included."""
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def pattern_line_count(lines: DataFrame, pattern: str = r"^\[Event ") -> DataFrame:
    """Lines whose text matches a regular expression; no trimming before the match."""
    return lines.agg(F.count_if(T.line_text("raw").rlike(pattern)).cast("long").alias("games"))


def line_profile(lines: DataFrame) -> DataFrame:
    """What a whole-file load would see: non-blank rows, total bytes, invalid UTF-8 rows."""
    text = T.line_text("raw")
    blank = F.rtrim(F.ltrim(text, F.lit(T.WHITESPACE)), F.lit(T.WHITESPACE)) == ""
    return lines.agg(
        F.count_if(~blank).cast("long").alias("rows"),
        F.coalesce(F.sum(F.octet_length("raw")), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(~F.is_valid_utf8(T.raw_string("raw"))).cast("long").alias("invalid_utf8_rows"))


def archive_sizes(lines: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Per landed file: its line count and the size of its plain text (lines plus newlines)."""
    per = lines.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("raw") + 1).cast("long").alias("bytes"))
    return (archive_files.select("archive_id", "path").join(per, "archive_id", "left")
            .select("archive_id", "path", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))


def codec_sniff(archive_files: DataFrame) -> DataFrame:
    """Real compression of each landed file from its first bytes, against its name."""
    zstd_magic = F.lit(bytearray(b"\x28\xb5\x2f\xfd"))
    named = F.when(F.lower("path").endswith(".zst"), F.lit("zstd")).otherwise(F.lit("plain"))
    detected = F.when(F.col("magic") == zstd_magic, F.lit("zstd")).otherwise(F.lit("plain"))
    return archive_files.select("archive_id", "path", named.alias("named_codec"),
                                detected.alias("detected_codec"),
                                (named != detected).alias("misnamed"))


def file_line_and_game_counts(file_lines: DataFrame) -> DataFrame:
    """Per file of ``(path, line_no, raw)``: its lines and its game records (lines that,
    once cleaned, open a game)."""
    return file_lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(T.raw_is_event("raw")).cast("long").alias("games"))
