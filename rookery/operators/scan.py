"""Running "latest marked line" and "marked lines so far" per archive, without one task per archive.

Many line-level rules need, for each line, the largest ``line_no`` at or before it (in the
same archive) where some marker holds: the latest Event line is the game a line belongs
to, the latest blank line ends a header or a block. A window partitioned by archive would
put a whole archive, possibly a large share of all lines, into one task.

Instead lines are hash-partitioned by (archive, bucket of ``2**bucket_bits`` consecutive
line numbers). From that one shuffle, an aggregate gives one row per bucket, a window over
those few rows carries the latest marks of all earlier buckets, and a window inside each
bucket, bounded by the bucket width, finishes the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16


def _bucket(bucket_bits: int) -> Column:
    return F.shiftright(F.col("line_no"), bucket_bits)


def running_latest(df: DataFrame, markers: dict[str, Column], keep: Column | None = None,
                   payload: list[Column] | None = None,
                   bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add one column per marker: the latest ``line_no`` up to this row where it holds.

    ``df`` needs ``archive_id`` and ``line_no``. ``keep`` (over ``df``'s columns) drops rows
    before the shuffle; it must keep every row a marker could hold on. ``payload`` lists the
    columns carried through the shuffle (default: all of ``df``), and the markers are
    expressions over them. The summary and the scan read the same shuffled rows, so the
    input is scanned and shuffled once.
    """
    names = list(markers)
    rows = df if keep is None else df.filter(keep)
    cols = payload if payload is not None else [F.col(c) for c in df.columns
                                                 if c not in ("archive_id", "line_no")]
    # Rows without a position cannot be placed. Saying so up front also gives both uses of
    # the shuffle the same filters, so Spark runs the scan and the shuffle once for both.
    shuffled = (rows.select("archive_id", "line_no", _bucket(bucket_bits).alias("_bucket"), *cols)
                .filter(F.col("archive_id").isNotNull() & F.col("_bucket").isNotNull())
                .repartition("archive_id", "_bucket"))
    earlier = Window.partitionBy("archive_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = shuffled.groupBy("archive_id", "_bucket").agg(
        *[F.max(F.when(markers[n], F.col("line_no"))).alias(n) for n in names])
    carry = per_bucket.select("archive_id", "_bucket",
                              *[F.max(n).over(earlier).alias("_c" + n) for n in names])
    within = Window.partitionBy("archive_id", "_bucket").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    out = shuffled.join(carry, ["archive_id", "_bucket"], "inner")
    for n in names:
        out = out.withColumn(n, F.greatest(F.max(F.when(markers[n], F.col("line_no"))).over(within),
                                           F.col("_c" + n)))
    return out.drop("_bucket", *["_c" + n for n in names])


def running_count(df: DataFrame, marker: Column, name: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``name``: in how many rows of the archive, up to and with this one, ``marker`` holds.

    Works like :func:`running_latest`, from one shuffle of ``df``.
    """
    shuffled = (df.withColumn("_bucket", _bucket(bucket_bits))
                .filter(F.col("archive_id").isNotNull() & F.col("_bucket").isNotNull())
                .repartition("archive_id", "_bucket"))
    earlier = Window.partitionBy("archive_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = shuffled.groupBy("archive_id", "_bucket").agg(F.count_if(marker).alias("_n")).select(
        "archive_id", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("archive_id", "_bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return (shuffled.join(carry, ["archive_id", "_bucket"])
            .withColumn(name, F.col("_before") + F.count_if(marker).over(within)).drop("_bucket", "_before"))
