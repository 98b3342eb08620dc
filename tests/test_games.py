import os

import pytest

from rookery.operators import games as G
from rookery.sources import tables


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_small_buckets_give_the_same_games(spark, sf001):
    lines = tables.pgn_lines(spark, sf001)
    cols = G.ARCHIVE_GAMES_COLUMNS
    base = _rows(G.parse_games(lines), cols)
    tiny = G.games_from_tags(G.header_tags(lines, bucket_bits=3))
    assert _rows(tiny, cols) == base


def test_line_endings_indentation_and_bom_do_not_change_games(spark, odd):
    from pyspark.sql import functions as F
    lines = tables.pgn_lines(spark, odd)
    cols = G.ARCHIVE_GAMES_COLUMNS
    base = _rows(G.parse_games(lines), cols)
    crlf = lines.withColumn("raw", F.concat("raw", F.lit(bytearray(b"\r"))))
    indented = lines.withColumn("raw", F.concat(F.lit(bytearray(b"  ")), "raw"))
    bom = lines.withColumn("raw", F.when(F.col("line_no") == 1, F.concat(
        F.lit(bytearray(b"\xef\xbb\xbf")), "raw")).otherwise(F.col("raw")))
    for variant in (crlf, indented, bom):
        assert _rows(G.parse_games(variant), cols) == base
