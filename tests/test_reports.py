import os

import pytest
from rookery.functions.chess import pct


def test_double_percentages_round_the_double(spark):
    df = spark.createDataFrame([(23, 160)], "a LONG, b LONG")
    assert df.select(pct("a", "b")).first()[0] == 14.37
