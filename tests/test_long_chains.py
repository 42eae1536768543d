"""Graph jobs on chains far longer than those of the samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refaudit.operators.columns import conform
from refaudit.operators.components import connected_components
from refaudit.functions.text import whole_days
from refaudit.sources.tables import read_source


def test_components_of_a_long_path(spark):
    n = 700
    edges = spark.range(n).select((F.col("id") * 389 % 701).alias("a"), ((F.col("id") + 1) * 389 % 701).alias("b"))
    found = connected_components(edges.unionAll(spark.sql("select 1000L, 1001L union all select 5L, 5L union all select null, 3L")))
    got = {r.node: r.component for r in found.collect()}
    assert got == {i: 0 for i in range(701)} | {1000: 1000, 1001: 1000}


def test_whole_numbers_written_as_decimals(spark):
    df = spark.createDataFrame([("1.0",), ("2",), ("2.5",), ("x",), (None,)], "k string")
    assert [r.k for r in conform(df, [("k", spark.range(1).schema["id"].dataType)]).collect()] == [1, 2, None, None, None]


def test_reward_days_beyond_the_integer_range(spark):
    df = spark.createDataFrame([(3e9,), (-3e9,), (7.9,), (None,)], "v double")
    assert [r[0] for r in df.select(whole_days("v")).collect()] == [2**31 - 1, -(2**31), 7, 0]


def test_missing_source_warns(spark, scratch):
    with pytest.warns(UserWarning, match="user_logs"):
        assert read_source(spark, scratch, "user_logs").count() == 0
