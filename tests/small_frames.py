"""Frames for tests of column rules."""

from __future__ import annotations


def one_column(spark, values, name="v"):
    """A one-column string frame, keeping row order in an ``i`` column."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")
