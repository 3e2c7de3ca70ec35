"""Which companies still need a detail page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizdir.functions.text import blank


def attempt_states(checkpoint: DataFrame) -> DataFrame:
    """tax_id and ``retry``: true when any attempt found neither phone nor email."""
    return checkpoint.groupBy("tax_id").agg(
        F.bool_or(blank("phone") & blank("email")).alias("retry")
    )


def missing_contacts(checkpoint: DataFrame) -> DataFrame:
    """Checkpoint keys with an attempt that found neither phone nor email."""
    return attempt_states(checkpoint).where("retry").select("tax_id")


def settled_keys(checkpoint: DataFrame, retry: bool = True) -> DataFrame:
    """Checkpoint keys that count as done; with retry on, keys with an
    attempt missing both contacts are tried again."""
    states = attempt_states(checkpoint)
    if retry:
        states = states.where(~F.col("retry"))
    return states.select("tax_id")


def pending_companies(master: DataFrame, settled: DataFrame) -> DataFrame:
    """Rows not settled and with a link."""
    return master.join(settled, "tax_id", "left_anti").where(F.col("detail_href") != "")


def offset_rows(df: DataFrame, order: list[Column | str], start: int) -> DataFrame:
    """Rows from the ``start``-th (counting from 1) in ``order``; all rows
    when ``start`` <= 1, none past the end.

    The global position is worked out without gathering rows into one task:
    rows are range-partitioned by the order, each partition is counted, and
    a row's position is the count of earlier partitions plus its place in
    its own partition.
    """
    if start <= 1:
        return df
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    ordered = ordered.checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = sizes.select(
        "_part",
        "_first",
        F.sum("_n").over(earlier).alias("_before"),
    )
    placed = ordered.join(F.broadcast(before), "_part").withColumn(
        "_pos", F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_id") - F.col("_first")) + 1
    )
    return placed.where(F.col("_pos") >= start).drop("_part", "_id", "_first", "_before", "_pos")

