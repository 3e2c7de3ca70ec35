"""Groups of rows that hang together through shared values, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizdir.sources.store import write_table


def _shared(held: DataFrame) -> DataFrame:
    """The rows of (member, value) whose value has two members or more."""
    several = held.groupBy("value").agg(F.min("member").alias("low"), F.max("member").alias("high"))
    return held.join(several.where("low < high").select("value"), "value", "left_semi")


def connected_groups(held: DataFrame, folder: str) -> DataFrame:
    """member and group, the group's smallest member, for every member that shares a value.

    ``held`` says which values each member has (member, value). A value links its members to
    the smallest of them, so one that a million members share makes a million links, not
    their pairs. In each round every group joins the smallest group it shares a value with;
    then groups take their members' place, so the table shrinks. Rounds are written below
    ``folder``, which cuts the lineage."""
    held = write_table(_shared(held.distinct()), f"{folder}/held-0")
    groups = held.select("member", F.col("member").alias("group")).distinct()
    step = 0
    while not held.isEmpty():
        step += 1
        lowest = held.groupBy("value").agg(F.min("member").alias("low"))
        joins = held.join(lowest, "value").groupBy("member").agg(F.min("low").alias("to"))
        joins = write_table(joins, f"{folder}/joins-{step}")
        further = joins.select(F.col("member").alias("to"), F.col("to").alias("end"))
        joins = joins.join(further, "to").select(F.col("member").alias("group"), "end")
        moved = groups.join(joins, "group", "left").select("member", F.coalesce("end", "group").alias("group"))
        groups = write_table(moved, f"{folder}/groups-{step}")
        held = held.join(joins.withColumnRenamed("group", "member"), "member").select(F.col("end").alias("member"), "value")
        held = write_table(_shared(held.distinct()), f"{folder}/held-{step}")
    return groups
