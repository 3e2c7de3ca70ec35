"""How listings change over time: company versions and daily churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSIONED = ["name", "address", "province_key"]


def company_versions(sightings: DataFrame) -> DataFrame:
    """One row per run of equal sightings of a company, numbered in time order.

    ``sightings`` has tax_id, name, address, province_key, fetched_at and
    page_id. A company that returns to earlier values starts a new version.
    """
    in_time = Window.partitionBy("tax_id").orderBy("fetched_at", "page_id")
    values = F.struct(*VERSIONED)
    changed = (~F.lag(values).over(in_time).eqNullSafe(values)).cast("int")
    numbered = sightings.withColumn("_changed", changed).withColumn("version", F.sum("_changed").over(in_time).cast("int"))
    return numbered.groupBy("tax_id", "version", *VERSIONED).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )


def daily_churn(copies: DataFrame) -> DataFrame:
    """Companies that appeared in or vanished from each province, per day with a fetch.

    ``copies`` has province_key, page_num, fetched_at, page_id and ids, the
    distinct tax IDs on that copy. A day's last copy of a page stands until the
    next day with one. A company is in a province while any standing copy names
    it, so each copy adds one to its companies' counts and takes one away when
    it is replaced.
    """
    page = ["province_key", "page_num"]
    last = (
        copies.groupBy(*page, F.to_date("fetched_at").alias("day"))
        .agg(F.max_by("ids", F.struct("fetched_at", "page_id")).alias("ids"))
        .withColumn("before", F.lag("ids").over(Window.partitionBy(*page).orderBy("day")))
    )
    none = F.array().cast("array<string>")
    before = F.coalesce("before", none)
    place = ["province_key", "day"]
    steps = last.select(*place, F.explode(F.array_except("ids", before)).alias("tax_id"), F.lit(1).alias("step")).unionAll(
        last.select(*place, F.explode(F.array_except(before, "ids")).alias("tax_id"), F.lit(-1).alias("step"))
    )
    in_time = Window.partitionBy("province_key", "tax_id").orderBy("day")
    counted = (
        steps.groupBy(*place, "tax_id")
        .agg(F.sum("step").alias("step"))
        .withColumn("pages", F.sum("step").over(in_time))
        .withColumn("pages_before", F.col("pages") - F.col("step"))
    )
    changes = counted.select(
        *place,
        ((F.col("pages") > 0) & (F.col("pages_before") == 0)).cast("int").alias("appeared"),
        ((F.col("pages") == 0) & (F.col("pages_before") > 0)).cast("int").alias("vanished"),
    )
    quiet = last.select(*place, F.lit(0).alias("appeared"), F.lit(0).alias("vanished"))  # days without a change count too
    per_day = changes.unionAll(quiet).groupBy(*place).agg(F.sum("appeared").alias("appeared"), F.sum("vanished").alias("vanished"))
    so_far = Window.partitionBy("province_key").orderBy("day")
    return per_day.select(
        "day", "province_key", "appeared", "vanished", F.sum(F.col("appeared") - F.col("vanished")).over(so_far).alias("companies")
    )
