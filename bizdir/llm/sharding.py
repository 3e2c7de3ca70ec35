"""Cutting documents, in the order of their ids, into shards of equal bytes.

Only ids, sizes and checksums move; texts stay where they are. Each range of ids
adds up its own bytes, and the ranges' totals, one row each, give every range its
start. A document's place among all bytes then tells its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizdir.sources.store import new_run_folder, write_table


def with_running_totals(spark: SparkSession, rows: DataFrame, order: list[str], size: str, folder: str) -> DataFrame:
    """Add ``bytes_before`` and ``rows_before`` over all rows in the given order."""
    # Written out, as a range's number must stay with its rows if a task runs again.
    ranges = write_table(
        rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), f"{folder}/ranges"
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_start"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_start"),
    )
    within = Window.partitionBy("range").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.withColumn("bytes_within", F.sum(size).over(so_far) - F.col(size))
        .withColumn("rows_within", F.row_number().over(within) - 1)
        .join(starts, "range")
        .withColumn("bytes_before", F.col("bytes_start") + F.col("bytes_within"))
        .withColumn("rows_before", F.col("rows_start") + F.col("rows_within"))
        .drop("range", "bytes_start", "rows_start", "bytes_within", "rows_within")
    )


def shard_by_bytes(
    spark: SparkSession, docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give each document one of ``shards`` contiguous shards with nearly equal bytes.

    Columns: the id, size (UTF-8 bytes and one more; 1 for a NULL text),
    text_crc32, law (``bytes``), shard, slot (its place in the shard, from 0)
    and grown_shard (NULL: with one more shard, all cuts move). A shard differs
    from the equal share by less than its largest documents. Rows without an id
    come first; repeated rows each have a slot.
    """
    folder = new_run_folder(spark, "sharding")
    raw = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    rows = docs.select(
        docs[id_col].alias("id"),
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
    )
    placed = with_running_totals(spark, rows, ["id", "text_crc32", "size"], "size", folder)
    total = rows.agg(F.sum("size")).first()[0] or 1
    # The document's middle byte decides, so a cut goes to the nearer side of it.
    middle = F.col("bytes_before") + F.expr("size div 2")
    shard = F.least(F.floor(middle / F.lit(total) * shards), F.lit(shards - 1)).cast("int")
    sharded = write_table(placed.withColumn("shard", shard), f"{folder}/shards")
    first = sharded.groupBy("shard").agg(F.min("rows_before").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(  # one row per shard
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("rows_before") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
