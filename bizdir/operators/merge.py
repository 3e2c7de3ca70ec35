"""Ordering-aware merges of company tables: dedup, union, upsert, overlays.

Spark rows have no order, so every table carries a sortable ``seq`` (or an
ordering struct built from it) and "first" / "last" are aggregates over it.
Aggregates rather than windows are used on purpose: ``min_by`` / ``max_by``
reduce map-side, so a tax ID repeated a million times does not land whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizdir.schema import ENRICH_FIELDS, RECORD_COLUMNS, conform


def _order(order: Column | str) -> Column:
    return F.col(order) if isinstance(order, str) else order


def keep_last(df: DataFrame, keys: list[str], order: Column | str = "seq") -> DataFrame:
    """The whole row with the greatest ``order`` per key (blanks included)."""
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), _order(order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def keep_first(df: DataFrame, keys: list[str], order: Column | str) -> DataFrame:
    """The whole row with the least ``order`` per key."""
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), _order(order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def union_batches(*tables: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Ordered UNION ALL aligned by column name; absent columns become ''.

    ``position`` numbers the inputs from 1, so rows of a later input sort
    after those of an earlier one; each row's ``seq`` is carried.
    """
    parts = [
        conform(t, columns, keep=("seq",)).withColumn("position", F.lit(i + 1))
        for i, t in enumerate(tables)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def upsert(old: DataFrame, new: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Old rows then new rows, each in seq order; the last row per tax ID
    stays whole.  Upserting the same new rows again changes nothing."""
    stacked = union_batches(old, new, columns=columns)
    latest = keep_last(stacked, ["tax_id"], F.struct("position", "seq"))
    return latest.select(*columns, "seq")


def merge_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """old_rows, new_rows, combined, kept and removed of an upsert."""
    tagged = old.select("tax_id", F.lit(True).alias("_old")).unionByName(
        new.select("tax_id", F.lit(False).alias("_old"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_old")).alias("old_rows"),
        F.count_if(~F.col("_old")).alias("new_rows"),
        F.count(F.lit(1)).alias("combined"),
        F.count_distinct("tax_id").alias("kept"),
    )
    return counts.select(
        "old_rows",
        "new_rows",
        "combined",
        "kept",
        (F.col("combined") - F.col("kept")).alias("removed"),
    )


def overlay(base: DataFrame, updates: DataFrame, fields: list[str] = ENRICH_FIELDS) -> DataFrame:
    """Left-join ``updates`` (unique per tax_id) onto ``base``; a non-empty
    update value replaces the base value, an empty or missing one keeps it.
    Keys only in ``updates`` are ignored."""
    upd = updates.select("tax_id", *[F.col(f).alias(f"_new_{f}") for f in fields])
    joined = base.join(upd, "tax_id", "left")
    return joined.select(*overlaid_columns(base.columns, fields))


def overlaid_columns(columns: list[str], fields: list[str] = ENRICH_FIELDS) -> list[Column]:
    """``columns`` with each of ``fields`` replaced by its ``_new_`` column
    when that one is non-empty."""
    cols = []
    for c in columns:
        if c in fields:
            new = F.col(f"_new_{c}")
            cols.append(
                F.when(F.coalesce(new, F.lit("")) != "", new).otherwise(F.col(c)).alias(c)
            )
        else:
            cols.append(F.col(c))
    return cols


def overlay_attempts(master: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Restore earlier enrichment results: the last checkpoint row per tax ID
    overlays phone, email, founded_year and industry where non-empty."""
    latest = keep_last(checkpoint.select("tax_id", *ENRICH_FIELDS, "seq"), ["tax_id"])
    return overlay(master, latest)


def backfill_links(master: DataFrame, listing: DataFrame) -> DataFrame:
    """Give master rows the link of the last listing row of their tax ID, but
    only when no master row has a link at all ('' when unmatched)."""
    if not master.where(F.col("detail_href") != "").isEmpty():
        return master
    links = keep_last(listing.select("tax_id", "detail_href", "seq"), ["tax_id"]).select(
        "tax_id", F.col("detail_href").alias("_link")
    )
    joined = master.join(links, "tax_id", "left")
    link = F.coalesce("_link", F.lit("")).alias("detail_href")
    return joined.select(*[link if c == "detail_href" else F.col(c) for c in master.columns])
