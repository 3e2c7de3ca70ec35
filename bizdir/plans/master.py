"""Jobs over the stored listing, master and checkpoint snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.functions.fields import detail_url, normalize_phone
from bizdir.functions.text import collapse_whitespace, filled, fold_accents, strip, text
from bizdir.operators import backlog as B
from bizdir.operators.merge import (
    backfill_links as backfill,
    keep_last,
    merge_counts,
    overlay_attempts as restore,
    union_batches as stack,
    upsert,
)
from bizdir.operators.reports import fill_by_group, fill_report
from bizdir.schema import RECORD_COLUMNS, conform
from bizdir.sources.store import Tables, new_run_folder, write_table

# Base URL of the directory site.
BASE_URL = "https://directory.example"
# Province labels selected by default.
DEFAULT_PROVINCES = ["Lam Giang", "TP. Thuận Hải"]


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stored listing rows in the fixed ten-column export layout."""
    return conform(Tables(spark, folder).read("listing_snapshot"))


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The last whole stored listing row per tax ID, by seq."""
    return keep_last(Tables(spark, folder).listing(), ["tax_id"]).select(*RECORD_COLUMNS)


def province_slice(spark: SparkSession, folder: str, labels: list[str] | None = None) -> DataFrame:
    """Stored listing rows of the chosen provinces, by exact label."""
    raw = Tables(spark, folder).read("listing_snapshot")
    return raw.where(F.col("province").isin(labels or DEFAULT_PROVINCES)).select(*RECORD_COLUMNS, "seq")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows then stored listing rows, aligned by column name."""
    t = Tables(spark, folder)
    return stack(t.read("master_snapshot"), t.read("listing_snapshot")).select(
        *RECORD_COLUMNS, "position", "seq"
    )


def upsert_companies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert stored listing rows into the master and write the result."""
    t = Tables(spark, folder)
    out = out or new_run_folder(spark, "upsert_companies")
    written = write_table(upsert(t.master(), t.listing()), f"{out}/master")
    return written.select(*RECORD_COLUMNS)


def merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of upserting the stored listing into the master."""
    t = Tables(spark, folder)
    return merge_counts(t.master(), t.listing())


def detail_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Detail page URL of every stored master row."""
    master = Tables(spark, folder).master()
    return master.select("tax_id", "detail_href", detail_url("detail_href", BASE_URL).alias("url"))


def normalize_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Master phone cells normalized to nine or ten digits starting with 0."""
    master = Tables(spark, folder).master()
    return master.select("tax_id", F.col("phone").alias("raw_phone"), normalize_phone("phone").alias("phone"))


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fill counts and percents of seven columns over the stored master."""
    return fill_report(Tables(spark, folder).master())


def fill_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Fill counts and percents per province of the deduplicated master."""
    companies = keep_last(Tables(spark, folder).master(), ["tax_id"])
    return fill_by_group(companies, "province")


def audit_master_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Master cells that break the record's format rules."""
    raw = Tables(spark, folder).read("master_snapshot")
    cells = raw.select(*[text(c).alias(c) for c in ["tax_id", "phone", "email", "founded_year", "crawled_at"]])
    rules = [
        ("tax_id", F.length("tax_id") < 10),
        ("phone", (F.col("phone") != "") & ~F.col("phone").rlike(r"^0[0-9]{8,9}\z")),
        (
            "email",
            (F.col("email") != "")
            & ((F.col("email") != F.lower("email")) | ~F.col("email").contains("@")),
        ),
        ("founded_year", (F.col("founded_year") != "") & ~F.col("founded_year").rlike(r"^(19|20)[0-9]{2}\z")),
        ("crawled_at", ~F.col("crawled_at").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")),
    ]
    broken = F.array(
        *[F.when(cond, F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))) for name, cond in rules]
    )
    return cells.select("tax_id", F.explode(F.array_compact(broken)).alias("b")).select(
        "tax_id", "b.field", "b.value"
    )


def company_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Branch tax IDs grouped under their parent, in the deduplicated master."""
    ids = keep_last(Tables(spark, folder).master(), ["tax_id"]).select("tax_id")
    branches = ids.where(F.col("tax_id").rlike(r"^[0-9]{10}-[0-9]{3}\z")).select(
        F.substring("tax_id", 1, 10).alias("parent_tax_id"), "tax_id"
    )
    counted = branches.groupBy("parent_tax_id").agg(F.count(F.lit(1)).alias("branches"))
    listed = ids.select(F.col("tax_id").alias("parent_tax_id"), F.lit(True).alias("_listed"))
    return counted.join(listed, "parent_tax_id", "left").select(
        "parent_tax_id", "branches", F.coalesce(F.col("_listed"), F.lit(False)).alias("parent_listed")
    )


def orphan_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoint keys that no stored master row has, with their row counts."""
    t = Tables(spark, folder)
    return (
        t.checkpoint()
        .join(t.master().select("tax_id"), "tax_id", "left_anti")
        .groupBy("tax_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def missing_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoint keys whose attempt found neither phone nor email."""
    return B.missing_contacts(Tables(spark, folder).checkpoint())


def settled_keys(spark: SparkSession, folder: str, retry: bool = True) -> DataFrame:
    """Checkpoint keys that count as done."""
    return B.settled_keys(Tables(spark, folder).checkpoint(), retry)


def overlay_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with earlier enrichment results restored."""
    t = Tables(spark, folder)
    return restore(t.master(), t.checkpoint()).select(*RECORD_COLUMNS)


def backfill_links(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with links taken from the listing when none has one."""
    t = Tables(spark, folder)
    return backfill(t.master(), t.listing()).select("tax_id", "detail_href")


def _pending(t: Tables) -> DataFrame:
    checkpoint = t.checkpoint()
    companies = keep_last(restore(t.master(), checkpoint), ["tax_id"])
    return B.pending_companies(companies, B.settled_keys(checkpoint))


def pending_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies not settled and with a link."""
    return _pending(Tables(spark, folder)).select("tax_id", "detail_href")


def pending_offset(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """The pending list from its ``start``-th row (by seq, then tax_id)."""
    pending = _pending(Tables(spark, folder))
    return B.offset_rows(pending, ["seq", "tax_id"], start).select("tax_id", "detail_href")


def match_key(c: str) -> Column:
    """Lower-case, accent-free text with whitespace runs as one space and
    none at either end, so spelling variants of one name compare equal."""
    return strip(collapse_whitespace(fold_accents(c)))


def possible_duplicates(companies: DataFrame) -> DataFrame:
    """Groups of companies (one row per tax_id) in one province whose folded
    name and address agree but that belong to two or more parent tax IDs.

    Branches of one parent (``parent-NNN``) share its name and are not
    counted as duplicates of it.  One aggregate: no pairs are formed, so a
    large group costs no more than its rows."""
    keyed = companies.where(filled("name") & filled("address")).select(
        "tax_id",
        "province",
        match_key("name").alias("name_key"),
        match_key("address").alias("address_key"),
        F.substring_index(F.col("tax_id"), "-", 1).alias("_parent"),
    )
    groups = keyed.groupBy("province", "name_key", "address_key").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_distinct("_parent").alias("parents"),
        F.min("tax_id").alias("first_tax_id"),
        F.max("tax_id").alias("last_tax_id"),
    )
    return groups.where(F.col("parents") >= 2).select(
        "province",
        "name_key",
        "address_key",
        F.col("companies").cast("bigint").alias("companies"),
        F.col("parents").cast("bigint").alias("parents"),
        "first_tax_id",
        "last_tax_id",
    )


def duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Companies of the deduplicated master that look listed twice: same
    province, same folded name and address, different parent tax IDs."""
    return possible_duplicates(keep_last(Tables(spark, folder).master(), ["tax_id"]))
