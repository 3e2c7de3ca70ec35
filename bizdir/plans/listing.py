"""Listing-page jobs over a folder of stored tables.

Every job here starts from ``crawl_pages``: listing fetches that hold a
listing are walked once (``parse_listing_pages``) into compact page rows,
and the rest is Spark expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.functions.fields import clean_address, is_valid_tax_id, tax_id_from_title
from bizdir.operators import listing as L
from bizdir.operators.history import company_versions, daily_churn
from bizdir.operators.merge import keep_first, keep_last
from bizdir.operators.pages import LISTING_MARKER, ok_listing_pages
from bizdir.operators.parse import parse_listing_pages
from bizdir.operators.reports import fill_report
from bizdir.schema import RECORD_COLUMNS
from bizdir.sources.store import Tables, bounded_broadcast


def parsed_listing_pages(pages: DataFrame) -> DataFrame:
    """Walk every listing fetch that holds a listing (copies included)."""
    return parse_listing_pages(ok_listing_pages(pages))


def provinces(settings: DataFrame) -> DataFrame:
    """province_key → label and rank, broadcast after a size check."""
    return bounded_broadcast(settings.select("province_key", "province", "province_rank", "enabled"))


def latest_records(tables: Tables) -> DataFrame:
    """Records of the latest usable copy of each listing page number."""
    latest = L.latest_page_copies(parsed_listing_pages(tables.pages()))
    return L.page_records(latest, provinces(tables.settings()), first_per_page=False)


def first_per_province(records: DataFrame) -> DataFrame:
    """First record per (province, tax_id) in page order (records of the
    latest page copies, which need no per-page rule first)."""
    return keep_first(records, ["province", "tax_id"], F.struct("page_num", "item_pos"))


# ---------------------------------------------------------------- queries


def listing_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per directory entry of each distinct usable listing page."""
    parsed = L.distinct_pages(parsed_listing_pages(Tables(spark, folder).pages()))
    return L.page_items(parsed).select(
        "page_id", "province_key", "page_num", "fetched_at", "item_pos", "href", "title",
        "name", "address_text",
    )


def extract_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing entry's link title and the tax ID taken from it."""
    parsed = L.distinct_pages(parsed_listing_pages(Tables(spark, folder).pages()))
    return L.items_with_tax_ids(parsed).select("page_id", "item_pos", "title", "tax_id")


def valid_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Listing entries whose tax ID has at least ten characters."""
    parsed = L.distinct_pages(parsed_listing_pages(Tables(spark, folder).pages()))
    items = L.items_with_tax_ids(parsed)
    return items.where(is_valid_tax_id("tax_id")).select("page_id", "item_pos", "tax_id")


def clean_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing entry's address text and its cleaned address."""
    parsed = L.distinct_pages(parsed_listing_pages(Tables(spark, folder).pages()))
    return L.page_items(parsed).select(
        "page_id", "item_pos", "address_text", clean_address("address_text").alias("address")
    )


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-column records of every distinct usable listing page, unique by
    tax ID within each page."""
    t = Tables(spark, folder)
    parsed = L.distinct_pages(parsed_listing_pages(t.pages()))
    return L.page_records(parsed, provinces(t.settings())).select(
        "page_id", "item_pos", *RECORD_COLUMNS
    )


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First listing record per (province, tax_id), in page order."""
    records = latest_records(Tables(spark, folder))
    return first_per_province(records).select(*RECORD_COLUMNS)


def new_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records not yet stored for the same province."""
    t = Tables(spark, folder)
    first = first_per_province(latest_records(t))
    return first.join(t.listing().select("province", "tax_id"), ["province", "tax_id"], "left_anti").select(
        *RECORD_COLUMNS
    )


def province_quota(spark: SparkSession, folder: str) -> DataFrame:
    """New records admitted per enabled province, in page order, until
    stored plus new rows reach the quota."""
    from bizdir.operators.crawl import admit_records, consume_pages, stored_counts

    t = Tables(spark, folder)
    settings = t.settings().where(F.col("enabled"))
    records = latest_records(t).join(settings.select("province_key"), "province_key", "left_semi")
    # Unnumbered pages come first, under a number that joins like any other.
    records = records.withColumn("page_num", F.coalesce("page_num", F.lit(-1)))
    new = first_per_province(records).join(
        t.listing().select("province", "tax_id"), ["province", "tax_id"], "left_anti"
    )
    quotas = settings.join(stored_counts(t.listing()), "province", "left").select(
        "province_key",
        F.coalesce(F.col("stored"), F.lit(0)).cast("bigint").alias("stored"),
        "quota",
    )
    pages = new.select("province_key", "page_num").distinct()
    consumed = consume_pages(pages, new, quotas)
    return admit_records(new, consumed).select(*RECORD_COLUMNS)


def listing_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rates of the distinct companies the stored listing pages name."""
    first = first_per_province(latest_records(Tables(spark, folder)))
    companies = keep_last(first, ["tax_id"], F.struct("province_rank", "page_num", "item_pos"))
    return fill_report(companies)


def cross_province_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Tax IDs listed under two or more provinces, with the label that the
    upsert keeps (highest province rank)."""
    records = latest_records(Tables(spark, folder))
    return (
        records.groupBy("tax_id")
        .agg(
            F.count_distinct("province").alias("provinces"),
            F.max_by("province", "province_rank").alias("winner"),
        )
        .where(F.col("provinces") >= 2)
    )


def approx_companies_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tax IDs per province (HyperLogLog++, 1% error)."""
    records = latest_records(Tables(spark, folder))
    return records.groupBy("province").agg(
        F.approx_count_distinct("tax_id", rsd=0.01).cast("double").alias("companies")
    )


def _ids_by_page(parsed: DataFrame) -> DataFrame:
    """Each page copy with the distinct valid tax IDs on it."""
    ids = F.transform("items", lambda x: tax_id_from_title(x["title"]))
    valid = F.array_distinct(F.filter(ids, is_valid_tax_id))
    return parsed.select("province_key", "page_num", "fetched_at", "page_id", valid.alias("ids"))


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each company's name, address and province that stored
    listing pages have shown, with when it was first and last seen."""
    parsed = L.distinct_pages(parsed_listing_pages(Tables(spark, folder).pages()))
    sightings = L.page_items(L.first_per_tax_id(parsed)).select(
        "tax_id",
        "name",
        clean_address(F.col("address_text")).alias("address"),
        F.coalesce("province_key", F.lit("")).alias("province_key"),
        "fetched_at",
        "page_id",
    )
    return company_versions(sightings).select(
        "tax_id", "version", "name", "address", "province_key", "first_seen", "last_seen", "sightings"
    )


def listing_churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that appeared on or vanished from each province's latest
    listing copies, per day."""
    return daily_churn(_ids_by_page(L.distinct_pages(parsed_listing_pages(Tables(spark, folder).pages()))))


def listing_page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For pages stored usable more than once: tax IDs that appeared or
    vanished between the first and the last copy."""
    parsed = L.distinct_pages(parsed_listing_pages(Tables(spark, folder).pages()))
    pages = _ids_by_page(parsed)
    order = F.struct("fetched_at", "page_id")
    copies = pages.groupBy("province_key", "page_num").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("ids", order).alias("_first"),
        F.max_by("ids", order).alias("_last"),
    )
    return copies.where(F.col("copies") >= 2).select(
        "province_key",
        "page_num",
        "copies",
        F.size(F.array_except("_last", "_first")).cast("bigint").alias("added"),
        F.size(F.array_except("_first", "_last")).cast("bigint").alias("removed"),
    )


def listing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Page numbers below each province's highest stored page with no usable
    copy: 'absent' without any stored page, else 'bad'."""
    pages = Tables(spark, folder).pages()
    listed = pages.where(
        (F.col("kind") == "listing") & F.col("province_key").isNotNull() & F.col("page_num").isNotNull()
    ).select(
        "province_key",
        "page_num",
        F.coalesce(F.col("html").contains(LISTING_MARKER), F.lit(False)).alias("ok"),
    )
    per_page = listed.groupBy("province_key", "page_num").agg(F.bool_or("ok").alias("ok"))
    numbers = _page_numbers(per_page.groupBy("province_key").agg(F.max("page_num").alias("max_page")))
    joined = numbers.join(per_page, ["province_key", "page_num"], "left")
    return joined.where(~F.coalesce(F.col("ok"), F.lit(False))).select(
        "province_key",
        "page_num",
        F.when(F.col("ok").isNull(), F.lit("absent")).otherwise(F.lit("bad")).alias("status"),
    )


def _page_numbers(maxima: DataFrame, block: int = 1024) -> DataFrame:
    """(province_key, page_num) for 1..max_page, generated in blocks so one
    province's numbers spread over many tasks."""
    blocks = maxima.where(F.col("max_page") >= 1).select(
        "province_key",
        "max_page",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("max_page") - 1) / block).cast("int"))).alias("_b"),
    )
    spread = blocks.repartition("province_key", "_b")
    return spread.select(
        "province_key",
        F.explode(
            F.sequence(
                (F.col("_b") * block + 1).cast("int"),
                F.least(F.col("max_page"), (F.col("_b") + 1) * block).cast("int"),
            )
        ).alias("page_num"),
    )


def last_listed(pages: DataFrame) -> DataFrame:
    """tax_id and the latest fetch time of an ok listing page that names it
    (an aggregate per tax ID, reduced map-side)."""
    parsed = parsed_listing_pages(pages).select("page_id", "fetched_at", "items")
    items = L.items_with_tax_ids(parsed).where(is_valid_tax_id("tax_id"))
    return items.groupBy("tax_id").agg(F.max("fetched_at").alias("last_listed"))


def _micros(name: str) -> Column:
    """A fetch time as microseconds since the epoch, with or without a zone."""
    return F.unix_micros(F.col(name).cast("timestamp"))


def stale_companies(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Companies of the deduplicated master that no ok listing page fetched
    in the last ``days`` days names, counted back from the newest stored
    fetch: candidates for a closure check.  ``last_listed`` is the latest
    such page's fetch time, NULL when no stored listing page names it."""
    t = Tables(spark, folder)
    pages = t.pages()
    newest = pages.select(F.max(_micros("fetched_at"))).scalar()
    cutoff = F.lit(None if newest is None else newest - days * 86_400_000_000)
    master = keep_last(t.master(), ["tax_id"]).select("tax_id", "name", "province")
    joined = master.join(last_listed(pages), "tax_id", "left")
    return joined.where(F.col("last_listed").isNull() | (_micros("last_listed") < cutoff)).select(
        "tax_id", "name", "province", F.col("last_listed").cast("timestamp").alias("last_listed")
    )
