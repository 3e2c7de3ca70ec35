"""Jobs over the page store: delivery dedup, schema checks, triage, outcome
counts and the detail-page extraction steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.functions.fields import (
    decode_email,
    extract_email,
    extract_industry,
    extract_phone,
    extract_year,
)
from bizdir.functions.text import fold_accents as fold
from bizdir.operators import pages as P
from bizdir.operators.detail import classified_items, detail_items as item_rows, latest_by_url
from bizdir.operators.listing import distinct_pages
from bizdir.operators.parse import parse_detail_pages
from bizdir.plans.enrich import detail_page_fields
from bizdir.sources.store import Tables, new_run_folder, write_table

# Number of URLs in the most-fetched report.
TOP_URLS = 20


def stored_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct stored fetch, in place of a live fetch."""
    return P.stored_pages(Tables(spark, folder).pages())


def compact_page_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The page store without replaced copies and repeated bad fetches.

    It is written as a table of its own under ``out``; the full store stays."""
    out = out or new_run_folder(spark, "compact_page_store")
    return write_table(P.needed_pages(Tables(spark, folder).pages()), f"{out}/crawl_pages.parquet")


def validate_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows that break the page schema, with the first broken rule.

    Broken rows (all columns plus ``reason``) go to a quarantine table and
    valid rows to a clean table, both under ``out``."""
    pages = Tables(spark, folder).pages()
    out = out or new_run_folder(spark, "validate_pages")
    write_table(pages.where(P.page_violation().isNull()), f"{out}/valid")
    checked = pages.withColumn("reason", P.page_violation())
    broken = write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return broken.select("page_id", "reason")


def triage_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """ok, challenge or incomplete for each distinct listing page."""
    return P.label_listing_pages(Tables(spark, folder).pages())


def triage_responses(spark: SparkSession, folder: str) -> DataFrame:
    """offsite, blocked, ok or error for each distinct detail response."""
    return P.label_detail_responses(Tables(spark, folder).pages())


def _outcomes(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "kind", "fetched_at", P.page_outcome().alias("outcome"))


def page_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fetches per day, kind and outcome."""
    rows = _outcomes(Tables(spark, folder).pages())
    return rows.groupBy(
        F.to_date("fetched_at").alias("day"), "kind", "outcome"
    ).agg(F.count_distinct("page_id").alias("pages"))


def most_fetched_urls(spark: SparkSession, folder: str, top: int = TOP_URLS) -> DataFrame:
    """The URLs fetched most often, with their ok fetches."""
    rows = _outcomes(Tables(spark, folder).pages()).dropDuplicates(["page_id"])
    per_url = rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("outcome") == "ok").alias("ok")
    )
    return per_url.orderBy(F.desc("fetches"), F.asc("url")).limit(top)


def latest_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Latest ok page (fetched_at, then page_id) of each detail URL."""
    ok = P.ok_detail_pages(Tables(spark, folder).pages()).select("page_id", "url", "fetched_at")
    return latest_by_url(ok).select("url", "page_id", "fetched_at")


def detail_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    """Detail URLs with stored fetches but no ok page, with their last outcome."""
    pages = Tables(spark, folder).pages().where(F.col("kind") == "detail")
    rows = pages.select("page_id", "url", "fetched_at", P.detail_outcome().alias("outcome"))
    per_url = rows.groupBy("url").agg(
        F.count_distinct("page_id").alias("attempts"),
        F.bool_or(F.col("outcome") == "ok").alias("_any_ok"),
        F.max_by(F.struct("outcome", "fetched_at"), F.struct("fetched_at", "page_id")).alias("_last"),
    )
    return per_url.where(~F.col("_any_ok")).select(
        "url",
        "attempts",
        F.col("_last.outcome").alias("last_outcome"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


def _detail_parsed(t: Tables) -> DataFrame:
    return distinct_pages(parse_detail_pages(P.ok_detail_pages(t.pages())))


def detail_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per information item of each distinct ok detail page."""
    parsed = _detail_parsed(Tables(spark, folder))
    return item_rows(parsed).select("page_id", "item_pos", "markup", "text", "encoded_email")


def classify_items(spark: SparkSession, folder: str) -> DataFrame:
    """phone, email, year, industry or none for each detail item."""
    parsed = _detail_parsed(Tables(spark, folder))
    return classified_items(parsed).select("page_id", "item_pos", "kind")


def fold_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case, accent-free copy of each detail item's text."""
    items = item_rows(_detail_parsed(Tables(spark, folder)))
    return items.select("page_id", "item_pos", fold("text").alias("folded"))


def extract_phones(spark: SparkSession, folder: str) -> DataFrame:
    items = item_rows(_detail_parsed(Tables(spark, folder)))
    return items.select("page_id", "item_pos", extract_phone("text").alias("phone"))


def extract_emails(spark: SparkSession, folder: str) -> DataFrame:
    items = item_rows(_detail_parsed(Tables(spark, folder)))
    return items.select("page_id", "item_pos", extract_email("text").alias("email"))


def decode_emails(spark: SparkSession, folder: str) -> DataFrame:
    items = item_rows(_detail_parsed(Tables(spark, folder))).where(F.col("encoded_email") != "")
    return items.select("page_id", "item_pos", "encoded_email", decode_email("encoded_email").alias("email"))


def extract_years(spark: SparkSession, folder: str) -> DataFrame:
    items = item_rows(_detail_parsed(Tables(spark, folder)))
    return items.select("page_id", "item_pos", extract_year("text").alias("founded_year"))


def extract_industries(spark: SparkSession, folder: str) -> DataFrame:
    items = item_rows(_detail_parsed(Tables(spark, folder)))
    return items.select("page_id", "item_pos", extract_industry("text").alias("industry"))


def detail_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ok detail page: phone, email, year, industry.

    The per-page reduction groups by (page_id, url, fetched_at), and copies
    of a page_id are equal rows, so repeated deliveries already fall into
    one group and need no second shuffle to remove."""
    fields = detail_page_fields(Tables(spark, folder).pages())
    return fields.select("page_id", "url", "phone", "email", "founded_year", "industry")


def detail_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: deduplicated companies, linked, fetched and ok."""
    from bizdir.functions.fields import detail_url
    from bizdir.operators.merge import keep_last
    from bizdir.plans.enrich import BASE_URL

    t = Tables(spark, folder)
    companies = keep_last(t.master(), ["tax_id"]).select(
        "province", "detail_href", detail_url("detail_href", BASE_URL).alias("url")
    )
    fetched = (
        t.pages()
        .where(F.col("kind") == "detail")
        .groupBy("url")
        .agg(F.bool_or(P.detail_outcome() == "ok").alias("_ok"))
    )
    # Companies without a link would all meet in one task of the join.
    linked = companies.where("url <> ''").join(fetched, "url", "left")
    joined = linked.unionByName(companies.where("url = ''"), allowMissingColumns=True)
    return joined.groupBy("province").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("detail_href") != "").alias("linked"),
        F.count_if(F.col("_ok").isNotNull()).alias("fetched"),
        F.count_if(F.coalesce(F.col("_ok"), F.lit(False))).alias("ok"),
    )
