"""Enrich the directory from earlier attempts and stored detail pages.

The master gets its links (only if it has none), the last checkpoint row per
tax ID restores earlier results, and every company that is not settled and
has a link takes the non-empty values of its latest ok detail page.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.functions.fields import detail_url, normalize_phone
from bizdir.functions.text import filled, strip
from bizdir.operators import backlog as B
from bizdir.operators.detail import latest_by_url, page_fields
from bizdir.operators.groups import connected_groups
from bizdir.operators.merge import backfill_links, keep_last, overlaid_columns, overlay, overlay_attempts
from bizdir.operators.pages import SITE_TOKEN, ok_detail_pages
from bizdir.operators.parse import parse_detail_pages
from bizdir.operators.reports import fill_report, whole_percent
from bizdir.schema import ENRICH_FIELDS, RECORD_COLUMNS, make_seq
from bizdir.sources.page_store import PageStore, PageTable, as_source, page_source
from bizdir.sources.store import Tables, new_run_folder, write_table

Pages = DataFrame | PageTable | PageStore

# Base URL of the directory site.
BASE_URL = "https://directory.example"


def detail_page_fields(pages: DataFrame, site_token: str = SITE_TOKEN) -> DataFrame:
    """page_id, url, fetched_at and the four fields of every ok detail fetch
    (copies of a page_id included; they are identical)."""
    return page_fields(parse_detail_pages(ok_detail_pages(pages, site_token)))


def pending_page_fields(pages: Pages, pending: DataFrame, site_token: str = SITE_TOKEN) -> DataFrame:
    """The fields of the latest ok detail page of each pending URL.

    Those pages are picked without their bodies, so pages of settled
    companies and replaced copies never reach the walk."""
    source = as_source(pages, site_token)
    asked = source.known("detail").join(pending.select("url"), "url", "left_semi")
    picked = source.bodies("detail", latest_by_url(asked)).select("page_id", "url", "fetched_at", "html")
    return latest_by_url(page_fields(parse_detail_pages(picked)))


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


@dataclass
class Enrichment:
    companies: DataFrame  # master after links and checkpoint, one row per tax_id
    settled: DataFrame
    pending: DataFrame  # tax_id, detail_href, seq, url
    met: DataFrame  # pending rows with an ok page: tax_id and the page's fields
    enriched: DataFrame  # final rows, one per tax_id


def restore_master(master: DataFrame, listing: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Links (when the master has none) and earlier results, one row per tax_id."""
    restored = overlay_attempts(backfill_links(master, listing), checkpoint)
    return keep_last(restored, ["tax_id"])


def pending_rows(companies: DataFrame, settled: DataFrame, start: int, base: str) -> DataFrame:
    pending = B.pending_companies(companies, settled)
    pending = B.offset_rows(pending, ["place" if "place" in pending.columns else "seq", "tax_id"], start)
    return pending.select("tax_id", "detail_href", "seq", detail_url("detail_href", base).alias("url"))


def enrich(
    master: DataFrame,
    listing: DataFrame,
    checkpoint: DataFrame,
    pages: Pages,
    retry: bool = True,
    start: int = 1,
    base: str = BASE_URL,
    keep: Callable[[DataFrame, str], DataFrame] = _as_is,
) -> Enrichment:
    """The enrichment from stored ``pages``, as lazy frames; ``keep(df, name)``
    may persist what later steps read more than once: the restored companies,
    the pending ones and the page fields."""
    companies = keep(restore_master(master, listing, checkpoint), "restored")
    settled = B.settled_keys(checkpoint, retry)
    pending = keep(pending_rows(companies, settled, start, base), "pending")
    fields = keep(pending_page_fields(pages, pending), "detail_fields")
    met = pending.select("tax_id", "url").join(fields, "url").select("tax_id", *ENRICH_FIELDS)
    enriched = overlay(companies, met)
    return Enrichment(companies, settled, pending, met, enriched)


def progress_counts(e: Enrichment, checkpoint: DataFrame) -> DataFrame:
    """total, linked, to_retry, settled, pending, done, with_phone, percent_done.

    One aggregate over the companies (each tax ID once) with pending and
    done flags joined on; the two checkpoint counts come from one scalar
    subquery over the attempt states."""
    states = B.attempt_states(checkpoint).agg(
        F.struct(
            F.count_if(F.col("retry")).alias("to_retry"),
            F.count_if(~F.col("retry")).alias("settled"),
        )
    ).scalar()
    # The page fields enter once: one left join gives each company both its
    # overlaid phone and its done flag, so the detail pages are walked once.
    met = e.met.select("tax_id", F.col("phone").alias("_new_phone"), F.lit(True).alias("_done"))
    flags = (
        e.companies.select("tax_id", "detail_href", "phone")
        .join(met, "tax_id", "left")
        .join(e.pending.select("tax_id", F.lit(True).alias("_pending")), "tax_id", "left")
    )
    phone = overlaid_columns(["phone"], ["phone"])[0]
    counts = flags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("detail_href") != "").alias("linked"),
        F.count_if(F.col("_pending").isNotNull()).alias("pending"),
        F.count_if(F.col("_done").isNotNull()).alias("done"),
        F.count_if(phone != "").alias("with_phone"),
    )
    return counts.select(
        F.col("total").cast("bigint").alias("total"),
        F.col("linked").cast("bigint").alias("linked"),
        states["to_retry"].cast("bigint").alias("to_retry"),
        states["settled"].cast("bigint").alias("settled"),
        F.col("pending").cast("bigint").alias("pending"),
        F.col("done").cast("bigint").alias("done"),
        F.col("with_phone").cast("bigint").alias("with_phone"),
        whole_percent(F.col("done"), F.col("pending")).alias("percent_done"),
    )


def new_attempts(e: Enrichment, checkpoint: DataFrame) -> DataFrame:
    """Rows that met an ok page, with their values after the overlay, in the
    checkpoint layout under the next batch number."""
    batch = F.coalesce(checkpoint.select(F.max("seq.batch_no")).scalar(), F.lit(0)) + F.lit(1)
    rows = e.enriched.join(e.met.select("tax_id"), "tax_id", "left_semi")
    return rows.select(
        "tax_id",
        *ENRICH_FIELDS,
        make_seq(batch, F.lit(None), F.lit(None), F.col("seq.item_pos")).alias("seq"),
    )


def enrich_directory_tables(
    tables: Tables, out: str, retry: bool = True, start: int = 1, replace: bool = False
) -> dict[str, DataFrame]:
    """Run the enrichment and write ``master``, ``attempts`` (earlier rows
    followed by the new ones), ``progress`` and ``fill_report`` under ``out``.
    With ``replace``, a company's new attempt takes the place of its earlier ones."""
    checkpoint = tables.checkpoint()
    e = enrich(
        tables.master(), tables.listing(), checkpoint, page_source(tables), retry, start,
        keep=lambda df, name: write_table(df, f"{out}/{name}"),
    )
    master = write_table(e.enriched.select(*RECORD_COLUMNS, "seq"), f"{out}/master")
    e.enriched = master
    new = new_attempts(e, checkpoint)
    earlier = checkpoint.join(new.select("tax_id"), "tax_id", "left_anti") if replace else checkpoint
    attempts = earlier.unionByName(new)
    result = {
        "master": master,
        "attempts": write_table(attempts, f"{out}/attempts"),
        "progress": write_table(progress_counts(e, checkpoint), f"{out}/progress"),
        "fill_report": write_table(fill_report(master), f"{out}/fill_report"),
    }
    return result


# ---------------------------------------------------------------- queries


def enrich_directory(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    retry: bool = True,
    start: int = 1,
    earlier: Sequence[str] = (),
) -> DataFrame:
    """The enriched, deduplicated company table, going on from what
    ``earlier`` runs wrote.  ``retry`` tries companies again whose attempts
    found no contact; ``start`` skips pending companies before that place."""
    out = out or new_run_folder(spark, "enrich_directory")
    tables = Tables(spark, folder, earlier)
    return enrich_directory_tables(tables, out, retry, start)["master"].select(*RECORD_COLUMNS)


def enriched_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment's result without writing anything."""
    t = Tables(spark, folder)
    e = enrich(t.master(), t.listing(), t.checkpoint(), page_source(t))
    return e.enriched.select(*RECORD_COLUMNS)


def overlay_details(spark: SparkSession, folder: str) -> DataFrame:
    """Master (last per tax_id, earlier results restored) with pending rows
    overlaid by their latest ok detail page."""
    t = Tables(spark, folder)
    checkpoint = t.checkpoint()
    companies = keep_last(overlay_attempts(t.master(), checkpoint), ["tax_id"])
    pending = pending_rows(companies, B.settled_keys(checkpoint), 1, BASE_URL)
    fields = pending_page_fields(page_source(t), pending)
    met = pending.select("tax_id", "url").join(fields, "url").select("tax_id", *ENRICH_FIELDS)
    return overlay(companies, met).select(*RECORD_COLUMNS)


def enrichment_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Where the enrichment stands, counting each master tax ID once."""
    t = Tables(spark, folder)
    checkpoint = t.checkpoint()
    e = enrich(t.master(), t.listing(), checkpoint, page_source(t))
    return progress_counts(e, checkpoint)


def enrichment_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that enrichment filled or changed, per company."""
    t = Tables(spark, folder)
    compared = ["phone", "email", "founded_year", "industry", "detail_href"]
    before = keep_last(t.master(), ["tax_id"]).select("tax_id", *compared)
    after = enriched_companies(spark, folder).select("tax_id", *compared)
    old = before.unpivot("tax_id", compared, "field", "old_value")
    new = after.unpivot("tax_id", compared, "field", "new_value")
    return old.join(new, ["tax_id", "field"]).where(F.col("old_value") != F.col("new_value"))


def industry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched companies per industry text (stripped; blank ones as '')."""
    companies = enriched_companies(spark, folder)
    return companies.groupBy(strip("industry").alias("industry")).agg(
        F.count(F.lit(1)).alias("companies")
    )


def email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched companies per email domain (after the last '@')."""
    companies = enriched_companies(spark, folder).where(filled("email"))
    domain = strip(F.lower(F.substring_index(F.col("email"), "@", -1)))
    return companies.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("companies"))


def contacts(companies: DataFrame) -> DataFrame:
    """tax_id, kind and value of each company's phone and email, in comparable form; blank ones left out."""
    pairs = F.array(
        F.struct(F.lit("phone").alias("kind"), normalize_phone("phone").alias("value")),
        F.struct(F.lit("email").alias("kind"), strip(F.lower(F.col("email"))).alias("value")),
    )
    return companies.select("tax_id", F.inline(pairs)).where(F.col("value") != "")


def shared_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Phones and emails held by two or more companies after enrichment."""
    return (
        contacts(enriched_companies(spark, folder))
        .groupBy("kind", "value")
        .agg(F.count_distinct("tax_id").alias("companies"))
        .where(F.col("companies") >= 2)
    )


def grouped_companies(companies: DataFrame, out: str) -> DataFrame:
    """tax_id, group_id and the group's size, for companies that share a phone, an email or a
    parent tax ID with another, directly or through others."""
    branch = F.col("tax_id").rlike("^[0-9]{10}-[0-9]{3}$")
    parent = F.when(branch, F.substring("tax_id", 1, 10)).otherwise(F.col("tax_id"))
    held = contacts(companies).select("tax_id", F.concat("kind", F.lit(":"), "value").alias("value"))
    held = held.unionByName(companies.select("tax_id", F.concat(F.lit("parent:"), parent).alias("value")))
    groups = write_table(connected_groups(held.withColumnRenamed("tax_id", "member"), out), f"{out}/groups")
    sizes = groups.groupBy("group").agg(F.count("*").alias("companies"))
    return groups.join(sizes, "group").select(F.col("member").alias("tax_id"), F.col("group").alias("group_id"), "companies")


def company_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that belong together after enrichment, each with its group's smallest tax ID."""
    out = new_run_folder(spark, "company_groups")
    return grouped_companies(write_table(enriched_companies(spark, folder), f"{out}/companies"), out)


def province_enrichment(e: Enrichment) -> DataFrame:
    """Per province of the restored master: companies, linked, pending and
    met (pending with an ok detail page), and the companies holding each
    enriched field after the overlay.  The page fields enter through one
    left join, then one aggregate per province (partial counts map-side)."""
    upd = e.met.select(
        "tax_id", *[F.col(f).alias(f"_new_{f}") for f in ENRICH_FIELDS], F.lit(True).alias("_met")
    )
    rows = (
        e.companies.select("tax_id", "province", "detail_href", *ENRICH_FIELDS)
        .join(upd, "tax_id", "left")
        .join(e.pending.select("tax_id", F.lit(True).alias("_pending")), "tax_id", "left")
    )
    after = rows.select("province", "detail_href", "_met", "_pending", *overlaid_columns(ENRICH_FIELDS))
    counts = after.groupBy("province").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("detail_href") != "").alias("linked"),
        F.count_if(F.col("_pending").isNotNull()).alias("pending"),
        F.count_if(F.col("_met").isNotNull()).alias("met"),
        *[F.count_if(filled(f)).alias(f"with_{f}") for f in ENRICH_FIELDS],
    )
    names = ["companies", "linked", "pending", "met", *[f"with_{f}" for f in ENRICH_FIELDS]]
    return counts.select("province", *[F.col(n).cast("bigint").alias(n) for n in names])


def enrichment_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Where detail pages are missing: per province, pending and met
    companies and the enriched fields filled after enrichment."""
    t = Tables(spark, folder)
    e = enrich(t.master(), t.listing(), t.checkpoint(), page_source(t))
    return province_enrichment(e)
