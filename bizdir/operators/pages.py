"""Page-store operators: repeated deliveries, schema checks and triage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizdir.sources.store import bounded_broadcast

# Token that marks a listing page as fully loaded.
LISTING_MARKER = "hsdn"
# Title words of a bot-check page.
CHALLENGE_TITLES = ["Just a moment", "Verify", "Checking", "Attention Required"]
# Body text of a bot-check response.
CHALLENGE_BODY = "Just a moment"
# Host token every on-site final URL contains.
SITE_TOKEN = "directory.example"
# Page IDs broadcast to pick pages from the store: 8 bytes each.
PAGE_ID_LIMIT = 2_000_000
# Rows of 64 marks each that are broadcast to pick pages: 16 bytes each.
MARK_ROWS = 1 << 21

PAGE_COLUMNS = [
    "page_id",
    "url",
    "html",
    "kind",
    "province_key",
    "page_num",
    "final_url",
    "status",
    "fetched_at",
]


def page_ids(rows: DataFrame) -> DataFrame:
    """The distinct page_ids of ``rows``, worked out once and broadcast up to PAGE_ID_LIMIT."""
    return bounded_broadcast(rows.select("page_id").distinct().checkpoint(), PAGE_ID_LIMIT)


def marked(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """``pages`` with a column ``marked``: true for every page_id in ``chosen``.

    The ids are sent to all tasks as bits, 64 neighbouring ids to a row, and so page
    bodies stay where they are. The rows are numbered modulo MARK_ROWS, which bounds them.
    With ids further apart than 64 * MARK_ROWS a few other pages may be marked as well."""
    row = F.expr(f"pmod(shiftright(page_id, 6), {MARK_ROWS})")
    bit = F.expr("shiftleft(1L, int(page_id & 63))")
    bits = chosen.select(row.alias("_row"), bit.alias("bit")).groupBy("_row").agg(F.bit_or("bit").alias("_bits"))
    joined = pages.withColumn("_row", row).join(F.broadcast(bits), "_row", "left")
    hit = F.expr("coalesce(shiftright(_bits, int(page_id & 63)) & 1, 0) = 1")
    return joined.withColumn("marked", hit).drop("_row", "_bits")


def one_of_each_page(rows: DataFrame) -> DataFrame:
    """One row per page_id: copies of a delivery are identical, keep one.

    The key column alone tells which deliveries were repeated; only those
    are shuffled to remove copies, and all others pass straight through."""
    found = marked(rows, rows.groupBy("page_id").count().where("count > 1"))
    copies = found.where("marked").dropDuplicates(["page_id"])
    return found.where("NOT marked").unionByName(copies).drop("marked")


def stored_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id, all columns as stored."""
    return one_of_each_page(pages.select(*PAGE_COLUMNS))


def _title_text(html: Column) -> Column:
    return F.regexp_extract(F.coalesce(html, F.lit("")), r"(?is)<title\b[^>]*>(.*?)</title", 1)


def listing_outcome(html: Column | None = None) -> Column:
    """'ok' if the page holds the listing marker, 'challenge' for a bot-check
    title, else 'incomplete'."""
    html = F.col("html") if html is None else html
    title = _title_text(html)
    challenge = None
    for word in CHALLENGE_TITLES:
        hit = title.contains(word)
        challenge = hit if challenge is None else challenge | hit
    return (
        F.when(F.coalesce(html.contains(LISTING_MARKER), F.lit(False)), F.lit("ok"))
        .when(challenge, F.lit("challenge"))
        .otherwise(F.lit("incomplete"))
    )


def detail_outcome(site_token: str = SITE_TOKEN) -> Column:
    """'offsite', 'blocked', 'ok' or 'error' for a stored detail response."""
    on_site = F.coalesce(F.col("final_url").contains(site_token), F.lit(False))
    blocked = F.coalesce(F.col("status").isin(403, 503), F.lit(False)) | F.coalesce(
        F.col("html").contains(CHALLENGE_BODY), F.lit(False)
    )
    return (
        F.when(~on_site, F.lit("offsite"))
        .when(blocked, F.lit("blocked"))
        .when(F.col("status") == 200, F.lit("ok"))
        .otherwise(F.lit("error"))
    )


def page_outcome(site_token: str = SITE_TOKEN) -> Column:
    """Outcome of any stored fetch, by its kind."""
    return (
        F.when(F.col("kind") == "listing", listing_outcome())
        .when(F.col("kind") == "detail", detail_outcome(site_token))
        .otherwise(F.lit(None).cast("string"))
    )


def label_listing_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, outcome for each distinct listing page."""
    return (
        pages.where(F.col("kind") == "listing")
        .select("page_id", "url", listing_outcome().alias("outcome"))
        .dropDuplicates(["page_id"])
    )


def label_detail_responses(pages: DataFrame, site_token: str = SITE_TOKEN) -> DataFrame:
    """page_id, url, outcome for each distinct detail response."""
    return (
        pages.where(F.col("kind") == "detail")
        .select("page_id", "url", detail_outcome(site_token).alias("outcome"))
        .dropDuplicates(["page_id"])
    )


def ok_listing_pages(pages: DataFrame) -> DataFrame:
    """Listing fetches that hold a listing, with the columns the walk needs."""
    return pages.where(
        (F.col("kind") == "listing") & F.col("html").contains(LISTING_MARKER)
    ).select("page_id", "province_key", "page_num", "fetched_at", "html")


def ok_detail_pages(pages: DataFrame, site_token: str = SITE_TOKEN) -> DataFrame:
    """Detail fetches that came back ok, with the columns the walk needs."""
    return pages.where(
        (F.col("kind") == "detail") & (detail_outcome(site_token) == "ok")
    ).select("page_id", "url", "fetched_at", "html")


def page_violation() -> Column:
    """The first page-schema rule a row breaks, or NULL."""
    listing = F.col("kind") == "listing"
    return (
        F.when(
            F.col("url").isNull() | ~F.col("url").startswith("https://"), F.lit("url")
        )
        .when(~F.coalesce(F.col("kind").isin("listing", "detail"), F.lit(False)), F.lit("kind"))
        .when(
            listing
            & (
                F.col("province_key").isNull()
                | F.col("page_num").isNull()
                | (F.col("page_num") < 1)
            ),
            F.lit("position"),
        )
        .when(
            F.col("status").isNull() | (F.col("status") < 100) | (F.col("status") > 599),
            F.lit("status"),
        )
        .when(F.col("html").isNull() & (F.col("status") == 200), F.lit("body"))
    )


def split_valid_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, broken rows as page_id and reason)."""
    checked = pages.withColumn("_reason", page_violation())
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    broken = checked.where(F.col("_reason").isNotNull()).select(
        "page_id", F.col("_reason").alias("reason")
    )
    return valid, broken


def needed_pages(pages: DataFrame) -> DataFrame:
    """The pages that builds and enrichments still read, each once.

    Of all fetches of a listing position or a detail URL the latest ok one
    stays or, if none is ok, the latest. Pages of any other kind all stay.
    The choice reads no more of a page than its outcome."""
    listing, detail = (F.col("kind").eqNullSafe(kind) for kind in ("listing", "detail"))
    place = F.struct(
        "kind",
        F.when(listing, F.col("province_key")).alias("province_key"),
        F.when(listing, F.col("page_num")).alias("page_num"),
        F.when(detail, F.col("url")).alias("url"),
        F.when(~listing & ~detail, F.col("page_id")).alias("page_id"),
    )
    ok = F.coalesce(page_outcome() == "ok", F.lit(False)).alias("ok")
    fetches = pages.select(place.alias("place"), ok, "fetched_at", "page_id")
    latest = fetches.groupBy("place").agg(F.max_by("page_id", F.struct("ok", "fetched_at", "page_id")).alias("page_id"))
    return one_of_each_page(pages.select(*PAGE_COLUMNS).join(page_ids(latest), "page_id", "left_semi"))
