"""From parsed listing pages to company records.

A parsed page is one row with an ``items`` array (see
``bizdir.operators.parse``).  Entries are exploded so the tax-ID, address
and layout rules run as generated code.  On a stream, where windows are not
available, the per-page first-wins rule works on the array in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizdir.functions.fields import (
    clean_address,
    detail_link,
    format_timestamp,
    is_valid_tax_id,
    tax_id_from_title,
)
from bizdir.schema import RECORD_COLUMNS


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """One parsed row per page_id; repeated deliveries are identical."""
    return parsed.dropDuplicates(["page_id"])


def numbered_pages(parsed: DataFrame) -> DataFrame:
    """Pages that have a place in their province's page order."""
    return parsed.where(F.col("province_key").isNotNull() & F.col("page_num").isNotNull())


def latest_page_copies(parsed: DataFrame) -> DataFrame:
    """The latest copy (greatest fetched_at, then page_id) of each
    (province_key, page_num).

    Pages without a province or a number form groups of their own.  Written as
    an aggregate rather than a window, so a page fetched again and again is
    reduced map-side before the shuffle.
    """
    rest = [c for c in parsed.columns if c not in ("province_key", "page_num")]
    return (
        parsed.groupBy("province_key", "page_num")
        .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("_p"))
        .select("province_key", "page_num", "_p.*")
    )


def _with_tax_ids(items: Column) -> Column:
    return F.transform(items, lambda x: x.withField("tax_id", tax_id_from_title(x["title"])))


def first_per_tax_id(parsed: DataFrame) -> DataFrame:
    """Keep in ``items`` the entries with a valid tax ID, the first per tax ID
    within the page (narrow: no shuffle, also usable on a stream).

    Entries are sorted by (tax_id, item_pos) with the native struct order,
    then an entry is kept when its left neighbour has another tax ID.  The
    sorted array is built in its own projection, so the sort runs once per
    page (O(n log n)) rather than once per entry.
    """
    keys = [c for c in parsed.columns if c != "items"]
    valid = F.filter(_with_tax_ids(F.col("items")), lambda x: is_valid_tax_id(x["tax_id"]))
    keyed = F.transform(
        valid, lambda x: F.struct(x["tax_id"].alias("k"), x["item_pos"].alias("p"), x.alias("e"))
    )
    sorted_ = parsed.select(*keys, F.array_sort(keyed).alias("_sorted"))
    firsts = F.filter(
        "_sorted",
        lambda x, i: F.coalesce(F.get(F.col("_sorted"), i - 1)["k"] != x["k"], F.lit(True)),
    )
    return sorted_.select(*keys, F.transform(firsts, lambda x: x["e"]).alias("items"))


def page_items(parsed: DataFrame) -> DataFrame:
    """One row per listing entry with its page columns."""
    keys = [c for c in parsed.columns if c != "items"]
    return parsed.select(*keys, F.inline("items"))


def items_with_tax_ids(parsed: DataFrame) -> DataFrame:
    keys = [c for c in parsed.columns if c != "items"]
    return parsed.select(*keys, F.inline(_with_tax_ids(F.col("items"))))


def page_records(parsed: DataFrame, provinces: DataFrame, first_per_page: bool = True) -> DataFrame:
    """Ten-column records of parsed listing pages, plus the page position
    columns used for ordering.

    Entries need a tax ID of ten or more characters.  With ``first_per_page``
    only the first entry per tax ID of each page is kept; a caller that keeps
    the first record per province in page order anyway can skip it, since
    that first record is also the first of its page.  ``provinces`` maps
    province_key to its label and rank.
    """
    keys = [c for c in parsed.columns if c != "items"]
    if first_per_page and parsed.isStreaming:
        kept = first_per_tax_id(parsed).select(*keys, F.inline("items"))
    else:
        items = parsed.select(*keys, F.inline("items")).withColumn("tax_id", tax_id_from_title("title"))
        kept = items.where(is_valid_tax_id("tax_id"))
        if first_per_page:
            # Partitioned by page: after the copy dedup on page_id this needs
            # no further shuffle, and each window holds one page's entries.
            in_page = Window.partitionBy("page_id", "tax_id").orderBy("item_pos")
            kept = kept.withColumn("_n", F.row_number().over(in_page)).where(F.col("_n") == 1).drop("_n")
    labelled = kept.join(
        provinces.select("province_key", "province", "province_rank"), "province_key", "left"
    )
    return labelled.select(
        "page_id",
        "item_pos",
        "tax_id",
        "name",
        F.lit("").alias("founded_year"),
        F.lit("").alias("phone"),
        F.lit("").alias("email"),
        clean_address(F.col("address_text")).alias("address"),
        F.lit("").alias("industry"),
        F.coalesce(F.col("province"), F.lit("")).alias("province"),
        detail_link(F.col("href")).alias("detail_href"),
        format_timestamp("fetched_at").alias("crawled_at"),
        "province_key",
        "page_num",
        "province_rank",
        "fetched_at",
    )


def record_columns(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_COLUMNS)
