"""From parsed detail pages to contact fields.

Items are exploded from the parsed page rows so classification and value
extraction run as generated code; the per-page reduction (first phone, year
and industry; the email precedence rule) is an aggregate that collapses a
page's items in the task that produced them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizdir.functions.fields import (
    decode_email,
    extract_email,
    extract_industry,
    extract_phone,
    extract_year,
)
from bizdir.functions.text import fold_accents

# Item kinds, first match wins: (kind, icon class in the markup, label words
# in the folded text).
ITEM_KINDS = [
    ("phone", "fa-phone", ["dien thoai"]),
    ("email", "fa-envelope", ["email"]),
    ("year", "fa-calendar", ["ngay cap", "ngay thanh lap"]),
    ("industry", "fa-tags", ["nganh nghe", "linh vuc"]),
]


def item_kind(markup: Column, folded: Column) -> Column:
    """phone, email, year, industry or none for one detail item."""
    expr = None
    for kind, icon, words in ITEM_KINDS:
        cond = markup.contains(icon)
        for word in words:
            cond = cond | folded.contains(word)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("none"))


def classify(items: DataFrame) -> DataFrame:
    """Add ``kind`` to exploded detail items (markup and text columns)."""
    markup = F.coalesce(F.col("markup"), F.lit(""))
    return items.withColumn("kind", item_kind(markup, fold_accents("text")))


def _classified(items: Column) -> Column:
    return F.transform(
        items,
        lambda x: F.struct(
            x["item_pos"].alias("item_pos"),
            x["text"].alias("text"),
            x["encoded_email"].alias("encoded_email"),
            item_kind(x["markup"], fold_accents(x["text"])).alias("kind"),
        ),
    )


def _first(items: Column, pred, field: str) -> Column:
    return F.coalesce(F.get(F.filter(items, pred), 0)[field], F.lit(""))


def page_fields_in_place(parsed: DataFrame) -> DataFrame:
    """``page_fields`` computed on each page row's item array in place: no
    aggregate, so it also runs on a stream (array functions are evaluated
    without generated code, so batch jobs use the exploded form)."""
    keys = [c for c in parsed.columns if c != "items"]
    valued = F.transform(
        _classified(F.col("items")),
        lambda x: F.struct(
            x["item_pos"].alias("item_pos"),
            x["kind"].alias("kind"),
            F.when(x["kind"] == "phone", extract_phone(x["text"])).alias("phone"),
            F.when(x["kind"] == "year", extract_year(x["text"])).alias("year"),
            F.when(x["kind"] == "industry", extract_industry(x["text"])).alias("industry"),
            (x["encoded_email"] != "").alias("encoded"),
            F.when(
                x["kind"] == "email",
                F.when(
                    x["encoded_email"] != "", decode_email(x["encoded_email"])
                ).otherwise(extract_email(x["text"])),
            ).alias("email"),
        ),
    )
    staged = parsed.select(*keys, valued.alias("_v")).withColumn(
        "_last_encoded",
        F.array_max(
            F.transform(
                F.filter("_v", lambda x: (x["kind"] == "email") & x["encoded"]),
                lambda x: x["item_pos"],
            )
        ),
    )
    v = F.col("_v")
    last = F.col("_last_encoded")
    return staged.select(
        *keys,
        _first(v, lambda x: (x["kind"] == "phone") & (x["phone"] != ""), "phone").alias("phone"),
        _first(
            v,
            lambda x: (x["kind"] == "email")
            & (last.isNull() | (x["item_pos"] >= last))
            & (x["email"] != ""),
            "email",
        ).alias("email"),
        _first(v, lambda x: (x["kind"] == "year") & (x["year"] != ""), "year").alias("founded_year"),
        _first(v, lambda x: (x["kind"] == "industry") & (x["industry"] != ""), "industry").alias(
            "industry"
        ),
    )


def page_fields(parsed: DataFrame) -> DataFrame:
    """One row per parsed detail page: phone, email, founded_year, industry.

    phone, year and industry are the first non-empty value among items of
    that kind.  For email, items before the last encoded one are discarded;
    then the first non-empty value wins, an encoded item giving its decoded
    address (possibly '') and a plain one the first address in its text.

    Items are exploded so every rule runs as generated code, then reduced per
    page.  All items of a page come out of the same task, so the aggregate
    collapses them map-side and only one row per page is shuffled; repeated
    deliveries of a page fall into the same group.
    """
    if parsed.isStreaming:
        return page_fields_in_place(parsed)
    keys = [c for c in parsed.columns if c != "items"]
    items = classify(parsed.select(*keys, F.inline_outer("items"))).withColumn(
        "encoded", F.coalesce(F.col("encoded_email"), F.lit("")) != ""
    )
    kind = F.col("kind")
    encoded = F.col("encoded")
    valued = items.select(
        *keys,
        "item_pos",
        kind.alias("kind"),
        encoded.alias("encoded"),
        F.when(kind == "phone", extract_phone("text")).alias("phone"),
        F.when(kind == "year", extract_year("text")).alias("year"),
        F.when(kind == "industry", extract_industry("text")).alias("industry"),
        F.when(
            kind == "email",
            F.when(encoded, decode_email("encoded_email")).otherwise(extract_email("text")),
        ).alias("email"),
    )

    def first(k: str, field: str):
        cond = (F.col("kind") == k) & (F.col(field) != "")
        return F.min(F.when(cond, F.struct("item_pos", F.col(field).alias("v")))).alias(f"_{field}")

    is_email = F.col("kind") == "email"
    reduced = valued.groupBy(*keys).agg(
        first("phone", "phone"),
        first("year", "year"),
        first("industry", "industry"),
        F.max(F.when(is_email & F.col("encoded"), F.struct("item_pos", F.col("email").alias("v")))).alias(
            "_last_encoded"
        ),
        F.collect_list(
            F.when(is_email & ~F.col("encoded") & (F.col("email") != ""), F.struct("item_pos", F.col("email").alias("v")))
        ).alias("_plain"),
    )
    last = F.col("_last_encoded")
    plain = F.array_sort("_plain")
    after_last = F.filter(plain, lambda x: x["item_pos"] > last["item_pos"])
    email = (
        F.when(last.isNull(), F.get(plain, 0)["v"])
        .when(last["v"] != "", last["v"])
        .otherwise(F.get(after_last, 0)["v"])
    )
    return reduced.select(
        *keys,
        F.coalesce(F.col("_phone.v"), F.lit("")).alias("phone"),
        F.coalesce(email, F.lit("")).alias("email"),
        F.coalesce(F.col("_year.v"), F.lit("")).alias("founded_year"),
        F.coalesce(F.col("_industry.v"), F.lit("")).alias("industry"),
    )


def latest_by_url(fields: DataFrame) -> DataFrame:
    """The latest page (greatest fetched_at, then page_id) of each url.

    An aggregate, so a url fetched many times is reduced map-side.
    """
    rest = [c for c in fields.columns if c != "url"]
    return (
        fields.groupBy("url")
        .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("_p"))
        .select("url", "_p.*")
    )


def detail_items(parsed: DataFrame) -> DataFrame:
    keys = [c for c in parsed.columns if c != "items"]
    return parsed.select(*keys, F.inline("items"))


def classified_items(parsed: DataFrame) -> DataFrame:
    """One row per detail item with its ``kind``."""
    return classify(detail_items(parsed))
