"""All that the stored tables and pages know of each company, field by field.

The master keeps whole rows, so a later row with blanks hides what an earlier one held.
Here every field is chosen for itself: its last value that isn't blank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.functions.fields import detail_url
from bizdir.functions.text import filled
from bizdir.operators.listing import page_records
from bizdir.plans.enrich import BASE_URL, detail_page_fields
from bizdir.plans.listing import parsed_listing_pages, provinces
from bizdir.schema import ENRICH_FIELDS, RECORD_COLUMNS
from bizdir.sources.csv import NA_VALUES
from bizdir.sources.store import Tables


def is_known(name: str) -> Column:
    """Whether a cell says anything: it isn't blank, nor a marker of a missing value."""
    return filled(F.coalesce(F.col(name), F.lit(""))) & ~F.col(name).isin(NA_VALUES)


def last_known(*tables: DataFrame) -> DataFrame:
    """One row per tax_id with the last known value of each record column, '' if there is none.

    Later tables are newer. Within one, rows are ordered by ``seq``, else by ``fetched_at`` and
    ``page_id``, and equal ones by the value. Columns that a table lacks say nothing. Each field is
    a maximum, so a company with very many rows is reduced where they lie, and repeated rows
    change nothing."""
    order = ["position", "seq", "fetched_at", "page_id"]
    placed = [
        table.select(*[c for c in table.columns if c in (*RECORD_COLUMNS, *order)], F.lit(number).alias("position"))
        for number, table in enumerate(tables)
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), placed)
    others = [c for c in RECORD_COLUMNS if c != "tax_id"]
    best = rows.groupBy("tax_id").agg(*[F.max(F.when(is_known(c), F.struct(*order, c))).alias(c) for c in others])
    return best.select("tax_id", *[F.coalesce(F.col(c)[c], F.lit("")).alias(c) for c in others])


def best_known_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Every company that any table or listing page names, with the best that is known of it.

    Its detail pages count at every link it ever had."""
    t = Tables(spark, folder)
    pages = t.pages()
    listed = page_records(parsed_listing_pages(pages), provinces(t.settings()))
    named = [t.master(), t.listing(), listed]
    links = reduce(DataFrame.union, [rows.where(is_known("detail_href")).select("tax_id", "detail_href") for rows in named])
    links = links.select("tax_id", detail_url("detail_href", BASE_URL).alias("url")).distinct()
    details = links.join(detail_page_fields(pages), "url").select("tax_id", "fetched_at", "page_id", *ENRICH_FIELDS)
    return last_known(*named, t.checkpoint(), details)
