"""Malformed pages, unnumbered pages and rare values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from small_frames import one_column

from bizdir.functions import fields, html, text
from bizdir.plans import listing

ENTRY = '<ul class="hsdn"><li><h3><a href="/x-1" title="{id} - Co">Co</a></h3><div>Road 1</div></li></ul>'


def test_deep_and_odd_markup_keeps_its_entries():
    deep = "<b>" * 5000
    items = html.detail_entries(f'<ul class="hsct"><li>Phone{deep}</li></ul>')
    assert items[0][0].startswith("<li>Phone<b><b>") and items[0][1] == "Phone"
    for odd in ("<![foo bar]>", "<![ x]>", "<![CDATA[x]]>", "<![if IE]>"):
        assert len(html.listing_entries(odd + ENTRY.format(id="0101234567"))) == 1


def test_rare_values(spark):
    frame = one_column(spark, ["420302206c342c", "420302206c342c\u0085", "/", "", "\u01ff\u01fd\u1e9b\u0110"])
    rows = frame.select(
        fields.decode_email("v"), fields.detail_url("v", "http://d"), text.fold_accents("v")
    ).collect()
    assert [r[0] for r in rows[:2]] == ["a@b.vn", ""]
    assert [r[1] for r in rows[2:4]] == ["http://d/", ""]
    assert rows[4][2] == "\u00f8\u00e6\u017fd"


def test_fetch_time_keeps_its_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.range(1).select(F.expr("timestamp_ntz'2026-03-08 02:30:00.5'").alias("t"))
        assert frame.select(fields.format_timestamp("t")).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.fixture
def unnumbered(spark, tmp_path):
    """A made-up store with one numbered page and, in two copies, one without a number."""
    day = datetime.datetime(2026, 1, 1)
    pages = [
        (1, "north", 1, ENTRY.format(id="0100000001"), day),
        (2, "north", None, ENTRY.format(id="0100000002"), day),
        (3, "north", None, ENTRY.format(id="0100000003"), day + datetime.timedelta(1)),
        (4, "south", 1, ENTRY.format(id="0100000003"), day),
    ]
    spark.createDataFrame(pages, "page_id long, province_key string, page_num int, html string, fetched_at timestamp_ntz").selectExpr(
        "page_id", "'u' url", "html", "'listing' kind", "province_key", "page_num", "'u' final_url", "200 status", "fetched_at"
    ).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    settings = [("north", "North", "/n", 1, True, 1, 5), ("south", "South", "/s", 2, True, 1, 5)]
    spark.createDataFrame(
        settings,
        "province_key string, province string, path string, province_rank int, enabled boolean, start_page int, quota int",
    ).write.parquet(f"{tmp_path}/province_settings.parquet")
    stored = "tax_id name founded_year phone email address industry province detail_href crawled_at".split()
    spark.createDataFrame([], ", ".join(f"{c} string" for c in stored) + ", seq struct<batch_no: long>").write.parquet(
        f"{tmp_path}/listing_snapshot.parquet"
    )
    return str(tmp_path)


def test_unnumbered_pages_count(spark, unnumbered):
    expected = {("North", "0100000001"), ("North", "0100000003"), ("South", "0100000003")}
    for job in (listing.dedup_keep_first, listing.new_companies, listing.province_quota):
        assert {(r.province, r.tax_id) for r in job(spark, unnumbered).collect()} == expected
    assert listing.cross_province_companies(spark, unnumbered).first()[:] == ("0100000003", 2, "South")
    assert {tuple(r) for r in listing.approx_companies_by_province(spark, unnumbered).collect()} == {("North", 2.0), ("South", 1.0)}
    filled = {r[0]: r[1] for r in listing.listing_fill_report(spark, unnumbered).collect()}
    assert filled["name"] == 2
    assert [tuple(r) for r in listing.listing_page_changes(spark, unnumbered).collect()] == [("north", None, 2, 1, 1)]
