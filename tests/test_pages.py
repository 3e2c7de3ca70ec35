"""Page walk and per-page reductions on hand-made pages.

The pages below are made up for the tests; every value is invented."""

from __future__ import annotations

from datetime import datetime

from bizdir.functions.html import detail_entries, listing_entries
from bizdir.operators.detail import page_fields
from bizdir.operators.listing import page_records
from bizdir.operators.parse import parse_detail_pages, parse_listing_pages

LISTING_PAGE = """
<ul class="wide hsdn">
  <li><h3><a href="/co-a/" title="0100000001 - A">Công ty <b>A</b></a></h3>
      <div>Địa chỉ: 1 Phố A , Hà Nội<br>Mã số thuế: 0100000001</div></li>
  <li><h3><a href="/copy" title="0100000001 - Copy">Copy</a></h3></li>
  <li><h3><a href="/short" title="010000002 - Short">Short</a></h3></li>
  <li><h3><a title="0100000003 - No link">No link</a></h3></li>
  <li>Advert</li>
  <li><h3><a href="co-b" title="ABCDEFGHIJ - B">B &amp; C</a></h3>
      <ul><li><h3><a href="/n" title="0100000004 - Nested">Nested</a></h3></li></ul></li>
</ul>
<ul class="hsdn"><li><h3><a href="/z" title="0100000005 - Z">Second list</a></h3></li></ul>
"""

DETAIL_PAGE = """
<ul class="hsct"><li>Điện thoại: 0900000009</li></ul>
<div class="company-details"><ul class="hsct">
  <li><i class="fa fa-phone"></i> chưa có</li>
  <li><i>0900000008</i> Điện thoại: 0900000001</li>
  <li>Email: first@example.com</li>
  <li><i class="fa fa-envelope"></i><a class="__cf_email__" data-cfemail="420302206c342c">hidden</a></li>
  <li>Ngày cấp: 05/03/2015</li>
  <li>Ngày thành lập: 2010</li>
  <li><i class="fa fa-tags"></i> Ngành nghề: Bán lẻ điện thoại</li>
  <li>Lĩnh vực: Xây dựng</li>
</ul></div>
"""

WHEN = datetime(2026, 3, 2, 8, 30, 5)


def test_listing_walk_keeps_direct_entries_of_first_list():
    entries = listing_entries(LISTING_PAGE)
    assert [e[2] for e in entries] == ["Công tyA", "Copy", "Short", "B & C"]
    assert entries[0][3] == "Địa chỉ: 1 Phố A , Hà Nội Mã số thuế: 0100000001"
    assert entries[3][0] == "co-b"


def test_listing_walk_without_list_gives_nothing():
    assert listing_entries("<html><ul class='hsdnx'><li>x</li></ul></html>") == []
    assert listing_entries("") == []


def test_listing_records(spark):
    pages = spark.createDataFrame(
        [(1, "hn", 1, WHEN, LISTING_PAGE)],
        "page_id bigint, province_key string, page_num int, fetched_at timestamp_ntz, html string",
    )
    provinces = spark.createDataFrame([("hn", "Hà Nội", 0)], "province_key string, province string, province_rank int")
    rows = page_records(parse_listing_pages(pages), provinces).orderBy("item_pos").collect()
    assert [(r.tax_id, r.name, r.address, r.detail_href) for r in rows] == [
        ("0100000001", "Công tyA", "1 Phố A, Hà Nội", "co-a"),
        ("ABCDEFGHIJ", "B & C", "", "co-b"),
    ]
    assert rows[0].province == "Hà Nội" and rows[0].crawled_at == "2026-03-02 08:30:05"
    assert rows[0].phone == rows[0].email == rows[0].founded_year == rows[0].industry == ""


def test_detail_walk():
    items = detail_entries(DETAIL_PAGE)
    assert len(items) == 8
    assert items[1][1] == "Điện thoại: 0900000001"
    assert "<i>0900000008</i>" in items[1][0]
    assert items[3][2] == "420302206c342c"


def test_detail_walk_nested_item_loses_icons_to_parent():
    page = '<ul class="hsct"><li><i>x</i> A <ul><li><i class="fa-phone">y</i> B</li></ul></li></ul>'
    items = detail_entries(page)
    assert [i[1] for i in items] == ["A B", "B"]
    assert "fa-phone" in items[0][0] and "fa-phone" not in items[1][0]


def _fields(spark, pages):
    df = spark.createDataFrame(
        [(i, f"u{i}", WHEN, html) for i, html in enumerate(pages)],
        "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    )
    return [r.asDict() for r in page_fields(parse_detail_pages(df)).orderBy("page_id").collect()]


def test_detail_fields(spark):
    (row,) = _fields(spark, [DETAIL_PAGE])
    assert (row["phone"], row["email"], row["founded_year"], row["industry"]) == (
        "0900000001", "a@b.vn", "2015", "Xây dựng",
    )


def _email_item(value):
    if value.startswith("enc:"):
        return f'<li>Email: <span class="__cf_email__" data-cfemail="{value[4:]}">x</span></li>'
    return f"<li>Email: {value}</li>"


def test_email_precedence(spark):
    x, y, z = "x@e.vn", "y@e.vn", "z@e.vn"
    enc_y = "enc:42" + "".join(f"{ord(c) ^ 0x42:02x}" for c in y)
    enc_x = "enc:42" + "".join(f"{ord(c) ^ 0x42:02x}" for c in x)
    cases = [
        ([x, y], x),
        ([x, enc_y, z], y),
        ([enc_x, enc_y], y),
        ([x, "enc:420"], ""),
        ([x, "enc:420", z], z),
    ]
    pages = ['<ul class="hsct">' + "".join(_email_item(v) for v in items) + "</ul>" for items, _ in cases]
    got = [r["email"] for r in _fields(spark, pages)]
    assert got == [want for _, want in cases]


def test_page_without_items_gives_empty_row(spark):
    (row,) = _fields(spark, ["<html><body>nothing here</body></html>"])
    assert (row["phone"], row["email"], row["founded_year"], row["industry"]) == ("", "", "", "")


def test_in_place_reduction_matches_exploded(spark):
    from bizdir.operators.detail import page_fields_in_place

    x, y = "x@e.vn", "y@e.vn"
    enc_y = "enc:42" + "".join(f"{ord(c) ^ 0x42:02x}" for c in y)
    pages = [
        DETAIL_PAGE,
        '<ul class="hsct">' + "".join(_email_item(v) for v in [x, enc_y, "z@e.vn"]) + "</ul>",
        '<ul class="hsct">' + "".join(_email_item(v) for v in [x, "enc:420"]) + "</ul>",
        "<p>no items</p>",
    ]
    df = spark.createDataFrame(
        [(i, f"u{i}", WHEN, html) for i, html in enumerate(pages)],
        "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    )
    parsed = parse_detail_pages(df)
    a = sorted(page_fields(parsed).collect())
    b = sorted(page_fields_in_place(parsed).collect())
    assert a == b


def test_page_folder_reads_as_page_rows(spark, tmp_path):
    """Saved pages in a folder become page rows that the listing walk reads.
    The pages are made up for the test."""
    from bizdir.operators.listing import page_items
    from bizdir.operators.pages import ok_listing_pages
    from bizdir.operators.parse import parse_listing_pages
    from bizdir.sources.html_folder import read_page_folder

    entry = '<li><h3><a href="cong-ty-a-1" title="0101010101 - Cty A">Cty A</a></h3><div>Số 1</div></li>'
    files = {
        "p/lam-giang.html": f'<ul class="hsdn">{entry}</ul>',
        "p/lam-giang/page-3.html": '<ul class="hsdn"></ul>',
        "cong-ty-a-1.html": '<div class="detail"><ul class="hsct"><li>x</li></ul></div>',
    }
    for name, body in files.items():
        path = tmp_path / "site" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    (tmp_path / "site" / "notes.txt").write_text("not a page")
    pages = read_page_folder(spark, str(tmp_path / "site"), "https://directory.example")
    got = sorted(
        (r.url, r.kind, r.province_key, r.page_num, r.status)
        for r in pages.select("url", "kind", "province_key", "page_num", "status").collect()
    )
    assert got == [
        ("https://directory.example/cong-ty-a-1", "detail", None, None, 200),
        ("https://directory.example/p/lam-giang", "listing", "lam-giang", 1, 200),
        ("https://directory.example/p/lam-giang/page-3", "listing", "lam-giang", 3, 200),
    ]
    assert pages.select("page_id").distinct().count() == 3
    items = page_items(parse_listing_pages(ok_listing_pages(pages)))
    assert [(r.page_num, r.href, r.name) for r in items.collect()] == [(1, "cong-ty-a-1", "Cty A")]
