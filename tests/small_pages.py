"""A small made-up page store: two provinces, replaced copies and a missing page."""

from __future__ import annotations

import datetime

PAGE = (
    "page_id long, url string, html string, kind string, province_key string, page_num int, "
    "final_url string, status int, fetched_at timestamp_ntz"
)
SETTINGS = (
    "province_key string, province string, path string, province_rank int, enabled boolean, "
    "start_page int, quota int"
)


def listing_page(page_id, province, number, ids, day=1):
    entries = "".join(
        f'<li><h3><a href="/{i}-co" title="{i} - Co {i}">Co {i}</a></h3><div>Road 1</div></li>' for i in ids
    )
    url = f"https://directory.example/{province}/page-{number}"
    time = datetime.datetime(2026, 1, 1) + datetime.timedelta(days=day - 1)
    return page_id, url, f'<ul class="hsdn">{entries}</ul>', "listing", province, number, url, 200, time


def detail_page(page_id, tax_id, phone, day=1):
    url = f"https://directory.example/{tax_id}-co"
    time = datetime.datetime(2026, 1, 1) + datetime.timedelta(days=day - 1)
    html = f'<ul class="hsct"><li><i class="fa fa-phone"></i>Phone: {phone}</li></ul>'
    return page_id, url, html, "detail", None, None, url, 200, time


A, B, C, D, E = (f"010000000{i}" for i in range(1, 6))
FIRST = [
    listing_page(1, "north", 1, [C]),
    listing_page(2, "north", 1, [A], day=2),  # replaces page 1
    listing_page(3, "north", 2, [B, A]),
    listing_page(4, "north", 4, [D]),  # page 3 is missing
    listing_page(5, "south", 1, [E]),  # disabled
    detail_page(6, A, "0901234567"),
    detail_page(7, A, "0907654321", day=2),
    detail_page(8, E, "0900000000"),
]


def ids(frame, column="tax_id"):
    return sorted(r[0] for r in frame.select(column).collect())
