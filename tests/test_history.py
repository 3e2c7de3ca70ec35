"""Company versions, daily churn and compaction against brute force on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from bizdir.operators.history import company_versions, daily_churn
from bizdir.operators.pages import needed_pages

START = datetime(2024, 3, 1)


def test_versions_follow_runs_of_equal_values(spark):
    rng = random.Random(3)
    rows = [
        (str(rng.randrange(4)), rng.choice("ab"), rng.choice(["", "x"]), "p", START + timedelta(hours=rng.randrange(9)), i)
        for i in range(60)
    ]
    columns = "tax_id string, name string, address string, province_key string, fetched_at timestamp_ntz, page_id long"
    expected = set()
    for tax_id, seen in groupby(sorted(rows, key=lambda r: (r[0], r[4], r[5])), key=lambda r: r[0]):
        for version, (values, run) in enumerate(groupby(seen, key=lambda r: r[1:4]), 1):
            times = [r[4] for r in run]
            expected.add((tax_id, version, *values, times[0], times[-1], len(times)))
    assert {tuple(r) for r in company_versions(spark.createDataFrame(rows, columns)).collect()} == expected


def test_churn_counts_what_the_standing_copies_name(spark):
    rng = random.Random(5)
    copies = [
        (rng.choice(["p", "q", None]), rng.choice([1, 2, None]), START + timedelta(hours=rng.randrange(200)), i, rng.sample("abcde", rng.randrange(4)))
        for i in range(60)
    ]
    columns = "province_key string, page_num int, fetched_at timestamp_ntz, page_id long, ids array<string>"
    expected = set()
    for province in ("p", "q", None):
        own = sorted((c for c in copies if c[0] == province), key=lambda c: (c[2], c[3]))
        before = set()
        for day in sorted({c[2].date() for c in own}):
            standing = {c[1]: c[4] for c in own if c[2].date() <= day}
            now = {company for ids in standing.values() for company in ids}
            expected.add((day, province, len(now - before), len(before - now), len(now)))
            before = now
    assert {tuple(r) for r in daily_churn(spark.createDataFrame(copies, columns)).collect()} == expected


def test_compaction_keeps_the_latest_ok_page_of_each_place(spark):
    ok, bad = "<p class=hsdn>", "<p>"

    def page(page_id, html, kind, url="https://directory.example/a", province=None, number=None, hour=0):
        return page_id, url, html, kind, province, number, url, 200, START + timedelta(hours=hour)

    rows = [
        page(1, ok, "listing", province="p", number=1, hour=1),
        page(2, ok, "listing", province="p", number=1, hour=2),
        page(3, bad, "listing", province="p", number=1, hour=3),
        page(4, bad, "listing", province="p", hour=1),
        page(5, bad, "listing", province="p", hour=1),
        page(6, bad, "detail", hour=1),
        page(7, "Just a moment", "detail", hour=2),
        page(8, bad, None),
        page(9, bad, "other"),
    ]
    columns = (
        "page_id long, url string, html string, kind string, province_key string, page_num int, "
        "final_url string, status int, fetched_at timestamp_ntz"
    )
    kept = needed_pages(spark.createDataFrame(rows + rows[:6], columns))
    assert sorted(tuple(r) for r in kept.collect()) == [rows[i - 1] for i in (2, 5, 6, 8, 9)]
    assert sorted(r.page_id for r in needed_pages(kept).collect()) == [2, 5, 6, 8, 9]
