"""Possible duplicate listings and enrichment per province.

All names, addresses and tax IDs here are made up for the tests."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from bizdir.functions.text import filled
from bizdir.plans import enrich as E
from bizdir.plans.master import possible_duplicates


def fold(s: str) -> str:
    """Brute-force key: NFD, drop marks, đ as d, lower case, one space."""
    s = unicodedata.normalize("NFD", s.lower().replace("đ", "d").replace("Đ", "d"))
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return " ".join(s.split())


def brute_force(rows):
    groups = defaultdict(list)
    for tax_id, name, address, province in rows:
        if name.strip() and address.strip():
            groups[(province, fold(name), fold(address))].append(tax_id)
    out = {}
    for key, ids in groups.items():
        parents = {t.split("-")[0] for t in ids}
        if len(parents) >= 2:
            out[key] = (len(ids), len(parents), min(ids), max(ids))
    return out


def test_possible_duplicates_match_brute_force(spark):
    rows = [
        ("0100000001", "Công ty Hoàng Anh", "Số 1 Lê Lợi, Lam Giang", "Lam Giang"),
        ("0100000002", "CÔNG TY  HOÀNG ANH ", "So 1 Le Loi,  Lam Giang", "Lam Giang"),
        ("0100000002-001", "Công ty Hoàng Anh", "Số 1 Lê Lợi, Lam Giang", "Lam Giang"),
        ("0100000003", "Đức Phát", "Số 9", "Lam Giang"),
        ("0100000003-002", "Đức Phát", "Số 9", "Lam Giang"),
        ("0200000004", "Công ty Hoàng Anh", "Số 1 Lê Lợi, Lam Giang", "Vịnh Trà"),
        ("0100000005", "", "Số 1 Lê Lợi, Lam Giang", "Lam Giang"),
        ("0100000006", "Duc Phat", "\tSố 9", "Lam Giang"),
        ("0100000007", " ", " ", "Lam Giang"),
    ]
    df = spark.createDataFrame(rows, "tax_id string, name string, address string, province string")
    got = {
        (r.province, r.name_key, r.address_key): (r.companies, r.parents, r.first_tax_id, r.last_tax_id)
        for r in possible_duplicates(df).collect()
    }
    assert got == brute_force(rows)
    assert got[("Lam Giang", "cong ty hoang anh", "so 1 le loi, lam giang")] == (
        3, 2, "0100000001", "0100000002-001",
    )
    assert got[("Lam Giang", "duc phat", "so 9")][:2] == (3, 2)


def test_enrichment_by_province_adds_up(spark, data_dir):
    from bizdir.sources.store import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    checkpoint = t.checkpoint()
    e = E.enrich(t.master(), t.listing(), checkpoint, t.pages())
    per = E.province_enrichment(e)
    sums = per.agg(*[F.sum(c).alias(c) for c in per.columns if c != "province"]).first()
    progress = E.progress_counts(e, checkpoint).first()
    assert (sums.companies, sums.linked, sums.pending, sums.met) == (
        progress.total, progress.linked, progress.pending, progress.done,
    )
    enriched = e.enriched
    for f in ("phone", "email", "founded_year", "industry"):
        assert sums[f"with_{f}"] == enriched.where(filled(f)).count()
    assert per.select("province").distinct().count() == per.count()


def test_stale_companies_match_brute_force(spark, data_dir):
    from datetime import timedelta

    from bizdir.plans.listing import listing_items, stale_companies
    from bizdir.functions.fields import is_valid_tax_id, tax_id_from_title
    from bizdir.operators.merge import keep_last
    from bizdir.sources.store import Tables

    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    newest = t.pages().select(F.max("fetched_at")).first()[0]
    items = listing_items(spark, folder).select(
        tax_id_from_title("title").alias("tax_id"), F.col("fetched_at").cast("timestamp_ntz")
    ).where(is_valid_tax_id("tax_id"))
    last = {}
    for r in items.collect():
        last[r.tax_id] = max(last.get(r.tax_id, r.fetched_at), r.fetched_at)
    master = keep_last(t.master(), ["tax_id"]).collect()
    for days in (0, 30, 365):
        cutoff = newest - timedelta(days=days)
        want = sorted(
            (m.tax_id, last.get(m.tax_id)) for m in master
            if m.tax_id not in last or last[m.tax_id] < cutoff
        )
        got = stale_companies(spark, folder, days).select(
            "tax_id", F.col("last_listed").cast("timestamp_ntz")
        ).collect()
        assert sorted((r[0], r[1]) for r in got) == want
