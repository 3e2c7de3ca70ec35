"""Merge, backlog, crawl-state and report jobs on small hand-made tables.

Capital letters stand for tax IDs; all values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizdir.operators import backlog as B
from bizdir.operators.merge import backfill_links, keep_last, merge_counts, overlay_attempts, upsert
from bizdir.operators.pages import detail_outcome
from bizdir.schema import RECORD_COLUMNS, SEQ_TYPE

REC = ", ".join(f"{c} string" for c in RECORD_COLUMNS) + f", seq {SEQ_TYPE}"


def records(spark, rows):
    """rows: (tax_id, province, phone, detail_href, batch, pos)."""
    data = []
    for tax_id, province, phone, href, batch, pos in rows:
        rec = {c: "" for c in RECORD_COLUMNS}
        rec.update(tax_id=tax_id, province=province, phone=phone, detail_href=href)
        data.append(tuple(rec[c] for c in RECORD_COLUMNS) + ((batch, None, None, pos),))
    return spark.createDataFrame(data, REC)


def by_id(df, *cols):
    return {r.tax_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_upsert_and_counts(spark):
    old = records(spark, [("A", "P", "p1", "", 1, 0), ("B", "P", "", "", 1, 1)])
    new = records(spark, [("A", "P", "", "", 2, 0), ("C", "P", "", "", 2, 1)])
    assert by_id(upsert(old, new), "phone") == {"A": ("",), "B": ("",), "C": ("",)}
    (row,) = merge_counts(old, new).collect()
    assert tuple(row) == (2, 2, 4, 3, 1)


def test_upsert_twice_changes_nothing(spark):
    old = records(spark, [("A", "P", "p1", "", 1, 0), ("B", "P", "", "", 1, 1)])
    new = records(spark, [("A", "P", "", "", 2, 0), ("C", "P", "x", "", 2, 1)])
    once = upsert(old, new)
    twice = upsert(once, new)
    assert sorted(once.select(*RECORD_COLUMNS).collect()) == sorted(twice.select(*RECORD_COLUMNS).collect())


def test_backfill_only_without_any_link(spark):
    listing = records(spark, [("A", "P", "", "la", 1, 0), ("B", "P", "", "lb", 1, 1)])
    bare = records(spark, [("A", "P", "", "", 1, 0), ("B", "P", "", "", 1, 1)])
    listing_a = records(spark, [("A", "P", "", "la", 1, 0)])
    assert by_id(backfill_links(bare, listing_a), "detail_href") == {"A": ("la",), "B": ("",)}
    linked = records(spark, [("A", "P", "", "x", 1, 0), ("B", "P", "", "", 1, 1)])
    assert by_id(backfill_links(linked, listing), "detail_href") == {"A": ("x",), "B": ("",)}


def test_overlay_attempts(spark):
    master = records(spark, [("A", "P", "p", "", 1, 0)]).withColumn("email", F.lit("e"))
    attempts = spark.createDataFrame(
        [("A", "q", "", "", "", (1, None, None, 0)), ("Z", "z", "z", "", "", (1, None, None, 1))],
        f"tax_id string, phone string, email string, founded_year string, industry string, seq {SEQ_TYPE}",
    )
    assert by_id(overlay_attempts(master, attempts), "phone", "email") == {"A": ("q", "e")}


def test_settled_and_pending(spark):
    attempts = spark.createDataFrame(
        [("A", "", "a@x.vn", ""), ("B", " ", "", "1999")],
        "tax_id string, phone string, email string, founded_year string",
    )
    master = records(
        spark, [("A", "P", "", "la", 1, 0), ("B", "P", "", "lb", 1, 1), ("C", "P", "", "lc", 1, 2),
                ("D", "P", "", "", 1, 3)]
    )
    pending = B.pending_companies(master, B.settled_keys(attempts))
    assert sorted(r.tax_id for r in pending.collect()) == ["B", "C"]
    pending_no_retry = B.pending_companies(master, B.settled_keys(attempts, retry=False))
    assert sorted(r.tax_id for r in pending_no_retry.collect()) == ["C"]


def test_pending_offset(spark):
    pending = records(spark, [("A", "P", "", "a", 1, 0), ("B", "P", "", "b", 1, 1), ("C", "P", "", "c", 1, 2)])
    def ids(n):
        return sorted(r.tax_id for r in B.offset_rows(pending, ["seq", "tax_id"], n).collect())
    assert ids(1) == ["A", "B", "C"] and ids(3) == ["C"] and ids(9) == []


def test_response_outcomes(spark):
    df = spark.createDataFrame(
        [("https://elsewhere.test/x", 403, ""), ("https://directory.example/a", 200, "Just a moment..."),
         ("https://directory.example/b", 200, "<html>"), ("https://directory.example/c", 404, None),
         (None, 200, "x")],
        "final_url string, status int, html string",
    )
    got = [r[0] for r in df.select(detail_outcome()).collect()]
    assert got == ["offsite", "blocked", "ok", "error", "offsite"]


def test_keep_last_takes_whole_row(spark):
    rows = records(spark, [("A", "P", "p", "h", 1, 0), ("A", "P", "", "", 2, 0)])
    assert by_id(keep_last(rows, ["tax_id"]), "phone", "detail_href") == {"A": ("", "")}
