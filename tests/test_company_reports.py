"""Reports on a small made-up directory whose master and attempts are stored already."""

from __future__ import annotations

import pytest
from small_pages import PAGE, A, B, C, D, E, detail_page, listing_page

from bizdir.plans import best_known, enrich
from bizdir.schema import RECORD_COLUMNS, SEQ_TYPE


def record(tax_id, position, **cells):
    return tuple({"tax_id": tax_id, **cells}.get(c, "") for c in RECORD_COLUMNS) + ((1, 1, 1, position),)


@pytest.fixture
def directory(spark, folder):
    """A was tried without success and has a page since; B is settled; C shares B's phone; E moved to North."""
    columns = ", ".join(f"{c} string" for c in RECORD_COLUMNS) + f", seq {SEQ_TYPE}"
    master = [
        record(A, 0, name="A", detail_href=f"{A}-co", industry="Trade"),
        record(B, 1, name="B", detail_href=f"/{B}-co/", province="North", email="x@One.test"),
        record(C, 2, name="C", phone="090 1234567", email="y@one.test ", province="South"),
        record(E, 3, name="E", province="South", founded_year="1999"),
        record(E, 4, name="E2", province="South", founded_year="NA"),
    ]
    attempts = [(A, "", "", "", "", (1, None, None, 0)), (B, "0901234567", "", "", "Trade ", (1, None, None, 1))]
    spark.createDataFrame(master, columns).write.parquet(f"{folder}/master_snapshot.parquet")
    spark.createDataFrame(
        attempts, f"tax_id string, phone string, email string, founded_year string, industry string, seq {SEQ_TYPE}"
    ).write.parquet(f"{folder}/enrich_checkpoint.parquet")
    more = [listing_page(30, "north", 3, [E], day=2), detail_page(31, B, "0909999999", day=5)]
    spark.createDataFrame(more, PAGE).write.mode("append").parquet(f"{folder}/crawl_pages.parquet")
    return folder


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*(columns or frame.columns)).collect())


def test_details_are_laid_over_pending_companies(spark, directory):
    expected = [(A, "0907654321"), (B, "0901234567"), (C, "090 1234567"), (E, "")]
    assert rows(enrich.overlay_details(spark, directory), "tax_id", "phone") == expected


def test_enrichment_reports(spark, directory):
    assert rows(enrich.enrichment_delta(spark, directory), "tax_id", "field", "old_value", "new_value") == [
        (A, "phone", "", "0907654321"), (B, "industry", "", "Trade "), (B, "phone", "", "0901234567"),
    ]
    assert rows(enrich.shared_contacts(spark, directory)) == [("phone", "0901234567", 2)]
    assert rows(enrich.industry_counts(spark, directory)) == [("", 2), ("Trade", 2)]
    assert rows(enrich.email_domains(spark, directory)) == [("one.test", 2)]


def test_each_field_keeps_its_last_known_value(spark, directory):
    found = {r.tax_id: r for r in best_known.best_known_companies(spark, directory).collect()}
    assert set(found) == {A, B, C, D, E}
    assert found[E].founded_year == "1999" and found[E].name == f"Co {E}" and found[E].province == "North"
    assert found[B].phone == "0909999999" and found[B].email == "x@One.test" and found[B].industry == "Trade "
    assert found[A].phone == "0907654321" and found[C].phone == "090 1234567"
