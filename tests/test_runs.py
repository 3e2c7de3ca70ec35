"""First and later runs over a small made-up page store, with hand-worked results."""

from __future__ import annotations

from small_pages import FIRST, PAGE, ids
from bizdir.plans import enrich, pages


def test_stored_pages_keep_one_of_each_delivery(spark, folder):
    spark.createDataFrame(FIRST[:2], PAGE).write.mode("append").parquet(f"{folder}/crawl_pages.parquet")
    assert ids(pages.stored_pages(spark, folder), "page_id") == list(range(1, 9))
    assert pages.validate_pages(spark, folder).count() == 0
