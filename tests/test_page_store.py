"""The page store: one copy of each page, and bodies that stay where they are."""

from __future__ import annotations

from pyspark.sql import functions as F
from small_pages import FIRST, PAGE, C, ids, listing_page
from bizdir.plans import enrich, listing, pages
from bizdir.sources.page_store import PageStore


def test_repeats_and_replays_add_nothing(spark, tmp_path):
    store = PageStore(spark, f"{tmp_path}/store", buckets=3)
    store.add(spark.createDataFrame([*FIRST, FIRST[0]], PAGE), 0)
    later = spark.createDataFrame([FIRST[1], listing_page(9, "north", 3, [C])], PAGE)
    for _ in range(2):
        store.add(later, 1)
    assert ids(store.pages(), "page_id") == [*range(1, 9), 9]
    assert ids(store.index().where("load = 1"), "page_id") == [9]
    assert sorted(store.pages().collect()) == sorted(spark.createDataFrame([*FIRST, later.collect()[1]], PAGE).collect())


def test_a_load_reads_each_arriving_page_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    arriving = spark.createDataFrame([*FIRST, FIRST[0]], PAGE)
    store = PageStore(spark, f"{tmp_path}/store", buckets=3)
    store.add(arriving.mapInArrow(counted, arriving.schema), 0)
    assert read.value == len(FIRST) + 1
    assert ids(store.pages(), "page_id") == [*range(1, 9)]


def test_fetch_times_do_not_depend_on_the_session(spark, folder):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    for other in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", other)
        stored = pages.stored_pages(spark, folder).select("page_id", F.col("fetched_at").cast("string"))
        items = listing.listing_items(spark, folder).select("page_id", F.col("fetched_at").cast("string"))
        found.append((sorted(stored.collect()), sorted(items.collect())))
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and found[0][0][0].fetched_at == "2026-01-01 00:00:00"
