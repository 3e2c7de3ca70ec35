"""Where builds and enrichments get their pages from.

Both first choose pages by what is known of them without their bodies, and then read only
the bodies they chose. A plain page table (``PageTable``) has to be scanned to learn which
pages are usable. A ``PageStore`` keeps that in an index:

* ``bodies`` holds the whole pages, in folders by load and shelf (usable listing pages,
  usable detail pages, the rest), and within those in buckets by page_id;
* ``index`` holds the same rows without bodies, with each page's outcome.

Spark joins chosen ids to the buckets where they lie, so no page body is moved again after
its load, however many ids there are.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.operators.pages import (
    PAGE_COLUMNS,
    SITE_TOKEN,
    marked,
    ok_detail_pages,
    ok_listing_pages,
    page_outcome,
)
from bizdir.sources.store import Tables, write_table

# Buckets of a new store; choose so many that a load's bucket holds about 1 GB.
BUCKETS = 16

PAGE_TYPES = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "kind": "string",
    "province_key": "string",
    "page_num": "int",
    "final_url": "string",
    "status": "int",
    "fetched_at": "timestamp_ntz",
    "outcome": "string",
}


class PageTable:
    """A plain table of page fetches."""

    def __init__(self, pages: DataFrame, site_token: str = SITE_TOKEN):
        self.usable = {"listing": ok_listing_pages(pages), "detail": ok_detail_pages(pages, site_token)}

    def known(self, kind: str) -> DataFrame:
        """What is known of the usable pages of a kind, without their bodies."""
        return self.usable[kind].drop("html")

    def bodies(self, kind: str, chosen: DataFrame) -> DataFrame:
        """The ``chosen`` pages (rows of ``known``) with their bodies, and perhaps a few others of that kind."""
        return marked(self.usable[kind], chosen).where("marked").drop("marked")


class PageStore:
    """The page store under ``path``, made with ``buckets`` buckets if there is none yet."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS, site_token: str = SITE_TOKEN):
        self.spark, self.path, self.site_token = spark, path.rstrip("/"), site_token
        known = _bucket_count(spark, self.path)
        self.buckets = known or buckets
        self.body_table = self._open("bodies", list(PAGE_TYPES), known is None)
        self.index_table = self._open("index", [c for c in PAGE_TYPES if c != "html"], known is None)
        if known is None:
            write_table(spark.range(1).select(F.lit(buckets).alias("buckets")), f"{self.path}/layout")

    def _open(self, name: str, columns: list[str], new: bool) -> str:
        """Make the table known to this session, with all loads it has by now."""
        place = f"{self.path}/{name}"
        table = f"pages_{name}_{hashlib.md5(place.encode()).hexdigest()}"
        if not self.spark.catalog.tableExists(table):
            typed = ", ".join(f"{c} {PAGE_TYPES[c]}" for c in columns)
            quoted = place.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table} ({typed}, load bigint, shelf string) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (load, shelf) "
                f"CLUSTERED BY (page_id) INTO {self.buckets} BUCKETS LOCATION '{quoted}'"
            )
        if new:
            self.spark.table(table).limit(0).write.insertInto(table)  # makes the folder
        else:
            self.spark.sql(f"MSCK REPAIR TABLE {table}")
        return table

    def index(self) -> DataFrame:
        """One row per stored page: all but its body, its outcome, load and shelf."""
        return self.spark.table(self.index_table)

    def pages(self) -> DataFrame:
        """All stored pages, one row per page_id."""
        return self.spark.table(self.body_table).select(*PAGE_COLUMNS)

    def add(self, pages: DataFrame, load: int) -> None:
        """Store the pages that no other load holds, as load number ``load``.

        Repeated deliveries add nothing, nor does the same load again. The ids of
        earlier loads are read from the index where they lie; nothing is kept in memory
        between loads. The arriving pages are read once: copies of a page meet in its
        bucket, so they are dropped there."""
        outcome = page_outcome(self.site_token)
        shelf = F.when(outcome == "ok", F.col("kind")).otherwise("rest")
        dealt = pages.select(*PAGE_COLUMNS).repartition(self.buckets, "page_id").dropDuplicates(["page_id"])
        earlier = self.index().where(F.col("load") != load).select("page_id").hint("shuffle_hash")
        new = dealt.join(earlier, "page_id", "left_anti").select(
            *PAGE_COLUMNS, outcome.alias("outcome"), F.lit(load).cast("bigint").alias("load"), shelf.alias("shelf")
        )
        new.write.insertInto(self.body_table, overwrite=True)
        stored = self.spark.table(self.body_table).where(F.col("load") == load).drop("html")
        stored.write.insertInto(self.index_table, overwrite=True)

    def known(self, kind: str) -> DataFrame:
        return self.index().where(F.col("shelf") == kind)

    def bodies(self, kind: str, chosen: DataFrame) -> DataFrame:
        """The ``chosen`` pages (rows of ``known``) with their bodies. Only loads with a chosen page are read."""
        loads = [row.load for row in chosen.select("load").distinct().collect()]
        shelf = self.spark.table(self.body_table).where((F.col("shelf") == kind) & F.col("load").isin(loads))
        return shelf.join(chosen.select("page_id").hint("shuffle_hash"), "page_id", "left_semi")


def _bucket_count(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.parquet(f"{path}/layout").first().buckets
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def page_source(tables: Tables) -> PageTable | PageStore:
    """The folder's page store, if it has one, else its plain page table."""
    store = f"{tables.folder}/page_store"
    if tables.until is None and _bucket_count(tables.spark, store):
        return PageStore(tables.spark, store)
    return PageTable(tables.pages())


def as_source(pages: DataFrame | PageTable | PageStore, site_token: str = SITE_TOKEN) -> PageTable | PageStore:
    return PageTable(pages, site_token) if isinstance(pages, DataFrame) else pages
