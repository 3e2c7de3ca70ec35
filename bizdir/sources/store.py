"""Reading the stored directory tables and choosing where jobs write.

A folder of stored tables holds one Parquet table per name:
``crawl_pages`` (one row per stored fetch), ``province_settings``,
``cursor_state``, ``listing_snapshot``, ``master_snapshot`` and
``enrich_checkpoint``.  Only the first two must exist: before a first run the
others count as empty, and later runs read what earlier ones wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.schema import ENRICH_FIELDS, RECORD_COLUMNS, SEQ_TYPE, conform

# A table broadcast to every task must stay below this many rows.
BROADCAST_ROW_LIMIT = 100_000


def _text_rows(columns: list[str]) -> str:
    return ", ".join([f"{c} string" for c in columns] + [f"seq {SEQ_TYPE}"])


# Tables that runs carry forward: the name a run writes each under, and its columns.
STATE_TABLES = {
    "listing_snapshot": ("listing", _text_rows(RECORD_COLUMNS)),
    "master_snapshot": ("master", _text_rows(RECORD_COLUMNS)),
    "cursor_state": ("cursors", "province_key string, next_page int"),
    "enrich_checkpoint": ("attempts", _text_rows(["tax_id", *ENRICH_FIELDS])),
}


class Tables:
    """The stored tables of one directory folder.

    ``earlier`` names the output folders of earlier runs, newest first.  A
    state table comes from the first of them that holds it, else from the
    folder itself, and is empty if no run has written it yet.  With ``fresh``
    the folder's own state tables don't count.  ``until`` leaves out pages
    fetched at that time or later."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        earlier: Sequence[str] = (),
        fresh: bool = False,
        until: datetime | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.earlier = [run.rstrip("/") for run in earlier]
        self.fresh = fresh
        self.until = until

    def read(self, name: str) -> DataFrame:
        stored = f"{self.folder}/{name}.parquet"
        if name not in STATE_TABLES:
            return self.spark.read.parquet(stored)
        written, columns = STATE_TABLES[name]
        for path in [*(f"{run}/{written}" for run in self.earlier), *([] if self.fresh else [stored])]:
            try:
                return self.spark.read.parquet(path)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return self.spark.createDataFrame([], columns)

    def pages(self) -> DataFrame:
        """Stored page fetches as delivered (copies of a page_id included)."""
        pages = self.read("crawl_pages")
        if self.until is None:
            return pages
        return pages.where(F.col("fetched_at") < F.lit(self.until.isoformat(" ")).cast("timestamp_ntz"))

    def settings(self) -> DataFrame:
        return self.read("province_settings")

    def cursors(self) -> DataFrame:
        return self.read("cursor_state")

    def listing(self) -> DataFrame:
        """Stored listing rows, ten text columns plus ``seq``, NULL as ''."""
        return conform(self.read("listing_snapshot"), RECORD_COLUMNS, keep=("seq",))

    def master(self) -> DataFrame:
        """Stored master rows, ten text columns plus ``seq``, NULL as ''; after a
        build also ``place``, the order in which it merged them."""
        return conform(self.read("master_snapshot"), RECORD_COLUMNS, keep=("seq", "place"))

    def checkpoint(self) -> DataFrame:
        """Earlier enrichment attempts: tax_id, four fields and ``seq``."""
        return conform(
            self.read("enrich_checkpoint"),
            ["tax_id", "phone", "email", "founded_year", "industry"],
            keep=("seq",),
        )


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Above the bound the frame is returned unchanged and the planner picks a
    shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/bizdir-runs/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing any earlier copy) and read it back.

    Reading back cuts the lineage so later steps do not recompute it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def drop_table(spark: SparkSession, path: str) -> None:
    """Free the space of a table that this run has written and needs no more."""
    spark.range(0).write.mode("overwrite").parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes a query's shuffle files when the query ends.

    Otherwise they stay until the driver happens to collect garbage, and the
    files of all steps of a job add up.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
