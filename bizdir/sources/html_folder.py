"""Saved HTML pages in a folder, read as rows of the page store.

A folder saved from the directory site holds one file per page, at the
site path of its URL: ``p/<province>.html`` and ``p/<province>/page-N.html``
for listing pages, ``<slug>-<digits>.html`` for detail pages.  Each file
becomes one page row: its URL is the base URL plus that path, its kind,
province key and page number come from the URL, and its fetch time is the
file's modification time.  Files are read whole (one row per file, many
small files packed into each task), so the rows feed the same page jobs as
a stored page table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Listing page paths: /p/<province key>, optionally /page-<n>.
LISTING_PATH = r"^/p/([^/]+?)(?:/page-([0-9]+))?$"


def read_page_folder(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Every ``*.html`` file below ``root`` as a page row with the columns
    of the page store; ``base`` is the site's base URL, without a slash at
    the end."""
    root = root.rstrip("/")
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.html")
        .text(root)
        .select(
            F.col("value").alias("html"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
    )
    # The file's path below the folder, without its extension, is the URL path.
    site_path = F.regexp_replace(
        F.regexp_extract(F.col("file_path"), r"^.*?" + _folder_pattern(root) + r"(/.*)\.html$", 1),
        r"/index$",
        "",
    )
    key = F.regexp_extract(site_path, LISTING_PATH, 1)
    number = F.regexp_extract(site_path, LISTING_PATH, 2)
    listing = key != ""
    url = F.concat(F.lit(base), site_path)
    return files.select(
        F.xxhash64("file_path").alias("page_id"),
        url.alias("url"),
        "html",
        F.when(listing, F.lit("listing")).otherwise(F.lit("detail")).alias("kind"),
        F.when(listing, key).alias("province_key"),
        F.when(listing, F.when(number != "", number.cast("int")).otherwise(F.lit(1))).alias(
            "page_num"
        ),
        url.alias("final_url"),
        F.lit(200).alias("status"),
        F.col("modified").cast("timestamp").alias("fetched_at"),
    )


def _folder_pattern(root: str) -> str:
    """``root`` without its scheme, as a literal pattern."""
    path = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    return "\\Q" + path.lstrip("/") + "\\E"
