"""Split stored pages into their entries (listing) or items (detail).

The HTML walk is the one step Spark cannot express natively.  It runs as a
``mapInArrow`` task over Arrow batches: each page becomes one compact row
whose ``items`` column is an array of structs, so every later rule (tax IDs,
addresses, field extraction, per-page reductions) runs as JVM expressions on
that array without a shuffle.  Only the columns the walk needs enter Python,
and the ``html`` column goes no further than this step.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import bizdir.functions.html as html_walk
from bizdir.functions.html import detail_entries, listing_entries

# The task functions travel with the job by value, so executors need only
# PySpark and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(html_walk)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_ITEM = "struct<item_pos:int,href:string,title:string,name:string,address_text:string>"
DETAIL_ITEM = "struct<item_pos:int,markup:string,text:string,encoded_email:string>"

_LISTING_ARROW = pa.list_(
    pa.struct(
        [
            ("item_pos", pa.int32()),
            ("href", pa.string()),
            ("title", pa.string()),
            ("name", pa.string()),
            ("address_text", pa.string()),
        ]
    )
)
_DETAIL_ARROW = pa.list_(
    pa.struct(
        [
            ("item_pos", pa.int32()),
            ("markup", pa.string()),
            ("text", pa.string()),
            ("encoded_email", pa.string()),
        ]
    )
)


# Session setting for stores of a few large row groups, which Spark can't split
# and a handful of tasks would walk.
WALK_PARTITIONS = "bizdir.walk.partitions"

# Pages turned into Python text at a time; bounds a task's Python memory
# whatever the size of the Arrow batches it receives.
PAGES_PER_SLICE = 256


def _slices(batches):
    for batch in batches:
        for offset in range(0, batch.num_rows, PAGES_PER_SLICE):
            yield batch.slice(offset, PAGES_PER_SLICE)


def _listing_batches(batches):
    for batch in _slices(batches):
        html = batch.column(batch.schema.get_field_index("html")).to_pylist()
        items = []
        for page in html:
            entries = listing_entries(page or "")
            items.append(
                [
                    {"item_pos": i, "href": h, "title": t, "name": n, "address_text": a}
                    for i, (h, t, n, a) in enumerate(entries)
                ]
            )
        keep = [f for f in batch.schema.names if f != "html"]
        cols = [batch.column(batch.schema.get_field_index(f)) for f in keep]
        yield pa.RecordBatch.from_arrays(
            cols + [pa.array(items, type=_LISTING_ARROW)], names=keep + ["items"]
        )


def _detail_batches(batches):
    for batch in _slices(batches):
        html = batch.column(batch.schema.get_field_index("html")).to_pylist()
        items = []
        for page in html:
            entries = detail_entries(page or "")
            items.append(
                [
                    {"item_pos": i, "markup": m, "text": t, "encoded_email": e}
                    for i, (m, t, e) in enumerate(entries)
                ]
            )
        keep = [f for f in batch.schema.names if f != "html"]
        cols = [batch.column(batch.schema.get_field_index(f)) for f in keep]
        yield pa.RecordBatch.from_arrays(
            cols + [pa.array(items, type=_DETAIL_ARROW)], names=keep + ["items"]
        )


def _output_schema(pages: DataFrame, item_type: str) -> str:
    fields = [
        f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html"
    ]
    return ", ".join(fields + [f"items array<{item_type}>"])


def spread_for_walk(pages: DataFrame) -> DataFrame:
    """Deal the pages to as many tasks as the session setting
    WALK_PARTITIONS says; without it they are walked as scanned, and no page
    body is shuffled."""
    tasks = pages.sparkSession.conf.get(WALK_PARTITIONS, None)
    if pages.isStreaming or not tasks:
        return pages
    return pages.repartition(int(tasks), "page_id")


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Listing pages (with ``html``) to one row per page with its entries.

    Every column but ``html`` passes through; ``items`` holds the entries of
    the first ``ul.hsdn`` numbered from 0.
    """
    pages = spread_for_walk(pages)
    return pages.mapInArrow(_listing_batches, _output_schema(pages, LISTING_ITEM))


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Detail pages (with ``html``) to one row per page with its items."""
    pages = spread_for_walk(pages)
    return pages.mapInArrow(_detail_batches, _output_schema(pages, DETAIL_ITEM))


def explode_items(parsed: DataFrame, *keys: str) -> DataFrame:
    """One row per item, the item's fields next to the given page columns."""
    return parsed.select(*keys, F.inline("items"))
