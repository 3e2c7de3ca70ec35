"""Column layouts of the company tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Export order of a company record.
RECORD_COLUMNS = [
    "tax_id",
    "name",
    "founded_year",
    "phone",
    "email",
    "address",
    "industry",
    "province",
    "detail_href",
    "crawled_at",
]
# Columns a fill-rate report covers, in report order.
REPORT_COLUMNS = ["tax_id", "name", "address", "founded_year", "phone", "email", "industry"]
# Columns that enrichment fills from detail pages.
ENRICH_FIELDS = ["phone", "email", "founded_year", "industry"]
# Write order of a stored row; a greater seq is later.
SEQ_TYPE = "struct<batch_no:bigint,province_rank:int,page_num:int,item_pos:bigint>"
# Header names of the directory CSV exports, by record column.
CSV_HEADERS = {
    "tax_id": "ma_so_thue",
    "name": "ten_cong_ty",
    "founded_year": "nam_thanh_lap",
    "phone": "so_dien_thoai",
    "email": "email",
    "address": "dia_chi",
    "industry": "nganh_nghe",
    "province": "tinh_thanh",
    "detail_href": "detail_href",
    "crawled_at": "crawled_at",
}


def as_text(df: DataFrame, name: str) -> Column:
    """A string column of ``df`` with NULL as '', or '' if it is absent."""
    if name in df.columns:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return F.lit("").alias(name)


def conform(df: DataFrame, columns: list[str] = RECORD_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fixed column layout: absent columns become '', NULL becomes '', extra
    columns are dropped except those named in ``keep``."""
    return df.select(*[as_text(df, c) for c in columns], *[c for c in keep if c in df.columns])


def make_seq(batch_no: Column, province_rank: Column, page_num: Column, item_pos: Column) -> Column:
    return F.struct(
        batch_no.cast("bigint").alias("batch_no"),
        province_rank.cast("int").alias("province_rank"),
        page_num.cast("int").alias("page_num"),
        item_pos.cast("bigint").alias("item_pos"),
    )
