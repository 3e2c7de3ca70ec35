"""Published tables and CSV snapshots: replacement, headers, markers and damage."""

from __future__ import annotations
from bizdir.schema import CSV_HEADERS, RECORD_COLUMNS
from bizdir.sources.csv import read_csv, write_csv

SEQ = "struct<batch_no:bigint,province_rank:int,page_num:int,item_pos:bigint>"


def records(spark, *rows):
    """Rows of (tax_id, name, item_pos) with the other columns absent."""
    return spark.createDataFrame([(i, name, (0, 0, 0, pos)) for i, name, pos in rows], f"tax_id string, name string, seq {SEQ}")


def companies(frame):
    return sorted((r.tax_id, r.name) for r in frame.collect())


def test_csv_is_read_by_header_with_missing_markers(spark, tmp_path):
    rows = spark.createDataFrame([("NA", "0012", "n/a "), ("null", "0013", " ")], "name string, tax_id string, phone string")
    write_csv(rows, f"{tmp_path}/csv", CSV_HEADERS)
    found = sorted((r.tax_id, r.name, r.phone, r.email) for r in read_csv(spark, f"{tmp_path}/csv").collect())
    assert found == [("0012", "", "n/a ", ""), ("0013", "", " ", "")]
    assert read_csv(spark, f"{tmp_path}/absent").columns == RECORD_COLUMNS
