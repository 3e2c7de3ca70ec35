"""Column rules against worked cases (inputs and answers read off the
directory's extraction rules)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizdir.functions import fields as C
from bizdir.functions.text import blank, fold_accents, strip
from small_frames import one_column

CASES = {
    "tax_id": (
        C.tax_id_from_title,
        [
            (" 0100000001 - An - Phú", "0100000001"),
            ("0100000001-001 - Chi nhánh", "0100000001-001"),
            ("0100000001", ""),
            ("", ""),
            (None, ""),
        ],
    ),
    "address": (
        C.clean_address,
        [
            ("Địa chỉ: 1  Phố A , Hà Nội Mã số thuế: 0100000001", "1 Phố A, Hà Nội"),
            ("- dia chi: 2 Pho B MÃ SỐ THUẾ : 1\nx", "2 Pho B"),
            ("\t3\u00a0Phố C ", "3 Phố C"),
            ("Đường 5, lô: B2", "B2"),
            ("Trụ sở: 4 Phố D", "Trụ sở: 4 Phố D"),
            (None, ""),
        ],
    ),
    "fold": (
        fold_accents,
        [("ĐIỆN THOẠI", "dien thoai"), ("Ngày cấp", "ngay cap"), ("Ngành nghề", "nganh nghe")],
    ),
    "phone": (
        C.extract_phone,
        [
            ("Điện thoại: 0900000001 / 0900000002", "0900000001"),
            ("02400000019", "0240000001"),
            ("0900 000 001", ""),
        ],
    ),
    "normalize": (
        C.normalize_phone,
        [
            ("+84 900 000 001", "0900000001"),
            ("040.000.001", "040000001"),
            ("02400000019", ""),
            ("900000001", ""),
            (None, ""),
        ],
    ),
    "email": (
        C.extract_email,
        [
            ("Email: Sales+1@Example.com, b@example.com", "sales+1@example.com"),
            ("liên@example.com.", "liên@example.com."),
            ("a@mail.my-co.example", "a@mail.my"),
        ],
    ),
    "decode": (
        C.decode_email,
        [
            ("420302206c342c", "a@b.vn"),
            ("10 73 50 74 3E 66 7E", "c@d.vn"),
            ("00c9", "é"),
            ("42", ""),
            ("42030", ""),
            ("zzzz", ""),
            ("", ""),
        ],
    ),
    "year": (
        C.extract_year,
        [
            ("Ngày cấp: 05/03/2015, đổi 2020", "2015"),
            ("1899 2100 20150305", ""),
            ("số2015 1999", "1999"),
        ],
    ),
    "industry": (
        C.extract_industry,
        [("Ngành nghề: Bán buôn: gạo ", "Bán buôn: gạo"), ("Ngành nghề", ""), (None, "")],
    ),
    "detail_link": (C.detail_link, [("/co-a/", "co-a"), ("//x/y//", "x/y"), ("", "")]),
}


@pytest.mark.parametrize("job", sorted(CASES))
def test_column_rule(spark, job):
    rule, cases = CASES[job]
    df = one_column(spark, [c[0] for c in cases])
    got = [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]
    assert got == [c[1] for c in cases]


def test_detail_url(spark):
    df = one_column(spark, ["/co-a/", "", None])
    got = [r[0] for r in df.orderBy("i").select(C.detail_url("v", "https://directory.example")).collect()]
    assert got == ["https://directory.example/co-a", "", ""]


def test_strip_and_blank_are_unicode_aware(spark):
    df = one_column(spark, ["\t a 　", "  ", "", None, " x"])
    rows = df.orderBy("i").select(strip("v"), blank("v")).collect()
    assert [tuple(r) for r in rows] == [("a", False), ("", True), ("", True), ("", True), ("x", False)]


def test_fold_is_idempotent(spark):
    df = one_column(spark, ["Đông Khê Ấp Nguyễn", "Ωmega ñ ǅ", "Lĩnh vực"])
    once = df.select(fold_accents("v").alias("v"))
    twice = once.select(fold_accents("v").alias("v"))
    assert once.collect() == twice.collect()
