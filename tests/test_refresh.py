"""Whole runs over small made-up page stores, with hand-worked results."""

from __future__ import annotations

import random

from small_pages import PAGE, A, B, C, D, E, ids

from bizdir.operators.groups import connected_groups
from bizdir.plans.enrich import grouped_companies

SITE = "https://directory.example"


def add_pages(spark, folder, *pages):
    spark.createDataFrame(pages, PAGE).write.mode("append").parquet(f"{folder}/crawl_pages.parquet")


def test_connected_groups_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(4)
    held = [(f"m{draw.randrange(300):03}", f"v{draw.randrange(260)}") for _ in range(330)]
    held += [(f"p{(i * 37) % 101:03}", f"chain{i + step}") for i in range(101) for step in (0, 1)]
    leader = {member: member for member, _ in held}

    def find(member):
        while leader[member] != member:
            member = leader[member]
        return member

    for member, value in held:
        for other in (m for m, v in held if v == value):
            low, high = sorted((find(member), find(other)))
            leader[high] = low
    groups = {}
    for member in leader:
        groups.setdefault(find(member), []).append(member)
    expected = {member: low for low, members in groups.items() if len(members) > 1 for member in members}
    found = connected_groups(spark.createDataFrame(held, "member string, value string"), f"{tmp_path}/groups")
    assert {r.member: r.group for r in found.collect()} == expected


def test_companies_are_grouped_by_contacts_and_parents(spark, tmp_path):
    rows = [  # invented contacts
        (A, "090 123 4567", ""), (B, "0901234567", "X@a.test "), (C, "", "x@A.test"), (D, " ", ""),
        (f"{D}-001", "", ""), (E, "", None),
    ]
    companies = spark.createDataFrame(rows, "tax_id string, phone string, email string")
    found = {tuple(r) for r in grouped_companies(companies, f"{tmp_path}/out").collect()}
    assert found == {(A, A, 3), (B, A, 3), (C, A, 3), (D, D, 2), (f"{D}-001", D, 2)}
    assert ids(grouped_companies(companies.limit(0), f"{tmp_path}/none")) == []
