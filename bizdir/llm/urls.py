"""Allowing and blocking URLs by host and path, the longest matching rule first.

The rules form a trie: a host's labels from the right, then the segments of a path.
A URL walks down it as far as its own labels and segments lead, so the work per URL
does not depend on the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bizdir.llm.text import slices

# The trie goes to every task, so the number of rules is checked.
MOST_RULES = 1_000_000

HOST_AND_PATH = re.compile(r"([^/?#]*)([^?#]*)")


@dataclass
class Node:
    """One host label or path segment."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    # Rules whose path ends inside the next segment, by its beginning.
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Node:
    """The trie of (verdict, host, path) rules; of equal ones, the last holds."""
    root = Node()
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *inner, last = path.split("/")
        for segment in inner:
            node = node.segments.setdefault(segment, Node())
        node.ends[last] = host + path, verdict
    return root


def longest_path(node: Node, segments: list[str]) -> tuple[str, str] | None:
    """The rule below a host whose path is the longest beginning of the segments."""
    best = None
    for segment in segments:
        if node.ends:
            for size in range(min(len(segment), max(map(len, node.ends))), -1, -1):
                if segment[:size] in node.ends:
                    best = node.ends[segment[:size]]
                    break
        if segment not in node.segments:
            break
        node = node.segments[segment]
    return best


def match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The rule and verdict for a URL: of the most specific host with a fitting path, the longest path."""
    node, best, segments = root, None, path.split("/")
    for label in reversed(host.split(".")):
        if label not in node.labels:
            break
        node = node.labels[label]
        best = longest_path(node, segments) or best
    return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host, path = HOST_AND_PATH.match(rest).groups()
    return host.encode().lower().decode(), path


def filter_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every URL: the id, host, path, rule (host and path; else NULL) and verdict.

    A rule (verdict, host, path) fits its host and all subdomains where the URL's
    path starts with the rule's. Without a fitting rule, or without a host, the
    verdict is ``default``. Rows keep their number, repeated ones included.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are more than every task can hold ({MOST_RULES})")
    trie = spark.sparkContext.broadcast(build_trie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "url"):
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, verdict = match(trie.value, host, path) or (None, default)
                rows.append((host, path, rule, verdict))
            columns = [pa.array(column, pa.string()) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    judged = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url")).mapInArrow(
        judge, f"id {kind}, host string, path string, rule string, verdict string"
    )
    return judged.withColumnRenamed("id", id_col)
