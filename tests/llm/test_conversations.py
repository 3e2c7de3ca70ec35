"""The prefix trie of conversations against a plain one in dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from bizdir.llm import conversations

TURN = "conv_id long, turn int, role string, text string, shard string"


def plainly(chats):
    """The report of ``chats``: id to the list of (role, text)."""
    members = defaultdict(list)
    for chat in sorted(chats):
        for depth in range(len(chats[chat]) + 1):
            members[tuple(chats[chat][:depth])].append(chat)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(len(o) > len(leaf) and o[: len(leaf)] == leaf for o in members)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(chat) for chat in own if len(chats[chat]) == len(node))
        parent = members[node[:-1]][0] if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((own[0], len(node), parent, len(own), len(children), len(leaves), saved, sha))
    return sorted(rows, key=str)


def report(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, "x") for row in rows], TURN).repartition(4)
    more = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    found = conversations.trie_report(*conversations.prefix_trie(spark, turns, more))
    return sorted((tuple(row) for row in found.collect()), key=str)


@pytest.mark.parametrize("per_shard", [2048, 3])
def test_equals_a_plain_trie(spark, monkeypatch, per_shard):
    monkeypatch.setattr(conversations, "SHARD_CONVERSATIONS", per_shard)
    draw = random.Random(3)
    texts = ["", "hello", "élan vital", "yes", "no " * 50]  # made-up turns
    chats = {
        chat * 7 - 60: [("user", draw.choice(texts[: 2 + depth % 4])) for depth in range(draw.randrange(6))]
        for chat in range(60)
    }
    chats |= {1000 + chat: [("user", "hello"), ("bot", "yes")] for chat in range(40)}  # copies
    chats[5000] = [("bot", "no")] * 500
    rows = [(chat, turn * 3, *said) for chat, turns in chats.items() for turn, said in enumerate(turns)]
    assert report(spark, rows, list(chats)) == plainly(chats)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "bot", None), (1, 0, "bot", None), (2, -5, "", "a"), (None, 1, "user", "b")]
    assert report(spark, rows) == plainly({1: [("", "a"), ("bot", ""), ("bot", "")], 2: [("", "a")]})
    assert report(spark, []) == []
