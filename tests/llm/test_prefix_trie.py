"""The conversation trie against a plain walk over all prefixes."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from corvid.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 6
        whole = tuple(turns.get(conv - conv % 100, [])[:h] + own[h:])
        ends[whole].append(conv)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return sorted((min(found), len(node), min(members[node[:-1]]) if node else -1, len(found), children[node], leaves[node],
                   saved[node], digest(node)) for node, found in members.items())


def trie_rows(spark, rows):
    turns = prefix_trie.turns_in_order(spark.createDataFrame(rows, SCHEMA))
    found = prefix_trie.prefix_trie(prefix_trie.with_shared_openings(turns), turns)
    assert found.columns == COLUMNS or set(found.columns) == set(COLUMNS)
    return sorted(tuple(-1 if row[c] is None else row[c] for c in COLUMNS) for row in found.collect())


@pytest.fixture
def rows():
    # Made-up turns from few texts, so that conversations share beginnings; one has a third of all rows.
    pick = random.Random(5)
    found = [(conv, turn, pick.choice(["user", "assistant"]), pick.choice(["a", "bb", "é😂", ""]), "x", 1)
             for conv in [*range(60), *range(100, 130), 205] for turn in range(pick.choice([1, 2, 3, 9]))]
    found += [(7, turn, "user", "long", "x", 1) for turn in range(10, 160)]
    return found + [(300, None, None, None, None, None), (300, None, "user", "tie", "x", 1), (300, None, "user", "a tie", "x", 1),
                    (None, 1, "user", "lost", "x", 1), *found[:3]]


@pytest.mark.parametrize("block", [3, 2048])
def test_trie_matches_a_plain_walk(spark, rows, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "LIST_BYTES", 10 * block)
    assert trie_rows(spark, rows) == plain_trie(rows)


def test_no_conversations(spark):
    assert trie_rows(spark, []) == []


def test_exit_by_binary_search():
    trie = prefix_trie.ZFastTrie()
    path = lambda text: [(hash(text[:i + 1]), i) for i in range(len(text))]
    words = ["abcdefgh", "abcd", "abcdexy", "b", "abcdefgh", "a", "abcx", "", "bcdefghijklmnop"]
    for number, word in enumerate(words):
        trie.insert(0, prefix_trie.ROOT, path(word), [1] * len(word), number)
    start = trie.starts[0, prefix_trie.ROOT]
    assert trie.exit(start, path("abcdefgh")).depth == 8 and trie.exit(start, path("abcdq")).depth == 4
    assert trie.exit(start, path("bcdefq")).depth == 1 and trie.exit(start, path("q")).depth == 0
    found = {(row[0], row[1]): row[6:] for row in trie.expanded()}
    for prefix in {word[:i] for word in words for i in range(1, len(word) + 1)}:
        members = [i for i, word in enumerate(words) if word.startswith(prefix)]
        assert found[path(prefix)[-1]] == (len(members), min(members))
