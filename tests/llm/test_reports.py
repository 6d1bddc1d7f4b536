"""The per-document reports against brute-force versions in plain Python, on whole tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from corvid.llm import bpe, decontaminate, exact_dedup, language_id, secret_scan, sharding, warc
from corvid.tables import read_table
from tests.oracle import assert_same

sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, tables, "documents").collect()}


def test_exact_duplicates_match_sql(spark, tables):
    assert_same(exact_dedup.duplicate_report(spark, tables), tables, exact_dedup.DUPLICATE_REPORT_SQL)


def test_shards_are_even_and_gapless(spark, tables, texts):
    rows = sharding.shard_report(spark, tables).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert len({r["doc_id"] for r in rows}) == len(texts) == len(rows)
    assert set(slots) == set(range(40))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ids = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert 0.4 < rising < 0.6
    assert rows == sharding.shard_report(spark, tables).collect()


def simhash_by_hand(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_contamination_matches_every_window(spark, tables, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows = defaultdict(set)
    for item in read_table(spark, tables, "benchmark").collect():
        w = split(item["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item["item_id"])
    lengths = {len(w) for w in windows}
    want = {}
    for doc_id, text in texts.items():
        w, hit, items = split(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want[doc_id] = (len(w), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit))
    got = {r[0]: tuple(r[1:6]) for r in decontaminate.contamination_report(spark, tables).collect()}
    assert got == want
    assert any(w[4] for w in want.values())


BASE = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def test_secrets_match_full_scans(spark, tables, texts):
    want = {}
    for doc_id, text in texts.items():
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least)) in enumerate(BASE.items())
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        want[doc_id] = (*[sum(s[2] == kind for s in spans) for kind in BASE], sha(",".join(f"{s[2]}:{s[0]}:{s[3]}" for s in spans)))
    got = {r[0]: tuple(r[1:5]) for r in secret_scan.secret_report(spark, tables).collect()}
    assert got == want
    assert any(w[0] for w in want.values()) and any(w[2] for w in want.values())


def test_tokens_match_the_tokenizers_library(spark, tables, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))
    library.no_truncation()
    library.no_padding()
    want = {}
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r[1:]) for r in bpe.token_report(spark, tables).collect()} == want


def test_archives_return_every_payload(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in read_table(spark, tables, "pages").collect()}
    newest = {}
    for i in sorted(pages):
        newest[pages[i]] = i
    want = {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if newest[p] == i else "revisit",
                None if newest[p] == i else newest[p]) for i, p in pages.items()}
    assert {r[0]: tuple(r[1:]) for r in warc.archive_report(spark, tables).collect()} == want


def test_language_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in read_table(spark, tables, "documents").collect()}
    rows = [r for r in language_id.language_report(spark, tables).collect() if r["held_out"]]
    assert {r["doc_id"] for r in rows} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) >= 0.97 * len(rows)
