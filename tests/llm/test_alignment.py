"""Aligned tokenizers against a byte-by-byte comparison of their token ends."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from corvid.llm import alignment, bpe

# Made-up texts with odd spacing, signs that a tokenizer spells out or alters, and special tokens as plain text.
TEXTS = [None, "", " ", "one", "Token ends meet, or do not meet.", "two  spaces and a tab\tthere \n", " starts with space", "ends with space ",
         "<|endoftext|> is text <s> here", "naïve Ünïcode 😂 東京", "changes ▁ here", "0x00\x00 null", "the same the same the same",
         "x" * 3000 + " " + "word " * 3000, "the same the same the same"]


def plain_alignment():
    """(n_a, n_b, groups, links) of each text, from whole texts and byte offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    a.no_truncation()
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    byte = {sign: i for i, sign in enumerate(bpe.byte_symbols())}
    spell_a = lambda i: bytes(byte[sign] for sign in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in TEXTS:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        tokens = [spell_a(i) for i in ids[0]], [spell_b(i) for i in ids[1]]
        if not text or not b"".join(tokens[0]) == b"".join(tokens[1]) == (" " + text).encode():
            yield 0, 0, "", []
            continue
        groups, links, now = [], [], ([], [])
        left, right = ([(i, len(t)) for i, t in zip(ids[side], tokens[side])] for side in (0, 1))
        at_a = at_b = 0
        while left or right:
            if at_a <= at_b:
                at_a += left[0][1]
                now[0].append(left.pop(0)[0])
            else:
                at_b += right[0][1]
                now[1].append(right.pop(0)[0])
            if at_a == at_b:
                groups.append(",".join(map(str, now[0])) + "|" + ",".join(map(str, now[1])))
                links.append((now[0][-1], now[1][-1]))
                now = ([], [])
        yield len(ids[0]), len(ids[1]), ";".join(groups), links


@pytest.fixture
def tables(spark, tmp_path):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_alignment_report(spark, tables):
    plain = list(plain_alignment())
    assert sum(row[0] == 0 for row in plain) < 7
    counts = Counter(link for row in plain for link in row[3])
    most = {b: max(n for link, n in counts.items() if link[1] == b) for _, b in counts}
    want = {i: (n_a, n_b, len(links), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
                hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, (n_a, n_b, groups, links) in enumerate(plain)}
    found = alignment.alignment_report(spark, tables)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == want


def test_groups_are_returned(spark):
    docs = spark.createDataFrame([(1, "Token ends meet"), (None, "one"), (None, "one")], "doc_id long, text string")
    rows = alignment.align_texts(docs, alignment.read_tokenizers(os.environ["TOKENIZER_DIR"])).collect()
    assert len(rows) == 3 and all(row["groups"].count("|") == len(row["links"]) > 0 for row in rows)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.alignment_report(spark, str(tmp_path)).count() == 0
