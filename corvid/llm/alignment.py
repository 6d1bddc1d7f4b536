"""Alignment of two tokenizers' ids over the same text.

The ends of a text's tokens, as byte offsets, are put into one dictionary per tokenizer.
The ends that both dictionaries hold cut the two lists of ids into groups that cover the
same bytes, and link the two tokens that end there.  How often two ids are linked in the
whole corpus then tells which link of an id is the usual one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.bpe import byte_symbols
from corvid.llm.storage import stored
from corvid.session import ship_package
from corvid.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: How a byte-level BPE splits a text before it merges bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space between two other signs.  Neither tokenizer has a token across its left side.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Distinct stretches between such spaces that a task remembers, and the most characters of one.
KNOWN_STRETCHES = 150_000
KNOWN_LENGTH = 64
#: New stretches that are aligned together.
STRETCHES_AT_ONCE = 8192
#: Texts that are encoded together.
SLICE = 256


def byte_level_encoder(spec: dict):
    """(encoder, bytes of each id) of a byte-level BPE file, whose ids number its merges in order."""
    import tiktoken

    symbols = {sign: byte for byte, sign in enumerate(byte_symbols())}
    special = {token["id"] for token in spec["added_tokens"]}
    spelled = {i: bytes([symbols[sign] for sign in label]) for label, i in spec["model"]["vocab"].items() if i not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    if [spec["model"]["vocab"][label] for label in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("the ids of the byte-level vocabulary do not follow its merges")
    encoder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks={b: i for i, b in spelled.items()}, special_tokens={})
    return encoder.encode_ordinary, [spelled.get(i, b"") for i in range(max(spelled) + 1)]


class Aligner:
    """Both tokenizers, loaded in a worker, and the aligned stretches that it remembers."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece

        self.encode_a, self.bytes_a = byte_level_encoder(json.loads(byte_level))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        labels = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(label[3:5], 16)]) if self.b.is_byte(i) else label.replace("▁", " ").encode()
                        for i, label in enumerate(labels)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, spelled)), np.int64) for spelled in (self.bytes_a, self.bytes_b))
        self.names_a, self.names_b = ([str(i) for i in range(len(spelled))] for spelled in (self.bytes_a, self.bytes_b))
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def align(self, stretches: list[str]) -> list[tuple[int, int, str, bytes] | None]:
        """(ids a, ids b, groups, links) of each stretch, or None if its tokens do not spell it.

        A group reads ``a1,a2|b1``; a link is the a id times the number of b ids, plus the b
        id, in 32 bits.  The stretches are laid end to end, so that two dictionaries serve all.
        """
        b_ids = self.b.encode(stretches, num_threads=1)
        spaced = [" " + stretch for stretch in stretches]
        # The byte-level tokens always spell the text; the pieces do unless their model alters it.
        flat_b = list(chain.from_iterable(b_ids))
        if b"".join([self.bytes_b[i] for i in flat_b]) != "".join(spaced).encode("utf-8", "surrogatepass"):
            right = [b"".join([self.bytes_b[i] for i in b]) == text.encode("utf-8", "surrogatepass") for b, text in zip(b_ids, spaced)]
            found = iter(self.align([stretch for stretch, spelled in zip(stretches, right) if spelled]))
            return [next(found) if spelled else None for spelled in right]
        a_ids = [self.encode_a(text) for text in spaced]
        flat_a = list(chain.from_iterable(a_ids))
        a, b = np.array(flat_a, np.int64), np.array(flat_b, np.int64)
        ends_a = dict(zip(np.cumsum(self.sizes_a[a]).tolist(), range(1, len(a) + 1)))
        ends_b = dict(zip(np.cumsum(self.sizes_b[b]).tolist(), range(1, len(b) + 1)))
        common = sorted(ends_a.keys() & ends_b.keys())
        to_a, to_b = [ends_a[end] for end in common], [ends_b[end] for end in common]
        names_a, names_b = [self.names_a[i] for i in flat_a], [self.names_b[i] for i in flat_b]
        groups = [(names_a[i] if j - i == 1 else ",".join(names_a[i:j])) + "|" + (names_b[k] if m - k == 1 else ",".join(names_b[k:m]))
                  for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b)]
        links = (a[np.array(to_a, np.int64) - 1] * len(self.bytes_b) + b[np.array(to_b, np.int64) - 1]).astype(np.int32).tobytes()
        # Both tokenizers end a token where a stretch ends.
        sizes = list(map(len, a_ids))
        last = np.searchsorted(to_a, np.cumsum(sizes), side="right").tolist()
        return [(n, len(own), ";".join(groups[i:j]), links[4 * i:4 * j]) for n, own, i, j in zip(sizes, b_ids, [0, *last], last)]

    def texts(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """(ids a, ids b, groups, links) of each text; without tokens (0, 0, "", b"")."""
        cut = [CUT.split(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        found = dict(self.known) if len(new) > KNOWN_STRETCHES else self.known
        for at in range(0, len(new), STRETCHES_AT_ONCE):
            some = new[at:at + STRETCHES_AT_ONCE]
            found.update(zip(some, self.align(some)))
        aligned = []
        for parts in cut:
            rows = [found[s] for s in parts]
            if not rows or None in rows:
                aligned.append((0, 0, "", b""))
            else:
                n_a, n_b, groups, links = zip(*rows)
                aligned.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
        if len(self.known) > KNOWN_STRETCHES:
            self.known.clear()
        else:
            for stretch in new:
                if len(stretch) > KNOWN_LENGTH:
                    self.known.pop(stretch, None)
        return aligned


@lru_cache(maxsize=1)
def loaded(byte_level: str, pieces: bytes) -> Aligner:
    """The tokenizers of two files' contents, kept for a worker's next tasks."""
    return Aligner(byte_level, pieces)


def read_tokenizers(folder: str, byte_level: str = BYTE_LEVEL, pieces: str = PIECES) -> tuple[str, bytes]:
    """The contents of a byte-level BPE file and a piece model, which are sent to the tasks."""
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return a.read(), b.read()


def align_texts(docs: DataFrame, tokenizers: tuple[str, bytes], digests: bool = False) -> DataFrame:
    """(doc_id, n_a, n_b, groups string, links array<int>) for every row of ``docs``.

    ``groups`` lists the ids that cover the same bytes, as in ``a1,a2|b1;a3|b2,b3``.  With
    ``digests`` it holds the SHA-256 of that list instead, which spares writing what is only
    compared, and ``links`` is a binary column of 32-bit numbers.  Null and empty texts, and
    texts that a tokenizer alters, have no tokens.  Rows that repeat are each aligned; other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded(*shared.value)
        for batch in rows:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                n_a, n_b, groups, links = zip(*aligner.texts(part.column(1).to_pylist()))
                if digests:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                    links = pa.array(links, pa.binary())
                else:
                    links = pa.array([np.frombuffer(found, np.int32) for found in links], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), links],
                    ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, f"doc_id long, n_a long, n_b long, groups string, links {'binary' if digests else 'array<int>'}")


def flat_links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(number of links of each text, all their links) from a binary column."""
    found = column.to_pylist()
    return np.array([len(links) // 4 for links in found], np.int64), np.frombuffer(b"".join(found), np.int32)


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(links in ascending order, how often each occurs in ``aligned.links``, a binary column).

    Two tokens that end together are one the end of the other, so the number of different
    links is bounded by the vocabularies (a few hundred thousand), whatever the corpus.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(flat_links(batch.column(0))[1], return_counts=True)
            links, place = np.unique(np.concatenate((links, new)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, n)), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])

    sums = aligned.select("links").mapInArrow(partial, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    found = sums.orderBy("link").toPandas()
    return found["link"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def usual_links(aligned: DataFrame, b_ids: int) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of the links.

    A link's count is how often the whole table links its two ids.  ``n_best`` counts the
    links whose count no other link of their b id exceeds, ``count_sum`` adds up the counts.
    """
    links, counts = link_counts(aligned)
    most = np.zeros(b_ids, np.int64)
    np.maximum.at(most, links % b_ids, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((links, counts, counts == most[links % b_ids]))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in rows:
            sizes, here = flat_links(batch.column("links"))
            ends = np.concatenate(([0], np.cumsum(sizes)))
            place = np.searchsorted(links, here)
            total = lambda v: np.diff(np.concatenate(([0], np.cumsum(v)))[ends])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_a", "n_b", "groups")), pa.array(sizes),
                 pa.array(total(best[place].astype(np.int64)), pa.int64()), pa.array(total(counts[place]), pa.int64())],
                ["doc_id", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(batches, "doc_id long, n_a long, n_b long, groups string, n_links long, n_best long, count_sum long")


def alignment_report(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a piece BPE align in every document."""
    tokenizers = read_tokenizers(folder or os.environ["TOKENIZER_DIR"])
    aligned = stored(align_texts(read_table(spark, tables, "documents"), tokenizers, digests=True), "aligned-texts")
    # Each common end closes one group and makes one link.
    return usual_links(aligned, len(loaded(*tokenizers).bytes_b)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
